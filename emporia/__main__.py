"""Command line for the lakehouse jobs, for ``spark-submit`` or ``python -m``.

    python -m emporia --lake s3a://bucket/lake refresh [--fail-on-check]
    python -m emporia --lake ... models
    python -m emporia --lake ... inspect --table bronze.order_events [--rows 20] [--count-by status]
    python -m emporia --lake ... replay --log s3a://bucket/topics/clicks --kind clicks
    python -m emporia --lake ... ingest --log ... --kind orders --checkpoint ... [--start earliest] [--every "1 minute"]
    python -m emporia --lake ... summary-stream --clicks ... --orders ... --checkpoint ...

Topic logs are Parquet folders; with ``--kafka host:port`` the ``--log``
value is read as the Kafka topic name instead.
"""

from __future__ import annotations

import argparse
import logging

from emporia.operators import profile
from emporia.plans import layers
from emporia.session import build_session
from emporia.sources.tables import Lakehouse
from emporia.sources.topics import Topic
from emporia.streaming import ingest, state


def _topic(log: str, kafka: str | None) -> Topic:
    return Topic(name=log, kafka_servers=kafka) if kafka else Topic(path=log, name=log)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporia")
    parser.add_argument("--lake", required=True, help="root folder of the lakehouse tables")
    parser.add_argument("--catalog", action="store_true", help="also register tables in the session catalog")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; topics are then Kafka topic names")
    parser.add_argument("--format", default="parquet", help="file format of the tables, such as parquet or orc")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="rebuild silver and gold from bronze, then run the checks")
    refresh.add_argument("--fail-on-check", action="store_true")

    sub.add_parser("models", help="build the staging and gold tables from bronze with the SQL models")

    inspect = sub.add_parser("inspect", help="print a table's columns, row count and some of its rows")
    inspect.add_argument("--table", required=True, help="qualified name, such as bronze.order_events")
    inspect.add_argument("--rows", type=int, default=20)
    inspect.add_argument("--count-by", help="also print how often each value of this column occurs")

    replay = sub.add_parser("replay", help="rebuild a bronze table from a whole topic log")
    replay.add_argument("--log", required=True)
    replay.add_argument("--kind", choices=["clicks", "orders"], required=True)

    run = sub.add_parser("ingest", help="stream a topic into its bronze table")
    run.add_argument("--log", required=True)
    run.add_argument("--kind", choices=["clicks", "orders"], required=True)
    run.add_argument("--checkpoint", required=True)
    run.add_argument("--start", choices=["latest", "earliest"], default="latest",
                     help="where the first start begins; latest skips the messages that are already there")
    run.add_argument("--every", help="processing-time trigger; without it, read what is there and stop")

    live = sub.add_parser("summary-stream", help="keep the user summary current from both topics")
    live.add_argument("--clicks", required=True)
    live.add_argument("--orders", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--every")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    lake = Lakehouse(spark, args.lake, catalog=args.catalog, format=args.format)

    if args.command == "refresh":
        report = layers.refresh(
            lake,
            layers.read_bronze(lake, layers.BRONZE_CLICKS),
            layers.read_bronze(lake, layers.BRONZE_ORDERS),
            raise_on_failure=args.fail_on_check,
        )
        report.show(truncate=False)
    elif args.command == "models":
        bronze = (layers.read_bronze(lake, table) for table in (layers.BRONZE_CLICKS, layers.BRONZE_ORDERS))
        for built in layers.sql_models(lake, *bronze).values():
            print(built)
    elif args.command == "inspect":
        rows = lake.read(args.table)
        rows.printSchema()
        print(f"{args.table}: {rows.count()} rows")
        profile.preview(rows, args.rows).show(args.rows, truncate=False)
        if args.count_by:
            profile.frequencies(rows, args.count_by, "n_rows").show(args.rows, truncate=False)
    elif args.command == "replay":
        print(layers.replay(lake, _topic(args.log, args.kafka), args.kind))
    elif args.command == "ingest":
        run_ingest = ingest.ingest_live if args.start == "latest" else ingest.ingest
        query, _ = run_ingest(lake, _topic(args.log, args.kafka), args.kind, args.checkpoint, args.every)
        if args.every:
            query.awaitTermination()
    else:
        base = args.checkpoint.rstrip("/")
        queries = state.user_summary(lake, _topic(args.clicks, args.kafka), _topic(args.orders, args.kafka),
                                     f"{base}/clicks", f"{base}/orders", args.every)
        if args.every:
            for q in queries:
                q.awaitTermination()


if __name__ == "__main__":
    main()
