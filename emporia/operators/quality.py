"""Declarative data-quality checks and their failure counts.

A check passes when its failure count is 0:

* ``not_null``: rows where the column is NULL;
* ``unique``: distinct non-NULL values occurring more than once;
* ``accepted_values``: distinct non-NULL values outside the accepted list,
  compared exactly (case and spaces matter).

All not-null checks of one table run as a single scan with ``count_if``;
each unique or accepted-values check is one aggregation whose map-side
partial step bounds the shuffle by the number of distinct values per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str
    values: tuple[str, ...] = field(default=())


# The eight declared checks of the pipeline's published tables.
DECLARED_RULES: tuple[Rule, ...] = (
    Rule("silver.clickstream_events", "user_id", "not_null"),
    Rule("silver.clickstream_events", "session_id", "not_null"),
    Rule("silver.order_events", "order_id", "not_null"),
    Rule("silver.order_events", "order_id", "unique"),
    Rule("silver.order_events", "current_status", "not_null"),
    Rule("silver.order_events", "current_status", "accepted_values", tuple(schemas.ORDER_STATUSES)),
    Rule("gold.user_summary", "user_id", "not_null"),
    Rule("gold.user_summary", "user_id", "unique"),
)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Offending rows of a not-null check."""
    return df.filter(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Offending values of a unique check, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Iterable[str], count_name: str = "n_rows") -> DataFrame:
    """Offending values of an accepted-values check, with their row counts."""
    accepted = list(accepted)
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def _failure_counts(spark: SparkSession, table: str, df: DataFrame, rules: list[Rule]) -> list[DataFrame]:
    parts: list[DataFrame] = []
    null_rules = [r for r in rules if r.check == "not_null"]
    if null_rules:
        counts = df.agg(*[F.count_if(F.col(r.column).isNull()).alias(f"c{i}") for i, r in enumerate(null_rules)])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(r.table).alias("table_name"),
                            F.lit(r.column).alias("column_name"),
                            F.lit(r.check).alias("check_name"),
                            F.col(f"c{i}").cast("bigint").alias("failures"),
                        )
                        for i, r in enumerate(null_rules)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    for r in rules:
        if r.check == "unique":
            offending = repeated_values(df, r.column)
        elif r.check == "accepted_values":
            offending = unaccepted_values(df, r.column, r.values)
        else:
            continue
        parts.append(
            offending.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(r.table).alias("table_name"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.check).alias("check_name"),
                F.col("failures").cast("bigint"),
            )
        )
    return parts


def quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Iterable[Rule] = DECLARED_RULES
) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, failures."""
    rules = list(rules)
    parts: list[DataFrame] = []
    for table in dict.fromkeys(r.table for r in rules):
        parts += _failure_counts(spark, table, tables[table], [r for r in rules if r.table == table])
    if not parts:
        return spark.createDataFrame([], schemas.QUALITY_REPORT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityCheckFailed(RuntimeError):
    """Raised by a refresh asked to fail when a check finds offending rows."""
