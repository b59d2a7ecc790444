"""Plan shape: scans read only needed columns and no Python runs per row."""

from __future__ import annotations

from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import summary
from emporia.plans import queries
from tests.conftest import table_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_prunes_columns_and_has_no_python(spark):
    src = table_dir("sf0.001")
    gold = summary.user_summary(click_ops.distinct_clicks(queries._bronze_clicks(spark, src)),
                                order_ops.fold_orders(queries._bronze_orders(spark, src)))
    text = plan_text(gold)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "items" not in text.split("FileScan parquet")[2].split("ReadSchema")[1].split("\n")[0]


def test_order_fold_has_one_shuffle(spark):
    src = table_dir("sf0.001")
    text = plan_text(order_ops.fold_orders(queries._bronze_orders(spark, src)))
    assert text.count("Exchange hashpartitioning") == 1


def test_parse_pushes_no_python(spark):
    text = plan_text(queries.parse_order_messages(spark, table_dir("sf0.001")))
    assert "Python" not in text


def test_scale_settings_grow_with_input():
    from emporia.session import scale_settings

    small = scale_settings(1 << 30, total_cores=8)
    large = scale_settings(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert "RocksDB" in large["spark.sql.streaming.stateStore.providerClass"]


def test_sql_dedup_limits_copies_before_the_shuffle(spark):
    from emporia.plans import models

    df = models.stg_clickstream(spark, queries._bronze_clicks(spark, table_dir("sf0.001")))
    text = plan_text(df)
    assert "WindowGroupLimit" in text and "Partial" in text
