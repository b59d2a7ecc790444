"""SQL models: the silver and gold tables written as Spark SQL.

Each model is a ``.sql`` file beside this module with ``{name}``
placeholders for its inputs. Inputs are bound as DataFrames through
``spark.sql(query, **frames)``, so a model runs over any source (a table,
a parsed topic, a test frame) without registering global views.
The SQL forms give the same rows as the DataFrame forms in
``emporia.operators``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.messages import with_items_text

_MODELS = Path(__file__).with_name("models")


@cache
def model_sql(name: str) -> str:
    """The text of SQL model ``name`` (file ``models/<name>.sql``)."""
    return (_MODELS / f"{name}.sql").read_text()


def stg_clickstream(spark: SparkSession, bronze_clicks: DataFrame) -> DataFrame:
    return spark.sql(model_sql("stg_clickstream"), bronze_clicks=bronze_clicks)


def stg_orders(spark: SparkSession, bronze_orders: DataFrame) -> DataFrame:
    """The order fold in SQL; ``items`` may be arrays or stored JSON text."""
    return spark.sql(model_sql("stg_orders"), bronze_orders=with_items_text(bronze_orders))


def user_summary(spark: SparkSession, silver_clicks: DataFrame, silver_orders: DataFrame) -> DataFrame:
    return spark.sql(model_sql("user_summary"), silver_clicks=silver_clicks, silver_orders=silver_orders)
