"""Row numbers within groups of any size.

``row_number() OVER (PARTITION BY k ORDER BY o)`` sends every row of a group to
one task, which a flood of events with a NULL key or a load-test account would
make a very long one. ``number_within_groups`` divides the work three ways:

* identical rows are counted before the shuffle and repeated at the end, so
  copies are never sorted;
* a group is ordered block by block, such as day by day;
* of each block only its number of rows is summed up per group, and enters the
  next ones as a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies of one row that a single task writes.
CHUNK_ROWS = 1 << 20


def repeat_rows(counted: DataFrame, copies: str, name: str, first: Column | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every row as often as its column ``copies`` says, numbered in ``name`` from ``first`` (1) on.

    Copies are dealt to the tasks in chunks of ``chunk_rows``.
    """
    columns = [c for c in counted.columns if c != copies]
    first = F.lit(1) if first is None else first
    chunks = counted.select(
        *columns, (first + F.col(copies) - 1).alias("_last"),
        F.explode(F.sequence(first, first + F.col(copies) - 1, F.lit(chunk_rows))).alias("_from")).repartition(*columns, "_from")
    ranks = F.sequence("_from", F.least(F.col("_last"), F.col("_from") + chunk_rows - 1))
    return chunks.select(*columns, F.explode(ranks.cast("array<int>")).alias(name))


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column], block: Column, name: str = "seq") -> DataFrame:
    """``df`` plus ``name``: 1..n within each group of ``keys`` by ``order``.

    ``block`` never falls along ``order``, NULL first, and says which rows are
    sorted together. NULL keys form one group. Rows tied on ``order`` get
    consecutive numbers in an order fixed by their remaining columns.
    """
    others = [c for c in df.columns if c not in keys]
    counted = df.withColumn("_block", block).groupBy(*df.columns, "_block").agg(F.count(F.lit(1)).alias("_copies"))

    sizes = counted.groupBy(*keys, "_block").agg(F.sum("_copies").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy(F.col("_block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, "_block", F.sum("_size").over(earlier).alias("_copies")).where("_copies IS NOT NULL")

    rows = counted.withColumn("_row", F.lit(True)).unionByName(before.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    so_far = (Window.partitionBy(*keys, "_block").orderBy("_row", *order, *(F.col(c).asc_nulls_first() for c in others))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("_end", F.sum("_copies").over(so_far)).where("_row")
    first = F.col("_end") - F.col("_copies") + 1
    return repeat_rows(placed.select(*df.columns, first.alias("_first"), "_copies"), "_copies", name, F.col("_first")).drop("_first")
