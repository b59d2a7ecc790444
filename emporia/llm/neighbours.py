"""Each row together with the row that follows it by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.common import literal_array

BLOCKS_PER_PARTITION = 4


def with_following(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``following``, a struct of ``columns`` of the next row by descending id.

    The first row follows the last one; rows without an id come last.

    Ids are cut at quantiles into blocks of about equal size, several per
    shuffle partition. The row at the head of each block is also sent to the
    block before it in this order, so one shuffle is enough.
    """
    spark = rows.sparkSession
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / blocks for k in range(1, blocks)]
    cuts, top = rows.agg(F.percentile_approx(id_col, shares, 20 * blocks), F.max(id_col)).first()
    edges = sorted({cut for cut in cuts or [] if cut != top})
    steps = len(edges).bit_length()
    padded = literal_array(str(edges + [2**63 - 1] * (2**steps - len(edges))), "array<bigint>")
    key = F.col(id_col).cast("long")

    def halve(at: Column, jump: Column) -> Column:
        return F.when(F.get(padded, at + jump - 1) < key, at + jump).otherwise(at)

    block = F.aggregate(F.array(*(F.lit(2**s) for s in range(steps - 1, -1, -1))), F.lit(0), halve) if steps else F.lit(0)
    homes = F.array_compact(F.array(
        F.struct(F.col("_block").alias("block"), F.lit(0).alias("guest")),
        F.when(F.get(padded, "_block") == key, F.struct((F.col("_block") + 1).alias("block"), F.lit(1).alias("guest"))),
        F.when((key == F.lit(top)) if top is not None else F.lit(True), F.struct(F.lit(0).alias("block"), F.lit(2).alias("guest")))))
    order = Window.partitionBy("_home.block").orderBy((F.col("_home.guest") == 2), key.desc())
    return (rows.withColumn("_block", block).withColumn("_home", F.explode(homes))
            .withColumn("following", F.lead(F.struct(*columns)).over(order))
            .where("_home.guest = 0").drop("_block", "_home"))
