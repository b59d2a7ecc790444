"""From raw documents to packed training sequences.

``run(spark, source_dir)`` applies the stages in order. Each stage takes all
documents its predecessor kept, is written as Parquet to the cluster's shared
checkpoint folder, and is read again by the next one, so a failed stage starts
over from files. All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import packing, secret_scan, toxicity
from emporia.llm.common import broadcast_if_small, shared_folder
from emporia.llm.decontamination import find_benchmark_items
from emporia.llm.near_duplicates import near_duplicates


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a model of the labels finds more likely toxic than not.

    Without any labelled document every score is 0.5, and all documents stay.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score(docs, model, score_col="_toxicity").where("_toxicity <= 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of rows that repeat an id, one stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs)
    kept = _without(docs, groups.where("NOT kept").select("doc_id").distinct())
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return _without(kept, repeated).union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the text; every document stays."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and pack their token ids into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
