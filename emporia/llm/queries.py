"""The text operators applied to a folder of input tables.

Every function takes ``(spark, source_dir)`` and reads whole tables stored as
``<name>.parquet``. Operators return texts, spans and token ids; these reports
give counts, positions and digests of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import fingerprints as fp
from emporia.llm import grammar, main_text, packing, quality, secret_scan, spans, token_counts, toxicity
from emporia.llm.centroids import cluster_vectors
from emporia.llm.common import saved, shared_folder
from emporia.llm.decontamination import find_benchmark_items
from emporia.llm.fill_in_middle import fill_in_middle, original_text
from emporia.llm.near_duplicates import near_duplicates
from emporia.llm.neighbours import with_following


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fingerprint_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, and again after its last third was replaced.

    The replacement is the start of the next document by descending id. The
    two likenesses show how well fingerprints recognise an edited text and
    tell different texts apart.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = fp.lexicon(docs)
    rows = with_following(fp.fingerprints(docs, known=known), "doc_id", ["text", "fingerprint"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("following.text", F.lit(1), third))
    rows = rows.select("doc_id", "fingerprint", F.col("following.fingerprint").alias("next"),
                       size.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("edited_fingerprint", fp.fingerprint(F.col("edited"), known))
    own, changed = F.col("fingerprint"), F.col("edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fp.as_text(own).alias("fingerprint"), fp.as_text(changed).alias("edited_fingerprint"),
        fp.likeness(own, changed).alias("near_edited"), fp.likeness(own, F.col("next")).alias("near_next"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and read them back."""
    path = shared_folder(spark, "token-shards")
    grammar.write_shards(_table(spark, source_dir, "documents"), path)
    ids = grammar.read_shards(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per strict kind, a digest of the strict spans, and all spans."""
    counts = [F.size(spans.of_kinds("spans", (kind,))).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(spans.as_text(spans.of_kinds("spans", kinds)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans.as_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside a held-out fifth."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, _table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_items_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with other values or without."""
    return find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one to keep of each."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack(_table(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = main_text.extract_main_text(_table(spark, source_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all positions."""
    return _span_report(secret_scan.find_secrets(_table(spark, source_dir, "documents")), secret_scan.BASE_KINDS)


def token_counts_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document before and after a clean-up edit.

    The edits drop the text's first line, if another follows, and close it
    with an end mark, as a corpus clean-up does with titles.
    """
    text = F.coalesce("text", F.lit(""))
    line, size = F.locate("\n", text).cast("long"), F.length(text).cast("long")

    def edit(start: Column, stop: Column, new: str) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"), F.lit(new).alias("text"))

    edits = F.array(edit(F.lit(0).cast("long"), line, ""), edit(size, size, " (end)"))
    counted = token_counts.recount(_table(spark, source_dir, "documents").withColumn("edits", edits))
    return counted.select("doc_id", "n_tokens", "edited_tokens", "recoded_chars", F.length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with a digest of the cluster's centroid."""
    found = cluster_vectors(_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every rearranged text and of the text restored from it."""
    made = fill_in_middle(_table(spark, source_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside a held-out fifth."""
    measured = saved(quality.statistics(_table(spark, source_dir, "documents")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(measured, _table(spark, source_dir, "labels").where(~held_out))
    scored = measured.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
