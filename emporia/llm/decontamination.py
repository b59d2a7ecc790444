"""Benchmark items in documents, also with other numbers, names and units.

Texts are brought into a template: numbers, units after a number, and names
(capitalised words inside a sentence) become typed placeholders. A capitalised
word that opens a sentence may be a name or not, so it is read both ways. Documents are
joined with the benchmark on hashes of five-word template windows. An item is
found in a document that holds at least three quarters of its windows, if its
placeholders are filled consistently: wherever the item repeats a value, the
document repeats one too. A document may hold an item several times with
different values, so each occurrence is judged for itself.

A window is evidence only if it has at least two words besides placeholders.
An item without enough such windows, such as a single name or a sum, would
match any text of its shape. It is looked for with its own words and values.

Everything is computed by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import broadcast_if_small, let, saved

WORDS = 5
SHARE = 0.75
LITERALS = 2

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
OPENING = NAME + NAME
_UNITS = (
    "mm|cm|m|km|in|ft|mi|mg|g|kg|lb|lbs|oz|ml|l|s|ms|min|h|hz|khz|mhz|ghz|v|w|kw|kb|mb|gb|tb|meters?|metres?|miles?|"
    "feet|inches|grams?|pounds?|litres?|liters?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|"
    "cents?|degrees?|percent")


def template(text: Column, values: bool = False) -> Column:
    """The text's words in lower case, with placeholders for numbers, names and units.

    With ``values``, each placeholder is followed by what it stands for; the
    words are otherwise the same. Capitalised words that may only open a
    sentence are kept after an ``OPENING`` mark.
    """
    first, second, whole = ("$1", "$2", "$0") if values else ("", "", "")
    text = F.regexp_replace(text, r"(?<=\d)[.,:/](?=\d)", "")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\d])(\d+) ?(?i:({_UNITS}))(?![\p{{L}}\d])", f" {NUMBER}{first} {UNIT}{second} ")
    text = F.regexp_replace(text, r"(?<![\p{L}\d\x01])\d+(?![\p{L}\d])", NUMBER + whole)
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", NAME + whole)
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\d\x01-\x03])\p{Lu}\p{Ll}+", OPENING + "$0")
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\d\x01-\x03]+"), lambda word: word != "")


def _as_words(words: Column) -> Column:
    """Read the words that open sentences as plain words."""
    return F.transform(words, lambda w: F.when(w.startswith(OPENING), F.substring(w, 3, 1 << 30)).otherwise(w))


def _as_names(words: Column, values: bool = False) -> Column:
    """Read the words that open sentences as names."""
    name = (lambda w: F.substring(w, 2, 1 << 30)) if values else (lambda w: F.lit(NAME))
    return F.transform(words, lambda w: F.when(w.startswith(OPENING), name(w)).otherwise(w))


def _all_windows(text: Column, width: int) -> Column:
    """The distinct windows of a text in both readings."""
    return F.array_distinct(let(template(text), lambda words: F.concat(
        let(_as_words(words), lambda w: _windows(w, width)), let(_as_names(words), lambda w: _windows(w, width)))))


def _windows(words: Column, width: int) -> Column:
    """A hash for every run of ``width`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    return F.when(F.size(words) >= width, runs).otherwise(F.array().cast("array<bigint>"))


def _slots(words: Column, width: int) -> Column:
    """The placeholders with their values in every run of ``width`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    runs = F.transform(starts, lambda i: F.filter(F.slice(words, i, width), lambda w: F.substring(w, 1, 1) <= UNIT))
    return F.when(F.size(words) >= width, runs).otherwise(F.array().cast("array<array<string>>"))


def _with_slots(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Every window of the rows' texts in both readings: ``(key, place, own, window, slots)``.

    ``own`` is the window read as plain words.
    """
    words, valued = template(F.col("text")), template(F.col("text"), values=True)
    at = F.arrays_zip(
        let(_as_words(words), lambda w: _windows(w, width)).alias("own"),
        let(_as_names(words), lambda w: _windows(w, width)).alias("named"),
        let(_as_words(valued), lambda w: _slots(w, width)).alias("own_slots"),
        let(_as_names(valued, values=True), lambda w: _slots(w, width)).alias("named_slots"))
    readings = F.array_distinct(F.array(
        F.struct(F.col("at.own").alias("window"), F.col("at.own_slots").alias("slots")),
        F.struct(F.col("at.named").alias("window"), F.col("at.named_slots").alias("slots"))))
    return (rows.select(key, F.posexplode(at).alias("place", "at"))
            .select(key, "place", F.col("at.own").alias("own"), F.explode(readings).alias("read"))
            .select(key, "place", "own", "read.window", "read.slots"))


def _plain(text: Column) -> Column:
    """The text's words and numbers as they stand, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\d]+"), lambda word: word != "")


def _with_own_values(docs: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """Documents with ``share`` of an item's windows of plain words: ``(doc, item, found_share)``."""
    found = docs.sparkSession.createDataFrame([], "doc long, item long, found_share double")
    items = saved(items.withColumn("width", F.least(F.lit(WORDS), F.size(_plain(F.col("text"))))).where("width > 0"))
    for width in [row.width for row in items.select("width").distinct().collect()]:
        def windows(text: Column, width: int = width) -> Column:
            return F.explode(F.array_distinct(let(_plain(text), lambda words: _windows(words, width)))).alias("window")

        wanted = items.where(F.col("width") == width).select("item", windows(F.col("text"))).distinct()
        sizes = wanted.groupBy("item").agg(F.count("*").alias("n"))
        hits = (docs.select("doc", windows(F.col("text"))).join(broadcast_if_small(wanted), "window").distinct()
                .groupBy("doc", "item").agg(F.count("*").alias("hits")))
        found = found.union(hits.join(sizes, "item").where(F.col("hits") >= share * F.col("n"))
                            .select("doc", "item", (F.col("hits") / F.col("n")).alias("found_share")))
    return found


def _occurrences(shift: Column, size: Column) -> Column:
    """Names of the occurrences that a window may belong to.

    ``shift`` is its place in the document less its place in the item. It is
    the same throughout an unedited occurrence. Words put in or left out change
    it a little: ranges of half an item's ``size`` overlap, so that one holds
    both sides of an edit. The whole document counts as an occurrence too.
    """
    step = F.greatest(F.lit(1), F.floor(size / 4))
    ranges = [F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in (
        ("document", F.lit(0)), ("exact", shift), ("range", F.floor(shift / step)), ("range", F.floor(shift / step) - 1))]
    return F.array(*ranges)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", share: float = SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the two ids, ``found_share`` (distinct windows of the item that the
    document holds) and ``slot_share`` (slots filled as consistently as in the
    item, in the best occurrence). Items shorter than a window are one window. Null and blank texts
    match nothing; rows without an id are ignored, repeated rows count once.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
             .where("item IS NOT NULL AND text IS NOT NULL")
             .withColumn("width", F.least(F.lit(WORDS), F.size(template(F.col("text"))))).where("width > 0"))
    items = saved(items)
    widths = [row.width for row in items.select("width").distinct().collect()]  # at most WORDS values
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc long, item long, width int, n long, found_share double")
    asked_of, valued = {}, items.limit(0).select("item", "text")
    for width in widths:
        own = items.where(F.col("width") == width)
        asked = _with_slots(own, "item", width).withColumn("evidence", F.size("slots") <= width - LITERALS)
        told = asked.groupBy("item", "own").agg(F.bool_or("evidence").alias("evidence")).groupBy("item").agg(
            (F.count_if("evidence") >= share * F.count("*")).alias("told"))
        asked = saved(asked.join(told, "item"))
        valued = valued.union(own.join(asked.where("NOT told").select("item").distinct(), "item", "left_semi").select("item", "text"))
        asked_of[width] = asked.where("told AND evidence").drop("told", "evidence")
        wanted = asked_of[width].select("item", "own", "window").distinct()
        sizes = wanted.groupBy("item").agg(F.count_distinct("own").alias("n"))
        held = docs.select("doc", F.explode(_all_windows(F.col("text"), width)).alias("window"))
        hits = held.join(broadcast_if_small(wanted), "window").groupBy("doc", "item").agg(F.count_distinct("own").alias("hits"))
        found = found.union(
            hits.join(sizes, "item").where(F.col("hits") >= share * F.col("n"))
            .select("doc", "item", F.lit(width).alias("width"), "n", (F.col("hits") / F.col("n")).alias("found_share")))
    found = saved(found)

    agreed = spark.createDataFrame([], "doc long, item long, slot_share double")
    for width in widths:
        pairs = found.where(F.col("width") == width).select("doc", "item", "n")
        texts = docs.join(broadcast_if_small(pairs.select("doc").distinct()), "doc", "left_semi")
        asked = asked_of[width].withColumnsRenamed({"slots": "asked", "place": "own_place"})
        hits = saved(_with_slots(texts, "doc", width).drop("own").join(pairs, "doc").join(asked, ["item", "window"])
                     .select("doc", "item", "n", "own", "asked", "slots",
                             F.explode(_occurrences(F.col("place") - F.col("own_place"), F.col("n"))).alias("part")))
        whole = (hits.groupBy("doc", "item", "part").agg((F.count_distinct("own") / F.first("n")).alias("held"))
                 .where(F.col("held") >= share).select("doc", "item", "part"))
        filled = (hits.select("doc", "item", "part", F.explode(F.arrays_zip("asked", "slots")).alias("slot"))
                  .groupBy("doc", "item", "part", "slot.asked", "slot.slots").count())
        usual = filled.groupBy("doc", "item", "part", "asked").agg(F.max("count").alias("usual"), F.sum("count").alias("all"))
        agreed = agreed.union(
            whole.join(usual.groupBy("doc", "item", "part").agg((F.sum("usual") / F.sum("all")).alias("slot_share")),
                       ["doc", "item", "part"], "left")
            .groupBy("doc", "item").agg(F.max(F.coalesce("slot_share", F.lit(1.0))).alias("slot_share")))
    exact = _with_own_values(docs, valued, share).withColumn("slot_share", F.lit(1.0))
    return (found.join(agreed, ["doc", "item"])
            .where(F.col("slot_share") >= share)
            .select("doc", "item", "found_share", "slot_share").union(exact.distinct())
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "found_share", "slot_share"))
