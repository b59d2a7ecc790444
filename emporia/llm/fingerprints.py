"""I-Match fingerprints: hashes of a text's informative terms.

Terms in too many or too few documents say little about which text they are
in. The lexicon holds the terms between both bounds; copies of a text count as
one document, so they don't push its terms out. A text keeps its terms
that are in the lexicon, sorted and without repeats, and is hashed under
several random subsets of the lexicon, so a change only alters the hashes of
subsets that hold a changed term.

Each family of subsets is nested around a random point: the terms whose hashes
agree with it in the first bit, in two, and so on, each half as many. A text
uses the smallest subset that holds one of its terms, which suits texts of any
length. Two texts are as alike as the share of equal hashes.

Everything is computed by Spark's own expressions.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import broadcast_if_small, let, literal_array, saved

FAMILIES = 16
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
SLOTS = 1 << 14
_HASH = 2**62 - 1
CENTRES = [Random(family).getrandbits(62) for family in range(FAMILIES)]


def terms(text: Column) -> Column:
    """Hashes of a text's distinct words, without regard to case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(_HASH))))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """Terms found in between ``least`` and ``most`` of all distinct texts, as a constant.

    It has at most ``1 / least`` times as many terms as an average document
    has distinct words, however many documents there are. The terms are dealt
    into ``SLOTS`` short arrays, so a look-up reads only one of them.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    repeated = saved(texts.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1"))
    rows = docs.count() - (repeated.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    # Each of k copies counts as 1/k, which adds up to whole numbers without moving any text.
    counts = (texts.select("hash", terms(F.col("text")).alias("terms")).join(broadcast_if_small(repeated), "hash", "left")
              .select(F.explode("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
              .groupBy("term").agg(F.round(F.sum("part")).alias("count")))
    kept = counts.where((F.col("count") >= least * rows) & (F.col("count") <= most * rows))
    slots: list[list[int]] = [[] for _ in range(SLOTS)]
    for row in kept.select("term").toLocalIterator():
        slots[row.term % SLOTS].append(row.term)
    return literal_array(str(slots), "array<array<bigint>>")


def fingerprint(text: Column, known: Column) -> Column:
    """One hash per family of lexicon subsets; none for a text without words.

    A text without any term of the lexicon keeps all its terms.
    """

    def informative(found: Column) -> Column:
        inside = F.filter(found, lambda t: F.array_contains(F.get(known, (t % SLOTS).cast("int")), t))
        return let(inside, lambda some: F.sort_array(F.when(F.size(some) > 0, some).otherwise(found)))

    def subset_hash(centre: int, kept: Column) -> Column:
        def near(term: Column) -> Column:
            return term.bitwiseXOR(F.lit(centre))

        def within(limit: Column) -> Column:
            return F.xxhash64(F.filter(kept, lambda t: near(t) < limit))

        # The smallest subset that holds a term ends at the next power of two.
        reach = F.length(F.bin(F.array_min(F.transform(kept, near))))
        return let(F.call_function("shiftleft", F.lit(1).cast("long"), reach), within)

    def hashes(kept: Column) -> Column:
        return F.when(F.size(kept) > 0, F.array(*(subset_hash(centre, kept) for centre in CENTRES))).otherwise(
            F.array().cast("array<bigint>"))

    return let(let(terms(text), informative), hashes)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes, 0 to 1; two texts without words are alike."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same))
    return (F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
            .when((F.size(one) == 0) | (F.size(other) == 0), 0.0).otherwise(equal / F.lit(FAMILIES)))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def fingerprints(docs: DataFrame, text_col: str = "text", known: Column | None = None) -> DataFrame:
    """Add ``fingerprint``, an array of hashes, to every row.

    A null or empty text has an empty fingerprint. ``known`` is a lexicon of
    another collection, by default that of ``docs``.
    """
    known = lexicon(docs, text_col) if known is None else known
    return docs.withColumn("fingerprint", fingerprint(F.coalesce(text_col, F.lit("")), known))
