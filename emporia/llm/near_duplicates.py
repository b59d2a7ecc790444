"""Near-duplicate documents by min-max hashing of word shingles.

Every document's shingle set is hashed under ``PERMUTATIONS`` random
permutations, and both the smallest and the largest value are kept: two sets
agree in either with a probability equal to their Jaccard similarity, so one
evaluation yields two signature values. Bands of ``ROWS`` values name buckets;
documents that share a bucket are candidates, and a link is only made after
comparing their full shingle sets.

With 32 bands of 4 values, two documents of similarity 0.75 share no bucket
with a probability of 5 in a million.

Buckets can be as large as the largest family of copies. Copies with equal sets
are one node. Within a bucket, each node is first compared with a few leaders.
This joins large families without pairing their members.

Nodes in buckets that still hold several components are then compared exactly.
With all shingles in one order, rare ones first, two similar sets share one
among their first few, so only components whose members do are left to
compare. A passage that thousands of documents share comes last in that order
and makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import bound_batches, broadcast_if_small, returns_memory, saved
from emporia.llm.components import components
from emporia.llm.shingles import WORDS, mix, shingle_set, similar

ROWS, BANDS = 4, 32
PERMUTATIONS = ROWS * BANDS // 2
ORDERS = 2
LEAST_PARTS, ROWS_PER_PART = 12, 200_000
TALLY_SLOTS = 1 << 20
BLOCK = 256

_RNG = np.random.default_rng(11)
_FLIP = _RNG.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64)
_SCALE = _RNG.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest, then the largest hash of a set under each permutation."""
    low = np.full(PERMUTATIONS, np.uint64(2**64 - 1))
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 1024):
        hashed = (shingles[start : start + 1024] ^ _FLIP) * _SCALE
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_buckets(signature: np.ndarray) -> np.ndarray:
    """One bucket name per band; bands never share a name."""
    name = np.arange(BANDS, dtype=np.uint64)
    for value in signature.reshape(ROWS, BANDS):
        name = mix(name * np.uint64(31) + value)
    return name.view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sign(words: int):
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, buckets = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                buckets.append(band_buckets(min_max_signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["id", "n", "key", "buckets"])

    return run


def _sets(words: int):
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_set_key(s) for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "key", "shingles"])

    return run


def _confirm(percent: int):
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(k)] for k in ("left", "right"))
            near = pa.array([similar(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(near), batch.column("b").filter(near)], ["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar."""
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(_confirm(percent), "a long, b long"))


def _led(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket's members with its leaders, the first and the last by several random orders.

    An order is the same in all buckets, so a family has few leaders in all.
    """
    places = [F.struct(F.xxhash64(F.lit(turn), "node").alias("rank"), "node", "n") for turn in range(ORDERS)]
    ends = F.array(*(end(place) for place in places for end in (F.min, F.max)))
    leaders = buckets.groupBy("bucket").agg(F.array_distinct(ends).alias("leaders"))
    return (buckets.join(leaders, "bucket").select("node", "n", F.explode("leaders").alias("leader"))
            .where("node != leader.node")
            .where(100 * F.least("n", "leader.n") >= percent * F.greatest("n", "leader.n"))
            .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
            .distinct())


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(TALLY_SLOTS - 1)).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets hold a shingle, counted by slots that shingles are hashed to."""
    counts = np.zeros(TALLY_SLOTS, np.int64)
    for batch in batches:
        for shingles in batch.column("shingles"):
            np.add.at(counts, _slots(np.frombuffer(shingles.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rare_first(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's rarest shingles, as many as it takes to meet every similar set.

    Of two similar sets, one of the larger set's shingles returned here is among
    the first of the smaller set's; how many those are is returned too.
    """
    n = len(shingles)
    shared_with_smaller, shared_with_larger = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
    order = np.lexsort((shingles, counts[_slots(shingles)]))
    return shingles[order[: n - shared_with_smaller + 1]], n - shared_with_larger + 1


def _heads(counts: np.ndarray, percent: int):
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, firsts = [], []
            for shingles in batch.column("shingles"):
                head, first = rare_first(np.frombuffer(shingles.as_buffer(), np.uint64), counts, percent)
                single = counts[_slots(head)] == 1  # in no other set
                heads.append(head[~single].view(np.int64))
                firsts.append(int((~single[:first]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(heads, pa.list_(pa.int64())), pa.array(firsts, pa.int64())],
                ["label", "head", "first"])

    return run


def _meeting(open_sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of components that can have similar members: ``(label, other)``, the smaller label first."""
    tally = open_sets.select("shingles").mapInArrow(_tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(TALLY_SLOTS, np.int64)
    counts[tally["slot"].to_numpy()] = tally["n"].to_numpy()
    heads = (open_sets.select("label", "shingles").mapInArrow(_heads(counts, percent), "label long, head array<long>, first long")
             .select("label", "first", F.posexplode("head").alias("place", "shingle")))
    groups = heads.groupBy("shingle", "label").agg(F.bool_or(F.col("place") < F.col("first")).alias("first"))
    other = groups.select("shingle", F.col("label").alias("other"))
    return (groups.where("first").join(other, "shingle").where("label != other")
            .select(F.least("label", "other").alias("label"), F.greatest("label", "other").alias("other")).distinct())


def similar_members(visitors: list[np.ndarray], members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each visitor that is similar to any member, its place and that of the first such member."""
    sizes = np.array([len(m) for m in members])
    shingles, owners = np.concatenate(members), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners, links = shingles[order], owners[order], []
    for place, own in enumerate(visitors):
        starts, ends = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
        found = np.repeat(starts - np.cumsum(ends - starts) + ends - starts, ends - starts) + np.arange((ends - starts).sum())
        common = np.bincount(owners[found], minlength=len(members))
        near = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
        if len(near):
            links.append((place, int(near[0])))
    return links


def _compare_blocks(percent: int):
    def run(visitors: pa.Table, members: pa.Table) -> pa.Table:
        sets = [[np.frombuffer(s.as_buffer(), np.uint64) for s in side.column("shingles")] for side in (visitors, members)]
        links = similar_members(*sets, percent) if all(sets) else []
        return pa.table({"a": visitors.column("node").take([x for x, _ in links]) if links else pa.array([], pa.int64()),
                         "b": members.column("node").take([y for _, y in links]) if links else pa.array([], pa.int64())})

    return run


def _missed(buckets: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links across components in buckets that leaders have not settled.

    Components that can have similar members are compared whole, the members
    of the smaller one as visitors of the other. Members and visitors are dealt
    into blocks, and every pair of blocks is one small task's work, so a large
    family is neither gathered nor written out in pairs. One link for each
    visitor and block is enough to join the components.
    """
    rows = (buckets.join(labels, "node", "left")
            .select("bucket", "node", "n", F.coalesce("label", "node").alias("label")))
    # Of three members, two are leaders, which meet everyone.
    mixed = (rows.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members"))
             .where("low < high AND members > 3").select("bucket"))
    open_sets = saved(rows.join(mixed, "bucket").select("node", "label").distinct().join(sets, "node"), parts)
    sizes = open_sets.groupBy("label").agg(F.count("*").alias("size"))
    pairs = _meeting(open_sets, percent).join(sizes, "label").join(sizes.toDF("other", "other_size"), "other")
    sides = F.struct("size", "label"), F.struct(F.col("other_size").alias("size"), F.col("other").alias("label"))
    pairs = saved(pairs.select(F.least(*sides).alias("visitor"), F.greatest(*sides).alias("host"))
                  .select(F.col("visitor.label").alias("label"), F.col("visitor.size").alias("size"), "host"), parts)
    blocks = pairs.groupBy("host").agg(F.sum("size").alias("visitors")).select(
        F.col("host.label").alias("host"), F.ceil(F.col("host.size") / BLOCK).alias("member_blocks"),
        F.ceil(F.col("visitors") / BLOCK).alias("visitor_blocks"))

    def dealt(rows: DataFrame, own: str, across: str) -> DataFrame:
        """Each row in a block of its side, once for every block of the other side."""
        return rows.select("host", F.pmod(F.xxhash64("node"), own).alias(own), "node", "shingles",
                           F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias(across)).groupBy("host", "member_blocks", "visitor_blocks")

    visitors = pairs.select("label", F.col("host.label").alias("host")).join(blocks, "host").join(open_sets, "label")
    members = blocks.toDF(*blocks.columns).join(open_sets.toDF("node", "host", "shingles"), "host")
    return (dealt(visitors, "visitor_blocks", "member_blocks").cogroup(dealt(members, "member_blocks", "visitor_blocks"))
            .applyInArrow(_compare_blocks(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, words: int = WORDS) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``
    (whether it is that one). Null or blank texts have no shingles and are
    linked with nothing. Rows without an id are kept, unlinked. Repeated rows
    each get a row. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(_sign(words), "id long, n long, key binary, buckets array<long>"))
    known = signed.where("id IS NOT NULL AND key IS NOT NULL")

    nodes = known.groupBy("key").agg(F.min(F.struct("id", "n", "buckets")).alias("s"))
    rows = nodes.select(F.col("s.id").alias("node"), F.col("s.n").alias("n"), "key",
                        F.posexplode("s.buckets").alias("band", "bucket"))
    common = rows.groupBy("bucket").count().where("count > 1").select("bucket")
    single = saved(rows.join(common, "bucket").select("node", "n", "key", "band", "bucket"))
    # The tables below have about as many rows; they are split by that, not by the size of the texts.
    parts = LEAST_PARTS + single.count() // ROWS_PER_PART
    single = single.coalesce(parts)
    # Neighbouring bands together name narrower buckets, whose leaders are closer.
    after = single.select("node", ((F.col("band") + BANDS - 1) % BANDS).alias("band"), F.col("bucket").alias("next"))
    double = single.join(after, ["node", "band"]).withColumn("bucket", F.xxhash64("bucket", "next"))
    buckets = saved(single.select("bucket", "node", "n").union(double.select("bucket", "node", "n")), parts)

    wanted = saved(single.select("node", "key").distinct(), parts)
    sets = saved(
        texts.join(broadcast_if_small(wanted.select(F.col("node").alias("id"))), "id", "left_semi")
        .mapInArrow(_sets(words), "node long, key binary, shingles binary")
        .join(wanted, ["node", "key"], "left_semi").dropDuplicates(["node"]).select("node", "shingles"), parts)

    links = saved(_confirmed(_led(buckets, percent), sets, percent), parts)
    labels = components(links, parts).toDF("label", "node")
    missed = saved(_missed(buckets, labels, sets, percent, parts), parts)
    if not missed.isEmpty():
        labels = components(labels.toDF("a", "b").union(missed), parts).toDF("label", "node")

    classes = (known.groupBy("key").agg(F.min("id").alias("node")).join(labels, "node", "left")
               .select("key", F.coalesce("label", "node").alias("component")))
    component = F.coalesce("component", "id")
    return (signed.select("id", "n", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
