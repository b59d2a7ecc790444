"""Token ids stored under a grammar, by Re-Pair over shards of documents.

Within a shard, frequent pairs of neighbouring symbols are replaced by new
symbols, again and again, until no pair is frequent. The rules, the length
each symbol expands to, and the remaining symbols are written as one row of a
Parquet table per shard, so a range of ids can be decoded without expanding
the rest. Pairs never span two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.common import bound_batches
from emporia.llm.tokens import encoder, gather, vocabulary_path

END_ID = 1
SHARD_TOKENS = 1 << 19
MIN_COUNT = 8
FIRST_RULE = 1 << 20
_SLOTS = 1 << 18

SHARD = ("part long, shard long, n_tokens long, doc_ids array<long>, doc_tokens binary, "
         "rules binary, expansions binary, symbols binary")


def build_grammar(ids: np.ndarray, last: np.ndarray, min_count: int = MIN_COUNT) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules until none is left.

    ``last`` marks each document's final id. Returns the rules (two symbols
    each; rule k is symbol ``FIRST_RULE + k``) and the remaining symbols.
    Each pass counts pairs in a table of hashed slots, replaces the more
    frequent of overlapping pairs, and lowers the bar of frequency. A pair
    once found rare stays rare, so later passes look only at the others: pairs
    with a new symbol, frequent ones, and those whose slot another pair took.
    """
    symbols, last, rules, count = ids.astype(np.int32), last.copy(), [np.empty((0, 2), np.int64)], 0
    owner, number = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
    bar = max(min_count, len(ids) // 1024)
    last[-1:] = True
    open_at = np.flatnonzero(~last)
    while len(open_at):
        pairs = (symbols.take(open_at).astype(np.int64) << 32) | symbols.take(open_at + 1)
        size = min(_SLOTS, 4 << len(pairs).bit_length())
        slots = (pairs * np.int64(0x1E3779B97F4A7C15)) >> 46 & (size - 1)
        owner[slots] = pairs
        counted = owner.take(slots) == pairs
        counts = np.bincount(slots[counted], minlength=size).take(slots)
        is_open = np.zeros(len(symbols), bool)
        is_open[open_at[~counted | (counts >= min_count)]] = True
        frequent = np.flatnonzero(counted & (counts >= bar))
        at, slots, weight = open_at[frequent], slots[frequent], counts[frequent]
        # Of overlapping pairs the more frequent one goes first, of equal ones every other.
        overlaps = np.diff(at) == 1
        starts = np.flatnonzero(np.append(True, ~overlaps | (weight[1:] != weight[:-1]))[: len(at)])
        take = (np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0
        take[:-1] &= ~overlaps | (weight[:-1] >= weight[1:])
        take[1:] &= ~overlaps | (weight[1:] >= weight[:-1])
        at, slots = at[take], slots[take]
        used = np.flatnonzero(np.bincount(slots, minlength=size))
        number[used] = np.arange(count, count + len(used)) + FIRST_RULE
        rules.append(np.stack([owner[used] >> 32, owner[used] & 0xFFFFFFFF], axis=1))
        count += len(used)
        symbols[at] = number[slots]
        last[at] = last[at + 1]
        is_open[at] = True
        is_open[at[at > 0] - 1] = True
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last, bar = symbols[stay], last[stay], max(min_count, bar // 8)
        open_at = np.flatnonzero(is_open[stay] & ~last)
    return np.concatenate(rules), symbols


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((lengths[left - FIRST_RULE] if left >= FIRST_RULE else 1)
                       + (lengths[right - FIRST_RULE] if right >= FIRST_RULE else 1))
    return np.array(lengths, np.int64)


def decode(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All ids that a shard's symbols stand for."""
    known: list[bytes] = []
    for left, right in rules.tolist():
        known.append((known[left - FIRST_RULE] if left >= FIRST_RULE else left.to_bytes(4, "little"))
                     + (known[right - FIRST_RULE] if right >= FIRST_RULE else right.to_bytes(4, "little")))
    # Ids are gathered from the rules' expansions, followed by the symbols themselves.
    pool = np.concatenate([np.frombuffer(b"".join(known), np.uint32), symbols])
    composed = symbols >= FIRST_RULE
    rule = symbols[composed] - FIRST_RULE
    sizes = np.ones(len(symbols), np.int64)
    sizes[composed] = lengths[rule]
    starts = np.arange(len(symbols)) + len(pool) - len(symbols)
    starts[composed] = (np.cumsum(lengths, dtype=np.int64) - lengths)[rule]
    return gather(pool, starts, sizes)


def decode_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard's row, expanding only what covers them."""
    symbols, rules = np.frombuffer(shard["symbols"], np.uint32), np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2)
    lengths = np.ones(len(symbols), np.int64)
    composed = symbols >= FIRST_RULE
    lengths[composed] = np.frombuffer(shard["expansions"], np.uint32)[symbols[composed] - FIRST_RULE]
    ends = np.cumsum(lengths)
    first, final = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    known: dict[int, tuple[int, ...]] = {}

    def expand(symbol: int) -> tuple[int, ...]:
        if symbol < FIRST_RULE:
            return (symbol,)
        if symbol not in known:
            left, right = rules[symbol - FIRST_RULE].tolist()
            known[symbol] = expand(left) + expand(right)
        return known[symbol]

    ids = [i for symbol in symbols[first:final].tolist() for i in expand(symbol)]
    skipped = int(ends[first - 1]) if first else 0
    return np.array(ids[start - skipped : stop - skipped], np.uint32)


def _compress(path: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = encoder(path), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        docs, texts, size, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), np.uint32)
            counts = np.array([len(t) // 4 for t in texts], np.int64)
            last = np.zeros(len(ids), bool)
            last[np.cumsum(counts) - 1] = True
            rules, symbols = build_grammar(ids, last)
            packed = [x.astype(np.uint32).tobytes() for x in (counts, rules, expansion_lengths(rules), symbols)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([shard]), pa.array([len(ids)]), pa.array([docs], pa.list_(pa.int64())),
                 *[pa.array([x], pa.binary()) for x in packed]],
                ["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "rules", "expansions", "symbols"])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1).to_pylist()), strict=True):
                docs.append(doc)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    docs, texts, size, shard = [], [], 0, shard + 1
        if docs:
            yield close()

    return run


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, end it with ``end_id`` and write compressed shards.

    Documents are stored in ascending order of id, nulls first. A null or
    empty text has only the end id. Repeated rows are stored each for itself.
    A shard takes documents until it holds ``shard_tokens`` ids.
    """
    bound_batches(docs.sparkSession)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_compress(vocabulary_path(vocabulary), end_id, shard_tokens), SHARD)
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts, rules, lengths, symbols = (
                np.frombuffer(row[name], np.uint32) for name in ("doc_tokens", "rules", "expansions", "symbols"))
            data = decode(symbols, rules.reshape(-1, 2), lengths).tobytes()
            stops = np.cumsum(counts, dtype=np.int64)
            ids = [data[4 * (stop - count) : 4 * stop] for stop, count in zip(stops.tolist(), counts.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + stops - counts),
                 pa.array(ids, pa.binary())], ["id", "start", "ids"])


def read_shards(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode shards to ``(id, start, ids)``, one row per document.

    ``start`` counts the ids of all documents before it. Only shard sizes are
    summed across tasks: within each written part, then over the parts, of
    which there is one per task that wrote.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    firsts = (shards.select("part", "shard", "n_tokens").withColumn("within", within).join(before, "part")
              .select("part", "shard", (F.col("within") + F.col("before")).alias("first")))
    return (shards.join(F.broadcast(firsts), ["part", "shard"]).drop("part", "shard", "n_tokens")
            .mapInArrow(_read, "id long, start long, ids binary").withColumnRenamed("id", id_col))
