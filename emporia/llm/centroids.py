"""Centroid clustering of integer vectors through subvector dictionaries.

Vectors are cut into pairs of neighbouring dimensions. Few different pairs
occur, so each shard of vectors stores its distinct pairs per block once, and
every vector as codes into them. A round computes the distances of the distinct
pairs to the centroids, then sums them per vector by code; new centroids come
from the pairs' counts per cluster. All arithmetic is on integers, hence exact
and the same on every partitioning.

Shards are bounded in rows, encoded once and read from the checkpoint folder in
every round. Only the clusters' totals leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import saved

SHARD_ROWS = 1 << 16  # codes of a shard fit 16 bits
LIMIT = 1 << 28  # squared distances of 64 such components fit 64 bits
SHARD = "ids array<long>, codes binary, sizes array<long>, pairs binary"


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, with a zero after an odd number of dimensions."""
    whole = np.floor(vectors.astype(np.float64) * scale)
    if whole.size and np.abs(whole).max() >= LIMIT:
        raise ValueError(f"scaled vector components must stay below {LIMIT}")
    return np.pad(whole.astype(np.int64), ((0, 0), (0, whole.shape[1] % 2)))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, sizes, pairs)``: per block a code for each vector, the number of distinct pairs, and these."""
    codes, sizes, pairs = [], [], []
    for block in range(0, vectors.shape[1], 2):
        keys, code = np.unique(((vectors[:, block] + LIMIT) << 30) | (vectors[:, block + 1] + LIMIT), return_inverse=True)
        codes.append(code.astype(np.uint16))
        sizes.append(len(keys))
        pairs.append(np.stack([(keys >> 30) - LIMIT, (keys & ((1 << 30) - 1)) - LIMIT], axis=1))
    return np.array(codes), np.array(sizes), np.concatenate(pairs)


class Shard:
    """An encoded shard's row, opened for one round."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["sizes"]), -1)
        self.pairs = np.frombuffer(row["pairs"], np.int64).reshape(-1, 2)
        self.ends = np.cumsum(row["sizes"])

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for block, stop in enumerate(self.ends):
            yield block, self.codes[block], self.pairs[self.ends[block - 1] if block else 0 : stop]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's nearest centroid, the first of equals, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for block, codes, pairs in self.blocks():
            apart = pairs[:, None, :] - centroids[None, :, 2 * block : 2 * block + 2]
            total += (apart * apart).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """The sum of each cluster's vectors, from counts of their codes."""
        out = []
        for _, codes, pairs in self.blocks():
            counts = np.bincount(codes.astype(np.int64) * k + cluster, minlength=len(pairs) * k).reshape(-1, k)
            out.append(counts.T @ pairs)
        return np.concatenate(out, axis=1)


def _encode(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0

        def close() -> pa.RecordBatch:
            codes, sizes, pairs = encode(np.concatenate(vectors))
            return pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate(ids).tolist()], pa.list_(pa.int64())), pa.array([codes.tobytes()]),
                 pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([pairs.tobytes()])],
                ["ids", "codes", "sizes", "pairs"])

        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                if held and held + part.num_rows > SHARD_ROWS:
                    yield close()
                    ids, vectors, held = [], [], 0
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                ids.append(np.array(part.column(0).to_pylist(), object))
                vectors.append(scaled(flat.reshape(part.num_rows, -1), scale))
                held += part.num_rows
        if held:
            yield close()

    return run


def _round(centroids: np.ndarray):
    """One task's count, inertia and sum of vectors per cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        count, inertia, sums = np.zeros(k, np.int64), [0] * k, np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                cluster, distance = shard.nearest(centroids)
                count += np.bincount(cluster, minlength=k)
                sums += shard.sums(cluster, k)
                for c in np.unique(cluster).tolist():
                    inertia[c] += sum(distance[cluster == c].tolist())  # Python integers do not overflow
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array([str(inertia[c]) for c in used], pa.string()),
             pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "inertia", "sums"])

    return run


def _totals(shards: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Count, inertia and sum of vectors per cluster; one row each."""
    parts = shards.mapInArrow(_round(centroids), "cluster int, n long, inertia string, sums array<long>")
    exact = "decimal(38,0)"
    sums = F.array(*(F.sum(F.col("sums")[d].cast(exact)) for d in range(centroids.shape[1])))
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum(F.col("inertia").cast(exact)).alias("inertia"), sums.alias("sums"))
    return {row.cluster: (row.n, int(row.inertia), [int(x) for x in row.sums]) for row in rows.collect()}


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                cluster, distance = shard.nearest(centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Components are scaled and floored to integers. Vectors with another number
    of components than ``dims``, or with a null or non-finite one, are left
    out. The first centroids are the vectors whose ids have the smallest hash;
    fewer vectors give fewer centroids, and an empty table an empty result.
    Each round moves every centroid to the floor of its vectors' mean, and
    leaves it if it has none. Ties go to the smaller cluster number.

    Returns per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distance summed over the cluster and
    over all), and ``centroid`` (the cluster's integer components). Repeated
    rows each get a row. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") == dims)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    shards = saved(kept.mapInArrow(_encode(scale), SHARD))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in kept.orderBy(order, "id", "vector").limit(clusters).collect()]
    centroids = scaled(np.array(first, np.float64).reshape(len(first), dims), scale)
    if len(first):
        for _ in range(rounds):
            for cluster, (n, _, sums) in _totals(shards, centroids).items():
                centroids[cluster] = [total // n for total in sums]
    totals = _totals(shards, centroids) if len(first) else {}
    everything = sum(inertia for _, inertia, _ in totals.values())
    described = spark.createDataFrame(
        [(cluster, inertia, everything, centroids[cluster, :dims].tolist()) for cluster, (_, inertia, _) in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assigned = shards.mapInArrow(_assign(centroids), "id long, cluster int, distance long")
    return assigned.join(F.broadcast(described), "cluster").select(  # one row per cluster
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
