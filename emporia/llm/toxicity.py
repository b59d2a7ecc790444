"""Toxicity scores by logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word between
them, hashed into ``BUCKETS`` weights. FTRL-proximal learning gives every
weight its own rate and leaves all but a few at zero, so the model is small
enough to travel with each task. A score depends on nothing but the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from emporia.llm.common import bound_batches, returns_memory
from emporia.llm.shingles import distinct, mix, word_hashes

BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0

# Words end at white space and ASCII punctuation.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed_features(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words, pairs and skip-grams."""
    words = word_hashes(text or "", _BREAKS)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return distinct((np.concatenate([words, pairs, skips]) % np.uint64(BUCKETS)).astype(np.int64))


@dataclass
class ToxicityModel:
    """The weights that are not zero, by ascending bucket, and the constant."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = hashed_features(text)
        total = self.bias
        if len(self.buckets) and len(found):
            at = np.minimum(np.searchsorted(self.buckets, found), len(self.buckets) - 1)
            total += float(self.weights[at] @ (self.buckets[at] == found))
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> ToxicityModel:
    """FTRL-proximal over ``(features, label)`` rows in the order given."""
    z, n, always = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.array([BUCKETS])

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for found, label in rows:
            at = np.concatenate([found, always])
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:BUCKETS])
    return ToxicityModel(kept, final[kept], float(final[BUCKETS]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from about ``sample_rows`` of the labels, chosen by a hash of their id.

    ``labels`` has an id and a 0/1 label; rows without either are left out.
    Learning runs in one task, on the sample only, and returns the sparse
    weights. Without any labelled document, every score is 0.5.
    """
    bound_batches(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = sample_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id").drop("id")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(hashed_features(text.as_py()).astype(np.int32), label.as_py())  # half the memory
                for batch in batches for text, label in zip(batch.column("text"), batch.column("label"), strict=True)]
        model = learn(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([[*model.buckets.tolist()]], pa.list_(pa.int64())), pa.array([model.weights.tolist()], pa.list_(pa.float64())),
             pa.array([model.bias])], ["buckets", "weights", "bias"])

    # Rows are put in a random but repeatable order within the one task.
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text", F.lit(1)), "label")
    model = ordered.mapInArrow(run, "buckets array<long>, weights array<double>, bias double").first()
    if model is None:
        return ToxicityModel(np.array([], np.int64), np.array([]), 0.0)
    return ToxicityModel(np.array(model.buckets, np.int64), np.array(model.weights), model.bias)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; all rows and columns stay.

    A null or empty text gets the score of a text without words.
    """

    @returns_memory
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype="float64")

    bound_batches(docs.sparkSession)
    return docs.withColumn(score_col, F.pandas_udf(run, DoubleType())(text_col))
