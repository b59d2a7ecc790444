"""Vector clusters, fill-in-the-middle texts and quality rules against plain Python.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from emporia.llm import quality, queries
from emporia.llm.centroids import cluster_vectors
from emporia.llm.fill_in_middle import SkipList, fill_in_middle, original_text
from tests.conftest import table_dir
from tests.llm.test_text_operators import ODD, prose, table


def plain_clusters(rows, dims, k, rounds):
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        out = []
        for _, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            out.append((apart.index(min(apart)), min(apart)))
        return out

    for _ in range(rounds):
        groups = {}
        for (_, v), (cluster, _) in zip(kept, assign(), strict=True):
            groups.setdefault(cluster, []).append(v)
        for cluster, members in groups.items():
            centroids[cluster] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    inertia = [sum(d for c, d in found if c == k) for k in range(len(centroids))]
    return sorted((key if key is not None else -1, c, d, inertia[c], sum(inertia), tuple(centroids[c]))
                  for (key, _), (c, d) in zip(kept, found, strict=True))


@pytest.mark.parametrize(("size", "dims"), [(300, 6), (7, 3), (0, 4)])
def test_clusters_equal_a_plain_version(spark, size, dims):
    rng = random.Random(size)
    rows = [(k, [rng.gauss(k % 5, 0.4) for _ in range(dims)]) for k in range(size)]
    if size:
        rows += [(size, None), (size + 1, [0.5] * (dims - 1)), (size + 2, [math.nan] * dims), (size + 3, [None] + [1.0] * (dims - 1)),
                 (size + 4, [math.inf] * dims), (None, [-0.25] * dims), (3, rows[3][1]), *((1000 + k, [2.0] * dims) for k in range(40))]
    vectors = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(vectors.repartition(3), dims=dims, clusters=9).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid))
                  for r in found) == plain_clusters(rows, dims, 9, 3)


def test_vector_report_on_stored_tables(spark):
    source = table_dir("odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()]
    expected = [(*row[:5], sha256(",".join(map(str, row[5])).encode()).hexdigest()) for row in plain_clusters(rows, 64, 16, 3)]
    found = queries.vector_clusters(spark, source).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("unit", [None, r"\S+", r"\S+\s*", r"(?s).́?"])
def test_every_rank_is_found(unit):
    pattern = re.compile(unit) if unit else None
    for text in ("", " ", "a", "  two words ", prose(1, 700), "é\U0001f600\n" * 90):
        pieces = SkipList(text, pattern)
        ends = [match.end() for match in (pattern or re.compile("(?s).")).finditer(text)]
        assert pieces.n_units == len(ends)
        expected = [0, *ends[:-1], len(text)] if ends else [0]
        assert [pieces.offset(rank) for rank in range(len(ends) + 1)] == expected


def plain_fill_in_middle(key, text):
    draws = [int(sha256(f"1:{'' if key is None else key}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    text = text or ""
    n = len(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return key, n, "plain", None, None, text
    a, b = sorted(draw % (n + 1) for draw in draws[:2])
    if draws[3] % 100 < 20:
        return key, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark):
    rows = [*ODD, (9, "a <M> mark"), (10, "<P"), *((100 + k, prose(k, k % 7 * 9) + "<é\U0001f600>") for k in range(150))]
    made = fill_in_middle(table(spark, rows)).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in made), key=str) == sorted((plain_fill_in_middle(*row) for row in rows), key=str)
    assert sorted(r.restored for r in made) == sorted(text or "" for _, text in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(table(spark, [])).count() == 0


def test_fill_in_middle_report_on_stored_tables(spark):
    source = table_dir("odd")
    expected = set()
    for row in spark.read.parquet(f"{source}/documents.parquet").collect():
        *columns, output = plain_fill_in_middle(row.doc_id, row.text)
        expected.add((*columns, sha256(output.encode()).hexdigest(), sha256((row.text or "").encode()).hexdigest()))
    assert {tuple(row) for row in queries.fill_in_middle_texts(spark, source).collect()} == expected


def test_statistics_of_odd_texts(spark):
    rows = [(1, None), (2, " \n "), (3, "Ab  ab ab\nx9 #\nx9 #")]
    found = {r.doc_id: r.asDict() for r in quality.statistics(table(spark, rows)).collect()}
    assert all(found[1][name] == 0 for name in quality.STATISTICS if name != "distinct_line_share")
    assert found[2]["n_words"] == 0
    third = found[3]
    assert third["n_words"] == 7 and third["distinct_share"] == 4 / 7
    assert third["repeated_share"] == 1 / 7 and third["symbol_share"] == 2 / 19 and third["capital_share"] == 1 / 19
    assert third["distinct_line_share"] == 2 / 3


def test_rules_follow_the_printed_tree():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 1.5)
   If (feature 5 <= 1.0E-4)
    Predict: 0.0
   Else (feature 5 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0
"""
    assert quality.tree_rules(tree) == [
        "n_words <= 1.5D", "n_words <= 1.5D AND symbol_share <= 1.0E-4D", "n_words <= 1.5D AND symbol_share > 1.0E-4D", "n_words > 1.5D"]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(4, 1), (5, 1), (5, None), (None, 0)], 1.0), ([(4, 0)], 0.0)])
def test_quality_without_two_kinds_of_labels(spark, labels, score):
    measured = quality.statistics(table(spark, ODD))
    model = quality.fit(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = [r.s for r in measured.select(model.score().alias("s")).collect()]
    assert len(scores) == len(ODD) and all(abs(s - score) < 1e-9 for s in scores)


def test_quality_of_held_out_documents(spark):
    source = table_dir("sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, source).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
