"""Text quality by a sparse ensemble of rules over statistics of a text.

Small trees, grown on labelled documents, split them by statistics such as the
share of symbols. Every path from a root becomes a rule, a conjunction of
comparisons. A lasso logistic regression over the rules leaves few of them with
a weight. The rules are SQL predicates, so a score is one Spark expression over
the statistics, and the model can be read and edited.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import broadcast_if_small, saved

SAMPLE_ROWS = 100_000
TREES, DEPTH, LASSO = 20, 3, 0.002

STATISTICS = ("n_words", "word_chars", "letter_share", "capital_share", "digit_share", "symbol_share", "distinct_share",
              "repeated_share", "distinct_line_share")
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)")


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``STATISTICS`` of every whole text.

    Words are runs of anything but white space. Shares are of code points,
    words or lines, and 0 for a null or empty text. A word is repeated if it
    equals the one before it.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = docs.select(F.col(id_col), text.alias("text"), F.filter(F.split(text, r"\s+"), lambda w: w != "").alias("words"))

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def chars(pattern: str) -> Column:
        return share(F.regexp_count("text", F.lit(pattern)), F.length("text"))

    lines = F.split("text", "\n")
    again = F.filter("words", lambda word, at: word == F.get("words", at - 1))
    n_words = F.size("words")
    return words.select(
        id_col, n_words.cast("double").alias("n_words"), share(F.length("text"), n_words).alias("word_chars"),
        chars(r"\p{L}").alias("letter_share"), chars(r"\p{Lu}").alias("capital_share"), chars(r"\p{Nd}").alias("digit_share"),
        chars(r"""[^\p{L}\p{M}\p{N}\s.,;:?'"()-]""").alias("symbol_share"),
        share(F.size(F.array_distinct("words")), n_words).alias("distinct_share"),
        share(F.size(again), n_words).alias("repeated_share"),
        share(F.size(F.array_distinct(lines)), F.size(lines)).alias("distinct_line_share"))


@dataclass
class RuleEnsemble:
    """Weights of rules, which are SQL predicates over the statistics, and the constant."""

    weights: dict[str, float]
    bias: float

    def score(self) -> Column:
        """The probability of label 1, as an expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str) -> list[str]:
    """The conditions on the way to every node of a printed decision tree, as predicates."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := _CONDITION.match(line):
            indent, feature, sign, limit = found.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), f"{STATISTICS[int(feature)]} {sign} {limit}D"))
            rules.append(" AND ".join(condition for _, condition in path))
    return rules


def fit(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Learn from about ``sample_rows`` of the labels, chosen by a hash of their id.

    ``measured`` has the statistics of documents, ``labels`` an id and a 0/1
    label; rows without either are left out. If all labelled documents have one
    label, or there are none, the model has no rules and scores every text
    with the share of label 1, or 0.5.
    """
    known = labels.select(id_col, F.col(label_col).cast("double").alias("label")).dropna()
    share = sample_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = saved(measured.join(broadcast_if_small(known), id_col)
                 .select("label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features")), 4)
    found = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(found) < 2:
        return RuleEnsemble({}, 0.0 if not found else 35.0 if 1.0 in found else -35.0)

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=5).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        rules = ["n_words > 0D"]
    holds = F.array(*(F.expr(rule).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(
        rows.select("label", array_to_vector(holds).alias("features")))
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients, strict=True) if weight}
    return RuleEnsemble(weights, float(lasso.intercept))
