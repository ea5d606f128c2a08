"""Quality scores from an ensemble of short rules over text statistics.

Shallow trees are grown on labelled documents, every path through them becomes a rule such as
"few distinct words and many symbols", and a lasso logistic regression keeps the rules that
matter. The result is a column expression over the statistics: scoring needs no model server
and no shuffle, and the rules can be read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import free_name, let, stored


#: What rules may test. Shares are of the text's bytes; signs are ASCII punctuation other than ``.,;:``.
STATISTICS = (
    "log_length",
    "word_length",
    "distinct_words",
    "distinct_sentences",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "signs",
    "beyond_ascii",
)
_STOPS = np.frombuffer(b".,;:", dtype=np.uint8)
_SIGNS = np.frombuffer(b"!\"#$%&'()*+-/<=>?@[\\]^_`{|}~", dtype=np.uint8)


def statistics_of(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; null counts as empty."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size, words, sentences = max(1, int(counts.sum())), text.split(), text.split(".")
    return [
        math.log1p(len(text)),
        len(text) / max(1, len(words)),
        len(set(words)) / max(1, len(words)),
        len(set(sentences)) / len(sentences),
        math.log1p(len(text) / (1 + int(counts[10]))),
        float(counts[65:91].sum() / size),
        float(counts[48:58].sum() / size),
        float(counts[_STOPS].sum() / size),
        float(counts[_SIGNS].sum() / size),
        float(counts[128:].sum() / size),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics_of(text) for text in texts], dtype=object)


class Test(NamedTuple):
    statistic: int
    above: bool
    value: float


class RuleModel(NamedTuple):
    """Weighted rules, each a conjunction of tests on the statistics, and the bias they are added to."""

    rules: tuple[tuple[tuple[Test, ...], float], ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality; null texts count as empty."""
        return let(text_statistics(text), self._probability)

    def _probability(self, values: Column) -> Column:
        total = F.lit(self.bias)
        for tests, weight in self.rules:
            total = total + F.when(rule_holds(values, tests), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, strongest first."""
        ordered = sorted(self.rules, key=lambda rule: -abs(rule[1]))
        return [
            f"{weight:+.3f} if "
            + " and ".join(f"{STATISTICS[t.statistic]} {'>' if t.above else '<='} {t.value:.4g}" for t in tests)
            for tests, weight in ordered
        ]


def rule_holds(values: Column, tests: tuple[Test, ...]) -> Column:
    out = F.lit(True)
    for test in tests:
        value = values[test.statistic]
        out = out & (value > test.value if test.above else value <= test.value)
    return out


def _paths(node, tests: tuple[Test, ...] = ()) -> list[tuple[Test, ...]]:
    """Every path from the root of a fitted tree to a node below it, without tests that others imply."""
    tightest = {}
    for test in sorted(tests, key=lambda t: t.value if t.above else -t.value):
        tightest[test.statistic, test.above] = test
    own = [tuple(sorted(tightest.values()))] if tests else []
    if node.subtreeDepth() == 0:
        return own
    at, value = node.split().featureIndex(), node.split().threshold()
    left, right = Test(at, False, value), Test(at, True, value)
    return own + _paths(node.leftChild(), (*tests, left)) + _paths(node.rightChild(), (*tests, right))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.0005,
    seed: int = 7,
) -> RuleModel:
    """Learn rules from ``labels`` (``doc_id``, ``quality`` 1 or 0) over ``docs`` (``doc_id``, ``text``).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id. Rows
    with a null id or label are left out, and of repeated labels for one id the largest holds.
    Only the text's statistics are inputs. Without labels of both kinds the score is their
    share, or one half without any label.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    rows = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.withColumnRenamed("doc_id", "labelled_id")), F.col("doc_id") == F.col("labelled_id"))
        .select(F.col("quality").cast("double").alias("label"), text_statistics("text").alias("values")),
        "quality-sample",
    ).coalesce(1)  # a bounded sample; the fits make many short passes over it
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return RuleModel((), 0.0 if good == bad else 20.0 if good else -20.0)

    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", minInstancesPerNode=5)
    fitted = forest.fit(rows.select("label", array_to_vector("values").alias("features")))
    paths = sorted({path for tree in fitted.trees for path in _paths(tree._call_java("rootNode"))})
    held = F.array(*(rule_holds(F.col("values"), path).cast("double") for path in paths))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=40, tol=1e-4)
    weights = lasso.fit(rows.select("label", array_to_vector(held).alias("features")))
    rules = tuple((path, float(w)) for path, w in zip(paths, weights.coefficients, strict=True) if w)
    return RuleModel(rules, float(weights.intercept))


def good_documents(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns as they were."""
    name = free_name(docs, "_score")
    return docs.withColumn(name, model.score(docs["text"])).filter(F.col(name) >= threshold).drop(name)
