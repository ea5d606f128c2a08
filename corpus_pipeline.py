"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, and its result is written to the shared
folder before the next begins, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import decontamination, line_dedup, packing, quality, simhash
from quayside.llm.common import stored
from quayside.sources.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the stored labels, accepts."""
    model = quality.fit_quality(docs, load(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model, threshold=0.3)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle=4, radius=4)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_benchmark(docs, load(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences ready for training."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), stage.__name__)
    return docs
