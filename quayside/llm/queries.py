"""The corpus operators applied to the stored tables, each a function of the session and their folder.

Every function reads its whole table and reports compact results, such as checksums and counts,
that are easy to compare between runs; the operators themselves return texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    conversation_repair,
    decontamination,
    embedding_dedup,
    lexical_search,
    licences,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    site_style,
    url_rules,
)
from quayside.sources.tables import load

#: The crawl policy: host, path prefix and verdict.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    texts = site_style.extract_text(load(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and which items they come from."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, load(spark, folder, "benchmark")).select("doc_id", "hits.*")
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl policy allows each page's URL, and by which rule."""
    values = F.array(
        *(F.struct(*(F.lit(x).alias(name) for x, name in zip(rule, ("host", "path", "verdict"), strict=True))) for rule in CRAWL_RULES)
    )
    return url_rules.judge_urls(load(spark, folder, "pages"), spark.range(1).select(F.inline(values)))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = load(spark, folder, "documents")
    return licences.find_licences(docs, licences.fit_licences(licences.paragraphs_of(docs)))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards, their positions there, and where they go once a ninth is added."""
    shards = sharding.even_tree(regions=2, racks=2, shards=2)
    placed = sharding.shard_documents(load(spark, folder, "documents"), shards, sharding.with_new_region(shards))
    return placed.withColumn("law", F.lit("key"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings; the smallest id of each group is kept."""
    groups = embedding_dedup.embedding_groups(load(spark, folder, "embeddings"), threshold=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training to measure accuracy."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a checksum of every document after lines repeated across documents are dropped."""
    cut = line_dedup.drop_repeated_lines(load(spark, folder, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return cut.select(
        "doc_id",
        F.col("lines.total").alias("n_lines"),
        F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Layout and checksums of the training sequences of all documents."""
    return packing.pack_documents(load(spark, folder, "documents"), capacity=1024, with_ids=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(load(spark, folder, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that hold each benchmark item's terms best."""
    return lexical_search.search(load(spark, folder, "documents"), load(spark, folder, "benchmark"), k=10)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a checksum of the repaired turns.

    ``conversations`` holds the ids to report in ``conv_id``; those without turns have zeros, no
    edits and the checksum of an empty text.
    """
    plans, repaired = conversation_repair.repair(turns)
    checked = plans.join(conversation_repair.checksums(repaired).withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    ids = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    both = ids.join(checked, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return both.select(
        F.col("wanted").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
