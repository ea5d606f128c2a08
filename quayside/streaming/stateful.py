"""Stateful and positioned streaming jobs over topics: counts, latest state per user, windows,
and enrichment started from committed offsets or from a point in time.

Each job checkpoints its progress and state in the shared state folder; the
report functions run it to completion (``availableNow``) and read the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json_text as jt
from quayside.functions import members as m
from quayside.plans import stores
from quayside.session import configure, run_folder
from quayside.sources import tables, topics
from quayside.streaming import pipelines as sp


def _classified(records: DataFrame) -> DataFrame:
    text = jt.decode_utf8(F.col("value"))
    trimmed = jt.strip_json_space(text)
    return records.withColumn("status", jt.classify(text, trimmed, jt.wrapped_variant(trimmed)))


# ---------------------------------------------------------------- counts per hour


def status_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming counts per topic, hour of record time and parse status; late records still count.

    No watermark on record time drops records: the counting state is one row per
    (topic, hour, status), which grows with hours, not with records, and copies
    are dropped on arrival time. Each micro-batch rewrites the result table from
    the complete state.
    """
    configure(spark)
    base = run_folder(spark, "status_counts_hourly")
    records = topics.distinct_records_in_stream(sp.topic_dump_stream(spark, folder, None))
    counts = _classified(records).groupBy(
        "topic",
        F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz").alias("window_start"),
        "status",
    ).agg(F.count(F.lit(1)).alias("records"))
    target = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    sp.run_to_end(query)
    schema = "topic string, window_start timestamp_ntz, status string, records long"
    return spark.read.schema(schema).parquet(target)


# ---------------------------------------------------------------- latest action per user


def _actions(df: DataFrame) -> DataFrame:
    """Object messages with a usable user_id (string or integer text), string action and numeric time."""
    text = jt.strip_json_space(jt.decode_utf8(F.col("value")))
    df = df.withColumn("_text", text).withColumn("_payload", m.parse_object(F.col("_text")))
    p, t = F.col("_payload"), F.col("_text")
    return df.select(
        m.string_or_integer_text(p, "user_id").alias("user_id"),
        m.as_string(p, "action").alias("action"),
        m.as_double(p, "timestamp").alias("event_time"),
        "topic",
        "partition",
        "offset",
    ).where(F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("event_time").isNotNull())


def latest_action_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recent action by message time, kept as records stream in.

    The winner per user is the largest (timestamp, topic, partition, offset);
    ``max_by`` is combined map-side, so a hot user costs one row per task.
    Each micro-batch's changed users are merged into the state table, where an
    older record never replaces a newer one.
    """
    configure(spark)
    base = run_folder(spark, "latest_action_per_user")
    records = topics.distinct_records_in_stream(sp.topic_dump_stream(spark, folder, None))
    rank = F.struct("event_time", "topic", "partition", "offset")
    latest = _actions(records).groupBy("user_id").agg(
        F.max_by(F.struct("action", "event_time", "topic", "partition", "offset"), rank).alias("w")
    )
    table = f"{base}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("user_id", "w.*")
        target = f"{table}/batch={batch_id}"
        if batch_id > 0:
            previous = spark.read.parquet(f"{table}/batch={batch_id - 1}")
            changed = previous.unionByName(changed)
        best = changed.groupBy("user_id").agg(
            F.max_by(
                F.struct("action", "event_time", "topic", "partition", "offset"),
                F.struct("event_time", "topic", "partition", "offset"),
            ).alias("w")
        )
        best.select("user_id", "w.*").write.mode("overwrite").parquet(target)

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    sp.run_to_end(query)
    schema = "user_id string, action string, event_time double, topic string, partition int, offset long"
    if not query.lastProgress:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/batch={query.lastProgress['batchId']}")


# ---------------------------------------------------------------- windowed counts


def action_counts_windowed(
    spark: SparkSession,
    folder: str,
    window: str = "5 minutes",
    lateness: str = "10 minutes",
    state: str | None = None,
) -> DataFrame:
    """Actions per five-minute window of message time; messages later than the bound are ignored.

    The watermark trails the largest message time seen by ``lateness``; a window's state is
    dropped once the watermark passes its end. Each micro-batch writes the counts it changed, so
    windows that are still open are in the result with what they hold so far. With a ``state``
    folder, a later call goes on where the last one ended.
    """
    configure(spark)
    base = state or run_folder(spark, "action_counts_windowed")
    records = sp.topic_dump_stream(spark, folder, None)
    actions = _actions(records).withColumn(
        "message_time", F.timestamp_micros(F.round(F.col("event_time") * 1_000_000).cast("long"))
    )
    # One watermark on message time serves both stateful steps: copies of a record
    # share its message time, so de-duplication state expires with the windows.
    counts = (
        actions.withWatermark("message_time", lateness)
        .dropDuplicatesWithinWatermark(topics.POSITION)
        .groupBy(F.window("message_time", window).alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("actions"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "action",
            "actions",
        )
    )
    target = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    sp.run_to_end(query)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, action string, actions long"
    if not stores.is_directory(spark, target):
        return spark.createDataFrame([], schema)
    # A window's count only grows, so its largest value is its latest.
    written = spark.read.schema(schema).parquet(target)
    return written.groupBy("window_start", "window_end", "action").agg(F.max("actions").alias("actions"))


# ---------------------------------------------------------------- positioned starts


def start_offsets_from_commits(spark: SparkSession, folder: str, group: str, topic: str) -> DataFrame:
    """Per partition of the topic: the group's current commit, or the earliest offset when the
    group has none or its commit lies beyond the partition's end."""
    records = topics.distinct_records(
        tables.load(spark, folder, "topic_records").where(F.col("topic") == topic), ["topic", "partition", "offset"]
    )
    bounds = records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end")
    )
    commits = (
        tables.load(spark, folder, "committed_offsets")
        .where((F.col("group_id") == group) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("commit"))
    )
    start = F.when(
        F.col("commit").isNull() | (F.col("commit") > F.col("log_end")), F.col("first_offset")
    ).otherwise(F.col("commit"))
    return bounds.join(commits, "partition", "left").select("partition", start.alias("start_offset"))


def start_offsets_from_time(spark: SparkSession, folder: str, topic: str, start_time: str) -> DataFrame:
    """Per partition: the smallest offset whose record time is at or after ``start_time``."""
    records = tables.load(spark, folder, "topic_records").where(
        (F.col("topic") == topic) & (F.col("timestamp") >= F.lit(start_time).cast("timestamp_ntz"))
    )
    return records.groupBy("partition").agg(F.min("offset").alias("start_offset"))


def kafka_options_from(bootstrap_servers: str, topic: str, starts: DataFrame, **options) -> dict[str, str]:
    """Kafka source options that start a topic at the offsets of ``starts`` (one small row per partition).

    ``starts`` comes from :func:`start_offsets_from_commits`, or from :func:`start_offsets_from_time` where a
    dump of the topic is at hand; otherwise ``kafka_source_options`` takes a time itself.
    """
    offsets = {row["partition"]: row["start_offset"] for row in starts.collect()}
    return topics.kafka_source_options(bootstrap_servers, topic, starting_offsets=offsets, **options)


def enrich_from(spark: SparkSession, folder: str, topic: str, starts: DataFrame, job: str) -> DataFrame:
    """Run the enrichment stream over the records at or after each partition's start offset.

    ``starts`` has one row per partition of one topic, so joining it to the
    stream is a broadcast of a table bounded by the topic's partition count.
    """
    configure(spark)
    base = run_folder(spark, job)
    records = sp.topic_dump_stream(spark, folder, topic)
    positioned = records.join(F.broadcast(starts), "partition").where(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")
    settings = sp.EnrichmentSettings(source_topic=topic)
    sp.run_to_end(sp.start_enrichment(positioned, settings, f"{base}/sink", f"{base}/checkpoint"))
    return sp.sink_contents(spark, f"{base}/sink")


def resume_from_commits(
    spark: SparkSession, folder: str, group: str = "enrich-main", source_topic: str = "topic-a"
) -> DataFrame:
    """Enrichment of a topic restarted from a consumer group's latest committed offsets."""
    starts = start_offsets_from_commits(spark, folder, group, source_topic)
    return enrich_from(spark, folder, source_topic, starts, "resume_from_commits")


def replay_from_time(
    spark: SparkSession, folder: str, source_topic: str = "topic-a", start_time: str = "2026-02-05 00:00:00"
) -> DataFrame:
    """Enrichment of a topic re-run from a point in time, each partition from its first record at or after it."""
    starts = start_offsets_from_time(spark, folder, source_topic, start_time)
    return enrich_from(spark, folder, source_topic, starts, "replay_from_time")
