"""Reports on the raw records of source topics: positions, offsets, keys, sizes, parse status.

All take the session and the folder holding the tables. Aggregations group by
(topic, partition, ...) or (topic, key) with map-side partial aggregation, so a
hot key or partition is combined inside each task before the shuffle; top-k
reports rank inside hash buckets first, so no topic's keys meet in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions import json_text as jt
from quayside.operators.sequence import DEFAULT_BLOCK, with_previous
from quayside.sources import tables, topics

TOP_BUCKETS = 64


def _records(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return topics.distinct_records(tables.load(spark, folder, "topic_records"), columns)


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, spread: list[str]) -> DataFrame:
    """Rows ranked 1..k per group by ``order``: rank inside hash buckets of ``spread`` first, then
    rank the at most k-per-bucket candidates. Exact, and no group is sorted in a single task."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(TOP_BUCKETS))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


# ---------------------------------------------------------------- positions and offsets


def topic_source(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Records of a topic (default all) from the earliest, decoded to text as the jobs receive them."""
    records = tables.load(spark, folder, "topic_records")
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return topics.topic_source(topics.distinct_records(records, topics.ENRICH_COLUMNS))


def dedupe_producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Mark records whose key and value repeat the previous record of their partition.

    Keys and values are only compared, so their SHA-256 digests are shuffled and not their bytes.
    """
    digests = {name: F.unhex(F.sha2(name, 256)) for name in ("key", "value")}
    dump = tables.load(spark, folder, "topic_records").withColumns(digests)
    records = topics.distinct_records(dump, ["topic", "partition", "offset", "key", "value"])
    fingerprint = records.withColumn("_kv", F.struct("key", "value"))
    prev = with_previous(fingerprint, ["topic", "partition"], "offset", ["_kv"])
    is_retry = F.coalesce(F.col("prev__kv").eqNullSafe(F.col("_kv")) & F.col("prev_offset").isNotNull(), F.lit(False))
    return prev.select("topic", "partition", "offset", is_retry.alias("is_retry"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest offset of each partition."""
    offsets = _records(spark, folder, ["topic", "partition", "offset"])
    prev = with_previous(offsets, ["topic", "partition"], "offset", [])
    gaps = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


COMPACTED_KEY = ["topic", "partition", "key"]


def latest_per_key(records: DataFrame) -> DataFrame:
    """The record with the largest offset per (topic, partition, key), tombstones included.

    ``max_by`` combines map-side, so a hot key costs one row per task before the shuffle.
    """
    latest = (
        records.where(F.col("key").isNotNull())
        .groupBy(*COMPACTED_KEY)
        .agg(F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("w"))
    )
    return latest.select(
        *COMPACTED_KEY,
        F.col("w.offset").alias("offset"),
        F.col("w.value").alias("value"),
        F.col("w.timestamp").alias("record_time"),
    )


def compact_into(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Upsert the latest value per key into a compacted key-value store; a tombstone deletes its key."""
    from quayside.plans import stores

    path = stores.upsert(
        spark,
        table,
        latest_per_key(records),
        COMPACTED_KEY,
        newest_first=[F.col("offset")],
        deleted=F.col("value").isNull(),
    )
    return spark.read.parquet(path)


def compact_topic_by_key(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Latest value per (topic, partition, key) as a compacted topic keeps it; tombstones delete.

    The result is merged into ``table``, or into a new one.
    """
    from quayside.session import run_folder

    records = _records(spark, folder, ["topic", "partition", "offset", "key", "value", "timestamp"])
    table = table or f"{run_folder(spark, 'compact_topic_by_key')}/compacted"
    return compact_into(spark, table, records).select(
        "topic", "partition", "key", "offset", "value", "record_time"
    )


def _current_commits(commits: DataFrame) -> DataFrame:
    """The current commit of each (group, topic, partition): latest commit_time, ties the larger offset."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset")).alias(
            "current_offset"
        )
    )


def _partition_bounds(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("log_end"),
        F.count(F.lit(1)).alias("records"),
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group is behind on each partition it has committed to."""
    commits = _current_commits(tables.load(spark, folder, "committed_offsets"))
    records = _records(spark, folder, ["topic", "partition", "offset"])
    blocked = records.withColumn("block", _offset_block(F.col("offset")))
    bounds = _partition_bounds(records)
    state = commits.join(bounds, ["topic", "partition"], "left")
    out_of_range = F.coalesce(
        (F.col("current_offset") > F.col("log_end")) | (F.col("current_offset") < F.col("first_offset")),
        F.lit(False),
    )
    state = state.withColumn("out_of_range", out_of_range)
    # Whole blocks past the commit count by their totals; only the block that holds the commit is
    # looked at record by record, so a hot partition is never joined as a whole.
    blocks = blocked.groupBy("topic", "partition", "block").agg(F.count(F.lit(1)).alias("held"))
    group = ["group_id", "topic", "partition"]
    from_block = F.when(F.col("out_of_range"), F.lit(None)).otherwise(_offset_block(F.col("current_offset")))
    ranges = state.select(*group, "current_offset", from_block.alias("from_block"))
    later = (
        ranges.join(blocks, ["topic", "partition"])
        .where(F.col("from_block").isNull() | (F.col("block") > F.col("from_block")))
        .select(*group, "held")
    )
    inside = (
        ranges.withColumnRenamed("from_block", "block")
        .join(blocked, ["topic", "partition", "block"])
        .where(F.col("offset") >= F.col("current_offset"))
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("held"))
    )
    behind = later.unionByName(inside).groupBy(*group).agg(F.sum("held").alias("lag"))
    lag = F.coalesce(F.col("lag"), F.lit(0)).cast("long").alias("lag")
    return state.join(behind, group, "left").select(*group, "current_offset", "log_end", "out_of_range", lag)


def _offset_block(offset: Column) -> Column:
    return F.floor(offset / F.lit(DEFAULT_BLOCK))


def next_commits(spark: SparkSession, folder: str, group: str) -> DataFrame:
    """Per partition present: the offset to commit after processing everything, and the group's
    current commit (null when it has none)."""
    records = tables.load(spark, folder, "topic_records")  # copies don't change the largest offset
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    commits = tables.load(spark, folder, "committed_offsets").where(F.col("group_id") == group)
    current = _current_commits(commits).select(
        "topic", "partition", F.col("current_offset").alias("previous_offset")
    )
    return ends.join(current, ["topic", "partition"], "left").select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset", "previous_offset"
    )


def store_commits(spark: SparkSession, store: str, commits: DataFrame) -> str:
    """Upsert commits into a group offset store keyed by (group_id, topic, partition)."""
    from quayside.plans import stores

    now = F.current_timestamp().cast("timestamp_ntz")
    rows = commits.select("group_id", "topic", "partition", "committed_offset", now.alias("commit_time"))
    return stores.upsert(spark, store, rows, ["group_id", "topic", "partition"])


def commit_progress(
    spark: SparkSession, folder: str, group: str = "enrich-main", store: str | None = None
) -> DataFrame:
    """Offsets a group should commit after processing everything, upserted into the offset store ``store``.

    Without a ``store`` the run makes one of its own.
    """
    from quayside.session import run_folder

    commits = next_commits(spark, folder, group)
    store_commits(spark, store or f"{run_folder(spark, 'commit_progress')}/offsets", commits)
    return commits


# ---------------------------------------------------------------- bytes and status


def invalid_utf8_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value bytes are not well-formed UTF-8, with the first bad byte position."""
    records = _records(spark, folder, ["topic", "partition", "offset", "value"])
    invalid = records.where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    return invalid.select(
        "topic",
        "partition",
        "offset",
        jt.first_ill_formed_byte(F.col("value")).alias("first_bad_byte"),
        F.octet_length("value").cast("long").alias("value_bytes"),
    )


def status_counts_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic partition and parse status."""
    records = _records(spark, folder, ["topic", "partition", "offset", "value"])
    text = jt.decode_utf8(F.col("value"))
    trimmed = jt.strip_json_space(text)
    status = jt.classify(text, trimmed, jt.wrapped_variant(trimmed))
    return records.groupBy("topic", "partition", status.alias("status")).agg(
        F.count(F.lit(1)).alias("records")
    )


def partition_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic partition and minute of record time."""
    records = _records(spark, folder, ["topic", "partition", "offset", "timestamp", "key", "value"])
    return records.groupBy(
        "topic", "partition", F.date_trunc("minute", F.col("timestamp")).alias("minute")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.sum(F.coalesce(F.octet_length("key"), F.lit(0))).cast("long").alias("key_bytes"),
    ).withColumn("minute", F.col("minute").cast("timestamp_ntz"))


def _key_counts(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Records per topic and key, null keys left out, and per topic (``topic_records``, null keys included)."""
    records = _records(spark, folder, ["topic", "partition", "offset", "key"])
    counts = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias(name))
    totals = counts.groupBy("topic").agg(F.sum(name).alias("topic_records"))
    return counts.where(F.col("key").isNotNull()), totals


def hot_keys_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent message keys of each topic and their share of the topic's records."""
    counts, totals = _key_counts(spark, folder, "records")
    top = top_k_per_group(counts, ["topic"], [F.col("records").desc(), F.col("key").asc()], k, ["key"])
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def largest_messages(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k largest values of each topic in bytes."""
    records = _records(spark, folder, ["topic", "partition", "offset", "value"])
    sized = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.octet_length("value").cast("long").alias("value_bytes")
    )
    order = [F.col("value_bytes").desc(), F.col("partition").asc(), F.col("offset").asc()]
    top = top_k_per_group(sized, ["topic"], order, k, ["partition", "offset"])
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "partition", "offset", "value_bytes")


def heavy_keys_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records (null keys count in the total).

    Each task keeps a fixed number of counters per topic, merged afterwards, so memory doesn't grow
    with the number of keys. Counts are never too low, and too high by less than a twentieth of
    ``share`` of the topic's records: no heavy key is missed.
    """
    counters = 1 << math.ceil(math.log2(70 / share))  # the sketch errs by at most 3.5 / counters
    records = _records(spark, folder, ["topic", "partition", "offset", "key"])
    sketched = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("topic_records"),
        F.expr(f"approx_top_k(hex(key), {math.ceil(2 / share)}, {counters}) FILTER (WHERE key IS NOT NULL)").alias("keys"),
    )
    return (
        sketched.select("topic", "topic_records", F.inline("keys"))
        .where(F.col("count") >= F.lit(share) * F.col("topic_records"))
        .select("topic", F.unhex("item").alias("key"), F.col("count").alias("est_records"))
    )


def size_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile, and exact maximum of value size per topic."""
    records = _records(spark, folder, ["topic", "partition", "offset", "value"])
    size = F.octet_length("value").cast("long")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"), F.max(size).alias("max_bytes"))
        .select(
            "topic",
            "records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "max_bytes",
        )
    )


def error_spike_detection(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Hourly share of records that become error records per topic, against the topic's normal share.

    The baseline is the topic's pooled error share over all hours; an hour is a
    spike when its share exceeds the baseline by more than ``threshold`` binomial
    standard deviations for its record count.
    """
    records = _records(spark, folder, ["topic", "partition", "offset", "timestamp", "value"])
    text = jt.decode_utf8(F.col("value"))
    trimmed = jt.strip_json_space(text)
    status = jt.classify(text, trimmed, jt.wrapped_variant(trimmed))
    hourly = records.groupBy(
        "topic", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(status != jt.STATUS_OBJECT).alias("error_records"),
    )
    topic_window = Window.partitionBy("topic")
    baseline = F.sum("error_records").over(topic_window) / F.sum("records").over(topic_window)
    scored = hourly.withColumn("share", F.col("error_records") / F.col("records")).withColumn(
        "baseline_share", baseline
    )
    spread = F.sqrt(F.col("baseline_share") * (1 - F.col("baseline_share")) / F.col("records"))
    z = F.when(spread > 0, (F.col("share") - F.col("baseline_share")) / spread)
    return scored.withColumn("z_score", z).withColumn(
        "is_spike",
        F.coalesce(F.col("z_score") > threshold, F.lit(False)),
    )


# ---------------------------------------------------------------- archive

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "headers", "day"]


def archive_schema() -> T.StructType:
    return T.StructType(list(topics.RECORD_SCHEMA.fields) + [T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with its declared schema (partition values are not type-guessed)."""
    return spark.read.schema(archive_schema()).parquet(archive_path).select(*ARCHIVE_COLUMNS)


def archive_records(spark: SparkSession, records: DataFrame, archive_path: str) -> None:
    """Append the records not yet in the archive, partitioned by topic and UTC day of record time.

    The anti-join also matches on the day, the archive's partition column, so
    dynamic partition pruning can skip archive days the new extract does not touch.
    """
    incoming = topics.distinct_records(records, topics.RECORD_SCHEMA.fieldNames())
    incoming = incoming.withColumn("day", F.to_date("timestamp"))
    if _exists(spark, archive_path):
        existing = read_archive(spark, archive_path).select(*topics.POSITION, "day")
        incoming = incoming.join(existing, [*topics.POSITION, "day"], "left_anti")
    # At most eight files for a topic and day, however many tasks there are; a hot topic is still split.
    slices = F.pmod(F.xxhash64("partition", "offset"), F.lit(8))
    dealt = incoming.select(*ARCHIVE_COLUMNS).repartition("topic", "day", slices)
    dealt.write.mode("append").partitionBy("topic", "day").parquet(archive_path)


def _exists(spark: SparkSession, path: str) -> bool:
    from quayside.plans import stores

    return stores.path_exists(spark, path)


def archive_topic(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Land the topic dump in an archive partitioned by topic and day, once per record.

    A run on an ``archive`` that exists adds only records it lacks; by default a new one is made.
    """
    from quayside.session import run_folder

    path = archive or f"{run_folder(spark, 'archive_topic')}/archive"
    archive_records(spark, tables.load(spark, folder, "topic_records"), path)
    return read_archive(spark, path)


# ---------------------------------------------------------------- payload profiles


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is one JSON object, with ``text`` and the parsed ``payload``."""
    from quayside.functions import members as m

    df = _records(spark, folder, ["topic", "partition", "offset", "timestamp", "value"])
    text = jt.strip_json_space(jt.decode_utf8(F.col("value")))
    df = df.withColumn("text", text).withColumn("payload", m.parse_object(F.col("text")))
    return df.where(F.col("payload").isNotNull())


def distinct_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per topic and UTC day (HyperLogLog++), with the exact record count."""
    from quayside.functions import members as m

    df = _objects(spark, folder)
    user = m.string_or_integer_text(F.col("payload"), "user_id")
    return (
        df.select("topic", F.to_date("timestamp").alias("day"), user.alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("topic", "day")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users"),
            F.count(F.lit(1)).alias("exact_records"),
        )
    )


def late_payloads(spark: SparkSession, folder: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Messages whose own timestamp lags their record time by more than the threshold."""
    from quayside.functions import members as m

    df = _objects(spark, folder)
    payload_time = m.as_double(F.col("payload"), "timestamp")
    record_seconds = F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(1_000_000)
    return (
        df.select("topic", "partition", "offset", payload_time.alias("payload_time"), record_seconds.alias("_rs"))
        .where(F.col("payload_time").isNotNull())
        .withColumn("lateness_seconds", F.col("_rs") - F.col("payload_time"))
        .where(F.col("lateness_seconds") > threshold_seconds)
        .drop("_rs")
    )


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, top-level key) of object messages, with the member's JSON type."""
    from quayside.functions import members as m

    df = _objects(spark, folder)
    exploded = df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.explode(m.top_level_members(F.col("payload"))).alias("field", "v"),
    )
    return exploded.withColumn("json_type", m.kind(F.col("v"))).drop("v")


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level fields each topic's messages carry, with which JSON types, and how often."""
    fields = _fields(spark, folder)
    totals = _objects(spark, folder).groupBy("topic").agg(F.count(F.lit(1)).alias("objects"))
    counts = fields.groupBy("topic", "field", "json_type").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(totals, "topic").select(
        "topic", "field", "json_type", "records", (F.col("records") / F.col("objects")).alias("share")
    )


def schema_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and day, the top-level fields seen and whether each is new since earlier days."""
    fields = _fields(spark, folder).withColumn("day", F.to_date("timestamp"))
    daily = fields.groupBy("topic", "day", "field").agg(F.count(F.lit(1)).alias("records"))
    first_seen = Window.partitionBy("topic", "field")
    return daily.withColumn("is_new", F.col("day") == F.min("day").over(first_seen))


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the tables as views named after them, stating what the reports
# above return; the tests compare each report with its statement.

RECORDS_AND_BYTES_PER_PARTITION_MINUTE = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_records)
SELECT topic, partition, date_trunc('minute', timestamp) AS minute, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS value_bytes,
       sum(coalesce(octet_length(key), 0)) AS key_bytes
FROM r GROUP BY ALL
"""

MISSING_OFFSET_RUNS = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
l AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

CURRENT_COMMITS = """
SELECT group_id, topic, partition, committed_offset AS current_offset
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                   ORDER BY commit_time DESC, committed_offset DESC) AS rn
      FROM committed_offsets)
WHERE rn = 1
"""

LAG_PER_GROUP_PARTITION = f"""
WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
b AS (SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS log_end FROM r GROUP BY ALL),
c AS ({CURRENT_COMMITS}),
s AS (SELECT c.*, b.log_end,
             coalesce(c.current_offset > b.log_end OR c.current_offset < b.first_offset, false) AS out_of_range
      FROM c LEFT JOIN b USING (topic, partition))
SELECT s.group_id, s.topic, s.partition, s.current_offset, s.log_end, s.out_of_range,
       (SELECT count(*) FROM r WHERE r.topic = s.topic AND r.partition = s.partition
          AND (s.out_of_range OR r."offset" >= s.current_offset)) AS lag
FROM s
"""

NEXT_COMMITS_OF_MAIN_GROUP = f"""
WITH r AS (SELECT topic, partition, max("offset") + 1 AS committed_offset FROM topic_records GROUP BY ALL),
c AS ({CURRENT_COMMITS})
SELECT 'enrich-main' AS group_id, r.topic, r.partition, r.committed_offset, c.current_offset AS previous_offset
FROM r LEFT JOIN (SELECT * FROM c WHERE group_id = 'enrich-main') c USING (topic, partition)
"""

TOP_TEN_KEYS_PER_TOPIC = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records),
t AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT ranked.topic, rank, key, records, records / n AS share
FROM ranked JOIN t USING (topic) WHERE rank <= 10
"""

TWENTY_LARGEST_VALUES_PER_TOPIC = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", octet_length(value) AS value_bytes
           FROM topic_records WHERE value IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY value_bytes DESC, partition, "offset") AS rank
           FROM r)
SELECT topic, rank, partition, "offset", value_bytes FROM ranked WHERE rank <= 20
"""

RETRY_OF_PREVIOUS_RECORD = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value FROM topic_records),
l AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("offset") OVER w AS po
      FROM r WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, "offset",
       coalesce(po IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv, false) AS is_retry
FROM l
"""

LATEST_VALUE_PER_KEY = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_records WHERE key IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, partition, key, "offset", value, timestamp AS record_time FROM w WHERE rn = 1 AND value IS NOT NULL
"""
