"""Reports on sink topics: what the enrichment service (or an earlier deployment) wrote.

Sink values are JSON objects written by the service: enriched messages or error
records. Each report parses the value once into a variant and reads typed
top-level members from it.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quayside.functions import json_text as jt
from quayside.functions import members as m
from quayside.operators import enrich as en
from quayside.sources import tables, topics

def sink_messages(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Sink records, one per position, with ``text`` and ``payload`` (variant; null unless an object)."""
    records = topics.distinct_records(tables.load(spark, folder, "sink_records"), columns)
    text = F.col("value").cast("string")
    return records.withColumn("text", F.make_valid_utf8(text)).withColumn("payload", m.parse_object(F.col("text")))


def _enrichment_type(payload: Column) -> Column:
    return m.as_string(payload, "enrichment_type")


def read_enriched_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Sink records as a typed table of their metadata, enriched messages told from error records."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "value"])
    p, t = F.col("payload"), F.col("text")
    etype = _enrichment_type(p)
    type_kind = m.kind(m.member(p, "enrichment_type"))
    kind = (
        F.when(p.isNull() | type_kind.isNull() | (type_kind == "null"), F.lit("other"))
        .when(F.coalesce(etype == en.ERROR_TYPE, F.lit(False)), F.lit("error"))
        .otherwise(F.lit("enriched"))
    )
    return df.select(
        "topic",
        "partition",
        "offset",
        kind.alias("kind"),
        m.as_text(p, t, "message_id").alias("message_id"),
        m.as_string(p, "processed_at").alias("processed_at"),
        m.as_long(p, "processing_timestamp").alias("processing_timestamp"),
        m.as_string(p, "source_topic").alias("source_topic"),
        m.as_string(p, "destination_topic").alias("destination_topic"),
        m.as_string(p, "enrichment_version").alias("enrichment_version"),
        etype.alias("enrichment_type"),
        m.as_long(p, "original_message_size").alias("original_message_size"),
        m.as_long(p, "enriched_message_size").alias("enriched_message_size"),
        m.as_string(p, "processing_node").alias("processing_node"),
        m.as_string(p, "error_details").alias("error_details"),
    )


def verify_enriched_output(spark: SparkSession, folder: str) -> DataFrame:
    """Check every enriched sink message against the service's output rules."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "value"])
    p, t = F.col("payload"), F.col("text")
    etype = _enrichment_type(p)
    df = df.where(p.isNotNull() & ~F.coalesce(etype == en.ERROR_TYPE, F.lit(False)))

    def check(name: str, failed: Column) -> Column:
        return F.when(F.coalesce(failed, F.lit(True)), F.lit(name))

    checks = [
        check(f"missing_{f}", F.coalesce(m.kind(m.member(p, f)) == "null", F.lit(True)))
        for f in en.ENRICHMENT_FIELDS
    ]
    original = m.as_long(p, "original_message_size")
    enriched = m.as_long(p, "enriched_message_size")
    checks += [
        check("wrong_destination", ~m.as_string(p, "destination_topic").eqNullSafe(F.col("topic"))),
        check("wrong_version", ~m.as_string(p, "enrichment_version").eqNullSafe(F.lit(en.ENRICHMENT_VERSION))),
        check("wrong_type", ~etype.eqNullSafe(F.lit(en.ENRICHMENT_TYPE))),
        check("bad_original_size", ~(original > 0)),
        check("size_not_larger", ~(enriched > original)),
    ]
    failures = F.array_sort(F.filter(F.array(*checks), lambda c: c.isNotNull()))
    return df.select(
        "topic", "partition", "offset", (F.size(failures) == 0).alias("passed"), failures.alias("failures")
    )


def duplicate_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids carried by more than one sink record."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "value"])
    ids = df.select("topic", "value", m.as_string(F.col("payload"), "message_id").alias("message_id"))
    return (
        ids.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_distinct("topic").alias("topics"),
        )
        .where(F.col("records") >= 2)
    )


def dedupe_sink_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, value): the first delivery and how many copies were delivered."""
    records = topics.distinct_records(
        tables.load(spark, folder, "sink_records"), ["topic", "partition", "offset", "timestamp", "value"]
    )
    first = F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("partition", "offset"))
    return (
        records.groupBy("topic", "value")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select(
            "topic",
            F.col("f.partition").alias("partition"),
            F.col("f.offset").alias("offset"),
            F.col("f.timestamp").alias("first_time"),
            "copies",
        )
    )


def error_details_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Error records on the sink topics counted by source topic and reason."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "value"])
    p = F.col("payload")
    return (
        df.where(_enrichment_type(p) == en.ERROR_TYPE)
        .groupBy(
            "topic",
            m.as_text(p, F.col("text"), "source_topic").alias("source_topic"),
            m.as_text(p, F.col("text"), "error_details").alias("error_details"),
        )
        .agg(F.count(F.lit(1)).alias("records"))
    )


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sink messages per day by enrichment version, type and processing node."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "timestamp", "value"])
    p = F.col("payload")
    return (
        df.where(p.isNotNull())
        .groupBy(
            "topic",
            F.to_date("timestamp").alias("day"),
            m.as_text(p, F.col("text"), "enrichment_version").alias("enrichment_version"),
            m.as_text(p, F.col("text"), "enrichment_type").alias("enrichment_type"),
            m.as_text(p, F.col("text"), "processing_node").alias("processing_node"),
        )
        .agg(F.count(F.lit(1)).alias("records"))
    )


ADDED_FIELDS = tuple(en.ENRICHMENT_FIELDS)


@pandas_udf(T.LongType())
def _size_without_enrichment(texts: pd.Series) -> pd.Series:
    """Canonical length of each object with the enrichment members removed (null stays null)."""

    def size(text):
        if text is None:
            return None
        obj = json.loads(text)
        for name in ADDED_FIELDS:
            obj.pop(name, None)
        return len(json.dumps(obj))

    return texts.map(size).astype("Int64")


def _scalar_length(payload: Column, text: Column, name: str) -> Column:
    """Canonical length of a top-level member's value when it is a string, integer, boolean or
    null; null when it is absent or needs the exact measure (fractions, objects, arrays)."""
    value = m.member(payload, name)
    kind = m.kind(value)
    raw = F.get_json_object(text, f"$.{name}")
    return (
        F.when(kind == "string", jt.json_string_length(F.try_variant_get(value, "$", "string")))
        .when(kind == "null", F.lit(4))
        .when(kind == "boolean", F.when(F.try_variant_get(value, "$", "boolean"), F.lit(4)).otherwise(F.lit(5)))
        .when((kind == "number") & raw.rlike(r"^-?(0|[1-9][0-9]*)$") & (raw != "-0"), F.length(raw))
    )


def size_without_enrichment(payload: Column, text: Column) -> Column:
    """Canonical length of the message with the ten enrichment members removed.

    Computed from the text: the whole message's canonical length minus, for each
    enrichment member present, its name, value and separator (an object left with no
    member is ``{}``). Messages this cannot measure exactly (repeated keys, non-canonical
    spelling, members holding fractions, objects or arrays) are measured by a small
    Python helper instead.
    """
    trimmed = jt.strip_json_space(text)
    structure = jt.structure_text(trimmed)
    keys = F.json_object_keys(trimmed)
    present = [F.array_contains(keys, name) for name in ADDED_FIELDS]
    lengths = [_scalar_length(payload, trimmed, name) for name in ADDED_FIELDS]
    removed = sum(
        (F.when(p, F.lit(len(name) + 6) + n).otherwise(F.lit(0)) for p, n, name in zip(present, lengths, ADDED_FIELDS)),
        F.lit(0),
    )
    kept = F.size(keys) - sum((F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in present), F.lit(0))
    unmeasured = F.lit(False)
    for p, n in zip(present, lengths):
        unmeasured = unmeasured | (p & n.isNull())
    exact = (
        (F.size(keys) != F.size(F.array_distinct(keys)))
        | unmeasured
        | jt.has_noncanonical_escape(trimmed)
        | ~jt.numbers_are_canonical(structure)
        | jt.has_nested_repeated_key(structure, payload)
    )
    formula = F.when(kept == 0, F.lit(2)).otherwise(jt.canonical_size(trimmed, structure) - removed)
    return F.when(exact, _size_without_enrichment(F.when(exact, text))).otherwise(formula).cast("long")


def sink_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the original size of each enriched sink message and compare with the reported one."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "value"])
    p, t = F.col("payload"), F.col("text")
    df = df.where(_enrichment_type(p) == en.ENRICHMENT_TYPE)
    reported = m.as_long(p, "original_message_size")
    return df.select(
        "topic",
        "partition",
        "offset",
        size_without_enrichment(p, t).alias("expected_original_size"),
        reported.alias("reported_original_size"),
    ).withColumn(
        "matches",
        F.coalesce(F.col("expected_original_size") == F.col("reported_original_size"), F.lit(False)),
    )


def sink_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of sink append time minus enrichment time, per sink topic."""
    df = sink_messages(spark, folder, ["topic", "partition", "offset", "timestamp", "value"])
    p, t = F.col("payload"), F.col("text")
    stamped = m.as_long(p, "processing_timestamp")
    from quayside.functions import clock as clk

    delay = clk.processing_timestamp(F.col("timestamp")) - stamped
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        df.where(stamped.isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per enabled route and hour: records into the source topic versus records on its sink topic."""
    routes = tables.load(spark, folder, "topic_routes").where(F.col("enabled")).select(
        "route_id", "source_topic", "sink_topic"
    )
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz").alias("hour")
    source = (
        topics.distinct_records(
            tables.load(spark, folder, "topic_records"), ["topic", "partition", "offset", "timestamp"]
        )
        .groupBy("topic", hour)
        .agg(F.count(F.lit(1)).alias("source_records"))
    )
    sink = (
        topics.distinct_records(
            tables.load(spark, folder, "sink_records"), ["topic", "partition", "offset", "timestamp", "value"]
        )
        .groupBy("topic", hour)
        .agg(
            F.count(F.lit(1)).alias("sink_records"),
            F.count_distinct("value").alias("sink_distinct"),
        )
    )
    src = routes.join(source, routes.source_topic == source.topic).select("route_id", "hour", "source_records")
    snk = routes.join(sink, routes.sink_topic == sink.topic).select("route_id", "hour", "sink_records", "sink_distinct")
    both = src.join(snk, ["route_id", "hour"], "full")
    return both.select(
        "route_id",
        "hour",
        F.coalesce("source_records", F.lit(0)).alias("source_records"),
        F.coalesce("sink_records", F.lit(0)).alias("sink_records"),
        F.coalesce("sink_distinct", F.lit(0)).alias("sink_distinct"),
        (F.coalesce("source_records", F.lit(0)) - F.coalesce("sink_records", F.lit(0))).alias("difference"),
    )


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the tables as views named after them, stating what the reports
# above return; the tests compare each report with its statement.

FIRST_DELIVERY_PER_SINK_MESSAGE = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM sink_records),
g AS (SELECT *, count(*) OVER (PARTITION BY topic, value) AS copies,
             row_number() OVER (PARTITION BY topic, value ORDER BY partition, "offset") AS rn
      FROM r)
SELECT topic, partition, "offset", timestamp AS first_time, copies FROM g WHERE rn = 1
"""

SOURCE_AND_SINK_RECORDS_PER_ROUTE_HOUR = """
WITH routes AS (SELECT route_id, source_topic, sink_topic FROM topic_routes WHERE enabled),
src AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
snk AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM sink_records),
s AS (SELECT route_id, date_trunc('hour', timestamp) AS hour, count(*) AS source_records
      FROM routes JOIN src ON src.topic = routes.source_topic GROUP BY ALL),
k AS (SELECT route_id, date_trunc('hour', timestamp) AS hour, count(*) AS sink_records,
             count(DISTINCT value) AS sink_distinct
      FROM routes JOIN snk ON snk.topic = routes.sink_topic GROUP BY ALL)
SELECT route_id, hour, coalesce(source_records, 0) AS source_records, coalesce(sink_records, 0) AS sink_records,
       coalesce(sink_distinct, 0) AS sink_distinct,
       coalesce(source_records, 0) - coalesce(sink_records, 0) AS difference
FROM s FULL JOIN k USING (route_id, hour)
"""
