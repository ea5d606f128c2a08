"""Jobs that publish stored records anew: retries of failed messages, and topics with another key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import json_text as jt
from quayside.functions import members
from quayside.functions.lenient_json import standard_json
from quayside.operators import enrich as en
from quayside.session import configure, run_folder
from quayside.sources import tables, topics


def retried(records: DataFrame, sink_topic: str = en.DEFAULT_SINK_TOPIC, node: str = en.DEFAULT_NODE) -> DataFrame:
    """Records that aren't a JSON object, read again leniently: ``outcome`` recovered or failed.

    Recovered ones carry the enriched ``message``, failed ones null; ``original_message`` keeps the
    text of both. Each record may appear only once in ``records``.
    """
    read = topics.decoded(records)
    trimmed = jt.strip_json_space(F.col("text"))
    status = jt.classify(F.col("text"), trimmed, jt.wrapped_variant(trimmed))
    refused = read.withColumn("status", jt.fenced(status)).where(F.col("status") != jt.STATUS_OBJECT)
    mended = refused.select(
        *topics.POSITION, "timestamp", F.col("text").alias("original_message"), F.encode(standard_json(F.col("text")), "UTF-8").alias("value")
    )
    recovered = F.col("status") == jt.STATUS_OBJECT
    return en.enrich_records(mended, sink_topic=sink_topic, node=node).select(
        *topics.POSITION,
        F.when(recovered, F.lit("recovered")).otherwise(F.lit("failed")).alias("outcome"),
        "status",
        "original_message",
        F.when(recovered, F.col("message")).alias("message"),
    )


def retry_error_records(
    spark: SparkSession,
    folder: str,
    sink_topic: str = en.DEFAULT_SINK_TOPIC,
    node: str = "enricher-node-1",
    sink: topics.Sink | None = None,
) -> DataFrame:
    """Retry every record that enrichment refused; append what can be recovered to the sink topic.

    All outcomes are stored first, failed ones with their original text for inspection, so that
    the sink gets exactly what the table says. ``sink`` is a topic folder or Kafka options.
    """
    configure(spark)
    base = run_folder(spark, "retry_error_records")
    records = topics.distinct_records(tables.load(spark, folder, "topic_records"), topics.ENRICH_COLUMNS)
    outcomes = retried(records, sink_topic, node)
    outcomes.write.partitionBy("outcome").parquet(f"{base}/retries")
    stored = spark.read.schema(outcomes.schema).parquet(f"{base}/retries")
    sent = topics.as_sink_records(stored.where("outcome = 'recovered'"), sink_topic)
    topics.write_records(sent, f"{base}/sink" if sink is None else sink)
    return stored.select(*topics.POSITION, "outcome", F.col("message").alias("value"))


def keyed_by_member(records: DataFrame, member: str, partitions: int, slot: str = "minute") -> DataFrame:
    """Records of one topic as those of a new one, keyed by a member of their messages.

    A key is a string member as is or an integer's decimal text; other records have none and are
    spread over all partitions. Offsets count from 0 in each new partition, by record time, then by
    the place in the source topic. They are numbered within time slots of a partition and moved by
    what earlier slots hold, so a partition with a very busy key is shared by many tasks.
    """
    key = members.string_or_integer_text(F.col("_payload"), member)
    keyed = (
        records.withColumn("_payload", members.parse_object(jt.decode_utf8(F.col("value"))))
        .withColumn("key", jt.fenced(F.encode(key, "UTF-8")))
        .withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    )
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("source_partition", "source_offset"))
    keyed = keyed.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int")).withColumn(
        "_slot", F.date_trunc(slot, F.col("timestamp"))
    )
    slots = keyed.groupBy("partition", "_slot").count()
    earlier = Window.partitionBy("partition").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("partition", "_slot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("partition", "_slot").orderBy("timestamp", "source_partition", "source_offset")
    return (
        keyed.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, ["partition", "_slot"])
        .select(
            "source_partition", "source_offset", "key", "value", "timestamp", "partition", (F.col("_start") + F.col("_place")).alias("offset")
        )
    )


def rekey_topic(
    spark: SparkSession, folder: str, source_topic: str = "topic-a", partitions: int = 12, target: str | None = None
) -> DataFrame:
    """Write a topic anew, keyed by user: each user's messages lie in one partition in time order."""
    configure(spark)
    target = target or f"{run_folder(spark, 'rekey_topic')}/topic"
    records = tables.load(spark, folder, "topic_records").where(F.col("topic") == source_topic)
    once = topics.distinct_records(records, topics.ENRICH_COLUMNS)
    keyed_by_member(once, "user_id", partitions).write.parquet(target)
    return spark.read.parquet(target).select("source_partition", "source_offset", "key", "value", "partition", "offset")
