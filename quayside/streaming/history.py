"""Enrichment with what the same user did just before, remembered from round to round.

A user is a record key within one source partition. Each round finds every message's predecessor in
offset order; what a user did last is stored with the round, so a restart, or a round that runs
again after a failure, goes on from the state before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import clock, members
from quayside.functions import json_text as jt
from quayside.operators import enrich as en
from quayside.operators.publish import json_string
from quayside.operators.sequence import DEFAULT_BLOCK
from quayside.session import configure, run_folder
from quayside.sources import topics
from quayside.streaming import pipelines as sp

USERS = "partition int, key binary, messages long, last struct<action: string, at: bigint>"
#: Every so many rounds all users are stored; the rounds between store only those that were active.
FULL_EVERY = 16
_NO_HISTORY = "null"


def _action(payload: Column, text: Column) -> Column:
    """The message's action as JSON text, whatever its type; null if missing."""
    own = members.member(payload, "action")
    return F.when(members.kind(own) == "string", json_string(members.as_string(payload, "action"))).otherwise(
        members.written(payload, text, "action")
    )


def known_users(spark: SparkSession, folder: str, before: int) -> DataFrame:
    """What each user had done when round ``before`` began: message count and last action."""
    if before == 0:
        return spark.createDataFrame([], USERS)
    since = (before - 1) // FULL_EVERY * FULL_EVERY
    rounds = spark.read.schema(f"{USERS}, batch long").parquet(folder).where(F.col("batch").between(since, before - 1))
    return rounds.groupBy("partition", "key").agg(F.max("messages").alias("messages"), F.max_by("last", "messages").alias("last"))


def with_history(records: DataFrame, users: DataFrame, block_size: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Records with ``history`` as JSON text, and what their users and the earlier ones have done now.

    Only objects with a key have a history; others get a JSON null. A busy user's messages are
    ordered in blocks of offsets, each continuing the one before, so that many tasks share them.
    """
    text = jt.decode_utf8(F.col("value"))
    read = records.withColumn("_payload", members.parse_object(text))
    eligible = F.col("_payload").isNotNull() & F.col("key").isNotNull()
    own = read.where(eligible).select(
        *records.columns,
        F.struct(_action(F.col("_payload"), text).alias("action"), clock.processing_timestamp(F.col("timestamp")).alias("at")).alias("_did"),
        F.floor(F.col("offset") / block_size).alias("_block"),
    )
    user = ["partition", "key"]
    held = own.groupBy(*user, "_block").agg(F.count(F.lit(1)).alias("messages"), F.max_by("_did", "offset").alias("last"))
    held = held.unionByName(users.select(*user, F.lit(-1).cast("long").alias("_block"), "messages", "last"))
    order = Window.partitionBy(*user).orderBy("_block")
    starts = held.select(
        *user,
        "_block",
        F.coalesce(F.sum("messages").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.lag("last").over(order).alias("_last"),
    )
    inside = Window.partitionBy(*user, "_block").orderBy("offset")
    placed = (
        own.withColumns({"_place": F.row_number().over(inside), "_previous": F.lag("_did").over(inside)})
        .join(starts, [*user, "_block"])
        .withColumn("_previous", F.coalesce("_previous", "_last"))
    )
    or_null = lambda c: F.coalesce(c.cast("string"), F.lit("null"))
    history = F.concat(
        F.lit('{"position": '), (F.col("_start") + F.col("_place")).cast("string"),
        F.lit(', "previous_action": '), or_null(F.col("_previous.action")),
        F.lit(', "ms_since_previous": '), or_null(F.col("_did.at") - F.col("_previous.at")),
        F.lit("}"),
    )
    others = read.where(~eligible).select(*records.columns, F.lit(_NO_HISTORY).alias("history"))
    now = held.groupBy(*user).agg(
        F.sum("messages").alias("messages"), F.max_by("last", "_block").alias("last"), (F.max("_block") >= 0).alias("active")
    )
    return placed.select(*records.columns, history.alias("history")).unionByName(others), now


def start_with_history(records: DataFrame, settings: sp.EnrichmentSettings, base: str) -> StreamingQuery:
    """Start the enrichment stream with histories; sink, users and checkpoint lie in ``base``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            told, users = with_history(batch, known_users(batch.sparkSession, f"{base}/users", batch_id))
            kept = users if batch_id % FULL_EVERY == 0 else users.where("active")
            kept.drop("active").write.mode("overwrite").parquet(f"{base}/users/batch={batch_id}")
            outputs = en.enrich_records(
                told, sink_topic=settings.sink_topic, node=settings.node, version=settings.version, json_fields={"history": F.col("history")}
            )
            sink = topics.as_sink_records(outputs, settings.sink_topic)
            topics.write_records(sink, f"{base}/sink/batch={batch_id}", mode="overwrite")
        finally:
            batch.unpersist()

    once = topics.distinct_records_in_stream(records).select(*topics.ENRICH_COLUMNS, "key")
    writer = once.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
    return writer.trigger(availableNow=True).start()


def history_enrich(
    spark: SparkSession,
    folder: str,
    source_topic: str = "clickstream-raw",
    sink_topic: str = "clickstream.enriched",
    node: str = "enricher-node-1",
    state: str | None = None,
) -> DataFrame:
    """Enrich a topic so that each message also says what its user did before, and how long ago.

    With a ``state`` folder, a later call goes on where the last one ended.
    """
    configure(spark)
    base = state or run_folder(spark, "history_enrich")
    settings = sp.EnrichmentSettings(source_topic=source_topic, sink_topic=sink_topic, node=node)
    sp.run_to_end(start_with_history(sp.topic_dump_stream(spark, folder, source_topic), settings, base))
    return sp.sink_contents(spark, f"{base}/sink")
