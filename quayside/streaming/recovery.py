"""Restart an enrichment stream whose checkpoint is lost, from what its sink topic already holds.

Every message on a sink topic carries the position of its source record. Those positions become
bitmaps of 32,768 offsets each, so that a billion delivered records take some 30,000 rows. The new
stream reads the source topic and sends only records whose bit isn't set.

The same step keeps a Kafka sink free of repeats: a round that was cut off is run again without the
messages that had arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import stores
from quayside.session import configure, run_folder
from quayside.sources import topics
from quayside.streaming import pipelines as sp


def delivered_positions(sink_records: DataFrame) -> DataFrame:
    """Source positions that sink records name: ``topic``, ``partition``, ``block`` of offsets and its ``delivered`` bits.

    Messages delivered twice count once; records without a source position are of other origin and left out.
    """
    read = topics.read_back_sink(sink_records).where("source_offset is not null")
    offset = F.col("source_offset")
    return read.groupBy(
        F.col("source_topic_header").alias("topic"),
        F.col("source_partition").alias("partition"),
        F.bitmap_bucket_number(offset).alias("block"),
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("delivered"))


def undelivered(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """``records`` (a table or a stream) without those at ``delivered`` positions."""
    bit = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("delivered", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    sent = F.getbit(byte, (bit % 8).cast("int")) == 1
    blocked = records.withColumn("block", F.bitmap_bucket_number("offset"))
    joined = blocked.join(delivered, ["topic", "partition", "block"], "left")
    return joined.where(~F.coalesce(sent, F.lit(False))).select(*records.columns)


def sink_runs(spark: SparkSession, sink: str) -> DataFrame:
    """A topic folder with one folder for each run of a stream: its sink records and their ``run``.

    Each run's folder is read by its own log, so that files of failed writes are left out.
    """
    runs = [
        spark.read.schema(sp.SINK_SCHEMA).parquet(f"{sink}/{run}").withColumn("run", F.lit(run))
        for run in stores.folder_names(spark, sink)
    ]
    if not runs:
        return spark.createDataFrame([], f"{sp.SINK_SCHEMA}, run string")
    together = runs[0]
    for more in runs[1:]:
        together = together.union(more)
    return together


def restart_enrichment(
    records: DataFrame, settings: sp.EnrichmentSettings, sink: topics.Sink, checkpoint: str, sent: DataFrame, **options
):
    """Start the enrichment stream anew on ``records``, leaving out what the records ``sent`` to its sink show as delivered.

    ``options`` are those of :func:`pipelines.start_enrichment`. The positions are noted before the
    stream starts, so what it sends itself doesn't count.
    """
    spark = records.sparkSession
    noted = run_folder(spark, "delivered")
    positions = delivered_positions(sent.where(F.col("topic") == settings.sink_topic))
    positions.where(F.col("topic") == settings.source_topic).write.parquet(noted)
    return sp.start_enrichment(undelivered(records, spark.read.schema(positions.schema).parquet(noted)), settings, sink, checkpoint, **options)


def recover(spark: SparkSession, records: DataFrame, settings: sp.EnrichmentSettings, sink: str, run: str, checkpoint: str) -> DataFrame:
    """Bring a topic folder up to date without the old checkpoint and return all it holds, see :func:`sink_runs`.

    The new ``run`` gets a folder of its own beside those of earlier runs, which stay as they are.
    """
    configure(spark)
    sp.run_to_end(restart_enrichment(records, settings, f"{sink}/{run}", checkpoint, sink_runs(spark, sink)))
    return sink_runs(spark, sink)
