"""Topics as Spark sources and sinks.

A topic is read either from Kafka (``format("kafka")``) or from a Parquet-backed
topic: a folder of files with the Kafka source's columns (key, value, topic,
partition, offset, timestamp, timestampType, headers). The second form stands in
for a broker when records are exported to files, and it is what the stored topic
dumps in this package's tables look like.

Topic readers return records as they were read: a record read twice (overlapping
reads) appears twice, with the same (topic, partition, offset). ``distinct_records``
keeps one row per position.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions import json_text as jt

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
            ),
        ),
    ]
)
POSITION = ["topic", "partition", "offset"]
# What enrichment reads of a record: its position, value bytes and record time.
ENRICH_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def read_records(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read a stored topic dump (Parquet); an exact topic name filter reaches the scan."""
    df = spark.read.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): rows at one position are copies of one record.

    Which copy stays is left open; copies that differ, as when an overlapping read gives another
    time, count once all the same. Rows are shuffled by position, so no key can be hot however
    skewed the message keys are. ``headers`` is left out unless asked for.
    """
    if columns is None:
        columns = [c for c in df.columns if c != "headers"]
    spark = df.sparkSession
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    # An explicit count: the rows after this shuffle carry the per-record JSON work, which
    # is CPU-bound, so they must not be coalesced by size into fewer tasks than cores.
    return df.select(*columns).repartition(partitions, *POSITION).dropDuplicates(POSITION)


def distinct_records_in_stream(df: DataFrame) -> DataFrame:
    """Streaming form of ``distinct_records``: drop a record read again, however much later.

    The state holds every position seen (no values) and survives restarts in the checkpoint,
    so it grows with the dump; keep it in the RocksDB state store. A Kafka source tracks its
    own offsets and needs none of this.
    """
    return df.dropDuplicates(list(POSITION))


def decoded(df: DataFrame) -> DataFrame:
    """Add ``text``: the value decoded as UTF-8 with each ill-formed sequence replaced by U+FFFD."""
    return df.withColumn("text", jt.decode_utf8(F.col("value")))


def topic_source(records: DataFrame) -> DataFrame:
    """Records as the enrichment jobs receive them: position, record time and decoded text."""
    return decoded(records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), "text"
    )


# ---------------------------------------------------------------- streaming reads


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    *,
    topic: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet-backed topic folder as a stream, from its earliest file."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    *,
    group_id_prefix: str = "quayside",
    starting_offsets: str | Mapping[int, int] = "earliest",
    starting_time: dt.datetime | None = None,
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading one topic, by default from its earliest offset.

    ``starting_offsets`` may give the first offset to read of every partition. ``starting_time`` (UTC if it has
    no zone) starts each partition at its first record written then or later, and takes precedence; partitions
    without one start at their end. Both only count when a stream first starts: later its checkpoint does. A
    stream fails if records it hasn't read have expired, unless ``fail_on_data_loss`` is false.
    """
    if not isinstance(starting_offsets, str):
        starting_offsets = json.dumps({topic: {str(part): offset for part, offset in sorted(starting_offsets.items())}})
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_id_prefix,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "includeHeaders": "true",
    }
    if starting_time is not None:
        instant = starting_time if starting_time.tzinfo else starting_time.replace(tzinfo=dt.UTC)
        options["startingTimestamp"] = str(round(instant.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka topic as a stream of records with the same columns as a Parquet-backed topic."""
    df = spark.readStream.format("kafka").options(**options).load()
    return df.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "timestampType",
        "headers",
    )


#: Where messages are appended: a Parquet-backed topic folder, or the options of a Kafka writer.
Sink = str | Mapping[str, str]


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options of a Kafka writer; the topic travels in each row's ``topic`` column."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "includeHeaders": "true"}


def write_records(records: DataFrame, sink: Sink, mode: str = "append") -> None:
    """Write sink records as one batch, to a topic folder or to Kafka (which only appends)."""
    if isinstance(sink, str):
        records.write.mode(mode).parquet(sink)
    else:
        records.write.format("kafka").options(**sink).save()


def in_written_order(sink: DataFrame) -> DataFrame:
    """Records of a topic folder sorted as they were written: by round, then file, then place in the file.

    ``sink`` must come straight from ``spark.read``. Only folders written with a chosen task count have rounds.
    """
    rounds = [F.col("batch")] if "batch" in sink.columns else []
    return sink.orderBy(*rounds, F.col("_metadata.file_name"), F.col("_metadata.row_index"))


# ---------------------------------------------------------------- sink records


def keyless(df: DataFrame, topic: str, headers: Mapping[str, str]) -> DataFrame:
    """Each row's ``value`` text as a sink record without a key; ``headers`` maps header names to columns."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(*(_header(name, F.col(column)) for name, column in headers.items())).alias("headers"),
    )


def append_messages(df: DataFrame, sink: Sink, topic: str, headers: Mapping[str, str]) -> None:
    """Append each row's ``value`` text to a topic, as :func:`keyless` records."""
    write_records(keyless(df, topic, headers), sink)


def _header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def as_sink_records(df: DataFrame, sink_topic: str | Column, message: str = "message") -> DataFrame:
    """Shape outputs as sink-topic records: no key, the UTF-8 message, the sink topic, and
    headers carrying the source position and parse status so outputs can be matched."""
    topic = sink_topic if isinstance(sink_topic, Column) else F.lit(sink_topic)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(message), "UTF-8").alias("value"),
        topic.alias("topic"),
        F.array(
            _header("source_topic", F.col("topic")),
            _header("source_partition", F.col("partition")),
            _header("source_offset", F.col("offset")),
            _header("status", F.col("status")),
        ).alias("headers"),
    )


def header_value(name: str) -> Column:
    """Read one header of a sink record back as text."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.element_at(found, 1)["value"].cast("string")


def read_back_sink(df: DataFrame, *more: str) -> DataFrame:
    """Sink records with their source position and status taken out of the headers, and any ``more`` columns."""
    return df.select(
        header_value("source_topic").alias("source_topic_header"),
        header_value("source_partition").cast("int").alias("source_partition"),
        header_value("source_offset").cast("long").alias("source_offset"),
        header_value("status").alias("status"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "key",
        *more,
    )
