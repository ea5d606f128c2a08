"""The enrichment service as Structured Streaming jobs.

A job reads one source topic from its earliest record, keeps one row per record
position, enriches every record (``quayside.operators.enrich``), optionally
filters, and appends the outputs to a sink topic with no key. Progress lives in
the checkpoint folder, so a restarted job reads only records it has not
committed, and the file sink commits each micro-batch exactly once.

Sources are either Kafka or a Parquet-backed topic folder; sinks are the same.
The report functions at the bottom run a job to completion with an
``availableNow`` trigger below the session's shared state folder and read the
sink topic back.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from quayside.functions import json_text as jt
from quayside.operators import enrich as en
from quayside.operators import user_functions
from quayside.session import configure, run_folder, session_settings
from quayside.sources import tables, topics
from quayside.streaming import metrics, positions

TOPIC_DUMP = "topic_records.parquet"


@dataclass
class EnrichmentSettings:
    """Job parameters of one enrichment route."""

    source_topic: str = "topic-a"
    sink_topic: str = en.DEFAULT_SINK_TOPIC
    node: str = en.DEFAULT_NODE
    version: str = en.ENRICHMENT_VERSION
    drop_errors: bool = False  # the textual filter: drop outputs containing "error"
    objects_only: bool = False  # the status filter: drop records that failed to parse
    extra_fields: Mapping[str, Column] = field(default_factory=dict)
    parallelism: int | None = None  # task count; the sink keeps offset order per source partition
    keep: Column | None = None  # a caller's own filter on the outputs (status, message, ...)
    transform: Callable[[DataFrame], DataFrame] | None = None  # a caller's own step before the sink
    processing_clock: bool = False  # stamp with current_timestamp() instead of the record time
    position_ranges: bool = False  # remember offsets read as ranges: small state for years of records, slower rounds
    id_with_position: bool = False  # generated ids msg_<ms>_<partition>_<offset>, unique per record


def enrichment_outputs(records: DataFrame, settings: EnrichmentSettings) -> DataFrame:
    """Enriched outputs of a (streaming or batch) frame of records from one source topic."""
    df = en.enrich_records(
        records,
        sink_topic=settings.sink_topic,
        source_topic=F.col("topic"),
        clock=F.current_timestamp() if settings.processing_clock else None,
        node=settings.node,
        version=settings.version,
        extra_fields=settings.extra_fields,
        id_with_position=settings.id_with_position,
    )
    if df.isStreaming:
        df = metrics.observed(df, [settings.source_topic])
    if settings.drop_errors:
        df = df.where(en.error_filter_keeps(F.col("message")))
    if settings.objects_only:
        df = df.where(F.col("status") == jt.STATUS_OBJECT)
    if settings.keep is not None:
        df = df.where(settings.keep)
    if settings.transform is not None:
        df = settings.transform(df)
    return df


def start_enrichment(
    records: DataFrame,
    settings: EnrichmentSettings,
    sink: topics.Sink,
    checkpoint: str,
    *,
    from_kafka: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream: enrich, filter, append sink records to ``sink``, a topic folder or Kafka options.

    Records of a stored dump are kept once per position. With ``from_kafka`` that step and its
    shuffle are left out, since Kafka's source reads each offset once. A Kafka sink may receive a
    round's messages again after a failure; a folder holds each once.

    With ``parallelism``, records are dealt to that many tasks before they are enriched. For a folder
    each task takes a range of positions, so a partition that holds most records is shared by many
    tasks; :func:`quayside.sources.topics.in_written_order` reads them back in order. Large rounds are
    put in order in more, shorter ranges, a file each, so that no task sorts a whole share. A task that
    enriches hands its messages on as they come, so it holds few of them, however large its share.
    Kafka has no order between tasks, so there a source partition stays whole.
    """
    if not from_kafka:
        records = (positions.first_reads if settings.position_ranges else topics.distinct_records_in_stream)(records)
    if settings.parallelism:
        deal = records.repartitionByRange if isinstance(sink, str) else records.repartition
        records = deal(settings.parallelism, "partition", *(["offset"] if isinstance(sink, str) else []))
    outputs = enrichment_outputs(records, settings)
    if settings.parallelism:
        writer = outputs.writeStream.foreachBatch(_ordered_batch_writer(settings, sink))
    else:
        writer = topics.as_sink_records(outputs, settings.sink_topic).writeStream
        if isinstance(sink, str):
            writer = writer.format("parquet").option("path", sink)
        else:
            writer = writer.format("kafka").options(**sink)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "60 seconds")
    return writer.start()


#: Message bytes that one task puts in order, about.
SORTED_BYTES = 64 << 20


def _direct_partitions(spark: SparkSession) -> int:
    """To how many partitions a task can deal rows as they come; for more, it first gathers them in memory."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def _ordered_batch_writer(settings: EnrichmentSettings, sink: topics.Sink):
    """Write each micro-batch in offset order. A replayed batch overwrites its own folder, so a
    folder sink stays exactly-once."""

    def put(batch: DataFrame, target: topics.Sink) -> None:
        ordered = batch.sortWithinPartitions("partition", "offset")
        topics.write_records(topics.as_sink_records(ordered, settings.sink_topic), target, mode="overwrite")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not isinstance(sink, str):
            put(batch, sink)
            return
        outputs = batch.select("topic", "partition", "offset", "status", "message")
        spark, tasks = batch.sparkSession, settings.parallelism
        direct = _direct_partitions(spark)
        # Spread first, so that measuring and dealing don't wait for the few tasks that enrich.
        spread = min(direct, int(spark.conf.get("spark.sql.shuffle.partitions")))
        enriched = outputs.repartition(spread, "partition", "offset").persist(StorageLevel.DISK_ONLY)
        try:
            held = enriched.agg(F.sum(F.octet_length("message"))).first()[0] or 0
            ranges = tasks * max(1, min(math.ceil(held / SORTED_BYTES / tasks), direct // tasks))
            put(enriched.repartitionByRange(ranges, "partition", "offset"), f"{sink}/batch={batch_id}")
        finally:
            enriched.unpersist()

    return write


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def sink_contents(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The sink topic read back: source position, status and message text of each output."""
    return topics.read_back_sink(spark.read.schema(SINK_SCHEMA).parquet(sink_folder)).select(
        "source_partition", "source_offset", "status", "value"
    )


SINK_SCHEMA = "key binary, value binary, topic string, headers array<struct<key:string,value:binary>>"


def topic_dump_stream(spark: SparkSession, folder: str, topic: str | None, **kwargs) -> DataFrame:
    """A stored topic dump read as a stream from its earliest record.

    The dump is either one Parquet file named ``topic_records.parquet`` in ``folder`` or a
    folder of that name holding Parquet files (as Spark writes tables).
    """
    from quayside.plans import stores

    dump = f"{folder.rstrip('/')}/{TOPIC_DUMP}"
    if stores.is_directory(spark, dump):
        return topics.read_topic_stream(spark, dump, topic=topic, **kwargs)
    return topics.read_topic_stream(spark, folder, topic=topic, file_glob=TOPIC_DUMP, **kwargs)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table read as a stream, from one Parquet file or from a folder of them."""
    from quayside.plans import stores

    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if stores.is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_enrichment(
    spark: SparkSession, folder: str, settings: EnrichmentSettings, job: str, state: str | None = None
) -> DataFrame:
    """Run one route over a stored topic dump to completion and return the sink contents.

    ``state`` is the folder of the job's sink and checkpoint; a later run with the same folder
    reads only records that are new. By default each run starts from the earliest record.
    """
    configure(spark)
    base = state or run_folder(spark, job)
    records = topic_dump_stream(spark, folder, settings.source_topic)
    run_to_end(start_enrichment(records, settings, f"{base}/sink", f"{base}/checkpoint"))
    return sink_contents(spark, f"{base}/sink")


# ---------------------------------------------------------------- reports


def stream_enrich(
    spark: SparkSession,
    folder: str,
    source_topic: str = "topic-a",
    sink_topic: str = en.DEFAULT_SINK_TOPIC,
    node: str = en.DEFAULT_NODE,
    state: str | None = None,
) -> DataFrame:
    """Enrich one source topic as a stream and append every output to the sink topic.

    With a ``state`` folder, a later call goes on where the last one ended.
    """
    settings = EnrichmentSettings(source_topic=source_topic, sink_topic=sink_topic, node=node)
    return run_enrichment(spark, folder, settings, "stream_enrich", state)


def stream_enrich_filtered(
    spark: SparkSession,
    folder: str,
    source_topic: str = "topic-a",
    sink_topic: str = en.DEFAULT_SINK_TOPIC,
    node: str = en.DEFAULT_NODE,
) -> DataFrame:
    """The enrichment stream with the textual error filter before the sink."""
    settings = EnrichmentSettings(
        source_topic=source_topic, sink_topic=sink_topic, node=node, drop_errors=True
    )
    return run_enrichment(spark, folder, settings, "stream_enrich_filtered")


def drop_parse_failures(spark: SparkSession, folder: str, source_topic: str = "topic-a") -> DataFrame:
    """The enrichment stream keeping only records that parsed as JSON objects."""
    settings = EnrichmentSettings(source_topic=source_topic, objects_only=True)
    return run_enrichment(spark, folder, settings, "drop_parse_failures")


def custom_field_enrichment(
    spark: SparkSession,
    folder: str,
    extra_fields: Mapping[str, Column] | None = None,
    source_topic: str = "topic-a",
) -> DataFrame:
    """The enrichment stream with caller-supplied members appended after processing_node."""
    fields = extra_fields if extra_fields is not None else {"custom_field": F.lit("custom_value")}
    settings = EnrichmentSettings(source_topic=source_topic, extra_fields=fields)
    return run_enrichment(spark, folder, settings, "custom_field_enrichment")


def user_function_enrich(
    spark: SparkSession,
    folder: str,
    change: Callable[[str], str] = user_functions.with_user_tag,
    keep: Callable[[str], bool] = user_functions.lacks_error,
    source_topic: str = "topic-a",
    node: str = "enricher-node-1",
    state: str | None = None,
) -> DataFrame:
    """The enrichment stream with two functions of the caller on each message's text; see ``user_functions.text_step``.

    With a ``state`` folder, a later call goes on where the last one ended.
    """
    settings = EnrichmentSettings(source_topic=source_topic, node=node, transform=user_functions.text_step(change, keep))
    return run_enrichment(spark, folder, settings, "user_function_enrich", state).withColumnRenamed("status", "outcome")


def parallel_enrich(
    spark: SparkSession, folder: str, parallelism: int = 1, source_topic: str = "topic-a"
) -> DataFrame:
    """The enrichment stream with a chosen task count, offset order kept per source partition."""
    if parallelism < 1:
        raise ValueError("parallelism must be a positive count")
    settings = EnrichmentSettings(source_topic=source_topic, parallelism=parallelism)
    return run_enrichment(spark, folder, settings, "parallel_enrich")


def drain_topic(
    spark: SparkSession, topic_folder: str | Sequence[str], source_topic: str, cap: int, sink_folder: str, checkpoint: str
) -> DataFrame:
    """Catch up on a Parquet-backed topic's backlog in rounds of at most ``cap`` records.

    Each round is one micro-batch reading one file of the topic folder (files
    hold at most ``cap`` records; with Kafka, ``maxOffsetsPerTrigger`` plays this
    role) and commits to the checkpoint before the next; the query stops when
    nothing is left unread. Raises before reading if a file holds more than the cap.

    A topic may be shared out among several folders, as long as all copies of a record lie in
    one of them. Each folder is then drained by a stream of its own, all at the same time, with
    its part of the sink and the checkpoint; give the folders in the same order at a restart.
    """
    configure(spark)
    shares = {"": topic_folder} if isinstance(topic_folder, str) else {f"/share={i}": f for i, f in enumerate(topic_folder)}
    waiting = spark.read.schema(topics.RECORD_SCHEMA).parquet(*shares.values())
    largest = waiting.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] or 0
    if largest > cap:
        raise ValueError(f"a round would read {largest} records, more than the cap of {cap}")
    # Short rounds need few tasks, and a state that isn't copied in each of them.
    tasks = max(1, spark.sparkContext.defaultParallelism // len(shares))
    settings, running = EnrichmentSettings(source_topic=source_topic), []
    with session_settings(spark, {**positions.SMALL_COMMITS, "spark.sql.shuffle.partitions": str(tasks)}):
        for share, folder in shares.items():
            records = topics.read_topic_stream(spark, folder, topic=source_topic, max_files_per_trigger=1)
            running.append(start_enrichment(records, settings, f"{sink_folder}{share}", f"{checkpoint}{share}"))
    for query in running:
        run_to_end(query)
    return reduce(DataFrame.unionByName, (sink_contents(spark, f"{sink_folder}{share}") for share in shares))


class _RoundTimes(StreamingQueryListener):
    """Seconds that each round of one query took, as the running query reports them."""

    def __init__(self) -> None:
        self.seconds: dict[tuple[str, int], float] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.seconds[str(progress.id), progress.batchId] = max(progress.batchDuration, 1) / 1000

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.id))


def enrichment_throughput(spark: SparkSession, folder: str, source_topic: str = "topic-a") -> DataFrame:
    """Records a second that the enrichment stream achieves on each source partition.

    Every round's outputs are stored apart and its duration comes from the query's own progress,
    so counts and times are complete after any number of rounds.
    """
    configure(spark)
    base = run_folder(spark, "enrichment_throughput")
    settings = EnrichmentSettings(source_topic=source_topic, parallelism=spark.sparkContext.defaultParallelism)
    times = _RoundTimes()
    spark.streams.addListener(times)
    try:
        records = topic_dump_stream(spark, folder, source_topic)
        query = run_to_end(start_enrichment(records, settings, f"{base}/sink", f"{base}/checkpoint"))
        deadline = time.monotonic() + 60
        while str(query.id) not in times.ended and time.monotonic() < deadline:  # reports arrive in order, a little later
            time.sleep(0.05)
    finally:
        spark.streams.removeListener(times)
    rounds = [(batch, seconds) for (name, batch), seconds in times.seconds.items() if name == str(query.id)]
    took = spark.createDataFrame(rounds, "batch long, seconds double")
    schema = f"{SINK_SCHEMA}, batch long"
    held = spark.read.schema(schema).parquet(f"{base}/sink").groupBy(
        topics.header_value("source_partition").cast("int").alias("source_partition"), "batch"
    ).agg(F.count(F.lit(1)).alias("records"))
    return (
        held.join(took, "batch", "left")
        .groupBy("source_partition")
        .agg(F.sum("records").alias("records"), F.sum("seconds").alias("busy_seconds"))
        .withColumn("records_per_second", F.col("records") / F.col("busy_seconds"))
    )


def start_counting(records: DataFrame, counts_folder: str, checkpoint: str, sink_topic: str) -> StreamingQuery:
    """Enrich ``records`` as a stream and store each micro-batch's counts per source topic.

    A batch that is run again after a failure replaces its own counts, so the sum over
    ``counts_folder`` is right after any number of batches and restarts.
    """
    outputs = en.enrich_records(records, sink_topic=sink_topic)
    is_object = F.col("status") == jt.STATUS_OBJECT

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("topic").agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(is_object).alias("enriched"),
            F.count_if(~is_object).alias("error_records"),
            F.count_if(~en.error_filter_keeps(F.col("message"))).alias("filtered_out"),
        ).write.mode("overwrite").parquet(f"{counts_folder}/batch={batch_id}")

    writer = outputs.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def stream_counters(spark: SparkSession, counts_folder: str) -> DataFrame:
    """Per source topic: records received, enriched, turned into error records and removed by the filter."""
    names = ("received", "enriched", "error_records", "filtered_out")
    schema = "topic string, " + ", ".join(f"{name} long" for name in names)
    counts = spark.read.schema(schema).parquet(counts_folder)
    return counts.groupBy("topic").agg(*(F.sum(name).alias(name) for name in names))


def pipeline_counters(spark: SparkSession, folder: str, sink_topic: str = en.DEFAULT_SINK_TOPIC) -> DataFrame:
    """Per source topic: received, enriched, error records and filtered out, counted by one running stream."""
    configure(spark)
    base = run_folder(spark, "pipeline_counters")
    records = topics.distinct_records_in_stream(topic_dump_stream(spark, folder, None))
    run_to_end(start_counting(records, f"{base}/counts", f"{base}/checkpoint", sink_topic))
    return stream_counters(spark, f"{base}/counts")


def start_observed(records: DataFrame, source_topics: list[str], checkpoint: str, sink_topic: str) -> StreamingQuery:
    """Enrich ``records`` as a stream for its live counts alone; the messages go nowhere."""
    outputs = metrics.observed(en.enrich_records(records, sink_topic=sink_topic), source_topics)
    writer = outputs.writeStream.format("noop").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def live_counters(
    spark: SparkSession, folder: str, sink_topic: str = en.DEFAULT_SINK_TOPIC, state: str | None = None
) -> DataFrame:
    """Per source topic: received, enriched, error records and filtered out, from the metrics of the running stream.

    With a ``state`` folder, a later call counts on from where the last one ended.
    """
    configure(spark)
    base = state or run_folder(spark, "live_counters")
    names = [row["topic"] for row in tables.load(spark, folder, "topic_records").select("topic").distinct().collect()]
    records = topics.distinct_records_in_stream(topic_dump_stream(spark, folder, None))
    with metrics.RoundCounts(spark, f"{base}/counts") as counts:
        counts.wait(run_to_end(start_observed(records, names, f"{base}/checkpoint", sink_topic)))
    return metrics.totals(spark, f"{base}/counts")
