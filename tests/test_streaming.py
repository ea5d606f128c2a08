"""Streaming enrichment through Parquet-backed topic folders the tests build."""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from quayside.session import session_settings
from quayside.sources import topics
from quayside.streaming import positions
from quayside.streaming import pipelines as sp

SCHEMA = topics.RECORD_SCHEMA
T0 = dt.datetime(2026, 2, 3, 12, 0, 0)

# Three producer messages of the kind the service receives (made up for the test).
MESSAGES = [
    {"user_id": "123", "action": "login", "timestamp": 1700000000.5},
    {"user_id": "456", "action": "purchase", "amount": 99.99, "timestamp": 1700000000.5},
    {"user_id": "789", "action": "logout", "session_duration": 3600, "timestamp": 1700000000.5},
]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def _row(topic, partition, offset, text, seconds=0):
    value = None if text is None else text.encode()
    return (None, value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0, None)


def test_three_messages_through_a_stream(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    _land(spark, topic_dir, [_row("orders-in", 0, i, json.dumps(m), i) for i, m in enumerate(MESSAGES)])
    settings = sp.EnrichmentSettings(source_topic="orders-in", sink_topic="orders-out", node="n-7")
    records = topics.read_topic_stream(spark, topic_dir, topic="orders-in")
    sp.run_to_end(sp.start_enrichment(records, settings, f"{scratch}/sink", f"{scratch}/ckpt"))
    sink = spark.read.parquet(f"{scratch}/sink")
    assert sink.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in sink.select("topic").collect()} == {"orders-out"}
    out = sorted(sp.sink_contents(spark, f"{scratch}/sink").collect(), key=lambda r: r.source_offset)
    assert len(out) == 3
    for row, message in zip(out, MESSAGES):
        got = json.loads(row.value)
        assert list(got)[: len(message)] == list(message)
        assert all(got[k] == v for k, v in message.items())
        for field in (
            "processed_at", "processing_timestamp", "message_id", "source_topic", "destination_topic",
            "enrichment_version", "enrichment_type", "original_message_size", "enriched_message_size",
            "processing_node",
        ):
            assert got[field] is not None
        assert got["source_topic"] == "orders-in" and got["destination_topic"] == "orders-out"
        assert got["enrichment_version"] == "1.0" and got["enrichment_type"] == "basic_metadata"
        assert got["enriched_message_size"] > got["original_message_size"] > 0
        assert got["processing_node"] == "n-7"


def test_restart_reads_only_new_records_exactly_once(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    first = [_row("a", p, o, '{"n": %d}' % o, o) for p in range(2) for o in range(0, 50)]
    second = [_row("a", p, o, '{"n": %d}' % o, o) for p in range(2) for o in range(50, 80)]
    settings = sp.EnrichmentSettings(source_topic="a")
    _land(spark, topic_dir, first + first[:5])  # copies from an overlapping read
    sp.run_to_end(sp.start_enrichment(topics.read_topic_stream(spark, topic_dir, topic="a"), settings, f"{scratch}/sink", f"{scratch}/ckpt"))
    _land(spark, topic_dir, second)
    sp.run_to_end(sp.start_enrichment(topics.read_topic_stream(spark, topic_dir, topic="a"), settings, f"{scratch}/sink", f"{scratch}/ckpt"))
    out = sp.sink_contents(spark, f"{scratch}/sink")
    keys = [(r.source_partition, r.source_offset) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 160


def test_drain_in_capped_rounds(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    rows = [_row("a", 0, o, '{"n": %d}' % o, o) for o in range(95)]
    spark.createDataFrame(rows, SCHEMA).write.option("maxRecordsPerFile", 20).parquet(topic_dir)
    out = sp.drain_topic(spark, topic_dir, "a", 20, f"{scratch}/sink", f"{scratch}/ckpt")
    assert out.count() == 95


def test_shares_of_a_backlog_are_drained_side_by_side(spark, scratch):
    shares = [os.path.join(scratch, f"topic/{name}") for name in ("even", "odd", "none")]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    def drain(first, last):
        for rest, folder in enumerate(shares):
            rows = [_row("a", 0, o, '{"n": %d}' % o, o) for o in range(first, last) if o % 2 == rest]
            copies = spark.createDataFrame(rows + rows[:5], SCHEMA).coalesce(1)
            copies.write.mode("append").option("maxRecordsPerFile", 20).parquet(folder)
        out = sp.drain_topic(spark, shares, "a", 20, f"{scratch}/sink", f"{scratch}/ckpt").collect()
        assert sorted(r.source_offset for r in out) == list(range(last))

    drain(0, 95)
    drain(90, 130)  # a restart, with some records read again
    assert before == (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.streaming.stateStore.providerClass"))


def test_filters_and_parallel_order(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    texts = ['{"action":"error"}', '{"action":"Error"}', "[1]", None, '{"a":{"error":1}}', '{"ok":true}']
    rows = [_row("a", o % 2, o, t, o) for o, t in enumerate(texts * 5)]
    _land(spark, topic_dir, rows)

    def run(name, **kw):
        settings = sp.EnrichmentSettings(source_topic="a", **kw)
        records = topics.read_topic_stream(spark, topic_dir, topic="a")
        sp.run_to_end(sp.start_enrichment(records, settings, f"{scratch}/{name}", f"{scratch}/{name}-ckpt"))
        return spark.read.parquet(f"{scratch}/{name}")

    kept = run("filtered", drop_errors=True)
    survivors = sorted(json.dumps({k: v for k, v in json.loads(r.value.decode()).items() if k in ("action", "ok")}) for r in kept.collect())
    assert survivors == sorted(['{"action": "Error"}'] * 5 + ['{"ok": true}'] * 5)
    objects = run("objects", objects_only=True)
    assert objects.count() == 20
    ordered = run("ordered", parallelism=3)
    assert ordered.count() == 30
    for batch_file in spark.read.parquet(f"{scratch}/ordered").withColumn("f", F.input_file_name()).select("f").distinct().collect():
        part = sp.sink_contents(spark, batch_file.f).collect()
        for p in {r.source_partition for r in part}:
            offsets = [r.source_offset for r in part if r.source_partition == p]
            assert offsets == sorted(offsets)


def test_one_hot_partition_is_shared_by_all_tasks_and_reads_back_in_order(spark, scratch):
    topic_dir, sink = os.path.join(scratch, "topic"), os.path.join(scratch, "sink")
    settings = sp.EnrichmentSettings(source_topic="a", parallelism=4)
    for start in (0, 400):  # two runs, the second after more records arrived
        offsets = list(range(start, start + 400))
        _land(spark, topic_dir, [_row("a", 5, o, '{"n":%d}' % o, o) for o in reversed(offsets)])
        records = topics.read_topic_stream(spark, topic_dir, topic="a")
        sp.run_to_end(sp.start_enrichment(records, settings, sink, f"{scratch}/ckpt"))
    written = spark.read.parquet(sink)
    shares = written.groupBy("batch", F.col("_metadata.file_name")).count().collect()
    assert len(shares) == 8 and max(r["count"] for r in shares) < 200
    ordered = topics.in_written_order(written).select(topics.header_value("source_offset").cast("long").alias("o"))
    assert [r.o for r in ordered.collect()] == list(range(800))


def test_one_task_does_not_sort_a_whole_round(spark, scratch, monkeypatch):
    topic_dir, sink = os.path.join(scratch, "topic"), os.path.join(scratch, "sink")
    monkeypatch.setattr(sp, "SORTED_BYTES", 50_000)
    _land(spark, topic_dir, [_row("a", o % 2, o, '{"n":%d}' % o, o) for o in reversed(range(1000))])
    records = topics.read_topic_stream(spark, topic_dir, topic="a")
    sp.run_to_end(sp.start_enrichment(records, sp.EnrichmentSettings(source_topic="a", parallelism=1), sink, f"{scratch}/ckpt"))
    written = spark.read.parquet(sink)
    sizes = written.groupBy(F.col("_metadata.file_name")).agg(F.sum(F.octet_length("value"))).collect()
    assert len(sizes) > 4 and max(size for _, size in sizes) < 100_000
    offset = topics.header_value("source_offset").cast("long")
    in_order = [r.o for r in topics.in_written_order(written).select(offset.alias("o")).collect()]
    assert in_order == [*range(0, 1000, 2), *range(1, 1000, 2)]


def test_enriching_tasks_hand_messages_on_without_gathering_them(spark, scratch):
    # To more than 200 partitions, a task deals rows only once it holds them all.
    topic_dir = os.path.join(scratch, "topic")
    _land(spark, topic_dir, [_row("a", 0, o, '{"n":%d}' % o, o) for o in range(100)])
    records = topics.read_topic_stream(spark, topic_dir, topic="a")
    settings = sp.EnrichmentSettings(source_topic="a", parallelism=1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "230"}):
        # Each record is read once, so that only the steps after enrichment deal rows by this setting.
        query = sp.start_enrichment(records, settings, f"{scratch}/sink", f"{scratch}/ckpt", from_kafka=True)
    sp.run_to_end(query)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds}
    known = [info for stage in stages if (info := tracker.getStageInfo(stage))]  # a busy session forgets skipped stages
    assert 1 < max(info.numTasks for info in known) <= 200
    assert sp.sink_contents(spark, f"{scratch}/sink").count() == 100


def test_counters_survive_many_batches_and_a_restart(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    texts = ['{"action":"error"}', '{"ok":1}', "[1]", None, "nope"]
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        for round_ in range(2):
            for o, t in enumerate(texts):
                _land(spark, topic_dir, [_row("a", round_, o, t, o)])
            records = topics.read_topic_stream(spark, topic_dir, topic="a", max_files_per_trigger=1)
            sp.run_to_end(sp.start_counting(records, f"{scratch}/counts", f"{scratch}/ckpt", "topic-b"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert [tuple(r) for r in sp.stream_counters(spark, f"{scratch}/counts").collect()] == [("a", 10, 4, 6, 8)]


def test_caller_steps_and_unique_ids(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    _land(spark, topic_dir, [_row("a", 0, o, '{"n": %d}' % o, 0) for o in range(6)] + [_row("a", 0, 6, '{"n": 6, "n": 7}', 0)])
    settings = sp.EnrichmentSettings(
        source_topic="a",
        keep=F.col("offset") % 2 == 0,
        transform=lambda df: df.withColumn("message", F.regexp_replace("message", '"n"', '"count"')),
        id_with_position=True,
    )
    records = topics.read_topic_stream(spark, topic_dir, topic="a")
    sp.run_to_end(sp.start_enrichment(records, settings, f"{scratch}/sink", f"{scratch}/ckpt"))
    out = {r.source_offset: json.loads(r.value) for r in sp.sink_contents(spark, f"{scratch}/sink").collect()}
    assert sorted(out) == [0, 2, 4, 6]
    assert out[6]["count"] == 7
    assert len({v["message_id"] for v in out.values()}) == 4
    assert all(v["message_id"].endswith(f"_0_{k}") for k, v in out.items())


def test_seen_offsets_are_kept_as_ranges(spark, scratch):
    import numpy as np

    first = last = np.zeros(0, np.int64)
    for part in np.array_split(np.random.default_rng(1).permutation(1_000_000), 50):
        assert not positions.within(part, first, last).any()
        first, last = positions.joined(part, first, last)
    assert (first.tolist(), last.tolist()) == ([0], [999_999])
    assert positions.within(np.array([-1, 0, 999_999, 1_000_000]), first, last).tolist() == [False, True, True, False]

    # In a stream: one range for each block of a partition, and late copies with headers and keys are dropped.
    topic_dir, spread = os.path.join(scratch, "topic"), 1 << positions.BLOCK_BITS
    headers = [("h", b"1"), ("none", None)]
    rows = [(b"k", b"v", "a", 0, o, T0, 0, headers) for o in [*range(50), *range(spread, spread + 50)]]
    for landed in (rows[:60], rows[30:] + rows[:5], rows):
        _land(spark, topic_dir, landed)
        stream = positions.first_reads(topics.read_topic_stream(spark, topic_dir, topic="a"))
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ckpt")
        query = sp.run_to_end(query.trigger(availableNow=True).start(f"{scratch}/out"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    out = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.offset for r in out) == [r[4] for r in rows]
    assert all(r.key == b"k" and [tuple(h) for h in r.headers] == headers for r in out)


def test_failing_user_functions_make_error_records(spark, scratch):
    from quayside.operators import user_functions

    def change(text):
        message = json.loads(text)
        return None if message["n"] == 1 else json.dumps({"share": 6 / message["n"], "n": message["n"]})

    topic_dir = os.path.join(scratch, "topic")
    _land(spark, topic_dir, [_row("a", 0, o, text, 0) for o, text in enumerate(['{"n":0}', '{"n":1}', '{"n":2}', '{"n":3}', "[1]", None])])
    settings = sp.EnrichmentSettings(source_topic="a", transform=user_functions.text_step(change, lambda text: '"n": 3' not in text))
    records = topics.read_topic_stream(spark, topic_dir, topic="a")
    sp.run_to_end(sp.start_enrichment(records, settings, f"{scratch}/sink", f"{scratch}/ckpt"))
    out = {r.source_offset: (r.status, json.loads(r.value)) for r in sp.sink_contents(spark, f"{scratch}/sink").collect()}
    assert {o: status for o, (status, _) in out.items()} == {
        0: "function_failed", 1: "function_failed", 2: "enriched", 4: "not_object", 5: "not_object",
    }
    assert out[2][1] == {"share": 3.0, "n": 2}
    assert out[0][1]["original_message"] == '{"n":0}' and "ZeroDivisionError" in out[0][1]["error_details"]
    assert list(out[0][1]) == list(out[4][1]) and out[0][1]["enrichment_type"] == "error_handling"


def test_kafka_starts_at_commits_or_a_time(spark, sf0001):
    from quayside.streaming import stateful

    starts = stateful.start_offsets_from_commits(spark, sf0001, "enrich-main", "topic-a")
    options = stateful.kafka_options_from("broker:9092", "topic-a", starts, fail_on_data_loss=False)
    assert json.loads(options["startingOffsets"]) == {"topic-a": {str(r.partition): r.start_offset for r in starts.collect()}}
    assert options["failOnDataLoss"] == "false"
    options = topics.kafka_source_options("broker:9092", "topic-a", starting_time=dt.datetime(2026, 2, 5))
    assert options["startingTimestamp"] == "1770249600000" and options["failOnDataLoss"] == "true"


def test_old_timestamps_are_kept_and_late_copies_dropped(spark, scratch):
    topic_dir = os.path.join(scratch, "topic")
    settings = sp.EnrichmentSettings(source_topic="a")

    def run():
        records = topics.read_topic_stream(spark, topic_dir, topic="a")
        sp.run_to_end(sp.start_enrichment(records, settings, f"{scratch}/sink", f"{scratch}/ckpt"))

    _land(spark, topic_dir, [_row("a", 0, o, '{"n": %d}' % o, 100_000 + o) for o in range(10)])
    run()
    # A record stamped days before everything seen so far, and a copy of offset 3 read again.
    _land(spark, topic_dir, [_row("a", 0, 100, '{"n": 100}', 0), _row("a", 0, 3, '{"n": 3}', 100_003)])
    run()
    offsets = sorted(r.source_offset for r in sp.sink_contents(spark, f"{scratch}/sink").collect())
    assert offsets == list(range(10)) + [100]


def test_stateful_streams_match_batch_answers(spark, sf001):
    import collections

    import pyarrow.parquet as pq

    from quayside.plans import records as rp
    from quayside.streaming import stateful

    hourly = {(r.topic, r.window_start, r.status): r.records for r in stateful.status_counts_hourly(spark, sf001).collect()}
    status = rp.status_counts_by_partition(spark, sf001).groupBy("topic", "status").agg(F.sum("records").alias("n"))
    per_topic_status = collections.Counter()
    for (topic, _, st), n in hourly.items():
        per_topic_status[(topic, st)] += n
    assert per_topic_status == {(r.topic, r.status): r.n for r in status.collect()}

    rows = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()}
    best = {}
    for (topic, partition, offset), r in rows.items():
        if r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if not isinstance(obj, dict):
            continue
        user, action, ts = obj.get("user_id"), obj.get("action"), obj.get("timestamp")
        if isinstance(user, bool) or not isinstance(user, (str, int)) or not isinstance(action, str):
            continue
        if isinstance(ts, bool) or not isinstance(ts, (int, float)):
            continue
        key = str(user)
        rank = (float(ts), topic, partition, offset)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, action)
    got = {r.user_id: ((r.event_time, r.topic, r.partition, r.offset), r.action) for r in stateful.latest_action_per_user(spark, sf001).collect()}
    assert got == best


def test_positioned_starts_select_the_right_records(spark, sf001):
    import datetime as dtm

    import pyarrow.parquet as pq

    from quayside.streaming import stateful

    recs = {}
    for r in pq.read_table(f"{sf001}/topic_records.parquet").to_pylist():
        if r["topic"] == "topic-a":
            recs[(r["partition"], r["offset"])] = r
    by_partition = {}
    for (p, o), r in recs.items():
        by_partition.setdefault(p, []).append((o, r["timestamp"]))

    start_time = dtm.datetime(2026, 2, 5)
    expected_replay = set()
    for p, rows in by_partition.items():
        after = [o for o, ts in rows if ts >= start_time]
        if after:
            expected_replay |= {(p, o) for o, _ in rows if o >= min(after)}
    got = {(r.source_partition, r.source_offset) for r in stateful.replay_from_time(spark, sf001).collect()}
    assert got == expected_replay

    commits = {}
    for c in pq.read_table(f"{sf001}/committed_offsets.parquet").to_pylist():
        if c["group_id"] == "enrich-main" and c["topic"] == "topic-a":
            rank = (c["commit_time"], c["committed_offset"])
            if c["partition"] not in commits or rank > commits[c["partition"]][0]:
                commits[c["partition"]] = (rank, c["committed_offset"])
    expected_resume = set()
    for p, rows in by_partition.items():
        offsets = [o for o, _ in rows]
        start = commits.get(p, (None, None))[1]
        if start is None or start > max(offsets) + 1:
            start = min(offsets)
        expected_resume |= {(p, o) for o in offsets if o >= start}
    got = {(r.source_partition, r.source_offset) for r in stateful.resume_from_commits(spark, sf001).collect()}
    assert got == expected_resume


def test_windowed_action_counts_respect_the_lateness_bound(spark, scratch):
    from quayside.streaming import stateful

    dump, state = os.path.join(scratch, "topic_records.parquet"), os.path.join(scratch, "state")
    base = 1_770_000_000

    def count(*seconds, first_offset):
        # Messages made up for the test, all by one user.
        texts = [json.dumps({"user_id": "u1", "action": "view", "timestamp": base + at}) for at in seconds]
        rows = [_row("a", 0, first_offset + i, text, i) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(dump)
        counted = stateful.action_counts_windowed(spark, scratch, state=state).collect()
        assert all((r.window_end - r.window_start).total_seconds() == 300 for r in counted)
        starts = [int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) for r in counted]
        return dict(zip(starts, (r.actions for r in counted), strict=True))

    expected = Counter((base + i * 30) // 300 * 300 for i in range(120))
    assert count(*range(0, 3600, 30), first_offset=0) == expected  # open windows included
    # Two hours late: ignored. Five minutes late: counted, though its window was reported before.
    expected[(base + 3270) // 300 * 300] += 1
    assert count(-7200, 3270, first_offset=120) == expected
