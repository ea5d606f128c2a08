"""Restarting a stream from its sink topic, on records made up for the tests."""

import datetime as dt
import random

from quayside.sources import topics
from quayside.streaming import pipelines as sp
from quayside.streaming import recovery

NOON = dt.datetime(2026, 2, 2, 12)


def records(spark, positions):
    rows = [(None, f'{{"n": {o}}}'.encode(), "a", p, o, NOON, 0, None) for p, o in positions]
    return spark.createDataFrame(rows, topics.RECORD_SCHEMA)


def sent(spark, positions, topic="b"):
    out = spark.createDataFrame([("a", p, o, "object", "{}") for p, o in positions], "topic string, partition int, offset long, status string, message string")
    return topics.as_sink_records(out, topic)


def test_offsets_around_block_edges(spark):
    edges = [0, 1, 2, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 65_537, 10**12]
    positions = [(p, o) for p in (0, 1) for o in edges]
    done = random.Random(1).sample(positions, 11)
    left = recovery.undelivered(records(spark, positions), recovery.delivered_positions(sent(spark, done + done[:3])))
    assert left.columns == topics.RECORD_SCHEMA.fieldNames()
    assert sorted((r.partition, r.offset) for r in left.collect()) == sorted(set(positions) - set(done))


def test_restarts_send_only_what_is_missing(spark, scratch):
    positions = [(p, o) for p in (0, 1) for o in range(40)]
    records(spark, positions + positions[:5]).write.parquet(f"{scratch}/topic")
    stream = lambda: topics.read_topic_stream(spark, f"{scratch}/topic", topic="a")
    settings = sp.EnrichmentSettings(source_topic="a", sink_topic="b")
    done = random.Random(2).sample(positions, 31)
    topics.write_records(sent(spark, done), f"{scratch}/sink/first")
    topics.write_records(sent(spark, positions, topic="elsewhere"), f"{scratch}/sink/other")

    def held(run):
        found = recovery.recover(spark, stream(), settings, f"{scratch}/sink", run, f"{scratch}/checkpoint-{run}")
        return sorted((r.run, r.source_partition, r.source_offset) for r in topics.read_back_sink(found.where("topic = 'b'"), "run").collect())

    expected = sorted([("first", *at) for at in done] + [("second", *at) for at in set(positions) - set(done)])
    assert held("second") == expected
    assert held("third") == expected
    records(spark, [(0, 40)]).write.mode("append").parquet(f"{scratch}/topic")
    assert held("third") == sorted([*expected, ("third", 0, 40)])
