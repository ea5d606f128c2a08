import datetime as dt
import json
import random

from quayside.sources import topics
from quayside.streaming import history
from quayside.streaming import pipelines as sp

NOON = dt.datetime(2026, 2, 3, 12)
ACTIONS = ['"view"', '"q\\"x"', '{"b":1,"a":[2]}', "7", "null", None]


def _messages(count):
    """Made-up records of three users, some without a key or not an object."""
    draw = random.Random(count)
    for offset in range(count):
        action = draw.choice(ACTIONS)
        value = "{}" if action is None else '{"history":0,"action":%s}' % action if offset % 7 == 0 else '{"action":%s}' % action
        value = "broken" if offset % 13 == 5 else value
        key = None if offset % 11 == 3 else bytearray(draw.choice([b"u1", b"u1", b"u2", b"\xff"]))
        yield key, bytearray(value.encode()), "a", offset % 2, offset, NOON + dt.timedelta(seconds=draw.randint(0, 500)), 0, []


def _expected(rows):
    before, out = {}, {}
    for key, value, _, partition, offset, time, *_ in sorted(rows, key=lambda r: r[4]):
        try:
            message = json.loads(value)
        except ValueError:
            continue
        out[partition, offset] = None
        if key is not None:
            position, action, at = before.get((partition, bytes(key)), (0, None, None))
            since = None if at is None else round((time - at).total_seconds() * 1000)
            out[partition, offset] = [("position", position + 1), ("previous_action", action), ("ms_since_previous", since)]
            before[partition, bytes(key)] = position + 1, message.get("action"), time
    return out


def _histories(rows):
    got = {}
    for r in rows:
        if r.status == "object":
            message = json.loads(r.value)
            assert next(iter(message)) == "history" or "history" == [*message][-1]
            got[r.source_partition, r.source_offset] = None if message["history"] is None else [*message["history"].items()]
    return got


def test_users_are_remembered_over_rounds_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FULL_EVERY", 2)
    rows = list(_messages(120))
    settings = sp.EnrichmentSettings(source_topic="a")
    for start in range(0, 120, 30):  # one round for each start
        part = rows[start : start + 30]
        random.Random(start).shuffle(part)
        spark.createDataFrame(part + part[:3], topics.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        sp.run_to_end(history.start_with_history(topics.read_topic_stream(spark, f"{scratch}/topic"), settings, f"{scratch}/job"))
    out = sp.sink_contents(spark, f"{scratch}/job/sink").collect()
    assert len(out) == 120
    assert _histories(out) == _expected(rows)


def test_blocks_of_a_busy_user_continue_each_other(spark):
    rows = list(_messages(90))
    records = spark.createDataFrame(rows, topics.RECORD_SCHEMA)
    told, _ = history.with_history(records, spark.createDataFrame([], history.USERS), block_size=8)
    got = {(r.partition, r.offset): json.loads(r.history) for r in told.collect()}
    for place, expected in _expected(rows).items():
        assert got[place] == (expected if expected is None else dict(expected))
