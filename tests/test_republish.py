import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quayside.functions.lenient_json import standard_json
from quayside.plans import republish
from quayside.sources import topics

NOON = dt.datetime(2026, 2, 3, 12)

# Texts made up for the test, each with the object it stands for, or None where it can't be recovered.
TEXTS = {
    "{'a': 'it\\'s \"so\"', \"b\": [1, 2,], }": {"a": 'it\'s "so"', "b": [1, 2]},
    "{'a': 'x\\\\', 'b': 'y\\\"z\\n'}": {"a": "x\\", "b": 'y"z\n'},
    '{"a": NaN, "b": [Infinity, -Infinity], "c": "NaN, }"}': {"a": None, "b": [None, None], "c": "NaN, }"},
    " {'k':{'n':{},},}\n": {"k": {"n": {}}},
    "{'a': ''}": {"a": ""},
    '{"a": "it\\\'s"}': None,
    "{,}": None,
    "{'a': [,]}": None,
    "{'a': 1,,}": None,
    "{'a': 1 2}": None,
    "{'a': - Infinity}": None,
    "{'a': 01}": None,
    "{'a': 1} {'b': 2}": None,
    "{'a': 1": None,
    "{'a': 'open}": None,
    "['a',]": None,
    "NaN": None,
    " ": None,
    "": None,
    "{'a': '" + 'long " text ' * 2000 + "',}": {"a": 'long " text ' * 2000},
}


def _records(spark, values):
    rows = [(None if v is None else bytearray(v, "utf-8"), "a", 0, i, NOON) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")


def test_common_faults_are_recovered_and_others_kept(spark):
    values = [*TEXTS, None, '{"fine": 1}']
    got = {r.offset: r for r in republish.retried(_records(spark, values), node="n").collect()}
    assert sorted(got) == list(range(len(values) - 1))  # a valid object is no failure
    for i, text in enumerate([*TEXTS, None]):
        expected = TEXTS.get(text)
        assert got[i].outcome == ("failed" if expected is None else "recovered"), text
        assert got[i].original_message == text
        if expected is not None:
            message = json.loads(got[i].message)
            assert {k: message[k] for k in expected} == expected
            assert message["original_message_size"] == len(json.dumps(expected))
            assert message["processing_node"] == "n"


def test_standard_json_keeps_what_is_valid(spark):
    text = json.dumps({"a": [1, -2.5e3, True, None, "x, ] ' \\ \" é"], "b": {}})
    out = spark.createDataFrame([(text,), (None,)], "t string").select(standard_json(F.col("t"))).collect()
    assert json.loads(out[0][0]) == json.loads(text) and out[1][0] is None


@pytest.mark.parametrize("partitions", [1, 5])
def test_new_key_brings_a_users_messages_together_in_time_order(spark, partitions):
    users = ['"u1"', '"u2"', "7", '"7"', "1.5", "null"]
    rows = []
    for i in range(300):  # times go back and forth over several minutes, with ties
        value = "broken" if i % 11 == 0 else '{"user_id": %s}' % users[i % 6]
        rows.append((bytearray(value, "utf-8"), "a", i % 3, i // 3, NOON + dt.timedelta(seconds=(i * 37) % 200)))
    rows.append((None, "a", 0, 100, NOON))
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    got = republish.keyed_by_member(records, "user_id", partitions).collect()
    assert len(got) == len(rows)
    source = {(r[2], r[3]): r for r in rows}
    for r in got:
        text = (r.value or b"").decode()
        user = json.loads(text)["user_id"] if text.startswith("{") else None
        assert r.key == (str(user).encode() if isinstance(user, int | str) else None)
        assert r.value == source[r.source_partition, r.source_offset][0]
    for partition in {r.partition for r in got}:
        own = sorted((r for r in got if r.partition == partition), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        order = [(r.timestamp, r.source_partition, r.source_offset) for r in own]
        assert order == sorted(order)
    assert len({(bytes(r.key), r.partition) for r in got if r.key}) == 3


def test_copies_that_differ_in_time_are_one_record(spark):
    records = _records(spark, ['{"a":1}', "x"])
    later = records.withColumn("timestamp", F.col("timestamp") + F.expr("interval 1 second"))
    assert topics.distinct_records(records.union(later)).count() == 2
