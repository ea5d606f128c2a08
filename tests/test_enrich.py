"""Enrichment rules on hand-built messages: statuses, sizes, collisions and the error filter."""

import datetime as dt
import json

import model
import pytest
from pyspark.sql import functions as F

from quayside.functions import members
from quayside.operators import enrich as en

CLOCK = dt.datetime(2024, 1, 1, 0, 0, 1, 120999)

# Objects with their expected canonical sizes (before, during enrichment) under CLOCK,
# and whether the textual error filter keeps the enriched output.
OBJECTS = [
    ("{}", 2, 273, True),
    ('{ "a" : 1 }', 8, 281, True),
    ('{"a":1.0}', 10, 284, True),
    ('{"a":"é😀"}', 27, 301, True),
    ('{"z":[1,null],"a":{"y":1,"b":2}}', 39, 313, True),
    ('{"message_id":"m-1"}', 21, 260, True),
    ('{"message_id":null}', 20, 259, True),
    ('{"source_topic":"x","a":1}', 29, 282, True),
    ('{"action":"error"}', 19, 293, False),
    ('{"a":{"error":false}}', 23, 297, False),
    ('{"error_code":"Error"}', 23, 297, True),
    ('{"a":"an \\"error\\" here"}', 26, 300, True),
    ('{"user_id": "123", "action": "login", "timestamp": 1700000000.5}', 64, 338, True),
    ('{"user_id": "456", "action": "purchase", "amount": 99.99, "timestamp": 1700000000.5}', 84, 358, True),
    ('{"user_id": "789", "action": "logout", "session_duration": 3600, "timestamp": 1700000000.5}', 91, 365, True),
]

# Broken messages below are made up for the test.
OTHERS = [
    ("", "malformed"),
    ('{"a":', "malformed"),
    ("{'a':1}", "malformed"),
    ('{"a":1,}', "malformed"),
    ('{"a":01}', "malformed"),
    ('{"a":1} x', "malformed"),
    ('{"a":1}{"b":2}', "malformed"),
    ('{"a":NaN}', "malformed"),
    ('{"a":Infinity}', "malformed"),
    ("[1]", "array"),
    ("[]", "array"),
    ("42", "scalar"),
    ('"x"', "scalar"),
    ("true", "scalar"),
    ("null", "scalar"),
    (None, "null"),
]


def _frame(spark, texts):
    rows = [(i, t, "topic-a", CLOCK) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "offset long, value string, topic string, timestamp timestamp_ntz")


def test_objects_sizes_and_filter(spark):
    df = en.enrich_records(_frame(spark, [o[0] for o in OBJECTS]))
    rows = {r.offset: r for r in df.collect()}
    for i, (text, original, enriched, kept) in enumerate(OBJECTS):
        row = rows[i]
        assert row.status == "object", text
        assert row.original_message_size == original, text
        assert row.enriched_message_size == enriched, text
        assert ('"error"' not in row.message) == kept, text
        status, expected = model.enrich(text, CLOCK, "topic-a")
        assert model.pairs(row.message) == model.pairs(json.dumps(expected)), text


def test_everything_else_becomes_an_error_record(spark):
    df = en.enrich_records(_frame(spark, [o[0] for o in OTHERS]))
    rows = {r.offset: r for r in df.collect()}
    for i, (text, status) in enumerate(OTHERS):
        row = rows[i]
        assert row.status == status, text
        record = json.loads(row.message)
        assert list(record) == [
            "error", "original_message", "error_details", "processed_at", "processing_timestamp",
            "source_topic", "destination_topic", "enrichment_version", "enrichment_type",
        ]
        assert record["original_message"] == text
        assert record["enrichment_type"] == "error_handling"
        assert record["error_details"]
        assert '"error"' in row.message


def test_collisions_overwrite_in_place_and_keep_ids(spark):
    texts = [
        '{"a":1,"source_topic":"old","message_id":7,"processing_node":"edge","b":2}',
        '{"a":1,"a":2,"b":3}',
        '{"x":"\\u0041\\/"}',
        '{"n":1.50,"m":1e3,"k":-0}',
        '{"a":{"b":1,"c":[{"d":1,"d":2}],"b":2},"e":"x\\\\"}',
    ]
    df = en.enrich_records(_frame(spark, texts), sink_topic="topic-z", node="n1")
    rows = {r.offset: r for r in df.collect()}
    for i, text in enumerate(texts):
        status, expected = model.enrich(text, CLOCK, "topic-a", sink="topic-z", node="n1")
        got = rows[i]
        assert model.pairs(got.message) == model.pairs(json.dumps(expected)), text
        assert got.enriched_message_size == expected["enriched_message_size"], text
    first = json.loads(rows[0].message)
    assert list(first)[:5] == ["a", "source_topic", "message_id", "processing_node", "b"]
    assert first["message_id"] == 7 and rows[0].message_id == "7"


def test_extra_fields_come_last_and_do_not_count_in_sizes(spark):
    df = en.enrich_records(_frame(spark, ['{"a":1}']), extra_fields={"custom_field": F.lit("custom_value")})
    row = df.first()
    msg = json.loads(row.message)
    assert list(msg)[-2:] == ["processing_node", "custom_field"]
    assert (row.original_message_size, row.enriched_message_size) == (8, 281)


def test_invalid_utf8_is_replaced_before_parsing(spark):
    # Deliberately corrupted bytes, made up for the test.
    rows = [(0, b'{"a":"x\xffy"}', "topic-a", CLOCK)]
    df = spark.createDataFrame(rows, "offset long, value binary, topic string, timestamp timestamp_ntz")
    row = en.enrich_records(df).first()
    assert row.status == "object"
    assert json.loads(row.message)["a"] == "x�y"
    assert row.original_message_size == len(json.dumps({"a": "x�y"}))


@pytest.mark.parametrize("text", ['{"a":1}', '{"b":[1,2,{"c":"d"}]}'])
def test_clock_fields(spark, text):
    row = en.enrich_records(_frame(spark, [text])).first()
    assert row.processed_at == "2024-01-01T00:00:01.120999"
    assert row.processing_timestamp == 1704067201120
    assert row.message_id == "msg_1704067201120"


def test_odd_members_are_rewritten_as_valid_json(spark):
    # Made-up messages: half a surrogate pair, a number beyond doubles, repeated members.
    texts = ['{"a":1,"a":2,"message_id":"\\ud800"}', '{"a":1e999,"a":1e999}', '{"message_id":7,"message_id":8}']
    rows = [("t", 0, i, text, CLOCK) for i, text in enumerate(texts)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string, timestamp timestamp_ntz")
    got = {r.offset: r for r in en.enrich_records(records).collect()}
    assert json.loads(got[0].message)["a"] == 2 and got[0].message_id == "?"
    assert got[1].message.startswith('{"a": 1e999, ')
    assert json.loads(got[2].message)["message_id"] == 8 and got[2].message_id == "8"


def test_extra_field_replaces_a_metadata_member(spark):
    records = spark.createDataFrame([("t", '{"a":1}', CLOCK)], "topic string, value string, timestamp timestamp_ntz")
    row = en.enrich_records(records, extra_fields={"processing_node": F.lit("mine")}).first()
    assert row.message.count('"processing_node"') == 1 and json.loads(row.message)["processing_node"] == "mine"


def test_last_value_of_a_repeated_member_counts(spark):
    texts = ['{"n":10,"n":20,"u":1,"u":2}', '{"n":1.0,"u":"x","u":3}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", members.parse_object(F.col("t")).alias("p"))
    p = F.col("p")
    got = df.select(members.as_long(p, "n"), members.string_or_integer_text(p, "u"), members.as_text(p, F.col("t"), "u")).collect()
    assert [tuple(r) for r in got] == [(20, "2", "2"), (None, "3", "3")]
