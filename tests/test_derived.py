"""Jobs that join topics, erase users, split packed records and look up reference data."""

import json

from pyspark.sql import functions as F

from quayside.plans import derived
from quayside.sources import topics
from quayside.streaming import pipelines


def _dump(spark, folder, name, records):
    """Store made-up records (topic, offset, key, text) as a topic dump."""
    rows = [(k and k.encode(), t and t.encode(), topic, 0, o, None, 0, None) for topic, o, k, t in records]
    df = spark.createDataFrame(rows, topics.RECORD_SCHEMA)
    df.withColumn("timestamp", F.lit("2026-02-01").cast("timestamp_ntz")).write.parquet(f"{folder}/{name}.parquet")


def _action(user, action, time, **more):
    return json.dumps({"user_id": user, "action": action, "timestamp": time, **more})


def test_purchases_take_the_last_click_within_the_window(spark, scratch):
    clicks = [("a", "old", 100), ("a", "edge", 3590), ("a", "late", 3600), ("a", "late too", 3600), ("a", "after", 5401)]
    buys = [("a", 3600), ("a", 5400), ("a", 7202), ("b", 3600), ("a", 1901)]
    _dump(
        spark,
        scratch,
        "topic_records",
        [("clickstream-raw", i, None, _action(*c)) for i, c in enumerate(clicks)]
        + [("orders.v1", i, None, _action(u, "\tPurchase", t, amount=2)) for i, (u, t) in enumerate(buys)],
    )
    rows = {r["offset"]: r for r in derived.attribute_purchases(spark, scratch).collect()}
    assert {o: r["click_offset"] for o, r in rows.items()} == {0: 3, 1: 3, 2: None, 3: None, 4: None}
    assert rows[0]["click_action"] == "late too" and rows[0]["amount"] == 2.0


def test_erasing_finds_ids_in_keys_strings_and_broken_text(spark, scratch):
    texts = {
        0: '{"user_id": "u42"}',
        1: '{"user_id": "u421"}',
        2: '{"a": {"b": ["sent by \\u00754\\u0032!"]}}',
        3: '{"x u42": 1}',
        4: '{broken u42',
        5: '{"note": "u42", "note": "other"}',
        6: None,
        7: '[42, "xu42"]',
        8: '{"user_id": 42}',
    }
    _dump(spark, scratch, "topic_records", [("t", o, None, text) for o, text in texts.items()])
    _dump(spark, scratch, "sink_records", [("s", 0, "u42", "{}"), ("s", 1, None, None)])
    found = derived.erase_user(spark, scratch, ["u42", "42"], f"{scratch}/new").collect()
    assert {(r["side"], r["offset"]) for r in found} == {("source", o) for o in (0, 2, 3, 4, 5, 8)} | {("sink", 0)}
    assert derived.erase_user(spark, f"{scratch}/new", ["u42", "42"]).count() == 0
    assert spark.read.parquet(f"{scratch}/new/topic_records.parquet").count() == 3


def test_packed_messages_are_split_as_written(spark, scratch):
    texts = {
        0: '[{"a": "],{"}, [1, 2] , 1.50]',
        1: '{"a": 1}\n{"b": {"c": 2}}',
        2: "[ ]",
        3: '{"a": 1} {"b": }',
        4: '{"a": 1}, {"b": 1}',
        5: None,
        6: ' {"a": [{}, {}]}',
    }
    _dump(spark, scratch, "topic_records", [("t", o, None, text) for o, text in texts.items()])
    found = {}
    for r in derived.unbatch_messages(spark, scratch).orderBy("offset", "position").collect():
        message = json.loads(r["value"])
        found.setdefault(r["offset"], []).append((r["status"], message.get("original_message", list(message)[0])))
    assert found == {
        0: [("object", "a"), ("array", "[1, 2]"), ("scalar", "1.50")],
        1: [("object", "a"), ("object", "b")],
        2: [("array", "[ ]")],
        3: [("malformed", texts[3])],
        4: [("malformed", texts[4])],
        5: [("null", None)],
        6: [("object", "a")],
    }


def test_orders_end_with_their_customer(spark, scratch):
    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    orders = [(1, 7, 12.0), (2, 8, None), (3, None, float("nan")), (4, 9, 1.5)]
    store("orders", orders, "o_orderkey long, o_custkey long, o_totalprice double")
    customers = [(7, "Ann \"A\"", None, 1), (8, None, "BUILDING", None)]
    store("customer", customers, "c_custkey long, c_name string, c_mktsegment string, c_nationkey int")
    store("nation", [(1, "PERU"), (1, "PERU"), (None, None)], "n_nationkey int, n_name string")
    found = {r["order_id"]: json.loads(r["value"]) for r in derived.lookup_enrich(spark, scratch).collect()}
    assert {k: list(v)[-1] for k, v in found.items()} == dict.fromkeys((1, 2, 3, 4), "customer")
    assert found[1]["customer"] == {"name": 'Ann "A"', "segment": None, "nation": "PERU"}
    assert found[2]["customer"] == {"name": None, "segment": "BUILDING", "nation": None}
    assert found[3]["customer"] is None and found[4]["customer"] is None
    assert found[1]["amount"] == 12.0 and "amount" not in found[2] and "amount" not in found[3]


def test_throughput_counts_every_record_of_the_stream(spark, sf0001):
    rows = pipelines.enrichment_throughput(spark, sf0001).collect()
    assert sum(r["records"] for r in rows) == pipelines.stream_enrich(spark, sf0001).count()
    assert all(r["busy_seconds"] > 0 and r["records_per_second"] > 0 for r in rows)
