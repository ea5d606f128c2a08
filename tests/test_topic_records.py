"""The enrichment of the stored topic dump against the plain-Python model, record by record."""

import json

import model

from quayside.operators import enrich as en
from quayside.sources import tables, topics


def test_every_record_matches_the_model(spark, sf001):
    records = topics.distinct_records(tables.load(spark, sf001, "topic_records"))
    out = en.enrich_records(records).select(
        "topic", "timestamp", "text", "status", "original_message_size", "enriched_message_size", "message_id", "message"
    )
    mismatches = []
    for r in out.collect():
        status, expected = model.enrich(r.text, r.timestamp, r.topic)
        ok = status == r.status
        if ok and status == "object":
            ok = (
                model.pairs(r.message) == model.pairs(json.dumps(expected))
                and r.original_message_size == len(json.dumps(json.loads(r.text)))
                and r.enriched_message_size == expected["enriched_message_size"]
            )
        elif ok:
            got = json.loads(r.message)
            ok = got["original_message"] == r.text and got["source_topic"] == r.topic
        if not ok:
            mismatches.append(r.text)
    assert mismatches == []


def test_one_row_per_position(spark, sf001):
    raw = tables.load(spark, sf001, "topic_records")
    distinct = topics.distinct_records(raw)
    assert distinct.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert raw.count() > distinct.count()
