"""A plain-Python model of the enrichment rules, used as the brute-force expectation in tests.

It handles one message at a time with the standard ``json`` module and is only
meant for the small inputs the tests build or read.
"""

from __future__ import annotations

import datetime as dt
import json

FIELDS = (
    "processed_at", "processing_timestamp", "message_id", "source_topic", "destination_topic",
    "enrichment_version", "enrichment_type", "original_message_size", "enriched_message_size",
    "processing_node",
)


def _reject_constant(name):
    raise ValueError(name)


def classify(text):
    if text is None:
        return "null"
    stripped = text.strip(" \t\r\n")
    try:
        value = json.loads(stripped, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "scalar"


def iso(ts: dt.datetime) -> str:
    return ts.isoformat() if ts.microsecond else ts.strftime("%Y-%m-%dT%H:%M:%S")


def millis(ts: dt.datetime) -> int:
    delta = ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000


def enrich(text, ts, source, sink="topic-b", node="spark", version="1.0"):
    """(status, output dict) for one decoded message."""
    status = classify(text)
    pa, ms = iso(ts), millis(ts)
    if status != "object":
        return status, {
            "error": "Failed to parse message", "original_message": text, "error_details": "x",
            "processed_at": pa, "processing_timestamp": ms, "source_topic": source,
            "destination_topic": sink, "enrichment_version": "1.0", "enrichment_type": "error_handling",
        }
    own = json.loads(text)
    values = dict(zip(FIELDS, (
        pa, ms, own.get("message_id", f"msg_{ms}"), source, sink, version, "basic_metadata", written_size(own), None, node,
    )))
    # Sizes are taken with stand-in topics, and before the last two fields are there (older values count).
    early = {name: own.get(name) if name in FIELDS[8:] else values[name] for name in (*own, *FIELDS) if name in FIELDS}
    early |= {"source_topic": "topic-a", "destination_topic": "topic-b"}
    values["enriched_message_size"] = written_size(
        {name: early.get(name, own.get(name)) for name in (*own, *FIELDS[:8])}
    )
    return status, {name: values.get(name, own.get(name)) for name in (*own, *FIELDS)}


def written_size(members: dict) -> int:
    """Braces, and for each member its name, ``": "`` and its value, with ``", "`` between members."""
    sizes = [len(json.dumps(name)) + 2 + len(json.dumps(value)) for name, value in members.items()]
    return 2 + sum(sizes) + 2 * max(0, len(sizes) - 1)


def pairs(text):
    """Parse keeping member order at every depth (repeated keys collapse, last value wins)."""
    return json.loads(text, object_pairs_hook=lambda kv: list(dict(kv).items()))

