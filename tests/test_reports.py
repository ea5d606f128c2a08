"""Sink, offset and action reports against brute-force Python over the stored tables."""

import collections
import datetime as dt
import json
import math

import pyarrow.parquet as pq

from quayside.plans import  records, sink
from quayside.sources import topics


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _distinct(rows):
    return list({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values())


def _object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"), parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return obj if isinstance(obj, dict) else None


def test_duplicate_message_ids(spark, sf001):
    recs = _distinct(_rows(sf001, "sink_records"))
    by_id = collections.defaultdict(list)
    for r in recs:
        obj = _object(r["value"])
        if obj is not None and isinstance(obj.get("message_id"), str):
            by_id[obj["message_id"]].append(r)
    expected = {
        k: (len(v), len({r["value"] for r in v}), len({r["topic"] for r in v})) for k, v in by_id.items() if len(v) > 1
    }
    got = {r.message_id: (r.records, r.distinct_values, r.topics) for r in sink.duplicate_message_ids(spark, sf001).collect()}
    assert got == expected


def test_dedupe_sink_redeliveries(spark, sf001):
    recs = _distinct(_rows(sf001, "sink_records"))
    groups = collections.defaultdict(list)
    for r in recs:
        groups[(r["topic"], r["value"])].append(r)
    expected = {}
    for (topic, _), rs in groups.items():
        first = min(rs, key=lambda r: (r["partition"], r["offset"]))
        expected[(topic, first["partition"], first["offset"])] = (first["timestamp"], len(rs))
    got = {(r.topic, r.partition, r.offset): (r.first_time, r.copies) for r in sink.dedupe_sink_redeliveries(spark, sf001).collect()}
    assert got == expected


def test_verify_enriched_output_names_sorted_failures(spark, sf001):
    rows = sink.verify_enriched_output(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.failures == sorted(r.failures)
        assert r.passed == (len(r.failures) == 0)
    assert any(r.passed for r in rows) and any(not r.passed for r in rows)


def test_sink_size_audit_on_fresh_output(spark, sf001):
    audit = sink.sink_size_audit(spark, sf001)
    assert audit.where("matches").count() > 0.5 * audit.count()


def test_consumer_lag(spark, sf001):
    recs = _distinct(_rows(sf001, "topic_records"))
    offsets = collections.defaultdict(list)
    for r in recs:
        offsets[(r["topic"], r["partition"])].append(r["offset"])
    current = {}
    for c in _rows(sf001, "committed_offsets"):
        key = (c["group_id"], c["topic"], c["partition"])
        rank = (c["commit_time"], c["committed_offset"])
        if key not in current or rank > current[key][0]:
            current[key] = (rank, c["committed_offset"])
    expected = {}
    for (g, t, p), (_, off) in current.items():
        present = offsets.get((t, p), [])
        log_end = max(present) + 1 if present else None
        oor = bool(present) and (off > log_end or off < min(present))
        lag = len(present) if oor else sum(1 for o in present if o >= off)
        expected[(g, t, p)] = (off, log_end, oor, lag)
    got = {
        (r.group_id, r.topic, r.partition): (r.current_offset, r.log_end, r.out_of_range, r.lag)
        for r in records.consumer_lag(spark, sf001).collect()
    }
    assert got == expected


FIELDS = (
    "processed_at", "processing_timestamp", "message_id", "source_topic", "destination_topic",
    "enrichment_version", "enrichment_type", "original_message_size", "enriched_message_size", "processing_node",
)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_sink_metadata_reports(spark, sf001):
    recs = _distinct(_rows(sf001, "sink_records"))
    kinds, verify, breakdown, lineage = {}, {}, collections.Counter(), collections.Counter()
    for r in recs:
        pos = (r["topic"], r["partition"], r["offset"])
        obj = _object(r["value"])
        etype = obj.get("enrichment_type") if obj is not None else None
        if obj is None or etype is None:
            kinds[pos] = "other"
        else:
            kinds[pos] = "error" if etype == "error_handling" else "enriched"
        if obj is None:
            continue
        lineage[(r["topic"], r["timestamp"].date(), _text(obj.get("enrichment_version")),
                 _text(obj.get("enrichment_type")), _text(obj.get("processing_node")))] += 1
        if etype == "error_handling":
            breakdown[(r["topic"], _text(obj.get("source_topic")), _text(obj.get("error_details")))] += 1
            continue
        failed = [f"missing_{f}" for f in FIELDS if obj.get(f) is None]
        if obj.get("destination_topic") != r["topic"]:
            failed.append("wrong_destination")
        if obj.get("enrichment_version") != "1.0":
            failed.append("wrong_version")
        if etype != "basic_metadata":
            failed.append("wrong_type")
        o, e = obj.get("original_message_size"), obj.get("enriched_message_size")
        if not (_is_int(o) and o > 0):
            failed.append("bad_original_size")
        if not (_is_int(e) and _is_int(o) and e > o):
            failed.append("size_not_larger")
        verify[pos] = sorted(failed)
    got_kinds = {(r.topic, r.partition, r.offset): r.kind for r in sink.read_enriched_topic(spark, sf001).collect()}
    assert got_kinds == kinds
    got_verify = {(r.topic, r.partition, r.offset): list(r.failures) for r in sink.verify_enriched_output(spark, sf001).collect()}
    assert got_verify == verify
    got_breakdown = {(r.topic, r.source_topic, r.error_details): r.records for r in sink.error_details_breakdown(spark, sf001).collect()}
    assert got_breakdown == dict(breakdown)
    got_lineage = {
        (r.topic, r.day, r.enrichment_version, r.enrichment_type, r.processing_node): r.records
        for r in sink.lineage_summary(spark, sf001).collect()
    }
    assert got_lineage == dict(lineage)


def _walk(value, keys, strings):
    if isinstance(value, dict):
        for k, v in value.items():
            keys.add(k)
            _walk(v, keys, strings)
    elif isinstance(value, list):
        for v in value:
            _walk(v, keys, strings)
    elif isinstance(value, str):
        strings.add(value)


def _objects_of(sf001):
    for r in _distinct(_rows(sf001, "topic_records")):
        obj = _object(r["value"])
        if obj is not None:
            yield r, obj


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_schema_profiles(spark, sf001):
    fields, totals, daily = collections.Counter(), collections.Counter(), collections.Counter()
    for r, obj in _objects_of(sf001):
        totals[r["topic"]] += 1
        for k, v in obj.items():
            fields[(r["topic"], k, _kind(v))] += 1
            daily[(r["topic"], r["timestamp"].date(), k)] += 1
    got = {(r.topic, r.field, r.json_type): (r.records, r.share) for r in records.payload_schema_profile(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(fields)
    assert all(math.isclose(share, fields[k] / totals[k[0]]) for k, (_, share) in got.items())
    first = {}
    for (topic, day, field) in daily:
        first[(topic, field)] = min(day, first.get((topic, field), day))
    drift = {(r.topic, r.day, r.field): (r.records, r.is_new) for r in records.schema_drift_daily(spark, sf001).collect()}
    assert drift == {k: (n, first[(k[0], k[2])] == k[1]) for k, n in daily.items()}


def _rank_ok(values, picked, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = q * n
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(p - target) <= tolerance * n + 1 for p in positions)


def test_approximate_reports_meet_their_bounds(spark, sf001):
    sizes = collections.defaultdict(list)
    for r in _distinct(_rows(sf001, "topic_records")):
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in records.size_quantiles_approx(spark, sf001).collect():
        values = sizes[r.topic]
        assert r.records == len(values) and r.max_bytes == max(values)
        for q, picked in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, picked, q, 0.01)

    users = collections.defaultdict(set)
    counts = collections.Counter()
    for r, obj in _objects_of(sf001):
        u = obj.get("user_id")
        if isinstance(u, str) or (isinstance(u, int) and not isinstance(u, bool)):
            key = (r["topic"], r["timestamp"].date())
            users[key].add(str(u))
            counts[key] += 1
    got = {(r.topic, r.day): (r.est_users, r.exact_records) for r in records.distinct_users_approx(spark, sf001).collect()}
    assert set(got) == set(users)
    for key, (est, exact) in got.items():
        assert exact == counts[key]
        assert abs(est - len(users[key])) <= 0.05 * len(users[key])

    heavy = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for r in _distinct(_rows(sf001, "topic_records")):
        totals[r["topic"]] += 1
        if r["key"] is not None:
            heavy[r["topic"]][r["key"]] += 1
    got = {(r.topic, bytes(r.key)): r.est_records for r in records.heavy_keys_approx(spark, sf001).collect()}
    for topic, keys in heavy.items():
        for key, n in keys.items():
            if n >= 0.01 * totals[topic]:
                assert (topic, key) in got
            if n < 0.009 * totals[topic]:
                assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - heavy[topic][key]) <= 0.001 * totals[topic]


def test_sink_size_audit_matches_python(spark, sf001):
    expected = {}
    for r in _distinct(_rows(sf001, "sink_records")):
        obj = _object(r["value"])
        if obj is None or obj.get("enrichment_type") != "basic_metadata":
            continue
        rest = {k: v for k, v in obj.items() if k not in FIELDS}
        reported = obj.get("original_message_size")
        reported = reported if _is_int(reported) else None
        size = len(json.dumps(rest))
        expected[(r["topic"], r["partition"], r["offset"])] = (size, reported, size == reported)
    got = {
        (r.topic, r.partition, r.offset): (r.expected_original_size, r.reported_original_size, r.matches)
        for r in sink.sink_size_audit(spark, sf001).collect()
    }
    assert got == expected
