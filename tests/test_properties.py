"""Property tests: random JSON objects, written in several styles, keep their members and are sized
exactly as the canonical writer would size them."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.operators import enrich as en

CLOCK = dt.datetime(2026, 2, 3, 4, 5, 6, 789)
NAMES = set(en.ENRICHMENT_FIELDS)

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
scalars = (
    st.none()
    | st.booleans()
    | st.integers(min_value=-(10**30), max_value=10**30)
    | st.floats(allow_nan=False, allow_infinity=False)
    | text
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=4) | st.dictionaries(text, inner, max_size=4), max_leaves=12)
objects = st.dictionaries(text.filter(lambda k: k not in NAMES), values, max_size=6)
styles = st.sampled_from(["default", "compact_raw", "indented"])


def _write(obj, style):
    if style == "compact_raw":
        return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    if style == "indented":
        return json.dumps(obj, indent=2)
    return json.dumps(obj)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(objects, styles), min_size=10, max_size=30))
def test_members_survive_and_sizes_are_canonical(spark, batch):
    rows = [(i, _write(obj, style), "topic-a", CLOCK) for i, (obj, style) in enumerate(batch)]
    df = spark.createDataFrame(rows, "offset long, value string, topic string, timestamp timestamp_ntz")
    out = {r.offset: r for r in en.enrich_records(df).collect()}
    assert len(out) == len(batch)
    for i, (obj, _) in enumerate(batch):
        r = out[i]
        assert r.status == "object"
        assert r.original_message_size == len(json.dumps(obj))
        message = json.loads(r.message)
        assert {k: message[k] for k in obj} == obj
        assert list(message)[: len(obj)] == list(obj)


def test_numbers_next_to_zero_have_their_shortest_size(spark):
    texts = [json.dumps({"n": [k * 5e-324, -k * 5e-324]}) for k in range(1, 200)]
    df = spark.createDataFrame([(i, t, "topic-a", CLOCK) for i, t in enumerate(texts)], "offset long, value string, topic string, timestamp timestamp_ntz")
    assert {r.offset: r.original_message_size for r in en.enrich_records(df).collect()} == {i: len(t) for i, t in enumerate(texts)}


collisions = st.lists(st.tuples(st.sampled_from([*sorted(NAMES), "a", "b"]), values), min_size=1, max_size=6)


def _odd_escapes(text):
    """The same JSON with letters and solidi of its strings written as escapes."""
    return re.sub('"[^"]*"', lambda s: s[0].replace("/", "\\/").replace("a", "\\u0061"), text)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(collisions, st.booleans()), min_size=10, max_size=25))
def test_repeated_and_colliding_members_are_rewritten_in_place(spark, batch):
    rows, expected = [], []
    for i, (pairs, odd) in enumerate(batch):
        text = "{" + ",".join(f"{json.dumps(name)}:{json.dumps(value)}" for name, value in pairs) + "}"
        rows.append((i, _odd_escapes(text) if odd and "\\" not in text else text, "t", CLOCK))
        expected.append(dict(pairs))
    df = en.enrich_records(spark.createDataFrame(rows, "offset long, value string, topic string, timestamp timestamp_ntz"))
    assert "Python" not in df._jdf.queryExecution().toString()
    for r in df.collect():
        own, message = expected[r.offset], json.loads(r.message)
        assert r.original_message_size == len(json.dumps(own))
        assert list(message) == list(own | dict.fromkeys(en.ENRICHMENT_FIELDS))
        assert all(message[name] == own[name] for name in own if name not in en.OVERWRITTEN_FIELDS)
        stamped = own | {name: message[name] for name in en.ENRICHMENT_FIELDS[:8]} | {"source_topic": "topic-a", "destination_topic": "topic-b"}
        assert r.enriched_message_size == message["enriched_message_size"] == len(json.dumps(stamped))


MUTATIONS = st.sampled_from(["none", "truncate", "insert", "delete", "single_quotes", "trailing", "wrap"])
NOISE = st.sampled_from(list(",:{}[]\"'\\ \t\n0-.eE") + ["NaN", "true", "null", "x", "é"])


def _mutate(text, how, position, noise):
    at = position % (len(text) + 1)
    if how == "truncate":
        return text[:at]
    if how == "insert":
        return text[:at] + noise + text[at:]
    if how == "delete":
        return text[:at] + text[at + 1 :]
    if how == "single_quotes":
        return text.replace('"', "'")
    if how == "trailing":
        return text + noise
    if how == "wrap":
        return f"[{text}]"
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(values, MUTATIONS, st.integers(0, 200), NOISE), min_size=20, max_size=40))
def test_classification_matches_a_strict_parser(spark, batch):
    import model

    texts = [_mutate(json.dumps(v), how, pos, noise) for v, how, pos, noise in batch]
    rows = [(i, t, "topic-a", CLOCK) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset long, value string, topic string, timestamp timestamp_ntz")
    got = {r.offset: r.status for r in en.enrich_records(df).select("offset", "status").collect()}
    assert [got[i] for i in range(len(texts))] == [model.classify(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(
    st.lists(
        st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False, allow_subnormal=False)
        | st.floats(min_value=1e-300, max_value=1e-4)
        | st.floats(min_value=1e16, max_value=1e300),
        min_size=50,
        max_size=200,
    )
)
def test_published_doubles_are_shortest_round_trip(spark, numbers):
    from pyspark.sql import functions as F

    from quayside.operators.publish import json_double

    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i long, x double")
    got = {r.i: r.s for r in df.select("i", json_double(F.col("x")).alias("s")).collect()}
    assert [got[i] for i in range(len(numbers))] == [repr(float(x)) for x in numbers]
