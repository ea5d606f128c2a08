"""Order-dependent and keyed reports on small hand-built topics, checked by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.sequence import with_previous
from quayside.plans import records as rp

T0 = dt.datetime(2026, 2, 3, 12, 0, 0)
SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def _topic_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        offset = 0
        for _ in range(n):
            offset += rnd.choice([1, 1, 1, 2, 5])
            key = rnd.choice([None, b"k1", b"k2", b"hot", b"hot", b"hot"])
            value = rnd.choice([None, b'{"a":1}', b'{"a":2}', b"[1]"])
            rows.append((key, value, "t", p, offset, T0 + dt.timedelta(seconds=offset), 0, None))
            if rnd.random() < 0.1:  # a producer retry: same key and value at the next offset
                offset += 1
                rows.append((key, value, "t", p, offset, T0 + dt.timedelta(seconds=offset), 0, None))
    rows += rows[:25]  # overlapping reads: exact copies of records already present
    return rows


def test_with_previous_across_blocks(spark):
    rows = [("a", o, o * 10) for o in [0, 1, 2, 5, 6, 13, 14, 40, 41, 42]]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = with_previous(df, ["k"], "o", ["v"], block_size=4).orderBy("o").collect()
    prev = [None] + [r[1] for r in rows[:-1]]
    assert [r.prev_o for r in out] == prev
    assert [r.prev_v for r in out] == [None if p is None else p * 10 for p in prev]


def _brute(rows):
    seen = {}
    for r in rows:
        seen[(r[2], r[3], r[4])] = r
    return seen


def test_producer_retries_and_gaps(spark, tmp_path):
    rows = _topic_rows()
    path = str(tmp_path / "topic_records.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    folder = str(tmp_path)
    records = _brute(rows)
    by_partition = {}
    for (t, p, o), r in sorted(records.items()):
        by_partition.setdefault((t, p), []).append(r)
    expected_retry, expected_gaps = {}, set()
    for (t, p), rs in by_partition.items():
        for i, r in enumerate(rs):
            expected_retry[(t, p, r[4])] = i > 0 and (rs[i - 1][0], rs[i - 1][1]) == (r[0], r[1])
            if i > 0 and r[4] - rs[i - 1][4] > 1:
                expected_gaps.add((t, p, rs[i - 1][4] + 1, r[4] - 1))
    got = {(r.topic, r.partition, r.offset): r.is_retry for r in rp.dedupe_producer_retries(spark, folder).collect()}
    assert got == expected_retry
    gaps = {(r.topic, r.partition, r.gap_start, r.gap_end) for r in rp.offset_gaps(spark, folder).collect()}
    assert gaps == expected_gaps


def test_compaction_hot_keys_and_largest(spark, tmp_path):
    rows = _topic_rows(seed=11)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "topic_records.parquet"))
    folder = str(tmp_path)
    records = _brute(rows)
    latest = {}
    for (t, p, o), r in sorted(records.items()):
        if r[0] is not None:
            latest[(t, p, r[0])] = r
    expected = {k: (r[4], r[1]) for k, r in latest.items() if r[1] is not None}
    got = {(r.topic, r.partition, bytes(r.key)): (r.offset, bytes(r.value)) for r in rp.compact_topic_by_key(spark, folder).collect()}
    assert got == expected

    counts = {}
    for r in records.values():
        if r[0] is not None:
            counts[r[0]] = counts.get(r[0], 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    top = rp.hot_keys_top(spark, folder).orderBy("rank").collect()
    assert [(bytes(r.key), r.records) for r in top] == ranked[:10]
    assert abs(top[0].share - ranked[0][1] / len(records)) < 1e-12

    sized = sorted(
        ((len(r[1]), p, o) for (t, p, o), r in records.items() if r[1] is not None),
        key=lambda x: (-x[0], x[1], x[2]),
    )[:20]
    largest = rp.largest_messages(spark, folder).orderBy("rank").collect()
    assert [(r.value_bytes, r.partition, r.offset) for r in largest] == sized


def test_invalid_utf8_first_bad_byte(spark, tmp_path):
    # Deliberately corrupted byte strings, made up for the test.
    values = [b"ok", b"a\xffb", b"\xe2\x82", b"ab\xc0\xaf", b"\xed\xa0\x80x", "é".encode() + b"\xf5"]
    rows = [(None, v, "t", 0, i, T0, 0, None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "topic_records.parquet"))
    got = {r.offset: (r.first_bad_byte, r.value_bytes) for r in rp.invalid_utf8_report(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 3), 2: (0, 2), 3: (2, 4), 4: (0, 4), 5: (2, 3)}


def test_status_counts_sum_to_records(spark, sf001):
    counts = rp.status_counts_by_partition(spark, sf001)
    per_partition = counts.groupBy("topic", "partition").agg(F.sum("records").alias("n"))
    records = rp._records(spark, sf001, ["topic", "partition", "offset"]).groupBy("topic", "partition").count()
    assert per_partition.join(records, ["topic", "partition"]).where("n != count").count() == 0


def test_store_upserts_keep_newest_and_survive_a_failed_version(spark, tmp_path):
    from quayside.plans import stores

    table = str(tmp_path / "kv")
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, offset long, v string")
    stores.upsert(spark, table, first, ["k"], newest_first=[F.col("offset")])
    # A version folder left behind by a failed attempt (no _SUCCESS marker).
    spark.createDataFrame([("z", 9, "junk")], "k string, offset long, v string").write.parquet(f"{table}/v=1")
    import os

    os.remove(os.path.join(table, "v=1", "_SUCCESS"))
    second = spark.createDataFrame([("a", 0, "old"), ("b", 2, None), ("c", 1, "new")], "k string, offset long, v string")
    path = stores.upsert(spark, table, second, ["k"], newest_first=[F.col("offset")], deleted=F.col("v").isNull())
    assert path.endswith("v=1")
    got = {r.k: (r.offset, r.v) for r in stores.read_latest(spark, table).collect()}
    assert got == {"a": (1, "x"), "c": (1, "new")}


def test_archive_reruns_add_nothing(spark, tmp_path):
    rows = _topic_rows(seed=3, n=50)
    records = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "archive")
    rp.archive_records(spark, records, path)
    first = rp.read_archive(spark, path).count()
    rp.archive_records(spark, records.limit(40), path)
    rp.archive_records(spark, records, path)
    archived = rp.read_archive(spark, path)
    assert archived.count() == first == len(_brute(rows))
    assert archived.select("topic", "partition", "offset").distinct().count() == first
