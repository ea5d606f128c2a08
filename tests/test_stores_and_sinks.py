"""Jobs that go on from what an earlier run stored, and appending messages to topics."""

import datetime as dt
import json

from quayside.plans import records
from quayside.streaming import pipelines


def test_a_second_archive_run_adds_nothing(spark, sf0001, scratch):
    first = records.archive_topic(spark, sf0001, f"{scratch}/archive").count()
    assert records.archive_topic(spark, sf0001, f"{scratch}/archive").count() == first > 0


def test_commits_update_the_rows_of_an_offset_store(spark, sf0001, scratch):
    from quayside.plans import stores

    for _ in range(2):
        commits = records.commit_progress(spark, sf0001, store=f"{scratch}/offsets").count()
    assert stores.latest_version(spark, f"{scratch}/offsets") == 1
    assert stores.read_latest(spark, f"{scratch}/offsets").count() == commits


def test_a_second_stream_run_reads_only_new_records(spark, sf0001, scratch):
    first = pipelines.stream_enrich(spark, sf0001, state=scratch).count()
    assert pipelines.stream_enrich(spark, sf0001, state=scratch).count() == first > 0


def test_lag_counts_whole_blocks_and_the_block_of_the_commit(spark, scratch):
    offsets = [0, 5, 65_535, 65_536, 70_000, 200_000]
    spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long").write.parquet(
        f"{scratch}/topic_records.parquet"
    )
    commits = [("inside", 5), ("edge", 65_536), ("end", 200_001), ("beyond", 300_000)]
    spark.createDataFrame(
        [(g, "t", 0, o, 1) for g, o in commits],
        "group_id string, topic string, partition int, committed_offset long, commit_time long",
    ).write.parquet(f"{scratch}/committed_offsets.parquet")
    lag = {r["group_id"]: r["lag"] for r in records.consumer_lag(spark, scratch).collect()}
    assert lag == {"inside": 5, "edge": 3, "end": 0, "beyond": 6}
