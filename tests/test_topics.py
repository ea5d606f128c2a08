"""Topic source and sink helpers: Kafka options, sink records and their headers."""

from quayside.sources import topics


def test_kafka_source_options_read_one_topic_from_the_earliest():
    options = topics.kafka_source_options("broker:9092", "topic-a", max_offsets_per_trigger=500, min_partitions=16)
    assert options["subscribe"] == "topic-a"
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "500"
    assert options["minPartitions"] == "16"
    assert options["includeHeaders"] == "true"


def test_sink_records_carry_source_position_and_no_key(spark):
    df = spark.createDataFrame(
        [("topic-a", 3, 17, "object", '{"a": 1}')], "topic string, partition int, offset long, status string, message string"
    )
    sink = topics.as_sink_records(df, "topic-b")
    assert sink.columns == ["key", "value", "topic", "headers"]
    back = topics.read_back_sink(sink).first()
    assert (back.source_topic_header, back.source_partition, back.source_offset, back.status) == ("topic-a", 3, 17, "object")
    assert back.value == '{"a": 1}' and back.key is None and back.topic == "topic-b"


def test_copies_of_a_record_collapse_to_one(spark):
    rows = [("t", 0, 1, b"x"), ("t", 0, 1, b"x"), ("t", 0, 2, b"x"), ("u", 0, 1, None), ("u", 0, 1, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert topics.distinct_records(df).count() == 3
