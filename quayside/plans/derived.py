"""Jobs that combine topics with each other or with tables, split packed records, or erase a user.

Each writes what it makes below the session's shared state folder unless given a place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quayside.functions import json_text as jt
from quayside.functions import members as m
from quayside.operators import enrich as en
from quayside.operators import publish as pub
from quayside.session import run_folder
from quayside.sources import tables, topics

# ---------------------------------------------------------------- purchases and clicks


def _user_actions_of(records: DataFrame) -> DataFrame:
    """Messages with a user, an action and a time of their own, as typed columns."""
    payload = F.col("payload")
    return (
        topics.distinct_records(records, [*topics.POSITION, "value"])
        .withColumn("payload", m.parse_object(jt.decode_utf8(F.col("value"))))
        .select(
            *topics.POSITION,
            m.string_or_integer_text(payload, "user_id").alias("user_id"),
            m.as_string(payload, "action").alias("action"),
            m.as_double(payload, "timestamp").alias("time"),
            m.as_double(payload, "amount").alias("amount"),
        )
        .where("user_id is not null and action is not null and time is not null")
    )


def attribute_purchases(
    spark: SparkSession,
    folder: str,
    purchase_topic: str = "orders.v1",
    click_topic: str = "clickstream-raw",
    window: float = 1800.0,
) -> DataFrame:
    """Each purchase with the user's last click in the ``window`` seconds before it, if any.

    Clicks and purchases are merged in time order within (user, time slot of two windows), each
    click standing in its own slot and the next. A busy user is thereby split by time, and no
    pairs of clicks and purchases are made.
    """
    both = _user_actions_of(
        tables.load(spark, folder, "topic_records").where(F.col("topic").isin(purchase_topic, click_topic))
    )
    bought = F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")) == "purchase"
    slot = F.floor(F.col("time") / F.lit(2 * window))
    purchases = both.where((F.col("topic") == purchase_topic) & bought).select(
        "*", slot.alias("slot"), F.lit(True).alias("purchase")
    )
    clicks = both.where(F.col("topic") == click_topic).select(
        "*", F.explode(F.array(slot, slot + 1)).alias("slot"), F.lit(False).alias("purchase")
    )
    click = F.when(~F.col("purchase"), F.struct("action", "time", "partition", "offset"))
    before = Window.partitionBy("user_id", "slot").orderBy("time", "purchase", "partition", "offset")
    merged = clicks.unionByName(purchases).withColumn("click", F.last(click, ignorenulls=True).over(before))
    near = F.col("time") - F.col("click.time") <= window
    return merged.where("purchase").select(
        "partition",
        "offset",
        "user_id",
        F.col("time").alias("purchase_time"),
        "amount",
        *(F.when(near, F.col(f"click.{c}")).alias(f"click_{c}") for c in ("action", "time", "partition", "offset")),
    )


# ---------------------------------------------------------------- erasing a user


def _mentions(value: Column, user_ids: Sequence[str]) -> Column:
    """``value`` holds one of the ids with no ASCII letter or digit beside it."""
    ids = "|".join(re.escape(user_id) for user_id in user_ids)
    return F.coalesce(value.rlike(f"(?<![A-Za-z0-9])(?:{ids})(?![A-Za-z0-9])"), F.lit(False))


def records_about(records: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Positions of records whose key or value names one of the users.

    In valid JSON the strings are searched with their escapes undone, member names and repeated
    members included, and an integer ``user_id``; any other value is searched as a whole.
    """
    text = jt.decode_utf8(F.col("value"))
    read = records.select(*topics.POSITION, "key", text.alias("text"))
    read = read.withColumn("trimmed", jt.strip_json_space(F.col("text")))
    read = read.withColumn("wrapped", jt.wrapped_variant(F.col("trimmed")))
    read = read.withColumn("valid", jt.fenced(jt.is_single_value(F.col("trimmed"), F.col("wrapped"))))
    tokens = F.regexp_extract_all("text", F.lit(jt.STRING_TOKEN), 0)
    strings = F.from_json(F.concat(F.lit("["), F.array_join(tokens, ","), F.lit("]")), "array<string>")
    own_id = m.string_or_integer_text(F.try_variant_get("wrapped", "$[0]", "variant"), "user_id")
    in_strings = F.coalesce(F.exists(strings, lambda s: _mentions(s, user_ids)), _mentions(F.col("text"), user_ids))
    in_json = in_strings | _mentions(own_id, user_ids)
    found = _mentions(jt.decode_utf8(F.col("key")), user_ids) | F.when(F.col("valid"), in_json).otherwise(
        _mentions(F.col("text"), user_ids)
    )
    return read.where(found).select(*topics.POSITION).distinct()


def erase_user(
    spark: SparkSession, folder: str, user_ids: Sequence[str] = ("u0000000042",), target: str | None = None
) -> DataFrame:
    """Write the source and sink topics anew without records that name the users; returns what was left out.

    The new tables are ``topic_records.parquet`` and ``sink_records.parquet`` in ``target``, with all
    other records unchanged. The stored topics themselves stay until their owner replaces them.
    """
    target = target or run_folder(spark, "erase_user")
    erased = []
    for side, name in (("source", "topic_records"), ("sink", "sink_records")):
        records = tables.load(spark, folder, name)
        listed = f"{target}/erased/side={side}"
        records_about(records, user_ids).write.parquet(listed)
        positions = spark.read.parquet(listed)
        records.join(positions, topics.POSITION, "left_anti").select(*records.columns).write.parquet(
            f"{target}/{name}.parquet"
        )
        erased.append(positions.select(F.lit(side).alias("side"), *topics.POSITION))
    return erased[0].unionByName(erased[1])


# ---------------------------------------------------------------- packed records

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},]', re.DOTALL)


def top_level_parts(text: str, inside: int) -> list[str]:
    """The values ``inside`` an array (1), or standing one after the other (0), each as written."""
    parts, depth, start = [], 0, inside
    for token in _TOKEN.finditer(text):
        mark = token.group()
        if mark in "[{":
            depth += 1
        elif mark in "]}":
            depth -= 1
        if depth == inside and mark == "," and inside or depth == 0 and mark in "]}":
            end = token.start() if inside else token.end()
            parts.append(text[start:end].strip(jt.JSON_SPACE))
            start = token.end()
    return [part for part in (*parts, text[start:].strip(jt.JSON_SPACE)) if part]


@pandas_udf(T.ArrayType(T.StringType()))
def _parts(text: pd.Series) -> pd.Series:
    split = [None if t is None else top_level_parts(t, int(t.startswith("["))) for t in text]
    return pd.Series(split, index=text.index, dtype=object)


def unbatched(records: DataFrame) -> DataFrame:
    """Records with ``message`` and ``position``: elements of an array, objects written back to back, or the whole text."""
    read = records.withColumn("text", jt.decode_utf8(F.col("value")))
    read = read.withColumn("trimmed", jt.strip_json_space(F.col("text")))
    status = jt.classify(F.col("text"), F.col("trimmed"), jt.wrapped_variant(F.col("trimmed")))
    read = read.withColumn("whole", jt.fenced(status))
    is_array = F.col("whole") == jt.STATUS_ARRAY
    neighbours = F.col("trimmed").startswith("{") & F.col("trimmed").rlike(r"\}[ \t\r\n]*+\{")
    maybe_objects = (F.col("whole") == jt.STATUS_MALFORMED) & neighbours
    read = read.withColumn("parts", _parts(F.when(is_array | maybe_objects, F.col("trimmed"))))
    # Objects back to back are valid exactly if they are once commas stand between them.
    listed = F.concat(F.lit("["), F.array_join("parts", ","), F.lit("]"))
    all_objects = F.forall("parts", lambda part: part.startswith("{")) & jt.is_single_value(
        listed, jt.wrapped_variant(listed)
    )
    splits = (F.size("parts") > 0) & (is_array | (maybe_objects & all_objects))
    messages = F.when(splits, F.col("parts")).otherwise(F.array("text"))
    return read.select(*records.columns, F.posexplode(messages).alias("position", "packed"))


def unbatch_messages(
    spark: SparkSession, folder: str, sink: topics.Sink | None = None, sink_topic: str = en.DEFAULT_SINK_TOPIC
) -> DataFrame:
    """Enrich every message of records that hold several, each by itself, and append all to the sink topic."""
    sink = sink or f"{run_folder(spark, 'unbatch_messages')}/sink"
    records = topics.distinct_records(tables.load(spark, folder, "topic_records"), topics.ENRICH_COLUMNS)
    out = en.enrich_records(unbatched(records), sink_topic=sink_topic, value_col="packed").select(
        *topics.POSITION, "position", "status", F.col("message").alias("value")
    )
    headers = {"source_topic": "topic", "partition": "partition", "offset": "offset", "position": "position"}
    topics.append_messages(out, sink, sink_topic, headers | {"status": "status"})
    if not isinstance(sink, str):
        return out
    schema = "value binary, headers array<struct<key:string,value:binary>>"
    return spark.read.schema(schema).parquet(sink).select(
        topics.header_value("source_topic").alias("topic"),
        *(topics.header_value(c).cast(t).alias(c) for c, t in (("partition", "int"), ("offset", "long"), ("position", "int"))),
        topics.header_value("status").alias("status"),
        F.col("value").cast("string").alias("value"),
    )


# ---------------------------------------------------------------- orders with their customers

ORDER_CLOCK = "2024-01-01 00:00:00.120999"


def with_customers(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """``order_id`` and ``value``: each order as an enriched message that ends with its customer."""
    amount = F.col("o_totalprice").cast("double")
    finite = F.when(~F.isnan(amount) & (F.abs(amount) != float("inf")), amount)
    published = orders.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        pub.json_object(
            [
                pub.member("order_id", F.col("o_orderkey").cast("string")),
                pub.member("customer_id", F.col("o_custkey").cast("string")),
                pub.member("amount", pub.json_double(finite)),
            ]
        ).alias("value"),
    )
    enriched = en.enrich_records(
        published,
        sink_topic="orders.enriched",
        source_topic="orders.v1",
        clock=F.lit(ORDER_CLOCK).cast("timestamp_ntz"),
        node="enricher-node-1",
    ).select("order_id", "customer_id", "message")
    names = nations.where("n_nationkey is not null").groupBy("n_nationkey").agg(F.max("n_name").alias("n_name"))
    known = customers.join(names, customers["c_nationkey"] == names["n_nationkey"], "left").select(
        "c_custkey",
        F.to_json(
            F.struct(F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"), F.col("n_name").alias("nation")),
            {"ignoreNullFields": "false"},
        ).alias("customer"),
    )
    open_end = F.substring("message", F.lit(1), F.length("message") - 1)
    customer = F.coalesce(F.col("customer"), F.lit("null"))
    return enriched.join(known, F.col("customer_id") == F.col("c_custkey"), "left").select(
        "order_id", F.concat(open_end, F.lit(', "customer": '), customer, F.lit("}")).alias("value")
    )


def lookup_enrich(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream orders as messages, each enriched and given its customer, to the sink topic; read back.

    With a ``state`` folder, a later call reads only orders that are new.
    """
    from quayside.streaming.pipelines import run_to_end, table_stream

    base = state or run_folder(spark, "lookup_enrich")
    customers, nations = (tables.load(spark, folder, name) for name in ("customer", "nation"))
    out = with_customers(table_stream(spark, folder, "orders"), customers, nations)

    def append(batch: DataFrame, batch_id: int) -> None:
        records = topics.keyless(batch, "orders.enriched", {"order_id": "order_id"})
        topics.write_records(records, f"{base}/sink/batch={batch_id}", mode="overwrite")

    writer = out.writeStream.foreachBatch(append).option("checkpointLocation", f"{base}/checkpoint")
    run_to_end(writer.trigger(availableNow=True).start())
    schema = "value binary, headers array<struct<key:string,value:binary>>"
    return spark.read.schema(schema).parquet(f"{base}/sink").select(
        topics.header_value("order_id").cast("long").alias("order_id"), F.col("value").cast("string").alias("value")
    )
