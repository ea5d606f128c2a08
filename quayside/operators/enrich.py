"""Message enrichment: classify each record, enrich JSON objects, turn the rest into error records.

``enrich_records`` is one narrow transform (no shuffle) that works on a batch or
a streaming DataFrame of topic records. For each record it yields

- ``status``: object, array, scalar, malformed or null;
- for objects, the message with its own members first and then ten metadata
  members: processed_at, processing_timestamp, message_id (only when the
  message has none), source_topic, destination_topic, enrichment_version,
  enrichment_type, original_message_size, enriched_message_size, processing_node;
- for everything else, an error record: error, original_message, error_details,
  processed_at, processing_timestamp, source_topic, destination_topic,
  enrichment_version (always 1.0) and enrichment_type ``error_handling``.

Most objects are enriched by splicing text: the payload's closing brace is
replaced by the metadata members, so the payload passes through byte for byte.
Objects whose own members must change (a repeated key, a member named like an
enrichment field, non-canonical spelling) go through :mod:`quayside.operators.rewrite`.

The two sizes follow the service's canonical measure: ``original_message_size``
is the canonical length of the message, ``enriched_message_size`` that of the
message after fields 1 to 8 are set, measured with the topic placeholders
``topic-a`` and ``topic-b``, before ``enriched_message_size`` and
``processing_node`` are set.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import clock as clk
from quayside.functions import json_text as jt
from quayside.operators import rewrite
from quayside.operators.publish import json_string

ENRICHMENT_FIELDS = (
    "processed_at",
    "processing_timestamp",
    "message_id",
    "source_topic",
    "destination_topic",
    "enrichment_version",
    "enrichment_type",
    "original_message_size",
    "enriched_message_size",
    "processing_node",
)
# Fields that replace an input member of the same name (message_id is kept instead).
OVERWRITTEN_FIELDS = tuple(f for f in ENRICHMENT_FIELDS if f != "message_id")

ENRICHMENT_VERSION = "1.0"
ENRICHMENT_TYPE = "basic_metadata"
ERROR_TYPE = "error_handling"
ERROR_TEXT = "Failed to parse message"
DEFAULT_NODE = "spark"
DEFAULT_SINK_TOPIC = "topic-b"

# error_details per status; the wording is ours.
ERROR_DETAILS = {
    jt.STATUS_MALFORMED: "malformed JSON: not exactly one JSON value",
    jt.STATUS_ARRAY: "top-level JSON array, expected an object",
    jt.STATUS_SCALAR: "top-level JSON scalar, expected an object",
    jt.STATUS_NULL: "null message value",
}

# Columns enrich_records adds; callers drop or keep them as they need.
WORK_COLUMNS = ("_trimmed", "_wrapped", "_structure", "_keys", "_exact", "_has_id")


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _member_cost(name: str, value_length: Column) -> Column:
    """Characters one member adds to a canonical object: separator, quoted key, ': ', value."""
    return F.lit(len(name) + 6) + value_length


def _digits(number: Column) -> Column:
    return F.length(number.cast("string")).cast("long")


def enrich_records(
    records: DataFrame,
    *,
    sink_topic: str | Column = DEFAULT_SINK_TOPIC,
    source_topic: str | Column | None = None,
    clock: Column | None = None,
    node: str | Column = DEFAULT_NODE,
    version: str | Column = ENRICHMENT_VERSION,
    extra_fields: Mapping[str, Column] | None = None,
    json_fields: Mapping[str, Column] | None = None,
    value_col: str = "value",
    id_with_position: bool = False,
) -> DataFrame:
    """Classify and enrich every record; adds ``text``, ``status``, the metadata columns and ``message``.

    ``records`` needs a ``value`` column (binary or string) and, unless given
    explicitly, ``topic`` (the source topic) and ``timestamp`` (the clock).
    ``extra_fields`` are appended to enriched messages after processing_node;
    they do not count in the sizes. ``json_fields`` come after them, each column holding the member's
    value as JSON text; null leaves it out. Null rows of ``node`` or ``version`` fall back
    to the defaults. Generated ids are ``msg_<milliseconds>``, which repeat within a
    millisecond; ``id_with_position`` appends ``_<partition>_<offset>`` to make them unique.
    """
    source = F.col("topic") if source_topic is None else _lit(source_topic)
    clock_col = F.col("timestamp") if clock is None else clock
    extra, texts = dict(extra_fields or {}), dict(json_fields or {})
    overwrite_names = list(OVERWRITTEN_FIELDS) + [n for n in (*extra, *texts) if n not in OVERWRITTEN_FIELDS]
    node_col = F.coalesce(F.nullif(_lit(node), F.lit("")), F.lit(DEFAULT_NODE))
    version_col = F.coalesce(_lit(version), F.lit(ENRICHMENT_VERSION))

    raw = F.col(value_col)
    value_type = dict(records.dtypes)[value_col]
    text = jt.decode_utf8(raw) if value_type == "binary" else raw

    # Each stage is one projection; later stages read the columns earlier ones computed.
    df = records.withColumns({"text": text})
    df = df.withColumns({"_trimmed": jt.strip_json_space(F.col("text"))})
    df = df.withColumns({"_wrapped": jt.wrapped_variant(F.col("_trimmed"))})
    # Status and the exact-path flag are fenced, so filters on them stay after the parse.
    df = df.withColumns({"status": jt.fenced(jt.classify(F.col("text"), F.col("_trimmed"), F.col("_wrapped")))})

    is_object = F.col("status") == jt.STATUS_OBJECT
    df = df.withColumns(
        {
            "_structure": F.when(is_object, jt.structure_text(F.col("_trimmed"))),
            "_keys": F.when(is_object, F.json_object_keys(F.col("_trimmed"))),
            "processed_at": clk.processed_at(clock_col),
            "processing_timestamp": clk.processing_timestamp(clock_col),
            "source_topic": source,
            "destination_topic": _lit(sink_topic),
            "enrichment_version": F.when(is_object, version_col).otherwise(F.lit(ENRICHMENT_VERSION)),
            "enrichment_type": F.when(is_object, F.lit(ENRICHMENT_TYPE)).otherwise(F.lit(ERROR_TYPE)),
            "processing_node": F.when(is_object, node_col),
        }
    )
    keys = F.col("_keys")
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    collides = F.arrays_overlap(keys, F.array(*[F.lit(n) for n in overwrite_names]))
    # Cheapest tests first: the conditions short-circuit, and the nested-key check re-serialises.
    replaces_metadata = F.lit(not set(ENRICHMENT_FIELDS).isdisjoint((*extra, *texts)))
    needs_exact = (
        replaces_metadata
        | repeated
        | collides
        | jt.has_noncanonical_escape(F.col("_trimmed"))
        | ~jt.numbers_are_canonical(F.col("_structure"))
        | jt.has_nested_repeated_key(
            F.col("_structure"), F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")
        )
    )
    df = df.withColumns(
        {
            "_exact": jt.fenced(is_object & needs_exact),
            "_has_id": is_object & F.array_contains(keys, "message_id"),
        }
    )
    generated_id = clk.generated_message_id(F.col("processing_timestamp"))
    if id_with_position:
        generated_id = F.concat_ws("_", generated_id, F.col("partition").cast("string"), F.col("offset").cast("string"))

    error_details = F.when(~is_object, _error_details(F.col("status")))

    # Most rows: sizes from the text, payload spliced with the metadata. The few rows whose own
    # members must change are rewritten member by member; the others pass a null there.
    exact_text = F.when(F.col("_exact"), F.col("_trimmed"))
    stamps = {
        "processed_at": json_string(F.col("processed_at")),
        "processing_timestamp": F.col("processing_timestamp").cast("string"),
        "message_id": json_string(generated_id),
        "source_topic": json_string(F.col("source_topic")),
        "destination_topic": json_string(F.col("destination_topic")),
        "enrichment_version": json_string(F.col("enrichment_version")),
        "enrichment_type": json_string(F.col("enrichment_type")),
    }
    payload_of = F.when(F.col("_exact"), F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
    # Fenced, so that later filters on the message don't repeat the work below it.
    df = df.withColumns(
        {"_exact_out": jt.fenced(rewrite.rewritten(exact_text, payload_of, stamps, json_string(F.col("processing_node")), extra, texts))}
    )
    exact_row = F.col("_exact")
    df = df.withColumns(
        {
            "original_message_size": F.when(exact_row, F.col("_exact_out.original_size")).when(
                is_object, jt.canonical_size(F.col("_trimmed"), F.col("_structure"))
            )
        }
    )
    n = F.col("original_message_size")
    added = (
        _member_cost("processed_at", F.coalesce(F.length("processed_at") + 2, F.lit(4)))
        + _member_cost("processing_timestamp", F.coalesce(_digits(F.col("processing_timestamp")), F.lit(4)))
        + F.when(F.col("_has_id"), F.lit(0)).otherwise(
            _member_cost("message_id", F.coalesce(F.length(generated_id) + 2, F.lit(4)))
        )
        + _member_cost("source_topic", jt.json_string_length(F.lit(rewrite.SIZE_SOURCE_TOPIC)))
        + _member_cost("destination_topic", jt.json_string_length(F.lit(rewrite.SIZE_SINK_TOPIC)))
        + _member_cost("enrichment_version", jt.json_string_length(F.col("enrichment_version")))
        + _member_cost("enrichment_type", jt.json_string_length(F.lit(ENRICHMENT_TYPE)))
        + _member_cost("original_message_size", _digits(n))
        - F.when(jt.is_empty_object(F.col("_structure")), F.lit(2)).otherwise(F.lit(0))
    )
    trimmed = F.col("_trimmed")
    df = df.withColumns(
        {
            "enriched_message_size": F.when(exact_row, F.col("_exact_out.enriched_size")).when(
                is_object, (n + added).cast("long")
            ),
            "message_id": F.when(~is_object, F.lit(None).cast("string"))
            .when(exact_row, F.get_json_object("_exact_out.value", "$.message_id"))
            .when(F.col("_has_id"), F.get_json_object(trimmed, "$.message_id"))
            .otherwise(generated_id),
            "error_details": error_details,
        }
    )
    spliced = F.concat(
        F.substring(trimmed, F.lit(1), F.length(trimmed) - 1),
        F.when(jt.is_empty_object(F.col("_structure")), F.lit("")).otherwise(F.lit(", ")),
        _metadata_members(generated_id, extra, texts),
        F.lit("}"),
    )
    message = F.when(~is_object, error_record(F.col("error_details"))).when(exact_row, F.col("_exact_out.value")).otherwise(spliced)
    return df.withColumns({"message": message}).drop("_exact_out")


def _quoted(s: Column) -> Column:
    """A JSON string literal of ``s`` (escaped by Spark's JSON writer)."""
    arr = F.to_json(F.array(s))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _metadata_members(generated_id: Column, extra: Mapping[str, Column], texts: Mapping[str, Column]) -> Column:
    """The metadata members as JSON text (``"name": value`` pairs joined by ', ').

    Clock fields, ids and sizes are digits and ASCII letters, so they are quoted
    without an escaping pass; topics, version and node may hold anything and go
    through the JSON writer.
    """
    # A missing clock (null timestamp) writes JSON nulls rather than losing the message.
    parts = [
        F.lit('"processed_at": '), _quoted(F.col("processed_at")), F.lit(", "),
        F.lit('"processing_timestamp": '),
        F.coalesce(F.col("processing_timestamp").cast("string"), F.lit("null")),
        F.lit(", "),
        F.when(
            ~F.col("_has_id"), F.concat(F.lit('"message_id": '), _quoted(generated_id), F.lit(", "))
        ).otherwise(F.lit("")),
        F.lit('"source_topic": '), _quoted(F.col("source_topic")), F.lit(", "),
        F.lit('"destination_topic": '), _quoted(F.col("destination_topic")), F.lit(", "),
        F.lit('"enrichment_version": '), _quoted(F.col("enrichment_version")), F.lit(", "),
        F.lit(f'"enrichment_type": "{ENRICHMENT_TYPE}", '),
        F.lit('"original_message_size": '), F.col("original_message_size").cast("string"), F.lit(", "),
        F.lit('"enriched_message_size": '), F.col("enriched_message_size").cast("string"), F.lit(", "),
        F.lit('"processing_node": '), _quoted(F.col("processing_node")),
    ]
    if extra:
        extra_json = F.to_json(F.struct(*[c.alias(name) for name, c in extra.items()]))
        members = F.substring(extra_json, F.lit(2), F.length(extra_json) - 2)
        parts.append(F.when(F.length(members) > 0, F.concat(F.lit(", "), members)).otherwise(F.lit("")))
    for name, text in texts.items():
        parts.append(F.coalesce(F.concat(F.lit(", "), _quoted(F.lit(name)), F.lit(": "), text), F.lit("")))
    return F.concat(*parts)


def error_record(details: Column) -> Column:
    """The error record of an enriched frame's row, with ``details`` as its reason."""
    fields = {
        "error": F.lit(ERROR_TEXT),
        "original_message": F.col("text"),
        "error_details": details,
        **{name: F.col(name) for name in ("processed_at", "processing_timestamp", "source_topic", "destination_topic")},
        "enrichment_version": F.lit(ENRICHMENT_VERSION),
        "enrichment_type": F.lit(ERROR_TYPE),
    }
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())), {"ignoreNullFields": "false"})


def _error_details(status: Column) -> Column:
    expr = None
    for key, text in ERROR_DETAILS.items():
        expr = (F.when if expr is None else expr.when)(status == key, F.lit(text))
    return expr


def drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop(*WORK_COLUMNS)


def payload(df: DataFrame) -> Column:
    """The parsed message of an enriched frame, as a variant (null unless status is object)."""
    return F.when(F.col("status") == jt.STATUS_OBJECT, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))


def error_filter_keeps(message: Column) -> Column:
    """The service's optional filter: keep outputs whose text lacks the quoted word error."""
    return ~jt.contains_quoted_error(message)
