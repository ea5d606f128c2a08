"""Rewrite the few messages whose own members must change, with column expressions alone.

A message comes here when a metadata field can't simply be appended: a member is repeated or named
like an enrichment field, or its escapes or numbers aren't spelled as the service would spell them.
Its members become an ordered map from name to JSON text. Maps are joined so that a name keeps its
first place and takes its last value, as the service promises for repeated and colliding members.

Sizes are measured on the message as a variant, which keeps each member once. Numbers are put in
strings first, since a variant would write 1.0 as 1, and each is then charged at its shortest spelling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import json_text as jt
from quayside.functions import members
from quayside.operators.publish import json_double, json_string

# The placeholders the size of an enriched message is measured with: the service
# measures before the real topic names are set.
SIZE_SOURCE_TOPIC = "topic-a"
SIZE_SINK_TOPIC = "topic-b"

#: Marks a string that was a number. One character of the private area, so six in canonical size.
_MARK = ""
#: The next number outside strings, after anything else.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _marked(text: Column) -> Column:
    """The text with each number in a marked string, so that no reader respells it."""
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def _number_length(token: Column) -> Column:
    """Length of a number as the service spells it; one that no double holds stays as it is."""
    double = token.cast("double")
    fraction = token.rlike("[.eE]") & (F.abs(double) < float("inf"))
    return F.when(fraction, F.length(json_double(double))).when(token == "-0", 1).otherwise(F.length(token))


def written_size(text: Column) -> Column:
    """Canonical size of any JSON text: repeated members count once, escapes and numbers in shortest form."""
    # Without double backslashes every backslash left starts an escape. Halves of surrogate pairs, which
    # may stand alone, become private characters: both cost six characters.
    escapes = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    whole = F.regexp_replace(escapes, r"\\u[dD]([89a-fA-F][0-9a-fA-F]{2})", r"\\uE$1")

    def measured(once: Column) -> Column:
        numbers = F.regexp_extract_all(once, F.lit(f'"{_MARK}([^"]*)"'), 1)
        spelling = F.aggregate(numbers, F.lit(0), lambda total, n: total + _number_length(n) - F.length(n) - 8)
        return jt.canonical_size(once, jt.structure_text(once)) + spelling

    return _let(F.to_json(F.try_parse_json(_marked(whole))), measured)


def own_members(text: Column, payload: Column) -> Column:
    """The members of an object text in order, as a map from name to JSON text; a repeated one has its last value."""
    kinds = members.top_level_members(payload)

    def with_kinds(kind: Column) -> Column:
        values = F.map_from_entries(F.map_entries(F.from_json(_marked(text), "map<string,string>")))
        is_string = lambda name: F.coalesce(F.schema_of_variant(F.try_element_at(kind, name)) == "STRING", F.lit(False))
        return F.transform_values(
            values,
            lambda name, value: F.when(value.isNull(), "null")
            .when(is_string(name), json_string(value))
            .otherwise(F.regexp_replace(value, f'^{_MARK}|"{_MARK}([^"]*)"', "$1")),
        )

    return _let(kinds, with_kinds)


def object_text(fields: Column) -> Column:
    """A map from name to JSON text written as one object."""
    pairs = F.transform(F.map_entries(fields), lambda e: F.concat(json_string(e["key"]), F.lit(": "), e["value"]))
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def _fields(values: Mapping[str, Column]) -> Column:
    return F.create_map(*(c for name, value in values.items() for c in (F.lit(name), F.coalesce(value, F.lit("null")))))


def rewritten(
    text: Column,
    payload: Column,
    stamps: Mapping[str, Column],
    node: Column,
    extra: Mapping[str, Column],
    texts: Mapping[str, Column],
) -> Column:
    """Struct(value, original_size, enriched_size) of the message with ``stamps`` set; null for a null ``text``.

    ``stamps`` maps the fields up to ``enrichment_type`` to JSON texts, in order; a ``message_id`` of the
    message's own is kept. ``extra`` members come last, then ``texts``, which are JSON already; those that are null are left out.
    """
    size = lambda n: n.cast("string")

    def build(own: Column) -> Column:
        kept = {**stamps, "message_id": F.coalesce(F.try_element_at(own, F.lit("message_id")), stamps["message_id"])}
        placeholders = {"source_topic": json_string(F.lit(SIZE_SOURCE_TOPIC)), "destination_topic": json_string(F.lit(SIZE_SINK_TOPIC))}

        # The message before its size is known; a size of one digit stands in for it.
        before = object_text(F.map_concat(own, _fields({**kept, **placeholders, "original_message_size": F.lit("0")})))

        def finished(sizes: Column) -> Column:
            original = sizes[0]
            enriched = sizes[1] + F.length(size(original)) - 1
            last = {"original_message_size": size(original), "enriched_message_size": size(enriched), "processing_node": node}
            parts = [own, _fields({**kept, **last})]
            if extra or texts:
                bracketed = {name: F.when(c.isNotNull(), F.to_json(F.array(c))) for name, c in extra.items()}
                added = {name: F.substring(b, F.lit(2), F.length(b) - 2) for name, b in bracketed.items()} | dict(texts)
                more = F.create_map(*(c for name, value in added.items() for c in (F.lit(name), value)))
                parts.append(F.map_filter(more, lambda _, value: value.isNotNull()))
            return F.struct(
                object_text(F.map_concat(*parts)).alias("value"),
                original.alias("original_size"),
                enriched.alias("enriched_size"),
            )

        return _let(F.transform(F.array(text, before), written_size), finished)

    return F.when(text.isNotNull(), _let(own_members(text, payload), build))
