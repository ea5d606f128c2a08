"""Typed access to top-level members of parsed JSON messages (variants).

Messages have no fixed schema, so every accessor first checks the member's JSON
type: a string is never turned into a number and a number never into a string,
and a missing or null member gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import json_text as jt


def parse_object(text: Column) -> Column:
    """Variant of a strict single JSON object text, else null."""
    trimmed = jt.strip_json_space(text)
    wrapped = jt.wrapped_variant(trimmed)
    ok = jt.is_single_value(trimmed, wrapped) & (F.substring(trimmed, 1, 1) == "{")
    return jt.fenced(F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant")))


def member(payload: Column, name: str) -> Column:
    """The member as a variant; SQL null when absent (a JSON null stays a variant null)."""
    return F.try_variant_get(payload, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array; null when absent."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def as_string(payload: Column, name: str) -> Column:
    """The member when it is a JSON string."""
    value = member(payload, name)
    return F.when(kind(value) == "string", F.try_variant_get(value, "$", "string"))


def is_integer(payload: Column, name: str) -> Column:
    """The member is a JSON number written without fraction or exponent.

    Integers beyond a long are kept as decimals of 19 digits or more without a fraction.
    """
    return F.schema_of_variant(member(payload, name)).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$")


def as_long(payload: Column, name: str) -> Column:
    """The member when it is a JSON integer that fits a long."""
    return F.when(is_integer(payload, name), F.try_variant_get(payload, f"$.{name}", "long"))


def as_double(payload: Column, name: str) -> Column:
    """The member when it is a JSON number, integers included."""
    value = member(payload, name)
    return F.when(kind(value) == "number", F.try_variant_get(value, "$", "double"))


def written(payload: Column, text: Column, name: str) -> Column:
    """A member's JSON text as the message spells it (objects keep their member order).

    If the member is repeated, the last value counts; it is then spelled by the JSON writer.
    """
    places = F.size(F.filter(F.json_object_keys(text), lambda key: key == name))
    return F.when(places > 1, F.to_json(member(payload, name))).otherwise(F.get_json_object(text, f"$.{name}"))


def as_text(payload: Column, text: Column, name: str) -> Column:
    """A string member as is, any other non-null member as its JSON text as written
    (numbers keep their spelling, objects their member order)."""
    value = member(payload, name)
    k = kind(value)
    return (
        F.when(k == "string", F.try_variant_get(value, "$", "string"))
        .when(k.isNull() | (k == "null"), F.lit(None).cast("string"))
        .otherwise(written(payload, text, name))
    )


def string_or_integer_text(payload: Column, name: str) -> Column:
    """A string member as is, an integer member as its decimal text, else null."""
    value = member(payload, name)
    return F.when((kind(value) == "string") | is_integer(payload, name), F.try_variant_get(value, "$", "string"))


def top_level_members(payload: Column) -> Column:
    """The object's members as map<string, variant> (a repeated key once, with its last value)."""
    return F.try_variant_get(payload, "$", "map<string,variant>")
