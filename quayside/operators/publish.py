"""Publishing table rows as JSON messages, spelled the way producers of the service spell them.

Rows become one JSON object text each, built from column expressions: members
in a fixed order, null columns left out, ``', '`` and ``': '`` separators, and
doubles in shortest round-trip form with a decimal point (``12.0``, ``1e+16``),
so that published messages are already in the canonical form the enrichment
sizes are measured in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(s: Column) -> Column:
    """A JSON string literal holding ``s`` (quotes and escapes as Spark's JSON writer makes them);
    null when ``s`` is null."""
    arr = F.to_json(F.array(s))
    return F.when(s.isNotNull(), F.substring(arr, F.lit(2), F.length(arr) - 2))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda variable, so it is not re-computed)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def json_double(d: Column) -> Column:
    """A finite double as the shortest round-trip decimal: fixed notation with at least one fraction
    digit for 1e-4 <= |d| < 1e16, else ``d.ddde+XX``.

    The JVM's digits (``1.770131494005342E9``) are the shortest in almost every case;
    when they run to 16 or more digits, the 15- and 16-digit spellings are tried and
    the shortest that reads back as the same double is kept (the JVM can emit one
    digit too many, as for 2**-24). Then only the placement of the decimal point and
    the exponent style remain. Subnormal doubles (below about 2.2e-308) may keep an
    extra digit.
    """
    body = F.regexp_replace(d.cast("string"), "^-", "")
    parts = F.struct(
        F.regexp_replace(F.split(body, "E").getItem(0), r"\.", "").alias("raw"),
        F.length(F.split(F.split(body, "E").getItem(0), r"\.").getItem(0)).alias("int_len"),
        F.coalesce(F.get(F.split(body, "E"), 1).cast("int"), F.lit(0)).alias("exp_java"),
    )

    def with_parts(p: Column) -> Column:
        unpadded = F.regexp_replace(p["raw"], "^0+", "")
        leading = F.length(p["raw"]) - F.length(unpadded)
        shape = F.struct(
            F.regexp_replace(unpadded, "0+$", "").alias("digits"),
            (p["int_len"] + p["exp_java"] - leading - 1).alias("e"),
        )
        return _let(_shortest(d, shape), _format)

    text = _let(parts, with_parts)
    sign = F.when(d < 0, F.lit("-")).when(d.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(d.isNotNull(), F.concat(sign, text))


def _scientific_shape(text: Column) -> Column:
    """Digits (no trailing zeros) and decimal exponent of a ``d.ddde±XX`` spelling."""
    body = F.regexp_replace(text, "^-", "")
    mantissa = F.split(body, "e").getItem(0)
    return F.struct(
        F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "").alias("digits"),
        F.get(F.split(body, "e"), 1).cast("int").alias("e"),
    )


def _shortest(d: Column, java_shape: Column) -> Column:
    """The JVM's digits, or a shorter spelling that reads back as ``d``: of 15 or 16 digits, or of 1 or 2 near zero."""
    near_zero = F.abs(d) < 1e-321
    c1 = F.format_string("%.0e", d)
    c2 = F.format_string("%.1e", d)
    c15 = F.format_string("%.14e", d)
    c16 = F.format_string("%.15e", d)
    c17 = F.format_string("%.16e", d)
    n = F.length(java_shape["digits"])
    return (
        F.when(near_zero & (n == 2) & (c1.cast("double") == d), _scientific_shape(c1))
        .when(near_zero & (n == 3) & (c2.cast("double") == d), _scientific_shape(c2))
        .when((n >= 16) & (c15.cast("double") == d), _scientific_shape(c15))
        .when((n > 16) & (c16.cast("double") == d), _scientific_shape(c16))
        .when(n > 17, _scientific_shape(c17))
        .otherwise(java_shape)
    )


def _format(shape: Column) -> Column:
    digits, e = shape["digits"], shape["e"]
    n = F.length(digits)
    rest = F.lit(1 << 20)
    fixed_large = F.when(
        n <= e + 1, F.concat(digits, F.repeat(F.lit("0"), e + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, F.lit(1), e + 1), F.lit("."), F.substring(digits, e + 2, rest)))
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    mantissa = F.when(n == 1, digits).otherwise(
        F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, F.lit(2), rest))
    )
    sci = F.concat(
        mantissa,
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(e).cast("string"),
    )
    return (
        F.when(n == 0, F.lit("0.0"))
        .when((e >= 0) & (e < 16), fixed_large)
        .when((e >= -4) & (e < 0), fixed_small)
        .otherwise(sci)
    )


def member(name: str, value_json: Column) -> Column:
    """``"name": value`` or null when the value is null."""
    return F.when(value_json.isNotNull(), F.concat(F.lit(f'"{name}": '), value_json))


def json_object(members: Sequence[Column]) -> Column:
    """An object text of the non-null members, in order."""
    kept = F.filter(F.array(*members), lambda x: x.isNotNull())
    return F.concat(F.lit("{"), F.array_join(kept, ", "), F.lit("}"))


def optional_object(members: Sequence[Column]) -> Column:
    """Like ``json_object`` but null when every member is null."""
    kept = F.filter(F.array(*members), lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.concat(F.lit("{"), F.array_join(kept, ", "), F.lit("}")))
