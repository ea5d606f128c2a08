"""JSON messages as typed columns, by any schema of the caller.

Values are never converted: a text isn't read as a number, nor a number as a text. A part that
doesn't fit its type becomes null in its place only, and every value read also says whether the
schema held all of it, so that nothing is lost unnoticed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions import members as m

#: Integer types and their range in bits.
_BITS = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _all(conditions: list[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def _named(values: dict[int, Column]) -> Column:
    return F.struct(*(value.alias(f"_{i}") for i, value in values.items()))


def _read(value: Column, wanted: T.DataType) -> Column:
    """Struct of the ``value`` as type ``wanted`` and whether that is ``whole``: JSON null and absence are."""

    def result(fits: Column, typed: Column, whole: Column | None = None) -> Column:
        fits = F.coalesce(fits, F.lit(False))
        absent = value.isNull() | F.is_variant_null(value)
        return F.struct(
            F.when(fits, typed).alias("value"), F.when(fits, F.lit(True) if whole is None else whole).otherwise(absent).alias("whole")
        )

    if isinstance(wanted, T.VariantType):
        return F.struct(value.alias("value"), F.lit(True).alias("whole"))
    if isinstance(wanted, T.StringType):
        return result(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(wanted, T.BooleanType):
        return result(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if type(wanted) in _BITS:
        # Numbers written with a fraction or an exponent are decimals or doubles in a variant.
        number = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "long"))
        limit = 2 ** (_BITS[type(wanted)] - 1)
        return _let(number, lambda n: result(n.between(-limit, limit - 1), n.cast(wanted)))
    if isinstance(wanted, (T.DoubleType, T.FloatType)):
        number = F.when(m.kind(value) == "number", F.try_variant_get(value, "$", "double").cast(wanted))
        return _let(number, lambda n: result(F.abs(n) < float("inf"), n))
    if isinstance(wanted, T.DecimalType):
        number = F.when(m.kind(value) == "number", F.try_variant_get(value, "$", wanted.simpleString()))
        exact = F.try_variant_get(value, "$", "decimal(38,18)")
        return _let(number, lambda n: result(n.isNotNull() & F.coalesce(n == exact, F.lit(True)), n))
    if isinstance(wanted, T.ArrayType):
        parts = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda part: _read(part, wanted.elementType))
        return _let(parts, lambda read: result(read.isNotNull(), read["value"], F.forall(read, lambda part: part["whole"])))
    if isinstance(wanted, T.MapType) and isinstance(wanted.keyType, T.StringType):
        parts = F.transform_values(_members(value), lambda _, part: _read(part, wanted.valueType))
        whole = lambda read: F.forall(F.map_values(read), lambda part: part["whole"])
        return _let(parts, lambda read: result(read.isNotNull(), F.transform_values(read, lambda _, part: part["value"]), whole(read)))
    if isinstance(wanted, T.StructType):
        names = wanted.fieldNames()

        def fields(own: Column) -> Column:
            def typed(read: Column) -> Column:
                values = F.struct(*(read[f"_{i}"]["value"].alias(name) for i, name in enumerate(names)))
                known = F.forall(F.map_keys(own), lambda key: key.isin(names)) if names else F.size(own) == 0
                return result(own.isNotNull(), values, _all([known, *(read[f"_{i}"]["whole"] for i in range(len(names)))]))

            return _let(_named({i: _read(F.try_element_at(own, F.lit(f.name)), f.dataType) for i, f in enumerate(wanted)}), typed)

        return _let(_members(value), fields)
    raise TypeError(f"JSON has no values of type {wanted.simpleString()}; read them as string or double and convert them afterwards")


def _members(value: Column) -> Column:
    """An object's members by exact name; null for anything else."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), m.top_level_members(value))


def read_members(payload: Column, schema: T.StructType) -> Column:
    """Struct with one field ``_0``, ``_1``, ... for each column of ``schema``: its typed ``value``, and ``whole``.

    ``whole`` is false if the member has a part that the type doesn't hold: one that doesn't fit, or
    a member that a nested struct doesn't name. Of repeated members the last counts, at any depth.
    """
    return _let(
        m.top_level_members(payload),
        lambda own: _named({i: _read(F.try_element_at(own, F.lit(f.name)), f.dataType) for i, f in enumerate(schema)}),
    )
