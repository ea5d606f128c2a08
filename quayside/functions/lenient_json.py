"""Common faults of hand-written JSON, mended by column expressions.

Producers that print their objects instead of serialising them send single-quoted strings,
a comma after the last member, or ``NaN``. ``standard_json`` writes such a text in standard
JSON. It judges nothing else: a text with other faults stays faulty for the strict parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import json_text as jt

TOKEN = (
    "(?s)"
    + jt.STRING_TOKEN
    + r"|'(?:[^'\\]++|\\.)*+'"
    + r"|[\[{,][ \t\r\n]*+,"  # a comma with nothing before it: kept whole, so that it stays a fault
    + r"|,[ \t\r\n]*+[}\]]"  # a comma after the last member
    + r"|[{}\[\]:,\"']"
    + r"|[^ \t\r\n{}\[\]:,\"']++"
)
NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _double_quoted(token: Column) -> Column:
    """A single-quoted string in double quotes: those inside get a backslash, single ones lose theirs."""
    inside = F.substring(token, F.lit(2), F.length(token) - 2)
    escaped = F.regexp_replace(inside, r'(?s)\G((?:[^"\\]++|\\.)*+)"', r"$1\\" + '"')
    return F.concat(F.lit('"'), F.regexp_replace(escaped, r"(?s)\\(')|(\\[^'])", "$1$2"), F.lit('"'))


def standard_json(text: Column) -> Column:
    """``text`` with single-quoted strings in double quotes, without a comma after the last member
    or element, and with null for ``NaN`` and infinities. Tokens are separated by spaces; null stays null."""

    def mended(token: Column) -> Column:
        return (
            F.when(token.startswith("'") & (F.length(token) > 1), _double_quoted(token))
            .when(token.startswith(",") & token.rlike(r"[}\]]\z"), F.right(token, F.lit(1)))
            .when(token.isin(*NOT_FINITE), F.lit("null"))
            .otherwise(token)
        )

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), mended), " ")
