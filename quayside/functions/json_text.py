"""Column expressions over message text: decoding, strict classification and canonical size.

Everything here is a built-in Spark expression, so it runs inside the JVM next to
the Parquet or Kafka scan and needs no Python worker.

Classification is strict JSON: ``try_parse_json`` already rejects NaN, single
quotes, trailing commas, leading zeros and raw control characters, but it stops
after the first value and ignores whatever follows. Wrapping the text as
``[text, h]`` with ``h = xxhash64(text)`` makes any trailing text visible: only a
complete single value leaves ``h`` as the second element.

The canonical size is the length of the message written with ``', '`` and
``': '`` separators, no other white space, ASCII-only escapes and numbers in
shortest round-trip form. It is computed from the text as written:

    size = length(text) - white space outside strings + one per ',' or ':' outside strings
         + 5 per character outside printable ASCII + 6 more per character above U+FFFF

which is exact whenever the text's own escapes and numbers are already canonical.
``needs_exact`` flags the rows where that is not certain (repeated keys, escapes of
printable ASCII, ``\\/``, numbers that are not in shortest form); those rows are
measured exactly by :mod:`quayside.operators.rewrite`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token, escapes included (possessive, so long texts do not backtrack).
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\r\n"
# Escapes whose canonical spelling is shorter than written: \uXXXX for printable
# ASCII or for one of the two-character escapes, and the escaped solidus.
NONCANONICAL_ESCAPE = r"\\u00[2-7][0-9A-Fa-f]|\\u000[89ACDacd]|\\/"

STATUS_OBJECT = "object"
STATUS_ARRAY = "array"
STATUS_SCALAR = "scalar"
STATUS_MALFORMED = "malformed"
STATUS_NULL = "null"


def fenced(c: Column) -> Column:
    """``c`` behind an optimizer fence: a cheap non-deterministic guard that is always true.

    Filters on a fenced column stay where the column is computed. Without it
    Catalyst pushes them below shuffles (for instance the record de-duplication)
    and inlines the expression there, so a JSON parse would run twice, the first
    time with only the scan's parallelism.
    """
    return F.when(F.spark_partition_id() >= 0, c)


# Well-formed UTF-8 byte sequences (Unicode Standard, Table 3-7), written over the
# upper-case hex digits of the bytes: one alternative per row of the table.
WELL_FORMED_UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9ABC][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|E[EF][89AB][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)


def first_ill_formed_byte(value: Column) -> Column:
    """Zero-based position of the first byte that does not start a well-formed UTF-8 sequence,
    null when all of ``value`` is well formed: the length of its longest well-formed prefix."""
    hex_digits = F.hex(value)
    prefix = F.regexp_extract(hex_digits, f"^(?:{WELL_FORMED_UTF8_HEX})*+", 0)
    return F.when(F.length(prefix) < F.length(hex_digits), (F.length(prefix) / 2).cast("long"))


def decode_utf8(value: Column) -> Column:
    """Bytes to text, each ill-formed UTF-8 sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def strip_json_space(text: Column) -> Column:
    """Remove leading and trailing JSON white space (space, tab, CR, LF) only."""
    return F.btrim(text, F.lit(JSON_SPACE))


def wrapped_variant(trimmed: Column) -> Column:
    """Parse ``[text, xxhash64(text)]``; element 0 is the payload, element 1 proves it was whole."""
    return F.try_parse_json(
        F.concat(F.lit("["), trimmed, F.lit(","), F.xxhash64(trimmed).cast("string"), F.lit("]"))
    )


def is_single_value(trimmed: Column, wrapped: Column) -> Column:
    """True when the text is exactly one strict JSON value, nothing before or after it."""
    second = F.try_variant_get(wrapped, "$[1]", "bigint")
    return F.coalesce(second == F.xxhash64(trimmed), F.lit(False))


def classify(text: Column, trimmed: Column, wrapped: Column) -> Column:
    """Status of a decoded message: null, object, array, scalar or malformed."""
    first = F.substring(trimmed, 1, 1)
    return (
        F.when(text.isNull(), F.lit(STATUS_NULL))
        .when(~is_single_value(trimmed, wrapped), F.lit(STATUS_MALFORMED))
        .when(first == "{", F.lit(STATUS_OBJECT))
        .when(first == "[", F.lit(STATUS_ARRAY))
        .otherwise(F.lit(STATUS_SCALAR))
    )


def structure_text(trimmed: Column) -> Column:
    """The text with every string token emptied to ``""``: what remains is structure and numbers."""
    return F.regexp_replace(trimmed, STRING_TOKEN, '""')


def number_tokens(structure: Column) -> Column:
    """All number tokens of a valid JSON text, taken from its structure text."""
    return F.regexp_extract_all(structure, F.lit(r"-?[0-9][0-9.eE+-]*"), 0)


def _significant_digits(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"[-.]", ""), r"^0+|0+$", "")


def number_is_canonical(token: Column) -> Column:
    """True when the token is spelled as a shortest round-trip writer would spell its value.

    Integers must not be ``-0``. Fractions must have no exponent, no trailing zero
    (except a single ``.0``), a magnitude in [1e-4, 1e16) or zero, and the same
    significant digits as the JVM's shortest representation of the double.
    """
    as_double = token.cast("double")
    mantissa = F.regexp_extract(as_double.cast("string"), r"^[^E]*", 0)
    integer = token.rlike(r"^-?(0|[1-9][0-9]*)$") & (token != "-0")
    fraction = (
        token.rlike(r"^-?(0|[1-9][0-9]*)\.([0-9]*[1-9]|0)$")
        & ((F.abs(as_double) == 0) | ((F.abs(as_double) >= 1e-4) & (F.abs(as_double) < 1e16)))
        & (_significant_digits(mantissa) == _significant_digits(token))
    )
    return integer | fraction


# Number spellings that may not be canonical: an exponent, a fraction ending in 0 (other than
# ".0"), an integer -0, magnitudes below 1e-3, 17 or more digits, or 16 digits led by 4-9
# (below that, a 16-digit decimal is the only shortest spelling of its double).
SUSPECT_NUMBER = (
    r"[eE]|\.[0-9]+0(?![0-9])|(?<![0-9])-0(?![.0-9])|(?<![0-9])0\.000|[0-9.]{18}"
    r"|(?<![0-9.])-?[4-9][0-9.]{16}"
)


def numbers_are_canonical(structure: Column) -> Column:
    """All number tokens are canonical; the per-token check runs only on texts with a suspect token."""
    return ~structure.rlike(SUSPECT_NUMBER) | F.forall(number_tokens(structure), number_is_canonical)


def has_nested_repeated_key(structure: Column, payload: Column) -> Column:
    """True when some nested object repeats a key (top-level repeats are found from the key list).

    Every member of the text has one ':' outside strings; the parsed variant keeps one
    member per key, and in its compact JSON each member name is a '"' followed by ':'
    (a '"' inside a string is always escaped). Fewer members after parsing means a
    repeated key. Only texts with a nested object pay for the re-serialisation.
    """
    nested = _count_chars(structure, "{") > 1
    written = _count_chars(structure, ":")
    parsed = F.regexp_count(F.to_json(payload), F.lit(r'(?<!\\)":'))
    return nested & (parsed < written)


def has_noncanonical_escape(trimmed: Column) -> Column:
    return trimmed.rlike(NONCANONICAL_ESCAPE)


def _count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars`` (a character map, no regex)."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def canonical_size(trimmed: Column, structure: Column) -> Column:
    """Canonical length of a valid JSON text whose escapes and numbers are canonical."""
    outside_space = _count_chars(structure, JSON_SPACE)
    separators = _count_chars(structure, ",:")
    # Characters outside printable ASCII cost 6 (12 above U+FFFF); pure-ASCII texts, the
    # common case, skip the regex scans and only count DEL.
    ascii_only = F.octet_length(trimmed) == F.length(trimmed)
    beyond_ascii = F.when(ascii_only, _count_chars(trimmed, "\x7f")).otherwise(
        F.regexp_count(trimmed, F.lit(r"[^\x{00}-\x{7E}]"))
    )
    supplementary = F.when(ascii_only, F.lit(0)).otherwise(
        F.regexp_count(trimmed, F.lit(r"[\x{10000}-\x{10FFFF}]"))
    )
    return (
        F.length(trimmed).cast("long")
        - outside_space
        + separators
        + F.lit(5) * beyond_ascii
        + F.lit(6) * supplementary
    ).cast("long")


def is_empty_object(structure: Column) -> Column:
    """An object without members: a non-empty object always has a ':' somewhere."""
    return F.regexp_count(structure, F.lit(":")) == 0


def json_string_length(s: Column) -> Column:
    """Canonical length of a JSON string literal holding ``s`` (quotes included)."""
    short_escapes = F.regexp_count(s, F.lit(r'["\\\x{08}\x{09}\x{0A}\x{0C}\x{0D}]'))
    controls = F.regexp_count(s, F.lit(r"[\x{00}-\x{07}\x{0B}\x{0E}-\x{1F}]"))
    beyond_ascii = F.regexp_count(s, F.lit(r"[^\x{00}-\x{7E}]"))
    supplementary = F.regexp_count(s, F.lit(r"[\x{10000}-\x{10FFFF}]"))
    return (
        F.length(s) + 2 + short_escapes + 5 * controls + 5 * beyond_ascii + 6 * supplementary
    ).cast("long")


def contains_quoted_error(text: Column) -> Column:
    """The service's textual error filter: the text holds the seven characters ``"error"``."""
    return text.contains('"error"')
