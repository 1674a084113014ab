"""Strict parsing and lossless serialisation of the feed's JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    decode,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_variant_get,
    unhex,
    when,
)

from airshed.functions.text import quoted

_END_SENTINEL = "airshed: end of document"
# Unicode escapes that JSON does not require. Excludes control characters, quotes, backslashes and lone surrogates.
_OPTIONAL_ESCAPE_PATTERN = (
    r"\\u(?i:d[89ab]..\\ud[c-f]..|(?!00[01]|0022|005c|d[89a-f])....)"
)


def parse_document(column: str) -> Column:
    """Parse a string column as a variant, returning null unless it holds exactly one well-formed JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel appended, and is accepted only if the second parsed element is that sentinel.
    """
    col_sql = quoted(column)
    return expr(rf"""CASE WHEN {col_sql} RLIKE r'\A\s*\{{' THEN transform(
            array(try_parse_json('[' || {col_sql} || ',"{_END_SENTINEL}"]')),
            pair -> CASE WHEN try_variant_get(pair, '$[1]', 'string') = '{_END_SENTINEL}'
                THEN variant_get(pair, '$[0]') END
        )[0] END""")


def record_count(document: Column) -> Column:
    """Return the length of a parsed document's ``records`` field, or null if it is not an array."""
    return array_size(try_variant_get(document, "$.records", "array<variant>"))


def unescape_unicode(column: str) -> Column:
    """Decode optional Unicode escapes in a well-formed JSON document, leaving all other text unchanged."""
    text = col(column)

    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\u") & (length(token) > 2), character).otherwise(
            token
        )

    tokens = regexp_extract_all(text, lit(rf"{_OPTIONAL_ESCAPE_PATTERN}|\\.|[^\\]+"), 0)
    return when(
        text.contains("\\u"), array_join(transform(tokens, unescape), "")
    ).otherwise(text)


def to_single_line(column: str) -> Column:
    """Strip line breaks and indentation from well-formed JSON, where they can only occur between tokens."""
    return regexp_replace(column, r"[\r\n][ \t\r\n]*", "")
