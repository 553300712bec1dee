"""Strict parsing and formatting of CSV lines, JSON objects, booleans and numbers, following the feed specifications.

Spark's readers are too permissive for the feeds: its CSV reader cannot distinguish empty fields from missing ones and
repairs malformed quotes, its JSON reader ignores trailing text, and its casts accept ``yes`` and ``1.5d``.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only boolean literals allowed in the feeds.
TRUE_VALUES = ("true", "True", "TRUE")
FALSE_VALUES = ("false", "False", "FALSE")

_NUMBER_OR_EMPTY_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|)\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# The key is random so a producer cannot inject JSON that closes or reopens the array wrapping its message.
_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if a quote is unclosed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),")),
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a ``split_csv_line`` field and unescape its doubled quotes."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_json_object(text: Column, schema: str | None = None) -> Column:
    """Parse text containing exactly one JSON object, returning null for anything else.

    The result is a struct with the given schema or, without one, a string map of all fields in source order. The text
    is wrapped in an array that ends with a sentinel, so trailing content after the object is detected.
    """

    def extract_object(parsed: Column) -> Column:
        elements = parsed[_SENTINEL_KEY]
        is_single_object = (
            parsed["broken"].isNull()
            & (F.size(elements) == 2)
            & F.get(elements, 1)[_SENTINEL_KEY].isNotNull()
        )
        return F.when(
            is_single_object,
            elements[0] if schema is None else elements[0].dropFields(_SENTINEL_KEY),
        )

    element_type = (
        "map<string, string>"
        if schema is None
        else f"struct<{schema}, {_SENTINEL_KEY}: string>"
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    wrapper = F.from_json(
        wrapped_json,
        f"{_SENTINEL_KEY} array<{element_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(wrapper), extract_object)[0]


def quote_json_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote JSON numbers that Spark would otherwise reformat in the given fields, matched case-insensitively."""
    number_pattern = (
        r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    )
    return F.regexp_replace(
        text, rf'("(?i:{"|".join(field_names)})"\s*+:\s*+)({number_pattern})', '$1"$2"'
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double below ten million as its shortest decimal, avoiding scientific notation for small values."""
    text = number.cast("string")
    digits = F.regexp_replace(text, r"\A-|\.|0?E.*", "")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).cast("int") - 1)
    prefix = F.when(number < 0, "-0.").otherwise("0.")
    return F.when(text.contains("E-"), F.concat(prefix, zeros, digits)).otherwise(text)


def format_json_number(number: Column) -> Column:
    """Format any double, or null, as a JSON value that round-trips through ``read_number``."""
    return (
        F.when(number.isNull(), "null")
        .when(F.isnan(number), '"NaN"')
        .when(
            F.abs(number) == float("inf"),
            F.when(number > 0, '"1e999"').otherwise('"-1e999"'),
        )
        .otherwise(format_plain_decimal(number))
    )


def read_flag(text: Column) -> tuple[Column, Column]:
    """Parse a boolean and return ``(value, is_valid)``. Empty or null text is valid and parses as false."""
    is_true = F.coalesce(text.isin(*TRUE_VALUES), F.lit(False))
    return is_true, is_true | text.isNull() | text.isin("", *FALSE_VALUES)


def read_number(text: Column) -> tuple[Column, Column]:
    """Parse a decimal number or NaN and return ``(value, is_valid)``. Empty or null text parses as a valid null."""
    # A failed cast throws internally, which is expensive, so skip it for the many empty fields.
    return F.when(text != "", text.try_cast("double")), text.isNull() | text.rlike(
        _NUMBER_OR_EMPTY_PATTERN
    )


PARSERS_BY_TYPE = {"boolean": read_flag, "double": read_number}
