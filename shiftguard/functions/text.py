"""Strict parsers for numbers, dates, CSV fields and JSON in string columns. Malformed input returns null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    rint,
    split,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

# Spark's casts also accept "inf", "nan", "1d" and hexadecimal, so validate with a regex before casting.
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(_WHITE_SPACE))


def translate(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small literal map; return null if the key is missing."""
    return create_map(*(lit(x) for item in mapping.items() for x in item))[text]


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Overflow gives infinity."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def whole_number(column: str) -> Column:
    """Cast the named double column to int; return null if it has a fractional part or is out of range."""
    number = col(column)
    return when(number == rint(number), number.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) >= 2)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless the whole string is a single JSON value.

    Spark stops parsing after the first value and ignores trailing content. Parsing ``[text, digest]``
    instead verifies that all input was consumed, because a string can't contain its own digest.
    """
    digest = xxhash64(text).cast("string")
    pair = try_parse_json(concat(lit("["), text, lit(","), digest, lit("]")))

    def first_if_complete(values: Column) -> Column:
        is_complete = (array_size(values) == 2) & (
            get(values, 1).try_cast("string") == digest
        )
        return when(is_complete, get(values, 0))

    return transform(array(pair.try_cast("array<variant>")), first_if_complete)[0]
