"""Expressions for splitting CSV text whose schema is known only from its header.

Spark's CSV reader binds fields by position to one schema for all files, and cannot distinguish an
empty field from a missing one. These expressions represent each record as an array instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# The first matches up to an unquoted line break; the second, a record whose quotes all enclose whole fields.
_QUOTE_AWARE_LINE_PATTERN = r'(?:[^"\n]++|"[^"]*+"|")++'
_VALID_RECORD_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",\n]*+),)++\z'


def strip_trailing_cr(text: Column) -> Column:
    """Remove a trailing carriage return from ``text``, if present."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def count_quotes(text: Column) -> Column:
    """Count the double quotes in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit('"')))


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines on LF or CRLF, except inside quoted fields."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    normalized = replace(concat(body, lit("\n")), lit("\r\n"), lit("\n"))
    quote_aware_lines = flatten(
        transform(
            regexp_extract_all(normalized, lit(_QUOTE_AWARE_LINE_PATTERN), 0),
            checked_lines,
        )
    )
    return when(text.contains('"'), quote_aware_lines).otherwise(
        array_remove(split(normalized, "\n"), "")
    )


def checked_lines(joined: Column) -> Column:
    """Keep lines joined by an open quote as one record if they form valid CSV; otherwise split them.

    This prevents a stray quote from consuming the records that follow it.
    """
    is_single_record = ~joined.contains("\n") | concat(joined, lit(",")).rlike(
        _VALID_RECORD_PATTERN
    )
    return when(is_single_record, array(joined)).otherwise(
        array_remove(split(joined, "\n"), "")
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Most lines have no quotes and skip the field regex."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
