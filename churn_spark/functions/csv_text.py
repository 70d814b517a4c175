"""Parsing of CSV documents stored in a string column.

``from_csv`` parses a single record with a known schema. An upload has multiple records and its own
header, so it is split with regular expressions instead. Lines end in LF or CRLF, an opening quote is
only recognised at the start of a field, and embedded quotes are escaped by doubling. All quantifiers
that repeat are possessive, so matching takes linear time and constant stack depth for any input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def _normalize_document(document: Column) -> Column:
    """Strip the byte-order mark and append a trailing newline."""
    return concat(regexp_replace(document, r"\A\x{FEFF}", ""), lit("\n"))


def has_unclosed_quote(document: Column) -> Column:
    return document.contains('"') & ~_normalize_document(document).rlike(
        rf"\A(?:{_RECORD}\r?\n)*+\z"
    )


def split_records(document: Column) -> Column:
    """Split a document into raw records, header first. Skip empty lines and stop at an unclosed quote."""
    return array_remove(
        regexp_extract_all(
            _normalize_document(document), lit(rf"\G({_RECORD})\r?\n"), 1
        ),
        "",
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    trailing = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, trailing)).otherwise(field)
