"""Parse records and fields from CSV content stored in a column, one file per row.

Spark's CSV reader expects one schema for all files and silently repairs malformed quoting. Delivered
files each have their own schema and must be rejected if malformed, so they are parsed with regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching time linear and avoid stack overflows on large files.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BOM_PATTERN = r"(?:\A\x{FEFF})?+"


def has_no_record(content: Column) -> Column:
    """Check whether a file is null or contains only an optional byte-order mark and empty lines."""
    return content.isNull() | content.rlike(rf"\A{_BOM_PATTERN}(?:\r?\n)*+\z")


def has_valid_quoting(content: Column) -> Column:
    """Return false if a quoted field is unterminated or has text after its closing quote."""
    return content.rlike(
        rf"\A{_BOM_PATTERN}{_RECORD_PATTERN}(?:\r?\n{_RECORD_PATTERN})*+\z"
    )


def is_single_record(text: Column) -> Column:
    """Check whether the text is exactly one record with valid quoting, allowing a trailing CR."""
    return text.rlike(rf"\A{_RECORD_PATTERN}\r?\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def first_record(content: Column) -> Column:
    """Extract the header without scanning the rest of the file. Assumes valid quoting."""
    return regexp_extract(
        content, rf"\A{_BOM_PATTERN}(?:\r?\n)*+({_RECORD_PATTERN})", 1
    )


def split_records(content: Column) -> Column:
    """Split a file into records, header first, skipping empty lines. Assumes valid quoting."""
    pattern = rf"\G{_BOM_PATTERN}({_RECORD_PATTERN})(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(content, lit(pattern), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
