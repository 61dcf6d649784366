"""Clean string values and normalize column names."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings treated as null. Matching is case-sensitive and happens before trimming.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Matches word boundaries in a column name. Valid as both a Python and a Java regex.
_WORD_BOUNDARY_PATTERN = (
    f"[-{WHITESPACE}]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, escaping quotes and preventing ``${...}`` substitution."""
    return ", ".join(
        "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'" for value in values
    )


def _trim_sql(column: str) -> str:
    # Trimming by a character set is slow, so skip it for values with printable ASCII at both ends.
    return f"""if({column} >= '!' AND {column} < '~' AND substr(binary({column}), -1) BETWEEN X'21' AND X'7E',
                  {column}, btrim({column}, '{WHITESPACE}'))"""


def _is_null_token_sql(column: str, null_words: Sequence[str]) -> str:
    if not null_words:
        return "false"
    # An IN list would generate so much code that the JVM no longer compiles the cleaning stage.
    max_bytes = max(len(token.encode()) for token in null_words)
    return f"octet_length({column}) <= {max_bytes} AND array_contains(array({to_sql_literals(null_words)}), {column})"


def is_null_token(name: str, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    return expr(_is_null_token_sql(quoted(name), null_words))


def clean_cell(name: str, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace null tokens with null and trim other values. Whitespace-only values become empty strings."""
    column = quoted(name)
    return expr(
        f"if({_is_null_token_sql(column, null_words)}, NULL, {_trim_sql(column)})"
    )


def clean_id(name: str) -> Column:
    """Normalize a trimmed id: convert empty strings to null and drop the ``.0`` that spreadsheets append."""
    column = quoted(name)
    return expr(rf"""CASE WHEN endswith({column}, '.0') AND {column} RLIKE r'^\d++\.0\z'
                  THEN substring_index({column}, '.', 1)
                  WHEN {column} != '' THEN {column} END""")


def lower_case(name: str) -> Column:
    """Lowercase using the Unicode collation, so the result does not depend on the JVM locale."""
    return expr(f"string(lower({quoted(name)} COLLATE UNICODE))")


def standard_label(name: str) -> Column:
    """Trim spaces (U+0020 only) and uppercase using locale-independent Unicode rules."""
    return expr(f"string(upper(trim({quoted(name)}) COLLATE UNICODE))")


def snake_case(name: str) -> str:
    """Convert a column name to snake case, e.g. ``PONumber`` to ``po_number``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name.strip(WHITESPACE)).lower()


def snake_case_array(name: str) -> Column:
    """Convert each element of a string array column to snake case, as ``snake_case`` does."""
    underscored = (
        f"regexp_replace(btrim(label, '{WHITESPACE}'), '{_WORD_BOUNDARY_PATTERN}', '_')"
    )
    return expr(
        f"transform({quoted(name)}, label -> string(lower({underscored} COLLATE UNICODE)))"
    )
