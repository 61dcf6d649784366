"""Stable identifiers derived from the content of a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyback.functions.text import quoted


def amount_text(name: str) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: ``12.0``, ``-0.25``."""
    # Unlike a plain cast, try_cast never uses scientific notation, regardless of ANSI mode.
    return expr(
        rf"regexp_replace(try_cast({quoted(name)} AS string), r'(\.\d+?)0*\z', '$1')"
    )


def row_id(source: str, *column_groups: Sequence[str]) -> Column:
    """Build a ledger id from the source and 16 hex digits of SHA-256 over pipe-joined, non-empty values.

    Hashes the first of ``column_groups`` that has a non-empty value. Returns null if none does.
    """
    concat_exprs = []
    for names in column_groups:
        values = ", ".join(f"nullif(string({quoted(name)}), '')" for name in names)
        concat_exprs.append(f"nullif(concat_ws('|', {values}), '')")
    return expr(
        f"concat('{source}_', substr(sha2(coalesce({', '.join(concat_exprs)}), 256), 1, 16))"
    )


def surrogate_key(*names: str) -> Column:
    """Return the hex MD5 of hyphen-joined string columns, treating nulls as empty strings."""
    values = ", ".join(f"coalesce({quoted(name)}, '')" for name in names)
    return expr(f"md5(concat_ws('-', {values}))")
