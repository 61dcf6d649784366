"""Parse trimmed strings into typed values. The lenient parsers return null for invalid input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from tallyback.functions.text import WHITESPACE, quoted, to_sql_literals

_MANTISSA_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}\z"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\z"
# Matches zero with any exponent, or a negative exponent so large that the value underflows to zero.
# Spark's cast rejects the former, and can take minutes or throw on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"(?:^[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}})\z"
)

_ISO_DATE_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_MONTH_FIRST_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def _number(text: str) -> str:
    return f"""coalesce(try_cast(if({text} RLIKE r'{_NUMBER_PATTERN}', {text}, NULL) AS decimal(28, 8)),
                        if({text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', 0, NULL))"""


def parse_number(name: str) -> Column:
    """Parse a signed number in decimal or scientific notation, rounding half away from zero to eight places."""
    return expr(_number(quoted(name)))


def parse_money(name: str) -> Column:
    """Parse an amount like ``parse_number``, after removing dollar signs, commas and whitespace."""
    text = quoted(name)
    stripped = f"regexp_replace({text}, '[$,{WHITESPACE}]', '')"
    return expr(
        f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN try_cast({text} AS decimal(28, 8))
                 ELSE {_number(stripped)} END"""
    )


def parse_integer_id(name: str) -> Column:
    """Parse an id as a bigint, rounding half to even. ``0042``, ``42.0`` and ``42`` give the same id."""
    text = f"string({quoted(name)})"
    return expr(
        rf"""CASE WHEN {text} RLIKE r'^\d{{1,18}}\z' THEN try_cast({text} AS bigint)
                  ELSE try_cast(bround({_number(text)}) AS bigint) END"""
    )


def parse_date(name: str, more_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date formatted as ``yyyy-MM-dd`` (with optional ``HH:mm:ss``) or ``M/d/yyyy``.

    Falls back to the Spark date patterns in ``more_formats``, in order. The result is a
    ``timestamp_ntz`` and does not depend on the session time zone.
    """
    text = quoted(name)
    default_expr = f"""CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN {text}
                     WHEN {text} RLIKE r'{_MONTH_FIRST_DATE_PATTERN}'
                     THEN regexp_replace({text}, r'{_MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2') END"""
    date_exprs = [
        default_expr,
        *(
            f"try_to_date({text}, {to_sql_literals([pattern])})"
            for pattern in more_formats
        ),
    ]
    return coalesce(
        *(expr(f"try_cast({date_expr} AS timestamp_ntz)") for date_expr in date_exprs)
    )


def strict_cast(name: str, data_type: str) -> Column:
    """Cast a column, failing the job on any value that cannot be converted, regardless of ANSI mode."""
    value = quoted(name)
    error_message = f"concat('Value does not fit {data_type}: ', string({value}))"
    return expr(
        f"""coalesce(try_cast({value} AS {data_type}),
                     CASE WHEN {value} IS NOT NULL THEN raise_error({error_message}) END)"""
    )
