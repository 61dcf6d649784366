"""Standardize silver tables for analysis with canonical columns and integer IDs.

Silver may have been written by another tool or read back from CSV, so column aliases, missing columns
and string-typed values are all accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from tallyback.functions.months import month_key
from tallyback.functions.parsing import parse_date, parse_integer_id, parse_number
from tallyback.operators.columns import compute_once, ensure_columns, resolve_aliases
from tallyback.operators.rows import keep_first
from tallyback.plans.layouts import ALIASES, UNKNOWN_NAME
from tallyback.plans.silver import with_normalized_name, with_unified_parent

ROSTER_COLUMNS = (
    "affiliate_id",
    "affiliate_name",
    "normalized_name",
    "parent_id",
    "unified_parent_id",
    "state",
    "program_tier",
)
_LINE_TYPES = {
    "transaction_id": "string",
    "affiliate_id": "string",
    "partner_id": "string",
    "tran_date": "timestamp_ntz",
    "memo": "string",
    "net_amount": "decimal(28,8)",
    "rebate_date": "timestamp_ntz",
    "gross_sales": "decimal(28,8)",
    "bad_data_flag": "boolean",
}


def with_integer_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given columns as integer IDs. Non-numeric values become null."""
    return compute_once(df, {name: parse_integer_id(name) for name in columns})


def _dedupe_by_id(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Deduplicate on the first column, ordering by ``line_no`` if present, otherwise by column values."""
    sort_key = col("line_no") if "line_no" in df.columns else struct(*columns)
    return keep_first(
        df.select(*columns, sort_key.alias("_order")), columns[:1], "_order"
    ).drop("_order")


def standardize_affiliate(silver_df: DataFrame) -> DataFrame:
    """Standardize the roster, keeping the first row in file order for each integer shop ID."""
    shops = ensure_columns(
        resolve_aliases(silver_df, ALIASES["affiliate"]),
        dict.fromkeys(("affiliate_id", "parent_id", "state", "program_tier"), "string"),
    )
    if "unified_parent_id" not in shops.columns:
        shops = with_unified_parent(shops)
    if "normalized_name" not in shops.columns:
        shops = with_normalized_name(shops)
    shops = ensure_columns(
        shops, {"affiliate_name": "string"}, {"affiliate_name": UNKNOWN_NAME}
    )
    shops = with_integer_ids(
        shops, "affiliate_id", "parent_id", "unified_parent_id", "program_tier"
    )
    return _dedupe_by_id(shops, ROSTER_COLUMNS)


def standardize_partner(silver_df: DataFrame) -> DataFrame:
    """Standardize suppliers, keeping the first row in file order for each integer ID."""
    columns = ("partner_id", "partner_name", "partner_type")
    renamed_df = resolve_aliases(silver_df, ALIASES["partner"])
    partners = ensure_columns(renamed_df, dict.fromkeys(columns, "string"))
    return _dedupe_by_id(with_integer_ids(partners, "partner_id"), columns)


def standardize_rebate(silver_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return all silver lines with integer IDs and a rebate month, followed by ``passthrough_columns``."""
    renamed_df = resolve_aliases(silver_df, ALIASES["rebate"])
    cast_exprs = {
        name: _cast_column(name, dtype, _LINE_TYPES[name])
        for name, dtype in renamed_df.dtypes
        if _LINE_TYPES.get(name, dtype) != dtype
    }
    lines = ensure_columns(
        compute_once(renamed_df, cast_exprs) if cast_exprs else renamed_df, _LINE_TYPES
    )
    column_exprs = {
        "affiliate_id": parse_integer_id("affiliate_id"),
        "partner_id": parse_integer_id("partner_id"),
        "bad_data_flag": expr("coalesce(bad_data_flag, false)"),
        "rebate_month": _rebate_month(renamed_df),
    }
    return compute_once(lines, column_exprs).selectExpr(
        *_LINE_TYPES, "rebate_month", *passthrough_columns
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    cast_expr = col(name).try_cast(target_type)
    if source_type == "string" and target_type == "timestamp_ntz":
        return coalesce(parse_date(name), cast_expr)
    if source_type == "string" and target_type.startswith("decimal"):
        return parse_number(name)
    return cast_expr


def _rebate_month(lines: DataFrame) -> Column:
    """Derive the month in which the rebate was credited.

    Falls back to the transaction month only if the table has neither a ``rebate_date`` column nor any
    non-null ``rebate_month``.
    """
    if "rebate_date" in lines.columns:
        return month_key("rebate_date")
    if (
        "rebate_month" in lines.columns
        and not lines.filter("rebate_month IS NOT NULL").isEmpty()
    ):
        return col("rebate_month").cast("string")
    return month_key("tran_date")
