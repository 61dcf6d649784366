"""Transform raw feeds into cleaned, typed and validated silver tables and an exception ledger.

Invalid rows are flagged and retained. Rules run before deduplication, so the ledger includes every
duplicate received.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyback.functions.keys import amount_text, row_id
from tallyback.functions.months import audit_timestamp, month_key, month_literal
from tallyback.functions.parsing import parse_date, parse_money, parse_number
from tallyback.functions.text import (
    NULL_TOKENS,
    clean_cell,
    clean_id,
    lower_case,
    quoted,
    to_sql_literals,
)
from tallyback.operators.columns import (
    compute_once,
    ensure_columns,
    normalize_columns,
    resolve_aliases,
    trim_strings,
)
from tallyback.operators.joins import lookup_join
from tallyback.operators.rows import keep_first, union_all
from tallyback.operators.rules import Rule, flag_failures, build_exception_ledger
from tallyback.plans.layouts import ALIASES, ID_COLUMNS
from tallyback.sources.tables import FILE_METADATA

_MONTH_OF = {"rebate_date": "rebate_month", "tran_date": "tran_month"}
_REQUIRED_LINE_COLUMNS = ("transaction_id", "affiliate_id", "partner_id", "net_amount")
_MAX_INLINE_PARTNERS = 1000


def clean_feed(
    raw: DataFrame, kind: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Standardize column names and clean values in a raw rebate, affiliate or partner feed."""
    trimmed = trim_strings(
        resolve_aliases(normalize_columns(raw), ALIASES[kind]), null_tokens
    )
    return trimmed.withColumns(
        {name: clean_id(name) for name in ID_COLUMNS if name in trimmed.columns}
    )


def parse_values(cleaned: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the date and amount columns in a cleaned rebate feed. Malformed values do not fail the job.

    These columns are parsed even if unused downstream, so drop any that are not needed first.
    """
    parse_exprs = {
        "tran_date": parse_date("tran_date", date_formats),
        "net_amount": parse_money("net_amount"),
        "rebate_date": parse_date("rebate_date", date_formats),
        "gross_sales": parse_number("gross_sales"),
    }
    applicable_exprs = {
        name: expr for name, expr in parse_exprs.items() if name in cleaned.columns
    }
    return compute_once(cleaned, applicable_exprs) if applicable_exprs else cleaned


def with_months(lines: DataFrame) -> DataFrame:
    """Add ``rebate_month`` and ``tran_month``; a month is null if its date column is absent."""
    return lines.withColumns(
        {
            month_col: (
                month_key(date_col)
                if date_col in lines.columns
                else month_literal(None)
            )
            for date_col, month_col in _MONTH_OF.items()
        }
    )


def parse_rebate_lines(raw: DataFrame) -> DataFrame:
    """Clean and parse all raw rebate lines and add the month columns."""
    return with_months(parse_values(clean_feed(raw, "rebate")))


def filter_by_rebate_month(raw: DataFrame, month: str) -> DataFrame:
    """Return raw lines whose ``rebate_date`` falls in ``month``, without parsing any other column."""
    parsed = compute_once(
        raw.withColumn("_day", clean_cell("rebate_date")), {"_day": parse_date("_day")}
    )
    return parsed.filter(month_key("_day") == month).drop("_day")


def _null_key_rule(key: str) -> Rule:
    return Rule(f"null_{key}", "HIGH", key, f"{key} IS NULL")


def _silver_dimension(raw: DataFrame, kind: str) -> DataFrame:
    cleaned = clean_feed(raw, kind).drop("received_at")
    key = f"{kind}_id"
    if key not in cleaned.columns:
        return flag_failures(cleaned, [])
    return flag_failures(keep_first(cleaned, [key], "line_no"), [_null_key_rule(key)])


def silver_partner(raw: DataFrame) -> DataFrame:
    """Keep the first row per partner. ``line_no`` is retained because downstream steps need the source order."""
    return _silver_dimension(raw, "partner")


def silver_affiliate(raw: DataFrame) -> DataFrame:
    """Keep the first row per affiliate and add its unified parent ID and normalized name."""
    affiliates = _silver_dimension(raw, "affiliate")
    if "affiliate_id" not in affiliates.columns:
        return affiliates
    return with_normalized_name(with_unified_parent(affiliates))


def with_unified_parent(affiliates: DataFrame) -> DataFrame:
    """Add ``unified_parent_id``: the parent ID, or the affiliate's own ID if it has no parent."""
    parent_id = F.expr("coalesce(string(parent_id), string(affiliate_id))")
    return ensure_columns(affiliates, {"parent_id": "string"}).withColumn(
        "unified_parent_id", parent_id
    )


def with_normalized_name(affiliates: DataFrame) -> DataFrame:
    """Add ``normalized_name``, the lowercase name used to match affiliates."""
    if "affiliate_name" not in affiliates.columns:
        return ensure_columns(affiliates, {"normalized_name": "string"})
    return affiliates.withColumn("normalized_name", lower_case("affiliate_name"))


def dimension_exceptions(raw: DataFrame, kind: str, detected_at: Column) -> DataFrame:
    """Return a ledger entry for each affiliate or partner row with a null ID. The row ID is also null."""
    cleaned, key = clean_feed(raw, kind), f"{kind}_id"
    rules = [_null_key_rule(key)] if key in cleaned.columns else []
    return build_exception_ledger(
        cleaned, rules, kind, lit(None).cast("string"), detected_at
    )


def _flag_unknown_partners(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Flag unknown partners in ``_unlisted``. Small partner lists are inlined to avoid a join."""
    known_ids = (
        ensure_columns(partners, {"partner_id": "string"}).select("partner_id").dropna()
    )
    ids = [row.partner_id for row in known_ids.take(_MAX_INLINE_PARTNERS + 1)]
    if len(ids) > _MAX_INLINE_PARTNERS:
        joined = lookup_join(
            lines,
            known_ids.distinct().withColumn("_unlisted", lit(False)),
            ["partner_id"],
        )
        return joined.withColumn(
            "_unlisted", F.expr("partner_id IS NOT NULL AND _unlisted IS NULL")
        )
    is_unknown = (
        f"partner_id NOT IN ({to_sql_literals(sorted(set(ids)))})" if ids else "false"
    )
    return lines.withColumn("_unlisted", F.expr(is_unknown))


class CheckedLines:
    """Raw rebate lines, batch or streaming, validated against the data quality rules.

    Args:
        raw: the rebate feed with string columns. Unknown columns are preserved.
        partners: the cleaned partner table. If it contains no IDs, every partner is accepted.
        date_formats: Spark date patterns to accept in addition to the defaults.
    """

    def __init__(
        self, raw: DataFrame, partners: DataFrame, date_formats: Sequence[str] = ()
    ):
        lines = ensure_columns(
            clean_feed(raw, "rebate"), dict.fromkeys(_REQUIRED_LINE_COLUMNS, "string")
        )
        date_columns = [name for name in _MONTH_OF if name in lines.columns]
        self._evidence = _flag_unknown_partners(lines, partners).withColumns(
            {f"_has_{name}": F.expr(f"{name} != ''") for name in date_columns}
        )
        self._columns = lines.columns
        self._date_formats = date_formats
        self._rules = [
            _null_key_rule("affiliate_id"),
            _null_key_rule("partner_id"),
            *(
                Rule("bad_date", "HIGH", name, f"_has_{name} AND {name} IS NULL")
                for name in date_columns
            ),
            Rule("negative_amount", "MEDIUM", "net_amount", "net_amount < 0"),
            Rule("unrecognized_partner", "MEDIUM", "partner_id", "_unlisted"),
        ]

    def flagged(self) -> DataFrame:
        """Return all lines, including duplicates, with parsed values and ``bad_data_flag``."""
        flagged = flag_failures(
            parse_values(self._evidence, self._date_formats), self._rules
        )
        return flagged.selectExpr(
            *map(quoted, dict.fromkeys([*self._columns, "bad_data_flag"]))
        )

    def distinct(self, *aggregates: Column) -> DataFrame:
        """Deduplicate the flagged lines, computing any ``aggregates`` over each group of duplicates.

        File metadata columns are excluded from the deduplication key.
        """
        lines = self.flagged()
        data_columns = [
            quoted(name) for name in lines.columns if name not in FILE_METADATA
        ]
        if aggregates:
            return lines.groupBy(*data_columns).agg(*aggregates)
        return lines.selectExpr(*data_columns).distinct()

    def silver(self, run_time: datetime) -> DataFrame:
        """Build the silver rebate table: deduplicated lines with month columns and a load timestamp."""
        return with_months(self.distinct()).withColumn(
            "load_timestamp", audit_timestamp(run_time)
        )

    def exceptions(self, detected_at: Column) -> DataFrame:
        """Return a ledger entry for each line and failed rule, including duplicate lines."""
        parsed = parse_values(self._evidence.drop("gross_sales"), self._date_formats)
        lines = ensure_columns(parsed, {"memo": "string"}).withColumn(
            "_amount", amount_text("net_amount")
        )
        line_id = row_id(
            "rebate",
            ["transaction_id", "partner_id", "memo", "_amount"],
            ["affiliate_id"],
        )
        return build_exception_ledger(
            lines, self._rules, "rebate", line_id, detected_at
        )


def silver_exceptions(
    lines: CheckedLines,
    raw_affiliates: DataFrame,
    raw_partners: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the exception ledger for one run across all three feeds."""
    detected_at = audit_timestamp(run_time)
    return union_all(
        [
            dimension_exceptions(raw_partners, "partner", detected_at),
            dimension_exceptions(raw_affiliates, "affiliate", detected_at),
            lines.exceptions(detected_at),
        ]
    )
