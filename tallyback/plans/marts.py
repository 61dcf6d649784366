"""The payout star schema: staging, intermediate and mart models over the warehouse sources.

Unlike monitoring, this pipeline rounds amounts to cents, fails on malformed values, deduplicates
claims and excludes exceptions from payouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, month, year
from pyspark.sql.types import IntegralType

from tallyback.functions.keys import surrogate_key
from tallyback.functions.money import MART_TOTAL_TYPE, sum_or_zero
from tallyback.functions.parsing import strict_cast
from tallyback.functions.text import standard_label
from tallyback.operators.joins import lookup_join

# One purchase can earn several rebates, so the transaction ID alone does not identify a claim.
CLAIM_KEY = ("transaction_id", "partner_id", "memo", "net_amount")

# Exception types and their SQL conditions, in priority order. The first match is used.
EXCEPTION_TYPES = {
    "null_amount": "net_amount IS NULL",
    "negative_amount": "net_amount < 0",
    "zero_amount": "net_amount = 0",
    "null_memo": "memo IS NULL",
    "null_partner": "partner_id IS NULL",
}
IS_AMOUNT_EXCEPTION = (
    "exception_type IN ('null_amount', 'negative_amount', 'zero_amount')"
)

# Count columns in the affiliate summary, mapped to the condition a claim must meet to be counted.
_LINE_COUNTS = {
    "total_transactions": "true",
    "clean_transactions": "NOT is_exception",
    "exception_count": "is_exception",
    "zero_amount_count": "exception_type = 'zero_amount'",
    "null_partner_count": "exception_type = 'null_partner'",
}
_PAYOUT_NAMES = {"unique_key": "rebate_payout_id", "net_amount": "rebate_amount"}

# Column metadata key marking a string ID that was cast from an integer type.
_WAS_INTEGER = "was_integer"


def _cast_to_string(source: DataFrame, *columns: str) -> DataFrame:
    return source.selectExpr(*(f"string({name}) AS {name}" for name in columns))


def stg_transactions(source: DataFrame, *carry: str) -> DataFrame:
    """Stage rebate lines with string IDs, dates and two-decimal amounts, followed by the ``carry`` columns."""
    id_metadata = (
        {_WAS_INTEGER: True}
        if isinstance(source.schema["affiliate_id"].dataType, IntegralType)
        else {}
    )
    return source.select(
        col("transaction_id").cast("string"),
        col("affiliate_id").cast("string").alias("affiliate_id", metadata=id_metadata),
        col("partner_id").cast("string"),
        strict_cast("transaction_date", "date").alias("transaction_date"),
        col("memo").cast("string"),
        strict_cast("net_amount", "decimal(18,2)").alias("net_amount"),
        *carry,
    )


def stg_affiliates(source: DataFrame) -> DataFrame:
    """Stage all affiliate rows, casting the columns to strings."""
    return _cast_to_string(
        source, "affiliate_id", "affiliate_name", "parent_id", "state", "program_tier"
    )


def stg_partners(source: DataFrame) -> DataFrame:
    """Stage all partner rows, casting the columns to strings."""
    return _cast_to_string(source, "partner_id", "partner_name", "partner_type")


def int_affiliates(staged: DataFrame) -> DataFrame:
    """Trim and uppercase affiliate labels. Duplicate rows are preserved."""
    label_columns = ("affiliate_name", "state", "program_tier")
    return staged.withColumns({name: standard_label(name) for name in label_columns})


def int_partners(staged: DataFrame) -> DataFrame:
    """Trim and uppercase partner labels. Duplicate rows are preserved."""
    label_columns = ("partner_name", "partner_type")
    return staged.withColumns({name: standard_label(name) for name in label_columns})


def dim_partners(partners: DataFrame) -> DataFrame:
    """Select the standardized partner columns exposed to reports."""
    return partners.select("partner_id", "partner_name", "partner_type")


def dedupe_latest(staged: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the latest row per claim, breaking ties by the lexicographically smallest affiliate ID.

    Null dates and IDs sort last. The selection is independent of row order and batching, so partial
    results can be merged by calling this function again.
    """
    return staged.groupBy(*CLAIM_KEY).agg(
        _credited_affiliate_id(
            _WAS_INTEGER in staged.schema["affiliate_id"].metadata
        ).alias("affiliate_id"),
        F.max("transaction_date").alias("transaction_date"),
        *aggregates,
    )


def _credited_affiliate_id(is_integer: bool) -> Column:
    """Build the aggregate expression that selects the affiliate credited for a claim.

    Spark uses sort-based aggregation for strings, so integer IDs use a single numeric sort key instead.
    """
    date_order = "coalesce(3000000000 - unix_date(transaction_date), 9000000000)"
    if not is_integer:
        return expr(
            f"min(struct({date_order}, affiliate_id IS NULL, affiliate_id)).affiliate_id"
        )
    digits = "trim(LEADING '-' FROM affiliate_id)"
    id_order = f"concat(if(affiliate_id < '0', '0', '1'), rpad({digits}, 19, '0'), string(10 + length({digits})))"
    sort_key = f"cast(concat(string({date_order}), coalesce({id_order}, repeat('9', 22))) AS decimal(32))"
    return expr(f"string(min_by(bigint(affiliate_id), {sort_key}))")


def classify_exception(lines: DataFrame) -> DataFrame:
    """Add ``exception_type`` (null for valid rows) and ``is_exception`` (never null)."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in EXCEPTION_TYPES.items()
    )
    return lines.selectExpr(
        "*",
        f"CASE {cases} END AS exception_type",
        f"{' OR '.join(EXCEPTION_TYPES.values())} AS is_exception",
    )


def enrich_claims(claims: DataFrame, *carry: str) -> DataFrame:
    """Add the surrogate key, year, month and exception type to deduplicated claims."""
    return classify_exception(claims).select(
        surrogate_key("transaction_id", "partner_id", "memo").alias("unique_key"),
        "transaction_id",
        "affiliate_id",
        "partner_id",
        "transaction_date",
        year("transaction_date").alias("transaction_year"),
        month("transaction_date").alias("transaction_month"),
        "memo",
        "net_amount",
        "exception_type",
        "is_exception",
        *carry,
    )


def int_rebates(staged: DataFrame) -> DataFrame:
    """Deduplicate and enrich claims. Claims that differ only in amount share a ``unique_key``."""
    return enrich_claims(dedupe_latest(staged))


def fact_rebate_payouts(claims: DataFrame) -> DataFrame:
    """Build the payout fact table from claims without exceptions."""
    valid_claims = claims.filter("NOT is_exception").drop(
        "exception_type", "is_exception"
    )
    return valid_claims.withColumnsRenamed(_PAYOUT_NAMES)


def reuse_payouts(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return all ``claims``, reading the valid ones from the persisted payout fact table.

    Exception status depends only on the claim key, so only exceptions are deduplicated again.
    """
    valid_claims = payouts.withColumnsRenamed(
        {new: old for old, new in _PAYOUT_NAMES.items()}
    )
    return claims.filter("is_exception").unionByName(
        valid_claims.withColumn("is_exception", lit(False)), allowMissingColumns=True
    )


def classify_silent_shop(
    line_count_col: str, exception_count_col: str, strict: bool = False
) -> Column:
    """Flag shops with any null, zero or negative amount. If ``strict``, all amounts must qualify."""
    has_exceptions = coalesce(col(exception_count_col) > 0, lit(False))
    return (
        has_exceptions & (col(exception_count_col) == col(line_count_col))
        if strict
        else has_exceptions
    )


def claim_totals(claims: DataFrame) -> DataFrame:
    """Aggregate line counts and paid ``rebate_amount`` by affiliate and partner. Every claim is counted."""
    return claims.groupBy("affiliate_id", "partner_id").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _LINE_COUNTS.items()
        ),
        expr(f"count_if({IS_AMOUNT_EXCEPTION}) AS amount_exceptions"),
        sum_or_zero("net_amount", MART_TOTAL_TYPE, where="NOT is_exception").alias(
            "rebate_amount"
        ),
    )


def mart_affiliate_summary(
    claims: DataFrame, affiliates: DataFrame, partners: DataFrame, strict: bool = False
) -> DataFrame:
    """Return line counts, payouts and the silent shop flag for each distinct affiliate record."""
    return summarize_shops(claim_totals(claims), affiliates, partners, strict)


def summarize_shops(
    totals: DataFrame, affiliates: DataFrame, partners: DataFrame, strict: bool = False
) -> DataFrame:
    """Build the affiliate summary mart from the output of ``claim_totals``.

    Results match a row-level join of affiliates, claims and partners, including fan-out from duplicate
    dimension rows. Totals are weighted by duplicate counts, so the fan-out is never materialized.
    """
    partner_counts = partners.groupBy("partner_id").agg(
        count("*").alias("copies"), F.max("partner_name").alias("partner_name")
    )
    metric_columns = [*_LINE_COUNTS, "amount_exceptions", "rebate_amount"]
    affiliate_totals = (
        lookup_join(totals, partner_counts, ["partner_id"])
        .groupBy("affiliate_id")
        .agg(
            F.max("partner_name").alias("partner_name"),
            *(
                expr(f"sum({name} * coalesce(copies, 1)) AS {name}")
                for name in metric_columns
            ),
        )
    )
    affiliate_columns = ["affiliate_id", "affiliate_name", "state", "program_tier"]
    affiliate_counts = affiliates.groupBy(*affiliate_columns).agg(
        count("*").alias("copies")
    )
    return lookup_join(affiliate_counts, affiliate_totals, ["affiliate_id"]).select(
        *affiliate_columns,
        "partner_name",
        *(expr(f"coalesce({name} * copies, 0) AS {name}") for name in _LINE_COUNTS),
        expr(
            f"cast(coalesce(rebate_amount * copies, 0) AS {MART_TOTAL_TYPE}) AS total_rebate_amount"
        ),
        classify_silent_shop("total_transactions", "amount_exceptions", strict).alias(
            "is_silent_shop"
        ),
    )
