"""Dashboard datasets built from the payout fact table, partner dimension and affiliate summary mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc

from tallyback.functions.money import MART_TOTAL_TYPE, sum_or_zero
from tallyback.functions.months import month_key


def total_payouts(payouts: DataFrame) -> DataFrame:
    """Return the total payout amount as a single row, including payouts to unknown affiliates."""
    return payouts.agg(
        sum_or_zero("rebate_amount", MART_TOTAL_TYPE).alias("total_payouts")
    )


def executive_kpis(payouts: DataFrame, affiliate_summary: DataFrame) -> DataFrame:
    """Return total payouts, non-silent and silent shop counts, and the exception rate as a percentage."""
    exception_rate = (
        "try_divide(100 * double(sum(exception_count)), sum(total_transactions))"
    )
    metrics = affiliate_summary.selectExpr(
        "count_if(NOT is_silent_shop) AS active_affiliates",
        "count_if(is_silent_shop) AS silent_shops",
        f"coalesce({exception_rate}, 0) AS exception_rate",
    )
    return metrics.select(total_payouts(payouts).scalar().alias("total_payouts"), "*")


def monthly_payout_trend(payouts: DataFrame) -> DataFrame:
    """Sum payouts by month in chronological order. Undated payouts sort last, with a null period."""
    return (
        payouts.groupBy(month_key("transaction_date").alias("period"))
        .agg(sum_or_zero("rebate_amount", MART_TOTAL_TYPE).alias("monthly_rebate"))
        .orderBy(asc_nulls_last("period"))
    )


def top_partners(payouts: DataFrame, partners: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top known partners by total payout. Partners with the same name are combined."""
    partner_totals = payouts.groupBy("partner_id").agg(
        F.sum("rebate_amount").alias("paid")
    )
    return (
        partner_totals.join(partners, "partner_id")
        .groupBy("partner_name")
        .agg(sum_or_zero("paid", MART_TOTAL_TYPE).alias("total_payout"))
        .orderBy(desc("total_payout"), asc_nulls_last("partner_name"))
        .limit(limit)
    )


def tier_distribution(affiliate_summary: DataFrame) -> DataFrame:
    """Count affiliates per program tier, in descending order of count."""
    tier_counts = affiliate_summary.groupBy("program_tier").agg(
        count("*").alias("site_count")
    )
    return tier_counts.orderBy(desc("site_count"), asc_nulls_last("program_tier"))


def silent_shop_ledger(affiliate_summary: DataFrame) -> DataFrame:
    """List all silent shops in descending order of exception count."""
    return (
        affiliate_summary.filter("is_silent_shop")
        .orderBy(
            desc("exception_count"),
            "affiliate_id",
            "affiliate_name",
            "state",
            "program_tier",
        )
        .selectExpr(
            "affiliate_name",
            "state",
            "program_tier",
            "partner_name",
            "total_transactions",
            "exception_count AS flagged_transactions",
        )
    )


def silent_shops_by_state(affiliate_summary: DataFrame) -> DataFrame:
    """Count silent shops per non-null state, in descending order of count."""
    return (
        affiliate_summary.filter("is_silent_shop AND state IS NOT NULL")
        .groupBy("state")
        .agg(count("*").alias("shop_count"))
        .orderBy(desc("shop_count"), "state")
    )


def silent_flags_by_tier(affiliate_summary: DataFrame) -> DataFrame:
    """Count silent shops' flagged transactions per non-null tier, in descending order of count."""
    return (
        affiliate_summary.filter("is_silent_shop AND program_tier IS NOT NULL")
        .groupBy("program_tier")
        .agg(F.sum("exception_count").alias("flagged_transactions"))
        .orderBy(desc("flagged_transactions"), "program_tier")
    )
