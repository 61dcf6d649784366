"""Dashboard datasets, computed from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.plans import marts, reports
from tallyback.queries.marts import (
    dim_partners,
    fact_rebate_payouts,
    int_affiliates,
    int_rebates,
    mart_affiliate_summary,
)
from tallyback.workspace import materialize


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payouts, active and silent shop counts, and the exception rate as a single row."""
    totals = materialize(marts.claim_totals(int_rebates(spark, data_dir)))
    shops = marts.summarize_shops(
        totals, int_affiliates(spark, data_dir), dim_partners(spark, data_dir)
    )
    return reports.executive_kpis(totals, shops)


def monthly_payout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payouts per calendar month."""
    return reports.monthly_payout_trend(fact_rebate_payouts(spark, data_dir))


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by total payout."""
    return reports.top_partners(
        fact_rebate_payouts(spark, data_dir), dim_partners(spark, data_dir)
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop locations per program tier."""
    return reports.tier_distribution(mart_affiliate_summary(spark, data_dir))


def silent_shop_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silent shops in descending order of flagged line count."""
    return reports.silent_shop_ledger(mart_affiliate_summary(spark, data_dir))


def silent_shops_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silent shops per state."""
    return reports.silent_shops_by_state(mart_affiliate_summary(spark, data_dir))


def silent_flags_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged lines from silent shops per program tier."""
    return reports.silent_flags_by_tier(mart_affiliate_summary(spark, data_dir))
