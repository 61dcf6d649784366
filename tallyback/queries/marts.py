"""Payout star schema models and their audits, computed from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.plans import marts, payout_audit
from tallyback.queries.inputs import load_checked_lines
from tallyback.sources.tables import read_table
from tallyback.workspace import tune_task_sizes


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage warehouse rebate lines with string IDs and amounts in whole cents."""
    return marts.stg_transactions(read_table(spark, data_dir, "source_rebates"))


def stg_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the warehouse roster with every column cast to string."""
    return marts.stg_affiliates(read_table(spark, data_dir, "source_affiliates"))


def stg_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the warehouse supplier list with every column cast to string."""
    return marts.stg_partners(read_table(spark, data_dir, "source_partners"))


def int_rebates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-dated row per claim, with its surrogate key and exception type."""
    return marts.int_rebates(stg_transactions(spark, data_dir))


def int_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with names, states and tiers trimmed and uppercased."""
    return marts.int_affiliates(stg_affiliates(spark, data_dir))


def dim_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension with names and types trimmed and uppercased."""
    return marts.dim_partners(marts.int_partners(stg_partners(spark, data_dir)))


def fact_rebate_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payout fact table from claims that have no exception."""
    return marts.fact_rebate_payouts(int_rebates(spark, data_dir))


def mart_affiliate_summary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Summarize each roster shop's clean and flagged lines, payouts and silent status."""
    dimensions = int_affiliates(spark, data_dir), dim_partners(spark, data_dir)
    return marts.mart_affiliate_summary(
        int_rebates(spark, data_dir), *dimensions, strict
    )


def silent_shop_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each shop against all four definitions of a silent shop."""
    claims = int_rebates(spark, data_dir)
    return payout_audit.silent_shop_definitions(claims, int_affiliates(spark, data_dir))


def payout_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly staged line counts and amounts into superseded, excluded by exception, and paid."""
    return payout_audit.payout_bridge(stg_transactions(spark, data_dir))


def rebate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's net rebate from its base, bonus and refund lines."""
    # Nearly every line is its own group, so the aggregation buffers roughly double the memory per line.
    tune_task_sizes(read_table(spark, data_dir, "source_rebates"), weight=2)
    return payout_audit.rebate_decomposition(int_rebates(spark, data_dir))


def conflicting_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines reported for multiple shops and show which shop is credited after deduplication."""
    return payout_audit.conflicting_claims(stg_transactions(spark, data_dir))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly discrepancies between the monitoring rules and the mart rules on the raw feed."""
    return payout_audit.path_reconciliation(
        load_checked_lines(spark, data_dir).distinct()
    )
