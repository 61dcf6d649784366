"""Follow-up worklists and root cause analyses built on the monitoring results."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.plans import follow_up, gold, ownership, supplier_audit
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.queries.inputs import (
    active_months,
    load_checked_lines,
    latest_month,
    load_shop_activity,
    shop_months,
    load_standardized_lines,
    standard_roster,
    materialize_shop_activity,
)
from tallyback.queries.monitoring import rebate_reconciliation


def shop_anomaly_detail(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Combine the findings of all detectors into one row per affected shop."""
    return follow_up.shop_anomaly_detail(
        *materialize_shop_activity(spark, data_dir), policy
    )


def decline_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest decline alerts over all past months and report whether the shop recovered the next month."""
    return follow_up.decline_backtest(
        shop_months(spark, data_dir), latest_month(spark, data_dir), policy
    )


def rebate_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month rebate changes by newly active, growing, declining and churned shops."""
    return follow_up.rebate_movement(
        shop_months(spark, data_dir), latest_month(spark, data_dir)
    )


def alerts_explained_by_feeds(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whether a partial or missing supplier feed could explain each shop's alert."""
    roster = standard_roster(spark, data_dir)
    return follow_up.alerts_explained_by_feeds(
        load_standardized_lines(spark, data_dir), roster, policy
    )


def unrecovered_rebate_estimate(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each silent shop's unrecovered monthly rebate from comparable shops."""
    activity = load_shop_activity(spark, data_dir, active_months)
    inactive_df = gold.missing_recent_activity(*activity)
    latest_df = shop_months(spark, data_dir, activity.latest)
    return follow_up.unrecovered_rebate_estimate(
        inactive_df, latest_df, activity.roster, policy
    )


def underpayment_claims(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the amount each supplier owes each shop, ranked within each supplier."""
    return supplier_audit.underpayment_claims(
        rebate_reconciliation(spark, data_dir, policy)
    )


def effective_rebate_rates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare effective and contracted rebate rates per supplier, tier and month."""
    roster = standard_roster(spark, data_dir)
    return supplier_audit.effective_rebate_rates(
        load_standardized_lines(spark, data_dir), roster, policy
    )


def missing_feed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months for which a supplier sent no data."""
    partner_months = gold.aggregate_partner_months(
        load_standardized_lines(spark, data_dir)
    )
    return supplier_audit.missing_feed_months(
        partner_months, latest_month(spark, data_dir)
    )


def partner_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged, duplicate and late lines per supplier and month received."""
    return supplier_audit.partner_quality_scorecard(
        load_checked_lines(spark, data_dir).flagged()
    )


def parent_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rebates and participating shop counts per owner and month."""
    roster = standard_roster(spark, data_dir)
    summary = gold.affiliate_monthly_summary(
        gold.shop_months(load_standardized_lines(spark, data_dir)), roster
    )
    return ownership.parent_monthly_summary(summary, roster)


def ownership_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each shop's ultimate owner and flag ownership cycles."""
    return ownership.ownership_roots(standard_roster(spark, data_dir))


def duplicate_shop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster entries that likely represent the same shop under different IDs."""
    return ownership.duplicate_shop_clusters(standard_roster(spark, data_dir))
