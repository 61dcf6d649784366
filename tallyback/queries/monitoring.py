"""Gold tables and detector findings, computed from bronze tables or persisted silver tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyback.jobs.monitoring import open_ledger, run_gold, store_silver
from tallyback.plans import findings, gold
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.queries.cleaning import standardize_partner
from tallyback.queries.inputs import (
    DEFAULT_RUN_TIME,
    active_months,
    load_checked_lines,
    read_raw_dimensions,
    load_shop_activity,
    shop_months,
    load_standardized_lines,
    standard_roster,
)
from tallyback.sources.ledger import without_generated_ids
from tallyback.sources.tables import bronze_tables
from tallyback.workspace import materialize, new_folder


def affiliate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rebates per shop and month, with the shop's name and owner."""
    monthly_df = gold.shop_months(load_standardized_lines(spark, data_dir))
    return gold.affiliate_monthly_summary(monthly_df, standard_roster(spark, data_dir))


def last_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's latest month with a rebate line, including shops not on the roster."""
    return gold.last_active_month(active_months(spark, data_dir))


def missing_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster shops with no rebates in the latest month, classified as dormant or never active."""
    return gold.missing_recent_activity(
        *load_shop_activity(spark, data_dir, active_months)
    )


def decline_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find shops whose latest month is more than 70% (by default) below their monthly baseline."""
    return gold.decline_flags(*load_shop_activity(spark, data_dir), policy)


def partner_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, rebate amounts and distinct shops per supplier and month."""
    partner_months = gold.aggregate_partner_months(
        load_standardized_lines(spark, data_dir)
    )
    return gold.partner_monthly_summary(
        partner_months, standardize_partner(spark, data_dir)
    )


def partner_feed_health(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all supplier-months, flagging those with unusually low line counts."""
    return gold.partner_feed_health(partner_monthly_summary(spark, data_dir), policy)


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the latest month's KPIs as a single row."""
    return gold.kpi_summary(*load_shop_activity(spark, data_dir), run_time, policy)


def rebate_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each line against the amount expected at the shop's contracted rate."""
    roster = standard_roster(spark, data_dir)
    return gold.rebate_reconciliation(
        load_standardized_lines(spark, data_dir), roster, policy
    )


def volume_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find shop-months outside that month's interquartile range (IQR) fences."""
    return findings.volume_outliers(materialize(shop_months(spark, data_dir)), policy)


def peeled_volume_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find volume outliers, including those detectable only after larger outliers are removed."""
    return findings.peeled_volume_outliers(
        materialize(shop_months(spark, data_dir)), policy
    )


def propagate_outlier_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all lines, additionally flagging those whose shop-month is a volume outlier."""
    lines = materialize(
        load_standardized_lines(spark, data_dir).drop(
            "tran_date", "rebate_date", "gross_sales"
        )
    )
    monthly_df = materialize(gold.shop_months(lines).drop("distinct_partner_count"))
    return findings.propagate_outlier_flags(
        lines, findings.volume_outliers(monthly_df, policy)
    )


def detect_silent_shops(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return a ledger finding for each roster shop with no rebate lines in the latest month."""
    return findings.detect_silent_shops(
        *load_shop_activity(spark, data_dir, active_months), run_time
    )


def exception_ledger(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    gold_runs: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the persisted ledger after one silver run and ``gold_runs`` gold runs, each replacing the last."""
    silver_dir = new_folder(spark, "silver")
    gold_dir = new_folder(spark, "gold")
    store_silver(
        spark,
        bronze_tables(spark, data_dir),
        silver_dir,
        run_time,
        policy,
        gzip_csv=True,
    )
    for _ in range(gold_runs):
        run_gold(spark, silver_dir, gold_dir, run_time, policy, gzip_csv=True)
    return without_generated_ids(open_ledger(spark, silver_dir).read())


def quality_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the data quality counts for a monitoring run, one row per metric."""
    return findings.quality_counts(
        load_checked_lines(spark, data_dir),
        *read_raw_dimensions(spark, data_dir),
        policy
    )
