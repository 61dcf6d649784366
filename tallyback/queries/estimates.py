"""Queries for sketch-based approximations and machine learning estimates."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.learning import anomalies, dormancy, forecast, imputation, segments
from tallyback.plans import estimates
from tallyback.queries.inputs import (
    shop_months,
    load_standardized_lines,
    standard_roster,
)
from tallyback.queries.marts import fact_rebate_payouts
from tallyback.sources.tables import BRONZE_TABLES, read_for_parsing
from tallyback.workspace import materialize


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing and padded values, lengths and approximate cardinality."""
    tables = {name: read_for_parsing(spark, data_dir, name) for name in BRONZE_TABLES}
    return estimates.profile_columns(tables)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outlier fences, using approximate quartiles to avoid a sort."""
    return estimates.approx_outlier_fences(materialize(shop_months(spark, data_dir)))


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct shops each supplier pays per month and over the trailing twelve months."""
    return estimates.approx_partner_reach(fact_rebate_payouts(spark, data_dir))


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payout quantiles per supplier and year, per supplier, and overall."""
    return estimates.approx_payout_quantiles(fact_rebate_payouts(spark, data_dir))


def dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active shop's predicted dormancy probability alongside the actual outcome."""
    return dormancy.dormancy_risk(fact_rebate_payouts(spark, data_dir))


def shop_payout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's forecast and actual payout for the latest month."""
    return forecast.shop_payout_forecast(fact_rebate_payouts(spark, data_dir))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shop to one of five behavioural segments."""
    return segments.shop_segments(fact_rebate_payouts(spark, data_dir))


def gross_sales_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gross sales for lines with no reported value and for a holdout set with known values."""
    roster = standard_roster(spark, data_dir)
    return imputation.gross_sales_imputation(
        load_standardized_lines(spark, data_dir), roster
    )


def rebate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line by how far its rate and amount deviate from its peer group."""
    roster = standard_roster(spark, data_dir)
    return anomalies.rebate_anomaly_scores(
        load_standardized_lines(spark, data_dir), roster
    )
