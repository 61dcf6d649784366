"""Queries for rebate leakage that the monthly alerts miss, computed from the bronze tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.plans import leakage
from tallyback.plans.standardize import standardize_rebate
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.queries.inputs import (
    load_checked_lines,
    load_standardized_lines,
    standard_roster,
)
from tallyback.sources.tables import read_table


def late_rebate_accrual(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate each supplier's unreported rebates for recent months, by default as of the last delivery."""
    if as_of is None:
        raw_df = read_table(spark, data_dir, "bronze_rebates")
        as_of = raw_df.agg(F.max("received_at").cast("date")).first()[0]
    deduplicated_df = load_checked_lines(spark, data_dir).distinct(
        F.min("received_at").alias("received_at")
    )
    return leakage.late_rebate_accrual(
        standardize_rebate(deduplicated_df, "received_at"), as_of
    )


def tier_mismatches(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find shops consistently paid at the rate of a tier other than their roster tier."""
    return leakage.tier_mismatches(
        load_standardized_lines(spark, data_dir),
        standard_roster(spark, data_dir),
        policy,
    )


def lapsed_supplier_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regular suppliers that stopped paying a shop while it remained active with other suppliers."""
    return leakage.lapsed_supplier_relationships(
        load_standardized_lines(spark, data_dir)
    )
