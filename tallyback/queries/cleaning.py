"""Queries that clean and standardize the raw bronze tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyback.jobs.monitoring import read_standard_rebates
from tallyback.plans import coverage, silver
from tallyback.queries.inputs import (
    DEFAULT_RUN_TIME,
    load_checked_lines,
    read_raw_dimensions,
    load_standardized_partners,
    standard_roster,
)
from tallyback.sources.layer import Layer, replace_parquet
from tallyback.sources.tables import read_for_parsing, read_table
from tallyback.workspace import new_folder


def typed_rebate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and amounts of every raw line and derive its month columns."""
    lines = silver.parse_rebate_lines(
        read_for_parsing(spark, data_dir, "bronze_rebates")
    )
    return lines.selectExpr("* EXCEPT (received_at)", "received_at")


def silver_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the supplier list, keeping the first row per ID and flagging missing IDs."""
    return silver.silver_partner(read_table(spark, data_dir, "bronze_partners")).drop(
        "line_no"
    )


def silver_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the roster, keeping the first row per ID and adding its owner and normalized name."""
    return silver.silver_affiliate(
        read_table(spark, data_dir, "bronze_affiliates")
    ).drop("line_no")


def silver_rebate(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return typed, deduplicated lines, flagging those that fail a quality rule."""
    return load_checked_lines(spark, data_dir).silver(run_time)


def silver_exception_ledger(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one entry per raw row and failed quality rule across all three feeds."""
    lines = load_checked_lines(spark, data_dir)
    return silver.silver_exceptions(
        lines, *read_raw_dimensions(spark, data_dir), run_time
    )


def standardize_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized roster with one row per integer shop ID."""
    return standard_roster(spark, data_dir)


def standardize_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized suppliers with one row per integer ID."""
    return load_standardized_partners(spark, data_dir)


def standardize_rebate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver lines and read them back standardized, with integer IDs."""
    silver_dir = new_folder(spark, "silver")
    replace_parquet(silver_rebate(spark, data_dir), silver_dir, "silver_rebate")
    return read_standard_rebates(Layer(spark, silver_dir))


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how much of the raw roster has rebate activity."""
    shops = read_table(spark, data_dir, "bronze_affiliates")
    return coverage.roster_coverage(
        shops, read_table(spark, data_dir, "bronze_rebates")
    )


def matched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that match a roster shop, enriched with its roster attributes."""
    shops = read_table(spark, data_dir, "bronze_affiliates")
    return coverage.matched_activity(
        shops, read_for_parsing(spark, data_dir, "bronze_rebates")
    )


def never_active_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster entries that have never had a rebate line."""
    shops = read_table(spark, data_dir, "bronze_affiliates")
    return coverage.never_active_affiliates(
        shops, read_table(spark, data_dir, "bronze_rebates")
    )
