"""Input loaders shared by the queries.

Queries that need only the standardized tables also accept a silver directory instead of a bronze one,
in which case cleaning and deduplication are skipped.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyback.jobs.monitoring import (
    read_silver,
    read_standard_rebates,
    read_standard_roster,
)
from tallyback.plans import gold, silver, standardize
from tallyback.sources.layer import Layer
from tallyback.sources.tables import read_for_parsing, read_table
from tallyback.workspace import materialize_concurrently, run_concurrently

# Timestamp added to results when no run time is given. It is fixed so that the same input tables
# always produce the same rows.
DEFAULT_RUN_TIME = datetime(2026, 1, 1)

Reader = Callable[[SparkSession, str], DataFrame]


class DetectorInputs(NamedTuple):
    """Inputs to the shop detectors, in positional argument order."""

    months: DataFrame
    roster: DataFrame
    latest: str | None


def _find_silver_layer(spark: SparkSession, data_dir: str) -> Layer | None:
    layer = Layer(spark, data_dir)
    return layer if layer.has("silver_rebate") else None


def read_raw_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bronze_affiliates"), read_table(
        spark, data_dir, "bronze_partners"
    )


def load_cleaned_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_feed(read_table(spark, data_dir, "bronze_partners"), "partner")


def load_checked_lines(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> silver.CheckedLines:
    """Load the raw lines with quality rules applied, optionally filtered to one rebate ``month``."""
    raw_df = read_for_parsing(spark, data_dir, "bronze_rebates")
    filtered_df = silver.filter_by_rebate_month(raw_df, month) if month else raw_df
    return silver.CheckedLines(filtered_df, load_cleaned_partners(spark, data_dir))


def load_standardized_lines(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Load the standardized silver lines without writing an intermediate silver table."""
    if layer := _find_silver_layer(spark, data_dir):
        lines = read_standard_rebates(layer)
        return lines.filter(col("rebate_month") == month) if month else lines
    return standardize.standardize_rebate(
        load_checked_lines(spark, data_dir, month).distinct()
    )


def latest_month(spark: SparkSession, data_dir: str) -> str | None:
    """Return the latest rebate month, reading one column and parsing each distinct value once."""
    if layer := _find_silver_layer(spark, data_dir):
        return gold.latest_month(read_standard_rebates(layer))
    dates = (
        read_table(spark, data_dir, "bronze_rebates").select("rebate_date").distinct()
    )
    return gold.latest_month(silver.parse_rebate_lines(dates))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each shop has at least one rebate line.

    Duplicates cannot affect the result, so only two columns are read and line deduplication is skipped.
    """
    if layer := _find_silver_layer(spark, data_dir):
        return (
            read_standard_rebates(layer)
            .select("affiliate_id", "rebate_month")
            .distinct()
        )
    raw_df = read_for_parsing(spark, data_dir, "bronze_rebates").select(
        "affiliate_id", "rebate_date"
    )
    lines = standardize.with_integer_ids(
        silver.parse_rebate_lines(raw_df), "affiliate_id"
    )
    return lines.select("affiliate_id", "rebate_month").distinct()


def standard_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the standardized roster.

    Standardization keeps the first row per integer ID, so the silver deduplication step is skipped.
    """
    if layer := _find_silver_layer(spark, data_dir):
        return read_standard_roster(layer)
    shops = silver.clean_feed(
        read_table(spark, data_dir, "bronze_affiliates"), "affiliate"
    )
    return standardize.standardize_affiliate(shops)


def load_standardized_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    if _find_silver_layer(spark, data_dir):
        return read_silver(spark, data_dir).partners
    return standardize.standardize_partner(
        silver.silver_partner(read_table(spark, data_dir, "bronze_partners"))
    )


def shop_months(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Aggregate rebates per shop and month.

    The distinct supplier count is dropped because it requires a sort and no detector uses it.
    """
    return gold.shop_months(load_standardized_lines(spark, data_dir, month)).drop(
        "distinct_partner_count"
    )


def load_shop_activity(
    spark: SparkSession, data_dir: str, read_months: Reader = shop_months
) -> DetectorInputs:
    """Load inputs for a detector that scans the shop-months once and so needs no materialization."""
    tasks = (
        partial(reader, spark, data_dir)
        for reader in (read_months, standard_roster, latest_month)
    )
    return DetectorInputs(*run_concurrently(spark, tasks))


def materialize_shop_activity(
    spark: SparkSession, data_dir: str, read_months: Reader = shop_months
) -> DetectorInputs:
    """Like ``load_shop_activity``, but materialize the shop-months and roster for reuse across detectors."""
    monthly_df, roster = materialize_concurrently(
        read_months(spark, data_dir), standard_roster(spark, data_dir)
    )
    return DetectorInputs(monthly_df, roster, gold.latest_month(monthly_df))
