"""Ingest delivered CSV files. Invalid files and records are quarantined without failing the load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyback.incremental.roster import RosterStore
from tallyback.jobs.monitoring import GoldRun, read_silver, store_gold
from tallyback.operators.joins import find_new_rows
from tallyback.plans import feeds
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.sources.filesystem import ZSTD_PARQUET_OPTIONS
from tallyback.sources.layer import replace_parquet
from tallyback.workspace import (
    materialize,
    new_folder,
    release_materialized,
    run_concurrently,
)


def audit_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Write ``feed_file_audit`` and ``feed_quarantine``, and return the audit table."""
    inspected = materialize(feeds.inspect_files(feeds.validate_files(files)))
    replace_parquet(
        feeds.build_quarantine_records(inspected), output_dir, "feed_quarantine"
    )
    return replace_parquet(inspected.drop("rejected"), output_dir, "feed_file_audit")


def load_rebate_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``conformed_rebates``, preserving each line's unrecognized columns."""
    return replace_parquet(
        feeds.conform_rebate_feeds(files), output_dir, "conformed_rebates"
    )


def load_dimension_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``conformed_dimensions``, the rows of all roster and partner files."""
    return replace_parquet(
        feeds.conform_dimension_feeds(files), output_dir, "conformed_dimensions"
    )


def run_deliveries_to_gold(
    files: DataFrame,
    silver_dir: str,
    gold_dir: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> GoldRun:
    """Rebuild the six gold tables from the existing silver tables plus the delivered files.

    Also writes the audit and quarantine tables, the combined ``rebate_lines`` and the updated ``roster``.
    Delivered lines are deduplicated, and those already in silver are skipped. A new line is flagged
    if it has no affiliate or partner ID or has a negative amount.
    """
    spark = files.sparkSession
    validated_files = materialize(feeds.validate_files(files))
    silver = read_silver(spark, silver_dir)

    def write_lines() -> DataFrame:
        incoming_lines = feeds.conform_rebate_feeds(validated_files).select(
            *feeds.REBATE_COLUMNS, "rebate_month"
        )
        new_lines = find_new_rows(
            materialize(incoming_lines, **ZSTD_PARQUET_OPTIONS), silver.rebates
        )
        is_invalid = expr(
            "(affiliate_id IS NULL OR partner_id IS NULL OR net_amount < 0) IS TRUE"
        )
        combined = silver.rebates.unionByName(
            new_lines.withColumn("bad_data_flag", is_invalid)
        )
        return replace_parquet(combined, gold_dir, "rebate_lines")

    def write_roster() -> DataFrame:
        roster_store = RosterStore(spark, new_folder(spark, "roster"))
        roster_store.start(silver.roster)
        roster_store.apply(validated_files)
        updated_roster = roster_store.read().withColumn(
            "unified_parent_id", coalesce("parent_id", "affiliate_id")
        )
        return replace_parquet(updated_roster, gold_dir, "roster")

    lines, roster, _ = run_concurrently(
        spark,
        [
            write_lines,
            write_roster,
            lambda: audit_deliveries(validated_files, gold_dir),
        ],
    )
    release_materialized(validated_files)
    gold_tables, warnings = store_gold(
        silver._replace(rebates=lines, roster=roster), gold_dir, run_time, policy
    )
    return GoldRun({"rebate_lines": lines, "roster": roster} | gold_tables, warnings)
