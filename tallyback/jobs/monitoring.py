"""The monitoring pipeline: raw CSV feeds to silver, and silver to gold.

Both stages run as a full refresh. Late-arriving lines are therefore assigned to the correct
month, and a partially completed run can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if

from tallyback.jobs.manifest import manifest
from tallyback.operators.joins import aggregate_clustered
from tallyback.operators.rows import create_literal_df
from tallyback.plans import findings, gold, silver, standardize
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.sources.csv_files import locate_feeds, read_feed, read_numbered_feed
from tallyback.sources.filesystem import ZSTD_PARQUET_OPTIONS
from tallyback.sources.layer import Layer, replace_parquet
from tallyback.sources.ledger import ExceptionLedger
from tallyback.sources.tables import BRONZE_TABLES
from tallyback.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

StoredTables = dict[str, DataFrame]

_GOLD_CONTROL_COLUMNS = {
    "rebate_lines": "net_amount",
    "affiliate_monthly_summary": "total_rebate_amount",
    "decline_flags": "latest_amount",
    "partner_feed_health": "total_rebate_amount",
    "kpi_summary": "total_latest_month_rebates",
    "rebate_reconciliation": "gap_amount",
}


class SilverTables(NamedTuple):
    """The silver tables standardized for analysis, and the names of any that are ``missing``."""

    rebates: DataFrame
    roster: DataFrame
    partners: DataFrame
    missing: list[str]


class GoldRun(NamedTuple):
    """A gold run's output tables and warnings about its assumptions (``warning``, ``subject``, ``affected_rows``)."""

    stored: StoredTables
    warnings: DataFrame


def log_stored(name: str) -> None:
    log.info("Stored %s", name)


def open_ledger(spark: SparkSession, silver_dir: str) -> ExceptionLedger:
    """Open the exception ledger that both stages write to. It is stored with the silver tables."""
    return ExceptionLedger(spark, f"{silver_dir}/exception_ledger")


def _store_table(
    layer: Layer, on_stored: Callable[[str], None], name: str, df: DataFrame
) -> StoredTables:
    stored_df = layer.replace(name, df)
    on_stored(name)
    return {name: stored_df}


def _store_concurrently(
    spark: SparkSession, *steps: Callable[[], StoredTables]
) -> StoredTables:
    return {
        name: df
        for tables in run_concurrently(spark, steps)
        for name, df in tables.items()
    }


def run_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    on_stored: Callable[[str], None] = log_stored,
) -> StoredTables:
    """Overwrite the three silver tables and the entire exception ledger, and return the written tables.

    Nothing is written unless all three feeds exist in ``bronze_dir`` and are fully readable. ``on_stored``
    is called with the name of each output as soon as it is written.
    """
    paths = locate_feeds(spark, bronze_dir)
    reads = (
        partial(
            read_feed if name == "bronze_rebates" else read_numbered_feed, spark, path
        )
        for name, path in paths.items()
    )
    feeds = dict(zip(paths, run_concurrently(spark, reads)))
    return store_silver(spark, feeds, silver_dir, run_time, policy, on_stored)


def store_silver(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    silver_dir: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    on_stored: Callable[[str], None] = log_stored,
    gzip_csv: bool = False,
) -> StoredTables:
    """Like ``run_silver``, but take the feeds as DataFrames keyed by bronze table name.

    With ``gzip_csv``, the CSV copies of the tables are compressed. The ledger is never compressed.
    """
    raw_rebates, raw_affiliates, raw_partners = (feeds[name] for name in BRONZE_TABLES)
    checked_lines = silver.CheckedLines(
        raw_rebates, silver.clean_feed(raw_partners, "partner"), policy.date_formats
    )
    write_table = partial(_store_table, Layer(spark, silver_dir, gzip_csv), on_stored)

    def write_ledger() -> StoredTables:
        ledger = open_ledger(spark, silver_dir)
        ledger.start_over(
            silver.silver_exceptions(
                checked_lines, raw_affiliates, raw_partners, run_time
            )
        )
        on_stored("silver_exception_ledger")
        return {"silver_exception_ledger": ledger.read()}

    def write_dimension(dimension: str, df: DataFrame) -> StoredTables:
        # Save the file order: IDs such as 0042 and 42 are later deduplicated, keeping the first in the file.
        file_order = df.select(
            *(name for name in (f"{dimension}_id", "line_no") if name in df.columns)
        )
        replace_parquet(file_order, silver_dir, f"file_order/{dimension}")
        return write_table(f"silver_{dimension}", df.drop("line_no"))

    return _store_concurrently(
        spark,
        partial(write_dimension, "partner", silver.silver_partner(raw_partners)),
        partial(write_dimension, "affiliate", silver.silver_affiliate(raw_affiliates)),
        partial(
            write_table, "silver_rebate", _sort_by_date(checked_lines.silver(run_time))
        ),
        write_ledger,
    )


def _sort_by_date(lines: DataFrame) -> DataFrame:
    """Sort partitions by date after the deduplication shuffle, so output files and their copies compress better."""
    sort_columns = (
        name
        for name in ("rebate_date", "tran_date", "transaction_id")
        if name in lines.columns
    )
    return lines.sortWithinPartitions(*sort_columns)


def read_standard_rebates(layer: Layer) -> DataFrame:
    """Read and standardize the silver rebate lines. Returns an empty DataFrame if the table is missing."""
    return standardize.standardize_rebate(
        layer.read("silver_rebate", "transaction_id string")
    )


def read_standard_roster(layer: Layer) -> DataFrame:
    """Read and standardize the silver roster. Returns an empty DataFrame if the table is missing."""
    return standardize.standardize_affiliate(_read_in_file_order(layer, "affiliate"))


def _read_in_file_order(layer: Layer, dimension: str) -> DataFrame:
    join_key = f"{dimension}_id"
    df = layer.read(f"silver_{dimension}", f"{join_key} string")
    file_order = layer.read(f"file_order/{dimension}", "line_no bigint")
    if (
        "line_no" in df.columns
        or join_key not in df.columns
        or join_key not in file_order.columns
    ):
        return df
    return df.join(
        file_order, df[join_key].eqNullSafe(file_order[join_key]), "left"
    ).drop(file_order[join_key])


def read_silver(spark: SparkSession, silver_dir: str) -> SilverTables:
    """Read and standardize the silver tables. A missing table is treated as empty and logged as a warning."""
    layer = Layer(spark, silver_dir)
    missing = [
        name
        for name in ("silver_partner", "silver_affiliate", "silver_rebate")
        if not layer.has(name)
    ]
    for name in missing:
        log.warning(
            "missing_silver_table: %s is not in %s and counts as empty",
            name,
            silver_dir,
        )
    partners = standardize.standardize_partner(_read_in_file_order(layer, "partner"))
    return SilverTables(
        read_standard_rebates(layer), read_standard_roster(layer), partners, missing
    )


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    append_findings: bool = False,
    on_stored: Callable[[str], None] = log_stored,
    gzip_csv: bool = False,
) -> GoldRun:
    """Overwrite the six gold tables and this stage's ledger entries. Warnings do not fail the run.

    With ``append_findings``, findings from earlier gold runs are kept in the ledger. With ``gzip_csv``,
    the CSV copies of the tables are compressed.
    """

    def write_findings(
        affiliate_months: DataFrame, roster: DataFrame, latest_month: str | None
    ) -> StoredTables:
        ledger = open_ledger(spark, silver_dir)
        ledger.add_findings(
            findings.all_findings(
                affiliate_months, roster, latest_month, run_time, policy
            ),
            append_findings,
        )
        on_stored("exception_ledger")
        return {"exception_ledger": ledger.read()}

    silver_tables = read_silver(spark, silver_dir)
    return store_gold(
        silver_tables,
        gold_dir,
        run_time,
        policy,
        on_stored,
        write_findings,
        gzip_csv=gzip_csv,
    )


def store_gold(
    tables: SilverTables,
    gold_dir: str,
    run_time: datetime,
    policy: Policy,
    on_stored: Callable[[str], None] = log_stored,
    *extra_steps: Callable[[DataFrame, DataFrame, str | None], StoredTables],
    gzip_csv: bool = False,
) -> GoldRun:
    """Overwrite the six gold tables. ``extra_steps`` receive the same affiliate-months, roster and latest month."""
    rebates = tables.rebates
    roster = materialize(tables.roster)
    spark = tables.rebates.sparkSession
    write_table = partial(_store_table, Layer(spark, gold_dir, gzip_csv), on_stored)

    def write_monthly_aggregates() -> tuple[DataFrame, StoredTables]:
        affiliate_months = _store_affiliate_months(rebates)
        partner_months = gold.partner_monthly_summary(
            gold.aggregate_partner_months_from_shops(rebates, affiliate_months),
            tables.partners,
        )
        return affiliate_months, write_table(
            "partner_feed_health", gold.partner_feed_health(partner_months, policy)
        )

    def write_reconciliation() -> StoredTables:
        return write_table(
            "rebate_reconciliation", gold.rebate_reconciliation(rebates, roster, policy)
        )

    # Run the steps that scan the rebate lines first. The rest need only the much smaller affiliate-month aggregates.
    (affiliate_months, feed_health), reconciliation = run_concurrently(
        spark, [write_monthly_aggregates, write_reconciliation]
    )
    latest_month = gold.latest_month(affiliate_months)
    log.info("Latest rebate month: %s", latest_month)
    reconciliation_warnings = materialize(
        findings.reconciliation_warnings(affiliate_months, roster, policy)
    )
    for warning in reconciliation_warnings.toLocalIterator():
        log.warning("%s: %s affects %d rows", *warning)

    affiliate_tables = _store_concurrently(
        spark,
        *(
            partial(step, affiliate_months, roster, latest_month)
            for step in extra_steps
        ),
        lambda: write_table(
            "affiliate_monthly_summary",
            gold.affiliate_monthly_summary(affiliate_months, roster),
        ),
        lambda: write_table(
            "missing_recent_activity",
            gold.missing_recent_activity(affiliate_months, roster, latest_month),
        ),
        lambda: write_table(
            "decline_flags",
            gold.decline_flags(affiliate_months, roster, latest_month, policy),
        ),
        lambda: write_table(
            "kpi_summary",
            gold.kpi_summary(affiliate_months, roster, latest_month, run_time, policy),
        ),
    )
    missing_table_rows = [
        {"warning": "missing_silver_table", "subject": name} for name in tables.missing
    ]
    warnings = create_literal_df(
        spark,
        missing_table_rows,
        "warning string, subject string, affected_rows bigint",
    )
    return GoldRun(
        feed_health | reconciliation | affiliate_tables,
        warnings.unionByName(reconciliation_warnings),
    )


def _store_affiliate_months(rebates: DataFrame) -> DataFrame:
    """Materialize monthly totals clustered by affiliate, so detectors shuffle one row per affiliate, not per month."""
    lines = rebates.withColumn("is_priced", col("gross_sales").isNotNull())
    extra_aggs = count_if("is_priced").alias("priced_lines"), collect_set(
        "partner_id"
    ).alias("partner_ids")
    affiliate_months = aggregate_clustered(
        lines, "affiliate_id", lambda df: gold.shop_months(df, *extra_aggs)
    )
    return materialize(
        affiliate_months.sortWithinPartitions("affiliate_id", "rebate_month"),
        **ZSTD_PARQUET_OPTIONS,
    )


def run_monitoring(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    on_stored: Callable[[str], None] = log_stored,
) -> StoredTables:
    """Run the silver stage and, only if it succeeds, the gold stage. Returns all ten written tables."""
    silver_tables = run_silver(
        spark, bronze_dir, silver_dir, run_time, policy, on_stored
    )
    del silver_tables["silver_exception_ledger"]
    return (
        silver_tables
        | run_gold(
            spark, silver_dir, gold_dir, run_time, policy, on_stored=on_stored
        ).stored
    )


def silver_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, flagged row counts and total amounts for the tables written by ``run_silver``."""
    counts = manifest(tables, {"silver_rebate": "net_amount"}, "decimal(38,8)")
    return counts.withColumnRenamed("control_total", "total_amount")


def gold_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and control totals for the tables written by ``run_gold``."""
    return manifest(tables, _GOLD_CONTROL_COLUMNS, "decimal(38,10)").drop(
        "flagged_count"
    )


def monitoring_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer and row count of each table written by ``run_monitoring``."""
    layers = {
        name: "silver" if name.startswith("silver_") else "gold" for name in tables
    }
    return manifest(tables, {}, "bigint", layer=layers).select(
        "layer", "table_name", "row_count"
    )
