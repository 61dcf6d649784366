"""Incremental table maintenance: load the history first, then merge the latest batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyback.functions.months import (
    month_key,
    month_start,
    to_month_key,
    to_month_number,
)
from tallyback.incremental.claims import ClaimStore
from tallyback.incremental.monthly_summary import SummaryStore
from tallyback.incremental.roster import RosterStore
from tallyback.incremental.silent_cases import SilentCaseStore
from tallyback.incremental.tier_history import TierHistory
from tallyback.plans.silver import CheckedLines
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.queries.inputs import (
    active_months,
    load_cleaned_partners,
    load_standardized_lines,
    standard_roster,
    materialize_shop_activity,
)
from tallyback.sources.tables import read_for_parsing, read_table
from tallyback.workspace import materialize, new_folder


def _split_by_arrival(
    rows: DataFrame, arrival_column: str, recent_months: int
) -> list[DataFrame]:
    """Split rows into a history batch followed by one batch per recent month, oldest first."""
    months = (
        rows.select(month_key(arrival_column).alias("month"))
        .distinct()
        .orderBy(desc("month"))
    )
    batches = []
    for (month,) in months.take(recent_months):
        in_month = col(arrival_column) >= month_start(month)
        batches.append(rows.filter(in_month))
        rows = rows.filter(~in_month)
    return [rows, *reversed(batches)]


def merge_rebate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims after an initial load, three monthly merges and a replay of the last merge."""
    store = ClaimStore(spark, new_folder(spark, "claims"))
    loads = list(
        enumerate(
            _split_by_arrival(
                read_table(spark, data_dir, "source_rebates"), "loaded_at", 3
            )
        )
    )
    for load_no, load in [*loads, loads[-1]]:
        store.merge(load, load_no)
    return store.read()


def restate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-months that the latest monthly batch inserts or restates in the stored summary."""
    partners = load_cleaned_partners(spark, data_dir)
    roster = materialize(standard_roster(spark, data_dir))
    raw_rebates = read_for_parsing(spark, data_dir, "bronze_rebates")
    history, *recent_batches = _split_by_arrival(raw_rebates, "received_at", 1)
    store = SummaryStore(spark, new_folder(spark, "summary"))
    initial_version = store.apply(CheckedLines(history, partners), roster)
    for batch in recent_batches:
        store.apply(CheckedLines(batch, partners), roster)
    return store.restatements(since=initial_version)


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered roster files and return the stored roster with each shop's changes."""
    store = RosterStore(spark, new_folder(spark, "roster"))
    store.start(standard_roster(spark, data_dir))
    store.apply(read_for_parsing(spark, data_dir, "feed_files"))
    return store.compared_with_start()


def silent_shop_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silent-shop cases after backfilling the history and merging the latest month."""
    store = SilentCaseStore(spark, new_folder(spark, "cases"))
    shop_months, roster, latest_month = materialize_shop_activity(
        spark, data_dir, active_months
    )
    if latest_month:
        store.catch_up(
            shop_months, roster, to_month_key(to_month_number(latest_month) - 1)
        )
        store.catch_up(
            shop_months.filter(col("rebate_month") == latest_month),
            roster,
            latest_month,
        )
    return store.read()


def tier_history_job(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each shop's tier periods, with its lines reconciled against the tier in effect at the time."""
    history = TierHistory(spark, new_folder(spark, "tiers"))
    history.start(standard_roster(spark, data_dir))
    history.apply(read_for_parsing(spark, data_dir, "feed_files"))
    return history.reconcile(load_standardized_lines(spark, data_dir), policy)
