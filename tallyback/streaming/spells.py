"""Sessionize a stream of warehouse loads into activity periods per affiliate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyback.sources.versioned import VersionedTable
from tallyback.streaming.runtime import StreamTarget

MAX_GAP_DAYS = 30

_SCHEMA = "affiliate_id bigint, spells array<struct<first_date date, last_date date, active_days bigint>>"


def _activity_period_table(target: StreamTarget) -> VersionedTable:
    """Return the table, keyed by affiliate so an upsert replaces periods extended or merged by late data."""
    return VersionedTable(target.spark, target.table_folder, _SCHEMA, ["affiliate_id"])


def _sessionize(active_days: DataFrame, max_gap_days: int) -> DataFrame:
    """Split each affiliate's ``days`` into activity periods at gaps longer than ``max_gap_days``."""
    affiliate_window = Window.partitionBy("affiliate_id").orderBy("day")
    after_gap = datediff("day", lag("day").over(affiliate_window)) > max_gap_days
    period = struct(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("*").alias("active_days"),
    )
    return (
        active_days.select("affiliate_id", explode("days").alias("day"))
        .withColumn("after_gap", after_gap)
        .withColumn("spell_no", count_if("after_gap").over(affiliate_window))
        .groupBy("affiliate_id", "spell_no")
        .agg(period.alias("spell"))
        .groupBy("affiliate_id")
        .agg(sort_array(collect_list("spell")).alias("spells"))
    )


def start_spell_stream(
    loads: DataFrame, target: StreamTarget, max_gap_days: int = MAX_GAP_DAYS
) -> StreamingQuery:
    """Recompute and upsert the activity periods of every affiliate in each micro-batch.

    An affiliate's state is its set of active days. That set is bounded by the date range and partially
    aggregated before the shuffle, so a hot key with a third of all lines costs no more than any other.
    """
    active_days = (
        loads.filter("affiliate_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("affiliate_id")
        .agg(collect_set("transaction_date").alias("days"))
    )
    table = _activity_period_table(target)

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> bool:
        return table.upsert(batch_id, _sessionize(batch_df, max_gap_days))

    return target.for_each_batch(active_days, "update", upsert_batch)


def read_activity_periods(
    target: StreamTarget, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return one row per affiliate and activity period.

    ``went_silent`` is true if the period ended more than ``max_gap_days`` before the table's latest date.
    """
    periods = (
        _activity_period_table(target).read().select("affiliate_id", inline("spells"))
    )
    latest_date = periods.agg(F.max("last_date")).scalar()
    return periods.withColumn(
        "went_silent", datediff(latest_date, "last_date") > max_gap_days
    )
