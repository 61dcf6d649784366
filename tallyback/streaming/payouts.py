"""Streaming queries that build the payout fact table and partner exception rates from warehouse loads.

Both are streaming aggregations in update mode: a micro-batch updates state only for the keys it
contains, and upserts only those rows. Late rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tallyback.plans import marts
from tallyback.sources.versioned import VersionedTable
from tallyback.streaming.runtime import StreamTarget

_PAYOUT_SCHEMA = (
    "rebate_payout_id string, transaction_id string, affiliate_id string, partner_id string,"
    " transaction_date date, transaction_year int, transaction_month int, memo string,"
    " rebate_amount decimal(18,2)"
)
_RATE_SCHEMA = (
    "partner_id bigint, period_start timestamp_ntz, period_end timestamp_ntz, row_count bigint,"
    " exception_count bigint, exception_rate double"
)


def payout_table(target: StreamTarget) -> VersionedTable:
    """Return the table maintained by ``start_payout_stream``."""
    keys = ["transaction_id", "partner_id", "memo", "rebate_amount"]
    return VersionedTable(
        target.spark,
        target.table_folder,
        _PAYOUT_SCHEMA,
        keys,
        bucketed=True,
        bucket_count=target.partitions,
    )


def start_payout_stream(loads: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert one payout per claim, keeping the version with the latest date."""
    # Exception status depends only on the claim's key, so exceptions can be filtered out without state.
    valid_transactions = marts.classify_exception(marts.stg_transactions(loads)).filter(
        "NOT is_exception"
    )
    payouts = marts.fact_rebate_payouts(marts.int_rebates(valid_transactions))
    return target.for_each_batch(payouts, "update", payout_table(target).upsert)


def exception_rate_table(target: StreamTarget) -> VersionedTable:
    """Return the table maintained by ``start_exception_rate_stream``."""
    return VersionedTable(
        target.spark, target.table_folder, _RATE_SCHEMA, ["partner_id", "period_start"]
    )


def start_exception_rate_stream(
    loads: DataFrame, target: StreamTarget, weeks: int = 4
) -> StreamingQuery:
    """Upsert each partner's exception percentage over sliding windows that start on Mondays."""
    # Windows are aligned to 1970-01-01, which was four days before a Monday.
    sliding_window = window("loaded_at", f"{weeks} weeks", "1 week", startTime="4 days")
    rates = (
        marts.classify_exception(marts.stg_transactions(loads, "loaded_at"))
        .groupBy("partner_id", sliding_window)
        .agg(
            count("*").alias("row_count"),
            count_if("is_exception").alias("exception_count"),
        )
        .selectExpr(
            "bigint(partner_id) AS partner_id",
            "window.start AS period_start",
            "window.end AS period_end",
            "row_count",
            "exception_count",
            "100 * exception_count / row_count AS exception_rate",
        )
    )
    return target.for_each_batch(rates, "update", exception_rate_table(target).upsert)
