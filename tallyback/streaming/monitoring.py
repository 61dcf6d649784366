"""Streaming queries that build the silver table, exception ledger and feed health from raw rebate lines.

None of these uses a watermark: late rows are never dropped, and duplicates are detected no matter
how long after the original they arrive. ``partners`` is the static, cleaned partner dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tallyback.functions.money import sum_or_zero
from tallyback.plans import gold
from tallyback.plans.silver import CheckedLines, with_months
from tallyback.plans.standardize import standardize_partner, with_integer_ids
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.sources.ledger import with_generated_ids
from tallyback.sources.tables import FILE_METADATA
from tallyback.sources.versioned import VersionedTable
from tallyback.streaming.runtime import StreamTarget
from tallyback.streaming.sightings import emit_first_occurrences

_FEED_KEYS = ["partner_id", "rebate_month"]
_HEALTH_SCHEMA = (
    "partner_id bigint, partner_name string, rebate_month string, transaction_count bigint,"
    " total_rebate_amount decimal(38,8), distinct_affiliate_count bigint,"
    " partner_hist_avg_transactions double, is_complete_feed boolean, feed_health_status string"
)


def _flag_lines(raw: DataFrame, partners: DataFrame, policy: Policy) -> DataFrame:
    return (
        CheckedLines(raw, partners, policy.date_formats).flagged().drop(*FILE_METADATA)
    )


def start_silver_stream(
    raw: DataFrame,
    partners: DataFrame,
    target: StreamTarget,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Clean, flag and deduplicate rebate lines, and append them to the silver table."""
    # A single struct passes through stateful operators as bytes; with columns, each operator decodes the amounts.
    lines = _flag_lines(raw, partners, policy).select(struct("*").alias("line"))
    new_lines = with_months(emit_first_occurrences(lines, ["line"]).select("line.*"))
    return target.for_each_batch(new_lines, "update", target.append_batch)


def start_ledger_stream(
    raw: DataFrame,
    partners: DataFrame,
    target: StreamTarget,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append one ledger entry per incoming line and failed rule, timestamped with ``received_at``."""
    entries = CheckedLines(raw, partners, policy.date_formats).exceptions(
        detected_at=col("received_at")
    )
    return target.append(with_generated_ids(entries))


def feed_health_table(target: StreamTarget) -> VersionedTable:
    """Return the table maintained by ``start_feed_health_stream``."""
    return VersionedTable(target.spark, target.table_folder, _HEALTH_SCHEMA, _FEED_KEYS)


def start_feed_health_stream(
    raw: DataFrame,
    partners: DataFrame,
    target: StreamTarget,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Publish cumulative feed health metrics after every micro-batch.

    A single late line changes the baseline for all of its partner's months, so the table (one row
    per partner and month) is fully overwritten.
    """
    lines = _flag_lines(raw, partners, policy).withColumn("line", struct("*"))
    keyed = gold.filter_keyed_partner_months(
        with_integer_ids(with_months(lines), "affiliate_id", "partner_id")
    )
    # Streaming does not support distinct counts, so sum the first occurrences of lines and affiliates instead.
    first_occurrences = emit_first_occurrences(
        keyed, [*_FEED_KEYS, "line"], [*_FEED_KEYS, "affiliate_id"]
    )
    partner_names = standardize_partner(partners)
    table = feed_health_table(target)

    def publish_batch(batch_id: int, batch_df: DataFrame) -> bool:
        monthly_summary = gold.partner_monthly_summary(
            _merge_feed_totals(table.read(), batch_df), partner_names
        )
        return table.replace(
            batch_id, gold.partner_feed_health(monthly_summary, policy)
        )

    return target.for_each_batch(first_occurrences, "update", publish_batch)


def _merge_feed_totals(
    current_totals: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Add new lines and affiliates to the stored totals for each partner and month."""
    increments = first_occurrences.select(
        *_FEED_KEYS,
        col("line").isNotNull().cast("bigint").alias("transaction_count"),
        col("line.net_amount").alias("total_rebate_amount"),
        col("affiliate_id")
        .isNotNull()
        .cast("bigint")
        .alias("distinct_affiliate_count"),
    )
    return (
        increments.unionByName(current_totals.select(*increments.columns))
        .groupBy(*_FEED_KEYS)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            sum_or_zero("total_rebate_amount").alias("total_rebate_amount"),
            F.sum("distinct_affiliate_count").alias("distinct_affiliate_count"),
        )
    )
