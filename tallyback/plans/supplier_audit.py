"""Supplier audits: underpayments, effective rates, missing feed months and data quality."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyback.functions.money import safe_divide, sum_or_zero
from tallyback.functions.months import (
    month_key,
    month_literal,
    month_number,
    month_of_number,
)
from tallyback.functions.text import quoted
from tallyback.operators.ranking import exact_quantiles, rank_within
from tallyback.plans.gold import filter_keyed_partner_months, with_contract_rate
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.sources.tables import FILE_METADATA
from tallyback.workspace import materialize

_CENT = Decimal("0.01")


def amounts_owed(reconciled_df: DataFrame, tolerance: Decimal = _CENT) -> DataFrame:
    """Return the amount each supplier owes each shop, net of overpayments.

    Only includes pairs with a positive balance and at least one line underpaid by more than ``tolerance``.
    """
    return (
        reconciled_df.filter("partner_id IS NOT NULL AND affiliate_id IS NOT NULL")
        .filter("gap_amount IS NOT NULL")
        .groupBy("partner_id", "affiliate_id")
        .agg(
            count("*").alias("reconciled_lines"),
            count_if(col("gap_amount") > tolerance).alias("underpaid_lines"),
            F.sum("expected_amount").alias("expected_total"),
            F.sum("actual_amount").alias("actual_total"),
            F.sum("gap_amount").alias("gap_total"),
        )
        .filter("underpaid_lines > 0 AND gap_total > 0")
    )


def underpayment_claims(
    reconciled_df: DataFrame, tolerance: Decimal = _CENT
) -> DataFrame:
    """Rank ``amounts_owed`` within each supplier, largest first."""
    owed_df = materialize(amounts_owed(reconciled_df, tolerance))
    ranked_df = rank_within(
        owed_df, ["partner_id"], [desc("gap_total"), "affiliate_id"]
    )
    return ranked_df.drop("group_size").withColumnRenamed("rank", "claim_rank")


def effective_rebate_rates(
    rebates: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the overall and median rate paid per supplier, month and tier.

    The median is robust to occasional data entry errors.
    """
    eligible_lines = (
        filter_keyed_partner_months(rebates)
        .filter("net_amount > 0 AND gross_sales > 0")
        .select(
            "affiliate_id", "partner_id", "rebate_month", "net_amount", "gross_sales"
        )
    )
    lines = materialize(
        with_contract_rate(eligible_lines, roster, policy).drop("affiliate_id")
    )
    group_keys = ["partner_id", "rebate_month", "program_tier"]
    join_key = struct(*group_keys).alias("group")
    totals = lines.groupBy(*group_keys, "contract_rate").agg(
        F.sum("net_amount").alias("paid"), F.sum("gross_sales").alias("sold")
    )
    rates = lines.withColumn("rate", safe_divide("net_amount", "gross_sales"))
    medians = exact_quantiles(rates, group_keys, "rate", {"median_rate": 0.5})
    return (
        totals.select(join_key, "*")
        .join(medians.select(join_key, "group_size", "median_rate"), "group")
        .select(
            *group_keys,
            col("group_size").alias("line_count"),
            col("contract_rate").cast("double"),
            safe_divide("paid", "sold").alias("overall_rate"),
            "median_rate",
        )
    )


def missing_feed_months(
    partner_months: DataFrame, latest_month: str | None
) -> DataFrame:
    """Find missing months since each supplier's first feed, with its average monthly count and amount."""
    month_window = Window.partitionBy("partner_id").orderBy("rebate_month")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    avg_amount = F.sum("total_rebate_amount").over(full_window).cast("double") / count(
        "*"
    ).over(full_window)
    reported_months = filter_keyed_partner_months(partner_months).select(
        "partner_id",
        col("rebate_month").alias("last_reported_month"),
        lead("rebate_month").over(month_window).alias("next_reported_month"),
        avg("transaction_count").over(full_window).alias("expected_transactions"),
        avg_amount.alias("expected_amount"),
        month_literal(latest_month).alias("latest_month"),
    )
    start = month_number("last_reported_month") + 1
    end = coalesce(
        month_number("next_reported_month") - 1, month_number("latest_month")
    )
    gaps = reported_months.filter(start <= end).withColumn(
        "missing", explode(sequence(start, end))
    )
    return gaps.select(
        "partner_id",
        month_of_number("missing").alias("rebate_month"),
        "last_reported_month",
        "next_reported_month",
        "expected_transactions",
        "expected_amount",
    )


def partner_quality_scorecard(
    flagged_df: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Count flagged, duplicate and late lines per supplier and month received.

    ``flagged_df`` holds every line as received. The earliest copy of a line is the original, so a
    month's duplicate count is its line count minus its originals. Grouping sets compute both in one
    pass: by content to find the originals, and by arrival to count the lines received.
    """
    content_columns = [
        quoted(name) for name in flagged_df.columns if name not in FILE_METADATA
    ]
    arrival_columns = ["partner_id", "bad_data_flag", "received_on", "delay"]
    grouped_df = (
        flagged_df.withColumn("received_on", col("received_at").cast("date"))
        .withColumn("delay", datediff("received_on", col("rebate_date").cast("date")))
        .groupingSets(
            [content_columns, arrival_columns], *content_columns, "received_on", "delay"
        )
        .agg(
            F.min("received_at").alias("received_at"),
            when(grouping("received_on") == 0, count("*")).alias("lines"),
        )
    )
    received_count = sum_or_zero("lines", "bigint")
    known_delay_count = sum_or_zero("lines", "bigint", where="delay IS NOT NULL")
    return grouped_df.groupBy(
        "partner_id", month_key("received_at").alias("received_month")
    ).agg(
        received_count.alias("received_rows"),
        sum_or_zero("lines", "bigint", where="bad_data_flag").alias("flagged_rows"),
        (received_count - count_if(col("lines").isNull())).alias("repeated_rows"),
        sum_or_zero("lines", "bigint", where=f"delay > {late_after_days}").alias(
            "late_rows"
        ),
        try_divide(F.sum(col("delay") * col("lines")), known_delay_count).alias(
            "mean_delay_days"
        ),
        F.max("delay").alias("max_delay_days"),
    )
