"""Alert triage: per-shop anomaly details, alert validation and financial impact estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, struct, when

from tallyback.functions.money import is_below_share_of_mean, safe_divide, sum_or_zero
from tallyback.functions.months import (
    month_distance,
    month_literal,
    month_number,
    month_of_number,
    to_month_number,
)
from tallyback.functions.text import lower_case
from tallyback.operators.joins import lookup_join
from tallyback.operators.ranking import exact_quantiles
from tallyback.plans import gold
from tallyback.plans.findings import volume_outliers
from tallyback.plans.layouts import UNKNOWN_NAME
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.workspace import materialize, materialize_concurrently


def shop_anomaly_detail(
    months: DataFrame,
    roster: DataFrame,
    latest: str | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per shop flagged by at least one anomaly detector."""
    shops = roster.filter("affiliate_id IS NOT NULL")
    flagged_counts = (
        months.filter("affiliate_id IS NOT NULL")
        .groupBy("affiliate_id")
        .agg(F.sum("flagged_lines").alias("flagged_lines"))
    )
    outlier_stats = (
        volume_outliers(months, policy)
        .groupBy("affiliate_id")
        .agg(
            count("*").alias("outlier_months"),
            F.max("rebate_month").alias("last_outlier_month"),
        )
    )
    inactive_shops = gold.missing_recent_activity(months, shops, latest)
    declines = gold.decline_flags(months, shops, latest, policy)
    return (
        shops.selectExpr("affiliate_id", "affiliate_name", "true AS on_roster")
        .join(flagged_counts, "affiliate_id", "full")
        .join(outlier_stats, "affiliate_id", "left")
        .join(
            inactive_shops.select("affiliate_id", "activity_status"),
            "affiliate_id",
            "left",
        )
        .join(declines.select("affiliate_id", "decline_pct"), "affiliate_id", "left")
        .fillna({"affiliate_name": UNKNOWN_NAME, "on_roster": False})
        .fillna(0, ["flagged_lines", "outlier_months"])
        .filter("""NOT on_roster OR flagged_lines > 0 OR outlier_months > 0
               OR activity_status IS NOT NULL OR decline_pct IS NOT NULL""")
    )


def decline_backtest(
    months: DataFrame, latest: str | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the decline alerts each month would have raised, with the following month's outcome."""
    shop_window = Window.partitionBy("affiliate_id").orderBy("rebate_month")
    history_window = shop_window.rowsBetween(Window.unboundedPreceding, -1)
    history = gold.filter_keyed_shop_months(months).select(
        "affiliate_id",
        "rebate_month",
        col("total_rebate_amount").alias("month_amount"),
        F.sum("total_rebate_amount").over(history_window).alias("earlier_total"),
        count("*").over(history_window).alias("earlier_months"),
        lead("rebate_month").over(shop_window).alias("next_month"),
        lead("total_rebate_amount").over(shop_window).alias("next_amount"),
    )
    is_still_low = is_below_share_of_mean(
        "next_amount", policy.decline_share, "earlier_total", "earlier_months"
    )
    outcome = (
        when(col("rebate_month") == month_literal(latest), "pending")
        .when(~month_distance("next_month", "rebate_month").eqNullSafe(1), "silent")
        .when(is_still_low, "still_low")
        .otherwise("recovered")
    )
    return gold.filter_declines(history, "month_amount", policy).select(
        "affiliate_id",
        "rebate_month",
        "month_amount",
        "historical_avg",
        "decline_pct",
        outcome.alias("outcome"),
    )


def rebate_movement(months: DataFrame, latest: str | None) -> DataFrame:
    """Break down the month-over-month change in total rebates by shop movement category.

    The categories are new, returned, grew, shrank, steady and silent. For each month, ``change``
    sums to the difference from the previous month's total.
    """
    # Also emit each shop-month under the following month, so shops that became inactive get a row.
    stacked_months = (
        gold.filter_keyed_shop_months(months)
        .withColumn("month", month_number("rebate_month"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("affiliate_id"))
        )
        .selectExpr(
            "affiliate_id",
            "first_month",
            """stack(2, month, total_rebate_amount, NULL, month + 1, NULL, total_rebate_amount)
               AS (month, amount, previous)""",
        )
    )
    shop_changes = stacked_months.groupBy("affiliate_id", "first_month", "month").agg(
        F.max("amount").alias("amount"),
        F.max("previous").alias("previous"),
        F.sum(coalesce("amount", -col("previous"))).alias("change"),
    )
    movement = (
        when(col("month") == col("first_month"), "new")
        .when(col("previous").isNull(), "returned")
        .when(col("amount").isNull(), "silent")
        .when(col("change") > 0, "grew")
        .when(col("change") < 0, "shrank")
        .otherwise("steady")
    )
    return (
        shop_changes.groupBy("month", movement.alias("movement"))
        .agg(
            count("*").alias("shop_count"),
            sum_or_zero("previous").alias("previous_amount"),
            sum_or_zero("amount").alias("current_amount"),
            sum_or_zero("change").alias("change"),
        )
        .filter(col("month") <= (to_month_number(latest) if latest else None))
        .select(month_of_number("month").alias("rebate_month"), "*")
        .drop("month")
    )


def alerts_explained_by_feeds(
    rebates: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how much each declining or dormant shop relies on suppliers with impaired feeds.

    A feed is impaired if it is partial or missing in the latest month. When such suppliers account
    for most of a shop's historical lines, the alert is more likely a reporting gap than lost business.
    """
    activity = materialize(gold.aggregate_monthly_activity(rebates))
    latest = gold.latest_month(activity)
    months = activity.groupBy("affiliate_id", "rebate_month").agg(
        sum_or_zero("amount").alias("total_rebate_amount")
    )
    declines = gold.decline_flags(months, roster, latest, policy)
    inactive_shops = gold.missing_recent_activity(months, roster, latest)
    dormant_shops = inactive_shops.filter(col("activity_status") == gold.DORMANT)
    alerts = declines.selectExpr("affiliate_id", "'decline' AS alert_type").unionByName(
        dormant_shops.selectExpr("affiliate_id", "'dormant' AS alert_type")
    )
    return (
        alerts.join(
            _supplier_reliance(activity, latest, policy), "affiliate_id", "left"
        )
        .fillna(0, ["history_lines", "impaired_lines"])
        .select(
            "affiliate_id",
            "alert_type",
            "history_lines",
            "impaired_lines",
            safe_divide("impaired_lines", "history_lines").alias("impaired_share"),
            "main_partner_id",
            expr("2 * impaired_lines > history_lines AS feed_suspected"),
        )
    )


def _supplier_reliance(
    activity: DataFrame, latest: str | None, policy: Policy
) -> DataFrame:
    keyed_activity = gold.filter_keyed_partner_months(activity)
    partner_months = keyed_activity.groupBy("partner_id", "rebate_month").agg(
        F.sum("lines").alias("transaction_count")
    )
    feed_health = gold.partner_feed_health(partner_months, policy).filter(
        col("rebate_month") == month_literal(latest)
    )
    history = (
        keyed_activity.filter(col("rebate_month") < month_literal(latest))
        .groupBy("affiliate_id", "partner_id")
        .agg(F.sum("lines").alias("lines"))
    )
    return (
        lookup_join(
            history,
            feed_health.select("partner_id", "is_complete_feed"),
            ["partner_id"],
        )
        .groupBy("affiliate_id")
        .agg(
            F.sum("lines").alias("history_lines"),
            sum_or_zero("lines", "bigint", where="is_complete_feed IS NOT TRUE").alias(
                "impaired_lines"
            ),
            expr("min_by(partner_id, struct(-lines, partner_id)) AS main_partner_id"),
        )
    )


def unrecovered_rebate_estimate(
    inactive_shops: DataFrame,
    latest_shop_months: DataFrame,
    roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate each inactive shop's unclaimed rebate as its active peers' median in the latest month.

    Peers share the shop's tier and state. Falls back to the network median if there are too few.

    Args:
        inactive_shops: the output of ``gold.missing_recent_activity``.
        latest_shop_months: the shop-month aggregates for the latest month.
    """
    peer_group = struct("program_tier", lower_case("state").alias("state")).alias(
        "peer_group"
    )
    peer_groups = roster.select("affiliate_id", peer_group)
    # Emit each active shop twice: for its peer group and for the network-wide group (null key).
    peer_amounts = latest_shop_months.join(peer_groups, "affiliate_id").selectExpr(
        "explode(array(peer_group, NULL)) AS peer_group",
        "double(total_rebate_amount) AS amount",
    )
    peers, inactive_with_groups = materialize_concurrently(
        peer_amounts,
        inactive_shops.select("affiliate_id", "activity_status").join(
            peer_groups, "affiliate_id"
        ),
    )
    medians = exact_quantiles(
        peers, ["peer_group"], "amount", {"estimated_monthly_rebate": 0.5}
    )
    estimates = materialize(
        medians.selectExpr(
            "peer_group",
            "struct(group_size AS peer_count, estimated_monthly_rebate) AS estimate",
        )
    )
    group_estimates = estimates.filter(
        f"peer_group IS NOT NULL AND estimate.peer_count >= {policy.min_peers}"
    )
    network_estimate = (
        estimates.filter("peer_group IS NULL").select("estimate").scalar()
    )
    return (
        lookup_join(inactive_with_groups, group_estimates, ["peer_group"])
        .withColumn("peer_basis", expr("if(estimate IS NULL, 'network', 'tier_state')"))
        .withColumn("estimate", coalesce("estimate", network_estimate))
        .select("affiliate_id", "activity_status", "peer_basis", "estimate.*")
        .fillna(0, ["peer_count"])
    )
