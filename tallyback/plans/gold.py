"""Gold tables: monthly summaries, shop activity alerts and supplier feed health.

``rebates``, ``roster`` and ``partners`` are the standardized tables. Flagged lines are included in
aggregates. ``latest`` is the latest month in the data (never the system clock's), or ``None`` if
the data has no months.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    when,
)

from tallyback.functions.money import (
    is_below_share_of_mean,
    safe_divide,
    tier_rate,
    sum_or_zero,
)
from tallyback.functions.months import audit_timestamp, month_distance, month_literal
from tallyback.operators.joins import enrich_with_dimension, lookup_join
from tallyback.plans.layouts import UNKNOWN_NAME
from tallyback.policy import DEFAULT_POLICY, Policy

# Status values that downstream consumers of the gold tables filter on.
NEVER_ACTIVE = "Never Active"
DORMANT = "Dormant"
MISSING_ACTIVITY = "Missing Recent Activity"
DECLINE_ALERT = "Decline Alert"
COMPLETE_FEED = "Complete"
PARTIAL_FEED = "Possible Partial Feed."


def shop_months(rebates: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rebate lines by shop and month, the grain that most detectors need.

    Null keys form groups too, so every line is accounted for. Distinct suppliers are counted with
    ``collect_set`` to avoid a second shuffle; the set size is bounded by the number of suppliers.
    """
    return rebates.groupBy("affiliate_id", "rebate_month").agg(
        count("*").alias("transaction_count"),
        sum_or_zero("net_amount").alias("total_rebate_amount"),
        count("net_amount").alias("amount_count"),
        count_if("bad_data_flag").alias("flagged_lines"),
        size(collect_set("partner_id")).cast("bigint").alias("distinct_partner_count"),
        *aggregates,
    )


def aggregate_monthly_activity(rebates: DataFrame) -> DataFrame:
    """Count ``lines`` and sum ``amount`` by shop, supplier and month, including null keys."""
    return rebates.groupBy("affiliate_id", "partner_id", "rebate_month").agg(
        count("*").alias("lines"), sum_or_zero("net_amount").alias("amount")
    )


def filter_keyed_shop_months(months: DataFrame) -> DataFrame:
    """Return rows with a non-null shop ID and month."""
    return months.filter("affiliate_id IS NOT NULL AND rebate_month IS NOT NULL")


def latest_month(df: DataFrame) -> str | None:
    """Return the latest rebate month in line-level or aggregated data, including rows with null keys."""
    return df.agg(F.max("rebate_month")).first()[0]


def last_active_month(months: DataFrame) -> DataFrame:
    """Return each shop's latest month with at least one rebate line."""
    by_shop = filter_keyed_shop_months(months).groupBy("affiliate_id")
    return by_shop.agg(F.max("rebate_month").alias("last_active_month"))


def affiliate_monthly_summary(months: DataFrame, roster: DataFrame) -> DataFrame:
    """Enrich shop-months with name and parent ID. Shops not on the roster are kept as their own parent."""
    defaults = {
        "affiliate_name": lit(UNKNOWN_NAME),
        "unified_parent_id": col("affiliate_id"),
    }
    return enrich_with_dimension(
        filter_keyed_shop_months(months), roster, "affiliate_id", defaults
    ).select(
        "affiliate_id",
        "unified_parent_id",
        "rebate_month",
        "affiliate_name",
        "transaction_count",
        "total_rebate_amount",
        safe_divide("total_rebate_amount", "amount_count").alias("avg_rebate_amount"),
        "distinct_partner_count",
    )


def missing_recent_activity(
    months: DataFrame, roster: DataFrame, latest: str | None
) -> DataFrame:
    """Return roster shops with no lines in the latest month, classified as dormant or never active."""
    never_active = col("last_active_month").isNull()
    return (
        roster.join(last_active_month(months), "affiliate_id", "left")
        .withColumn("latest_month", month_literal(latest))
        .filter("coalesce(last_active_month, '') < latest_month")
        .select(
            "affiliate_id",
            "affiliate_name",
            "unified_parent_id",
            "last_active_month",
            month_distance("latest_month", "last_active_month").alias(
                "months_since_last_activity"
            ),
            when(never_active, NEVER_ACTIVE)
            .otherwise(DORMANT)
            .alias("activity_status"),
            lit(MISSING_ACTIVITY).alias("status"),
        )
    )


def _is_decline(amount: str, policy: Policy) -> Column:
    is_below_threshold = is_below_share_of_mean(
        amount, policy.decline_share, "earlier_total", "earlier_months"
    )
    return (col("earlier_total") > 0) & is_below_threshold


def filter_declines(history: DataFrame, amount: str, policy: Policy) -> DataFrame:
    """Return rows whose ``amount`` is below the policy's decline threshold.

    Requires ``earlier_total`` and ``earlier_months``. Adds ``historical_avg`` and ``decline_pct``,
    which exceeds 100 when the month's amount is negative.
    """
    return (
        history.filter(_is_decline(amount, policy))
        .withColumn("historical_avg", safe_divide("earlier_total", "earlier_months"))
        .withColumn(
            "decline_pct", expr(f"100 * (historical_avg - {amount}) / historical_avg")
        )
    )


def _summarize_latest_and_history(months: DataFrame, latest: str | None) -> DataFrame:
    """Return each shop's ``latest_amount`` (null if inactive) and the total and count of earlier months."""
    amount = col("total_rebate_amount")
    is_latest = col("rebate_month") == month_literal(latest)
    is_earlier = col("rebate_month") < month_literal(latest)
    return months.groupBy("affiliate_id").agg(
        F.sum(when(is_latest, amount)).alias("latest_amount"),
        F.sum(when(is_earlier, amount)).alias("earlier_total"),
        count_if(is_earlier).alias("earlier_months"),
    )


def decline_flags(
    months: DataFrame,
    roster: DataFrame,
    latest: str | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag shops whose latest amount is below ``policy.decline_share`` of their historical mean.

    Months without lines are excluded rather than treated as zero, so a shop with no lines in the
    latest month is inactive, not declining.
    """
    declines = filter_declines(
        _summarize_latest_and_history(filter_keyed_shop_months(months), latest),
        "latest_amount",
        policy,
    )
    defaults = {"affiliate_name": lit(UNKNOWN_NAME)}
    return enrich_with_dimension(declines, roster, "affiliate_id", defaults).select(
        "affiliate_id",
        "affiliate_name",
        month_literal(latest).alias("latest_month"),
        "latest_amount",
        "historical_avg",
        "decline_pct",
        lit(DECLINE_ALERT).alias("status"),
    )


def aggregate_partner_months(rebates: DataFrame) -> DataFrame:
    """Aggregate line count, amount and distinct shop count by supplier and month, including null keys."""
    return rebates.groupBy("partner_id", "rebate_month").agg(
        count("*").alias("transaction_count"),
        sum_or_zero("net_amount").alias("total_rebate_amount"),
        count_distinct("affiliate_id").alias("distinct_affiliate_count"),
    )


def aggregate_partner_months_from_shops(
    rebates: DataFrame, months: DataFrame
) -> DataFrame:
    """Compute ``aggregate_partner_months`` for non-null keys without shuffling individual lines.

    ``months`` must contain shop-months with a ``partner_ids`` array.
    """
    lines = rebates.selectExpr(
        "partner_id", "rebate_month", "net_amount", "true AS is_line"
    )
    shops = months.selectExpr(
        "explode(partner_ids) AS partner_id", "rebate_month", "affiliate_id"
    )
    combined = filter_keyed_partner_months(
        lines.unionByName(shops, allowMissingColumns=True)
    )
    return combined.groupBy("partner_id", "rebate_month").agg(
        count("is_line").alias("transaction_count"),
        sum_or_zero("net_amount").alias("total_rebate_amount"),
        count("affiliate_id").alias("distinct_affiliate_count"),
    )


def filter_keyed_partner_months(df: DataFrame) -> DataFrame:
    """Return rows with a non-null supplier ID and month."""
    return df.filter("partner_id IS NOT NULL AND rebate_month IS NOT NULL")


def partner_monthly_summary(
    partner_months: DataFrame, partners: DataFrame
) -> DataFrame:
    """Enrich the output of ``aggregate_partner_months`` with supplier names."""
    defaults = {"partner_name": lit(UNKNOWN_NAME)}
    return enrich_with_dimension(
        filter_keyed_partner_months(partner_months), partners, "partner_id", defaults
    ).select(
        "partner_id",
        "partner_name",
        "rebate_month",
        "transaction_count",
        "total_rebate_amount",
        "distinct_affiliate_count",
    )


def partner_feed_health(
    partner_months: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag partial feeds by comparing each month's line count to the mean of the supplier's other months."""
    supplier_window = Window.partitionBy("partner_id")
    baseline_columns = {
        "other_lines": F.sum("transaction_count").over(supplier_window)
        - col("transaction_count"),
        "other_months": count("*").over(supplier_window) - 1,
    }
    is_partial = is_below_share_of_mean(
        "transaction_count", policy.partial_feed_share, *baseline_columns
    )
    return partner_months.withColumns(baseline_columns).select(
        *partner_months.columns,
        safe_divide(*baseline_columns).alias("partner_hist_avg_transactions"),
        (~is_partial).alias("is_complete_feed"),
        when(is_partial, PARTIAL_FEED)
        .otherwise(COMPLETE_FEED)
        .alias("feed_health_status"),
    )


def kpi_summary(
    months: DataFrame,
    roster: DataFrame,
    latest: str | None,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return exactly one row of latest-month KPIs. Lines with a null shop ID affect only the rebate total."""
    is_active = col("affiliate_id").isNotNull() & col("latest_amount").isNotNull()
    kpis = _summarize_latest_and_history(months, latest).agg(
        count_if(is_active).alias("active_latest_month"),
        count_if(is_active & _is_decline("latest_amount", policy)).alias(
            "decline_alert_count"
        ),
        sum_or_zero("latest_amount").alias("total_latest_month_rebates"),
    )
    return kpis.withColumn(
        "total_affiliates", roster.agg(count("affiliate_id")).scalar()
    ).select(
        "total_affiliates",
        "active_latest_month",
        expr(
            "greatest(total_affiliates - active_latest_month, 0) AS inactive_latest_month"
        ),
        "decline_alert_count",
        "total_latest_month_rebates",
        month_literal(latest).alias("latest_rebate_month"),
        audit_timestamp(run_time).alias("as_of_timestamp"),
    )


def with_contract_rate(
    lines: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``program_tier`` of each line's shop and the ``contract_rate`` of that tier."""
    with_tier = lookup_join(
        lines,
        roster.select("affiliate_id", "program_tier"),
        ["affiliate_id"],
        one_plan=True,
    )
    return with_tier.withColumn("contract_rate", tier_rate("program_tier", policy))


def rebate_reconciliation(
    rebates: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each line's actual rebate with its contracted amount. A positive gap is an underpayment."""
    keys = ["affiliate_id", "partner_id", "rebate_month"]
    with_rate = with_contract_rate(
        rebates.select(*keys, "net_amount", "gross_sales"), roster, policy
    )
    return with_rate.selectExpr(
        *keys,
        "cast(gross_sales * contract_rate AS decimal(38,10)) AS expected_amount",
        "net_amount AS actual_amount",
        "cast(gross_sales * contract_rate - net_amount AS decimal(38,10)) AS gap_amount",
    )
