"""Detect rebate leakage that monthly alerts miss: late-arriving lines, stale tiers and lapsed suppliers.

``rebates`` and ``roster`` are the standardized tables.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    struct,
    trunc,
    try_divide,
)

from tallyback.functions.money import safe_divide, tier_rate, sum_or_zero
from tallyback.functions.months import month_key
from tallyback.operators.joins import lookup_join
from tallyback.plans.gold import (
    filter_keyed_partner_months,
    filter_keyed_shop_months,
    aggregate_monthly_activity,
)
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.workspace import materialize


def late_rebate_accrual(
    rebates: DataFrame, as_of: date | None, open_months: int = 6
) -> DataFrame:
    """Estimate each supplier's unreported rebates per open month, for accrual at period close.

    Open months are the last ``open_months`` months that ended before ``as_of``; earlier ones are
    settled. ``usual_share`` is the fraction of a supplier's settled lines that had arrived when
    their month was the same age as the open month is now. The outstanding estimate is the remaining
    fraction of a monthly baseline. That baseline is pooled across all open months, so a month with
    no lines yet still gets an estimate. Suppliers without settled months get null estimates.
    Suppliers with no lines in any open month are treated as inactive and excluded;
    ``missing_feed_months`` reports them.

    ``rebates`` must include ``received_at``, the time each line was first received.
    """
    as_of_date = lit(as_of).cast("date")
    daily_arrivals = (
        filter_keyed_partner_months(rebates)
        .withColumn("month", trunc(col("rebate_date").cast("date"), "month"))
        .withColumn("day", col("received_at").cast("date"))
        .filter(col("day") <= as_of_date)
        .groupBy("partner_id", "month", "day")
        .agg(count("*").alias("lines"), sum_or_zero("net_amount").alias("amount"))
    )
    first_open_month = add_months(trunc(as_of_date, "month"), -open_months)
    arrivals_by_open_month = daily_arrivals.withColumn(
        "open_month",
        explode(
            array(
                *(add_months(first_open_month, offset) for offset in range(open_months))
            )
        ),
    ).withColumns(
        {
            "is_settled": col("month") < first_open_month,
            "was_in": datediff("day", "month") <= datediff(as_of_date, "open_month"),
        }
    )
    supplier_window = Window.partitionBy("partner_id")

    def estimate_outstanding(received_col: str) -> Column:
        baseline = try_divide(
            F.sum(received_col).over(supplier_window),
            F.sum("usual_share").over(supplier_window),
        )
        return baseline * (1 - col("usual_share"))

    return (
        arrivals_by_open_month.groupBy(
            "partner_id", month_key("open_month").alias("rebate_month")
        )
        .agg(
            sum_or_zero("lines", "bigint", where="month = open_month").alias(
                "received_lines"
            ),
            sum_or_zero("amount", where="month = open_month").alias("received_amount"),
            sum_or_zero("lines", "bigint", where="is_settled").alias("settled"),
            sum_or_zero("lines", "bigint", where="is_settled AND was_in").alias(
                "timely"
            ),
        )
        .withColumn("usual_share", safe_divide("timely", "settled"))
        .withColumn("still_reports", F.sum("received_lines").over(supplier_window) > 0)
        .filter("still_reports")
        .select(
            "partner_id",
            "rebate_month",
            "received_lines",
            "received_amount",
            "usual_share",
            estimate_outstanding("received_lines").alias("outstanding_lines"),
            estimate_outstanding("received_amount").alias("outstanding_amount"),
        )
    )


def tier_mismatches(
    rebates: DataFrame,
    roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    min_lines: int = 5,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find shops paid at the rate of a tier other than their roster tier.

    A shop is reported if at least ``min_lines`` of its priced lines, and more than half, were paid
    within ``tolerance`` of the amount at that rate. This indicates a stale tier in the roster or
    the suppliers' records, which must be resolved before claiming the shop's reconciliation gaps.
    A positive ``amount_at_stake`` is an underpayment if the roster is correct. ``gap_total`` is the
    sum of the priced lines' reconciliation gaps.
    """

    def count_tier_matches(tier: int, rate: Decimal) -> Column:
        matches_rate = F.abs(col("gross_sales") * rate - col("net_amount")) <= tolerance
        paid_tier = lit(tier).cast("bigint")
        return struct(
            count_if(matches_rate).alias("matching_lines"), paid_tier.alias("paid_tier")
        )

    tier_match_counts = array(
        *(count_tier_matches(tier, rate) for tier, rate in policy.tier_rates.items())
    )
    inferred_tiers = (
        rebates.filter(
            "affiliate_id IS NOT NULL AND net_amount > 0 AND gross_sales > 0"
        )
        .groupBy("affiliate_id")
        .agg(
            count("*").alias("priced_lines"),
            # Limit precision so the gap fits in 38 digits, beyond which Spark would round.
            *(
                sum_or_zero(name, "decimal(32,8)").alias(name)
                for name in ("gross_sales", "net_amount")
            ),
            array_max(tier_match_counts).alias("best"),
        )
        .select("affiliate_id", "priced_lines", "gross_sales", "net_amount", "best.*")
        .filter(f"matching_lines >= {min_lines} AND 2 * matching_lines > priced_lines")
    )
    contract_rate = tier_rate("program_tier", policy)
    paid_rate = tier_rate("paid_tier", policy)
    return (
        inferred_tiers.join(roster, "affiliate_id")
        .filter(contract_rate != paid_rate)
        .select(
            "affiliate_id",
            "affiliate_name",
            "program_tier",
            contract_rate.cast("double").alias("contract_rate"),
            "paid_tier",
            paid_rate.cast("double").alias("paid_rate"),
            "priced_lines",
            "matching_lines",
            (col("gross_sales").cast("double") * (contract_rate - paid_rate)).alias(
                "amount_at_stake"
            ),
            (col("gross_sales") * contract_rate - col("net_amount"))
            .cast("decimal(38,10)")
            .alias("gap_total"),
        )
    )


def lapsed_supplier_relationships(rebates: DataFrame, min_lines: int = 5) -> DataFrame:
    """Find suppliers that stopped paying an otherwise active shop, which inactivity alerts miss.

    ``expected_lines`` estimates how many lines the supplier would have sent since its last month,
    at its historical share of the shop's lines. A pair is reported only if both its expected and
    historical line counts reach ``min_lines``, which excludes occasional suppliers.
    """
    activity = materialize(
        filter_keyed_partner_months(
            filter_keyed_shop_months(aggregate_monthly_activity(rebates))
        )
    )
    pairs = activity.groupBy("affiliate_id", "partner_id").agg(
        F.max("rebate_month").alias("last_month"),
        F.sum("lines").alias("history_lines"),
        sum_or_zero("amount").alias("history_amount"),
    )
    shop_window = Window.partitionBy("affiliate_id")
    cumulative_lines = F.sum("lines").over(shop_window.orderBy("rebate_month"))
    shop_line_counts = (
        activity.groupBy("affiliate_id", "rebate_month")
        .agg(F.sum("lines").alias("lines"))
        .select(
            "affiliate_id",
            col("rebate_month").alias("last_month"),
            cumulative_lines.alias("shop_lines_until"),
            (F.sum("lines").over(shop_window) - cumulative_lines).alias(
                "shop_lines_since"
            ),
        )
    )
    eligible_pairs = pairs.filter(col("history_lines") >= min_lines)
    return (
        lookup_join(
            eligible_pairs, shop_line_counts, ["affiliate_id", "last_month"], "inner"
        )
        .selectExpr(
            *pairs.columns,
            "shop_lines_since",
            "double(history_lines) * shop_lines_since / shop_lines_until AS expected_lines",
            "double(history_amount) * shop_lines_since / shop_lines_until AS expected_amount",
        )
        .filter(col("expected_lines") >= min_lines)
    )
