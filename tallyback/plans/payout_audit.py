"""Audit reports for the payout fact table: staged line outcomes and affiliate attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, grouping, struct, trunc

from tallyback.functions.money import (
    MART_TOTAL_TYPE,
    MONITORING_TOTAL_TYPE,
    sum_or_zero,
)
from tallyback.functions.months import month_key
from tallyback.operators.joins import lookup_join, with_group_size
from tallyback.plans.marts import (
    CLAIM_KEY,
    IS_AMOUNT_EXCEPTION,
    classify_exception,
    classify_silent_shop,
    dedupe_latest,
    int_rebates,
)
from tallyback.workspace import materialize


def payout_bridge(staged: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by month and outcome: payout, an exception type, or superseded.

    Superseded totals are the staged totals minus the deduplicated totals, which avoids ranking
    duplicate rows.
    """
    staged_entries = staged.selectExpr(
        "transaction_date", "'superseded' AS outcome", "1 AS lines", "net_amount"
    )
    claim_entries = int_rebates(staged).selectExpr(
        "transaction_date",
        """stack(2, coalesce(exception_type, 'payout'), 1, net_amount, 'superseded', -1, -net_amount)
           AS (outcome, lines, net_amount)""",
    )
    return (
        staged_entries.unionByName(claim_entries)
        .groupBy(month_key("transaction_date").alias("period"), "outcome")
        .agg(
            F.sum("lines").alias("row_count"),
            sum_or_zero("net_amount", MART_TOTAL_TYPE).alias("amount"),
        )
        .filter("row_count > 0")
    )


def rebate_decomposition(claims: DataFrame) -> DataFrame:
    """Aggregate base, bonus and refund lines by transaction and partner."""
    return (
        claims.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id", "partner_id")
        .agg(
            count("*").alias("line_count"),
            expr("count(DISTINCT if(net_amount > 0, memo, NULL)) AS program_count"),
            sum_or_zero("net_amount", MART_TOTAL_TYPE, where="net_amount > 0").alias(
                "credited"
            ),
            sum_or_zero("net_amount", MART_TOTAL_TYPE, where="net_amount < 0").alias(
                "returned"
            ),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .selectExpr(
            "* EXCEPT (first_date, last_date)",
            f"cast(credited + returned AS {MART_TOTAL_TYPE}) AS net_amount",
            "first_date",
            "last_date",
        )
        .withColumn("fully_reversed", expr("credited > 0 AND net_amount <= 0"))
    )


def conflicting_claims(staged: DataFrame) -> DataFrame:
    """Return claims with multiple affiliates, one row per affiliate, flagging the one credited."""
    lines = staged.filter("transaction_id IS NOT NULL")
    # Wrap the join key in a struct so its fields are compared null-safely.
    claim_key = struct(*CLAIM_KEY).alias("claim")
    conflicts = materialize(
        dedupe_latest(
            lines, expr("min(affiliate_id) < max(affiliate_id) AS is_contested")
        )
        .filter("is_contested")
        .select(claim_key, col("affiliate_id").alias("credited_id"))
    )
    affiliate_lines = lines.filter("affiliate_id IS NOT NULL").select(
        claim_key, "affiliate_id", "transaction_date"
    )
    claimants = materialize(
        lookup_join(affiliate_lines, conflicts, ["claim"], "inner")
        .groupBy("claim", "affiliate_id", "credited_id")
        .agg(
            count("*").alias("row_count"), F.max("transaction_date").alias("last_date")
        )
    )
    return with_group_size(claimants, "claim", "shop_count").selectExpr(
        "claim.*",
        "affiliate_id",
        "row_count",
        "last_date",
        "shop_count",
        "affiliate_id <=> credited_id AS is_credited",
    )


def silent_shop_definitions(claims: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Evaluate each affiliate against all four definitions of a silent shop."""
    activity = materialize(
        claims.groupBy("affiliate_id").agg(
            count("*").alias("line_count"),
            expr(f"count_if({IS_AMOUNT_EXCEPTION}) AS amount_exceptions"),
            trunc(F.max("transaction_date"), "month").alias("last_month"),
        )
    )
    affiliate_ids = affiliates.select("affiliate_id").dropna().distinct()
    return (
        affiliate_ids.join(activity, "affiliate_id", "left")
        .fillna(0, ["line_count", "amount_exceptions"])
        .withColumn("latest", activity.agg(F.max("last_month")).scalar())
        .select(
            "affiliate_id",
            "line_count",
            "amount_exceptions",
            expr("line_count = 0 AS never_active"),
            expr("last_month IS DISTINCT FROM latest AS absent_latest_month"),
            classify_silent_shop("line_count", "amount_exceptions").alias(
                "silent_loose"
            ),
            classify_silent_shop("line_count", "amount_exceptions", True).alias(
                "silent_strict"
            ),
        )
    )


def path_reconciliation(silver: DataFrame) -> DataFrame:
    """Reconcile row counts and totals between the monitoring and mart rules by transaction month.

    Grouping sets compute both in one pass: by month for monitoring, and by claim for the marts.
    """
    lines = silver.withColumns(
        {
            "exact_amount": col("net_amount"),
            "net_amount": F.round("net_amount", 2),
            "month": trunc(col("tran_date").cast("date"), "month"),
        }
    )
    is_mart = grouping("month") == 1
    grouped = lines.groupingSets([CLAIM_KEY, ["month"]], *CLAIM_KEY, "month").agg(
        is_mart.alias("is_mart"),
        F.max("tran_date").alias("tran_date"),
        count("*").alias("lines"),
        F.sum("exact_amount").alias("exact_amount"),
    )
    return (
        classify_exception(grouped)
        .filter("NOT (is_mart AND is_exception)")
        .withColumn("signed_amount", expr("if(is_mart, -net_amount, exact_amount)"))
        .groupBy(month_key("tran_date").alias("tran_month"))
        .agg(
            sum_or_zero("lines", "bigint", where="NOT is_mart").alias(
                "monitoring_rows"
            ),
            count_if("is_mart").alias("mart_rows"),
            sum_or_zero(
                "exact_amount", MONITORING_TOTAL_TYPE, where="NOT is_mart"
            ).alias("monitoring_total"),
            sum_or_zero("net_amount", MONITORING_TOTAL_TYPE, where="is_mart").alias(
                "mart_total"
            ),
            sum_or_zero("signed_amount").alias("difference"),
        )
    )
