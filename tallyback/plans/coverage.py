"""Activity coverage of the affiliate roster, computed from the raw feeds without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyback.functions.money import sum_or_zero
from tallyback.operators.joins import lookup_join
from tallyback.plans.silver import clean_feed, parse_values
from tallyback.plans.standardize import with_integer_ids


def _clean_with_affiliate_id(raw_df: DataFrame, feed_type: str) -> DataFrame:
    return with_integer_ids(clean_feed(raw_df, feed_type), "affiliate_id")


def matched_activity(raw_affiliates: DataFrame, raw_rebates: DataFrame) -> DataFrame:
    """Inner-join rebates to the affiliate roster, returning each rebate once per matching roster row."""
    affiliate_columns = [
        "affiliate_id",
        "line_no",
        "affiliate_name",
        "state",
        "program_tier",
    ]
    rebate_columns = ["transaction_id", "partner_id", "tran_date", "net_amount"]
    affiliates = _clean_with_affiliate_id(raw_affiliates, "affiliate").select(
        *affiliate_columns
    )
    rebates = parse_values(
        _clean_with_affiliate_id(raw_rebates, "rebate").select(
            "affiliate_id", *rebate_columns
        )
    )
    return lookup_join(rebates, affiliates, ["affiliate_id"], "inner").select(
        *affiliate_columns, *rebate_columns
    )


def never_active_affiliates(
    raw_affiliates: DataFrame, raw_rebates: DataFrame
) -> DataFrame:
    """Return roster rows with no matching rebates, including those with a null affiliate ID."""
    active_ids = (
        _clean_with_affiliate_id(raw_rebates, "rebate")
        .select("affiliate_id")
        .distinct()
    )
    affiliates = _clean_with_affiliate_id(raw_affiliates, "affiliate")
    return (
        lookup_join(
            affiliates, active_ids.withColumn("_active", lit(True)), ["affiliate_id"]
        )
        .filter("_active IS NULL")
        .select(
            "line_no",
            "affiliate_id",
            "affiliate_name",
            "parent_id",
            "state",
            "program_tier",
        )
    )


def roster_coverage(raw_affiliates: DataFrame, raw_rebates: DataFrame) -> DataFrame:
    """Summarize matched and never-active counts in one row, using per-affiliate counts instead of a join."""
    affiliates = _clean_with_affiliate_id(raw_affiliates, "affiliate").selectExpr(
        "affiliate_id", "true AS listed"
    )
    rebates = _clean_with_affiliate_id(raw_rebates, "rebate").selectExpr(
        "affiliate_id", "false AS listed"
    )
    counts_by_affiliate = (
        affiliates.unionByName(rebates)
        .groupBy("affiliate_id")
        .agg(expr("count_if(listed) AS entries"), expr("count_if(NOT listed) AS lines"))
        .withColumn("pairs", expr("if(affiliate_id IS NULL, 0, entries * lines)"))
    )
    return counts_by_affiliate.agg(
        sum_or_zero("entries", "bigint").alias("affiliate_rows"),
        sum_or_zero("lines", "bigint").alias("rebate_rows"),
        sum_or_zero("pairs", "bigint").alias("matched_rows"),
        expr("count_if(pairs > 0) AS active_affiliates"),
        sum_or_zero("entries", "bigint", where="pairs = 0").alias("never_active_rows"),
    )
