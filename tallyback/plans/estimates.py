"""Approximate metrics computed from mergeable sketches whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tallyback.functions.months import month_key, month_number
from tallyback.functions.text import clean_cell, quoted
from tallyback.operators.columns import string_columns
from tallyback.operators.joins import lookup_join
from tallyback.operators.rows import union_all
from tallyback.plans.gold import filter_keyed_shop_months
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.workspace import materialize

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all string columns in one scan: missing and padded counts, maximum length and cardinality."""
    return union_all(
        table.agg(
            array(*map(_column_profile, string_columns(table))).alias("profiles")
        ).select(lit(name).alias("table_name"), inline("profiles"))
        for name, table in tables.items()
    )


def _column_profile(name: str) -> Column:
    raw_value = col(quoted(name))
    cleaned_value = coalesce(clean_cell(name), lit(""))
    # Hash the values first: the sketch ignores empty strings, which should count as a distinct value.
    sketch = hll_sketch_agg(
        when(raw_value.isNotNull(), xxhash64(raw_value)), _SKETCH_BITS
    )
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(cleaned_value == "").alias("missing_count"),
        count_if((cleaned_value != "") & (cleaned_value != raw_value)).alias(
            "padded_count"
        ),
        F.max(length(raw_value)).alias("max_length"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )


def approx_outlier_fences(
    shop_months: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly IQR fences from approximate quartiles, with an exact count of totals outside them."""
    totals = filter_keyed_shop_months(shop_months).selectExpr(
        "rebate_month", "double(total_rebate_amount) AS amount"
    )
    quartiles = percentile_approx("amount", [0.25, 0.75], _QUANTILE_ACCURACY)
    # Materialize because sketch merges are nondeterministic, so a retry could produce different fences.
    fences = materialize(
        totals.groupBy("rebate_month")
        .agg(
            count("*").alias("shop_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .filter(col("shop_count") >= policy.min_peers)
        .selectExpr(
            "*",
            f"q1 - {policy.fence_factor} * (q3 - q1) AS lower_fence",
            f"q3 + {policy.fence_factor} * (q3 - q1) AS upper_fence",
        )
    )
    return (
        lookup_join(totals, fences, ["rebate_month"], "inner")
        .groupBy(*fences.columns)
        .agg(
            expr(
                "count_if(amount < lower_fence OR amount > upper_fence) AS outlier_count"
            )
        )
    )


def approx_partner_reach(payouts: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate the number of distinct shops each partner pays per month and over a trailing window."""
    monthly_sketches = (
        payouts.filter("affiliate_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("partner_id", month_key("transaction_date").alias("period"))
        .agg(
            count("*").alias("payout_count"),
            hll_sketch_agg("affiliate_id", _SKETCH_BITS).alias("shops"),
        )
    )
    partner_window = Window.partitionBy("partner_id").orderBy(month_number("period"))
    trailing_sketch = hll_union_agg("shops").over(
        partner_window.rangeBetween(1 - trailing_months, 0)
    )
    return monthly_sketches.select(
        "partner_id",
        "period",
        "payout_count",
        hll_sketch_estimate("shops").alias("month_shops"),
        hll_sketch_estimate(trailing_sketch).alias("trailing_shops"),
    )


def approx_payout_quantiles(payouts: DataFrame) -> DataFrame:
    """Compute approximate payout percentiles and the maximum per partner and year, per partner, and overall."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "rebate_amount", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        payouts.filter("transaction_date IS NOT NULL")
        .rollup("partner_id", "transaction_year")
        .agg(
            count("*").alias("payout_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("rebate_amount").alias("max_amount"),
        )
        .filter("payout_count > 0")
    )
