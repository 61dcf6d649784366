"""Forecast each affiliate's payout for the latest month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    floor,
    least,
    lit,
    log1p,
    log2,
    struct,
    try_divide,
    zeroifnull,
)

from tallyback.functions.money import MART_TOTAL_TYPE
from tallyback.functions.months import month_of_number
from tallyback.learning.history import History, over_month_window
from tallyback.operators.joins import lookup_join
from tallyback.workspace import materialize

_MONTHLY_DECAY = 0.85
_FACTOR_STEP = 0.02
_MIN_EXAMPLES = 10


def shop_payout_forecast(payouts: DataFrame) -> DataFrame:
    """Return the latest month's forecast and actual amount for each affiliate with an earlier payout.

    ``level`` is the exponentially weighted mean monthly amount, with inactive months counted as zero.
    ``habit`` segments affiliates by recency and frequency. For each segment, the model fits the
    multiplier of ``level`` that minimizes absolute error over all earlier months. Segments with too
    few examples fall back to ``baseline_amount``, the unweighted mean of the affiliate's active months.
    """
    history = History.of(payouts)
    weight = F.pow(_MONTHLY_DECAY, history.last - col("month"))

    def compute_ewma(column: str) -> Column:
        return try_divide(
            over_month_window(F.sum(col(column) * weight)),
            over_month_window(F.sum(weight)),
        )

    activity_segment = struct(
        least(History.quiet_months(), lit(4)).alias("quiet_months"),
        # Round before flooring so that a constant payout frequency falls in the same bucket every month.
        least(floor(F.round(log2(1 + compute_ewma("payouts")) * 2, 9)), lit(8)).alias(
            "pace"
        ),
    )
    baseline = try_divide(
        over_month_window(F.sum("amount")).cast("double"),
        over_month_window(count("amount")),
    )
    examples = materialize(
        history.every_month()
        .select(
            "affiliate_id",
            "month",
            zeroifnull("amount").cast(MART_TOTAL_TYPE).alias("actual_amount"),
            baseline.alias("baseline_amount"),
            compute_ewma("dollars").alias("level"),
            activity_segment.alias("habit"),
        )
        .filter("baseline_amount IS NOT NULL")
    )
    scale_factors = _fit_scale_factors(examples.filter(col("month") < history.last))
    return lookup_join(
        examples.filter(col("month") == history.last), scale_factors, ["habit"]
    ).select(
        "affiliate_id",
        month_of_number("month").alias("period"),
        "actual_amount",
        "baseline_amount",
        expr("coalesce(round(factor * level, 2), baseline_amount) AS forecast_amount"),
    )


def _fit_scale_factors(examples: DataFrame) -> DataFrame:
    """Return each segment's level-weighted median of ``actual_amount / level``, which minimizes absolute error.

    Ratios are bucketed on a log scale, so the window functions process few rows however large the ratios are.
    """
    ratio_bucket = F.round(
        log1p(col("actual_amount") / col("level")) / _FACTOR_STEP
    ).alias("step")
    segment_window = Window.partitionBy("habit")
    return (
        examples.filter("level > 0")
        .groupBy("habit", ratio_bucket)
        .agg(F.sum("level").alias("weight"), count("*").alias("examples"))
        .withColumn(
            "share",
            F.sum("weight").over(segment_window.orderBy("step"))
            / F.sum("weight").over(segment_window),
        )
        .withColumn("examples", F.sum("examples").over(segment_window))
        .filter(f"round(share, 9) >= 0.5 AND examples >= {_MIN_EXAMPLES}")
        .groupBy("habit")
        .agg(expm1(F.min("step") * _FACTOR_STEP).alias("factor"))
    )
