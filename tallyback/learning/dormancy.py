"""Predict the risk that an active affiliate becomes dormant."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    ln,
    log1p,
    zeroifnull,
)

from tallyback.learning.history import History, over_month_window
from tallyback.workspace import materialize

_PERIOD_MONTHS = 3
_MIN_EXAMPLES_PER_OUTCOME = 10


def _rolling_payouts(start_offset: int, end_offset: int) -> Column:
    return zeroifnull(over_month_window(F.sum("payouts"), start_offset, end_offset))


def _build_features() -> Column:
    return array(
        ln(_rolling_payouts(-_PERIOD_MONTHS, -1)),
        log1p(_rolling_payouts(-1, -1)),
        log1p(_rolling_payouts(-2 * _PERIOD_MONTHS, -_PERIOD_MONTHS - 1)),
        ln(over_month_window(avg(zeroifnull("payouts")))),
        History.quiet_months(),
    )


def dormancy_risk(payouts: DataFrame) -> DataFrame:
    """Estimate the probability of no payout in the latest quarter for affiliates active in the previous one.

    A logistic regression is trained on the same target for all earlier quarters. The latest
    quarter is held out and used only for ``went_dormant``, the label for evaluating the scores.
    """
    history = History.of(payouts)
    test_start = history.last - _PERIOD_MONTHS + 1
    examples = materialize(
        history.every_month()
        .select(
            "affiliate_id",
            col("month").alias("cutoff"),
            _rolling_payouts(-_PERIOD_MONTHS, -1).alias("recent_payouts"),
            (_rolling_payouts(0, _PERIOD_MONTHS - 1) == 0).alias("went_dormant"),
            _build_features().alias("features"),
        )
        .filter(
            col("cutoff").isin(
                test_start,
                *range(test_start, history.first + _PERIOD_MONTHS - 1, -_PERIOD_MONTHS)
            )
        )
        .filter("recent_payouts > 0")
    ).withColumns(
        {"features": array_to_vector("features"), "label": expr("double(went_dormant)")}
    )
    train_df = examples.filter(col("cutoff") < test_start)
    test_df = examples.filter(col("cutoff") == test_start)

    train_count, dormant_count = train_df.agg(
        count("*"), count_if("went_dormant")
    ).first()
    if min(dormant_count, train_count - dormant_count) < _MIN_EXAMPLES_PER_OUTCOME:
        risk = lit((dormant_count + 1) / (train_count + 2))
    else:
        # With so few features, Newton's method needs far fewer passes over the data than gradient-based solvers.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-4
        )
        test_df = regression.fit(train_df).transform(test_df)
        # Round for reproducibility: the last digits depend on the order in which partitions are summed.
        risk = F.round("prediction", 6)
    return test_df.select(
        "affiliate_id", "recent_payouts", "went_dormant", risk.alias("risk")
    )
