"""Tests for the ML models: holdout accuracy, data leakage, and handling of edge-case or empty input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, expr, trunc, when

from tallyback.learning.anomalies import rebate_anomaly_scores
from tallyback.learning.dormancy import dormancy_risk
from tallyback.learning.forecast import shop_payout_forecast
from tallyback.learning.imputation import gross_sales_imputation
from tallyback.policy import TIER_RATES
from tallyback.queries import estimates
from tallyback.queries.inputs import load_standardized_lines, standard_roster
from tallyback.queries.marts import fact_rebate_payouts
from tests.brute_force import area_under_roc
from tests.support import (
    collect_multiset,
    make_rebate_line,
    load,
    collect_rows,
    write_tables,
)

MODELS = {
    estimates.dormancy_risk: ("risk", 0, 1),
    estimates.shop_payout_forecast: ("forecast_amount", 0, 1e30),
    estimates.shop_segments: ("segment", 0, 4),
    estimates.gross_sales_imputation: ("estimated_gross", 1e-60, 1e60),
    estimates.rebate_anomaly_scores: ("anomaly_score", 0, 1e30),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_dir(request, sample_root):
    return str(sample_root / request.param)


def to_pandas_by_shop(df):
    return df.toArrow().to_pandas().set_index("affiliate_id").sort_index()


def monthly_payouts(spark, data_dir):
    """Return payouts with a non-null shop and date in pandas, adding ``age`` in months before the latest month."""
    payouts_df = fact_rebate_payouts(spark, data_dir).dropna(
        subset=["affiliate_id", "transaction_date"]
    )
    payouts_pdf = payouts_df.toArrow().to_pandas()
    month_index = payouts_pdf.transaction_year * 12 + payouts_pdf.transaction_month
    return payouts_pdf.assign(age=month_index.max() - month_index)


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_in_range_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, model
):
    column, lower_bound, upper_bound = MODELS[model]
    predictions = collect_rows(model(spark, awkward_dir), column)
    assert predictions
    assert all(lower_bound <= value <= upper_bound for (value,) in predictions)
    assert collect_rows(model(spark, empty_dir)) == []


def test_models_fall_back_without_history(spark, tmp_path):
    source_rows = [
        load(1, 1, "2024-01-05"),
        load(2, 2, "2024-01-06"),
        load(3, 3, "2024-01-07"),
        load(4, 3, "2024-04-05"),
    ]
    lines = [make_rebate_line(1), make_rebate_line(2, gross_sales="1000")]
    data_dir = write_tables(tmp_path, source_rebates=source_rows, bronze_rebates=lines)
    assert collect_multiset(estimates.dormancy_risk(spark, data_dir), "risk") == {
        (0.5,): 3
    }
    assert collect_multiset(
        estimates.shop_payout_forecast(spark, data_dir), "forecast_amount"
    ) == {(10.0,): 3}
    assert dict(
        collect_rows(
            estimates.shop_segments(spark, data_dir), "affiliate_id", "segment"
        )
    ) == {
        "1": 0,
        "2": 0,
        "3": 1,
    }
    assert collect_multiset(
        estimates.gross_sales_imputation(spark, data_dir), "estimated_gross"
    ) == {(200.0,): 2}


def test_shops_with_identical_features_get_observed_dormancy_rate(spark, tmp_path):
    active_shop_counts = {"2024-01-05": 60, "2024-04-05": 45, "2024-09-05": 1}
    source_rows = [
        load(f"{day}/{shop}", shop, day)
        for day, count in active_shop_counts.items()
        for shop in range(count)
    ]
    risks = collect_rows(
        estimates.dormancy_risk(
            spark, write_tables(tmp_path, source_rebates=source_rows)
        ),
        "risk",
    )
    assert [risk for (risk,) in risks] == pytest.approx([0.25] * 45, abs=0.01)


def write_shop_activity(data_dir, shops_by_day_and_amount: dict) -> str:
    activity = shops_by_day_and_amount.items()
    source_rows = [
        load(f"{day}/{shop}", shop, day, amount)
        for (day, amount), shops in activity
        for shop in shops
    ]
    return write_tables(data_dir, source_rebates=source_rows)


def test_forecast_and_dormancy_models_train_on_old_history(spark, tmp_path):
    # All training data is five years old: 15 of 60 new shops churned immediately, the rest soon after.
    history = {
        ("2019-10-05", 10): [99],
        ("2019-12-05", 10): range(60),
        ("2020-01-05", 10): range(45),
    }

    def predict_for_new_shop(model, first_day: str):
        data_dir = write_shop_activity(
            tmp_path / first_day,
            history | {(first_day, 10): [100], ("2025-03-05", 10): [101]},
        )
        return to_pandas_by_shop(model(spark, data_dir)).loc["100"]

    assert (
        predict_for_new_shop(
            estimates.shop_payout_forecast, "2025-02-05"
        ).forecast_amount
        == 0
    )
    assert predict_for_new_shop(
        estimates.dormancy_risk, "2024-12-05"
    ).risk == pytest.approx(0.25, abs=0.02)


def test_forecast_does_not_cap_growth(spark, tmp_path):
    activity = {
        ("2024-01-05", 10): range(20),
        ("2024-02-05", 90): range(21),
        ("2024-03-05", 1): [0],
    }
    forecast_pdf = to_pandas_by_shop(
        estimates.shop_payout_forecast(spark, write_shop_activity(tmp_path, activity))
    )
    assert forecast_pdf.forecast_amount["20"] == pytest.approx(9 * 90, rel=0.02)


def test_dormancy_risk_is_calibrated_and_beats_baseline_auc(spark, sized_dir):
    payouts_pdf = monthly_payouts(spark, sized_dir)
    scored_pdf = to_pandas_by_shop(estimates.dormancy_risk(spark, sized_dir))
    recent_pdf = payouts_pdf[payouts_pdf.age.between(3, 5)]
    assert (
        scored_pdf.recent_payouts.to_dict()
        == recent_pdf.affiliate_id.value_counts().to_dict()
    )
    assert (
        scored_pdf.went_dormant
        != scored_pdf.index.isin(payouts_pdf[payouts_pdf.age < 3].affiliate_id)
    ).all()
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.went_dormant.mean(), abs=0.03
    )
    baseline_auc = area_under_roc(-scored_pdf.recent_payouts, scored_pdf.went_dormant)
    assert area_under_roc(scored_pdf.risk, scored_pdf.went_dormant) > baseline_auc


def test_forecast_beats_historical_mean(spark, sized_dir):
    payouts_pdf = monthly_payouts(spark, sized_dir)
    forecast_pdf = to_pandas_by_shop(estimates.shop_payout_forecast(spark, sized_dir))
    history_by_shop = payouts_pdf[payouts_pdf.age > 0].groupby("affiliate_id")
    monthly_means = (
        history_by_shop.rebate_amount.sum().astype(float)
        / history_by_shop.age.nunique()
    )
    actual = (
        payouts_pdf[payouts_pdf.age == 0]
        .groupby("affiliate_id")
        .rebate_amount.sum()
        .reindex(monthly_means.index, fill_value=0)
    )
    assert forecast_pdf.baseline_amount.to_dict() == pytest.approx(
        monthly_means.to_dict()
    )
    assert forecast_pdf.actual_amount.to_dict() == actual.to_dict()
    abs_errors = (
        forecast_pdf[["forecast_amount", "baseline_amount"]]
        .sub(actual.astype(float), axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_amount <= 0.9 * abs_errors.baseline_amount


def test_segments_are_compact(spark, sized_dir):
    by_shop = monthly_payouts(spark, sized_dir).groupby("affiliate_id")
    segments_pdf = to_pandas_by_shop(estimates.shop_segments(spark, sized_dir))
    features = np.column_stack(
        [
            by_shop.rebate_amount.sum(),
            by_shop.size(),
            by_shop.age.nunique(),
            by_shop.age.min(),
        ]
    )
    assert (segments_pdf.drop(columns="segment").to_numpy() == features).all()
    points = features.astype(float)
    points[:, :2] = np.log(points[:, :2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    ("model", "column", "held_out_months"),
    [(dormancy_risk, "risk", 3), (shop_payout_forecast, "forecast_amount", 1)],
)
def test_holdout_payouts_do_not_leak_into_predictions(
    spark, sample_dir, model, column, held_out_months
):
    payouts_df = fact_rebate_payouts(spark, sample_dir)
    holdout_start = payouts_df.select(
        add_months(trunc(F.max("transaction_date"), "month"), 1 - held_out_months)
    ).first()[0]
    filtered_df = payouts_df.where(
        (col("transaction_date") < holdout_start) | (col("rebate_amount") > 500)
    )
    expected, actual = (
        dict(collect_rows(model(df), "affiliate_id", column))
        for df in (payouts_df, filtered_df)
    )
    assert actual == pytest.approx(expected, abs=2e-6)


def test_imputation_beats_contracted_rate_baseline(spark, sized_dir):
    tiers_by_shop = dict(
        collect_rows(
            standard_roster(spark, sized_dir).dropna(subset="affiliate_id"),
            "affiliate_id",
            "program_tier",
        )
    )
    holdout_df = estimates.gross_sales_imputation(spark, sized_dir).where("is_holdout")
    model_error = baseline_error = 0
    for shop, net_amount, gross_sales, estimated_gross in collect_rows(
        holdout_df, "affiliate_id", "net_amount", "gross_sales", "estimated_gross"
    ):
        model_error += abs(math.log(estimated_gross / float(gross_sales)))
        baseline_error += abs(
            math.log(
                net_amount
                / TIER_RATES.get(tiers_by_shop.get(shop), TIER_RATES[1])
                / gross_sales
            )
        )
    assert 0 < model_error <= 0.9 * baseline_error


def test_imputation_covers_eligible_lines_and_ignores_holdout_sales(spark, sample_dir):
    lines_df = load_standardized_lines(spark, sample_dir)
    roster_df = standard_roster(spark, sample_dir)
    is_latest_month = (
        col("rebate_month") == lines_df.agg(F.max("rebate_month")).first()[0]
    )
    imputed_df = gross_sales_imputation(lines_df, roster_df)
    eligible_df = lines_df.where("net_amount > 0").where(
        col("gross_sales").isNull() | is_latest_month & (col("gross_sales") > 0)
    )
    assert collect_multiset(imputed_df, *imputed_df.columns[:7]) == collect_multiset(
        eligible_df, *imputed_df.columns[:7]
    )
    inflated_df = lines_df.withColumn(
        "gross_sales",
        col("gross_sales") * when(is_latest_month, 9).otherwise(1).cast("decimal(1)"),
    )
    inflated_imputed_df = gross_sales_imputation(inflated_df, roster_df)
    assert collect_multiset(
        inflated_imputed_df.drop("gross_sales")
    ) == collect_multiset(imputed_df.drop("gross_sales"))


def test_miskeyed_amounts_are_flagged_as_anomalies(spark, sample_dir):
    # Inject synthetic errors by shifting the decimal point on about 1 in 200 lines.
    is_injected = expr("pmod(hash(transaction_id), 200) = 0 AND net_amount >= 1")
    miskeyed_amount = when(is_injected, col("net_amount") * 100).otherwise(
        col("net_amount")
    )
    lines_df = load_standardized_lines(spark, sample_dir).withColumn(
        "net_amount", miskeyed_amount
    )
    scored_df = rebate_anomaly_scores(lines_df, standard_roster(spark, sample_dir))
    assert scored_df.count() == lines_df.count()
    anomaly_rates = dict(
        collect_rows(
            scored_df.groupBy(is_injected).agg(avg(col("is_anomaly").cast("int")))
        )
    )
    assert anomaly_rates[True] > 0.85
    assert anomaly_rates[False] < 0.03
    assert scored_df.where(col("is_anomaly") == col("reason").isNull()).isEmpty()
