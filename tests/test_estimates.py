"""Validate queries that have no reference SQL against brute-force results or their error bounds."""

import itertools
from collections import Counter, defaultdict

import pytest

from tallyback.functions.months import to_month_number
from tallyback.functions.text import NULL_TOKENS
from tallyback.plans import estimates as sketches
from tallyback.queries import cleaning, estimates, follow_up, marts, monitoring
from tallyback.sources.tables import read_table
from tests import brute_force
from tests.support import collect_multiset, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def totals_by_month(monthly_df) -> dict[str, list]:
    totals = defaultdict(list)
    for month, total in sorted(
        collect_rows(monthly_df, "rebate_month", "total_rebate_amount")
    ):
        totals[month].append(total)
    return totals


def test_iterative_outlier_removal_matches_brute_force(spark, data_dir):
    totals = totals_by_month(monitoring.affiliate_monthly_summary(spark, data_dir))
    expected = Counter(
        (month, *outlier)
        for month in totals
        for outlier in brute_force.remove_outliers_iteratively(totals[month])
    )
    assert (
        collect_multiset(
            monitoring.peeled_volume_outliers(spark, data_dir).drop("affiliate_id")
        )
        == expected
    )


def test_duplicate_shop_clusters(spark, data_dir):
    roster = collect_rows(
        cleaning.standardize_affiliate(spark, data_dir),
        "affiliate_id",
        "normalized_name",
        "state",
    )
    shops = {
        shop_id: (name, state.lower())
        for shop_id, name, state in roster
        if shop_id is not None and name and state
    }
    clusters = brute_force.components(
        (a, b)
        for a, b in itertools.combinations(shops, 2)
        if shops[a][1] == shops[b][1]
        and brute_force.within_one_edit(shops[a][0], shops[b][0])
    )
    cluster_sizes = Counter(clusters.values())
    expected = Counter(
        (shop_id, shops[shop_id][0], cluster, cluster_sizes[cluster])
        for shop_id, cluster in clusters.items()
    )
    assert (
        collect_multiset(follow_up.duplicate_shop_clusters(spark, data_dir)) == expected
    )


def test_column_profile(spark, data_dir):
    profile = collect_rows(estimates.profile_bronze_columns(spark, data_dir))
    assert len(profile) == 16
    for table, column, *exact_stats, approx_distinct in profile:
        values = [
            value
            for (value,) in collect_rows(read_table(spark, data_dir, table), column)
        ]
        populated_values = [
            value
            for value in values
            if value and value.strip() and value not in NULL_TOKENS
        ]
        distinct_values = set(values) - {None}
        padded_count = sum(value != value.strip() for value in populated_values)
        assert exact_stats == [
            len(values),
            len(values) - len(populated_values),
            padded_count,
            max(map(len, distinct_values), default=None),
        ]
        assert abs(approx_distinct - len(distinct_values)) <= max(
            2, 0.05 * len(distinct_values)
        )


def assert_fences_within_bounds(fences_df, monthly_df):
    totals = {
        month: [*map(float, values)]
        for month, values in totals_by_month(monthly_df).items()
        if len(values) >= 4
    }
    actual = collect_rows(fences_df)
    assert sorted(row[0] for row in actual) == list(totals)
    for month, count, q1, q3, lower, upper, outlier_count in actual:
        for quartile, fraction in ((q1, 0.25), (q3, 0.75)):
            min_allowed, max_allowed = brute_force.rank_bounds(totals[month], fraction)
            assert min_allowed <= quartile <= max_allowed
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (count, outlier_count) == (
            len(totals[month]),
            sum(not lower <= t <= upper for t in totals[month]),
        )


def test_approximate_outlier_fences(spark, data_dir):
    monthly_df = monitoring.affiliate_monthly_summary(spark, data_dir)
    assert_fences_within_bounds(
        estimates.approx_outlier_fences(spark, data_dir), monthly_df
    )


def test_approximate_outlier_fences_when_month_exceeds_sketch_capacity(spark):
    monthly_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "id AS affiliate_id",
        "'2024-01' AS rebate_month",
        "pow(hash(id) / 1e8, 3) AS total_rebate_amount",
    )
    assert_fences_within_bounds(sketches.approx_outlier_fences(monthly_df), monthly_df)


def test_approximate_reach(spark, data_dir):
    shops_by_partner_month = defaultdict(list)
    for partner, day, shop_id in collect_rows(
        marts.fact_rebate_payouts(spark, data_dir),
        "partner_id",
        "transaction_date",
        "affiliate_id",
    ):
        if day and shop_id:
            shops_by_partner_month[partner, to_month_number(f"{day:%Y-%m}")].append(
                shop_id
            )
    reach = collect_rows(estimates.approx_partner_reach(spark, data_dir))
    assert len(reach) == len(shops_by_partner_month)
    for partner, period, count, month_shops, trailing_shops in reach:
        trailing_year = [
            shops_by_partner_month[partner, to_month_number(period) - lag]
            for lag in range(12)
        ]
        assert count == len(trailing_year[0])
        assert month_shops == pytest.approx(len(set(trailing_year[0])), rel=0.05, abs=2)
        assert trailing_shops == pytest.approx(
            len(set().union(*trailing_year)), rel=0.05, abs=2
        )


def test_approximate_payout_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for partner, year, amount in collect_rows(
        marts.fact_rebate_payouts(spark, data_dir),
        "partner_id",
        "transaction_year",
        "rebate_amount",
    ):
        for group in [(partner, year), (partner, None), (None, None)] if year else []:
            amounts[group].append(amount)
    actual = collect_rows(estimates.approx_payout_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for partner, year, count, *quantiles, max_amount in actual:
        sorted_amounts = sorted(amounts[partner, year])
        assert (count, max_amount, quantiles) == (
            len(sorted_amounts),
            sorted_amounts[-1],
            sorted(quantiles),
        )
        for quantile, fraction in zip(quantiles, (0.5, 0.9, 0.99)):
            min_allowed, max_allowed = brute_force.rank_bounds(sorted_amounts, fraction)
            assert min_allowed <= quantile <= max_allowed
