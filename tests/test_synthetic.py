from datetime import date

import pytest

from tallyback.sources.synthetic import (
    generate_affiliates,
    generate_partners,
    generate_rebates,
)
from tests.support import collect_multiset


def test_generated_feeds_contain_injected_anomalies(spark):
    affiliates_df = generate_affiliates(spark, 1000)
    partners_df = generate_partners(spark, 5)
    metrics = (
        generate_rebates(affiliates_df, partners_df, 30_000)
        .selectExpr(
            "count(DISTINCT transaction_id) AS purchases",
            "count(*) / 30000 - 1 AS bonus",
            "1 - count(DISTINCT affiliate_id) / 1000 AS silent",
            "avg(int(net_amount < 0)) AS refund",
            "avg(int(net_amount != round(net_amount, 2))) AS unrounded",
            "count(DISTINCT partner_id) AS partners",
            "min(transaction_date) AS first_day",
        )
        .first()
    )
    assert (metrics.purchases, metrics.partners, metrics.first_day) == (
        30_000,
        5,
        date(2024, 1, 1),
    )
    assert metrics[1:5] == pytest.approx((0.15, 0.4, 0.02, 0.05), rel=0.15)
    assert affiliates_df.filter(
        "affiliate_id <= 20 AND parent_id IS NOT NULL"
    ).isEmpty()


def test_rows_depend_on_the_seed_but_not_on_partitioning(spark, large_spark):
    def generate_rows(session, seed):
        affiliates_df = generate_affiliates(session, 50, seed)
        partners_df = generate_partners(session, 3, seed)
        return collect_multiset(generate_rebates(affiliates_df, partners_df, 300, seed))

    assert (
        generate_rows(spark, 1)
        == generate_rows(large_spark, 1)
        != generate_rows(spark, 2)
    )
