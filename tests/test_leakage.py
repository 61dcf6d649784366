"""Tests for accruals, tier mismatches, lapsed suppliers and monthly movement, using hand-computed and holdout data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyback.queries import follow_up, leakage, monitoring
from tests.support import make_rebate_line, collect_rows, write_tables


def test_open_month_accrual_uses_completeness_of_settled_months_at_same_age(
    spark, tmp_path
):
    received_dates = ["2023-01-10", "2023-02-03", "2023-02-04", "2023-02-20"]
    settled_lines = [
        make_rebate_line(n, month="2023-01", received_at=day)
        for n, day in enumerate(received_dates)
    ]
    resent_line = make_rebate_line(0, month="2023-01", received_at="2023-06-01")
    post_cutoff_line = make_rebate_line(0, received_at="2024-02-04")
    recent_lines = [make_rebate_line(n, month="2023-12") for n in range(11)]
    lines = [
        *settled_lines,
        resent_line,
        post_cutoff_line,
        *recent_lines,
        make_rebate_line(0, partner="8"),
    ]
    data_dir = write_tables(tmp_path, bronze_rebates=lines)
    accrual_rows = collect_rows(
        leakage.late_rebate_accrual(spark, data_dir, as_of=date(2024, 2, 3))
    )
    assert len(accrual_rows) == 2 * 6
    assert sorted(row for row in accrual_rows if row[1] >= "2023-12") == [
        (7, "2023-12", 11, 110, 1, 0, 0),
        (7, "2024-01", 0, 0, 0.5, 1, 10),
        (8, "2023-12", 0, 0, None, None, None),
        (8, "2024-01", 1, 10, None, None, None),
    ]


def test_accrual_approximates_actual_late_arriving_amount(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    accrual_df = leakage.late_rebate_accrual(spark, data_dir, as_of=date(2024, 11, 3))
    final_totals_df = monitoring.partner_monthly_summary(spark, data_dir)
    late_amount = F.sum(col("total_rebate_amount") - col("received_amount")).cast(
        "double"
    )
    joined_df = accrual_df.join(final_totals_df, ["partner_id", "rebate_month"], "left")
    estimated, actual = joined_df.agg(F.sum("outstanding_amount"), late_amount).first()
    assert estimated == pytest.approx(actual, rel=0.25)


def test_tier_mismatch_requires_minimum_lines_and_majority_at_different_rate(
    spark, tmp_path
):
    amounts_by_shop = {
        "1": ["10.01"] * 5 + ["5"] * 4,
        "2": ["10"] * 5 + ["3"] * 5,
        "3": ["10"] * 4,
        "4": ["10.02"] * 5,
        "5": ["5"] * 5,
        "6": ["10"] * 5,
    }
    lines = [
        make_rebate_line(n, shop, amount=amount, gross_sales="100")
        for shop, amounts in amounts_by_shop.items()
        for n, amount in enumerate(amounts)
    ]
    shops = [
        {"line_no": n, "affiliate_id": n, "program_tier": tier}
        for n, tier in enumerate("55558", 1)
    ]
    data_dir = write_tables(tmp_path, bronze_rebates=lines, bronze_affiliates=shops)
    expected = (1, None, 5, 0.15, 3, 0.1, 9, 5, 45.0, Decimal("64.95"))
    assert collect_rows(leakage.tier_mismatches(spark, data_dir)) == [expected]


def test_supplier_relationship_lapses_only_if_shop_remains_active(spark, tmp_path):
    line_counts = {
        ("1", "7", "2024-01"): 5,
        ("1", "8", "2024-01"): 5,
        ("1", "8", "2024-03"): 10,
        ("2", "7", "2024-01"): 5,
        ("2", "8", "2024-01"): 5,
        ("2", "8", "2024-03"): 9,
        ("3", "7", "2024-01"): 20,
    }
    lines = [
        make_rebate_line(n, shop, month, partner=partner)
        for (shop, partner, month), count in line_counts.items()
        for n in range(count)
    ]
    lapsed_df = leakage.lapsed_supplier_relationships(
        spark, write_tables(tmp_path, bronze_rebates=lines)
    )
    assert collect_rows(lapsed_df) == [(1, 7, "2024-01", 5, 50, 10, 5.0, 50.0)]


def test_rebate_movement_classifies_months_across_activity_gap(spark, tmp_path):
    amounts_by_month = {
        "2023-11": "10",
        "2023-12": "10",
        "2024-01": "4",
        "2024-04": "0",
        "2024-05": "3",
    }
    lines = [
        make_rebate_line(0, month=month, amount=amount)
        for month, amount in amounts_by_month.items()
    ]
    movement_df = follow_up.rebate_movement(
        spark, write_tables(tmp_path, bronze_rebates=lines)
    )
    assert sorted(collect_rows(movement_df, "rebate_month", "movement", "change")) == [
        ("2023-11", "new", 10),
        ("2023-12", "steady", 0),
        ("2024-01", "shrank", -6),
        ("2024-02", "silent", -4),
        ("2024-04", "returned", 0),
        ("2024-05", "grew", 3),
    ]
