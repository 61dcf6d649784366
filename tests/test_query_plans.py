"""Tests for physical plan properties that affect scalability on a cluster."""

import re

import pytest

from tallyback.jobs.marts import plan_models, read_sources
from tallyback.plans import feeds, mart_checks
from tallyback.queries import (
    builds,
    cleaning,
    follow_up,
    leakage,
    marts,
    monitoring,
    reports,
)
from tallyback.sources.tables import read_table
from tests.support import JVM_COMPILE_LIMIT, longest_generated_method, plan_of


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_scans_prune_unused_columns(spark, sample_dir):
    assert (
        get_scanned_columns(plan_of(cleaning.roster_coverage(spark, sample_dir)))
        == [{"affiliate_id"}] * 2
    )
    (payout_columns,) = get_scanned_columns(
        plan_of(reports.monthly_payout_trend(spark, sample_dir))
    )
    assert not payout_columns & {"affiliate_id", "loaded_at"}
    assert (
        len(get_scanned_columns(plan_of(reports.tier_distribution(spark, sample_dir))))
        == 1
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.typed_rebate_lines, 0),
        (cleaning.silver_exception_ledger, 0),
        (cleaning.silver_rebate, 1),
        (marts.fact_rebate_payouts, 1),
    ],
)
def test_large_tables_are_shuffled_only_for_deduplication(
    large_spark, sample_dir, query, shuffles
):
    plan = plan_of(query(large_spark, sample_dir))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*Aggregate", plan))
        == shuffles
    )


@pytest.mark.parametrize(
    "query", [monitoring.missing_recent_activity, monitoring.detect_silent_shops]
)
def test_inactivity_queries_scan_only_two_rebate_columns(
    large_spark, sample_dir, query
):
    scans = get_scanned_columns(plan_of(query(large_spark, sample_dir)))
    assert [columns for columns in scans if "rebate_date" in columns] == [
        {"affiliate_id", "rebate_date"}
    ]


@pytest.mark.parametrize(
    "query",
    [
        monitoring.decline_flags,
        monitoring.kpi_summary,
        follow_up.partner_quality_scorecard,
        follow_up.rebate_movement,
        leakage.late_rebate_accrual,
        leakage.tier_mismatches,
        marts.path_reconciliation,
    ],
)
def test_rebate_lines_are_parsed_once_without_cross_joins_or_python_udfs(
    large_spark, sample_dir, query
):
    plan = plan_of(query(large_spark, sample_dir))
    assert sum("net_amount" in columns for columns in get_scanned_columns(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_uniqueness_checks_share_one_rebate_scan(large_spark, sample_dir):
    rebate_checks = [
        check
        for check in mart_checks.CHECKS
        if check.table in ("stg_transactions", "int_rebates")
    ]
    uniqueness_checks = [
        check for check in rebate_checks if check.kind.startswith("unique")
    ]
    report_plan = plan_of(
        mart_checks.contract_report(
            plan_models(read_sources(large_spark, sample_dir)), uniqueness_checks
        )
    )
    for plan in (report_plan, plan_of(builds.check_unique(large_spark, sample_dir))):
        assert sum("memo" in columns for columns in get_scanned_columns(plan)) == 1
        assert "SortAggregate" not in plan
    assert len(uniqueness_checks) == 2 and not re.search("Exchange.*memo", report_plan)


def test_claims_are_deduplicated_without_a_sort(large_spark, sample_dir):
    assert "Sort" not in plan_of(marts.int_rebates(large_spark, sample_dir))


def test_exception_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert re.search(
        r"PushedFilters: \[[^\]]*IsNotNull\(memo\)",
        plan_of(marts.fact_rebate_payouts(spark, sample_dir)),
    )


def test_generated_methods_stay_below_jit_compile_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for df in (
        monitoring.affiliate_monthly_summary(session, sample_dir),
        cleaning.silver_exception_ledger(session, sample_dir),
        feeds.conform_rebate_feeds(read_table(session, sample_dir, "feed_files")),
    ):
        assert longest_generated_method(df) < JVM_COMPILE_LIMIT
