import re
from pathlib import Path

import pytest

from tallyback.cli import CHECKS_FAILED, JOB_FAILED, main
from tallyback.incremental.claims import ClaimStore
from tallyback.incremental.monthly_summary import SummaryStore
from tallyback.incremental.silent_cases import SilentCaseStore
from tallyback.queries.directory import find_queries
from tallyback.sources.csv_files import read_csv
from tallyback.sources.tables import SCHEMAS, read_table
from tests.support import (
    RUN_TIME,
    make_df,
    make_rebate_line,
    load,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_generated_feeds_run_through_monitoring(spark, run, tmp_path):
    bronze, silver, gold = (tmp_path / name for name in ("bronze", "silver", "gold"))
    assert run("silver", bronze, silver) == JOB_FAILED
    assert run("generate", bronze, "--shops", 40, "--purchases", 2000) == 0
    assert run("monitor", bronze, silver, gold, "--run-time", RUN_TIME.isoformat()) == 0
    assert collect_rows(
        spark.read.parquet(f"{gold}/kpi_summary"), "total_affiliates", "as_of_timestamp"
    ) == [(40, RUN_TIME)]
    active_shop_count = (
        spark.read.parquet(f"{silver}/silver_rebate")
        .select("affiliate_id")
        .distinct()
        .count()
    )
    never_active_df = spark.read.parquet(f"{gold}/missing_recent_activity").filter(
        "last_active_month IS NULL"
    )
    assert never_active_df.count() == 40 - active_shop_count > 0


def test_marts_are_built_from_csv_feeds(spark, run, tmp_path):
    bronze = tmp_path / "bronze"
    assert run("generate", bronze, "--shops", 40, "--purchases", 500) == 0
    assert (
        run(
            "marts",
            tmp_path / "warehouse",
            "--bronze",
            bronze,
            "--any-layout",
            "--database",
            "from_feeds",
        )
        == 0
    )
    credits_df = read_csv(spark, f"{bronze}/bronze_rebates").filter(
        "double(net_amount) > 0"
    )
    assert (
        spark.table("from_feeds.fact_rebate_payouts").count() == credits_df.count() > 0
    )
    assert spark.table("from_feeds.mart_affiliate_summary").count() == 40
    # Use databases that are not registered in the catalog to simulate a new process.
    assert (
        main(
            ["check", f"{tmp_path}/warehouse", "--database", "for_checks"],
            spark.newSession(),
        )
        == 0
    )
    assert (
        run(
            "dashboard",
            tmp_path / "warehouse",
            tmp_path / "reports",
            "--database",
            "for_reports",
        )
        == 0
    )


def test_policy_file_is_applied_and_cli_options_override_it(spark, run, tmp_path):
    lines = [
        make_rebate_line(0, amount="100", gross_sales="1000"),
        make_rebate_line(0, month="2024-02", amount="60"),
    ]
    make_df(spark, SCHEMAS["bronze_rebates"], lines).write.parquet(
        f"{tmp_path}/silver/silver_rebate"
    )
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        '{"default_rate": 0.125, "decline_share": 0.1, "tier_rates": {"2": 0.2}}'
    )
    gold_args = (
        "gold",
        tmp_path / "silver",
        tmp_path / "gold",
        "--policy",
        policy_path,
    )
    assert run(*gold_args, "--decline-share", "70") == JOB_FAILED
    assert run(*gold_args, "--decline-share", "0.7") == 0
    assert spark.read.parquet(f"{tmp_path}/gold/decline_flags").count() == 1
    assert (25,) in collect_rows(
        spark.read.parquet(f"{tmp_path}/gold/rebate_reconciliation"), "gap_amount"
    )


def test_query_accepts_stored_silver_tables_and_custom_rates(spark, run, tmp_path):
    lines = [make_rebate_line(0, amount="100", gross_sales="1000")]
    make_df(spark, SCHEMAS["bronze_rebates"], lines).write.parquet(
        f"{tmp_path}/silver/silver_rebate"
    )
    (tmp_path / "policy.json").write_text('{"default_rate": 0.125}')
    options = ("--silver", tmp_path / "silver", "--policy", tmp_path / "policy.json")
    assert (
        run("query", "underpayment_claims", *options, "--output", tmp_path / "claims")
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/claims"), "gap_total") == [
        (25,)
    ]
    assert run("query", "last_active_month", *options) == JOB_FAILED


def test_failed_checks_set_exit_code(run, awkward_dir, tmp_path):
    marts_args = (
        "marts",
        tmp_path / "warehouse",
        "--tables",
        awkward_dir,
        "--database",
        "command_line",
    )
    assert run(*marts_args, "--gated") == CHECKS_FAILED
    assert run(*marts_args, "--dashboard", tmp_path / "dashboard") == 0
    assert len(list((tmp_path / "dashboard").iterdir())) == 7
    assert run("check", marts_args[1], *marts_args[-2:]) == CHECKS_FAILED


def test_deliveries_and_stream_commands(spark, run, awkward_dir, tmp_path):
    assert run("deliveries", awkward_dir, tmp_path / "feeds") == 0
    assert len(list((tmp_path / "feeds").iterdir())) == 4
    read_table(spark, awkward_dir, "source_rebates").write.parquet(
        f"{tmp_path}/landing"
    )
    assert run("stream", "payouts", tmp_path / "landing", tmp_path / "payouts") == 0
    assert (
        run("stream", "silver", tmp_path / "landing", tmp_path / "silver") == JOB_FAILED
    )


def test_incremental_commands_update_tables_across_runs(spark, run, tmp_path):
    shops = [{"line_no": 1, "affiliate_id": "1"}]
    for batch_id, month in enumerate(["2024-01", "2024-04"]):
        lines = [make_rebate_line(0, month="2024-01"), make_rebate_line(0, month=month)]
        tables_dir = write_tables(
            tmp_path / month,
            source_rebates=[load(0)],
            bronze_rebates=lines,
            bronze_affiliates=shops,
        )
        assert run("merge-load", tables_dir, tmp_path / "claims", batch_id) == 0
        for command in ("restate", "upsert-roster", "track-cases"):
            assert run(command, tables_dir, tmp_path / command) == 0
    assert collect_rows(
        ClaimStore(spark, f"{tmp_path}/claims").read(), "times_seen"
    ) == [(2,)]
    assert collect_rows(
        SummaryStore(spark, f"{tmp_path}/restate").read(), "transaction_count"
    ) == [(1,), (1,)]
    assert collect_rows(SilentCaseStore(spark, f"{tmp_path}/track-cases").read()) == [
        (1, "2024-02", "2024-04", 2, "resolved")
    ]


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(find_queries())


def test_query_command_lists_queries_and_writes_output(
    spark, run, awkward_dir, tmp_path, capsys
):
    assert run("query") == 0
    assert "top_partners: The ten suppliers" in capsys.readouterr().out
    assert (
        run(
            "query",
            "dim_partners",
            "--tables",
            awkward_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 27
    assert (
        run(
            "query",
            "dim_partners",
            "--tables",
            awkward_dir,
            "--output",
            tmp_path / "out",
        )
        == JOB_FAILED
    )
