"""Tests for the shuffles and intermediate writes that jobs perform. All test data is synthetic."""

import re
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyback.jobs import monitoring
from tallyback.jobs.marts import plan_models, read_sources
from tallyback.operators.joins import find_new_rows
from tallyback.plans import mart_checks, remediation
from tallyback.sources.csv_files import read_csv, write_csv
from tallyback.sources.filesystem import GZIP_TEXT_OPTIONS
from tallyback.sources.layer import Layer
from tallyback.sources.tables import bronze_tables
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_df,
    make_rebate_line,
    load,
    plan_of,
    collect_rows,
    write_tables,
)


@pytest.fixture
def plans():
    """Capture the query plan of every Parquet write during a test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        captured_plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan):
        yield captured_plans


def test_csv_header_detection_does_not_shuffle_records(middling_spark, tmp_path, plans):
    source_df = middling_spark.range(0, 40_000, 1, 2).selectExpr(
        "string(id) AS id", "md5(string(id)) AS note"
    )
    write_csv(source_df, str(tmp_path / "feed"))
    result_df = read_csv(middling_spark, str(tmp_path / "feed"))
    assert not any(
        re.search(r"hashpartitioning\(row#", plan)
        for plan in [*plans, plan_of(result_df)]
    )
    assert collect_multiset(result_df) == collect_multiset(source_df)


@pytest.mark.parametrize("width", [12, 30])
def test_wide_gzipped_csv_round_trips(spark, tmp_path, width):
    values = ["a", None, "," * 20, 'x"\ny', " b "]
    schema = ", ".join(f"c{index} string" for index in range(width))
    df = make_df(
        spark,
        schema,
        [[values[(row + index) % 5] for index in range(width)] for row in range(5)],
    )
    write_csv(df, str(tmp_path / "feed"), **GZIP_TEXT_OPTIONS)
    assert any(Path(tmp_path, "feed").glob("*.csv.gz"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "feed"))
    ) == collect_multiset(df)


def test_csv_export_preserves_precision_without_trailing_zeros(spark, tmp_path):
    schema = "id int, amount decimal(28,8), at timestamp_ntz"
    rows = [
        (1, "100", "2024-01-05 08:00:00"),
        (2, "-0.00000001", "2024-01-05 08:00:00.000010"),
        (3, None, None),
    ]
    stored_df = Layer(spark, str(tmp_path)).replace(
        "lines", make_df(spark, schema, rows).coalesce(1)
    )
    (export_path,) = (tmp_path / "csv/lines").glob("*.csv")
    expected = [
        "id,amount,at",
        "1,100.0,2024-01-05T08:00:00",
        "2,-0.00000001,2024-01-05T08:00:00.00001",
        "3,,",
    ]
    assert export_path.read_text().splitlines() == expected
    assert collect_multiset(
        read_csv(spark, str(export_path), schema)
    ) == collect_multiset(stored_df)


def test_gold_computes_distinct_counts_in_one_shuffle_and_supports_gzip_exports(
    spark, tmp_path, plans
):
    lines = [
        make_rebate_line(1),
        make_rebate_line(2),
        make_rebate_line(3, "2"),
        make_rebate_line(4, None),
        make_rebate_line(5, partner="8"),
        make_rebate_line(6, partner=None),
    ]
    bronze = bronze_tables(
        spark, write_tables(tmp_path / "bronze", bronze_rebates=lines)
    )
    silver_dir = str(tmp_path / "silver")
    gold_dir = str(tmp_path / "gold")
    monitoring.store_silver(spark, bronze, silver_dir, RUN_TIME, gzip_csv=True)
    gold_tables = monitoring.run_gold(
        spark, silver_dir, gold_dir, RUN_TIME, gzip_csv=True
    ).stored
    feed_health = collect_rows(
        gold_tables["partner_feed_health"],
        "partner_id",
        "transaction_count",
        "distinct_affiliate_count",
    )
    assert sorted(feed_health) == [(7, 4, 2), (8, 1, 1)]
    assert dict(
        collect_rows(
            gold_tables["affiliate_monthly_summary"],
            "affiliate_id",
            "distinct_partner_count",
        )
    ) == {1: 2, 2: 1}
    assert not any(
        re.search(r"hashpartitioning\(\w+_id#\w+, rebate_month#\w+, \w+_id#", plan)
        for plan in plans
    )
    assert len({path.parent for path in tmp_path.glob("*/csv/*/part-*.csv.gz")}) == 9
    assert {path.parts[-3] for path in tmp_path.rglob("part-*.csv")} == {
        "exception_ledger"
    }


def test_deduplication_processes_only_rows_with_duplicate_keys(either_spark):
    unique_rows = [(row_id, "a") for row_id in range(50)]
    source_df = make_df(
        either_spark,
        "id bigint, name string",
        [*unique_rows, (7, "a"), (7, "b"), (None, "c")],
    )
    with patch.object(
        remediation, "keep_first", wraps=remediation.keep_first
    ) as keep_first_spy:
        valid_df, quarantined_df = remediation.triage_dimension(source_df, "id")
    assert keep_first_spy.call_args.args[0].count() == 3
    assert sorted(collect_rows(valid_df)) == unique_rows
    assert collect_multiset(quarantined_df) == {
        (7, "a", "repeated_id"): 1,
        (7, "b", "repeated_id"): 1,
        (None, "c", "null_id"): 1,
    }


def test_find_new_rows_handles_hash_collisions_without_comparing_all_existing_rows(
    either_spark, tmp_path
):
    schema = "a string, b string"
    existing_dir = str(tmp_path / "known")
    make_df(
        either_spark, schema, [("x", None), (None, None), ("y", "z"), ("old", "old")]
    ).write.parquet(existing_dir)
    existing_df = either_spark.read.parquet(existing_dir)
    # Hashing skips nulls, so the first two rows collide.
    incoming_df = make_df(
        either_spark,
        schema,
        [("x", None), (None, "x"), (None, None), ("Y", "z"), ("Y", "z")],
    )
    new_df = find_new_rows(incoming_df, existing_df)
    assert collect_multiset(new_df) == {(None, "x"): 1, ("Y", "z"): 1}
    assert not set(new_df.inputFiles()) & set(existing_df.inputFiles())


def test_uniqueness_checks_emit_only_failing_keys_and_distinguish_colliding_composite_keys(
    spark, tmp_path
):
    key_combinations = product(
        [None, "", "a", "a-7", "a-"], [None, 7, -7], [None, "", "b", "7-b", "-b"]
    )
    edge_cases = [
        load(0, partner=partner, transaction_id=txn_id, memo=memo)
        for txn_id, partner, memo in key_combinations
    ]
    lines = [
        *edge_cases,
        *edge_cases[::2],
        *map(load, range(200)),
        load(1),
        load(2, amount="11"),
        load(3, amount=None),
    ]
    tables = plan_models(
        read_sources(spark, write_tables(tmp_path, source_rebates=lines))
    )
    rebate_tables = ("stg_transactions", "int_rebates", "fact_rebate_payouts")
    checks = [
        check
        for check in mart_checks.CHECKS
        if check.table in rebate_tables and check.kind.startswith("unique")
    ]
    expected = {check.table: check.violations(tables).count() for check in checks}
    assert all(expected.values())
    assert (
        dict(
            collect_rows(
                mart_checks.contract_report(tables, checks), "table_name", "failures"
            )
        )
        == expected
    )
    assert (
        mart_checks._aggregate_check_groups(tables, checks[1:2]).count()
        == expected["int_rebates"]
    )


def test_only_multiline_records_are_materialized_twice(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b"id,memo\n" + b'1,"a,""b"""\r\n' * 500 + b'2,"c\r\n"",""\r\r\n\nd,e"\n'
    )
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        df = read_csv(spark, str(tmp_path / "feed.csv"))
    assert collect_multiset(df) == {
        ("1", 'a,"b"'): 500,
        ("2", 'c\r\n","\r\r\n\nd,e'): 1,
    }
    assert sum(count >= 500 for count in row_counts) == 1
