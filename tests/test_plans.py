"""Boundary tests for business rules, using hand-computed expected results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyback.plans import feeds, gold, marts, silver, standardize
from tallyback.plans.mart_checks import CHECKS
from tallyback.policy import Policy
from tallyback.queries import monitoring
from tallyback.queries.inputs import load_shop_activity
from tallyback.sources.tables import SCHEMAS
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_df,
    make_rebate_line,
    load,
    collect_rows,
    write_tables,
)


def check(spark, lines, partner_ids=("7",)):
    partners_df = make_df(
        spark, "partner_id string", [(partner,) for partner in partner_ids]
    )
    return silver.CheckedLines(
        make_df(spark, SCHEMAS["bronze_rebates"], lines), partners_df
    )


def test_validation_runs_before_deduplication(spark):
    checked = check(
        spark,
        [
            make_rebate_line(1, shop=None, amount="-5"),
            make_rebate_line(1, shop="N/A", amount="-$5.00"),
        ],
    )
    assert collect_rows(
        checked.silver(RUN_TIME), "bad_data_flag", "load_timestamp"
    ) == [(True, RUN_TIME)]
    exceptions_df = checked.exceptions(lit(0))
    assert collect_multiset(exceptions_df, "error_type") == {
        ("null_affiliate_id",): 2,
        ("negative_amount",): 2,
    }
    assert len(collect_multiset(exceptions_df, "row_id")) == 1


def test_deduplication_distinguishes_invalid_and_missing_dates(spark):
    checked = check(
        spark,
        [
            make_rebate_line(1, rebate_date="2024-02-30"),
            make_rebate_line(1, rebate_date=" "),
            make_rebate_line(1, rebate_date=None),
        ],
    )
    assert collect_multiset(
        checked.distinct(), "rebate_date", "bad_data_flag"
    ) == Counter([(None, True), (None, False)])


@pytest.mark.parametrize(
    ("listed", "unknown"),
    [(["7", "it's"], 2), (["7", *range(100, 1200)], 2), ([None], 0), ([], 0)],
)
def test_partner_check_compares_strings_and_is_skipped_without_known_ids(
    spark, listed, unknown
):
    lines = [
        make_rebate_line(n, partner=partner)
        for n, partner in enumerate(["7", "7.0", "007", "9", None])
    ]
    exceptions_df = check(spark, lines, listed).exceptions(lit(0))
    assert (
        exceptions_df.filter("error_type = 'unrecognized_partner'").count() == unknown
    )


def test_parses_additional_date_formats_when_configured(spark):
    dates = ["5.1.2024", "1/5/2024", "31.2.2024", "5.1.2024 or so", "5.1.24"]
    raw_df = make_df(
        spark,
        SCHEMAS["bronze_rebates"],
        [make_rebate_line(1, rebate_date=text) for text in dates],
    )
    flagged_df = silver.CheckedLines(raw_df, spark.range(0), ["d.M.yyyy"]).flagged()
    valid = (datetime(2024, 1, 5), False)
    invalid = (None, True)
    assert collect_rows(flagged_df, "rebate_date", "bad_data_flag") == [
        valid,
        valid,
        invalid,
        invalid,
        invalid,
    ]


def test_silver_adds_missing_required_columns_and_preserves_unknown_columns(spark):
    raw_df = spark.range(1).selectExpr(
        "' 1/6/2024' AS TranDate", "' x ' AS `P.O. Number`"
    )
    (silver_row,) = (
        silver.CheckedLines(raw_df, spark.range(0))
        .silver(RUN_TIME)
        .toArrow()
        .to_pylist()
    )
    added_columns = dict.fromkeys(
        ["transaction_id", "affiliate_id", "partner_id", "net_amount", "rebate_month"]
    )
    assert silver_row == added_columns | {
        "tran_date": datetime(2024, 1, 6),
        "p.o._number": "x",
        "bad_data_flag": True,
        "tran_month": "2024-01",
        "load_timestamp": RUN_TIME,
    }


def test_dimension_without_key_column_is_not_flagged(spark):
    raw_df = make_df(spark, "line_no bigint, Name string", [(1, " a "), (2, "a")])
    assert (
        collect_rows(silver.silver_affiliate(raw_df), "affiliate_name", "bad_data_flag")
        == [("a", False)] * 2
    )
    assert (
        collect_rows(silver.silver_partner(raw_df), "partner_name", "bad_data_flag")
        == [("a", False)] * 2
    )
    assert silver.dimension_exceptions(raw_df, "partner", lit(0)).isEmpty()


@pytest.mark.parametrize(
    ("more", "values", "months"),
    [
        ("note string", [None, None], ["2024-01", "2024-02"]),
        ("rebate_month string", [None, None], ["2024-01", "2024-02"]),
        ("rebate_month string", ["2023-12", None], ["2023-12", None]),
        ("rebate_date string", ["3/1/2024", None], ["2024-03", None]),
    ],
)
def test_rebate_month_falls_back_to_transaction_date_per_table_not_per_row(
    spark, more, values, months
):
    silver_df = make_df(
        spark,
        f"trandate string, {more}",
        zip(["2024-01-05", "2024-02-05T00:00:00.000"], values),
    )
    assert collect_rows(standardize.standardize_rebate(silver_df), "rebate_month") == [
        (month,) for month in months
    ]


def test_standardizes_external_silver_schemas(spark):
    schema = "affiliate_id double, amount string, total_sales int, bad_data_flag string"
    lines_df = standardize.standardize_rebate(
        make_df(spark, schema, [(12345678.0, "1.5", 9, "True"), (None, "$1", 0, None)])
    )
    standardized_rows = collect_rows(
        lines_df, "affiliate_id", "net_amount", "gross_sales", "bad_data_flag"
    )
    assert standardized_rows == [(12345678, 1.5, 9, True), (None, None, 0, False)]
    affiliates_df = make_df(
        spark,
        "id int, parent string, sponsor_tier string",
        [(1, "5001.0", "3"), (2, None, "gold")],
    )
    assert sorted(collect_rows(standardize.standardize_affiliate(affiliates_df))) == [
        (1, "Unknown", None, 5001, 5001, None, 3),
        (2, "Unknown", None, None, 2, None, None),
    ]


def test_decline_requires_latest_month_activity_strictly_below_threshold(
    spark, tmp_path
):
    history = [
        make_rebate_line(0, shop, month, "100")
        for shop in "1234"
        for month in ("2023-06", "2024-01")
    ]
    latest = [
        make_rebate_line(0, shop, "2024-02", amount)
        for shop, amount in zip("1235", ["29.99", "30", "-10", "1"])
    ]
    activity = load_shop_activity(
        spark, write_tables(tmp_path, bronze_rebates=history + latest)
    )
    declines = dict(
        collect_rows(gold.decline_flags(*activity), "affiliate_id", "decline_pct")
    )
    assert declines == pytest.approx({1: 70.01, 3: 110})
    assert (
        gold.decline_flags(*activity, Policy(decline_share=Decimal("0.5"))).count() == 3
    )


def test_feed_is_incomplete_strictly_below_threshold_from_other_months_mean(
    spark, tmp_path
):
    counts_by_partner = {"1": [10, 7, 10], "2": [10, 8, 10], "3": [1]}
    lines = [
        make_rebate_line(n, month=f"2024-0{month}", partner=partner)
        for partner, monthly_counts in counts_by_partner.items()
        for month, line_count in enumerate(monthly_counts, 1)
        for n in range(line_count)
    ]
    health_df = monitoring.partner_feed_health(
        spark, write_tables(tmp_path, bronze_rebates=lines)
    )
    health_rows = collect_rows(
        health_df.orderBy("partner_id", "rebate_month"),
        "partner_hist_avg_transactions",
        "is_complete_feed",
    )
    assert health_rows == [
        (8.5, True),
        (10, False),
        (8.5, True),
        (9, True),
        (10, True),
        (9, True),
        (None, True),
    ]


def test_latest_month_includes_lines_with_null_affiliate_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_rebates=[
            make_rebate_line(1),
            make_rebate_line(2, shop=None, partner=None, month="2024-04", amount="3"),
        ],
        bronze_affiliates=[{"line_no": 1, "affiliate_id": "1"}],
    )
    assert collect_rows(monitoring.kpi_summary(spark, data_dir, RUN_TIME)) == [
        (1, 0, 1, 0, 3, "2024-04", RUN_TIME)
    ]
    assert collect_rows(
        monitoring.missing_recent_activity(spark, data_dir),
        "months_since_last_activity",
    ) == [(3.0,)]


def test_no_silent_shops_when_rebate_table_is_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_affiliates=[{"line_no": n, "affiliate_id": n} for n in range(3)],
    )
    assert collect_rows(monitoring.kpi_summary(spark, data_dir, RUN_TIME)) == [
        (3, 0, 3, 0, 0, None, RUN_TIME)
    ]
    assert monitoring.detect_silent_shops(spark, data_dir).isEmpty()
    assert monitoring.missing_recent_activity(spark, data_dir).isEmpty()


def build_claims(spark, source_rows):
    return marts.int_rebates(
        marts.stg_transactions(make_df(spark, SCHEMAS["source_rebates"], source_rows))
    )


def test_claim_deduplication_prefers_latest_date_then_lowest_affiliate_id_as_string(
    spark,
):
    source_rows = [
        load(1, 5),
        load(1, None, "2024-03-01"),
        load(2, 9),
        load(2, 10),
        load(2, None),
        load(2, 1, None),
    ]
    deduplicated_rows = collect_rows(
        build_claims(spark, source_rows).orderBy("transaction_id"),
        "affiliate_id",
        "transaction_date",
    )
    assert deduplicated_rows == [(None, date(2024, 3, 1)), ("10", date(2024, 1, 5))]


def test_claim_gets_first_matching_exception_type_after_rounding(spark):
    source_rows = [
        load(1, amount="-1", memo=None),
        load(2, amount="0.004"),
        load(3, partner=None, memo=None),
        load(4, memo=""),
    ]
    exception_types = collect_rows(
        build_claims(spark, source_rows).orderBy("transaction_id"), "exception_type"
    )
    assert exception_types == [
        ("negative_amount",),
        ("zero_amount",),
        ("null_memo",),
        (None,),
    ]


@pytest.mark.parametrize(("strict", "silent"), [(False, "12"), (True, "2")])
def test_mart_flags_silent_shops_in_strict_and_non_strict_modes(spark, strict, silent):
    source_rows = [
        load(1, 1),
        load(2, 1, amount="-5"),
        load(3, 2, amount="0"),
        load(4, 2, amount="-5"),
        load(5, 3, memo=None),
    ]
    affiliates_df = marts.stg_affiliates(
        make_df(
            spark, SCHEMAS["source_affiliates"], [{"affiliate_id": n} for n in "1234"]
        )
    )
    partners_df = marts.stg_partners(make_df(spark, SCHEMAS["source_partners"], []))
    mart_df = marts.mart_affiliate_summary(
        build_claims(spark, source_rows), affiliates_df, partners_df, strict
    )
    assert dict(collect_rows(mart_df, "affiliate_id", "is_silent_shop")) == {
        shop: shop in silent for shop in "1234"
    }


def test_declared_check_counts_by_kind():
    expected_counts = {
        "not_null": 15,
        "unique": 8,
        "relationship": 2,
        "unique_combination": 1,
        "detector_alive": 1,
    }
    assert Counter(check.kind for check in CHECKS) == expected_counts


def make_feed_files(spark, *bodies):
    return make_df(
        spark,
        SCHEMAS["feed_files"],
        [(n, "rebate", "f.csv", RUN_TIME, body) for n, body in enumerate(bodies)],
    )


def test_large_feed_file_with_long_field_is_not_truncated(spark):
    memo = 'a "quoted",\r\n line ' * 20_000 + "end"
    body = 'Memo,Amount\n"' + memo.replace('"', '""') + '",1\n' + "x,2\r\n" * 50_000
    lines_df = feeds.conform_rebate_feeds(make_feed_files(spark, body))
    assert collect_multiset(lines_df, "memo", "net_amount") == {
        (memo, 1): 1,
        ("x", 2): 50_000,
    }


def test_oversized_feed_file_is_parsed_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines_df = feeds.conform_rebate_feeds(
        make_feed_files(session, "Amount\n" + "1\n" * 4000, "Amount\n2\n")
    )
    assert sorted(collect_rows(lines_df, "file_id", "record_no")) == [
        *((0, n) for n in range(1, 4001)),
        (1, 1),
    ]
    rows_per_partition = collect_multiset(lines_df.select(spark_partition_id()))
    assert (
        max(rows_per_partition.values())
        < 1.5 * 4000 / session.sparkContext.defaultParallelism
    )


def test_unknown_columns_and_unused_aliases_are_preserved_in_extra_columns(spark):
    lines_df = feeds.conform_rebate_feeds(
        make_feed_files(spark, "Amount,net-amt,PONumber\n5,,77\n")
    )
    assert collect_rows(lines_df, "net_amount", "extra_columns") == [
        (None, [("amount", "5"), ("po_number", "77")])
    ]
