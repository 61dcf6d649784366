"""Tests for column expressions. The malformed values are synthetic."""

import hashlib
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyback.functions import keys, money, months, parsing, text
from tallyback.policy import Policy
from tests.support import make_df, collect_rows


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string"):
    input_df = make_df(
        spark, f"value {data_type}", [(value,) for value in expected]
    ).repartition(1)
    actual = [result for (result,) in collect_rows(input_df.select(column_fn("value")))]
    assert dict(zip(expected, actual)) == expected


def test_trims_all_unicode_whitespace_and_preserves_other_characters(spark):
    separators = [
        chr(c)
        for c in range(sys.maxunicode)
        if unicodedata.category(chr(c)).startswith("Z")
    ]
    padded = {f"{space}a b{space}": "a b" for space in [*separators, *"\t\n\v\f\r\x85"]}
    unchanged = ["\N{ZERO WIDTH SPACE}a", "é", "~", "à", "a\x00", "", None]
    expected = padded | {"a\xa0": "a", " ": ""} | dict(zip(unchanged, unchanged))
    assert_maps(spark, lambda column: text.clean_cell(column, null_words=()), expected)


def test_null_tokens_match_exactly_before_trimming(spark):
    assert_maps(
        spark,
        text.clean_cell,
        dict.fromkeys(text.NULL_TOKENS) | {" NA": "NA", "na": "na", " ": ""},
    )
    custom_tokens = ("it's", "\\N", "${spark.master}")
    assert_maps(
        spark,
        lambda column: text.clean_cell(column, custom_tokens),
        dict.fromkeys(custom_tokens) | {"NA": "NA"},
    )


def test_clean_id(spark):
    unchanged = ["42.00", "A1.0", ".0", "-1.0", "0042"]
    assert_maps(
        spark,
        text.clean_id,
        {"42.0": "42", "007.0": "007", "": None} | dict(zip(unchanged, unchanged)),
    )


def test_snake_case_python_and_spark_implementations_match(spark):
    expected = {
        "Affiliate ID": "affiliate_id",
        "NetAmount": "net_amount",
        "HTTPCode": "http_code",
        "Line2Code": "line2_code",
        "\xa0Transaction - ID ": "transaction_id",
        "TRANDATE": "trandate",
        "aBCd": "a_b_cd",
        "-a_ B": "_a__b",
        "": "",
    }
    assert {label: text.snake_case(label) for label in expected} == expected
    labels_df = spark.range(1).select(lit(list(expected)).alias("labels"))
    assert collect_rows(labels_df.select(text.snake_case_array("labels"))) == [
        (list(expected.values()),)
    ]


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert_maps(spark, text.lower_case, {"TITAN É": "titan é"})
        assert_maps(
            spark,
            text.standard_label,
            {" titan é ": "TITAN É", "\tstraße\xa0": "\tSTRASSE\xa0"},
        )
    finally:
        locale.setDefault(original_locale)


def test_parse_number(either_spark):
    numbers = {
        "12": "12",
        "+.5": "0.5",
        "5.": "5",
        "1.2E+02": "120",
        "1e0000003": "1000",
        "0.000000005": "0.00000001",
        "-0.000000005": "-0.00000001",
        "0.000000004": "0",
        "9" * 20: "9" * 20,
        "0" * 50 + "7": "7",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "$5",
        "1,000",
        "(5)",
        "1d",
        "inf",
        "NaN",
        "",
        ".",
        "1e",
        "٣",
        "1" + "0" * 20,
        "1e2147483647",
    ]
    expected = {
        value: Decimal(number) for value, number in numbers.items()
    } | dict.fromkeys(invalid)
    assert_maps(either_spark, parsing.parse_number, expected)


def test_parse_money(spark):
    expected = {
        "$1,234.50": Decimal("1234.5"),
        "-$12": -12,
        "1\xa0000": 1000,
        "1e3": 1000,
        "7": 7,
    }
    assert_maps(
        spark,
        parsing.parse_money,
        expected | dict.fromkeys(["$", "17.50 CR", "(5)", ""]),
    )


def test_parse_integer_id(either_spark):
    expected = {
        "0042": 42,
        "42.0": 42,
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "1e2": 100,
        str(2**63 - 1): 2**63 - 1,
    }
    assert_maps(
        either_spark,
        parsing.parse_integer_id,
        expected | dict.fromkeys([str(2**63), "ACCT-7", ""]),
    )


def test_parse_date(either_spark):
    expected = {
        "2024-01-05": datetime(2024, 1, 5),
        "1/6/2024": datetime(2024, 1, 6),
        "02/29/2024": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-09T23:59:59": datetime(2024, 3, 9, 23, 59, 59),
    }
    invalid = [
        "2024-02-30",
        "13/1/2024",
        "2024-1-5",
        "2024",
        "2024-01-05 24:00:00",
        "0000-01-01",
        "1/6/24",
        "now",
    ]
    assert_maps(either_spark, parsing.parse_date, expected | dict.fromkeys(invalid))


def test_strict_cast_raises_on_invalid_value_in_every_sql_mode(either_spark):
    assert_maps(
        either_spark,
        lambda column: parsing.strict_cast(column, "int"),
        {"5": 5, None: None},
    )
    with pytest.raises(PySparkException, match="does not fit int: five"):
        make_df(either_spark, "value string", [("five",)]).select(
            parsing.strict_cast("value", "int")
        ).first()


def test_month_arithmetic_and_conversion(spark):
    pairs = [
        ("2026-04", "2026-02"),
        ("2026-01", "2025-12"),
        ("2026-01", None),
        ("2026-13", "2026-01"),
    ]
    df = make_df(spark, "later string, earlier string", pairs)
    assert collect_rows(df.select(months.month_distance("later", "earlier"))) == [
        (2.0,),
        (1.0,),
        (None,),
        (None,),
    ]
    assert_maps(
        spark,
        months.month_of_number,
        {months.to_month_number("0999-12"): "0999-12"},
        "int",
    )
    assert months.to_month_key(months.to_month_number("2024-01") - 1) == "2023-12"


def test_amount_text(either_spark):
    expected = {
        "12": "12.0",
        "100": "100.0",
        "-0.25": "-0.25",
        "0": "0.0",
        "0.00000001": "0.00000001",
    }
    assert_maps(either_spark, keys.amount_text, expected, "decimal(28,8)")


def test_row_id_hashes_first_non_empty_candidate_key(spark):
    df = make_df(
        spark,
        "a string, b string, c bigint",
        [("x", "y", 1), ("", "y", 1), (None, "", 1), ("", "", None)],
    )
    expected_ids = [
        f"shop_{hashlib.sha256(key_bytes).hexdigest()[:16]}"
        for key_bytes in (b"x|y", b"y", b"1")
    ]
    assert [
        row_id for (row_id,) in collect_rows(df.select(keys.row_id("shop", "ab", "c")))
    ] == [*expected_ids, None]


def test_surrogate_key_preserves_null_position(spark):
    df = make_df(spark, "a string, b string, c string", [("T1", None, "m")])
    assert collect_rows(df.select(keys.surrogate_key(*"abc"))) == [
        (hashlib.md5(b"T1--m").hexdigest(),)
    ]


def test_tier_rate(spark):
    expected = {
        1: "0.05",
        2: "0.07",
        3: "0.10",
        4: "0.12",
        5: "0.15",
        7: "0.05",
        None: "0.05",
    }
    assert_maps(
        spark,
        money.tier_rate,
        {tier: Decimal(rate) for tier, rate in expected.items()},
        "bigint",
    )
    policy = Policy(tier_rates={7: Decimal("0.125")}, default_rate=Decimal(0))
    assert_maps(
        spark,
        lambda column: money.tier_rate(column, policy),
        {7: Decimal("0.125"), 1: 0},
        "bigint",
    )


def test_share_of_mean_keeps_full_decimal_precision_for_large_amounts(spark):
    at_threshold = "30000000000000000000"
    below_threshold = "29999999999999999999.99999999"
    schema = "value decimal(38,8), summed decimal(38,8), count bigint"
    df = make_df(
        spark,
        schema,
        [(at_threshold, 3 * 10**20, 3), (below_threshold, 3 * 10**20, 3), (-1, 0, 0)],
    )
    is_below = money.is_below_share_of_mean("value", Decimal("0.3"), "summed", "count")
    assert collect_rows(df.select(is_below)) == [(False,), (True,), (False,)]
