"""Queries on tables that are small enough to work out by hand, with values on and beside each threshold."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from tallyback.plans.marts import int_rebates, stg_transactions
from tallyback.queries import cleaning, follow_up, marts, monitoring
from tallyback.sources.tables import SCHEMAS
from tests.support import make_df, make_rebate_line, load, collect_rows, write_tables


@pytest.fixture
def result(spark, tmp_path):
    """Runs a query on the given lines, shops and loads, and gives its rows as a set."""

    def run(query, *columns, lines=(), shops=(), loads=()):
        roster = [{"line_no": number} | shop for number, shop in enumerate(shops)]
        listed = (
            [{"affiliate_id": shop["affiliate_id"]} for shop in shops] if loads else []
        )
        tables = {
            "bronze_rebates": lines,
            "bronze_affiliates": roster,
            "source_affiliates": listed,
        }
        found = collect_rows(
            query(
                spark,
                write_tables(tmp_path / query.__name__, source_rebates=loads, **tables),
            ),
            *columns,
        )
        assert len(found) == len(set(found))
        return set(found)

    return run


def make_shop(affiliate_id, **cells) -> dict:
    return {"affiliate_id": affiliate_id} | cells


def make_monthly_lines(shop_id: str, *amounts) -> list[dict]:
    """One line a month from January 2024 on; None leaves a month out."""
    return [
        make_rebate_line(n, shop_id, f"2024-{n:02}", amount)
        for n, amount in enumerate(amounts, 1)
        if amount is not None
    ]


def test_ids_match_as_numbers_and_nulls_match_nothing(result):
    tables = {
        "shops": [
            make_shop("7"),
            make_shop("007"),
            make_shop("8"),
            make_shop(None),
            make_shop("ACCT-7"),
        ],
        "lines": [
            make_rebate_line(1, "7.0"),
            make_rebate_line(2, "9"),
            make_rebate_line(3, None),
            make_rebate_line(4, "ACCT-7"),
        ],
    }
    matched = result(
        cleaning.matched_activity, "affiliate_id", "line_no", "transaction_id", **tables
    )
    assert matched == {(7, 0, "T1"), (7, 1, "T1")}
    never_active = result(
        cleaning.never_active_affiliates, "line_no", "affiliate_id", **tables
    )
    assert never_active == {(2, 8), (3, None), (4, None)}


def test_outlier_flags_and_their_counts_need_four_shops_and_more_than_the_fence(result):
    # The quartiles of 1, 2, 3, 4 and a greater value are 2 and 4, so the upper fence is 7.
    lines = [
        *make_monthly_lines("1", 1, 1, 1),
        *make_monthly_lines("2", 2, 2, 1),
        *make_monthly_lines("3", 3, 3),
        *make_monthly_lines("4", 4, 4),
    ]
    lines += [
        *make_monthly_lines("5", 7, "7.01", 900),
        *[make_rebate_line(9, None)] * 3,
    ]
    shops = [
        make_shop("5", program_tier="6"),
        make_shop("5"),
        make_shop("4", program_tier="5"),
        make_shop(None),
    ]
    tables = {"lines": lines, "shops": shops}
    columns = "affiliate_id", "rebate_month", "is_volume_outlier", "bad_data_flag"
    flags = result(monitoring.propagate_outlier_flags, *columns, **tables)
    assert {row for row in flags if row[2] or row[3]} == {
        (5, "2024-02", True, True),
        (None, "2024-01", False, True),
    }
    assert dict(result(monitoring.quality_counts, **tables)) == {
        "partner_null_keys": 0,
        "partner_duplicates_removed": 0,
        "affiliate_null_keys": 1,
        "affiliate_duplicates_removed": 1,
        "rebate_duplicates_removed": 2,
        "rebate_flagged_rows": 3,
        "flagged_after_outliers": 2,
        "volume_outliers": 1,
        "silent_shops": 2,
        "unmapped_tier_rows": 3,
    }


def test_the_worklist_has_each_kind_of_finding_and_no_sound_shop(result):
    lines = [
        *make_monthly_lines("1", 100, 30),
        *make_monthly_lines("2", 100, 25),
        *make_monthly_lines("3", 100),
        *make_monthly_lines("9", None, 5),
    ]
    lines += [make_rebate_line(8, "5", amount="-1", rebate_date=None)]
    columns = (
        "affiliate_id",
        "on_roster",
        "flagged_lines",
        "activity_status",
        "decline_pct",
    )
    assert result(
        follow_up.shop_anomaly_detail,
        *columns,
        lines=lines,
        shops=[make_shop(n) for n in "1235"],
    ) == {
        (2, True, 0, None, 75.0),
        (3, True, 0, "Dormant", None),
        (5, True, 1, "Never Active", None),
        (9, False, 0, None, None),
    }


def test_a_backtested_alert_recovers_at_exactly_thirty_percent(result):
    lines = [
        *make_monthly_lines("1", 100, 30),
        *make_monthly_lines("2", 100, 29, 30),
        *make_monthly_lines("3", 100, 29, "29.99"),
    ]
    lines += [
        *make_monthly_lines("4", 100, 1, None, 90),
        *make_monthly_lines("5", 100, None, None, 1),
    ]
    assert result(
        follow_up.decline_backtest,
        "affiliate_id",
        "rebate_month",
        "outcome",
        lines=lines,
    ) == {
        (2, "2024-02", "recovered"),
        (3, "2024-02", "still_low"),
        (4, "2024-02", "silent"),
        (5, "2024-04", "pending"),
    }


def test_a_feed_is_suspected_only_above_half_and_ties_go_to_the_least_supplier(result):
    history = [("1", "7"), ("1", "8"), ("2", "7"), ("2", "8"), ("2", "8")]
    lines = [
        make_rebate_line(n, shop_id, partner=partner)
        for n, (shop_id, partner) in enumerate(history)
    ]
    lines += [make_rebate_line(n, "3", "2024-02") for n in (8, 9)]
    assert result(
        follow_up.alerts_explained_by_feeds,
        lines=lines,
        shops=[make_shop("1"), make_shop("2")],
    ) == {
        (1, "dormant", 2, 1, 1 / 2, 7, False),
        (2, "dormant", 3, 2, 2 / 3, 8, True),
    }


def test_three_peers_are_too_few_and_four_are_enough(result):
    states = ["TX", "tx", "TX", "TX", "NM", "NM", "NM", "TX", "NM"]
    shops = [make_shop(str(n), state=state) for n, state in enumerate(states, 1)]
    lines = [make_rebate_line(n, str(n), amount=10 * n) for n in range(1, 8)]
    assert result(follow_up.unrecovered_rebate_estimate, lines=lines, shops=shops) == {
        (8, "Never Active", "tier_state", 4, 25.0),
        (9, "Never Active", "network", 7, 40.0),
    }


def test_a_claim_needs_more_than_a_cent_and_a_positive_balance(result):
    paid = [
        ("1", "4.99"),
        ("2", "4.98"),
        ("3", "4"),
        ("3", "6"),
        ("5", "3"),
        ("4", "3"),
        (None, "1"),
    ]
    lines = [
        make_rebate_line(n, shop_id, amount=amount, gross_sales="100")
        for n, (shop_id, amount) in enumerate(paid)
    ]
    claims = result(
        follow_up.underpayment_claims,
        "affiliate_id",
        "gap_total",
        "claim_rank",
        lines=lines,
    )
    assert claims == {(4, 2, 1), (5, 2, 2), (2, Decimal("0.02"), 3)}


def test_effective_rates_count_only_positive_amounts_and_sales(result):
    priced = [("25", "100"), ("150", "300"), ("0", "100"), ("5", "0"), ("5", None)]
    lines = [
        make_rebate_line(n, amount=amount, gross_sales=sales)
        for n, (amount, sales) in enumerate(priced)
    ]
    lines += [make_rebate_line(9, "2", amount="50", gross_sales="100")]
    assert result(
        follow_up.effective_rebate_rates,
        lines=lines,
        shops=[make_shop("1", program_tier="3")],
    ) == {
        (7, "2024-01", 3, 2, 0.1, 0.4375, 0.375),
        (7, "2024-01", None, 1, 0.05, 0.5, 0.5),
    }


def test_months_are_missing_from_a_supplier_s_first_to_the_latest(result):
    lines = [
        *make_monthly_lines("1", 10, None, 30),
        make_rebate_line(8, month="2024-04", partner="8"),
        make_rebate_line(9, partner=None),
    ]
    assert result(follow_up.missing_feed_months, lines=lines) == {
        (7, "2024-02", "2024-01", "2024-03", 1.0, 20.0),
        (7, "2024-04", "2024-03", None, 1.0, 20.0),
    }


def test_an_owner_sums_its_shops_and_an_unlisted_shop_owns_itself(result):
    shops = [make_shop(n, parent_id="90.0") for n in "123"]
    lines = [
        make_rebate_line(1, "1"),
        make_rebate_line(2, "1"),
        make_rebate_line(3, "2", amount="5"),
        make_rebate_line(4, "4"),
        make_rebate_line(5, None),
    ]
    columns = "unified_parent_id", "transaction_count", "total_rebate_amount"
    assert result(
        follow_up.parent_monthly_summary, *columns, lines=lines, shops=shops
    ) == {(90, 3, 25), (4, 1, 10)}


def test_a_line_is_late_after_thirty_days_and_its_first_copy_is_no_repeat(result):
    arrivals = [(1, "2024-01-05"), (1, "2024-02-04"), (2, "2024-02-05")]
    lines = [
        make_rebate_line(number, received_at=f"{day} 23:00:00")
        for number, day in arrivals
    ]
    assert result(
        follow_up.partner_quality_scorecard,
        lines=[*lines, make_rebate_line(3, partner=None, rebate_date=None)],
    ) == {
        ("7", "2024-01", 1, 0, 0, 0, 0.0, 0),
        ("7", "2024-02", 2, 0, 1, 1, 30.5, 31),
        (None, "2024-01", 1, 1, 0, 0, None, None),
    }


def test_the_four_meanings_of_silent(result):
    loads = [
        load(1, 1),
        load(2, 2),
        load(3, 2, amount="0.004"),
        load(4, 3, "2023-12-31", None),
        load(5, 1, memo=None),
    ]
    assert result(
        marts.silent_shop_definitions,
        loads=loads,
        shops=[make_shop(n) for n in (1, 2, 3, 4, 4, None)],
    ) == {
        ("1", 2, 0, False, False, False, False),
        ("2", 2, 1, False, False, True, False),
        ("3", 1, 1, False, True, True, True),
        ("4", 0, 0, True, True, False, False),
    }


def test_the_bridge_books_a_superseded_line_in_its_own_month(result):
    loads = [
        load(1),
        load(1, day="2024-02-01"),
        load(2, amount="-1", memo=None),
        load(3, day=None, amount="0.005"),
    ]
    assert result(marts.payout_bridge, loads=loads) == {
        ("2024-01", "superseded", 1, 10),
        ("2024-02", "payout", 1, 10),
        ("2024-01", "negative_amount", 1, -1),
        (None, "payout", 1, Decimal("0.01")),
    }


def test_a_purchase_is_reversed_once_nothing_is_left(result):
    amounts = [(1, "10"), (1, "-10"), (2, "10"), (2, "-9.99"), (3, "-1")]
    loads = [
        *(load(number, amount=amount) for number, amount in amounts),
        load(4, transaction_id=None),
    ]
    columns = (
        "transaction_id",
        "program_count",
        "credited",
        "net_amount",
        "fully_reversed",
    )
    assert result(marts.rebate_decomposition, *columns, loads=loads) == {
        ("T1", 1, 10, 0, True),
        ("T2", 1, 10, Decimal("0.01"), False),
        ("T3", 0, 0, -1, False),
    }


def test_a_contested_claim_goes_to_the_latest_line_and_then_the_least_id_as_text(
    result,
):
    day, later = date(2024, 1, 5), date(2024, 1, 6)
    loads = [
        load(1, 9, memo=None),
        load(1, 10, memo=None),
        load(2, 1),
        load(2, 2),
        load(2, None, later),
    ]
    loads += [load(3, 1), load(3, 1), load(3, None)]
    columns = "transaction_id", "affiliate_id", "last_date", "shop_count", "is_credited"
    assert result(marts.conflicting_claims, *columns, loads=loads) == {
        ("T1", "10", day, 2, True),
        ("T1", "9", day, 2, False),
        ("T2", "1", day, 2, False),
        ("T2", "2", day, 2, False),
    }


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_tied_shops_are_ordered_as_text_whatever_their_type(spark, id_type):
    ids = [0, 1, 9, 10, 100, -1, -10, -2, 2**63 - 1, -(2**63), None]
    pairs = list(combinations(ids, 2))
    loads = [
        load(number, shop_id) for number, pair in enumerate(pairs) for shop_id in pair
    ]
    source = make_df(
        spark,
        SCHEMAS["source_rebates"].replace(
            "affiliate_id bigint", f"affiliate_id {id_type}"
        ),
        loads,
    )
    expected = {
        f"T{n}": min(str(own) for own in pair if own is not None)
        for n, pair in enumerate(pairs)
    }
    assert (
        dict(
            collect_rows(
                int_rebates(stg_transactions(source)), "transaction_id", "affiliate_id"
            )
        )
        == expected
    )
