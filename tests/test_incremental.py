"""Tests for incremental tables under replays, interrupted writes and late-arriving data."""

from collections import Counter
from datetime import datetime
from itertools import pairwise
from unittest.mock import patch

import pytest

from tallyback.incremental.claims import ClaimStore
from tallyback.incremental.monthly_summary import SummaryStore
from tallyback.incremental.roster import RosterStore
from tallyback.incremental.silent_cases import SilentCaseStore
from tallyback.incremental.tier_history import TierHistory
from tallyback.plans import gold
from tallyback.plans.silver import CheckedLines
from tallyback.queries import monitoring, upkeep
from tallyback.queries.inputs import (
    active_months,
    load_cleaned_partners,
    standard_roster,
)
from tallyback.sources.tables import SCHEMAS, read_table
from tallyback.sources.versioned import VersionedTable
from tallyback.workspace import TASK_BYTES_SETTING
from tests.support import collect_multiset, make_df, load, plan_of, collect_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_upserts_replace_by_key_and_survive_compaction(either_spark, tmp_path):
    spark, expected = either_spark, {}
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True, compact_after=2
    )
    assert collect_rows(table.read()) == []
    batches = [
        {1: "a", None: "b", 2: "c"},
        {1: "d"},
        {None: None},
        {3: "e"},
        {},
        {3: "f"},
    ]
    for version, changes in enumerate(batches):
        assert table.upsert(version, make_df(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected |= changes
        assert collect_multiset(table.read()) == Counter(expected.items())
    assert not table.upsert(1, make_df(spark, KEY_VALUE_SCHEMA, [(1, "replayed")]))
    assert dict(collect_rows(table.read(as_of=1))) == {1: "d", None: "b", 2: "c"}
    assert dict(
        collect_rows(table.read(only=make_df(spark, "key int", [(None,), (3,), (3,)])))
    ) == {None: None, 3: "f"}
    scanned_versions = {
        file.split("/")[-2].rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert scanned_versions == {"4-snapshot", "5-changes"}


def test_bucketed_history_is_not_shuffled(large_spark, tmp_path):
    table = VersionedTable(
        large_spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True
    )
    table.upsert(
        0, large_spark.range(5000).selectExpr("int(id) AS key", "'old' AS value")
    )
    batch_df = make_df(large_spark, KEY_VALUE_SCHEMA, [(7, "new"), (None, "new")])
    lookup_df = table.read(only=batch_df)
    table.upsert(1, batch_df)
    for plan in map(plan_of, (lookup_df, table.read())):
        plan_above_scan = plan[: plan.index("FileScan")]
        assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
    assert collect_rows(lookup_df) == [(7, "old")]
    assert collect_multiset(table.read(), "value") == {("old",): 4999, ("new",): 2}
    assert large_spark.catalog.listTables(pattern="tallyback_*") == []


@pytest.mark.parametrize("insert_only", [False, True])
def test_large_and_small_versions_are_read_together(
    spark, large_spark, tmp_path, insert_only
):
    expected = {}
    for version, session in enumerate([large_spark, spark, large_spark, spark]):
        changes = (
            {version + 1: "own"}
            if insert_only
            else {version + 1: "own", None: str(version)}
        )
        table = VersionedTable(
            session,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            bucketed=True,
            insert_only=insert_only,
        )
        table.upsert(version, make_df(session, KEY_VALUE_SCHEMA, changes.items()))
        expected |= changes
        assert collect_multiset(table.read()) == Counter(expected.items())
    assert collect_rows(table.read(only=make_df(spark, "key int", [(2,)]))) == [
        (2, "own")
    ]
    assert table.changes_after(0).filter("key IS NOT NULL").count() == 3


def test_large_versions_are_merged_without_shuffle(large_spark, tmp_path):
    table = VersionedTable(
        large_spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True
    )
    for version, row_count in enumerate([300, 200, 100]):
        table.upsert(
            version,
            large_spark.range(row_count).selectExpr(
                "int(id) AS key", f"'{version}' AS value"
            ),
        )
    assert "Exchange" not in plan_of(table.read())
    assert collect_multiset(table.read(), "value") == {
        ("0",): 100,
        ("1",): 100,
        ("2",): 100,
    }


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(3, make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    uncommitted_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "half"), (9, "half")])
    writer_without_marker = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/4-changes-0")
    assert collect_rows(table.read()) == [(1, "a")]
    table.upsert(4, make_df(spark, KEY_VALUE_SCHEMA, [(1, "b")]))
    assert collect_rows(table.read()) == [(1, "b")]
    with pytest.raises(ValueError, match="older"):
        table.upsert(2, make_df(spark, KEY_VALUE_SCHEMA, []))


def test_stale_or_replayed_load_does_not_overwrite_claims(spark, tmp_path):
    batches = [
        [load(1, 1, "2024-02-01"), load(2, 1, memo=None)],
        [
            load(1, 2, "2024-01-01", loaded_at="2024-03-01"),
            load(2, 3, "2024-02-01", memo=None),
            load(3, 4),
        ],
    ]
    for batch_id in (0, 1, 1, 0):
        ClaimStore(spark, str(tmp_path)).merge(
            make_df(spark, SCHEMAS["source_rebates"], batches[batch_id]), batch_id
        )
    claims_df = ClaimStore(spark, str(tmp_path)).read().orderBy("transaction_id")
    assert collect_rows(claims_df, "affiliate_id", "times_seen") == [
        ("1", 2),
        ("3", 2),
        ("4", 1),
    ]
    assert collect_rows(claims_df, "last_loaded_at")[0] == (datetime(2024, 3, 1),)


def test_restated_summary_matches_full_rebuild_after_interruption_and_replay(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "bronze_rebates")
    partners_df = load_cleaned_partners(spark, awkward_dir)
    roster_df = standard_roster(spark, awkward_dir)
    store = SummaryStore(spark, str(tmp_path))
    first_batch, second_batch, third_batch = (
        CheckedLines(raw_df.filter(f"month(received_at) IN {months}"), partners_df)
        for months in [(1, 2), (5, 6), (3, 4)]
    )
    store.apply(first_batch, roster_df)
    with patch.object(gold, "shop_months", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        store.apply(second_batch, roster_df)
    version = store.apply(third_batch, roster_df)
    assert collect_multiset(store.read()) == collect_multiset(
        monitoring.affiliate_monthly_summary(spark, awkward_dir)
    )

    files_before_replay = set(tmp_path.rglob("*"))
    assert store.apply(second_batch, roster_df) == version
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert store.restatements(since=version).isEmpty()


def test_roster_upsert_updates_only_provided_columns_regardless_of_file_order(
    spark, tmp_path
):
    schema = "affiliate_id bigint, affiliate_name string, parent_id bigint, state string, program_tier bigint"
    store = RosterStore(spark, str(tmp_path))
    store.start(
        make_df(spark, schema, [(1, "Alder", 9, "TX", 1), (2, "Birch", None, "OH", 2)])
    )
    older = (
        2,
        "affiliate",
        "a.csv",
        "2024-01-01",
        "id,state,parent\n1,CO,\n2,MI,\n3,PA,9\n",
    )
    newer = (1, "affiliate", "b.csv", "2024-02-01", "id,state\n2,IL\n2,OH\n")
    for delivery in (newer, older, newer, older):
        store.apply(make_df(spark, SCHEMAS["feed_files"], [delivery]))
    assert sorted(collect_rows(store.compared_with_start())) == [
        (1, "Alder", None, "CO", 1, "updated"),
        (2, "Birch", None, "OH", 2, "unchanged"),
        (3, None, 9, "PA", None, "inserted"),
    ]


def test_cases_from_mid_month_batches_match_full_rebuild(spark, sample_dir, tmp_path):
    store = SilentCaseStore(spark, f"{tmp_path}/cases")
    raw_df = read_table(spark, sample_dir, "bronze_rebates")
    for start, end in pairwise(
        ["2000-01-01", "2025-06-15", "2025-06-22", "2030-01-01"]
    ):
        batch_df = raw_df.filter(f"received_at >= '{start}' AND received_at < '{end}'")
        batch_df.write.parquet(f"{tmp_path}/{start}/bronze_rebates.parquet")
        activity_df = active_months(spark, f"{tmp_path}/{start}")
        store.catch_up(
            activity_df,
            standard_roster(spark, sample_dir),
            gold.latest_month(activity_df),
        )
    assert collect_multiset(store.read()) == collect_multiset(
        upkeep.silent_shop_cases(spark, sample_dir)
    )


def test_late_arriving_line_splits_or_removes_existing_case(spark, tmp_path):
    store = SilentCaseStore(spark, str(tmp_path))
    roster_df = make_df(spark, "affiliate_id bigint", [(1,)])

    def apply_and_get_cases(*months: str) -> list[tuple]:
        activity_df = make_df(
            spark,
            "affiliate_id bigint, rebate_month string",
            [(1, month) for month in months],
        )
        store.catch_up(activity_df, roster_df, max(months))
        return sorted(
            collect_rows(
                store.read(), "opened_month", "resolved_month", "silent_months"
            )
        )

    assert apply_and_get_cases("2024-01", "2024-05") == [("2024-02", "2024-05", 3)]
    assert apply_and_get_cases("2024-03") == [
        ("2024-02", "2024-03", 1),
        ("2024-04", "2024-05", 1),
    ]
    assert (
        apply_and_get_cases("2024-02")
        == apply_and_get_cases("2024-02")
        == [("2024-04", "2024-05", 1)]
    )
    assert store.versions() == [0, 1, 2]


def test_reconciliation_uses_point_in_time_tier_regardless_of_delivery_order(
    spark, tmp_path
):
    def make_feed_files(*deliveries: tuple[int, str]):
        rows = [
            (month, "affiliate", "f", datetime(2024, month, 1), body)
            for month, body in deliveries
        ]
        return make_df(spark, SCHEMAS["feed_files"], rows)

    history = TierHistory(spark, str(tmp_path))
    history.start(
        make_df(spark, "affiliate_id bigint, program_tier bigint", [(1, 1), (None, 2)])
    )
    newer_df = make_feed_files(
        (4, "id,program_tier\n1,1\n"), (5, "id,state\n1,TX\n2,TX\n")
    )
    for delivery_df in (
        newer_df,
        make_feed_files((2, "id,program_tier\n1,5\n1,3\n")),
        newer_df,
    ):
        history.apply(delivery_df)
    schema = "affiliate_id bigint, rebate_date timestamp_ntz, gross_sales decimal(28,8), net_amount decimal(28,8)"
    february = datetime(2024, 2, 1)
    april = datetime(2024, 4, 1)
    lines_df = make_df(
        spark,
        schema,
        [
            (1, day, 100, 5)
            for day in (datetime(2024, 1, 31), february, february, april, None)
        ],
    )
    assert set(collect_rows(history.reconcile(lines_df))) == {
        (1, None, february, 1, 1, 5, 5, 0),
        (1, february, april, 3, 2, 20, 10, 10),
        (1, april, None, 1, 1, 5, 5, 0),
        (2, None, None, None, 0, 0, 0, 0),
    }


@pytest.mark.parametrize(
    ("task_bytes", "join"), [("16m", "ShuffledHashJoin"), ("16", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_batch_exceeds_task_size_limit(
    spark, tmp_path, task_bytes, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_BYTES_SETTING, task_bytes)
    table = VersionedTable(
        session, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucketed=True
    )
    table.upsert(
        0, session.range(500).selectExpr("nullif(int(id), 0) AS key", "'old' AS value")
    )
    table.upsert(
        1, make_df(session, KEY_VALUE_SCHEMA, [(7, "new"), (None, "new"), (900, "new")])
    )
    lookup_df = table.read(as_of=0, only=table.changes_after(0))
    full_df = table.read()
    assert join in plan_of(lookup_df) and join in plan_of(full_df)
    assert collect_multiset(lookup_df) == {(7, "old"): 1, (None, "old"): 1}
    assert collect_multiset(full_df, "value") == {("old",): 498, ("new",): 3}
