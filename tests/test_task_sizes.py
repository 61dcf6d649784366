"""Tests that large tables use more partitions than the session's initial setting. All test data is synthetic."""

import re
from unittest.mock import patch

import pytest

from tallyback.queries import cleaning, estimates, follow_up, marts, upkeep
from tallyback.sources.tables import read_table
from tallyback.sources.versioned import VersionedTable
from tallyback.streaming import payouts
from tallyback.streaming.runtime import StreamTarget, read_landing
from tallyback.workspace import TASK_BYTES_SETTING, get_split_size
from tests.support import (
    collect_multiset,
    make_rebate_line,
    load,
    plan_of,
    write_tables,
)

LINE_COUNT = 2000


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write rebate tables in which each row has a duplicate ingested one month later."""
    ingestion_times = ("2024-02-01 08:00:00", "2024-03-01 08:00:00")
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        bronze_rebates=[
            make_rebate_line(n, received_at=ts)
            for ts in ingestion_times
            for n in range(LINE_COUNT)
        ],
        source_rebates=[
            load(n, loaded_at=ts) for ts in ingestion_times for n in range(LINE_COUNT)
        ],
    )


@pytest.fixture
def narrow(spark):
    """Return a session with one shuffle partition and a task size that splits ``ledger`` into several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(TASK_BYTES_SETTING, "8k")
    return session


def test_session_tuning_applies_only_to_large_tables_and_never_increases_task_size(
    spark, narrow, ledger
):
    default_session = spark.newSession()
    original_conf = default_session.conf.getAll
    read_table(default_session, ledger, "source_rebates")
    assert default_session.conf.getAll == original_conf
    read_table(narrow, ledger, "source_rebates")
    assert get_split_size(narrow) == 8192
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    narrow.conf.set("spark.sql.shuffle.partitions", "500")
    read_table(narrow, ledger, "source_rebates")
    assert (
        get_split_size(narrow),
        narrow.conf.get("spark.sql.shuffle.partitions"),
    ) == (1024, "500")


def test_merged_claims_bucket_count_scales_with_input_size(narrow, ledger):
    claims_df = upkeep.merge_rebate_loads(narrow, ledger)
    assert collect_multiset(claims_df, "times_seen") == {(2,): LINE_COUNT}
    assert (
        max(
            int(path.split("/")[-2].rpartition("-")[2])
            for path in claims_df.inputFiles()
        )
        > 1
    )


def test_payout_stream_partition_count_scales_with_backlog(
    spark, narrow, ledger, tmp_path
):
    read_table(spark, ledger, "source_rebates").write.parquet(f"{tmp_path}/landing")
    target = StreamTarget(narrow, f"{tmp_path}/output")
    stream_df = read_landing(narrow, f"{tmp_path}/landing", "source_rebates")
    payouts.start_payout_stream(stream_df, target).awaitTermination()
    assert collect_multiset(payouts.payout_table(target).read(), "rebate_amount") == {
        (10,): LINE_COUNT
    }
    assert len(list(tmp_path.glob("output/progress/state/0/[0-9]*"))) > 1
    assert get_split_size(narrow) == 8192


def test_read_landing_accepts_glob_with_no_matches(narrow, tmp_path):
    assert read_landing(narrow, f"{tmp_path}/day-*", "source_rebates").isStreaming


@pytest.mark.parametrize("task_bytes", ["16m", "16"])
def test_read_after_upserts_does_not_aggregate_or_shuffle(narrow, tmp_path, task_bytes):
    narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    narrow.conf.set(TASK_BYTES_SETTING, task_bytes)
    table = VersionedTable(
        narrow,
        str(tmp_path),
        "key int, value int",
        ["key"],
        bucketed=True,
        bucket_count=2,
    )
    for version, row_count in enumerate([60, 30, 10]):
        table.upsert(
            version,
            narrow.range(row_count).selectExpr(
                "nullif(int(id), 0) AS key", f"{version} AS value"
            ),
        )
    assert collect_multiset(table.read(), "value") == {(0,): 30, (1,): 20, (2,): 10}
    assert not re.search("HashAggregate|Exchange", plan_of(table.read()))


def test_rebate_decomposition_uses_multiple_partitions(narrow, ledger):
    purchases_df = marts.rebate_decomposition(narrow, ledger)
    assert collect_multiset(purchases_df, "line_count", "credited") == {
        (1, 10): LINE_COUNT
    }
    assert purchases_df.rdd.getNumPartitions() > 1


def test_rebate_decomposition_uses_more_shuffle_partitions_than_claims(narrow, ledger):
    marts.int_rebates(narrow, ledger)
    claim_partitions = int(narrow.conf.get("spark.sql.shuffle.partitions"))
    plan = plan_of(marts.rebate_decomposition(narrow, ledger))
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)))
        >= 2 * claim_partitions - 1
        > claim_partitions
    )


def test_rebate_decomposition_derives_net_amount_without_extra_aggregate(
    spark, tmp_path
):
    source_rows = [
        load(1, amount=amount) for amount in ("10", "2.5", "-4", "0", None)
    ] + [load(2, amount=None)]
    purchases_df = marts.rebate_decomposition(
        spark, write_tables(tmp_path, source_rebates=source_rows)
    )
    assert plan_of(purchases_df).count("partial_sum(") == 2
    assert collect_multiset(purchases_df, "credited", "returned", "net_amount") == {
        (12.5, -4, 8.5): 1,
        (0, 0, 0): 1,
    }


def test_scorecard_duplicate_detection_uses_multiple_partitions(narrow, ledger):
    scorecard_df = follow_up.partner_quality_scorecard(narrow, ledger)
    assert re.search(
        r"hashpartitioning\(transaction_id.*, (?!1\))\d+\)", plan_of(scorecard_df)
    )
    assert collect_multiset(scorecard_df, "received_month", "repeated_rows") == {
        ("2024-02", 0): 1,
        ("2024-03", LINE_COUNT): 1,
    }


def test_summary_restatement_scales_silver_bucket_count_with_input_size(
    narrow, ledger, tmp_path
):
    with patch.object(upkeep, "new_folder", return_value=str(tmp_path)):
        assert upkeep.restate_monthly_summary(narrow, ledger).isEmpty()
    assert len(list(tmp_path.glob("silver_rebate/0-snapshot-*/part-*"))) > 1


@pytest.mark.parametrize(
    "query",
    [
        cleaning.silver_rebate,
        cleaning.standardize_rebate,
        estimates.gross_sales_imputation,
        estimates.rebate_anomaly_scores,
    ],
)
def test_deduplication_uses_multiple_partitions(narrow, ledger, query):
    lines_df = query(narrow, ledger)
    assert collect_multiset(lines_df, "net_amount") == {(10,): LINE_COUNT}
    assert len(collect_multiset(lines_df.selectExpr("spark_partition_id()"))) > 1
