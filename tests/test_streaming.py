"""Tests that streaming results match batch results regardless of arrival order, restarts and batch replays."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyback.plans.silver import silver_partner
from tallyback.queries import cleaning, marts
from tallyback.queries.monitoring import partner_feed_health
from tallyback.sources.tables import SCHEMAS, read_table
from tallyback.sources.versioned import VersionedTable
from tallyback.streaming import monitoring, payouts, spells
from tallyback.streaming.runtime import StreamTarget, read_landing
from tests.awkward import generate_edge_case_tables
from tests.support import (
    arrow_table,
    collect_multiset,
    make_rebate_line,
    load,
    collect_rows,
)


class StreamHarness:
    """Write files to a landing folder and restart the streaming query on each call to ``deliver``."""

    def __init__(self, spark, folder: Path, table: str, start_stream):
        self.folder = folder / "landing"
        self.table = table
        self.start = start_stream
        self.folder.mkdir()
        self.target = StreamTarget(spark, str(folder / "output"))
        self.numbers = itertools.count()

    def deliver(self, *batches: list) -> StreamTarget:
        for rows in batches:
            pq.write_table(
                arrow_table(SCHEMAS[self.table], rows),
                self.folder / f"{next(self.numbers)}.parquet",
            )
        stream_df = read_landing(
            self.target.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.start(stream_df, target=self.target).awaitTermination()
        return self.target

    def deliver_awkward_table(self) -> StreamTarget:
        rows = generate_edge_case_tables()[self.table]
        random.Random(7).shuffle(rows)
        self.deliver(rows[:900], [])
        return self.deliver(rows[900:1000], rows[1000:])


@pytest.fixture
def raw_landing(spark, awkward_dir, tmp_path):
    partners_df = silver_partner(read_table(spark, awkward_dir, "bronze_partners"))
    return lambda start_stream: StreamHarness(
        spark, tmp_path, "bronze_rebates", partial(start_stream, partners=partners_df)
    )


def test_silver_stream(spark, awkward_dir, raw_landing):
    target = raw_landing(monitoring.start_silver_stream).deliver_awkward_table()
    assert collect_multiset(target.read_appended()) == collect_multiset(
        cleaning.silver_rebate(spark, awkward_dir).drop("load_timestamp")
    )
    assert "RocksDB" in Path(target.folder, "progress/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_feed_health_stream(spark, awkward_dir, raw_landing):
    target = raw_landing(monitoring.start_feed_health_stream).deliver_awkward_table()
    assert collect_multiset(
        monitoring.feed_health_table(target).read()
    ) == collect_multiset(partner_feed_health(spark, awkward_dir))


def test_payout_stream(spark, awkward_dir, tmp_path):
    target = StreamHarness(
        spark, tmp_path, "source_rebates", payouts.start_payout_stream
    ).deliver_awkward_table()
    assert collect_multiset(payouts.payout_table(target).read()) == collect_multiset(
        marts.fact_rebate_payouts(spark, awkward_dir)
    )


def test_exception_rate_stream(large_spark, tmp_path):
    flags_by_window = defaultdict(list)
    for _, _, partner, _, memo, amount, loaded_at in generate_edge_case_tables()[
        "source_rebates"
    ]:
        week_start = datetime.fromordinal(loaded_at.toordinal() - loaded_at.weekday())
        for week_offset in range(4):
            is_exception = None in (partner, memo, amount) or Decimal(amount) < Decimal(
                "0.005"
            )
            flags_by_window[partner, week_start - timedelta(weeks=week_offset)].append(
                is_exception
            )
    harness = StreamHarness(
        large_spark, tmp_path, "source_rebates", payouts.start_exception_rate_stream
    )
    assert collect_multiset(
        payouts.exception_rate_table(harness.deliver_awkward_table()).read()
    ) == Counter(
        (
            partner,
            start,
            start + timedelta(days=28),
            len(flags),
            sum(flags),
            100 * sum(flags) / len(flags),
        )
        for (partner, start), flags in flags_by_window.items()
    )


def test_crash_between_upsert_and_checkpoint_commit_does_not_double_count(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, "source_rebates", payouts.start_exception_rate_stream
    )
    harness.deliver([load(1)])
    original_upsert = VersionedTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise InterruptedError

    with patch.object(VersionedTable, "upsert", upsert_then_crash), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver([load(2), load(3, amount="0")])
    rates_df = payouts.exception_rate_table(harness.deliver([load(4)])).read()
    assert collect_multiset(rates_df, "row_count", "exception_rate") == {(4, 25.0): 4}


@pytest.mark.parametrize("stored_first", [False, True])
@pytest.mark.parametrize("stream", ["silver", "feed-health"])
def test_batch_replay_does_not_lose_or_duplicate_rows(
    raw_landing, stream, stored_first
):
    start_stream, sink_class, method_name = {
        "silver": (monitoring.start_silver_stream, StreamTarget, "append_batch"),
        "feed-health": (monitoring.start_feed_health_stream, VersionedTable, "replace"),
    }[stream]
    harness = raw_landing(start_stream)
    original_write = getattr(sink_class, method_name)

    def simulate_crash(*args):
        if stored_first:
            original_write(*args)
        raise InterruptedError

    harness.deliver([make_rebate_line(1), make_rebate_line(1)])
    with patch.object(sink_class, method_name, simulate_crash), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver([make_rebate_line(1), make_rebate_line(2, shop="2")])
    target = harness.deliver([make_rebate_line(2, shop="2"), make_rebate_line(3)])
    if stream == "silver":
        assert sorted(collect_rows(target.read_appended(), "transaction_id")) == [
            ("T1",),
            ("T2",),
            ("T3",),
        ]
    else:
        metric_columns = (
            "transaction_count",
            "total_rebate_amount",
            "distinct_affiliate_count",
        )
        assert collect_rows(
            monitoring.feed_health_table(target).read(), *metric_columns
        ) == [(3, 30, 2)]


def test_stream_deduplication_uses_partial_aggregation_before_shuffle(
    spark, raw_landing, capsys
):
    harness = raw_landing(monitoring.start_silver_stream)
    pq.write_table(
        arrow_table(SCHEMAS[harness.table], [make_rebate_line(1)] * 500),
        harness.folder / "copies.parquet",
    )
    query = harness.start(
        read_landing(spark, str(harness.folder), harness.table), target=harness.target
    )
    query.awaitTermination()
    query.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Aggregate.*partial_", capsys.readouterr().out
    )
    assert harness.target.read_appended().count() == 1


def test_state_store_uses_single_null_safe_key_column(spark, raw_landing):
    harness = raw_landing(monitoring.start_silver_stream)
    harness.deliver(
        [
            make_rebate_line(1, amount=None, memo=None),
            make_rebate_line(1, amount="$5.00"),
        ]
    )
    target = harness.deliver(
        [
            make_rebate_line(1, amount="5"),
            make_rebate_line(1, amount=None, memo=None),
            make_rebate_line(1, amount=None),
        ]
    )
    assert collect_multiset(target.read_appended(), "memo", "net_amount") == {
        (None, None): 1,
        ("Base", 5): 1,
        ("Base", None): 1,
    }
    state_df = spark.read.format("statestore").load(f"{target.folder}/progress")
    assert state_df.select("key.*").columns == ["line"]


def test_late_event_merges_two_activity_periods(spark, tmp_path):
    def day(offset: int) -> date:
        return date(2024, 1, 1) + timedelta(days=offset)

    harness = StreamHarness(
        spark, tmp_path, "source_rebates", spells.start_spell_stream
    )
    initial_rows = [load(0, 1, day(n)) for n in (0, 0, 30, 61)] + [
        load(0, 2, day(31)),
        load(0, None, day(900)),
        load(0, 3, None),
    ]
    assert sorted(
        collect_rows(spells.read_activity_periods(harness.deliver(initial_rows)))
    ) == [
        (1, day(0), day(30), 2, True),
        (1, day(61), day(61), 1, False),
        (2, day(31), day(31), 1, False),
    ]
    target = harness.deliver(
        [load(0, 1, day(45)), load(0, 1, day(30))], [load(0, 1, day(62), amount=None)]
    )
    assert sorted(collect_rows(spells.read_activity_periods(target))) == [
        (1, day(0), day(62), 5, False),
        (2, day(31), day(31), 1, True),
    ]
