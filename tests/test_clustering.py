"""Tests that output files are clustered and sorted for downstream steps. All rows are synthetic."""

from collections import Counter
from unittest.mock import patch

import pytest

from tallyback.jobs import monitoring
from tallyback.sources.tables import bronze_tables
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_rebate_line,
    collect_rows,
    write_tables,
)

SHOPS, MONTHS, HOT_LINES = 200, 6, 1200


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="module")
def silver_dir(session, tmp_path_factory):
    """Build silver from one line per shop per month plus as many with a null shop ID, all duplicated."""
    base_dir = tmp_path_factory.mktemp("clustered")
    shop_ids = [str(shop_id) for shop_id in range(SHOPS) for _ in range(MONTHS)] + [
        None
    ] * HOT_LINES
    lines = [
        make_rebate_line(n, shop_id, f"2024-0{n % MONTHS + 1}")
        for n, shop_id in enumerate(shop_ids)
    ]
    bronze = bronze_tables(
        session, write_tables(base_dir / "bronze", bronze_rebates=lines * 2)
    )
    monitoring.store_silver(session, bronze, str(base_dir / "silver"), RUN_TIME)
    return str(base_dir / "silver")


def test_gold_clusters_monthly_rows_by_shop_except_for_hot_keys(
    session, silver_dir, tmp_path
):
    with patch.object(
        monitoring.gold, "decline_flags", wraps=monitoring.gold.decline_flags
    ) as decline_flags_spy:
        gold_run = monitoring.run_gold(session, silver_dir, str(tmp_path), RUN_TIME)
    monthly_df = decline_flags_spy.call_args.args[0]
    files_per_shop = Counter(
        shop_id
        for shop_id, _ in collect_multiset(
            monthly_df.selectExpr("affiliate_id", "input_file_name()")
        )
    )
    assert files_per_shop.pop(None) > 1
    # A few shops may hash to the same bucket as the hot key.
    assert Counter(files_per_shop.values())[1] >= SHOPS - 5
    assert collect_multiset(monthly_df, "transaction_count") == {
        (1,): SHOPS * MONTHS,
        (HOT_LINES // MONTHS,): MONTHS,
    }
    assert collect_rows(gold_run.warnings) == [
        ("no_gross_sales", "gross_sales", SHOPS * MONTHS + HOT_LINES)
    ]


def test_each_silver_file_is_sorted_by_date(session, silver_dir):
    files = session.read.parquet(f"{silver_dir}/silver_rebate").inputFiles()
    rows_per_file = [
        collect_rows(session.read.parquet(file), "rebate_date", "transaction_id")
        for file in files
    ]
    assert all(rows == sorted(rows) for rows in rows_per_file)
    assert sum(map(len, rows_per_file)) == SHOPS * MONTHS + HOT_LINES
