"""End-to-end tests for the jobs that ingest CSV feeds. The malformed feeds are synthetic."""

import csv
import uuid
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyback.jobs import feeds, landing, monitoring
from tallyback.jobs.policy_impact import policy_impact
from tallyback.policy import Policy
from tallyback.sources.catalog import Warehouse
from tallyback.sources.csv_files import write_csv
from tallyback.sources.csv_records import MalformedCsvError
from tallyback.sources.layer import Layer
from tallyback.sources.tables import BRONZE_TABLES, SCHEMAS, read_table
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_df,
    make_rebate_line,
    collect_rows,
)

HEADER = "TransactionID,Affiliate ID,PartnerID,TranDate,NetAmount,PONumber\n"
CLEAN_FEEDS = {
    "bronze_partners": "Partner ID,Name\n7,First\n7.0,Second\n",
    "bronze_affiliates": "ID,CompanyName,Parent,sponsor-tier\n001,Alder,,3\n1,Later,,1\n2,Birch,9.0,2\n",
    "bronze_rebates": (
        HEADER
        + 'T1,1,7,1/5/2024,"$1,000",a\nT1,1,7,2024-01-05,1000,a\nT2,1,7,2024-02-05,10,b\n'
    ),
}
DIRTY_FEEDS = CLEAN_FEEDS | {
    "bronze_partners": CLEAN_FEEDS["bronze_partners"] + "N/A,Nameless\n",
    "bronze_rebates": CLEAN_FEEDS["bronze_rebates"] + "T3,1,8,someday,-4,c\n",
}


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("bronze", "silver", "gold")]


def deliver(feed_dir: str, csv_by_table: dict[str, str]) -> None:
    Path(feed_dir).mkdir(exist_ok=True)
    for name, text in csv_by_table.items():
        Path(feed_dir, f"{name}.csv").write_text(text, encoding="utf-8")


def read_exported_csv(export_dir: str) -> list[dict]:
    file_contents = (
        part_file.read_text(encoding="utf-8")
        for part_file in Path(export_dir).rglob("part-*.csv")
    )
    return [row for text in file_contents for row in csv.DictReader(text.splitlines())]


def test_nothing_is_written_if_a_feed_is_missing(spark, folders):
    deliver(folders[0], {"bronze_rebates": HEADER})
    with pytest.raises(FileNotFoundError, match="bronze_affiliates, bronze_partners"):
        monitoring.run_monitoring(spark, *folders, RUN_TIME)
    assert not any(Path(folder).exists() for folder in folders[1:])


def test_silver_preserves_file_order_precedence_and_is_unchanged_by_malformed_feed(
    spark, folders
):
    bronze_dir, silver_dir, _ = folders
    deliver(
        bronze_dir,
        CLEAN_FEEDS | {"bronze_affiliates": "id,name\n42,Zeta\n0042,Alpha\n"},
    )
    silver_tables = monitoring.run_silver(spark, bronze_dir, silver_dir, RUN_TIME)
    assert not any("line_no" in df.columns for df in silver_tables.values())
    assert collect_rows(
        monitoring.read_silver(spark, silver_dir).roster,
        "affiliate_id",
        "affiliate_name",
    ) == [(42, "Zeta")]

    files_before = sorted(Path(silver_dir).rglob("*"))
    deliver(bronze_dir, {"bronze_rebates": HEADER + "T9,1,7,2024-01-05,1,234.50,a\n"})
    with pytest.raises(
        MalformedCsvError, match="bronze_rebates.csv: a record has 7 fields, not 6"
    ):
        monitoring.run_silver(spark, bronze_dir, silver_dir, RUN_TIME)
    assert sorted(Path(silver_dir).rglob("*")) == files_before


def write_silver(
    spark, silver_dir: str, lines: list[dict], tiers_by_shop: dict[str, str | None]
) -> None:
    make_df(spark, SCHEMAS["bronze_rebates"], lines).write.parquet(
        f"{silver_dir}/silver_rebate"
    )
    make_df(
        spark, "affiliate_id string, program_tier string", tiers_by_shop.items()
    ).write.parquet(f"{silver_dir}/silver_affiliate")
    make_df(spark, "partner_id string", []).write.parquet(
        f"{silver_dir}/silver_partner"
    )


def test_deliveries_merge_with_silver_without_duplicates_and_report_warnings(
    spark, folders
):
    _, silver_dir, gold_dir = folders
    write_silver(
        spark,
        silver_dir,
        [make_rebate_line(1), make_rebate_line(2, "2")],
        {"1": "3", "2": None},
    )
    header = (
        "transaction_id,affiliate_id,partner_id,tran_date,memo,amount,rebate_date\n"
    )
    existing_line = "T1,1,7,2024-01-01,Base,10,2024-01-05\n"
    new_line = "T3,1,7,,,$2.50,2024-02-05\n"
    payloads = [
        ("rebate", header + existing_line + new_line + "short\n"),
        ("rebate", header + new_line),
    ]
    payloads += [("affiliate", "id,sponsor_tier\n1,8\n")]
    deliveries = [
        (file_id, feed_type, "f", RUN_TIME, body)
        for file_id, (feed_type, body) in enumerate(payloads)
    ]
    files_df = make_df(spark, SCHEMAS["feed_files"], deliveries)
    gold_tables, warnings_df = feeds.run_deliveries_to_gold(
        files_df, silver_dir, gold_dir, RUN_TIME
    )
    assert {
        name: metrics
        for name, *metrics in collect_rows(monitoring.gold_manifest(gold_tables))
    } == {
        "rebate_lines": [3, 22.5],
        "roster": [2, None],
        "affiliate_monthly_summary": [3, 22.5],
        "missing_recent_activity": [1, None],
        "decline_flags": [1, 2.5],
        "partner_feed_health": [2, 22.5],
        "kpi_summary": [1, 2.5],
        "rebate_reconciliation": [3, 0],
    }
    assert sorted(collect_rows(warnings_df)) == [
        ("no_gross_sales", "gross_sales", 3),
        ("unmapped_tier", "8", 2),
    ]
    assert collect_rows(
        spark.read.parquet(f"{gold_dir}/feed_quarantine"), "content"
    ) == [("short",)]


def test_policy_change_raises_clears_and_reprices_findings(spark, folders):
    lines = [
        make_rebate_line(shop, shop, amount=amount, gross_sales="100")
        for shop, amount in zip("123", ("4", "6", "10"))
    ]
    write_silver(
        spark,
        folders[1],
        [*lines, make_rebate_line(4, "3", "2024-02", "4", None)],
        {"1": "1", "2": "2", "3": "3"},
    )
    rates = {1: Decimal("0.06"), 2: Decimal("0.06"), 3: Decimal("0.10")}
    assert sorted(
        collect_rows(
            policy_impact(spark, folders[1], Policy(Decimal("0.5"), tier_rates=rates))
        )
    ) == [
        ("decline_flags", 3, None, None, "raised", None, 4),
        ("underpayment_claims", 1, 7, None, "repriced", 1, 2),
        ("underpayment_claims", 2, 7, None, "cleared", 1, None),
    ]


def test_monitoring_handles_provider_schemas_and_updates_ledger_across_runs(
    spark, folders
):
    bronze_dir, silver_dir, gold_dir = folders
    deliver(bronze_dir, DIRTY_FEEDS)
    tables = monitoring.run_monitoring(spark, *folders, RUN_TIME.replace(microsecond=5))
    assert sorted(
        row["po_number"] for row in read_exported_csv(f"{silver_dir}/csv/silver_rebate")
    ) == ["a", "b", "c"]
    assert collect_rows(tables["decline_flags"], "affiliate_name", "decline_pct") == [
        ("Alder", 99.0)
    ]
    assert {
        row["partner_name"]
        for row in read_exported_csv(f"{gold_dir}/csv/partner_feed_health")
    } == {"First"}

    def read_ledger() -> list[dict]:
        return read_exported_csv(f"{silver_dir}/exception_ledger")

    entries_by_type = {entry["error_type"]: entry for entry in read_ledger()}
    assert set(entries_by_type) == {
        "null_partner_id",
        "bad_date",
        "negative_amount",
        "unrecognized_partner",
        "silent_shop",
    }
    assert {entry["detected_at"] for entry in read_ledger()} == {"2025-08-01T06:30:15"}
    assert uuid.UUID(entries_by_type["null_partner_id"]["row_id"])

    monitoring.run_gold(spark, silver_dir, gold_dir, RUN_TIME + timedelta(days=1))
    entries_by_type["silent_shop"]["detected_at"] = "2025-08-02T06:30:15"
    assert sorted(read_ledger(), key=str) == sorted(entries_by_type.values(), key=str)

    monitoring.run_gold(spark, silver_dir, gold_dir, RUN_TIME, append_findings=True)
    assert Counter(entry["error_type"] for entry in read_ledger())["silent_shop"] == 2

    deliver(bronze_dir, CLEAN_FEEDS)
    assert monitoring.run_silver(spark, bronze_dir, silver_dir, RUN_TIME)[
        "silver_exception_ledger"
    ].isEmpty()
    assert read_ledger() == []


def test_gold_treats_missing_silver_tables_as_empty_and_falls_back_to_csv(
    spark, folders, caplog
):
    _, silver_dir, gold_dir = folders
    Path(silver_dir).mkdir()
    deliver(f"{silver_dir}/csv", {"silver_affiliate": "id,name\n1.0,Alder\n2,Birch\n"})
    gold_tables, warnings_df = monitoring.run_gold(
        spark, silver_dir, gold_dir, RUN_TIME
    )
    assert collect_rows(warnings_df) == [
        ("missing_silver_table", name, None)
        for name in ("silver_partner", "silver_rebate")
    ]
    assert "silver_rebate is not in" in caplog.text
    assert collect_rows(gold_tables.pop("kpi_summary")) == [
        (2, 0, 2, 0, 0, None, RUN_TIME)
    ]
    assert all(df.isEmpty() for df in gold_tables.values())
    with pytest.raises(FileNotFoundError):
        Layer(spark, silver_dir).read("silver_rebate")


def test_feeds_are_landed_untrimmed_and_replaced_on_reload(spark, awkward_dir, folders):
    for name in BRONZE_TABLES:
        write_csv(read_table(spark, awkward_dir, name), f"{folders[0]}/{name}")
    warehouse = Warehouse(spark, "landed", folders[1])
    for _ in range(2):
        landing.load_feeds(warehouse, folders[0])
    null_tokens = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
    for name in BRONZE_TABLES:
        source_rows = collect_rows(read_table(spark, awkward_dir, name))
        expected = Counter(
            tuple(None if value in null_tokens else value for value in row)
            for row in source_rows
        )
        assert collect_multiset(spark.table(f"landed.{name}")) == expected
    memos = [memo for (memo,) in collect_rows(warehouse.read("bronze_rebates"), "memo")]
    audit = {
        column: counts
        for _, column, *counts in collect_rows(landing.build_load_audit(warehouse))
    }
    assert audit["memo"] == [
        len(memos),
        memos.count(None),
        sum(len(memo or "") for memo in memos),
    ]


def test_feed_with_schema_mismatch_is_not_landed(spark, folders):
    deliver(folders[0], CLEAN_FEEDS)
    warehouse = Warehouse(spark, "never_landed", folders[1])
    with pytest.raises(MalformedCsvError, match="header does not conform"):
        landing.load_feeds(warehouse, folders[0])
    assert not any(map(warehouse.has_table, BRONZE_TABLES))


def test_rejected_files_and_malformed_records_are_quarantined(spark, tmp_path):
    payloads = [
        "a,b\n1,2\n1\n\n1,2,3\n",
        "a,b\n1,2\n1\n\n1,2,3\n",
        None,
        'a\n"open',
        "Net Amount,NetAmount\n",
    ]
    files_df = make_df(
        spark,
        SCHEMAS["feed_files"],
        [(n, "rebate", "f", RUN_TIME, body) for n, body in enumerate(payloads)],
    )
    assert sorted(collect_rows(feeds.audit_deliveries(files_df, str(tmp_path))))[0] == (
        0,
        "rebate",
        "accepted",
        1,
        2,
    )
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "feed_quarantine")))
    ) == [
        (0, 2, "too_few_fields", "1"),
        (0, 3, "too_many_fields", "1,2,3"),
        (1, None, "resent", payloads[1]),
        (2, None, "empty", None),
        (3, None, "broken", payloads[3]),
        (4, None, "header_clash", payloads[4]),
    ]
