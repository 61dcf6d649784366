import uuid

import pytest

from tallyback.jobs import marts
from tallyback.jobs.remediation import remediate_and_build
from tallyback.plans.mart_checks import CHECKS
from tallyback.queries.builds import warehouse_reopen_job
from tallyback.sources.catalog import Warehouse
from tests.support import load, collect_rows, write_tables

VALID_SOURCES = {
    "source_rebates": [load(1), load(2, shop=2, amount="-3")],
    "source_affiliates": [{"affiliate_id": 1}, {"affiliate_id": 2}],
    "source_partners": [{"partner_id": 7, "partner_name": "Alder"}],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark.newSession(), f"marts_{uuid.uuid4().hex}", str(tmp_path / "ware house")
    )


@pytest.fixture
def attach(warehouse, tmp_path):
    return lambda **overrides: marts.register_sources(
        warehouse,
        write_tables(tmp_path / uuid.uuid4().hex, **(VALID_SOURCES | overrides)),
    )


def read_payout_transaction_ids(warehouse):
    return sorted(collect_rows(warehouse.read("fact_rebate_payouts"), "transaction_id"))


def test_models_are_queryable_by_name_and_replaced_on_rebuild(warehouse, attach):
    attach()
    marts.build_marts(warehouse)
    assert marts.check_marts(warehouse).passed
    previous_payouts_df = warehouse.read("fact_rebate_payouts")

    attach(source_rebates=[load(3), load(3), load(4, shop=None)])
    marts.build_marts(warehouse)
    assert (
        warehouse.spark.sql(f"SELECT * FROM {warehouse.database}__int_rebates").count()
        == 2
    )
    assert (
        warehouse.spark.sql(
            f"SELECT * FROM {warehouse.database}.fact_rebate_payouts"
        ).count()
        == 2
    )
    assert collect_rows(previous_payouts_df, "transaction_id") == [("T1",)]

    check_result = marts.check_marts(warehouse)
    assert not check_result.passed
    tables = {check.table: warehouse.read(check.table) for check in CHECKS}
    failed_checks = {
        (c.kind, c.table, c.column)
        for c in CHECKS
        if not c.violations(tables).isEmpty()
    }
    assert failed_checks == {
        row[:3] for row in collect_rows(check_result.report.filter("NOT passed"))
    }


def test_malformed_source_fails_build_without_replacing_tables(warehouse, attach):
    attach()
    marts.build_marts(warehouse)
    source_df = warehouse.read("source_rebates")
    warehouse.publish_view(
        "source_rebates", source_df.withColumn("transaction_date", source_df.memo)
    )
    with pytest.raises(Exception, match="does not fit date"):
        marts.build_marts(warehouse)
    assert read_payout_transaction_ids(warehouse) == [("T1",)]
    assert len({warehouse.build_of(name) for name in marts.MART_TABLES}) == 1


def test_gated_build_publishes_passing_models_and_leaves_others_unchanged(
    warehouse, attach
):
    def build_and_get_unpublished() -> dict:
        return dict(
            collect_rows(
                marts.build_marts_gated(warehouse).filter("status != 'passed'"),
                "table_name",
                "status",
            )
        )

    attach()
    assert build_and_get_unpublished() == {}

    attach(source_rebates=[*VALID_SOURCES["source_rebates"], load(3, partner=99)])
    assert build_and_get_unpublished() == {"fact_rebate_payouts": "failed"}
    assert read_payout_transaction_ids(warehouse) == [("T1",)]
    assert warehouse.read("int_rebates").count() == 3

    attach(
        source_rebates=[load(5)], source_partners=VALID_SOURCES["source_partners"] * 2
    )
    skipped = dict.fromkeys(
        ["int_partners", "dim_partners", "mart_affiliate_summary"], "skipped"
    )
    assert build_and_get_unpublished() == {"stg_partners": "failed"} | skipped
    assert read_payout_transaction_ids(warehouse) == [("T5",)]
    assert (
        warehouse.read("stg_partners").count()
        == warehouse.read("dim_partners").count()
        == 1
    )

    with pytest.raises(RuntimeError, match="different builds"):
        marts.refresh_dashboard(warehouse, f"{warehouse.folder}/dashboard")


def test_dashboard_refresh_is_idempotent(warehouse, attach, tmp_path):
    attach()
    marts.build_marts(warehouse)
    first_manifest, second_manifest = (
        sorted(
            collect_rows(
                marts.dashboard_manifest(
                    marts.refresh_dashboard(warehouse, str(tmp_path / "out"))
                )
            )
        )
        for _ in range(2)
    )
    assert first_manifest == second_manifest
    assert first_manifest[:2] == [
        ("executive_kpis", 1, 10),
        ("monthly_payout_trend", 1, 10),
    ]


def test_table_can_be_republished_with_new_schema(warehouse):
    for build_id, column in (("a", "old"), ("b", "new")):
        staged = warehouse.stage_table(
            "figures", build_id, warehouse.spark.range(1).toDF(column)
        )
        warehouse.publish_table("figures", build_id, staged)
    assert (warehouse.read("figures").columns, warehouse.build_of("figures")) == (
        ["new"],
        "b",
    )


def test_warehouses_are_isolated_and_can_be_reopened_from_disk(
    warehouse, attach, tmp_path
):
    spark = warehouse.spark
    with pytest.raises(FileNotFoundError, match="no finished build"):
        marts.reopen_warehouse(spark, warehouse.database, warehouse.folder)
    attach()
    marts.build_marts(warehouse)
    other_warehouse = Warehouse(
        spark, f"other_{uuid.uuid4().hex}", str(tmp_path / "other")
    )
    marts.register_sources(other_warehouse, write_tables(tmp_path / "nothing"))
    marts.build_marts(other_warehouse)
    assert [
        wh.read("stg_transactions").count() for wh in (warehouse, other_warehouse)
    ] == [2, 0]

    warehouse.forget()
    assert not any(map(warehouse.has_table, marts.MART_TABLES))
    reopened = marts.reopen_warehouse(
        spark.newSession(), f"again_{uuid.uuid4().hex}", warehouse.folder
    )
    assert (
        read_payout_transaction_ids(reopened) == [("T1",)]
        and marts.check_marts(reopened).passed
    )


def test_previous_month_warehouse_excludes_current_month_lines(spark, tmp_path):
    late_rows = [load(3, shop=9, amount="5", loaded_at="2024-03-01 00:00:00")] * 2
    data_dir = write_tables(
        tmp_path,
        **VALID_SOURCES
        | {"source_rebates": VALID_SOURCES["source_rebates"] + late_rows},
    )
    assert sorted(collect_rows(warehouse_reopen_job(spark, data_dir))) == [
        ("current", 4, 3, 2, 2, 3, 15, 1, 1, 50.0),
        ("previous", 2, 2, 1, 0, 0, 10, 1, 1, 50.0),
    ]


def test_remediation_reconciles_row_counts_and_amounts(warehouse, tmp_path):
    invalid_rebates = [
        load(1),
        load(1, amount="9.996", day="2024-01-06"),
        load(1, amount="4", day="2024-02-01"),
        load(3, transaction_id=None),
        load(4, shop=None),
        load(5, shop=9, partner=9),
        load(6, partner=9),
    ]
    invalid_shops = [{"affiliate_id": 1, "state": "TX"}, {"affiliate_id": None}]
    extra_rows = {
        "source_rebates": invalid_rebates,
        "source_affiliates": invalid_shops,
        "source_partners": [],
    }
    data_dir = write_tables(
        tmp_path / "in",
        **{name: VALID_SOURCES[name] + rows for name, rows in extra_rows.items()},
    )
    reconciliation_df = remediate_and_build(
        warehouse, marts.read_sources(warehouse.spark, data_dir)
    )
    assert sorted(collect_rows(reconciliation_df)) == [
        ("dim_partners", "published", 1, None),
        ("fact_rebate_payouts", "published", 1, 10),
        ("mart_affiliate_summary", "published", 2, 10),
        ("source_affiliates", "kept", 2, None),
        ("source_affiliates", "null_id", 1, None),
        ("source_affiliates", "repeated_id", 1, None),
        ("source_partners", "kept", 1, None),
        ("source_rebates", "kept", 2, 7),
        ("source_rebates", "null_affiliate", 1, 10),
        ("source_rebates", "null_transaction", 1, 10),
        ("source_rebates", "repeated_key", 3, 24),
        ("source_rebates", "unlisted_affiliate", 1, 10),
        ("source_rebates", "unlisted_partner", 1, 10),
    ]
    assert warehouse.read("fact_rebate_payouts").first().transaction_date.day == 6
    assert (
        warehouse.spark.read.parquet(
            f"{warehouse.folder}/quarantine/source_rebates"
        ).count()
        == 7
    )
