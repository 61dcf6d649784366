"""Trial mart builds and their data quality checks.

Builds write to a scratch database, so they never overwrite production warehouse tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trunc

from tallyback.jobs import marts
from tallyback.jobs.remediation import remediate_and_build
from tallyback.operators.rows import union_all
from tallyback.plans import mart_checks
from tallyback.sources.catalog import Warehouse
from tallyback.workspace import new_folder, run_concurrently

SCRATCH_DATABASE = "tallyback_scratch"


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, SCRATCH_DATABASE, new_folder(spark, "warehouse"))
    marts.register_sources(warehouse, data_dir)
    return warehouse


def _get_built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark, data_dir)
    marts.build_marts(warehouse)
    return warehouse


def _plan_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return marts.plan_models(marts.read_sources(spark, data_dir))


def build_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine models and report the row count and dollar total of each."""
    return marts.marts_manifest(_get_built_warehouse(spark, data_dir))


def gated_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts with quality gates and report which tables passed, failed or were skipped."""
    return marts.build_marts_gated(_create_scratch_warehouse(spark, data_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven dashboard reports from the built marts and return their control totals."""
    reports = marts.refresh_dashboard(
        _get_built_warehouse(spark, data_dir), new_folder(spark, "dashboard")
    )
    return marts.dashboard_manifest(reports)


def mart_remediation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source rows that fail checks, build from the valid rows and reconcile row counts."""
    warehouse = Warehouse(spark, SCRATCH_DATABASE, new_folder(spark, "warehouse"))
    return remediate_and_build(warehouse, marts.read_sources(spark, data_dir))


def warehouse_reopen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build last month's and the current marts, then validate and summarize each from its files alone."""
    sources = marts.read_sources(spark, data_dir)
    lines = sources["source_rebates"]
    month_start = lines.agg(trunc(F.max("loaded_at").cast("date"), "month")).first()[0]
    snapshots = {
        "previous": lines.filter(col("loaded_at").cast("date") < lit(month_start)),
        "current": lines,
    }
    locations = {
        name: (f"{SCRATCH_DATABASE}_{name}", new_folder(spark, name))
        for name in snapshots
    }

    def build_snapshot(name: str) -> None:
        warehouse = Warehouse(spark, *locations[name])
        marts.store_sources(warehouse, sources | {"source_rebates": snapshots[name]})
        marts.build_marts(warehouse)
        warehouse.forget()

    def summarize_snapshot(name: str) -> DataFrame:
        warehouse = marts.reopen_warehouse(spark, *locations[name])
        check_results = marts.check_marts(warehouse).report
        kpis = marts.refresh_dashboard(warehouse, new_folder(spark, "dashboard"))[
            "executive_kpis"
        ]
        models = {
            "staged_rows": "stg_transactions",
            "deduplicated_rows": "int_rebates",
            "payout_rows": "fact_rebate_payouts",
        }
        return kpis.select(
            lit(name).alias("warehouse"),
            *(
                warehouse.read(model).agg(count("*")).scalar().alias(label)
                for label, model in models.items()
            ),
            check_results.agg(expr("count_if(NOT passed)"))
            .scalar()
            .alias("failed_checks"),
            check_results.agg(F.sum("failures")).scalar().alias("failures"),
            "*",
        )

    run_concurrently(spark, (partial(build_snapshot, name) for name in locations))
    return union_all(
        run_concurrently(
            spark, (partial(summarize_snapshot, name) for name in locations)
        )
    )


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts for all 27 data quality checks on the sources and published models."""
    return marts.check_marts(_get_built_warehouse(spark, data_dir)).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required columns that contain nulls."""
    return mart_checks.count_nulls(_plan_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values."""
    return mart_checks.find_duplicate_keys(_plan_models(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate combinations of transaction, supplier and memo in the staged lines."""
    (check,) = mart_checks.filter_checks_by_kind("unique_combination")
    return check.violations(_plan_models(spark, data_dir))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop and supplier IDs referenced by rebate lines but missing from the dimensions."""
    return mart_checks.find_orphan_keys(_plan_models(spark, data_dir))
