"""Build, validate and report on the payout star schema."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyback.functions.money import MART_TOTAL_TYPE
from tallyback.jobs.manifest import manifest
from tallyback.operators.columns import normalize_columns, resolve_aliases
from tallyback.operators.rows import create_literal_df
from tallyback.plans import marts, reports
from tallyback.plans.layouts import ALIASES
from tallyback.plans.mart_checks import CHECKS, contract_report
from tallyback.sources.catalog import Warehouse
from tallyback.sources.filesystem import qualify_path
from tallyback.sources.layer import replace_parquet
from tallyback.sources.tables import SOURCE_TABLES, read_table
from tallyback.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Model:
    """A named view or table.

    Attributes:
        build: called with the DataFrames for ``inputs``, followed by those for ``shortcuts``.
        shortcuts: materialized models reused to avoid recomputation. Their checks do not gate this model.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    is_table: bool = False
    shortcuts: tuple[str, ...] = ()

    def plan(
        self, tables: Mapping[str, DataFrame], use_shortcuts: bool = False
    ) -> DataFrame:
        dependencies = self.inputs + self.shortcuts if use_shortcuts else self.inputs
        return self.build(*(tables[name] for name in dependencies))


def _build_affiliate_mart(
    claims: DataFrame,
    affiliates: DataFrame,
    partners: DataFrame,
    payouts: DataFrame | None = None,
) -> DataFrame:
    if payouts is not None:
        claims = marts.reuse_payouts(claims, payouts)
    return marts.mart_affiliate_summary(claims, affiliates, partners)


# Models in dependency order; each layer depends only on sources and earlier layers.
LAYERS = (
    (
        Model("stg_transactions", marts.stg_transactions, ("source_rebates",)),
        Model("stg_affiliates", marts.stg_affiliates, ("source_affiliates",)),
        Model("stg_partners", marts.stg_partners, ("source_partners",)),
    ),
    (
        Model("int_rebates", marts.int_rebates, ("stg_transactions",)),
        Model("int_affiliates", marts.int_affiliates, ("stg_affiliates",)),
        Model("int_partners", marts.int_partners, ("stg_partners",)),
    ),
    (
        Model("dim_partners", marts.dim_partners, ("int_partners",), is_table=True),
        Model(
            "fact_rebate_payouts",
            marts.fact_rebate_payouts,
            ("int_rebates",),
            is_table=True,
        ),
    ),
    (
        Model(
            "mart_affiliate_summary",
            _build_affiliate_mart,
            ("int_rebates", "int_affiliates", "dim_partners"),
            is_table=True,
            shortcuts=("fact_rebate_payouts",),
        ),
    ),
)
MODELS = tuple(model for layer in LAYERS for model in layer)
MART_TABLES = tuple(model.name for model in MODELS if model.is_table)

_MODEL_CONTROL_COLUMNS = {
    "stg_transactions": "net_amount",
    "int_rebates": "net_amount",
    "fact_rebate_payouts": "rebate_amount",
    "mart_affiliate_summary": "total_rebate_amount",
}
_REPORT_CONTROL_COLUMNS = {
    "executive_kpis": "total_payouts",
    "monthly_payout_trend": "monthly_rebate",
    "top_partners": "total_payout",
    "tier_distribution": "site_count",
    "silent_shop_ledger": "flagged_transactions",
    "silent_shops_by_state": "shop_count",
    "silent_flags_by_tier": "flagged_transactions",
}


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}


def register_sources(warehouse: Warehouse, data_dir: str) -> None:
    """Register the sources in ``data_dir`` as views, for a warehouse that does not store them as tables."""
    for name, source in read_sources(warehouse.spark, data_dir).items():
        warehouse.publish_view(name, source)
    warehouse.notes["sources"] = {"folder": qualify_path(warehouse.spark, data_dir)}


def store_sources(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Copy the sources into the warehouse so that its directory is self-contained."""
    build_id = uuid.uuid4().hex
    writes = (
        partial(warehouse.stage_table, name, build_id, df)
        for name, df in sources.items()
    )
    for name, staged in zip(sources, run_concurrently(warehouse.spark, writes)):
        warehouse.publish_table(name, build_id, staged)
    warehouse.notes["sources"] = {}


def register_landed_feeds(warehouse: Warehouse) -> None:
    """Register the tables written by ``landing.load_feeds`` as source views, resolving column aliases.

    Values are not cleaned, so a date or amount in a nonstandard format fails the build.
    """
    for feed_type, aliases in ALIASES.items():
        feed = resolve_aliases(
            normalize_columns(warehouse.read(f"bronze_{feed_type}s")), aliases
        )
        warehouse.publish_view(
            f"source_{feed_type}s",
            resolve_aliases(feed, {"transaction_date": ["tran_date"]}),
        )
    warehouse.notes["sources"] = {"landed": True}


def reregister_sources(warehouse: Warehouse) -> None:
    """Re-register the last build's source views. Does nothing if the sources are warehouse tables."""
    source_metadata = warehouse.notes.get("sources", {})
    if "folder" in source_metadata:
        register_sources(warehouse, source_metadata["folder"])
    elif "landed" in source_metadata:
        register_landed_feeds(warehouse)


def plan_models(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the sources and all nine models by name, without writing or publishing them."""
    tables = dict(sources)
    for model in MODELS:
        tables[model.name] = model.plan(tables)
    return tables


def _stage_models(
    warehouse: Warehouse,
    build_id: str,
    models: Sequence[Model],
    tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Concurrently plan independent models from ``tables`` and stage those materialized as tables."""

    def prepare_model(model: Model) -> tuple[str, DataFrame]:
        df = model.plan(tables, use_shortcuts=True)
        return model.name, (
            warehouse.stage_table(model.name, build_id, df) if model.is_table else df
        )

    return dict(
        run_concurrently(
            warehouse.spark, (partial(prepare_model, model) for model in models)
        )
    )


def _publish_model(
    warehouse: Warehouse, build_id: str, model: Model, df: DataFrame
) -> None:
    if model.is_table:
        warehouse.publish_table(model.name, build_id, df)
    else:
        warehouse.publish_view(model.name, df)


def build_marts(warehouse: Warehouse) -> None:
    """Publish six views and three tables. If any table cannot be built, nothing is replaced."""
    build_id = uuid.uuid4().hex
    tables = {name: warehouse.read(name) for name in SOURCE_TABLES}
    for layer in LAYERS:
        tables |= _stage_models(warehouse, build_id, layer, tables)
    for model in MODELS:
        _publish_model(warehouse, build_id, model, tables[model.name])
    warehouse.save()


def reopen_warehouse(
    spark: SparkSession, database: str, warehouse_dir: str
) -> Warehouse:
    """Reopen a built warehouse from its directory and register its sources and all nine models."""
    warehouse = Warehouse(spark, database, warehouse_dir)
    if not all(map(warehouse.build_of, MART_TABLES)):
        raise FileNotFoundError(
            f"{warehouse_dir} holds no finished build of the marts."
        )
    reregister_sources(warehouse)
    for model in MODELS:
        if not model.is_table:
            warehouse.publish_view(
                model.name, model.build(*map(warehouse.read, model.inputs))
            )
    return warehouse


def marts_manifest(
    warehouse: Warehouse, model_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the materialization, row count and total amount of the given published models (default: all)."""
    tables = {
        name: warehouse.read(name)
        for name in model_names or (model.name for model in MODELS)
    }
    materializations = {
        name: "view" if warehouse.is_view(name) else "table" for name in tables
    }
    return manifest(
        tables,
        _MODEL_CONTROL_COLUMNS,
        MART_TOTAL_TYPE,
        materialization=materializations,
    ).selectExpr(
        "table_name AS model_name",
        "materialization",
        "row_count",
        "control_total AS total_amount",
    )


@dataclass(frozen=True)
class CheckRun:
    """The materialized report of a data quality run, and whether all checks passed."""

    report: DataFrame

    @property
    def passed(self) -> bool:
        return self.report.filter("NOT passed").isEmpty()


def check_marts(warehouse: Warehouse) -> CheckRun:
    """Run all data quality checks on the published sources and models, continuing past failures."""
    table_names = (*SOURCE_TABLES, *(model.name for model in MODELS))
    return CheckRun(
        materialize(
            contract_report({name: warehouse.read(name) for name in table_names})
        )
    )


def build_marts_gated(warehouse: Warehouse) -> DataFrame:
    """Build layer by layer, publishing a model only if it and all its inputs pass their checks.

    Returns each table's status: passed, failed, or skipped because of an upstream failure. Failed
    and skipped models keep their previously published version.
    """
    build_id = uuid.uuid4().hex
    tables = {name: warehouse.read(name) for name in SOURCE_TABLES}
    check_results = _run_table_checks(tables, SOURCE_TABLES)
    for layer in LAYERS:
        ready_models = [
            m
            for m in layer
            if all(check_results[name]["status"] == "passed" for name in m.inputs)
        ]
        for model in set(layer) - set(ready_models):
            check_results[model.name] = {"table_name": model.name, "status": "skipped"}
            if layer is not LAYERS[-1]:
                # Plan the skipped model anyway, as another table's referential integrity check may need it.
                tables[model.name] = model.plan(tables)
        if ready_models:
            tables |= _stage_models(warehouse, build_id, ready_models, tables)
            check_results |= _run_table_checks(
                tables, [model.name for model in ready_models]
            )
        for model in ready_models:
            if check_results[model.name]["status"] == "passed":
                _publish_model(warehouse, build_id, model, tables[model.name])
    if any(check_results[name]["status"] == "passed" for name in MART_TABLES):
        warehouse.save()
    schema = "table_name string, status string, failed_checks bigint, failures bigint"
    return create_literal_df(warehouse.spark, list(check_results.values()), schema)


def _run_table_checks(
    tables: Mapping[str, DataFrame], table_names: Sequence[str]
) -> dict[str, dict]:
    """Run the given tables' checks and summarize them by table. The collected report has one row per check."""
    report = contract_report(
        tables, [check for check in CHECKS if check.table in table_names]
    ).collect()
    check_results = {}
    for name in table_names:
        failure_counts = [
            row.failures for row in report if row.table_name == name and not row.passed
        ]
        check_results[name] = {
            "table_name": name,
            "status": "failed" if failure_counts else "passed",
            "failed_checks": len(failure_counts),
            "failures": sum(failure_counts),
        }
    return check_results


def refresh_dashboard(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the seven report tables and return the written tables.

    Raises ``RuntimeError`` if the marts come from different builds, as their totals would be inconsistent.
    """
    build_ids = {warehouse.build_of(name) for name in MART_TABLES}
    if len(build_ids) > 1:
        raise RuntimeError(f"The marts come from different builds: {build_ids}")
    partners, payouts, affiliates = map(warehouse.read, MART_TABLES)
    datasets = {
        "executive_kpis": reports.executive_kpis(payouts, affiliates),
        "monthly_payout_trend": reports.monthly_payout_trend(payouts),
        "top_partners": reports.top_partners(payouts, partners),
        "tier_distribution": reports.tier_distribution(affiliates),
        "silent_shop_ledger": reports.silent_shop_ledger(affiliates),
        "silent_shops_by_state": reports.silent_shops_by_state(affiliates),
        "silent_flags_by_tier": reports.silent_flags_by_tier(affiliates),
    }
    writes = (
        partial(replace_parquet, df, output_dir, name) for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(warehouse.spark, writes)))


def dashboard_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and control totals for the tables written by ``refresh_dashboard``."""
    counts = manifest(tables, _REPORT_CONTROL_COLUMNS, MART_TOTAL_TYPE)
    return counts.selectExpr("table_name AS report_name", "row_count", "control_total")
