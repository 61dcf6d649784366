"""Quarantine invalid source rows and build marts that pass their quality gates from the remaining rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyback.functions.money import MART_TOTAL_TYPE, sum_or_zero
from tallyback.jobs import marts
from tallyback.operators.rows import union_all
from tallyback.plans.marts import stg_transactions
from tallyback.plans.remediation import triage_dimension, triage_lines
from tallyback.sources.catalog import Warehouse
from tallyback.sources.layer import replace_parquet
from tallyback.workspace import run_concurrently

_DIMENSION_KEYS = {"source_affiliates": "affiliate_id", "source_partners": "partner_id"}


def remediate_and_build(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the warehouse's ``quarantine`` directory with rejected rows and run the gated build on the rest.

    Returns row counts and total amounts per source and ``outcome``, which sum to the source totals, and
    the same metrics for each ``published`` mart table. The input sources are not modified.
    """

    def remediate_source(name: str) -> tuple[DataFrame, DataFrame]:
        dimension_key = _DIMENSION_KEYS.get(name)
        valid_df, rejected_df = (
            triage_dimension(sources[name], dimension_key)
            if dimension_key
            else triage_lines(sources)
        )
        quarantined_df = replace_parquet(
            rejected_df, f"{warehouse.folder}/quarantine", name
        )
        combined_df = quarantined_df.unionByName(
            valid_df.withColumn("outcome", lit("kept"))
        )
        total_amount = (
            lit(None).cast(MART_TOTAL_TYPE)
            if dimension_key
            else sum_or_zero("net_amount", MART_TOTAL_TYPE)
        )
        staged_df = (
            combined_df if dimension_key else stg_transactions(combined_df, "outcome")
        )
        by_outcome = staged_df.groupBy(lit(name).alias("table_name"), "outcome")
        return valid_df, by_outcome.agg(
            count("*").alias("row_count"), total_amount.alias("total_amount")
        )

    valid_dfs, source_summaries = zip(
        *run_concurrently(
            warehouse.spark, (partial(remediate_source, name) for name in sources)
        )
    )
    marts.store_sources(warehouse, dict(zip(sources, valid_dfs)))
    passed_tables = {
        row.table_name
        for row in marts.build_marts_gated(warehouse)
        .filter("status = 'passed'")
        .collect()
    }
    mart_summaries = (
        marts.marts_manifest(warehouse, [name]).selectExpr(
            "model_name AS table_name",
            "'published' AS outcome",
            "row_count",
            "total_amount",
        )
        for name in marts.MART_TABLES
        if name in passed_tables
    )
    return union_all([*source_summaries, *mart_summaries])
