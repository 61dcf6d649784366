"""Load raw CSV feeds into bronze catalog tables so that downstream jobs can read them by name."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from tallyback.functions.text import is_null_token, quoted, to_sql_literals
from tallyback.operators.columns import string_columns
from tallyback.operators.rows import union_all
from tallyback.sources.catalog import Warehouse
from tallyback.sources.csv_files import locate_feeds, read_csv, read_feed
from tallyback.sources.tables import BRONZE_TABLES, SCHEMAS
from tallyback.workspace import run_concurrently


def load_feeds(
    warehouse: Warehouse, bronze_dir: str, allow_schema_drift: bool = False
) -> None:
    """Create or replace one table per feed, converting null tokens to nulls and leaving other values unchanged.

    If a header does not match the feed's declared schema, the load fails and no table is replaced.
    With ``allow_schema_drift``, each table uses the columns found in its feed instead.
    """
    spark = warehouse.spark
    build_id = uuid.uuid4().hex
    paths = locate_feeds(spark, bronze_dir)

    def stage_feed(name: str) -> DataFrame:
        feed = (
            read_feed(spark, paths[name])
            if allow_schema_drift
            else read_csv(spark, paths[name], SCHEMAS[name])
        )
        cleaned_columns = {
            column: when(~is_null_token(column), col(quoted(column)))
            for column in string_columns(feed)
        }
        return warehouse.stage_table(name, build_id, feed.withColumns(cleaned_columns))

    for name, staged in zip(
        paths, run_concurrently(spark, (partial(stage_feed, name) for name in paths))
    ):
        warehouse.publish_table(name, build_id, staged)
    warehouse.save()


def build_load_audit(warehouse: Warehouse) -> DataFrame:
    """Return row, null and character counts per loaded string column, to reconcile with the sender's counts."""
    audits = []
    for name in BRONZE_TABLES:
        table = warehouse.read(name)
        counts_sql = ", ".join(
            f"""struct('{name}' AS table_name, {to_sql_literals([column])} AS column_name, count(*) AS row_count,
                       count_if({quoted(column)} IS NULL) AS null_count,
                       coalesce(sum(length({quoted(column)})), 0) AS char_count)"""
            for column in string_columns(table)
        )
        audits.append(
            table.selectExpr(f"array({counts_sql}) AS counts").select(inline("counts"))
        )
    return union_all(audits)
