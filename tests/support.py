"""Helpers for building small test tables and inspecting DataFrames."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyback.sources.tables import SCHEMAS

RUN_TIME = datetime(2025, 8, 1, 6, 30, 15)

JVM_COMPILE_LIMIT = 8000

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dates and decimals may be given as strings or integers."""
    fields = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", schema)
    columns = {}
    for index, (name, type_name, precision, scale) in enumerate(fields):
        values = (
            row.get(name) if isinstance(row, dict) else row[index] for row in rows
        )
        string_array = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        columns[name] = string_array.cast(
            pa.decimal128(int(precision), int(scale))
            if precision
            else _TYPES[type_name]
        )
    return pa.table(columns)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, list(rows)), schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def make_rebate_line(
    number, shop="1", month="2024-01", amount="10", partner="7", **cells
) -> dict:
    """Build a raw rebate line that passes validation by default. `cells` overrides column values."""
    return {
        "transaction_id": f"T{number}",
        "affiliate_id": shop,
        "partner_id": partner,
        "transaction_date": f"{month}-01",
        "memo": "Base",
        "net_amount": amount,
        "rebate_date": f"{month}-05",
        "received_at": f"{month}-10 08:00:00",
    } | cells


def load(number, shop=1, day="2024-01-05", amount="10", partner=7, **cells) -> dict:
    """Build a warehouse rebate line with no exception flagged by default. `cells` overrides column values."""
    return {
        "transaction_id": f"T{number}",
        "affiliate_id": shop,
        "partner_id": partner,
        "transaction_date": day,
        "memo": "Base",
        "net_amount": amount,
        "loaded_at": "2024-02-01 08:00:00",
    } | cells


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def longest_generated_method(df: DataFrame) -> int:
    """Return the JVM bytecode size of the largest generated method, in bytes. Requires AQE to be disabled."""
    debug = getattr(
        getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"),
        "MODULE$",
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
