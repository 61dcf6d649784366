"""Helpers to create, union and deduplicate rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from tallyback.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    parsed_rows = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    df = spark.range(0, 1, 1, 1).select(inline(parsed_rows))
    # limit(0) lets the optimizer recognize an empty relation.
    return df if rows else df.limit(0)


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Null keys compare as equal.

    This uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    first_rows = df.groupBy(*keys).agg(
        expr(f"min_by(struct({value_columns}), {quoted(order)}) AS _first")
    )
    return first_rows.selectExpr(
        *(quoted(n) if n in keys else f"_first.{quoted(n)}" for n in df.columns)
    )
