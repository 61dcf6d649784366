"""Table-level data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*columns).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return check_unique_combination(df.filter(col(column).isNotNull()), [column])


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent`` with their ``row_count``, comparing as strings."""
    child_keys = (
        child.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parent.select(
        col(parent_column).cast("string").alias("_known")
    ).distinct()
    return child_keys.join(
        parent_keys, col(column).cast("string") == col("_known"), "anti"
    )


def check_any_flagged(df: DataFrame, flag_column: str) -> DataFrame:
    """Return one row if a non-empty table has no flagged rows, which suggests broken detection logic."""
    counts = df.agg(
        count("*").alias("row_count"), count_if(flag_column).alias("flagged_rows")
    )
    return counts.filter("row_count > 0 AND flagged_rows = 0")
