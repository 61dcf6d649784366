"""Read and write UTF-8 CSV with headers, preserving padding, commas, quotes, backslashes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyback.functions.csv_text import unquoted
from tallyback.functions.parsing import strict_cast
from tallyback.operators.ranking import rank_within
from tallyback.sources.csv_records import (
    MalformedCsvError,
    from_item_columns,
    item,
    read_records,
)
from tallyback.sources.filesystem import exists, find_first_existing
from tallyback.sources.tables import BRONZE_TABLES, FILE_METADATA
from tallyback.workspace import materialize

# Spark's defaults escape with a backslash, trim fields on write and drop NUL from quoted fields.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> None:
    """Write a folder of CSV files, each with a header."""
    df.write.mode(mode).options(**_DIALECT | options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an entire CSV file or folder using ``schema``, or with all columns as strings if it is omitted.

    Records may end in LF or CRLF, empty lines are skipped, and empty fields are null. Raises
    ``MalformedCsvError`` eagerly for invalid quoting, a record with the wrong field count, or a header
    that differs from the schema or from the other files' headers. Behavior does not depend on file size.
    """
    fields = StructType.fromDDL(schema).fields if schema else ()
    column_types = {field.name: field.dataType.simpleString() for field in fields}
    return _cast_columns(
        _read_cells(spark, path, list(column_types)).select("cells.*"), column_types
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed with any schema, keeping feed columns as strings and casting file metadata columns."""
    return _cast_columns(read_csv(spark, path), FILE_METADATA)


def read_numbered_feed(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_feed``, but number the rows by file name and position if the feed has no ``line_no``."""
    records = _read_cells(spark, path, [])
    if "line_no" in records.select("cells.*").columns:
        return _cast_columns(records.select("cells.*"), FILE_METADATA)
    numbered_records = rank_within(records, [], ["file", "split", "row"])
    return _cast_columns(
        numbered_records.selectExpr("rank AS line_no", "cells.*"), FILE_METADATA
    )


def _cast_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    columns_to_cast = (
        name for name in df.columns if column_types.get(name, "string") != "string"
    )
    return df.withColumns(
        {name: strict_cast(name, column_types[name]) for name in columns_to_cast}
    )


def _read_cells(
    spark: SparkSession, path: str, expected_header: list[str]
) -> DataFrame:
    """Return each data record's ``cells`` and position. If ``expected_header`` is empty, use the first file's."""
    if not exists(spark, path):
        raise FileNotFoundError(f"CSV input not found: {path}")
    records = read_records(spark, path)
    first_rows = records.groupBy("file", "split").agg(F.min("row").alias("row"))
    # Materialize so Spark knows the header set is small. Otherwise the join shuffles all records.
    header_rows = materialize(
        first_rows.groupBy("file").agg(min_by("row", "split").alias("row")).drop("file")
    )
    header_fields = when(
        col("width").isNotNull(), transform(from_item_columns(), unquoted)
    ).alias("fields")
    headers = materialize(
        records.join(header_rows, "row", "semi")
        .select("file", "row", header_fields)
        .repartition(1)
    )
    if not expected_header:
        expected_header = [
            name
            for header in headers.orderBy("file").take(1)
            for name in header.fields or ()
        ]
    if any("\r" in name.replace("\r\n", "") for name in expected_header):
        raise MalformedCsvError(path, "lines end in CR alone")
    _validate_records(records, headers, expected_header)

    values = (
        nullif(unquoted(expr(item(index))), lit(""))
        for index in range(len(expected_header))
    )
    names = (name or f"_c{index}" for index, name in enumerate(expected_header))
    cells = (
        when(col("is_header"), None).otherwise(value).alias(name)
        for name, value in zip(names, values)
    )
    # With an anti join, Spark would push the caller's filters below the join and run their casts on header rows.
    flagged_records = records.join(
        headers.selectExpr("row", "true AS is_header"), "row", "left"
    )
    return flagged_records.filter("is_header IS NULL").select(
        "file", "split", "row", struct(*cells).alias("cells")
    )


def _validate_records(
    records: DataFrame, headers: DataFrame, expected_header: list[str]
) -> None:
    header_error = lit(f"the header does not conform to {expected_header}")
    record_error = f"nvl2(width, 'a record has ' || width || ' fields, not {len(expected_header)}', 'a record is badly quoted')"
    errors = headers.filter(col("fields") != lit(expected_header)).select(
        "file", header_error
    )
    errors = errors.union(
        records.filter(~col("width").eqNullSafe(len(expected_header))).selectExpr(
            "file", record_error
        )
    )
    if first_error := errors.first():
        raise MalformedCsvError(*first_error)


def locate_feeds(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each raw feed, ``<name>`` or ``<name>.csv``. Raises unless all three exist."""
    paths = {
        name: find_first_existing(spark, f"{folder}/{name}", f"{folder}/{name}.csv")
        for name in BRONZE_TABLES
    }
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(f"Missing in {folder}: {', '.join(missing)}")
    return paths
