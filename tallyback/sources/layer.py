"""Read and write the tables of a silver or gold layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyback.functions.keys import amount_text
from tallyback.functions.text import quoted
from tallyback.operators.rows import create_literal_df
from tallyback.sources.csv_files import read_feed, write_csv
from tallyback.sources.filesystem import (
    ZSTD_PARQUET_OPTIONS,
    GZIP_TEXT_OPTIONS,
    exists,
    find_first_existing,
)


def replace_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` with ``df`` and read it back."""
    df.write.mode("overwrite").options(**ZSTD_PARQUET_OPTIONS).parquet(
        f"{folder}/{name}"
    )
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _format_for_csv(df: DataFrame) -> DataFrame:
    """Amounts and times as exact text without trailing zeros, as in ``12.5`` and ``2024-01-05T08:00:00``."""
    amount_exprs = {
        name: amount_text(name)
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        amount_exprs
        | {
            name: expr(f"replace(string({quoted(name)}), ' ', 'T')")
            for name in timestamp_columns
        }
    )


@dataclass(frozen=True)
class Layer:
    """Stores each table as Parquet in ``<folder>/<name>`` and as CSV in ``<folder>/csv/<name>``.

    Attributes:
        gzip_csv: write the CSV copy as ``.csv.gz`` files. Reads accept both compressed and plain CSV.
    """

    spark: SparkSession
    folder: str
    gzip_csv: bool = False

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table in both formats, computing ``df`` once, and return the stored table."""
        stored_df = replace_parquet(df, self.folder, name)
        options = GZIP_TEXT_OPTIONS if self.gzip_csv else {}
        write_csv(
            _format_for_csv(stored_df),
            f"{self.folder}/csv/{name}",
            "overwrite",
            **options,
        )
        return stored_df

    def has(self, name: str) -> bool:
        csv_path = f"{self.folder}/csv/{name}"
        return (
            find_first_existing(
                self.spark, f"{self.folder}/{name}", csv_path, f"{csv_path}.csv"
            )
            is not None
        )

    def read(self, name: str, schema_if_missing: str | None = None) -> DataFrame:
        """Read the table from Parquet, falling back to its CSV copy with string columns.

        If neither exists, return an empty DataFrame when ``schema_if_missing`` is given, and raise otherwise.
        """
        if exists(self.spark, f"{self.folder}/{name}"):
            return self.spark.read.parquet(f"{self.folder}/{name}")
        csv_path = f"{self.folder}/csv/{name}"
        if existing_path := find_first_existing(
            self.spark, csv_path, f"{csv_path}.csv"
        ):
            return read_feed(self.spark, existing_path)
        if schema_if_missing is None:
            raise FileNotFoundError(f"No table {name} in {self.folder}")
        return create_literal_df(self.spark, [], schema_if_missing)
