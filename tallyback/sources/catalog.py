"""Register tables and views by name for downstream jobs. Tables persist across processes without a metastore."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyback.sources.filesystem import (
    ZSTD_PARQUET_OPTIONS,
    glob_paths,
    qualify_path,
    read_text,
    create_text_file_atomically,
)


class Warehouse:
    """A catalog database whose tables are stored in ``<folder>/<name>/<build>``.

    Tables follow write-audit-publish: staging only writes files, and publishing points the table at
    them. The data can be validated in between, and readers of the previous build are unaffected.
    Earlier builds stay on storage until the operator's retention policy removes them.

    ``save`` writes a manifest of the published tables, and opening the folder registers them again.
    Views are session-scoped and prefixed with the database name, so warehouses with different
    databases do not collide. Concurrent writers are not supported.

    Attributes:
        notes: job metadata saved with the tables, such as source locations.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = qualify_path(spark, folder)
        self._views: set[str] = set()
        manifest_paths = self._records()
        manifest = (
            json.loads(read_text(spark, manifest_paths[-1]))
            if manifest_paths
            else {"tables": {}, "notes": {}}
        )
        self._tables = manifest["tables"]
        self.notes = manifest["notes"]
        for name in self._tables:
            self._register(name)

    def name_of(self, name: str) -> str:
        """Return the SQL identifier of a view or table in this warehouse."""
        return (
            f"{self.database}__{name}"
            if self.is_view(name)
            else f"{self.database}.{name}"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.name_of(name))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def is_view(self, name: str) -> bool:
        return name in self._views

    def build_of(self, name: str) -> str | None:
        """Return a table's current build ID, or None if it has not been published in this folder."""
        return self._tables.get(name, {}).get("build")

    def publish_view(self, name: str, df: DataFrame) -> None:
        self._views.add(name)
        df.createOrReplaceTempView(self.name_of(name))

    def stage_table(self, name: str, build_id: str, df: DataFrame) -> DataFrame:
        location = f"{self.folder}/{name}/{build_id}"
        df.write.options(**ZSTD_PARQUET_OPTIONS).parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def publish_table(self, name: str, build_id: str, staged_df: DataFrame) -> None:
        self._tables[name] = {"build": build_id, "schema": staged_df.schema.jsonValue()}
        self._register(name)
        self._views.discard(name)

    def save(self) -> None:
        """Atomically write a manifest of the published tables and notes for the next process to load."""
        manifest_json = json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=1
        )
        next_version = (
            max((int(path[-13:-5]) for path in self._records()), default=0) + 1
        )
        create_text_file_atomically(
            self.spark,
            f"{self.folder}/_published/{next_version:08}.json",
            manifest_json,
        )

    def forget(self) -> None:
        """Drop this warehouse's views and tables from the catalog without deleting their files."""
        for name in self._views:
            self.spark.catalog.dropTempView(self.name_of(name))
        self._views.clear()
        for name in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(name)}")

    def _records(self) -> list[str]:
        return glob_paths(self.spark, f"{self.folder}/_published/*.json")

    def _register(self, name: str) -> None:
        table = f"{self.database}.{name}"
        location = f"{self.folder}/{name}/{self.build_of(name)}"
        schema = StructType.fromJson(self._tables[name]["schema"])
        catalog = self.spark.catalog
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self.folder},
        )
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and owns its files; drop it by hand.")
            if self.spark.table(table).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :location",
                    {"location": location},
                )
                catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, location, "parquet", schema)
