"""Versioned merge-on-read Parquet tables, updated in batches without rewriting existing data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyback.functions.text import quoted
from tallyback.operators.joins import KEY_HASH, key_hash, null_safe_filter_join
from tallyback.operators.rows import keep_first, create_literal_df, union_all
from tallyback.sources.bucketed import read_bucketed, write_bucketed
from tallyback.sources.filesystem import SUCCESS_MARKER_OPTIONS, glob_paths
from tallyback.workspace import is_small, estimate_shuffle_partitions


class _Part(NamedTuple):
    """A folder holding one snapshot or change set. Parts sort in the order in which they are applied."""

    version: int
    kind: str
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.version}-{self.kind}-{self.buckets}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as its latest full snapshot plus the changes from later versions.

    Each version has its own folder and is committed only once Spark writes its ``_SUCCESS`` marker.
    Partial writes are therefore invisible, and rewriting a committed version is a no-op. Concurrent
    writers are not supported. Versions before the latest snapshot can be expired from storage.

    Attributes:
        keys: the upsert key columns, compared with null-safe equality.
        bucketed: bucket large versions by key, so that looking up a batch shuffles only the
            batch. Recommended for line-level tables.
        bucket_count: the number of buckets. Defaults to the session's shuffle partition count.
        insert_only: the writer never repeats a key, so reads can skip deduplication.
        sort_by: the sort column of a bucketed table, used for data skipping.
        compact_after: the number of change versions after which a new snapshot is written.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    bucketed: bool = False
    bucket_count: int | None = None
    insert_only: bool = False
    sort_by: str = KEY_HASH
    compact_after: int = 24

    def versions(self) -> list[int]:
        return sorted({part.version for part in self._parts()})

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def replace(self, version: int, rows: DataFrame) -> bool:
        """Write ``rows`` as a full snapshot. Return False if the version is already committed."""
        if version in self.versions():
            return False
        self._write(version, "snapshot", rows)
        return True

    def upsert(self, version: int, rows: DataFrame) -> bool:
        """Upsert ``rows``, which must have unique keys. Return False if the version is already committed."""
        committed_versions = self.versions()
        if not committed_versions or version in committed_versions:
            return self.replace(version, rows)
        self._write(version, "changes", rows)
        if len(self._in_force()) > self.compact_after:
            self._write(version, "snapshot", self.read())
        return True

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest), optionally filtered to the keys in ``only``."""
        parts = self._in_force(as_of)
        if not parts:
            return self._no_rows()
        scans = [self._scan(part) for part in parts]
        if only is not None:
            scans = [
                self._match(part, scan, only, "semi")
                for part, scan in zip(parts, scans)
            ]
        if self.insert_only or len(scans) == 1:
            rows = union_all(scans)
        elif only is not None:
            rows = self._newest(scans)
        else:
            snapshot, *changes = scans
            # No key skew: a key occurs at most once per version, and compaction limits the version count.
            unchanged_rows = self._match(
                parts[0], snapshot, union_all(changes), "anti", hot_keys=False
            )
            rows = unchanged_rows.unionByName(self._newest(changes))
        return rows.drop(KEY_HASH)

    def changes_after(self, version: int) -> DataFrame:
        """Return all rows upserted after ``version``."""
        change_parts = [
            part
            for part in self._parts()
            if part.kind == "changes" and part.version > version
        ]
        return (
            union_all(map(self._scan, change_parts)).drop(KEY_HASH)
            if change_parts
            else self._no_rows()
        )

    def _match(
        self,
        part: _Part,
        scan: DataFrame,
        batch: DataFrame,
        how: str,
        hot_keys: bool = True,
    ) -> DataFrame:
        """Semi or anti join a part to a batch, without sorting if each bucket's batch keys fit in task memory."""
        batch_keys = batch.select(*map(quoted, self.keys))
        use_hash_join = (
            not is_small(batch_keys)
            and estimate_shuffle_partitions(batch_keys) <= part.buckets
        )
        return null_safe_filter_join(
            scan, batch, self.keys, how, use_hash_join, hot_keys
        )

    def _newest(self, scans: Sequence[DataFrame]) -> DataFrame:
        if len(scans) == 1:
            return scans[0]
        all_versions = union_all(
            rows.withColumn("_age", lit(age))
            for age, rows in enumerate(reversed(scans))
        )
        if not self.bucketed:
            return keep_first(all_versions, self.keys, "_age").drop("_age")
        # Adding the hash to the grouping keys gives the same groups and avoids a shuffle. Spark preserves
        # bucketing across a union only if the column has no table qualifier, which the rename removes.
        latest_rows = keep_first(
            all_versions.withColumnRenamed(KEY_HASH, "_bucket"),
            ["_bucket", *self.keys],
            "_age",
        )
        return latest_rows.withColumnRenamed("_bucket", KEY_HASH).drop("_age")

    def _parts(self) -> list[_Part]:
        success_markers = glob_paths(
            self.spark, f"{self.folder}/*-{{changes,snapshot}}-*/_SUCCESS"
        )
        parsed_names = (marker.split("/")[-2].split("-") for marker in success_markers)
        return sorted(
            _Part(int(version), kind, int(num_buckets))
            for version, kind, num_buckets in parsed_names
        )

    def _in_force(self, as_of: int | None = None) -> list[_Part]:
        """Return the latest snapshot and subsequent change parts, up to version ``as_of`` if given."""
        parts = [
            part for part in self._parts() if as_of is None or part.version <= as_of
        ]
        return parts[
            max(
                (i for i, part in enumerate(parts) if part.kind == "snapshot"),
                default=0,
            ) :
        ]

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.schema)

    def _scan(self, part: _Part) -> DataFrame:
        folder = f"{self.folder}/{part.name}"
        if part.buckets:
            schema = f"{self.schema}, {KEY_HASH} bigint"
            return read_bucketed(self.spark, folder, schema, KEY_HASH, part.buckets)
        rows = self.spark.read.schema(self.schema).parquet(folder)
        return self._with_hash(rows) if self.bucketed else rows

    def _with_hash(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(KEY_HASH, key_hash(self.keys))

    def _write(self, version: int, kind: str, rows: DataFrame) -> None:
        if version < max(self.versions(), default=0):
            raise ValueError(
                f"Version {version} is older than what {self.folder} can hold."
            )
        num_buckets = 0
        if self.bucketed and not is_small(rows):
            num_buckets = self.bucket_count or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        folder = f"{self.folder}/{_Part(version, kind, num_buckets).name}"
        if num_buckets:
            hashed_rows = self._with_hash(rows)
            write_bucketed(
                hashed_rows,
                folder,
                KEY_HASH,
                num_buckets,
                self.sort_by,
                **SUCCESS_MARKER_OPTIONS,
            )
        else:
            rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder, "overwrite")
