"""Shared streaming utilities: the landing-folder source and query startup."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyback.sources.filesystem import SUCCESS_MARKER_OPTIONS, exists, glob_paths
from tallyback.sources.tables import SCHEMAS
from tallyback.workspace import tune_task_sizes

# A line may be resent after any delay, so state never expires and must be stored on disk. An
# executor's partitions share one memory budget, so each flushes its writes on commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_COLUMN = "stream_batch"
_query_start_lock = threading.Lock()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_landing(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a landing folder as a stream, using the named table's schema.

    Existing files are used to tune the session's task sizes, as in ``read_table``.
    """
    if glob_paths(spark, folder):
        tune_task_sizes(spark.read.schema(SCHEMAS[table_name]).parquet(folder))
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamTarget:
    """A streaming query's trigger and its output and checkpoint locations, both on shared storage.

    Restarting a query with the same folder resumes from its checkpoint.

    Attributes:
        trigger: by default the query stops once it has caught up; ``{"processingTime": "1 minute"}``
            keeps it running.
        partitions: the number of state partitions; defaults to the session's shuffle partitions. Spark
            never adjusts it adaptively, and it cannot be changed after the first run.
    """

    spark: SparkSession
    folder: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    partitions: int | None = None

    @property
    def table_folder(self) -> str:
        return f"{self.folder}/table"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with RocksDB state store defaults. Explicit session settings take precedence."""
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/progress"
        ).trigger(**self.trigger)
        with _query_start_lock:
            conf = self.spark.conf
            settings = {
                name: value
                for name, value in _STATE_SETTINGS.items()
                if not conf.get(name, None)
            }
            if self.partitions:
                settings["spark.sql.shuffle.partitions"] = str(self.partitions)
            with _temporary_settings(self.spark, settings):
                return checkpointed_writer.start()

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self.start(
            stream_df.writeStream.format("parquet").option("path", self.table_folder)
        )

    def append_batch(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Write a micro-batch to its own partition, overwriting it on replay. For use with ``for_each_batch``."""
        folder = f"{self.table_folder}/{_BATCH_COLUMN}={batch_id}"
        batch_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder, "overwrite")
        return True

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[int, DataFrame], bool],
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which returns False if it was already committed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_batch(batch_id, batch_df):
                # A replayed batch must still be computed, or its state would never be committed.
                batch_df.write.format("noop").mode("append").save()

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def read_appended(self) -> DataFrame:
        """Read all micro-batches committed by ``append`` or ``append_batch``."""
        if exists(self.spark, f"{self.table_folder}/_spark_metadata"):
            return self.spark.read.parquet(self.table_folder)
        success_markers = glob_paths(
            self.spark, f"{self.table_folder}/{_BATCH_COLUMN}=*/_SUCCESS"
        )
        if not success_markers:
            raise FileNotFoundError(f"{self.folder} holds no complete batch yet.")
        return self.spark.read.parquet(
            *(marker.removesuffix("/_SUCCESS") for marker in success_markers)
        )
