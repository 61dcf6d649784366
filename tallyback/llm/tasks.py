"""Spark execution helpers: materialize step results and run Python functions on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyback.sources.filesystem import hadoop_path
from tallyback.workspace import materialize, new_folder, transient_shuffles

_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with transient_shuffles(df.sparkSession):
        return materialize(df)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap the Arrow batch size unless it is already configured.

    By default a batch of documents takes tens of megabytes, and the JVM and Python each hold several copies.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES * 3 // 4)


@cache
def _ship_library(context: SparkContext) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    location = f"{new_folder(spark, 'library')}.zip"
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    context.addPyFile(location)


def batch_by_weight(
    items: Iterable, weight: Callable[..., int], limit: int
) -> Iterator[list]:
    """Batch consecutive items up to a total weight of ``limit``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        item_weight = weight(item)
        if batch and batch_weight + item_weight > limit:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += item_weight
    if batch:
        yield batch


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > _BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_oversized_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)]
            )
        elif batch.num_rows:
            yield batch


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, returning integer lists as NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[tuple]]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition.

    ``func`` receives batches of row tuples, each a few megabytes in size, and yields any number of
    output batches, each a sequence of columns.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (
            list(zip(*map(_to_python_values, batch.columns)))
            for batch in _split_oversized_batches(batches)
        )
        for columns in func(row_batches):
            if arrays := [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]:
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""

    def process_partition(batches: Iterator[list[tuple]]) -> Iterator[Sequence]:
        for rows in batches:
            yield list(zip(*(result for row in rows for result in func(*row))))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[list[tuple]], Sequence],
    schema: str,
    weight: Callable[[tuple], int],
    limit: int,
) -> DataFrame:
    """Group rows by the first column and apply ``func``, which maps a list of rows to output columns.

    Small groups are batched into one call, up to a total ``weight`` of ``limit``. Groups are never
    split, so the caller must bound their size.
    """

    def process_partition(batches: Iterator[list[tuple]]) -> Iterator[Sequence]:
        rows = (row for batch in batches for row in batch)
        groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for group_batch in batch_by_weight(
            groups, lambda group: sum(map(weight, group)), limit
        ):
            yield func([row for group in group_batch for row in group])

    group_key = df.columns[0]
    # Fix the partition count: AQE coalesces by byte size, which underestimates the cost of these rows.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df), group_key
    ).sortWithinPartitions(group_key)
    return map_partitions(partitioned_df, process_partition, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
