"""Read and write bucketed Parquet folders, which can be joined on the bucket column without a shuffle.

Spark gets bucketing metadata only from the catalog, so each folder is temporarily registered as an
external table in the current database. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyback.sources.filesystem import qualify_path


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyback_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    folder: str,
    bucket_by: str,
    num_buckets: int,
    sort_by: str,
    **options,
) -> None:
    """Overwrite ``folder`` with ``df``, writing one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, bucket_by)
        .write.bucketBy(num_buckets, bucket_by)
        .sortBy(sort_by)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=qualify_path(spark, folder),
            **options,
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, bucket_by: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed folder. ``bucket_by`` and ``num_buckets`` must match the values used to write it."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({bucket_by}) INTO {num_buckets} BUCKETS LOCATION :folder""",
            {"folder": qualify_path(spark, folder)},
        )
        return spark.table(table_name)
