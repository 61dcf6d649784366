"""Path lookups and small-file I/O on the file system that Spark is configured to use."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Create a _SUCCESS marker when a write completes, regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Compression options for line-level tables.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}
GZIP_TEXT_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def find_first_existing(spark: SparkSession, *paths: str) -> str | None:
    return next((path for path in paths if exists(spark, path)), None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own folder."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    filesystem, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(jvm_path) or not filesystem.rename(temp_path, jvm_path):
        raise FileExistsError(path)
