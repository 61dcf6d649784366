"""Queries that validate and conform incoming CSV feed files."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.jobs.feeds import audit_deliveries, load_rebate_deliveries
from tallyback.plans import feeds
from tallyback.sources.tables import read_for_parsing
from tallyback.workspace import new_folder


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine data that cannot be loaded and report each file's status and record counts."""
    return audit_deliveries(
        read_for_parsing(spark, data_dir, "feed_files"), new_folder(spark, "feeds")
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected files and invalid records with the reason and raw text, for return to the sender."""
    validated_files = feeds.validate_files(
        read_for_parsing(spark, data_dir, "feed_files")
    )
    return feeds.build_quarantine_records(feeds.inspect_files(validated_files))


def feed_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the headers of accepted files and map them to canonical column names."""
    return feeds.header_mapping(
        feeds.validate_files(read_for_parsing(spark, data_dir, "feed_files"))
    )


def conform_rebate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rebate files into a single typed table."""
    files = read_for_parsing(spark, data_dir, "feed_files")
    return load_rebate_deliveries(files, new_folder(spark, "feeds")).drop(
        "extra_columns"
    )


def conform_dimension_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all roster and supplier files to a common schema."""
    return feeds.conform_dimension_feeds(
        read_for_parsing(spark, data_dir, "feed_files")
    )
