"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyback.workspace import tune_task_sizes, repartition_if_small

SCHEMAS = {
    "bronze_rebates": (
        "transaction_id string, affiliate_id string, partner_id string, transaction_date string,"
        " memo string, net_amount string, rebate_date string, gross_sales string,"
        " received_at timestamp_ntz"
    ),
    "bronze_affiliates": (
        "line_no bigint, affiliate_id string, affiliate_name string, parent_id string,"
        " state string, program_tier string"
    ),
    "bronze_partners": "line_no bigint, partner_id string, partner_name string, partner_type string",
    "feed_files": (
        "file_id bigint, kind string, file_name string, received_at timestamp_ntz, body string"
    ),
    "source_rebates": (
        "transaction_id string, affiliate_id bigint, partner_id bigint, transaction_date date,"
        " memo string, net_amount decimal(18,8), loaded_at timestamp_ntz"
    ),
    "source_affiliates": (
        "affiliate_id bigint, affiliate_name string, parent_id bigint, state string,"
        " program_tier string"
    ),
    "source_partners": "partner_id bigint, partner_name string, partner_type string",
}

BRONZE_TABLES = ("bronze_rebates", "bronze_affiliates", "bronze_partners")
SOURCE_TABLES = ("source_rebates", "source_affiliates", "source_partners")

# Columns that the landing zone adds to a feed. They hold lineage metadata, not business data.
FILE_METADATA = {"line_no": "bigint", "received_at": "timestamp_ntz"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema and bounded task sizes."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    tune_task_sizes(df)
    return df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition small inputs so that expensive text parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), "_metadata.row_index"
    )


def bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the three raw feeds, keyed by table name."""
    fact_table, *dimension_tables = BRONZE_TABLES
    dimension_dfs = {
        name: read_table(spark, data_dir, name) for name in dimension_tables
    }
    return {fact_table: read_for_parsing(spark, data_dir, fact_table)} | dimension_dfs
