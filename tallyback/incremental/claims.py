"""Deduplicated claims table, updated incrementally by merging each warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.plans.marts import (
    CLAIM_KEY,
    dedupe_latest,
    enrich_claims,
    stg_transactions,
)
from tallyback.sources.versioned import VersionedTable

_SCHEMA = (
    "transaction_id string, partner_id string, memo string, net_amount decimal(18,2),"
    " affiliate_id string, transaction_date date, times_seen bigint, last_loaded_at timestamp_ntz"
)


class ClaimStore:
    """Stores one row per claim, with its occurrence count and last load time.

    Deduplication keeps the latest row by transaction date, not load order, to match a full rebuild.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _SCHEMA, CLAIM_KEY, bucketed=True)

    def merge(self, source_df: DataFrame, load_number: int) -> None:
        """Upsert the claims from one load of source rows.

        Load numbers must be ascending. An already merged load is skipped, so a merge can be
        retried after a failure without double counting.
        """
        if load_number in self._table.versions():
            return
        staged = stg_transactions(source_df, "loaded_at").selectExpr(
            "* EXCEPT (loaded_at)",
            "bigint(1) AS times_seen",
            "loaded_at AS last_loaded_at",
        )
        claims = dedupe_latest(
            self._table.read(only=staged).unionByName(staged),
            F.sum("times_seen").alias("times_seen"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        self._table.upsert(load_number, claims)

    def read(self) -> DataFrame:
        return enrich_claims(self._table.read(), "times_seen", "last_loaded_at")
