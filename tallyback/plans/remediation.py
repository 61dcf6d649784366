"""Split the warehouse sources into valid rows and quarantined rows that would fail data quality checks."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from tallyback.functions.keys import surrogate_key
from tallyback.operators.joins import lookup_join
from tallyback.operators.rows import keep_first
from tallyback.plans.marts import stg_transactions
from tallyback.sources.filesystem import ZSTD_PARQUET_OPTIONS
from tallyback.workspace import materialize


class TriageResult(NamedTuple):
    """All source rows, unmodified, split into valid and quarantined. Quarantined rows add an ``outcome``."""

    kept: DataFrame
    set_aside: DataFrame


def triage_dimension(source: DataFrame, key: str) -> TriageResult:
    """Keep one row per ID, quarantining duplicates as ``repeated_id`` and null IDs as ``null_id``."""
    rows = source.select(struct("*").alias("row"), col(key).cast("string").alias("key"))
    return _triage(
        rows, expr("if(key IS NULL, 'null_id', NULL)"), col("row"), "repeated_id"
    )


def triage_lines(sources: Mapping[str, DataFrame]) -> TriageResult:
    """Keep one valid rebate line per surrogate key and quarantine the rest.

    A valid line has a transaction ID, a known affiliate and a known or null partner. Duplicates are
    resolved by highest amount, latest date, lexicographically smallest affiliate ID, then non-null memo.
    """
    lines = stg_transactions(
        sources["source_rebates"].withColumn("row", struct("*")), "row"
    )
    for kind in ("affiliate", "partner"):
        known_ids = sources[f"source_{kind}s"].selectExpr(
            f"string({kind}_id) AS {kind}_id", f"true AS {kind}_listed"
        )
        lines = lookup_join(lines, known_ids.distinct(), [f"{kind}_id"])
    reject_reason = expr(
        """CASE WHEN transaction_id IS NULL THEN 'null_transaction'
                WHEN affiliate_id IS NULL THEN 'null_affiliate'
                WHEN affiliate_listed IS NULL THEN 'unlisted_affiliate'
                WHEN partner_id IS NOT NULL AND partner_listed IS NULL THEN 'unlisted_partner' END"""
    )
    sort_key = expr(
        """struct(net_amount IS NULL, -net_amount, transaction_date IS NULL, -unix_date(transaction_date),
                  affiliate_id, memo IS NULL, row)"""
    )
    keyed = lines.withColumn(
        "key", surrogate_key("transaction_id", "partner_id", "memo")
    )
    return _triage(keyed, reject_reason, sort_key, "repeated_key")


def _triage(
    rows: DataFrame, reject_reason: Column, sort_key: Column, duplicate_reason: str
) -> TriageResult:
    """Quarantine invalid and duplicate rows, keeping the first valid row per key by ``sort_key``.

    Only rows whose key hash occurs more than once are deduplicated on the full key. Duplicates are
    those candidates minus the retained rows, which avoids ranking all of a key's rows in one task.
    """
    classified = rows.select(
        "row", "key", reject_reason.alias("outcome"), sort_key.alias("precedence")
    )
    valid = classified.filter("outcome IS NULL").withColumn("key_hash", xxhash64("key"))
    dup_hashes = (
        valid.groupBy("key_hash")
        .count()
        .filter("count > 1")
        .selectExpr("key_hash", "true AS is_contested")
    )
    rank_info = expr("if(is_contested, struct(key, precedence), NULL) AS claim")
    flagged = materialize(
        lookup_join(valid, dup_hashes, ["key_hash"]).select("row", rank_info),
        **ZSTD_PARQUET_OPTIONS,
    )
    candidates = flagged.filter("claim IS NOT NULL").select("row", "claim.*")
    deduped = materialize(
        keep_first(candidates, ["key"], "precedence").select("row.*"),
        **ZSTD_PARQUET_OPTIONS,
    )
    kept = flagged.filter("claim IS NULL").select("row.*").unionByName(deduped)
    duplicates = (
        candidates.select("row.*")
        .exceptAll(deduped)
        .withColumn("outcome", lit(duplicate_reason))
    )
    return TriageResult(
        kept,
        classified.filter("outcome IS NOT NULL")
        .select("row.*", "outcome")
        .unionByName(duplicates),
    )
