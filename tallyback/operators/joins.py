"""Joins that handle skewed keys and dimension tables that may be too large to broadcast."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyback.functions.text import quoted
from tallyback.workspace import is_small, materialize

KEY_HASH = "_key_hash"

_SPLITS_PER_PARTITION = 4
_SLOTS_PER_SPLIT = 16


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    one_plan: bool = False,
) -> DataFrame:
    """Run a left or inner equi-join that tolerates heavy key skew in ``facts``, including on null keys.

    Spark broadcasts a side that fits the session's threshold. A dimension of uncertain size is materialized
    and measured first, which can avoid shuffling the facts. Large dimensions use a salted join.

    Args:
        one_plan: Detect hot keys within the join's own query plan, so Spark reuses the shuffles upstream
            of ``facts`` instead of running them twice. Chaining such joins multiplies the plan size.
    """
    if not (facts.isStreaming or is_small(dimension) or is_small(facts)):
        dimension = materialize(dimension)
        if not is_small(dimension):
            return _salted_join(facts, dimension, join_keys, how, one_plan)
    return facts.join(dimension, list(join_keys), how)


def _find_hot_slots(df: DataFrame, keys: Sequence[str]) -> tuple[Column, DataFrame]:
    """Return the hash slot expression and a table of hot slots (``_hot_key``) with salt counts (``_salts``).

    Counting by slot instead of by key avoids shuffling one row per key per task. A slot is hot if it
    fills more than one split, so there are always fewer hot slots than splits.
    """
    num_splits = _SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hash_expr = xxhash64(
        *(col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    )
    slot = pmod(hash_expr, lit(num_splits * _SLOTS_PER_SPLIT))
    slot_counts = df.groupBy(slot.alias("_hot_key")).count()
    total_rows = slot_counts.agg(F.sum("count")).scalar()
    salt_counts = slot_counts.select(
        "_hot_key", ceil(col("count") * num_splits / total_rows).alias("_salts")
    )
    return slot, salt_counts.filter("_salts > 1")


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str,
    one_plan: bool,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in ``facts`` into splits smaller than a partition.

    Only dimension rows in hot slots are replicated.
    """
    slot, salt_counts = _find_hot_slots(facts, join_keys)
    salt_counts = broadcast(salt_counts if one_plan else materialize(salt_counts))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_hot_key", slot).join(
            salt_counts, "_hot_key", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_hot_key", "_salts")

    # Salt by source partition ID, which is stable across task retries.
    left = add_salt(facts, "spark_partition_id() % coalesce(_salts, 1)")
    right = add_salt(dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def aggregate_clustered(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``key`` and other columns, co-locating each key's groups in a partition.

    Each row is still shuffled once, and downstream steps on that key shuffle far less data. Hot keys,
    including null, are aggregated as usual: partially aggregated map-side and spread across all tasks.
    """
    if is_small(df):
        return aggregate(df)
    slot, salt_counts = _find_hot_slots(df, [key])
    hot_slots = [row["_hot_key"] for row in salt_counts.collect()]
    if not hot_slots:
        return aggregate(df.repartition(key))
    is_hot = slot.isin(hot_slots)
    return aggregate(df.filter(~is_hot).repartition(key)).union(
        aggregate(df.filter(is_hot))
    )


def with_group_size(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the row count per non-null key. Uses a join because a window would send a hot key to one task."""
    return lookup_join(df, df.groupBy(key).agg(count("*").alias(output_column)), [key])


def enrich_with_dimension(
    summary: DataFrame,
    dimension: DataFrame,
    join_key: str,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Left-join an aggregate to a dimension that is unique on ``join_key``, filling nulls with defaults."""
    joined_df = summary.join(dimension.select(join_key, *defaults), join_key, "left")
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash expression used to populate a ``KEY_HASH`` column."""
    return xxhash64(*map(quoted, keys))


def null_safe_filter_join(
    df: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str,
    in_memory: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Run a null-safe ``semi`` or ``anti`` join. Join key types must match.

    A side that is bucketed on a stored ``KEY_HASH`` column is not shuffled.

    Args:
        in_memory: Use a shuffle hash join to avoid sorting ``df``. Each partition of ``other`` must fit in memory.
        hot_keys: Deduplicate the keys of ``other`` first, in case they are heavily skewed. This requires
            two hash tables of keys per task and does not affect the result.
    """

    def get_key_hash(side: DataFrame) -> Column:
        return col(KEY_HASH) if KEY_HASH in side.columns else key_hash(join_keys)

    key_struct = struct(*map(quoted, join_keys))
    other_keys = other.select(
        get_key_hash(other).alias("_probe_hash"), *map(quoted, join_keys)
    )
    if hot_keys:
        other_keys = other_keys.distinct()
    lookup_df = other_keys.select("_probe_hash", array(key_struct).alias("_probe"))
    if in_memory:
        lookup_df = lookup_df.hint("shuffle_hash")
    # Use array_contains for the exact match: an equality would become part of the shuffle partitioning key.
    return df.join(
        lookup_df,
        (get_key_hash(df) == col("_probe_hash")) & array_contains("_probe", key_struct),
        how,
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing`` (null-safe). Column types must match.

    Row hashes are matched first, so only potential duplicates need a full-row comparison.
    Both inputs are scanned more than once.
    """
    row_hash = key_hash(incoming.columns).alias(KEY_HASH)
    overlap = materialize(
        incoming.select(row_hash)
        .distinct()
        .join(existing.select(row_hash).distinct(), KEY_HASH, "semi")
    )
    candidates = lookup_join(
        existing.select(*map(quoted, incoming.columns), row_hash),
        overlap,
        [KEY_HASH],
        "inner",
    )
    return incoming.subtract(materialize(candidates.drop(KEY_HASH)))
