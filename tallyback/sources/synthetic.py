"""Generate synthetic feeds of any size, with known anomalies, for demos and load tests.

Each random value is a hash of the seed, a salt and the row's key columns. The output therefore does
not depend on partitioning, and a retried task produces the same rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    floor,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyback.operators.joins import lookup_join
from tallyback.operators.ranking import rank_within
from tallyback.workspace import materialize

_PARTNER_TYPES = ("Distributor", "Manufacturer", "Service")
_STATES = ("CO", "IL", "MI", "OH", "PA", "TX")
_PLACES = (
    "Alder",
    "Birch",
    "Cedar",
    "Hazel",
    "Juniper",
    "Larch",
    "Maple",
    "Rowan",
    "Willow",
)
_OWNERS = (None, 9_000_000_001, 9_000_000_002, 9_000_000_003)


def _random_uniform(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(f"{seed}/{salt}"), *key_columns), 2**53) / 2**53


def _random_choice(choices: Sequence, random_value: Column) -> Column:
    return get(
        array(*map(lit, choices)), floor(random_value * len(choices)).cast("int")
    )


def generate_partners(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate suppliers with IDs from 1 to ``count``."""
    return spark.range(1, count + 1).select(
        col("id").alias("partner_id"),
        format_string(
            "%s Supply %d",
            _random_choice(_PLACES, _random_uniform(seed, "name", "id")),
            "id",
        ).alias("partner_name"),
        _random_choice(_PARTNER_TYPES, _random_uniform(seed, "type", "id")).alias(
            "partner_type"
        ),
    )


def generate_affiliates(
    spark: SparkSession, count: int, seed: int = 0, num_independent: int = 20
) -> DataFrame:
    """Generate shops in tiers 1 to 8. After the first ``num_independent``, about 75% have a parent group."""
    name_suffix = when(
        _random_uniform(seed, "trade", "id") < 0.7, "Body Works"
    ).otherwise("Crash Repair")
    name = format_string(
        "%s %s %d",
        _random_choice(_PLACES, _random_uniform(seed, "place", "id")),
        name_suffix,
        "id",
    )
    return spark.range(1, count + 1).select(
        col("id").alias("affiliate_id"),
        name.alias("affiliate_name"),
        when(
            col("id") > num_independent,
            _random_choice(_OWNERS, _random_uniform(seed, "owner", "id")),
        ).alias("parent_id"),
        _random_choice(_STATES, _random_uniform(seed, "state", "id")).alias("state"),
        _random_choice("12345678", _random_uniform(seed, "tier", "id")).alias(
            "program_tier"
        ),
    )


def generate_rebates(
    affiliates: DataFrame,
    partners: DataFrame,
    num_purchases: int,
    seed: int = 0,
    silent_fraction: float = 0.4,
    start_date: date = date(2024, 1, 1),
    num_days: int = 851,
) -> DataFrame:
    """Generate rebate lines for the given shops and suppliers. About ``silent_fraction`` of shops get none.

    Each purchase is $50 to $12,000 and earns a 5% rebate, and 15% of purchases also earn a 2% bonus
    line. Of all lines, 5% have fractional cents and 2% are refunds.
    """
    active_shops = affiliates.filter(
        _random_uniform(seed, "silent", "affiliate_id") >= silent_fraction
    )
    purchases = affiliates.sparkSession.range(num_purchases)
    for dimension, key in ((active_shops, "affiliate_id"), (partners, "partner_id")):
        ranked_ids = materialize(
            rank_within(dimension.select(key).dropna().distinct(), [], [key])
        )
        with_rank = purchases.withColumn(
            "rank", floor(_random_uniform(seed, key, "id") * ranked_ids.count()) + 1
        )
        purchases = lookup_join(
            with_rank, ranked_ids.select("rank", key), ["rank"], "inner"
        ).drop("rank")

    has_bonus = _random_uniform(seed, "bonus", "id") < 0.15
    lines = purchases.withColumn(
        "line", explode(sequence(lit(0), has_bonus.cast("int")))
    )
    is_base = col("line") == 0
    is_refund = _random_uniform(seed, "refund", "id", "line") < 0.02
    gross_sales = (50 + _random_uniform(seed, "gross", "id") * 11_950).cast(
        "decimal(12,2)"
    )
    rebate = gross_sales * expr("if(line = 0, 0.05, 0.02)")
    has_noise = _random_uniform(seed, "noise", "id", "line") < 0.05
    amount = when(has_noise, rebate + expr("0.00012345")).otherwise(F.round(rebate, 2))
    day_offset = floor(_random_uniform(seed, "day", "id") * num_days).cast("int")
    return lines.select(
        format_string("SYN-%012d", "id").alias("transaction_id"),
        "affiliate_id",
        "partner_id",
        date_add(lit(start_date), day_offset).alias("transaction_date"),
        when(is_refund, "Refund")
        .when(is_base, "Base rebate")
        .otherwise("Bonus")
        .alias("memo"),
        when(is_refund, -amount)
        .otherwise(amount)
        .cast("decimal(18,8)")
        .alias("net_amount"),
        when(is_base & ~is_refund, gross_sales).alias("gross_sales"),
    )
