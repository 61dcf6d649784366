"""Fuzzy matching of strings within edit distance 1, without pairwise comparison.

Each string is aligned to a frame of its own length, or one character longer with a gap at some position.
Two distinct strings have edit distance 1 if and only if they differ at exactly one position in frames
of the same size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyback.operators.joins import lookup_join
from tallyback.workspace import materialize, repartition_if_small


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build ``(a, b)`` edges connecting ``(node, block, text)`` rows within edit distance 1.

    Strings that match outside one position are all linked to their minimum node. These star graphs give
    the same connectivity as all pairs with a linear number of edges. Ranges of positions are checked
    first, which prunes most candidates and keeps long strings cheap. Rows in different blocks are never
    linked. ``texts`` is scanned twice.
    """
    distinct_texts = materialize(
        texts.groupBy("block", "text").agg(F.min("node").alias("a"))
    )
    exact_matches = lookup_join(
        texts, distinct_texts, ["block", "text"], "inner"
    ).selectExpr("a", "node AS b")

    ranges = (
        repartition_if_small(distinct_texts, "a")
        .selectExpr(
            "*", "explode(array(greatest(length(text), 1), length(text) + 1)) AS frame"
        )
        .selectExpr("*", "explode(sequence(0, frame - 1, int(sqrt(frame)))) AS low")
        .selectExpr("*", "least(low + int(sqrt(frame)), frame) AS high")
    )
    # An xxhash64 collision only adds a false-positive candidate; the wider md5 hash determines the edges.
    candidates = materialize(_match_outside_range(ranges, "xxhash64").drop("b"))
    positions = candidates.withColumn("low", expr("explode(sequence(low, high - 1))"))
    fuzzy_matches = _match_outside_range(
        positions.withColumn("high", col("low") + 1), "md5"
    )
    return exact_matches.unionByName(fuzzy_matches.select("a", "b")).filter("a != b")


def _match_outside_range(ranges: DataFrame, hash_function: str) -> DataFrame:
    """Return rows that match another string outside ``[low, high)``, with the group's minimum node as ``b``."""
    match_key = "concat_ws(':', frame, low, length(block), block, left(text, low), right(text, frame - high))"
    keyed_df = ranges.selectExpr("*", f"{hash_function}({match_key}) AS rest")
    shared_keys = (
        keyed_df.groupBy("rest")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return lookup_join(keyed_df, shared_keys.drop("last"), ["rest"], "inner").drop(
        "rest"
    )
