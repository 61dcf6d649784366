"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

1. Deduplicate identical texts.
2. Prune texts with too many shingles unique to them to reach the similarity threshold.
3. Apply prefix filtering: with shingles ordered from rare to common, two matching texts must share a
   prefix shingle, so both land in that shingle's block. Shingles with the same minimum node id share a
   block, so a near-duplicate is replicated to a few blocks instead of one per shingle.
4. Split blocks into tiles of bounded size and self-join each tile with a signature tree.

Shingles are compared by their 64-bit hashes. Joins on potentially hot keys use materialized tables,
so Spark can split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyback.llm.columns import digest, text_or_empty, unique_column_name
from tallyback.llm.hashing import ngram_hashes, word_hashes
from tallyback.llm.signature_tree import SignatureTree
from tallyback.llm.tasks import map_groups, map_rows, store
from tallyback.operators.graph import connected_components
from tallyback.workspace import release_materialized

# Fixed overhead added to each set's shingle count when sizing tiles. Bounds the number of leaves per tree.
_LEAF_WEIGHT = 128

# Probes can use fewer bits: a collision only makes a shingle look shared, so no text is wrongly pruned.
_PROBE_MASK = 2**48 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for two texts to match.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``words``
    yields one shingle, and a text with no words yields none. ``tile_shingles`` bounds task memory and
    does not affect results.
    """

    words: int = 5
    percent: int = 80
    tile_shingles: int = 250_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must lie in 1 to 100."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.lower().split())
        if 0 < len(words) < self.words:
            words = np.pad(words, (0, self.words - len(words)))
        hashes = np.sort(ngram_hashes(words, self.words))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Pairs that
    are already connected are skipped, so a large group of near-duplicates takes linear work. Only
    highly similar texts that still miss the threshold need pairwise comparison, tile by tile.

    Null and blank texts have no shingles and match nothing. Texts are never truncated.
    Rows are matched on text alone, so duplicate ids are allowed. A row with a null id matches like any
    other but never supplies the component id. Other columns are ignored.
    """
    return _groups(docs, similarity).select(
        "doc_id", "text_key", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``near_duplicate_groups`` group, with all its columns.

    Rows with the same id and text are deduplicated. Null and blank texts belong to no group and are kept.
    """
    key_col = unique_column_name(docs, "identity")
    representatives = _groups(docs, similarity).filter(
        "text_key = first_text AND doc_id <=> component_id"
    )
    keys_to_keep = store(
        representatives.select(struct("doc_id", "text_key").alias(key_col)).distinct()
    )
    return (
        docs.withColumn(key_col, struct(*_doc_key_columns()))
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from input rows to text keys.

    The first DataFrame has the text keys ``a`` < ``b``; the second has ``doc_id``, ``text_key`` and
    ``n_shingles`` for each input row. Exact duplicates are not expanded into pairs. Edge cases are
    handled as in ``near_duplicate_groups``, which is much cheaper if only the groups are needed.
    """
    doc_keys, shingle_sets = _build_shingle_sets(docs, similarity)
    members = _assign_blocks(shingle_sets, similarity)
    unconnected = members.selectExpr(
        "block", "node", "size", "node AS group", "false AS settled"
    )
    edges = store(
        _join_tiles(
            _build_slice_pair_tiles(unconnected, members, similarity),
            similarity,
            spanning=False,
        ).distinct()
    )
    for endpoint in "ab":
        edges = edges.join(
            shingle_sets.selectExpr(
                f"node AS {endpoint}", f"text_key AS key_{endpoint}"
            ),
            endpoint,
        )
    return (
        edges.selectExpr("least(key_a, key_b) AS a", "greatest(key_a, key_b) AS b"),
        doc_keys,
    )


def _doc_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("bigint").alias("doc_id"), digest(text_or_empty()).alias(
        "text_key"
    )


def _groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_keys, shingle_sets = _build_shingle_sets(docs, similarity)
    components = _find_components(shingle_sets, similarity).join(
        shingle_sets.select("node", "text_key"), "node"
    )
    min_doc_ids = (
        doc_keys.filter("n_shingles > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("component_id"))
    )
    texts = store(
        min_doc_ids.join(components.select("text_key", "component"), "text_key", "left")
    )
    release_materialized(shingle_sets)
    candidate = expr(
        "struct(component_id IS NULL AS nameless, component_id, text_key AS first_text)"
    )
    representatives = store(
        texts.dropna(subset="component")
        .groupBy("component")
        .agg(F.min(candidate).alias("first"))
    )
    assignments = texts.join(representatives, "component", "left").select(
        "text_key", coalesce("first", candidate).alias("first")
    )
    return doc_keys.join(assignments, "text_key", "left").selectExpr(
        *doc_keys.columns,
        "coalesce(first.component_id, doc_id) AS component_id",
        "coalesce(first.first_text, text_key) AS first_text",
    )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys and shingle count, and a ``node`` id and ``shingles`` per candidate text."""
    # Probing one hash range is enough to prune most texts. Only the rest need their full shingle sets.
    probe_fraction = min(1.0, 1.5 * (1 - similarity.percent / 100) + 0.01)
    max_probe_hash = np.uint64(min(int(probe_fraction * 2**64), 2**64 - 1))

    def sample_shingles(
        doc_id: int | None, text_key: bytes, text: bytes
    ) -> Iterator[tuple]:
        shingles = similarity.shingles(text)
        yield doc_id, text_key, len(shingles), shingles[
            shingles.view(np.uint64) <= max_probe_hash
        ] & _PROBE_MASK

    def extract_shingles(text_key: bytes, text: bytes) -> Iterator[tuple]:
        shingles = similarity.shingles(text)
        yield text_key, len(shingles), shingles

    texts = docs.select(
        *_doc_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    probed = store(
        map_rows(
            texts,
            sample_shingles,
            "doc_id bigint, text_key binary, n_shingles bigint, probes array<bigint>",
        )
    )
    text_hash = xxhash64("text_key").alias("holder")
    unshared_counts = (
        probed.select(text_hash, "probes")
        .select("holder", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter("holder = last_holder")
        .groupBy("holder")
        .agg(count("*").alias("own"))
    )
    doc_keys = store(probed.drop("probes"))
    candidate_keys = store(
        doc_keys.select("text_key", "n_shingles", text_hash)
        .distinct()
        .join(unshared_counts, "holder", "left")
        .filter(
            f"n_shingles > 0 AND 100 * (n_shingles - coalesce(own, 0)) >= {similarity.percent} * n_shingles"
        )
        .select("text_key")
    )
    release_materialized(probed)
    distinct_texts = texts.select("text_key", "text").dropDuplicates(["text_key"])
    shingle_sets = map_rows(
        distinct_texts.join(candidate_keys, "text_key"),
        extract_shingles,
        "text_key binary, size bigint, shingles array<bigint>",
    )
    return doc_keys, store(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    )


def _assign_blocks(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``(block, node)`` with the node's shingles and the block's ``slices`` and ``hub``.

    The hub is the node most likely to match others. ``reach`` is a node's suffix length from the block's
    first shingle. It bounds the overlap of two nodes whose rarest shared shingle belongs to that block.
    """
    percent = similarity.percent
    postings = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("block")
    )
    shared_shingles = store(shingle_counts.filter("holders > 1"))
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("block")
    )
    prefix_entries = store(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size", "holders", "block")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .filter(f"100 * reach >= {percent} * size")
        .groupBy("node", "size", "block")
        .agg(
            expr(
                f"max((100 + {percent}) * reach - {percent} * size) DIV {percent} AS largest_partner"
            )
        )
    )
    blocks = store(
        prefix_entries.groupBy("block")
        .agg(
            count("*").alias("nodes"),
            F.min("size").alias("smallest"),
            expr("max(struct(largest_partner / size, node)).node AS hub"),
            _slice_count(lit(True), similarity).alias("slices"),
        )
        .filter("nodes > 1")
    )
    members = prefix_entries.join(blocks, "block").filter("largest_partner >= smallest")
    members = store(
        members.select("block", "node", "hub", "slices").join(
            shingle_sets.drop("text_key"), "node"
        )
    )
    release_materialized(shared_shingles, prefix_entries, blocks)
    return members


def _slice_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of tile-sized slices needed for a block's nodes that satisfy ``condition``."""
    weight = F.sum(when(condition, col("size") + _LEAF_WEIGHT).otherwise(0))
    return least(ceil(weight / similarity.tile_shingles), count_if(condition))


def _find_components(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one match.

    The first pass self-joins each slice of a block together with the block's hub. Cross-slice
    comparisons are then needed only for nodes that are not yet connected to the hub.
    """
    members = _assign_blocks(shingle_sets, similarity)
    slice_expr = "explode(if(node = hub, sequence(0L, slices - 1), array(pmod(xxhash64(node), slices)))) AS slice"
    hub_tiles = members.selectExpr("*", slice_expr).selectExpr(
        "xxhash64(block, slice) AS tile", "node", "node AS group", "shingles"
    )
    edges = store(_join_tiles(hub_tiles, similarity, spanning=True))
    components = connected_components(edges)
    multi_slice_members = members.filter("slices > 1")
    if not multi_slice_members.isEmpty():
        node_groups = store(
            multi_slice_members.drop("shingles")
            .join(components, "node", "left")
            .join(components.toDF("hub", "hub_component"), "hub", "left")
            .withColumn("group", coalesce("component", "node"))
            .withColumn("settled", expr("group = coalesce(hub_component, hub)"))
        )
        new_edges = store(
            _join_tiles(
                _build_slice_pair_tiles(node_groups, multi_slice_members, similarity),
                similarity,
                spanning=True,
            )
        )
        if not new_edges.isEmpty():
            components = connected_components(edges.unionByName(new_edges))
    release_materialized(members)
    return components


def _build_slice_pair_tiles(
    nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build two-slice tiles covering every pair of ``nodes`` in a block, unless both are ``settled``."""
    is_settled = col("settled")
    slice_counts = nodes.groupBy("block").agg(
        _slice_count(~is_settled, similarity).alias("open"),
        _slice_count(is_settled, similarity).alias("closed"),
    )
    return (
        nodes.join(store(slice_counts.filter("open > 0")), "block")
        .join(members.select("block", "node", "shingles"), ["block", "node"])
        .withColumn(
            "slice",
            expr(
                "if(settled, open, 0) + pmod(xxhash64(node), if(settled, closed, open))"
            ),
        )
        .withColumn(
            "other", expr("explode(sequence(0L, open - 1 + if(settled, 0, closed)))")
        )
        .withColumn(
            "tile", expr("xxhash64(block, least(slice, other), greatest(slice, other))")
        )
    )


def _join_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the edges ``(a, b)`` within each tile. Small tiles share a tree, whose upper nodes separate them."""

    def find_edges(rows: list[tuple]) -> np.ndarray:
        by_tile_and_size = sorted(rows, key=lambda row: (row[0], len(row[3]), row[1]))
        _, nodes, groups, shingles = zip(
            *{row[1]: row for row in by_tile_and_size}.values()
        )
        tree = SignatureTree(shingles)
        percent = similarity.percent
        edges = (
            tree.spanning_links(percent, np.array(groups))
            if spanning
            else tree.all_links(percent)
        )
        return np.sort(np.take(nodes, np.array(list(edges), np.int64).reshape(-1, 2))).T

    tile_rows = tiles.select("tile", "node", "group", "shingles")
    return map_groups(
        tile_rows,
        find_edges,
        "a bigint, b bigint",
        lambda row: len(row[3]) + _LEAF_WEIGHT,
        similarity.tile_shingles,
    )
