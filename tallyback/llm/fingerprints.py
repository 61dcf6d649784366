"""Document Merkle trees for equality checks and diffs, using only Spark built-in functions.

Paragraphs are newline-delimited and grouped into sections by content-defined chunking: a section ends
after an empty paragraph, or after about one in four of the others, selected by digest. Inserting a
paragraph therefore leaves the other sections unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyback.llm.columns import (
    element_or_zero,
    between,
    bind_once,
    prefix_scan,
    text_or_empty,
)
from tallyback.llm.tasks import store


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree with a ``root`` and ``sections``, each holding a ``digest`` and its ``paragraphs``.

    Each paragraph has a ``digest``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Digests are hex-encoded SHA-256, so equal roots imply equal texts. Null is treated as an empty string.
    """
    leaves = bind_once(split(coalesce(text, lit("")), "\n"), _build_paragraph_leaves)
    return bind_once(
        bind_once(leaves, _build_section_nodes),
        lambda sections: struct(
            _node_digest("document", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root as ``fingerprint``, replacing columns with those names.

    Null text is treated as empty, and texts are never truncated. Rows are processed independently, so
    ids may be null or duplicated.
    """
    return docs.withColumn("tree", merkle_tree(text_or_empty())).withColumn(
        "fingerprint", col("tree.root")
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the weighted Dice similarity of the two texts' paragraphs, from 0 to 1.

    Each distinct paragraph is weighted by its length including the newline. Order is ignored.
    """

    def paragraph_keys(doc_tree: Column) -> Column:
        leaves = flatten(doc_tree["sections"]["paragraphs"])
        keys = transform(
            leaves,
            lambda leaf: concat_ws(
                ":", leaf["end"] - leaf["start"] + 1, leaf["digest"]
            ),
        )
        return array_distinct(keys)

    def total_length(keys: Column) -> Column:
        return aggregate(
            keys,
            lit(0.0),
            lambda acc, key: acc + substring_index(key, ":", 1).cast("int"),
        )

    # Spark intersects arrays of strings by hashing, but arrays of structs by comparing all pairs.
    similarity = bind_once(
        array(paragraph_keys(tree), paragraph_keys(other)),
        lambda pair: 2
        * total_length(array_intersect(pair[0], pair[1]))
        / total_length(flatten(pair)),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def first_difference(tree: Column, other: Column) -> Column:
    """Return the offset of the first differing paragraph or the end of the shorter text, or null if equal.

    Only one branch is searched: the first mismatched sections, then their first mismatched paragraphs.
    """

    def first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        pairs = zip_with(
            left_nodes, right_nodes, lambda left, right: array(left, right)
        )
        return get(
            F.filter(
                pairs, lambda pair: ~pair[0]["digest"].eqNullSafe(pair[1]["digest"])
            ),
            0,
        )

    def text_end(doc_tree: Column) -> Column:
        return element_at(element_at(doc_tree["sections"], -1)["paragraphs"], -1)["end"]

    sections = first_mismatch(tree["sections"], other["sections"])
    paragraphs = bind_once(
        sections,
        lambda pair: first_mismatch(pair[0]["paragraphs"], pair[1]["paragraphs"]),
    )
    return when(
        tree["root"] != other["root"],
        least(array_min(paragraphs["start"]), text_end(tree), text_end(other)),
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs ``added`` or ``removed`` between two snapshots of a corpus.

    Both inputs must come from ``fingerprint_documents``; the text column is not required. The result has
    ``doc_id``, ``change``, and the ``start`` and ``end`` offsets in the text containing the paragraph.
    Only the changed sections of trees with a changed root are expanded.

    Moved or duplicated paragraphs do not count as edits. A document in only one snapshot is reported as
    entirely added or removed. Rows with the same id, including null, are treated as versions of one document.
    """
    old, new = (
        df.selectExpr("doc_id", "tree.root AS digest", "tree.sections")
        for df in (before, after)
    )
    for children_col in ("sections", "paragraphs"):
        old, new = (
            store(df.select("doc_id", inline(children_col)))
            for df in _find_unmatched(old, new)
        )
    removed, added = _find_unmatched(old, new)
    edits = removed.withColumn("change", lit("removed")).unionByName(
        added.withColumn("change", lit("added"))
    )
    return edits.select("doc_id", "change", "start", "end").distinct()


def _find_unmatched(old: DataFrame, new: DataFrame) -> list[DataFrame]:
    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        right_keys = right.selectExpr(
            "doc_id AS other_id", "digest AS other_digest"
        ).distinct()
        return left.join(
            right_keys, expr("doc_id <=> other_id AND digest = other_digest"), "anti"
        )

    return [anti_join(old, new), anti_join(new, old)]


def _node_digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its tree level, so paragraph and section digests cannot collide."""
    return sha2(concat_ws(":", lit(level), content), 256)


def _build_paragraph_leaves(lines: Column) -> Column:
    def build_leaf(line: Column, next_start: Column) -> Column:
        end = next_start - 1
        start = end - length(line)
        return struct(
            _node_digest("paragraph", line).alias("digest"),
            start.alias("start"),
            end.alias("end"),
        )

    return zip_with(
        lines, prefix_scan(transform(lines, lambda line: length(line) + 1)), build_leaf
    )


def _build_section_nodes(leaves: Column) -> Column:
    def is_section_end(end: Column) -> Column:
        last_leaf = get(leaves, end - 1)
        return (
            (end == size(leaves))
            | (last_leaf["start"] == last_leaf["end"])
            | (last_leaf["digest"] < "4")
        )

    def build_section(paragraphs: Column) -> Column:
        return struct(
            _node_digest("section", paragraphs["digest"]).alias("digest"),
            paragraphs.alias("paragraphs"),
        )

    return bind_once(
        F.filter(sequence(lit(1), size(leaves)), is_section_end),
        lambda ends: transform(
            ends,
            lambda end, i: bind_once(
                between(leaves, element_or_zero(ends, i - 1), end), build_section
            ),
        ),
    )
