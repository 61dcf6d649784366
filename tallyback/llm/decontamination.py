"""Finding the documents that quote a benchmark, in built-in functions only.

The shingle at every word of a document is looked up among the benchmark's. Where a document has one of
the shingles that a quote of an item cannot all lack, each of its passages is scored against that item.
Only the places of matching shingles are shuffled, never the documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    pmod,
    size,
    split,
    struct,
    xxhash64,
)

from tallyback.llm.columns import text_or_empty
from tallyback.llm.tasks import store

_SHORT_WORD_LENGTH = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """One row per document and item that it quotes: ``doc_id``, ``item_id``, ``similarity``, ``first_word``.

    Words are runs of letters and digits, in lower case. ``similarity`` is the weighted share of the
    item's distinct shingles that the best passage has, the first if several tie. A shingle weighs less
    the more items have it, so a common question template proves little. An item of fewer words is one
    shingle. A passage starts at any word and is half as long again as the item, which leaves room for
    insertions. Every one that reaches ``min_similarity`` is found, up to collisions of 64-bit hashes.

    Null and blank texts and items match nothing, nor does an item that is one word of up to three
    characters. Texts of any length are searched whole. Ids may be null. Repeated rows are reported
    once, and ``text_hash`` tells apart the texts of a repeated id. Other columns are ignored.

    Args:
        benchmark: ``item_id`` and ``text``.
        max_index_rows: how much of the index is broadcast at once. A larger index is searched in parts.
    """
    telling = f"size(words) > 1 OR length(get(words, 0)) > {_SHORT_WORD_LENGTH}"
    items = (
        benchmark.select("item_id", _words().alias("words")).filter(telling).distinct()
    )
    width = least(size("words"), lit(shingle_words))
    items = store(
        items.withColumns({"item": monotonically_increasing_id(), "width": width})
    )
    items_by_width = dict(items.groupBy("width").count().collect())
    postings = store(
        _build_shingle_index(items, sum(items_by_width.values()), shingle_words)
    )
    index = store(postings.select("shingle").distinct())
    places = _find_shingle_occurrences(
        docs, index, sorted(items_by_width) or [shingle_words], max_index_rows
    )

    # An item's other shingles fall short even all together, so every quote has one of these.
    decisive = postings.filter(
        _weight_fraction("weight_so_far") >= min_similarity
    ).select("shingle", "item")
    suspects = places.join(decisive, "shingle").select("doc", "item").distinct()
    matches = suspects.join(postings, "item").join(places, ["doc", "shingle"])
    return (
        _score_passages(matches)
        .filter(col("similarity") >= min_similarity)
        .groupBy("doc", "item_id")
        .agg(expr("max(struct(similarity, -start AS earliness)) AS best"))
        .selectExpr(
            "doc.doc_id",
            "item_id",
            "best.similarity",
            "-best.earliness AS first_word",
            "doc.text_hash",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` finds nothing."""
    found = store(
        find_contamination(docs, benchmark, **options)
        .select("doc_id", "text_hash")
        .distinct()
    )
    text_hash = xxhash64(coalesce(docs["text"].cast("string"), lit("")))
    return docs.join(
        found,
        docs["doc_id"].eqNullSafe(found["doc_id"]) & (text_hash == found["text_hash"]),
        "anti",
    )


def _words() -> Column:
    return array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")


def _explode_shingles(texts: DataFrame, widest: int) -> DataFrame:
    """One row per ``start`` of ``width`` words, with their hash. The rows live within one generated loop."""
    starts = "if(size(words) < width, NULL, sequence(0, size(words) - width))"
    words = ", ".join(
        f"get(words, if({i} < width, start + {i}, -1))" for i in range(widest)
    )
    return texts.selectExpr("*", f"explode({starts}) AS start").selectExpr(
        "*", f"xxhash64({words}) AS shingle"
    )


def _build_shingle_index(items: DataFrame, item_count: int, widest: int) -> DataFrame:
    """Each item's distinct shingles with their inverse item frequency, summed up from the commonest on.

    ``reach`` is how far after a passage's first shingle its last one starts. The weights are decimals,
    so that adding them and taking them away again leaves no error.
    """
    reach = "size(words) + size(words) DIV 2 - width AS reach"
    postings = (
        _explode_shingles(items, widest)
        .selectExpr("item", "item_id", reach, "shingle")
        .distinct()
    )
    weight = log1p(item_count / count("*")).cast("decimal(18, 16)")
    own = Window.partitionBy("item")
    sums = {
        "total": F.sum("weight").over(own),
        "weight_so_far": F.sum("weight").over(own.orderBy("weight", "shingle")),
    }
    return postings.join(
        postings.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    ).withColumns(sums)


def _find_shingle_occurrences(
    docs: DataFrame, index: DataFrame, widths: list[int], max_index_rows: int
) -> DataFrame:
    """Each ``doc`` and ``start`` at which a ``shingle`` of the index occurs, however many items have it."""
    texts = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), _words().alias("words")
    )
    probes = _explode_shingles(
        texts.withColumn("width", explode(lit(widths))), max(widths)
    )
    parts = max(-(-index.count() // max_index_rows), 1)
    index_parts = (
        index.filter(pmod("shingle", parts) == part) for part in range(parts)
    )
    found = reduce(
        DataFrame.unionByName,
        (probes.join(broadcast(part), "shingle") for part in index_parts),
    )
    return found.select(
        struct("doc_id", "text_hash").alias("doc"), "start", "shingle"
    ).distinct()


def _score_passages(matches: DataFrame) -> DataFrame:
    """The ``similarity`` of the passage from each match on. One that starts between matches is no better.

    A match counts in the passages that reach it and have no earlier match of the same shingle. A running
    sum takes its weight in at the first of them, and out after the last, which starts at the match itself.
    """
    previous = lag("start").over(
        Window.partitionBy("doc", "item", "shingle").orderBy("start")
    )
    first = greatest(previous + 1, col("start") - col("reach"))
    enter = "struct(first_passage AS place, false AS leaving, weight AS change)"
    leave = "struct(start AS place, true AS leaving, -weight AS change)"
    changes = matches.withColumn("first_passage", first).selectExpr(
        "*", f"inline(array({enter}, {leave}))"
    )
    before = (
        Window.partitionBy("doc", "item")
        .orderBy("place", "leaving")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = changes.withColumn("found", F.sum("change").over(before))
    return summed.filter("leaving").withColumn("similarity", _weight_fraction("found"))


def _weight_fraction(weight: str) -> Column:
    return F.round(col(weight).cast("double") / col("total").cast("double"), 9)
