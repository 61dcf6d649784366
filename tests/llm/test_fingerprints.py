import hashlib

import pytest
from pyspark.sql.functions import col

from tallyback.llm.fingerprints import (
    fingerprint_documents,
    first_difference,
    likeness,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import plan_of

LINES = [generate_text(seed, 12) for seed in range(60)]


def reference_root_hash(text) -> str:
    def digest(*parts) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", line))
        if not line or sections[-1][-1][0] in "0123":
            sections.append([])
    return digest(
        "document", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def compare_pairs(spark, compare_fn, *pairs) -> list:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    trees_df = pairs_df.select(
        merkle_tree(col("a")).alias("a"), merkle_tree(col("b")).alias("b")
    )
    return [row[0] for row in trees_df.select(compare_fn(col("a"), col("b"))).collect()]


def test_root_hashes_match_reference_for_edge_cases_and_long_texts(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "\n".join(LINES)),
        (2, "a\n\nb\n"),
        (3, "\n"),
        (4, generate_text(1, 100_000).replace(" ", "\n")),
    ]
    result_df = fingerprint_documents(
        make_corpus(spark, rows, "tree", "fingerprint")
    ).select("doc_id", "fingerprint")
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (doc_id, reference_root_hash(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(result_df) and "Exchange" not in plan_of(result_df)


def test_likeness_measures_paragraph_overlap(spark):
    pairs = [
        ("abc\nx", "abc\nx"),
        (None, ""),
        ("abc\nx", "abc\nyyyyy"),
        ("abc", "abd"),
        ("a\nb", "b\na\na"),
    ]
    assert compare_pairs(spark, likeness, *pairs) == pytest.approx([1, 1, 8 / 16, 0, 1])


def test_first_difference_returns_offset_in_any_subtree(spark):
    text = "\n".join(LINES)
    edited_pairs = [(text, text.replace(line, line + "!")) for line in LINES]
    assert compare_pairs(spark, first_difference, *edited_pairs) == [
        text.index(line) for line in LINES
    ]
    truncated_pairs = [
        (text, "\n".join(LINES[:num_lines])) for num_lines in range(1, 61)
    ]
    assert compare_pairs(spark, first_difference, *truncated_pairs) == [
        *(len(prefix) for _, prefix in truncated_pairs[:-1]),
        None,
    ]


def test_diff_paragraphs_locates_edits_between_snapshots(spark):
    old_text = "\n".join(LINES)
    new_text = "\n".join(
        [*LINES[:10], "inserted", *LINES[10:40], "rewritten", *LINES[41:]]
    )
    before_df = fingerprint_documents(
        make_corpus(spark, [(1, old_text), (2, "gone"), *make_edge_case_rows()])
    )
    after_df = fingerprint_documents(
        make_corpus(
            spark,
            [(1, new_text), (1, new_text), *make_edge_case_rows()],
            "digest",
            "start",
        )
    )

    def find_span(text, line):
        return text.index(line), text.index(line) + len(line)

    assert sorted(diff_paragraphs(before_df, after_df).collect()) == [
        (1, "added", *find_span(new_text, "inserted")),
        (1, "added", *find_span(new_text, "rewritten")),
        (1, "removed", *find_span(old_text, LINES[40])),
        (2, "removed", 0, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(make_corpus(spark, []))
    assert empty_df.collect() == diff_paragraphs(empty_df, empty_df).collect() == []
