"""Test byte- and word-level substring deduplication against brute-force sliding-window implementations."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyback.llm.fm_index import FMIndex, WaveletTree
from tallyback.llm.queries import read_table, substring_dedup
from tallyback.llm.substring_dedup import remove_repeated_passages
from tallyback.llm.suffix_array import bucket_pointers
from tallyback.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)

COLLIDING_COLUMNS = (
    "anchor",
    "first_id",
    "text_hash",
    "ranges",
    "kept",
    "copies",
    "removed",
)
small_texts = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=14), min_size=1, max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def get_uncovered_symbols(symbols, starts, length):
    coverage_deltas = np.zeros(len(symbols) + 1, int)
    for start in starts:
        coverage_deltas[start] += 1
        coverage_deltas[start + length] -= 1
    return [
        symbol
        for symbol, coverage in zip(symbols, coverage_deltas.cumsum())
        if not coverage
    ]


def without_repeated_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        retained_bytes = bytes(
            get_uncovered_symbols(
                text,
                [
                    i
                    for i, window in enumerate(doc_windows)
                    if window_counts[window] > 1
                ],
                length,
            )
        )
        yield doc_id, retained_bytes, len(text), len(text) - len(retained_bytes)


def without_earlier_passages(rows, length):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    windows = [
        [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokenized_docs
    ]
    min_rank_by_window = {}
    for rank, doc_windows in zip(ranks, windows):
        min_rank_by_window.update(
            {
                window: min(rank, min_rank_by_window.get(window, rank))
                for window in doc_windows
            }
        )
    for (doc_id, _), rank, words, doc_windows in zip(
        rows, ranks, tokenized_docs, windows
    ):
        retained_words = get_uncovered_symbols(
            words,
            [
                i
                for i, window in enumerate(doc_windows)
                if min_rank_by_window[window] < rank
            ],
            length,
        )
        yield doc_id, b" ".join(retained_words).decode(), len(words), len(words) - len(
            retained_words
        )


OPERATORS = [
    pytest.param(remove_repeated_bytes, without_repeated_bytes, 400, id="bytes"),
    pytest.param(remove_repeated_passages, without_earlier_passages, 50, id="words"),
]


def collect_result(df):
    return sorted_rows(df.drop("removed").collect())


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80), st.integers(1, 90))
def test_bucket_pointers_match_sorted_suffixes(symbols, depth):
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    expected = [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert bucket_pointers(np.array(symbols, np.uint8), depth).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=140))
def test_wavelet_tree_range_minimum_matches_brute_force(values):
    ranges = [
        (start, end) for end in range(1, len(values) + 1) for start in range(0, end, 7)
    ]
    actual = WaveletTree(np.array(values)).minimum(np.array(ranges).T)
    assert actual.tolist() == [min(values[start:end]) for start, end in ranges]


@hypothesis_settings
@given(small_texts, st.integers(1, 5))
def test_matching_statistics_count_only_texts_of_lower_rank(texts, threshold):
    ranks = np.arange(len(texts)) // 2
    index = FMIndex(
        np.array([symbol for text in texts for symbol in [*text, 0]]), ranks
    )
    expected = []
    for text, rank in zip(map(bytes, texts), ranks):
        lower_rank_corpus = b"\0".join(
            bytes(other_text)
            for other_text, other_rank in zip(texts, ranks)
            if other_rank < rank
        )
        for start in range(len(text)):
            expected.append(
                max(
                    end - start
                    for end in range(start, len(text) + 1)
                    if text[start:end] in lower_rank_corpus
                )
            )
    text_lengths = np.array([len(text) for text in texts])
    assert (
        index.matching_statistics(np.concatenate(texts), text_lengths, ranks).tolist()
        == expected
    )
    pruned = index.matching_statistics(
        np.concatenate(texts), text_lengths, ranks, threshold
    )
    assert all(
        actual == exact or actual == 0 and exact < threshold
        for actual, exact in zip(pruned, expected)
    )


@pytest.mark.parametrize("remove, brute_force, length", OPERATORS)
def test_handles_duplicates_shared_passages_and_edge_cases(
    spark, remove, brute_force, length
):
    original = generate_text(1, 600)
    passage = generate_text(2, 95)
    long_text = generate_text(3, 280_000)
    rows = [
        (7, original),
        (3, original),
        (9, replace_random_words(original, 1, 4)),
        (10, original.replace(" ", "\n\t")),
        (11, f"{generate_text(4, 30)} {passage} {generate_text(5, 30)} {passage}"),
        (12, f"{passage} {generate_text(6, 60)}"),
        (13, "a" * 401),
        (14, "b" * 400),
        (15, "ho " * 900),
        (16, "ho " * 50),
        (17, long_text),
        (
            18,
            long_text[261_900:262_500]
            + " "
            + " ".join(long_text.split()[262_110:262_190]),
        ),
        *make_edge_case_rows(),
    ]
    assert collect_result(
        remove(make_corpus(spark, rows, *COLLIDING_COLUMNS))
    ) == sorted_rows(brute_force(rows, length))


@pytest.mark.parametrize("remove, brute_force, length", OPERATORS)
def test_splitting_skewed_anchors_preserves_results(
    large_spark, remove, brute_force, length
):
    passage = generate_text("common", 85)
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {passage} {generate_text(-doc_id, 30)}")
        for doc_id in range(1, 40)
    ]
    rows += [(99, rows[5][1]), rows[6]]
    result_df = remove(make_corpus(large_spark, rows), max_pieces=3)
    assert collect_result(result_df) == sorted_rows(brute_force(rows, length))


@pytest.mark.parametrize("remove, brute_force, _", OPERATORS)
def test_small_vocabulary_texts_match_brute_force(spark, remove, brute_force, _):
    rng = random.Random(5)
    rows = [
        (rng.randrange(60), " ".join(rng.choices(["a", "bc"], k=rng.randrange(70))))
        for _ in range(90)
    ]
    length = 26 if remove is remove_repeated_bytes else 11
    assert collect_result(remove(make_corpus(spark, rows), length, 40)) == sorted_rows(
        brute_force(rows, length)
    )


def test_sample_corpus_report_matches_brute_force(spark, sample_dir):
    deduplicated_rows = without_earlier_passages(
        read_table(spark, sample_dir).select("doc_id", "text").collect(), 50
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(retained_text.encode()).hexdigest())
        for doc_id, retained_text, *counts in deduplicated_rows
    ]
    assert sorted(substring_dedup(spark, sample_dir).collect()) == sorted(expected)


def test_byte_dedup_requires_minimum_match_length(spark):
    at_threshold = generate_text(1, 200).replace("é", "e")[:400]
    below_threshold = generate_text(2, 200).replace("é", "e")[:399]
    rows = [
        (1, f"<{at_threshold}>{below_threshold}("),
        (2, f"[[{at_threshold}]{below_threshold})"),
    ]
    removed_by_doc = {
        row.doc_id: row.removed
        for row in remove_repeated_bytes(make_corpus(spark, rows)).collect()
    }
    assert removed_by_doc == {1: [(1, 401)], 2: [(2, 402)]}


def test_passage_dedup_requires_fifty_words_and_keeps_first_occurrence(spark):
    rows = [
        (1, f"a {generate_text(1, 50)} b {generate_text(2, 49)} c"),
        (2, f"d e {generate_text(1, 50)} f {generate_text(2, 49)} g"),
    ]
    removed_by_doc = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(make_corpus(spark, rows)).collect()
    }
    assert removed_by_doc == {1: [], 2: [(2, 52)]}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_corpus(spark, [])).collect() == []
