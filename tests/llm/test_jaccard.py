import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyback.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallyback.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)

COLLIDING_COLUMNS = ("text_key", "identity", "component_id", "n_shingles", "node")


def shingles(text, shingle_size=5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def all_links(shingle_sets, threshold_pct=80) -> set:
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    }


def partition(num_nodes, edges) -> list[int]:
    group_ids = list(range(num_nodes))
    for edge in edges:
        min_id, max_id = sorted(group_ids[node] for node in edge)
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return group_ids


def brute_force_groups(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    group_ids = partition(len(rows), all_links(shingle_sets, threshold_pct))
    for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids):
        member_ids = [
            row[0]
            for row, other_group_id in zip(rows, group_ids)
            if other_group_id == group_id and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicates above and below the threshold, a transitive chain, and boilerplate-heavy texts."""
    original, boilerplate, chained_text = (
        generate_text(1, 200),
        generate_text(2, 100),
        generate_text(3, 150),
    )
    texts = [replace_random_words(original, i, i % 7) for i in range(60)]
    texts += [f"{boilerplate} {generate_text(100 + i, i)}" for i in range(4, 40)]
    texts += [
        chained_text := replace_random_words(chained_text, step, 2)
        for step in range(12)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=21),
    st.sampled_from([50, 80, 100]),
)
def test_signature_tree_pruning_preserves_all_similar_pairs(
    shingle_sets, threshold_pct
):
    tree = SignatureTree([np.array(list(shingle_set)) for shingle_set in shingle_sets])
    expected = all_links(shingle_sets, threshold_pct)
    assert sorted(map(tuple, tree.all_links(threshold_pct))) == sorted(expected)
    spanning_edges = list(
        tree.spanning_links(threshold_pct, np.arange(len(shingle_sets)))
    )
    group_ids = partition(len(shingle_sets), expected)
    assert partition(len(shingle_sets), spanning_edges) == group_ids and len(
        spanning_edges
    ) == len(shingle_sets) - len(set(group_ids))


def test_distinct_short_texts_have_no_shingle_collisions():
    texts = [
        b" ".join(words)
        for num_words in range(1, 6)
        for words in product([b"a", b"b", b"c"], repeat=num_words)
    ]
    assert len({SimilarityConfig().shingles(text).item() for text in texts}) == len(
        texts
    )
    assert SimilarityConfig().shingles(b" ").size == 0


def test_groups_match_brute_force_at_threshold_and_for_edge_cases(spark):
    words_a = generate_text(4, 104).split()
    words_b = generate_text(5, 104).split()
    long_text = generate_text(6, 120_000)
    rows = [
        (1, " ".join(words_a)),
        (2, " ".join(words_a[:84])),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:83])),
        (5, "Three\tshort WORDS"),
        (6, "three short words"),
        (7, "three short"),
        (8, "École"),
        (9, "école"),
        (10, long_text),
        (11, replace_random_words(long_text, 0, 500)),
        *make_edge_case_rows(),
    ]
    actual = (
        near_duplicate_groups(make_corpus(spark, rows, *COLLIDING_COLUMNS))
        .drop("text_key")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_groups(rows))
    assert {(2, 80, 1), (4, 79, 4), (6, 1, 5), (9, 1, 9), (902, 0, 902)} <= set(
        map(tuple, actual)
    )


def test_multi_tile_blocks_match_brute_force(large_spark):
    result_df = near_duplicate_groups(
        make_corpus(large_spark, make_near_duplicate_rows()),
        SimilarityConfig(tile_shingles=1500),
    )
    assert sorted_rows(result_df.drop("text_key").collect()) == sorted_rows(
        brute_force_groups(make_near_duplicate_rows())
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = list(
        enumerate(dict.fromkeys(text for _, text in make_near_duplicate_rows()))
    )
    pairs_df, members_df = find_similar_pairs(
        make_corpus(spark, rows), SimilarityConfig(3, 75, tile_shingles=4000)
    )
    doc_id_by_key = {row.text_key: row.doc_id for row in members_df.collect()}
    actual = sorted(
        tuple(sorted((doc_id_by_key[a], doc_id_by_key[b])))
        for a, b in pairs_df.collect()
    )
    assert actual == sorted(all_links([shingles(text, 3) for _, text in rows], 75))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, generate_text(1, 100)),
        (1, replace_random_words(generate_text(1, 100), 0, 1)),
        (1, generate_text(1, 100)),
        *make_edge_case_rows(),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, rows, *COLLIDING_COLUMNS))
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    expected = [1, 901, 902, 903, 904, 905, 906, 906, None, None, -5]
    assert sorted(repr(row.doc_id) for row in deduplicated_df.collect()) == sorted(
        map(repr, expected)
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
