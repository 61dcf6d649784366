import math
import random
from collections import Counter

import pytest
import regex

from tallyback.llm.decontamination import drop_contaminated, find_contamination
from tallyback.llm.queries import benchmark_contamination, read_table
from tallyback.llm.simhash import block_probe_masks, block_keys, with_simhash
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import JVM_COMPILE_LIMIT, longest_generated_method


def make_benchmark(spark, rows):
    return make_corpus(spark, rows, "words").withColumnRenamed("doc_id", "item_id")


def shingles(text) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_simhash_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    rows = [(hashes, start, width) for width in range(1, 32, 2) for start in (0, 9)]
    for row in with_simhash(
        spark.createDataFrame(rows, "hashes array<long>, start int, width int")
    ).collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[row.start :][: row.width])
            for bit in range(64)
        ]
        assert row.fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > row.width
        )


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    original = 0x1234_5678_9ABC_DEF0
    neighbours = [
        original ^ sum(1 << bit for bit in rng.sample(range(63), radius))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        [(value, 9) for value in [original, *neighbours]], "fingerprint long, width int"
    )
    original_keys, *neighbour_keys = (
        row[0] for row in df.selectExpr(block_keys()).collect()
    )
    probe_keys = {
        key ^ mask for key in original_keys for mask in block_probe_masks(radius)
    }
    assert all(probe_keys.intersection(keys) for keys in neighbour_keys)


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    items = {
        row.item_id: shingles(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    }
    item_frequency = Counter(
        shingle for item_shingles in items.values() for shingle in item_shingles
    )

    def sum_idf(shingle_set) -> float:
        return sum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingle_set
        )

    docs = {
        row.doc_id: shingles(row.text)
        for row in read_table(spark, sample_dir).collect()
    }
    scores = {
        (d, i): sum_idf(doc & item) / sum_idf(item)
        for d, doc in docs.items()
        for i, item in items.items()
    }
    actual = benchmark_contamination(spark, sample_dir)
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    assert expected and {
        row[:2]: row.similarity for row in actual.collect()
    } == pytest.approx(expected)
    assert not uses_python_udf(actual)


def test_generated_window_loop_is_within_jit_compile_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        longest_generated_method(benchmark_contamination(session, sample_dir))
        < JVM_COMPILE_LIMIT
    )


def test_sharded_index_finds_items_of_any_length_at_any_offset(large_spark):
    items = [
        (size, " ".join(f"q{size}w{n}" for n in range(size)))
        for size in [*range(1, 50), 300]
    ]
    docs = [
        (100 * size + offset, f"{generate_text(size, offset)} {text}")
        for size, text in items
        for offset in range(7)
    ]
    actual = find_contamination(
        make_corpus(large_spark, docs),
        make_benchmark(large_spark, items),
        max_index_rows=30_000,
    )
    expected = [(doc_id, doc_id // 100, 1.0, doc_id % 100) for doc_id, _ in docs]
    assert sorted(row[:4] for row in actual.collect()) == expected


def test_scores_edited_and_partial_quotes(spark):
    item = generate_text(1, 54)
    words = item.split()
    rows = [
        (1, f"{generate_text(2, 150_000)} {item}"),
        (2, "!!\n".join(words).upper()),
        (3, f"{generate_text(3, 20)} {replace_random_words(item, 1, 1)}"),
        (4, " ".join([*words[:20], "inserted", *words[20:]])),
        (5, " ".join(words[:44])),
        (6, " ".join(words[:43])),
        (7, " ".join(reversed(words))),
    ]
    actual = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, [(0, item)])
    ).collect()
    assert {row.doc_id: row.similarity for row in actual} == {
        1: 1.0,
        2: 1.0,
        3: 0.9,
        4: 0.92,
        5: 0.8,
    }


def find_best_passages(docs, items, min_similarity=0.8) -> dict:
    item_shingles = {item_id: shingles(text) for item_id, text in items}
    item_frequency = Counter(
        shingle for shingle_set in item_shingles.values() for shingle in shingle_set
    )

    def sum_idf(shingle_set) -> float:
        return math.fsum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingle_set
        )

    best_passages = {}
    for doc_id, text in docs:
        words = text.split()
        doc_shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for item_id, item in items:
            window_size = len(item.split()) * 3 // 2 - 4
            starts = (
                i
                for i, shingle in enumerate(doc_shingles)
                if shingle in item_shingles[item_id]
            )
            weights = (
                (
                    sum_idf(
                        item_shingles[item_id].intersection(
                            doc_shingles[i : i + window_size]
                        )
                    ),
                    -i,
                )
                for i in starts
            )
            best_weight, negated_start = max(weights, default=(0, 0))
            if (
                similarity := round(best_weight / sum_idf(item_shingles[item_id]), 9)
            ) >= min_similarity:
                best_passages[doc_id, item_id] = (similarity, -negated_start)
    return best_passages


def test_finds_quote_with_any_single_word_substitution_at_any_offset(spark):
    # The benchmark items and their edited quotes are synthetic test data.
    rng = random.Random(1)
    short_words = [f"w{n}" for n in range(100)]
    items = [
        (size, " ".join(rng.sample(short_words, size))) for size in [*range(29, 39), 47]
    ]
    quotes = (
        [*text.split()[:n], "changed", *text.split()[n + 1 :]]
        for size, text in items
        for n in range(size)
    )
    docs = list(
        enumerate(
            " ".join(["lead"] * offset + quote)
            for quote in quotes
            for offset in range(6)
        )
    )
    expected = find_best_passages(docs, items)
    actual = find_contamination(
        make_corpus(spark, docs), make_benchmark(spark, items)
    ).collect()
    assert len(actual) == len(expected) == len(docs)
    assert {row[:2]: row[2:4] for row in actual} == expected


@pytest.mark.parametrize("least", [0.3, 0.8])
def test_scattered_and_repeated_fragment_scores_match_brute_force(spark, least):
    # The benchmark items and fragmented documents are synthetic test data.
    rng = random.Random(1)
    template = [f"t{n}" for n in range(12)]
    items = [
        (n, " ".join(template[: n % 3 * 6] + [f"q{n}w{i}" for i in range(6 + 7 * n)]))
        for n in range(10)
    ]

    def sample_fragment(words):
        fragment = words[rng.randrange(len(words) // 2) :][: rng.randint(5, len(words))]
        return " ".join(fragment + ["filler"] * rng.randrange(9))

    docs = [
        (n, " ".join(sample_fragment(items[n % 10][1].split()) for _ in range(6)))
        for n in range(300)
    ]
    actual = find_contamination(
        make_corpus(spark, docs), make_benchmark(spark, items), least
    ).collect()
    assert actual and {row[:2]: row[2:4] for row in actual} == find_best_passages(
        docs, items, least
    )


def test_shared_template_alone_is_not_contamination(spark):
    template = generate_text("template", 50)
    items = [
        (item_id, f"{template} {generate_text(item_id, 8)}") for item_id in range(20)
    ]
    actual = find_contamination(
        make_corpus(spark, [(1, template), (2, items[3][1])]),
        make_benchmark(spark, items),
    )
    assert [row[:2] for row in actual.collect()] == [(2, 3)]


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = generate_text(1, 20)
    items = make_benchmark(
        spark, [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "?!")]
    )
    docs = make_corpus(
        spark,
        [*make_edge_case_rows(), (906, item), (None, item), (1, item), (1, item)],
        "text_hash",
        "words",
        "key",
    )
    assert sorted_rows(
        row[:2] for row in drop_contaminated(docs, items).collect()
    ) == sorted_rows(make_edge_case_rows())


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_corpus(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).collect() == [(1, "a b")]
