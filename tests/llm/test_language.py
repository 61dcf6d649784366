import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyback.llm import queries
from tallyback.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.corpora import make_corpus, sorted_rows, make_edge_case_rows

TRAINING = [
    ("en", "the cat and the dog went to the other side of the street " * 9),
    ("de", "die katze und der hund gingen über die straße zu den anderen " * 9),
    ("de", None),
    (None, "qqq xxx"),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark, TRAINING))


def reference_bits(training_text: bytes, text: bytes, order: int) -> float:
    training_text, text, bits = b" " * order + training_text, b" " * order + text, 0.0
    for position in range(order, len(text)):
        excluded = set()
        for context_length in range(order, -1, -1):
            context = text[position - context_length : position]
            byte_counts = Counter(
                training_text[i]
                for i in range(order, len(training_text))
                if training_text[i - context_length : i] == context
            )
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if byte_counts:
                bits -= math.log2(
                    byte_counts.get(text[position], len(byte_counts)) / total
                )
            if text[position] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [
        text.encode()
        for text in ("the other cat", "", "über die Straße!", "x", "der dog ging to 東")
    ]
    training_by_lang = {lang: text.encode() for lang, text in TRAINING[:2]}
    expected = [
        [reference_bits(training_by_lang[lang], text, 3) for lang in model.trees]
        for text in texts
    ]
    assert model.code_lengths(texts) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"zhe", b"zzz", b"   "])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256) + (int.from_bytes(context, "big") << 8)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    single_bits, double_bits, long_text_bits = model.code_lengths(
        [b"the cat " * repeats for repeats in (1, 2, 700_000)]
    )
    assert long_text_bits == pytest.approx(
        single_bits + (double_bits - single_bits) * 699_999
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir).select("doc_id", "lang")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert count > 250 and accuracy > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    # These IDs hash to train/test split buckets 2, 1 and 1.
    rows = [(1, "aaa aaa", "first"), (2, "zzz zzz", "second"), (3, "zzz", None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.language_id(spark, str(tmp_path))
        .select("doc_id", "held_out", "lang_pred")
        .collect()
    )
    assert sorted(actual) == [
        (1, False, "first"),
        (2, True, "first"),
        (3, True, "first"),
    ]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15"), (2, "the dog")]
    actual = identify_languages(
        make_corpus(spark, rows, "score", "prediction", "lang"), model
    ).collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(rows)
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        1,
        901,
        902,
        903,
        None,
    }
    assert all(0 <= row.score <= 1 and row.prediction == "prediction" for row in actual)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert identify_languages(make_corpus(spark, [(1, "same")]), tied_model).first()[
        2:4
    ] == ("a", 0.5)


def test_ngram_limit_retains_every_language(spark):
    rows = [("big", "abcdefgh" * 500), ("small", "xxxxxxxxxxxx")]
    assert list(
        fit_language_model(make_labelled_df(spark, rows), max_grams=4).trees
    ) == ["big", "small"]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_model_too_large_to_broadcast_uses_all_ngram_counts(large_spark, order):
    training_df = make_labelled_df(large_spark, TRAINING)
    broadcast_model = fit_language_model(training_df, order)
    distributed_model = fit_language_model(training_df, order, max_grams=4)
    texts = [
        "the other cat",
        "über die Straße!",
        "der dog ging to 東",
        "x",
        "404",
        "",
        None,
    ]
    docs_df = make_corpus(
        large_spark,
        [*enumerate(texts), (0, texts[0]), (None, texts[1])],
        "text_key",
        "prediction",
    )
    expected, actual = (
        sorted_rows(identify_languages(docs_df, model).collect())
        for model in (broadcast_model, distributed_model)
    )
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    expected_scores, actual_scores = (
        np.array([row[-2:] for row in rows], float) for rows in (expected, actual)
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-12, nan_ok=True)
    expected_filtered, actual_filtered = (
        sorted_rows(filter_by_language_confidence(docs_df, model).collect())
        for model in (broadcast_model, distributed_model)
    )
    assert actual_filtered and actual_filtered == expected_filtered


def test_confidence_filter_drops_unrecognized_texts(spark, model):
    docs_df = make_corpus(
        spark,
        [(1, "the dog"), (2, "東京都の天気予報"), (3, "404"), (4, None)],
        "prediction",
    )
    assert filter_by_language_confidence(docs_df, model).collect() == [
        (1, "the dog", "prediction")
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    docs_df = make_corpus(spark, [(1, "the dog"), (2, "")])
    assert [
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    ] == ["und", "und"]
    assert filter_by_language_confidence(docs_df, empty_model).collect() == [
        (1, "the dog")
    ]
    assert identify_languages(make_corpus(spark, []), model).collect() == []
