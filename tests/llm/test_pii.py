"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyback.llm.boosting import BoostedTrees
from tallyback.llm.pii import detect_pii, fit_span_model, redact_pii
from tallyback.llm.pii_examples import generate_synthetic_examples
from tallyback.llm.queries import personal_data, read_table
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import plan_of


def extract_digits(value) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(doc_id, text):
    spans = sorted(
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = (
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def redact_texts(spark, texts) -> list:
    return [
        row.text
        for row in redact_pii(make_corpus(spark, list(enumerate(texts)))).collect()
    ]


def test_rule_based_spans_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        "4111111111111111",
        "1.2.3.4",
        "a@b.c",
        "+1 (555) 010-0199",
        "0255",
        "256",
        "000000",
    ]
    fragments += "\U0001f600@._-+ 07x\né"
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(3000)
    ]
    rows += [
        *make_edge_case_rows(),
        *read_table(spark, sample_dir).select("doc_id", "text").collect(),
    ]
    make_corpus(spark, rows, "spans", "base").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = personal_data(spark, str(tmp_path))
    assert sorted_rows(row[:6] for row in result_df.collect()) == sorted_rows(
        reference_pii_summary(*row) for row in rows
    )
    assert not uses_python_udf(result_df) and "Exchange" not in plan_of(result_df)


def test_model_detects_additional_spans_from_format_and_context(spark):
    secret = "3f9a1c0b7e5d4a2f8c6b0e1d9a7f5c3b2e4d6f80"
    expected = {
        "Please call 415-555-0134 tonight": "Please call [PHONE] tonight",
        "my SSN is 078-05-1120.": "my SSN is [SSN].",
        "pay to GB82 WEST 1234 5698 7654 32 soon": "pay to [IBAN] soon",
        "reach jo.doe [at] example [dot] org now": "reach [EMAIL] now",
        "Alex was born on 1984-03-12 in town": "Alex was born on [BIRTH_DATE] in town",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        f'token = "{secret}"': 'token = "[SECRET]"',
        "\U0001f600 +1 (555) 010-0199, é a@example.com é": "\U0001f600 [PHONE], é [EMAIL] é",
        "root@10.0.0.1 and 4111 1111 1111 1111": "[EMAIL] and [CARD]",
    }
    assert redact_texts(spark, expected) == list(expected.values())


def test_hard_negatives_and_clean_texts_are_not_redacted(spark):
    texts = [
        "see commit 3f9a1c0b7e5d4a2f8c6b0e1d9a7f5c3b2e4d6f80",
        "order 078-05-1120 was shipped on 2021-03-12 at 12:30:05",
        "Apache License, Version 2.0, 1999-2024, costs 1 299 000",
        "the number 9807915762804491 is large",
        generate_text(1, 300),
        "",
        None,
    ]
    assert redact_texts(spark, texts) == texts


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(held_out_df).collect()
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    detected_spans = {
        (i, *span[:3]): span.certain for i, row in enumerate(rows) for span in row.spans
    }
    model_spans = {
        span for span, is_rule_based in detected_spans.items() if not is_rule_based
    }
    assert len(true_spans & set(detected_spans)) > 0.93 * len(true_spans) and len(
        model_spans & true_spans
    ) > 0.95 * len(model_spans)


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + ":",
        "x@y" + ".z" * 100_000,
        "a@example.com é " * 20_000,
    ]
    assert redact_texts(spark, texts) == [*texts[:3], "[EMAIL]", "[EMAIL] é " * 20_000]


def test_preserves_edge_case_rows_and_colliding_columns(spark):
    docs_df = make_corpus(
        spark, make_edge_case_rows(), "spans", "candidates", "c", "span"
    )
    assert sorted_rows(redact_pii(docs_df).collect()) == sorted_rows(docs_df.collect())
    assert redact_pii(make_corpus(spark, [])).collect() == []


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_boosted_trees_are_calibrated_and_match_sql_scores(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (6000, 3)).astype(float)
    true_probabilities = np.where((features[:, 0] > 1) & (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(6000) < true_probabilities
    model = BoostedTrees.fit(features[:4000], labels[:4000], trees=10).calibrated(
        features[4000:], labels[4000:]
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.04
    features_df = spark.createDataFrame(
        [(row,) for row in features[:50].tolist()], "f array<double>"
    )
    scores_df = features_df.selectExpr(model.sql("f"))
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        model.probabilities(features[:50])
    )
