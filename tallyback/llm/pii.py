"""PII detection and redaction using only built-in Spark functions, without a shuffle.

Candidate spans get a calibrated probability from boosted trees and are filtered by a threshold for each
PII type. Well-formed email and IPv4 addresses, card numbers and international phone
numbers are selected regardless of their probability.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    create_map,
    exists,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyback.llm.boosting import BoostedTrees
from tallyback.llm.columns import (
    element_or_zero,
    between,
    bind_once,
    prefix_scan,
    text_or_empty,
    unique_column_name,
)
from tallyback.llm.pii_candidates import CONTEXT_PATTERNS, find_candidate_spans
from tallyback.llm.pii_examples import generate_synthetic_examples

PII_TYPES = tuple(CONTEXT_PATTERNS)

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    labelled: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.95
) -> SpanModel:
    """Fit a span classifier on ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    Two thirds of the candidates train the trees. The rest are held out to calibrate them and to select
    the lowest threshold per PII type that meets ``min_precision``, with a floor of 0.5.

    Args:
        max_candidates: Maximum number of candidates, sampled by hash across all rows.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    sample = (
        labelled.select(
            xxhash64("text").alias("text_hash"),
            "spans",
            inline(find_candidate_spans(text_or_empty())),
        )
        .filter("NOT certain")
        .select(
            xxhash64("text_hash", "kind", "start", "end").alias("draw"),
            pmod("text_hash", 3) == 0,
            "kind",
            "features",
            exists("spans", matches_candidate).eqNullSafe(True),
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("The labelled rows hold no candidate to learn from.")
    _, is_holdout, pii_types, features, labels = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )
    scores = trees.probabilities(features)
    holdout_masks = {
        pii_type: is_holdout & (pii_types == pii_type) for pii_type in PII_TYPES
    }
    return SpanModel(
        trees,
        {
            pii_type: _select_threshold(scores[mask], labels[mask], min_precision)
            for pii_type, mask in holdout_masks.items()
        },
    )


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model of common PII formats and their context cues, fitted on synthetic sentences."""
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, output_col: str = "spans"
) -> DataFrame:
    """Add an array column of detected PII spans, sorted by start and then in ``PII_TYPES`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the model's ``score``
    and a ``certain`` flag. A span nested in another is dropped unless it is ``certain``.

    Null and empty texts have no spans. Texts are never truncated. Rows are processed independently,
    so ids may be null or duplicated. If ``output_col`` already exists, it is overwritten.
    """
    model = model or default_span_model(docs.sparkSession)
    candidates_col = unique_column_name(docs, "candidates")
    thresholds_sql = ", ".join(
        f"'{pii_type}', {threshold!r}D"
        for pii_type, threshold in model.thresholds.items()
    )
    score_sql = model.trees.sql("c.features")
    scored_spans_sql = f"transform({candidates_col}, c -> struct(c.kind, c.start, c.end, {score_sql} AS score, c.certain))"
    selected_spans = expr(
        f"filter({scored_spans_sql}, span -> span.certain OR span.score >= map({thresholds_sql})[span.kind])"
    )
    return (
        docs.withColumn(candidates_col, find_candidate_spans(text_or_empty()))
        .withColumn(output_col, _drop_nested_spans(selected_spans))
        .drop(candidates_col)
    )


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a type placeholder, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including
    nulls, are unchanged. All rows and all other columns are preserved.
    """
    spans_col = unique_column_name(docs, "spans")
    redacted = bind_once(
        col(spans_col), lambda spans: _redact_spans(col("text").cast("string"), spans)
    )
    return (
        detect_pii(docs, model, spans_col).withColumn("text", redacted).drop(spans_col)
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(scores[scores > 0.5]).tolist()]:
        selected_labels = labels[scores >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return threshold
    return _UNREACHABLE_THRESHOLD


def _sort_spans(spans: Column, key_func) -> Column:
    keyed_spans = transform(
        spans, lambda span: struct(*key_func(span), span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def _drop_nested_spans(spans: Column) -> Column:
    def drop_nested(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_end: F.filter(
                sorted_spans,
                lambda span, i: span["certain"]
                | (span["end"] > element_or_zero(running_max_end, i - 1)),
            ),
        )

    filtered_spans = bind_once(
        _sort_spans(
            spans, lambda s: (s["start"], -s["end"], ~s["certain"], -s["score"])
        ),
        drop_nested,
    )
    return _sort_spans(
        filtered_spans,
        lambda span: (
            span["start"],
            array_position(lit(list(PII_TYPES)), span["kind"]),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    placeholders = create_map(
        *(
            lit(part)
            for pii_type in PII_TYPES
            for part in (pii_type, f"[{pii_type.upper()}]")
        )
    )

    def replace_spans(characters: Column, running_max_end: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = between(
                characters, element_or_zero(running_max_end, i - 1), span["start"]
            )
            return when(
                span["start"] >= element_or_zero(running_max_end, i - 1),
                concat_ws("", gap, placeholders[span["kind"]]),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            substr(text, array_max(running_max_end) + 1),
        )

    redacted = bind_once(
        split(text, ""),
        lambda characters: bind_once(
            prefix_scan(spans["end"], greatest),
            lambda running_max_end: replace_spans(characters, running_max_end),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
