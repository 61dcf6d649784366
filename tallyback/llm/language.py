"""Compression-based language identification: predict the language with the shortest code length."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tallyback.llm.columns import digest, text_or_empty, unique_column_name
from tallyback.llm.ppm import MAX_ORDER, ContextTree, TreeRoot, iter_ngram_batches
from tallyback.llm.tasks import map_partitions, prepare_workers, store
from tallyback.workspace import release_materialized

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, starts, text_indices in iter_ngram_batches(texts, self.order):
            ngram_indices, unique_ngrams = pd.factorize(
                ngrams, sort=True, size_hint=1 << 16
            )
            for lang_bits, tree in zip(bits.T, self.trees.values()):
                np.add.at(
                    lang_bits,
                    text_indices,
                    np.add.reduceat(
                        tree.code_lengths(unique_ngrams)[ngram_indices], starts
                    ),
                )
        return bits


@dataclass(frozen=True)
class DistributedLanguageModel:
    """A model too large to broadcast, stored as one tree root per language and a ``counts`` DataFrame."""

    order: int
    trees: dict[str, TreeRoot]
    counts: DataFrame


AnyLanguageModel = LanguageModel | DistributedLanguageModel


def fit_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> AnyLanguageModel:
    """Fit a byte n-gram model on rows that have a ``text`` and a ``lang``. Rows are not deduplicated.

    Args:
        order: Maximum context length, in bytes.
        max_grams: Maximum number of distinct n-grams in a broadcast model. A larger model stays on
            shared storage and is joined to the texts, which is slower but gives the same results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    partial_counts = _partial_ngram_counts(labelled.dropna(), order)
    counts = store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if counts.count() > max_grams:
        byte_counts = counts.groupBy("lang", expr("gram & 255").alias("byte")).agg(
            F.sum("count").alias("count")
        )
        roots = {
            lang: TreeRoot(
                np.bincount(lang_counts["byte"], lang_counts["count"], 256), order
            )
            for lang, lang_counts in byte_counts.toArrow().to_pandas().groupby("lang")
        }
        return DistributedLanguageModel(order, roots, counts)
    trees = {
        lang: ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
        for lang, lang_counts in counts.toArrow().to_pandas().groupby("lang")
    }
    release_materialized(counts)
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: AnyLanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and its cross-entropy ``bits_per_byte``.

    Predictions use the full text and no other column, so ids may be null or duplicated. Ties are broken
    by language name. The result is ``und`` with score 0 and null bits if the text is null or has no
    letters, or if the model has no languages. Existing columns with these three names are overwritten.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predictions = _with_prediction(docs, model, prediction_col)
    fields = predictions.schema[prediction_col].dataType.names
    return predictions.withColumns(
        {field: col(prediction_col)[field] for field in fields}
    ).drop(prediction_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: AnyLanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose language is identified with enough confidence, leaving all columns unchanged.

    A row is dropped if its text is null, has no letters, scores below ``min_score``, or exceeds
    ``max_bits_per_byte`` even in the best language, as with an unseen script. A model with no
    languages cannot score texts, so it keeps every text that contains a letter.
    """
    if not model.trees:
        return docs.where(_has_letter())
    prediction_col = unique_column_name(docs, "prediction")
    prediction = col(prediction_col)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        _with_prediction(docs, model, prediction_col)
        .where(is_confident)
        .drop(prediction_col)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _partial_ngram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Map ``(key, text)`` rows to partially aggregated ``(key, gram, count)`` rows."""
    key_name, key_type = texts.dtypes[0]

    def count_ngrams(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        for rows in batches:
            texts_by_key = defaultdict(list)
            for key, text in rows:
                texts_by_key[key].append(text)
            for key, group_texts in texts_by_key.items():
                for ngrams, _, _ in iter_ngram_batches(group_texts, order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.repeat(key, len(unique_ngrams)), unique_ngrams, counts

    return map_partitions(
        texts, count_ngrams, f"{key_name} {key_type}, gram bigint, count bigint"
    )


def _with_prediction(
    docs: DataFrame, model: AnyLanguageModel, output_col: str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    text = when(_has_letter(), text_or_empty()).otherwise("").cast("binary")
    if isinstance(model, DistributedLanguageModel):
        key_col = unique_column_name(docs, "text_key")
        predictions = _predict_by_joins(docs.select(text.alias("text")), model).toDF(
            key_col, output_col
        )
        return docs.join(predictions, digest(text) == col(key_col), "left").drop(
            key_col
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batch: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        texts = batch.to_pylist()
        bits = (
            local_model.code_lengths(texts)
            if local_model.trees
            else np.zeros((len(texts), 1))
        )
        return _predict(
            list(local_model.trees), bits, np.array([len(text) for text in texts])
        )

    return docs.withColumn(output_col, predict(text))


def _predict_by_joins(texts: DataFrame, model: DistributedLanguageModel) -> DataFrame:
    """Return the digest and prediction for each distinct text."""
    languages = list(model.trees)
    texts = store(texts.distinct().select(digest(col("text")).alias("key"), "text"))
    ngram_counts = _partial_ngram_counts(texts, model.order)
    ngram_bits = store(_score_ngrams(ngram_counts.select("gram").distinct(), model))
    bit_sums = (
        F.sum(col("count") * col("bits")[lang_index])
        for lang_index in range(len(languages))
    )
    text_bits = (
        ngram_counts.join(ngram_bits, "gram")
        .groupBy("key")
        .agg(array(*bit_sums).alias("bits"))
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(bits: pa.Array, byte_lengths: pa.Array) -> pa.Array:
        return _predict(
            languages,
            bits.flatten().to_numpy().reshape(-1, len(languages)),
            byte_lengths.to_numpy(),
        )

    prediction = predict(coalesce("bits", lit([0.0] * len(languages))), length("text"))
    predictions = store(
        texts.join(text_bits, "key", "left").select(
            "key", prediction.alias("prediction")
        )
    )
    release_materialized(texts, ngram_bits)
    return predictions


def _score_ngrams(ngrams: DataFrame, model: DistributedLanguageModel) -> DataFrame:
    """Return each ``gram`` with its ``bits`` per language. A task loads only one tree branch at a time."""
    roots = list(model.trees.values())

    def score_branch(
        key: tuple, query_ngrams: pa.Table, model_counts: pa.Table
    ) -> pa.Table:
        lang_index, branch = (part.as_py() for part in key)
        tree = roots[lang_index].with_branch(
            branch, model_counts["gram"].to_numpy(), model_counts["count"].to_numpy()
        )
        bits = tree.code_lengths(query_ngrams["gram"].to_numpy())
        return pa.table(
            {"gram": query_ngrams["gram"], "place": query_ngrams["place"], "bits": bits}
        )

    languages = lit(list(model.trees))
    branch = expr("shiftright(gram, 8) & 255 AS branch")
    query_ngrams = ngrams.select(
        explode(lit(list(range(len(roots))))).alias("place"), branch, "gram"
    )
    lang_index = (array_position(languages, col("lang")) - 1).cast("int")
    model_counts = model.counts.select(
        lang_index.alias("place"), branch, "gram", "count"
    )
    cogrouped = query_ngrams.groupBy("place", "branch").cogroup(
        model_counts.groupBy("place", "branch")
    )
    scored = cogrouped.applyInArrow(score_branch, "gram bigint, place int, bits double")
    return scored.groupBy("gram").agg(
        sort_array(collect_list(struct("place", "bits")))["bits"].alias("bits")
    )


def _predict(
    languages: list[str], bits: np.ndarray, byte_lengths: np.ndarray
) -> pa.StructArray:
    is_undetermined = (byte_lengths == 0) | (not languages)
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    columns = {
        "lang_pred": pa.array([UNDETERMINED, *languages]).take(
            np.where(is_undetermined, 0, bits.argmin(axis=1) + 1)
        ),
        "score": pa.array(np.where(is_undetermined, 0.0, posterior)),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(byte_lengths, 1), mask=is_undetermined
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
