"""Predefined reports over the tables in a corpus directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tallyback.llm.decontamination import find_contamination
from tallyback.llm.jaccard import near_duplicate_groups
from tallyback.llm.language import fit_language_model, identify_languages
from tallyback.llm.licenses import COMMON_NOTICES, scan_licenses
from tallyback.llm.packing import pack_documents
from tallyback.llm.pii import detect_pii
from tallyback.llm.substring_dedup import remove_repeated_passages
from tallyback.llm.suffix_dedup import remove_repeated_bytes
from tallyback.llm.urls import classify_urls, build_rule_table

URL_RULES = {
    "allow": ("example.net/en/", "org/fr/"),
    "block": ("net/", "example.com/de/"),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of the ``certain`` PII spans, plus all spans to redact."""
    detected = detect_pii(read_table(spark, data_dir).select("doc_id", "text"))
    detected = detected.withColumn(
        "base", F.filter("spans", lambda span: span["certain"])
    )
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    return detected.select(
        "doc_id",
        *counts,
        sha2(_serialize_spans("base"), 256).alias("base_sha256"),
        _serialize_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contaminated documents with the matched benchmark item, similarity and match position."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text_hash")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 1024-token sequences, with a checksum of its token ids."""
    return piece_manifest(pack_documents(read_table(spark, data_dir)))


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset", "curve_key")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, *extra_cols
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 5-word shingle count and near-duplicate group at 80% Jaccard similarity."""
    return near_duplicate_groups(read_table(spark, data_dir)).drop("text_key")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which of the ``URL_RULES`` matched."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, **URL_RULES)
    ).drop("url")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of common license phrases, all labels, and its best score."""
    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    exact_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(common_phrases),
    )
    scanned = scan_licenses(read_table(spark, data_dir)).withColumn(
        "base", exact_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")


def _serialize_spans(spans_col: str) -> Column:
    serialized = transform(
        spans_col, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(serialized, ",")
