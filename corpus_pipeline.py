"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input columns.
Ids and texts may be null or duplicated; see each operator's docstring for how such rows are handled.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyback.llm.decontamination import drop_contaminated
from tallyback.llm.jaccard import drop_near_duplicates
from tallyback.llm.language import fit_language_model, filter_by_language_confidence
from tallyback.llm.packing import assemble_sequences, pack_documents
from tallyback.llm.pii import redact_pii
from tallyback.llm.queries import piece_manifest, read_table
from tallyback.llm.tasks import store
from tallyback.session import get_session
from tallyback.workspace import release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no matching language or no letters."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into full sequences and return each chunk's position, checksum and token ids."""
    return piece_manifest(pack_documents(docs), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs, previous = read_table(spark, sf_dir), []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(*previous)
        previous = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into padded training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(get_session(), arguments.tables)).write.parquet(
        arguments.output
    )
