import os

import pytest

import corpus_pipeline
from tallyback.llm.tasks import store
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers"
)

BENCHMARK_TEXT = generate_text("benchmark", 30)


def write_tables(spark, folder, rows):
    docs_df = make_corpus(
        spark, rows, "source", "prediction", "identity", "text_hash", "spans", "ids"
    )
    docs_df.selectExpr(
        "*", "if(doc_id % 2 = 0, 'xx', NULL) AS lang", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{folder}/documents.parquet")
    make_corpus(spark, [(0, BENCHMARK_TEXT)]).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (2, generate_text(2, 900)),
        (3, "12345 !!!"),
        (4, replace_random_words(generate_text(2, 900), 0, 3)),
        (5, f"{generate_text(5, 80)} {BENCHMARK_TEXT}"),
        (6, f"{generate_text(6, 80)} someone@example.com"),  # Synthetic email address.
        *(row for row in make_edge_case_rows() if row[0] not in (904, -5)),
    ]
    docs_df = write_tables(spark, tmp_path, rows)
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df, docs_df = docs_df, store(stage(spark, docs_df, str(tmp_path)))
        doc_ids_by_stage[name] = sorted(
            row.doc_id or 0
            for row in docs_df.collect()
            if name != "packing" or row.start == 0
        )
    assert doc_ids_by_stage == {
        "language_id": [0, 0, 2, 4, 5, 6, 905, 905, 906, 906],
        "jaccard_join": [0, 2, 5, 6, 905, 906, 906],
        **dict.fromkeys(
            ["decontamination", "pii", "packing"], [0, 2, 6, 905, 906, 906]
        ),
    }
    redacted_row = stage_input_df.filter("doc_id = 6").first()
    assert (
        redacted_row.text == f"{generate_text(6, 80)} [EMAIL]"
        and redacted_row.n_chars == len(redacted_row.text)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
