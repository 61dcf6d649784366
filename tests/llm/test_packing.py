import os
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyback.llm.hilbert import hilbert_keys
from tallyback.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tallyback.llm.queries import read_table, sequence_packing
from tallyback.llm.tokenizing import load_encoder
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers"
)

EDGE_CASE_FRAGMENTS = [
    *" \n\n\t\r.,!'sAé×1\u00a0\u0085\u2003\u3000\x1c東",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "\U0001f600",
]


def tokenizer_file(name=DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(ids_of, texts):
    encoded = load_encoder(tokenizer_file()).encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in encoded] == [
        ids_of(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Some  Words,\nand more."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert load_encoder(path).encode([text.encode()])[0].tolist() == expected


def test_packing_round_trip_preserves_all_documents(spark, ids_of):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 60_000)),
        *((doc_id, "a tie") for doc_id in range(2, 9)),
    ]
    chunks_df = pack_documents(
        make_corpus(spark, rows, "ids", "row", "position"),
        sequence_length=100,
        end_id=50256,
    )
    sequences = (
        assemble_sequences(chunks_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    token_ids, token_doc_ids = [], []
    for row in sequences:
        sequence_tokens = np.frombuffer(row.ids, "<u4").tolist()
        assert sequence_tokens[row.n_tokens :] == [7] * (100 - row.n_tokens)
        token_ids += sequence_tokens[: row.n_tokens]
        token_doc_ids += np.repeat(
            np.array(row.doc_ids, object), np.diff([*row.offsets, row.n_tokens])
        ).tolist()
    eos_positions = [
        position for position, token_id in enumerate(token_ids) if token_id == 50256
    ]
    unpacked = [
        (token_doc_ids[end], token_ids[start + 1 : end])
        for start, end in zip([-1, *eos_positions], eos_positions)
    ]
    assert sorted_rows(unpacked) == sorted_rows(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )


def test_sample_packing_is_lossless_and_clusters_by_language(
    spark, large_spark, sample_dir, ids_of
):
    docs_by_id = {row.doc_id: row for row in read_table(spark, sample_dir).collect()}
    tokens_by_doc = {
        doc_id: np.array([*ids_of(row.text), 0], "<u4")
        for doc_id, row in docs_by_id.items()
    }
    chunks = (
        sequence_packing(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    )
    position, packed_token_counts = 0, Counter()
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset, chunk.start) == (
            *divmod(position, 1024),
            packed_token_counts[chunk.doc_id],
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length].tobytes()
        )
        position += chunk.length
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    languages = [docs_by_id[doc_id].lang for doc_id in packed_token_counts]
    assert len(list(groupby(languages))) < 0.2 * len(languages)
    assert sorted(sequence_packing(large_spark, sample_dir).collect()) == sorted(chunks)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_corpus(spark, [])).collect() == []
