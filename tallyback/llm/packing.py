"""Sequence packing that places similar documents next to each other in training sequences.

Each document's hashed token counts are randomly projected to a few dimensions. Documents are sorted
along a Hilbert curve through that space, and their concatenated token ids are split into sequences.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyback.llm.columns import text_or_empty
from tallyback.llm.hilbert import hilbert_keys
from tallyback.llm.tasks import map_partitions, map_rows, store
from tallyback.llm.tokenizing import load_encoder
from tallyback.operators.rows import create_literal_df

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NUM_FEATURES = 1024
_DIMENSIONS = 4
_BITS_PER_AXIS = 15


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into chunks at sequence boundaries.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the document's
    ``curve_key``, and the token ``ids`` as little-endian uint32 values. Sequences are numbered
    from 0 in Hilbert order, and only the last may need padding.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Every input row is packed, even with a null or duplicate id. Ties on ``curve_key`` are broken by
    id and then text hash, so the result does not depend on partitioning. Other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` file readable by every executor. Defaults to the
            byte-level BPE in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )

    def tokenize(batches: Iterator[list[tuple]]) -> Iterator[tuple]:
        encoder = load_encoder(tokenizer_path)
        eos_bytes = np.array([end_id], encoder.id_type).tobytes()
        for rows in batches:
            doc_ids, text_hashes, texts = zip(*rows)
            encoded = encoder.encode(texts)
            token_counts = [len(ids) + 1 for ids in encoded]
            token_bytes = [ids.tobytes() + eos_bytes for ids in encoded]
            yield doc_ids, text_hashes, document_hilbert_keys(
                encoded, seed
            ), token_counts, token_bytes

    def split_document(
        doc_id: int | None,
        curve_key: int,
        position: int,
        n_tokens: int,
        token_bytes: bytes,
    ) -> Iterator[tuple]:
        ids = np.frombuffer(token_bytes, f"<u{len(token_bytes) // n_tokens}").astype(
            "<u4"
        )
        boundaries = [
            0,
            *range(
                sequence_length - position % sequence_length, len(ids), sequence_length
            ),
            len(ids),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            sequence_id, offset = divmod(position + start, sequence_length)
            yield doc_id, start, end - start, len(
                ids
            ), sequence_id, offset, curve_key, ids[start:end].tobytes()

    text = make_valid_utf8(text_or_empty())
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64(text), text.cast("binary")
    )
    schema = "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary"
    tokenized = store(
        map_partitions(texts, tokenize, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    with_offsets = tokenized.join(_compute_token_offsets(tokenized.drop("ids")), "row")
    return map_rows(
        with_offsets.select("doc_id", "curve_key", "position", "doc_tokens", "ids"),
        split_document,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
        " curve_key bigint, ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            concatenated_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def document_hilbert_keys(documents: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return the Hilbert curve index of each tokenized document."""
    projection = np.random.default_rng(seed).standard_normal(
        (_NUM_FEATURES, _DIMENSIONS)
    )
    points = np.zeros((len(documents), _DIMENSIONS))
    for point, ids in zip(points, documents):
        # Square roots of relative frequencies form a unit vector, so each coordinate is roughly standard normal.
        point[:] = (
            np.sqrt(
                np.bincount(ids % _NUM_FEATURES, minlength=_NUM_FEATURES)
                / max(len(ids), 1)
            )
            @ projection
        )
    grid_coords = ((1 << _BITS_PER_AXIS) - 1) / (1 + np.exp(-points))
    return hilbert_keys(grid_coords.astype(np.int64), _BITS_PER_AXIS)


def _compute_token_offsets(token_counts: DataFrame) -> DataFrame:
    """Return the global token offset of each ``row`` in Hilbert order. Only keys and counts are sorted."""
    sort_cols = ["curve_key", "doc_id", "text_hash", "row"]
    partitioned = store(
        token_counts.repartitionByRange(*sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    # Only one row per partition is collected to the driver.
    partition_totals = sorted(partitioned.groupBy("range").sum("doc_tokens").collect())
    prefix_sums = accumulate((n_tokens for _, n_tokens in partition_totals), initial=0)
    offset_rows = [
        {"range": partition_id, "base": base}
        for (partition_id, _), base in zip(partition_totals, prefix_sums)
    ]
    partition_offsets = create_literal_df(
        token_counts.sparkSession, offset_rows, "range int, base bigint"
    )
    local_offset = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    ) - col("doc_tokens")
    return partitioned.join(broadcast(partition_offsets), "range").select(
        "row", (col("base") + local_offset).alias("position")
    )
