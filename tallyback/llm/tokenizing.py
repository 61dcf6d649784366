"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyback.llm.tasks import batch_by_weight

_MAX_CACHED_WORDS = 320_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_RUN = 256
_BYTES_PER_CALL = 1 << 15

_VISIBLE, _LETTER, _SPACE, _STOP, _LINE_FEED, _TWO_BYTE_LEAD = (
    1 << bit for bit in range(6)
)


def _build_byte_classes() -> bytes:
    classes = np.zeros(256, np.uint8)
    classes[0x21:0x7F] |= _VISIBLE
    classes[list(string.ascii_letters.encode())] |= _LETTER
    classes[ord(" ")] |= _SPACE
    classes[list(b".,;:!?")] |= _STOP
    classes[ord("\n")] |= _LINE_FEED
    classes[
        0xC3:0xE0
    ] |= _TWO_BYTE_LEAD  # No character from U+00C0 to U+07FF is whitespace.
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


class Encoder:
    """Encode text using a ``tokenizers`` file, without adding special tokens, padding or truncating.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at those boundaries
    and token IDs are cached per word. Other tokenizer types encode each text in full.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs for each UTF-8 text."""
        if not self._by_word:
            return [np.array(ids, self.id_type) for ids in self._tokenize(texts)]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
            words.indices
        )
        _, id_offsets, ids = encoded.buffers()
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            np.frombuffer(ids[start:end], self.id_type)
            for start, end in zip(bounds, bounds[1:])
        ]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries first, since words first seen late tend to be the rarest.
            while len(self._known) > _MAX_CACHED_WORDS * 3 // 4:
                self._known.popitem()
        for index, word_ids in zip(
            cache_misses, self._learn([words[index] for index in cache_misses])
        ):
            ids[index] = word_ids
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[index]] = word_ids
        return ids

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words, concatenating them where safe to amortize per-call overhead."""
        data = b"".join(words)
        word_offsets = np.cumsum([0, *map(len, words)])
        is_run_boundary = ~_safe_split_mask(data)[word_offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = [
            data[start:end]
            for start, end in pairwise(word_offsets[is_run_boundary].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._tokenize(runs)), self.id_type)
        bounds = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_offsets, "right")
            * ids.itemsize
        )
        packed_ids = ids.tobytes()
        return [packed_ids[start:end] for start, end in pairwise(bounds.tolist())]

    def _tokenize(self, texts: Sequence[bytes]) -> Iterator[list[int]]:
        for batch in batch_by_weight(texts, len, _BYTES_PER_CALL):
            decoded = [text.decode() for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield encoding.ids


@cache
def load_encoder(path: str) -> Encoder:
    """Load the encoder once per process so its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _splits_at_words(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return token["content"].isascii() and not (
            needs_context or _safe_split_mask(token["content"].encode()).any()
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and all(map(is_split_safe, config.get("added_tokens", ())))
    )


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where ``data`` can be split without changing its pre-tokenization."""
    classes = np.frombuffer(b"\0\0" + data.translate(_BYTE_CLASSES) + b"\0", np.uint8)

    def has_class(offset: int, class_mask: int) -> np.ndarray:
        return (classes[2 + offset : len(classes) + offset] & class_mask) != 0

    end_of_word = (has_class(-1, _VISIBLE) | has_class(-2, _TWO_BYTE_LEAD)) & has_class(
        0, _SPACE | _LINE_FEED
    )
    before_punctuation = has_class(-1, _LETTER) & has_class(0, _STOP)
    after_single_line_feed = (
        has_class(-2, _VISIBLE) & has_class(-1, _LINE_FEED) & has_class(0, _LETTER)
    )
    return end_of_word | before_punctuation | after_single_line_feed
