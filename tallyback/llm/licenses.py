"""License notice detection with fuzzy matching to tolerate typos and OCR errors.

If a phrase is split into k + 1 seeds, any match with at most k edits contains one seed unchanged. An
Aho-Corasick automaton finds the seeds, and the expensive fuzzy matcher runs only on the text around them.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyback.llm.columns import text_or_empty
from tallyback.llm.tasks import map_rows


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Generic phrases found in most notices.
COMMON_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)

# The generic phrases plus the names and boilerplate of specific licenses.
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "licensed under the apache license", 3),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "alle rechte vorbehalten", 2),
    LicenseNotice("reserved", "todos los derechos reservados", 2),
    LicenseNotice("reserved", "tous droits réservés", 2),
)

_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_SCHEMA = """doc_id bigint, n_words bigint, notices array<struct<
    word: bigint, start: bigint, end: bigint, label: string, phrase: string, edits: int, score: double>>"""


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices``, in text order, for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case and
    differences in word separators. Each match has the index of its first ``word``, its
    ``start`` and exclusive ``end`` in code points, the notice's ``label`` and ``phrase``, the number
    of ``edits``, and a ``score`` of 1 - edits / normalized phrase length.

    Null and empty texts have no words and no notices. Texts are never truncated. Rows are processed
    independently, so ids may be null or duplicated. Other columns are ignored.
    """
    notices = tuple(notices)
    if any(
        len(_normalize_text(notice.phrase.encode())) <= notice.max_edits
        for notice in notices
    ):
        raise ValueError(
            "A phrase must be longer than the number of edits that it allows."
        )

    def scan_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        yield doc_id, *_get_scanner(notices).scan(text)

    return map_rows(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().cast("binary")),
        scan_document,
        _SCHEMA,
    )


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


class _Scanner:
    def __init__(self, notices: tuple[LicenseNotice, ...]):
        self._notices = notices
        self._phrases = [_normalize_text(notice.phrase.encode()) for notice in notices]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            boundaries = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                seeds[phrase[start:end]].append((notice_index, end))
            pattern_template = r"(?<= )(?=[^ ])(?:%s){e<=%d}(?<=[^ ])(?= )"
            self._patterns.append(
                [
                    regex.compile(pattern_template % (phrase, edits))
                    for edits in range(n_seeds)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the notices matched in ``text``."""
        normalized = _normalize_text(text)
        padded = f" {normalized} "
        n_words = normalized.count(" ") + bool(normalized)
        matches = self._matches(padded) if self._notices else []
        if not matches:
            return n_words, []
        word_spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        results, first_word, prev_start = [], -1, 0
        for start, end, edits, notice_index in matches:
            first_word = first_word + padded.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + padded.count(" ", start, end)
            notice = self._notices[notice_index]
            score = 1 - edits / len(self._phrases[notice_index])
            results.append(
                (
                    first_word,
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                    notice.label,
                    notice.phrase,
                    edits,
                    score,
                )
            )
        return n_words, results

    def _matches(self, padded: str) -> list[_Match]:
        """Return verified matches in text order. Overlapping matches of one notice resolve to the fewest edits."""
        seed_hits = self._seeds.iter(padded)
        candidates = {
            (notice_index, last_index + 1 - end)
            for last_index, occurrences in seed_hits
            for notice_index, end in occurrences
        }
        verified = {self._verify(padded, *candidate) for candidate in candidates} - {
            None
        }
        best_matches: list[_Match] = []
        for match in sorted(verified, key=lambda match: (match.notice, match)):
            overlaps = (
                best_matches
                and best_matches[-1].notice == match.notice
                and match.start < best_matches[-1].end
            )
            if not overlaps or match.edits == best_matches[-1].edits == 0:
                best_matches.append(match)
            elif match.edits < best_matches[-1].edits:
                best_matches[-1] = match
        return sorted(best_matches)

    def _verify(self, padded: str, notice_index: int, start: int) -> _Match | None:
        """Return the notice's match with the fewest edits near ``start``, or None if there is no match."""
        for edits, pattern in enumerate(self._patterns[notice_index]):
            window_start = max(0, start - edits - 1)
            if match := pattern.search(
                padded[
                    window_start : start + len(self._phrases[notice_index]) + edits + 1
                ]
            ):
                return _Match(
                    window_start + match.start(),
                    window_start + match.end(),
                    edits,
                    notice_index,
                )
        return None


@cache
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _Scanner:
    return _Scanner(notices)
