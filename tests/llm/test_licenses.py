import random
import re

import pytest

from tallyback.llm import queries
from tallyback.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def notices(spark, *texts):
    rows = (
        scan_licenses(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [row.notices for row in rows]


def test_exact_phrase_counts_match_reference(spark, sample_dir, tmp_path):
    rows = [
        (1, "CC-BY cc by,cc\nBY acc by cc bye"),
        (2, "ALL   rights\treserved; all rights reserved all rights reserved"),
        (3, "all rights reservedé, ball rights reserved, general public licenses"),
        (4, f"{generate_text(1, 200_000)} GNU General Public License"),
        *make_edge_case_rows(),
        *queries.read_table(spark, sample_dir).select("doc_id", "text").collect(),
    ]
    make_corpus(spark, rows, "notices", "base", "n_words").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        reference_license_matches(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all((row.score > 0.8) if row.labels else (row.score == 0) for row in actual)


def test_fuzzy_match_reports_offsets_in_original_text(spark):
    text = (
        "Café «x» — Al1 Rights  Reservd. More"  # Intentional typos simulate OCR errors.
    )
    ((notice,),) = notices(spark, text)
    assert (notice.label, notice.edits, notice.word) == ("reserved", 2, 3)
    assert text[notice.start : notice.end] == "Al1 Rights  Reservd"


def test_matches_within_edit_distance_two(spark):
    rng, texts = random.Random(1), []
    for _ in range(300):
        chars = list("general public license")
        for _ in range(2):
            position = rng.randrange(len(chars))
            chars[position : position + 1] = rng.choice(
                [[], ["x"], [chars[position], "x"]]
            )
        texts.append(f"under the {''.join(chars)} version three")
    assert all(
        [notice.label for notice in doc_notices] == ["gpl"]
        for doc_notices in notices(spark, *texts)
    )


def test_rejects_edit_distance_three_and_spurious_matches(spark):
    assert notices(
        spark, "gxneral pxblic lxcense", "submit license plates", generate_text(2, 5000)
    ) == [[], [], []]


def test_assigns_license_specific_labels(spark):
    actual = notices(
        spark, "Licensed under CC BY-NC 4.0.", "Released under the MIT Licence."
    )
    assert [{notice.label for notice in doc_notices} for doc_notices in actual] == [
        {"cc-by", "cc-by-nc"},
        {"mit"},
    ]


def test_handles_empty_input_and_rejects_invalid_notice(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_corpus(spark, []), [LicenseNotice("any", "ab", 2)])
