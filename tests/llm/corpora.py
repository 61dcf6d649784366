"""Helpers for building small synthetic text corpora."""

import random

import pyarrow as pa

from tests.support import plan_of

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(tokens)


def make_corpus(spark, rows, *extra_columns: str):
    """Create a DataFrame from ``(doc_id, text)`` rows. Each extra column is filled with its own name."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra_columns},
    }
    return spark.createDataFrame(pa.table(columns))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and blank text, unusual characters, duplicate rows, duplicate IDs and null IDs."""
    duplicate_text = generate_text("twice", 120)
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "\U0001f600 naïve café \x00 ÉCOLE"),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_text("one", 90)),
        (906, generate_text("other", 90)),
        (None, duplicate_text + " and more"),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-5, "word"),
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df) -> bool:
    return any(keyword in plan_of(df) for keyword in ("Python", "Pandas", "Arrow"))
