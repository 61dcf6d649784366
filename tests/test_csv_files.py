"""Tests that CSV reads return every record or fail, at any split size. The malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from tallyback.sources.csv_files import read_csv, read_numbered_feed, write_csv
from tallyback.sources.csv_records import MalformedCsvError, read_lines
from tests.support import collect_multiset, make_df, collect_rows


@pytest.fixture(scope="module")
def finely_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.maxPartitionNum", "6")
    return session


@pytest.fixture(params=["spark", "finely_split"])
def any_split(request):
    return request.getfixturevalue(request.param)


def write_feed_file(tmp_path, text: str) -> str:
    (tmp_path / "feed.csv").write_bytes(text.encode())
    return str(tmp_path / "feed.csv")


def test_round_trip_preserves_whitespace_quotes_line_breaks_and_microseconds(
    spark, tmp_path
):
    rng = random.Random(6)
    schema = "a string, b string, at timestamp_ntz"
    values = [
        "".join(rng.choices('a,"\\\n\r\t\0 #é😀', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    pairs = [
        ("\rfirst", "a"),
        *zip(values, reversed(values)),
        (None, None),
        ("x" * 99_999, None),
    ]
    df = make_df(
        spark,
        schema,
        [(*pair, datetime(2024, 1, 1, 1, 1, 1, 123456)) for pair in pairs],
    )
    write_csv(df, str(tmp_path / "cells"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "cells"), schema)
    ) == collect_multiset(df)


def test_parses_mixed_line_endings_and_multiline_fields_at_any_split_size(
    any_split, tmp_path
):
    rng = random.Random(8)
    fields = [
        "a",
        "é",
        '5"',
        '5" pipe',
        '"x\r\ny"',
        '",\n,"',
        '"\n"',
        '"""\n\n""a"',
        '"a,""b"""',
        '"\n,"',
    ]
    records = [
        ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for _ in range(200)
    ]
    records.insert(90, 'over many splits,"' + "line\n" * 200 + "x" * 700 + '"\n')
    text = "\n\r\nid,memo\r\n" + "".join(records) + "no,line end"
    path = write_feed_file(tmp_path, "\N{BYTE ORDER MARK}" + text)
    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    df = read_numbered_feed(any_split, path)
    assert df.columns == ["line_no", *header]
    assert sorted(collect_rows(df)) == [
        (line_no, *record) for line_no, record in enumerate(expected, 1)
    ]


def test_file_with_multiline_fields_is_read_in_parallel(finely_split, tmp_path):
    lines_df = read_lines(
        finely_split, write_feed_file(tmp_path, "a,b\n" + '1,"two\nlines"\n' * 200)
    )
    assert len(lines_df.inputFiles()) > 1


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        ('1,"cut off', "never closed"),
        ('1,"cut off\n2,"two\nlines"', "badly quoted"),
        ('1,"a"b', "badly quoted"),
        ("1,1,234.50", "3 fields, not 2"),
        ("   ", "1 fields, not 2"),
    ],
)
def test_malformed_record_raises_with_file_name_and_reason(
    spark, tmp_path, record, reason
):
    valid_records = '1,"a,b"\n' * 50
    with pytest.raises(MalformedCsvError, match=f"feed.csv: .*{reason}"):
        read_csv(
            spark,
            write_feed_file(tmp_path, f"a,b\n{valid_records}{record}\n{valid_records}"),
        )


def test_missing_file_cr_line_endings_and_header_mismatch_raise_clear_errors(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(MalformedCsvError, match="CR alone"):
        read_csv(spark, write_feed_file(tmp_path, "a,b\r1,2\r"))
    with pytest.raises(MalformedCsvError, match="header does not conform"):
        read_csv(spark, write_feed_file(tmp_path, "b,a\n1,2\n"), "a string, b string")
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(
        MalformedCsvError, match="other.csv: the header does not conform"
    ):
        read_csv(spark, str(tmp_path))


def test_lines_are_numbered_by_file_name_and_position(either_spark, tmp_path):
    for name, text in {
        "a": "rank\nz\n",
        "b": "rank\ny\nx\nw\n",
        "c": "rank\nv\nu\n",
        "d": "",
    }.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert sorted(
        collect_rows(read_numbered_feed(either_spark, str(tmp_path)))
    ) == list(enumerate("zyxwvu", 1))
