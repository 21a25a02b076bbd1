"""Tests for file reading and line parsing. The malformed lines are synthetic test data."""

import gzip
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from tallymill.functions.fields import integer_field, number_field
from tallymill.plans import ingest
from tallymill.settings import configured
from tallymill.sources.tables import read_stream, read_table
from tallymill.sources.text import read_numbered_lines
from tests.compare import to_tuples
from tests.support import frame, number_lines


def parse_number_in_python(text: str, numeric_type: type) -> int | float | None:
    if not re.fullmatch(r" *[-+.eE0-9]+ *", text):
        return None
    try:
        value = numeric_type(text)
    except ValueError:
        return None
    in_range = (
        -(2**63) <= value < 2**63 if numeric_type is int else math.isfinite(value)
    )
    return value if in_range else None


NUMERIC_FIELD_STRATEGY = st.one_of(
    st.text("0019+-.eE fdx\t\n٣", max_size=6),
    st.integers(-(2**64), 2**64).map(str),
    st.floats().map(repr),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(NUMERIC_FIELD_STRATEGY, min_size=100, max_size=200))
def test_numeric_parsing_matches_python(spark, texts):
    text = col("text")
    parsed_df = frame(spark, zip(texts), "text STRING").select(
        integer_field(text), number_field(text)
    )
    assert to_tuples(parsed_df) == [
        (parse_number_in_python(t, int), parse_number_in_python(t, float))
        for t in texts
    ]


def test_loads_ratings_from_csv(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_bytes(
        b"user,movie,rating\r\n1,10,4.5,999\r\n1,x,3\r\n1,2\r\n\r\n 007,10,.5\r\n"
    )
    ratings_df = ingest.load_ratings(spark, {"rating_lines": path}).orderBy("line_id")
    assert to_tuples(ratings_df.drop("line_id")) == [(1, 10, 4.5), (7, 10, 0.5)]


def test_loads_movie_titles_from_csv(spark, tmp_path):
    titles_by_line = {
        '2,"Harbor, The (1999)",Drama': ("Harbor, The (1999)", '"Harbor'),
        '3,"A ""B"""': ('A "B"', '"A ""B"""'),
        '4,"Open, end': ('"Open', '"Open'),
        '5,"Shut"early,x': ('"Shut"early', '"Shut"early'),
        '6,""': ("", '""'),
        "7, ": (" ", " "),
    }
    path = tmp_path / "movies.csv"
    path.write_text("\n".join(["1,the header", *titles_by_line, "1,the header", "8"]))
    movies_df = ingest.load_movies(spark, {"movie_lines": path}).orderBy("movie_id")
    assert to_tuples(movies_df.select("title", "plain_title")) == list(
        titles_by_line.values()
    )


def test_line_ids_follow_file_order_across_splits(spark, tmp_path):
    line_counts = {
        "a small.txt": 3,
        "b.txt": 900,
        "c.txt.gz": 700,
        "d.txt": 0,
        "e.txt": 300,
    }
    expected = []
    for name, line_count in line_counts.items():
        lines = [f"{name} {i}" if i % 7 else "" for i in range(line_count)]
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt"
        ) as file:
            file.writelines(f"{line}\n" for line in lines)
        expected += lines
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        rows = to_tuples(read_numbered_lines(spark, str(tmp_path)))
    assert len({line_id for line_id, _ in rows}) == len(expected)
    assert [line for _, line in sorted(rows)] == expected


def test_read_table_reads_csv_and_validates_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text('id,url,visit_count\n1,"//a/x,""y""",3\n')
    (tmp_path / "swapped.csv").write_text("visit_count,url,id\n3,//a,1\n")
    valid_df = read_table(spark, {"urls": tmp_path / "good.csv"}, "urls")
    swapped_columns_df = read_table(spark, {"urls": tmp_path / "swapped.csv"}, "urls")
    assert to_tuples(valid_df) == [(1, '//a/x,"y"', 3)]
    with pytest.raises(Py4JJavaError, match="header"):
        swapped_columns_df.collect()


def test_parquet_directory_is_not_read_as_text(spark, tmp_path):
    parquet_dir = str(tmp_path / "ratings-v1.2")
    frame(spark, number_lines("1,2,3"), "line_id BIGINT, line STRING").write.parquet(
        parquet_dir
    )
    assert to_tuples(ingest.load_ratings(spark, {"rating_lines": parquet_dir})) == [
        (1, 1, 2, 3.0)
    ]


def test_rejects_missing_path_and_unsupported_stream_format(spark):
    with pytest.raises(ValueError, match="no path"):
        read_table(spark, {}, "urls")
    with pytest.raises(ValueError, match="must be Parquet"):
        read_stream(
            spark, {"rating_lines": "ratings.csv"}, "rating_lines", files_per_batch=1
        )


def test_rejected_lines_are_quarantined_with_first_failure_reason(
    spark, tables, tmp_path
):
    data = tables(
        rating_lines=number_lines("user,movie,rating", "1,2,3", "1,2,NaN", "x,y"),
        movie_lines=number_lines("", "1,Title", "", " "),
        student_lines=number_lines("x,Kim,1,y", "1,Kim,1,nan", "1,Kim,1,y"),
    )
    quarantine_dir = str(tmp_path / "quarantine")
    ingest.rejected_lines(spark, data, quarantine=quarantine_dir)
    assert sorted(
        to_tuples(
            spark.read.parquet(quarantine_dir).select("source", "line_id", "reason")
        )
    ) == [
        ("movie_lines", 1, "header"),
        ("movie_lines", 3, "header"),
        ("movie_lines", 4, "blank"),
        ("rating_lines", 1, "bad_id"),
        ("rating_lines", 3, "bad_number"),
        ("rating_lines", 4, "short"),
        ("student_lines", 1, "bad_id"),
        ("student_lines", 3, "bad_number"),
    ]
