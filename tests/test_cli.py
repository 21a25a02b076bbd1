"""Tests for the CLI. All input files, including their malformed lines, are synthetic."""

import pytest

from tallymill.catalog import JOBS
from tallymill.cli import main
from tests.compare import to_tuples
from tests.support import to_webkit_timestamp

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_help(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: tallymill" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["top_words"], ["top_words", "--table", "novels=a.txt"]]
)
def test_missing_or_unknown_input_is_a_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "job", ["rejected_lines", "score_pending_flights", "stream_word_counts"]
)
def test_persistent_output_requires_directory(capsys, job):
    with pytest.raises(SystemExit):
        main([job, "--data", "anywhere"])
    assert "arguments are required" in capsys.readouterr().err


def test_top_words_prints_each_word_with_its_count(capsys, tmp_path):
    (tmp_path / "book.txt").write_text("Banana banana cherry\n\nfig\n")
    main(["top_words", "--table", f"book_lines={tmp_path}/*.txt"])
    assert capsys.readouterr().out == "banana\t2\ncherry\t1\n"


def test_recommendations_from_csv_files_are_printed_in_rank_order(capsys, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "user,movie,rating\n7,1,4\n8,1,2\n8,2,5\n8,3,3\nbroken\n"
    )
    (tmp_path / "movies.csv").write_text('movie,title\n1,First\n2,"Second, The"\n')
    table_args = [
        f"--table={kind}_lines={tmp_path}/{kind}s.csv" for kind in ("rating", "movie")
    ]
    main(["recommend_for_user", *table_args, "--user", "7", "--min-common", "1"])
    assert (
        capsys.readouterr().out
        == "1. Second, The\n2. (movie 3, not in the catalog)\n3. First\n"
    )


def test_filters_by_time_range_and_writes_to_output_dir(spark, tables, tmp_path):
    visits = [
        (hour, 1, to_webkit_timestamp(f"2021-06-01 {hour}:00")) for hour in (11, 12, 13)
    ]
    data_dir = tables(urls=[(1, "//a", 0)], visits=visits)
    output_dir = str(tmp_path / "out")
    time_range_args = ["--start", "2021-06-01T12:00", "--end", "2021-06-02"]
    main(["top_domains", "--data", data_dir, *time_range_args, "--output", output_dir])
    assert to_tuples(spark.read.parquet(output_dir)) == [(1, "a", 2)]


def test_omitted_time_range_bound_uses_default(capsys, tables):
    data_dir = tables(
        urls=[(1, "//a", 0)], visits=[(1, 1, to_webkit_timestamp("2020-03-19"))]
    )
    main(["domain_week_change", "--data", data_dir, "--start", "2020-03-20"])
    assert "|a     |1       |0  |-1.0  |" in capsys.readouterr().out


def test_state_averages_accepts_pair_arguments(capsys):
    main(["state_averages", "--pair", "North=2", "--pair", "North=3"])
    assert "|North     |5    |2  |2.5 |" in capsys.readouterr().out


def test_stream_resumes_from_stored_state(capsys, tables, tmp_path):
    for amount in (2, 3):
        data_dir = tables(state_values=[("North", amount)])
        main(
            [
                "stream_state_averages",
                "--data",
                data_dir,
                "--store",
                str(tmp_path / "store"),
            ]
        )
    assert "|North     |2  |2.5 |" in capsys.readouterr().out
