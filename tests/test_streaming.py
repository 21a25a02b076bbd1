"""Tests for streaming jobs with out-of-order rows, multiple micro-batches and restarts.

The student records and malformed lines are synthetic test data.
"""

import random
from pathlib import Path
from threading import Thread
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.catalog import STREAM_JOBS
from tallymill.incremental.stored_table import StoredTable
from tallymill.scratch import checkpoint_root
from tallymill.settings import SNAPSHOT_EVERY, configured
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming import results_sql
from tallymill.streaming.flights import stream_flight_scoring
from tallymill.streaming.run import StreamRun
from tallymill.streaming.students import quarantine_table, stream_student_grades
from tallymill.streaming.totals import stream_state_averages, stream_word_counts
from tests.awkward import edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.support import number_lines

SOURCE_TABLE_BY_JOB = {
    "stream_word_counts": "book_lines",
    "stream_state_averages": "state_values",
    "stream_people_degrees": "relationships",
    "stream_top_domains": "visits",
    "stream_hourly_domain_visits": "visits",
    "stream_student_grades": "student_lines",
    "stream_movie_ratings": "rating_lines",
    "stream_user_similarity": "rating_lines",
}


def crash_after_first_write(monkeypatch, start_job) -> None:
    """Run a job and make it fail after a batch is upserted but before Spark commits the batch."""
    original_upsert = StoredTable.upsert

    def upsert_and_crash(table, rows, version):
        original_upsert(table, rows, version)
        if not table.path.endswith("/owner"):
            raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(StoredTable, "upsert", upsert_and_crash)
        start_job()


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_matches_sql_after_out_of_order_batches_and_crash(
    spark, tables, tmp_path, monkeypatch, name
):
    edge_cases = edge_case_tables()
    source = SOURCE_TABLE_BY_JOB[name]
    rows = random.Random(1).sample(edge_cases[source], len(edge_cases[source]))
    data = tables(urls=edge_cases["urls"], **{source: rows[0::3]})
    run = StreamRun(str(tmp_path / "store"), files_per_batch=1)

    def start_job():
        return STREAM_JOBS[name](spark, data, run=run)

    with configured(spark, {SNAPSHOT_EVERY.key: "1"}):
        start_job()
        tables(**{source: rows[1::3]})
        tables(**{source: rows[2::3]})
        crash_after_first_write(monkeypatch, start_job)
    assert assert_matches_sql(start_job(), data, getattr(results_sql, name.upper())) > 0


def test_each_malformed_student_line_is_quarantined_once(
    spark, tables, tmp_path, monkeypatch
):
    data = tables(student_lines=number_lines("7,Kim,001,3.6", "7,Kim,001,oops", ""))
    run = StreamRun(str(tmp_path / "store"))
    crash_after_first_write(
        monkeypatch, lambda: stream_student_grades(spark, data, run=run)
    )
    assert to_tuples(stream_student_grades(spark, data, run=run)) == [
        (7, "Kim", "001", "A")
    ]
    assert sorted(to_tuples(quarantine_table(spark, run.store).read())) == [
        (2, "7,Kim,001,oops", "bad_number"),
        (3, "", "blank"),
    ]


def test_flight_scoring_reuses_model_after_restart(spark, tables, tmp_path):
    flights = edge_case_tables()["flights"]
    data = tables(flights=flights)
    run = StreamRun(str(tmp_path / "store"))
    initial_rows = to_tuples(stream_flight_scoring(spark, data, run=run))

    # Append the same schedules with outlier departure times that would skew a retrained model.
    tables(
        flights=[
            (flight_id + 1_000, *fields, "23:59") for flight_id, *fields, _ in flights
        ]
    )
    resumed_rows = to_tuples(stream_flight_scoring(spark, data, run=run))
    predictions = {flight_id: prediction for flight_id, _, prediction in resumed_rows}
    assert set(initial_rows) < set(resumed_rows) and len(predictions) == len(
        resumed_rows
    )
    repeated_ids = [
        flight_id
        for flight_id, _, _ in initial_rows
        if flight_id + 1_000 in predictions
    ]
    assert repeated_ids and all(
        predictions[f] == predictions[f + 1_000] for f in repeated_ids
    )


def test_flight_scoring_waits_for_training_data(spark, tables, tmp_path):
    holdout_flight = (
        1_000_003,
        "X-1",
        "03/01/20",
        "00:10",
        "03/01/20",
        "QAAA",
        "QBBB",
        "00:15",
    )
    data = tables(flights=[holdout_flight])
    run = StreamRun(str(tmp_path / "store"))
    assert stream_flight_scoring(spark, data, run=run).isEmpty()
    tables(flights=edge_case_tables()["flights"])
    resumed_rows = to_tuples(stream_flight_scoring(spark, data, run=run))
    assert holdout_flight[0] in {flight_id for flight_id, *_ in resumed_rows}
    assert_same_rows(resumed_rows, to_tuples(stream_flight_scoring(spark, data)))


def test_scratch_tables_are_cleaned_up_across_batches(spark, tables, tmp_path):
    for line_id in range(20):
        data = tables(student_lines=[(line_id, f"{line_id % 3},Kim,001,3.6")])
    paths_before = set(
        Path(checkpoint_root(spark).removeprefix("file:")).glob("tallymill-*/*")
    )
    run = StreamRun(str(tmp_path / "store"), files_per_batch=1)
    assert stream_student_grades(spark, data, run=run).count() == 3
    assert (
        set(Path(checkpoint_root(spark).removeprefix("file:")).glob("tallymill-*/*"))
        == paths_before
    )


def test_word_counts_stream_from_text_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "store"))
    input_dir.mkdir()
    for n in (1, 2):
        (input_dir / f"{n}.txt").write_text("Lengthy word\n")
        assert to_tuples(
            stream_word_counts(spark, {"book_lines": input_dir}, run=run)
        ) == [("lengthy", n)]


def test_store_rejects_resume_with_different_job_or_options(spark, tables, tmp_path):
    data = tables(book_lines=[(1, 1, "lengthy")], state_values=[("North", 1)])
    run = StreamRun(str(tmp_path / "store"))
    stream_word_counts(spark, data, run=run)
    with pytest.raises(ValueError, match="holds the state of word_counts"):
        stream_word_counts(spark, data, min_length=3, run=run)
    with pytest.raises(ValueError, match="holds the state of word_counts"):
        stream_state_averages(spark, data, run=run)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_starts_with_empty_source_directory(spark, tmp_path, name):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert STREAM_JOBS[name](spark, tmp_path).collect() == []


def test_job_with_trigger_interval_runs_until_stopped(spark, tables, tmp_path):
    data = tables(state_values=[("North", 1)])
    run = StreamRun(str(tmp_path / "store"), interval="200 milliseconds")
    schema = "state_name STRING, n BIGINT, mean DOUBLE"
    averages_table = StoredTable(
        spark, f"{run.store}/state_averages", schema, ["state_name"]
    )

    def wait_for_row(expected_row: tuple) -> None:
        deadline = monotonic() + 120
        while (
            to_tuples(averages_table.read()) != [expected_row]
            or spark.streams.active[0].status["isDataAvailable"]
        ):
            assert monotonic() < deadline
            sleep(0.2)

    job_thread = Thread(
        target=stream_state_averages, args=(spark, data), kwargs={"run": run}
    )
    job_thread.start()
    try:
        wait_for_row(("North", 1, 1.0))
        tables(state_values=[("North", 2)])
        wait_for_row(("North", 2, 1.5))
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
