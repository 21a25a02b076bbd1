"""Maintain current grades from a stream of ``student_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental.stored_table import StoredTable
from tallymill.operators.students import latest_records, with_grade
from tallymill.sources.records import load_students, parse_students, get_rejected_lines
from tallymill.sources.tables import DataLocation
from tallymill.streaming.run import DEFAULT_RUN, StreamRun


def stream_student_grades(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Upsert each student's latest valid record with its grade, and quarantine malformed lines."""
    run = run.opened(spark, "student_grades")
    schema = (
        "student_id BIGINT, name STRING, phone STRING, grade STRING, line_id BIGINT"
    )
    students = StoredTable(spark, f"{run.store}/students", schema, ["student_id"])
    quarantine = quarantine_table(spark, run.store)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        quarantine.upsert(get_rejected_lines(parse_students(lines)), batch_id)
        students.upsert_newer(
            with_grade(latest_records(load_students(lines))), "line_id", batch_id
        )

    run.for_each_batch(run.source(spark, data, "student_lines"), upsert_batch)
    return students.read().drop("line_id")


def quarantine_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of lines that ``stream_student_grades`` quarantined under ``store``."""
    return StoredTable(
        spark, f"{store}/quarantine", "line_id BIGINT, line STRING, reason STRING"
    )
