"""Jobs that read the headerless student file from ``student_lines``.

Malformed lines are skipped. With ``strict``, the job fails on the first malformed line instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.ranking import top_k
from tallymill.operators.students import summarize_grades, with_grade
from tallymill.sources import records
from tallymill.sources.tables import DataLocation, read_table


def load_students(
    spark: SparkSession, data: DataLocation, *, strict: bool = False
) -> DataFrame:
    """Parse the student file, preserving the GPA and leading zeros in phone numbers."""
    return records.load_students(read_table(spark, data, "student_lines"), strict)


def student_grades(
    spark: SparkSession,
    data: DataLocation,
    *,
    strict: bool = False,
    sql: str = "SELECT * FROM student"
) -> DataFrame:
    """Assign letter grades, register the ``student`` temp view and run the ``sql`` query."""
    graded_students = with_grade(load_students(spark, data, strict=strict))
    graded_students.select(
        "student_id", "name", "phone", "grade"
    ).createOrReplaceTempView("student")
    return spark.sql(sql)


def grade_distribution(
    spark: SparkSession, data: DataLocation, *, strict: bool = False
) -> DataFrame:
    """Report the count, share and mean GPA of each letter grade."""
    return summarize_grades(load_students(spark, data, strict=strict))


def student_preview(
    spark: SparkSession, data: DataLocation, *, top: int = 20
) -> DataFrame:
    """Return the first ``top`` students by id with their grades, breaking ties by file order."""
    preview = top_k(
        with_grade(load_students(spark, data)), top, "student_id", "line_id"
    )
    return preview.select("rank", "student_id", "name", "grade")
