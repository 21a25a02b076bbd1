"""Grading of student records, which have a ``gpa`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, max_by, when

from tallymill.functions.grades import letter_grade


def with_grade(students: DataFrame) -> DataFrame:
    """Add each record's letter ``grade``."""
    return students.withColumn("grade", letter_grade(col("gpa")))


def summarize_grades(students: DataFrame) -> DataFrame:
    """Return ``(grade, n, share, mean_gpa)``. NaN GPAs are counted but excluded from the mean."""
    valid_gpa = when(~isnan("gpa"), col("gpa"))
    grades = (
        with_grade(students)
        .groupBy("grade")
        .agg(count("*").alias("n"), avg(valid_gpa).alias("mean_gpa"))
    )
    # An unpartitioned window is safe here because there is only one row per letter grade.
    share = col("n") / F.sum("n").over(Window.partitionBy())
    return grades.select("grade", "n", share.alias("share"), "mean_gpa")


def latest_records(students: DataFrame) -> DataFrame:
    """Deduplicate by student, keeping the record with the highest ``line_id``."""
    value_cols = (name for name in students.columns if name != "student_id")
    return students.groupBy("student_id").agg(
        *(max_by(c, "line_id").alias(c) for c in value_cols)
    )
