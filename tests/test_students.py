"""Tests for student grading. The names and phone numbers are synthetic test data."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.operators.students import with_grade
from tallymill.plans import students
from tests.compare import to_tuples
from tests.support import frame, number_lines


def test_grade_boundaries(spark):
    gpas = [4.5, 3.6, 3.59, 3.2, 3.19, 2.8, 2.79, -1.0, math.nan, None]
    graded_df = with_grade(frame(spark, zip(gpas), "gpa DOUBLE"))
    assert [row.grade for row in graded_df.collect()] == [*"AABBCCDDD", None]


def test_student_grades_registers_queryable_view(spark, tables):
    data = tables(
        student_lines=number_lines("7,Kim,0015550100,3.6", "8,Lee,,1", "x,Bad,1,3")
    )
    grade_a_df = students.student_grades(
        spark, data, sql="SELECT * FROM student WHERE grade = 'A'"
    )
    assert to_tuples(grade_a_df) == [(7, "Kim", "0015550100", "A")]
    assert spark.table("student").count() == 2


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("x,Kim,1,3", "bad_id"),
        ("1,Kim,1,y", "bad_number"),
        ("1,Kim", "short"),
        ("", "blank"),
    ],
)
def test_strict_mode_fails_even_when_no_field_is_read(spark, tables, line, reason):
    data = tables(student_lines=number_lines("7,Kim,1,3.6", line))
    with pytest.raises(SparkRuntimeException, match=rf"malformed line 2 \({reason}\)"):
        students.student_grades(spark, data, strict=True).count()


def test_strict_mode_accepts_valid_text_file(spark, tmp_path):
    path = tmp_path / "students.txt"
    path.write_text("7,Kim,001,3.6\n8,Lee,002,NaN\n")
    distribution_df = students.grade_distribution(
        spark, {"student_lines": path}, strict=True
    )
    assert sorted(to_tuples(distribution_df)) == [
        ("A", 1, 0.5, 3.6),
        ("D", 1, 0.5, None),
    ]
