"""GPA to letter grade conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# Minimum GPA for each letter grade, and the fallback grade below all thresholds.
GRADE_THRESHOLDS = {"A": 3.6, "B": 3.2, "C": 2.8}
LOWEST_GRADE = "D"


def letter_grade(gpa: Column) -> Column:
    """Map a GPA to a letter grade, with no range check. NaN gets the lowest; null stays null."""
    # Spark orders NaN above every number, so it must be handled before the comparisons.
    grade = when(isnan(gpa), LOWEST_GRADE)
    for letter, min_gpa in GRADE_THRESHOLDS.items():
        grade = grade.when(gpa >= min_gpa, letter)
    return grade.when(gpa.isNotNull(), LOWEST_GRADE)
