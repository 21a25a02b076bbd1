"""DuckDB SQL for the student jobs."""

from tallymill.plans.ingest_sql import STUDENT_RECORDS

LOAD_STUDENTS = STUDENT_RECORDS

GRADED = f"""
graded AS (
    SELECT *, CASE WHEN isnan(gpa) OR gpa < 2.8 THEN 'D'
                   WHEN gpa < 3.2 THEN 'C'
                   WHEN gpa < 3.6 THEN 'B'
                   ELSE 'A' END AS grade
    FROM ({STUDENT_RECORDS})
)"""

STUDENT_GRADES = f"WITH {GRADED} SELECT student_id, name, phone, grade FROM graded"

GRADE_DISTRIBUTION = f"""
WITH {GRADED}
SELECT grade, count(*) AS n, count(*) / (SELECT count(*) FROM graded) AS share,
       avg(gpa) FILTER (NOT isnan(gpa)) AS mean_gpa
FROM graded GROUP BY grade"""

STUDENT_PREVIEW = f"""
WITH {GRADED}
SELECT row_number() OVER (ORDER BY student_id, line_id) AS rank, student_id, name, grade
FROM graded QUALIFY rank <= 20"""
