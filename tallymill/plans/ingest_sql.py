"""DuckDB SQL for the ingestion jobs."""


def _parse_integer_sql(position: int) -> str:
    field = f"trim(split_part(line, ',', {position}), ' ')"
    return f"""CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+')
                    THEN try_cast({field} AS BIGINT) END"""


def _parse_number_sql(position: int) -> str:
    field = f"trim(split_part(line, ',', {position}), ' ')"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({field}, '{pattern}')
                     AND isfinite(try_cast({field} AS DOUBLE))
                    THEN try_cast({field} AS DOUBLE) END"""


LOAD_RATINGS = f"""
SELECT line_id, {_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS movie_id, {_parse_number_sql(3)} AS rating
FROM rating_lines WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""

_QUOTED_TITLE_PATTERN = """'^[^,]*,"((?:[^"]|"")*)"(?:,|$)'"""

LOAD_MOVIES = f"""
SELECT line_id, {_parse_integer_sql(1)} AS movie_id,
       CASE WHEN regexp_matches(line, {_QUOTED_TITLE_PATTERN})
            THEN replace(regexp_extract(line, {_QUOTED_TITLE_PATTERN}, 1), '""', '"')
            ELSE split_part(line, ',', 2) END AS title,
       split_part(line, ',', 2) AS plain_title
FROM movie_lines
WHERE line <> (SELECT arg_min(line, line_id) FROM movie_lines)
  AND contains(line, ',') AND movie_id IS NOT NULL"""

STUDENT_RECORDS = f"""
SELECT line_id, {_parse_integer_sql(1)} AS student_id,
       split_part(line, ',', 2) AS name, split_part(line, ',', 3) AS phone,
       CASE WHEN lower(trim(split_part(line, ',', 4), ' ')) = 'nan' THEN 'NaN'::DOUBLE
            ELSE {_parse_number_sql(4)} END AS gpa
FROM student_lines WHERE student_id IS NOT NULL AND gpa IS NOT NULL"""

DROP_HEADER_LINES = """
SELECT 'rating_lines' AS source, line_id, line FROM rating_lines
WHERE line <> (SELECT arg_min(line, line_id) FROM rating_lines)
UNION ALL
SELECT 'movie_lines', line_id, line FROM movie_lines
WHERE line <> (SELECT arg_min(line, line_id) FROM movie_lines)"""

MOVIE_FILE_COUNTS = f"""
SELECT *, n_lines - n_loaded AS n_dropped FROM (
    SELECT 'rating_lines' AS source, (SELECT count(*) FROM rating_lines) AS n_lines,
           (SELECT count(*) FROM ({LOAD_RATINGS})) AS n_loaded
    UNION ALL
    SELECT 'movie_lines', (SELECT count(*) FROM movie_lines), (SELECT count(*) FROM ({LOAD_MOVIES}))
)"""

REJECTED_LINES = f"""
WITH refused AS (
    SELECT 'rating_lines' AS source, 3 AS n_fields, * FROM rating_lines
    WHERE line_id NOT IN (SELECT line_id FROM ({LOAD_RATINGS}))
    UNION ALL
    SELECT 'movie_lines', 2, * FROM movie_lines
    WHERE line_id NOT IN (SELECT line_id FROM ({LOAD_MOVIES}))
    UNION ALL
    SELECT 'student_lines', 4, * FROM student_lines
    WHERE line_id NOT IN (SELECT line_id FROM ({STUDENT_RECORDS}))
)
SELECT source, line_id, line,
       CASE WHEN source = 'movie_lines'
                 AND line = (SELECT arg_min(line, line_id) FROM movie_lines) THEN 'header'
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(string_split(line, ',')) < n_fields THEN 'short'
            WHEN {_parse_integer_sql(1)} IS NULL
                 OR source = 'rating_lines' AND {_parse_integer_sql(2)} IS NULL THEN 'bad_id'
            ELSE 'bad_number' END AS reason
FROM refused"""
