"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from tallymill.plans.averages_sql import STATE_AVERAGES
from tallymill.plans.browsing_sql import HISTORY, TOP_DOMAINS
from tallymill.plans.flight_models_sql import HELD_OUT_PREDICTIONS
from tallymill.plans.ratings_sql import LATEST_RATINGS, USER_SIMILARITY
from tallymill.plans.students_sql import GRADED
from tallymill.plans.words_sql import WORD_COUNTS

STREAM_WORD_COUNTS = f"SELECT word, n FROM ({WORD_COUNTS})"

STREAM_STATE_AVERAGES = f"SELECT state_name, n, mean FROM ({STATE_AVERAGES})"

STREAM_PEOPLE_DEGREES = """
SELECT id, count(*) FILTER (inward) AS in_degree, count(*) FILTER (NOT inward) AS out_degree,
       count(*) AS degree
FROM (
    SELECT src AS id, false AS inward FROM relationships
    UNION ALL SELECT dst, true FROM relationships
)
WHERE id IS NOT NULL GROUP BY id"""

STREAM_TOP_DOMAINS = TOP_DOMAINS

STREAM_HOURLY_DOMAIN_VISITS = f"""
WITH {HISTORY}
SELECT date_trunc('hour', moment) AS hour_start, domain, count(*) AS n
FROM log WHERE moment >= '1970-01-01' GROUP BY ALL"""

STREAM_STUDENT_GRADES = f"""
WITH {GRADED}
SELECT student_id, name, phone, grade FROM graded
QUALIFY line_id = max(line_id) OVER (PARTITION BY student_id)"""

STREAM_MOVIE_RATINGS = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM ({LATEST_RATINGS}) GROUP BY ALL"""

STREAM_USER_SIMILARITY = f"SELECT * FROM ({USER_SIMILARITY}) WHERE n_common >= 10"

STREAM_FLIGHT_SCORING = HELD_OUT_PREDICTIONS
