"""Test jobs against hand-computed results on small tables with ties, nulls and duplicates.

The people, URLs and malformed lines are synthetic test data.
"""

from datetime import date, datetime
from math import sqrt

import pytest

from tallymill.catalog import JOBS
from tests.compare import assert_same_rows, to_tuples
from tests.support import to_webkit_timestamp, number_lines, write_tables

VISITS = [
    (1, "2020-03-13 23:59:59"),
    (1, "2020-03-14 00:00"),
    (1, "2020-03-14 00:00"),
    (7, "2020-03-14 00:59"),
    (7, "2020-03-20 23:00"),
    (4, "2020-03-15 10:00"),
    (5, "2020-03-15 10:30"),
    (2, "2020-03-28 00:00"),
    (3, "2020-03-29 05:00"),
    (5, "2020-03-29 05:00"),
    (6, "2020-03-29 05:10"),
    (99, "2020-03-15 00:00"),
    (7, "1601-01-01 00:00"),
]
RATINGS_HEADER = "user,movie,rating"
RATING_LINES = number_lines(
    *[RATINGS_HEADER, "1,1,1", "1,1,4", "1,2,3", "2,1,3", "2,2,4", "2,3,5"],
    *[RATINGS_HEADER, "3,1,4", "3,2,3", "3,3,2", "3,3,2", "4,9,x"],
)
INPUT_TABLES = {
    "book_lines": [
        (1, 1, "Banana banana cherry fig"),
        (2, 1, "almond walnut orange tomato"),
        (3, 1, "cherry"),
        (4, 2, "tiny"),
        (5, 3, "Grapes, grapes,"),
    ],
    "urls": [
        (1, "https://www.a.test/x", 0),
        (2, "https://a.test/y", 0),
        (3, "https://a.test/y", 0),
        (4, "about:blank", 0),
        (5, None, 0),
        (6, "file:///notes", 0),
        (7, "http://b.test", 0),
    ],
    "visits": [
        (visit_id, url_id, to_webkit_timestamp(visit_time))
        for visit_id, (url_id, visit_time) in enumerate(VISITS)
    ],
    "student_lines": number_lines(
        "10,Kim,001,3.6",
        "9,Ana,002,3.59",
        "010, Lu,003,NaN",
        "x,Bad,004,4",
        "9,Ana,002,3.59",
    ),
    "rating_lines": RATING_LINES,
    "movie_lines": number_lines(
        "id,title", "1,Old", '1,"One, The"', "id,title", "3", "3,Three"
    ),
    "people": [("a", "Ana", 30), ("b", None, None), ("c", "Cy", 5), ("d", "Di", 7)],
    "relationships": [
        ("a", "b", "follow"),
        ("a", "b", "follow"),
        ("ghost", "b", "follow"),
        ("a", "a", "follow"),
        ("b", "a", "follow"),
        (None, "c", "follow"),
        ("b", "c", "Follow"),
        ("c", None, None),
    ],
    "airports": [
        ("x", "QXXB"),
        ("x", "QXXA"),
        ("x", "QXXA"),
        ("y", None),
        ("w", "QWWW"),
    ],
    "routes": [
        *[("x", "y", 1), ("x", "y", 1), ("x", "y", None), ("y", "x", 2), ("y", "y", 3)],
        *[("z", "x", 4), ("x", None, 5), (None, "v", 6), ("z", "v", 7)],
    ],
    "flights": [
        (1, "X", "02/01/20", "10:00", "02/01/20", "A", "B", "10:10"),
        (2, "X", "03/01/20", "23:50", "04/01/20", "A", "B", "01:23"),
        (3, "X", "02/01/20", "10:00", "02/01/20", "A", "B", "10:10"),
        (4, "X", "30/02/20", "10:00", None, "A", "B", "10:07"),
        (5, None, "01/01/20", "00:00", "01/01/20", "B", None, "00:00"),
        (6, "Y", "01/01/20", "9:00", None, "B", "C", None),
    ],
}

# Similarity between users 2 and 3. It is 0.96 for users 1 and 2, and 1 for users 1 and 3.
EXPECTED_SIMILARITY = 34 / sqrt(50 * 29)
MIN_COMMON_OPTIONS = {"min_common": 2}
EXPECTED_MOVIE_MEANS = [
    (1, "One, The", 3, 11 / 3),
    (2, None, 3, 10 / 3),
    (3, "Three", 2, 3.5),
]
EXPECTED_DEGREES = [("a", 2, 3, 5), ("b", 3, 2, 5), ("c", 2, 1, 3)]

JOB_OPTIONS = {
    "neighbor_co_ratings": MIN_COMMON_OPTIONS | {"neighbors": 1},
    "similar_movies": MIN_COMMON_OPTIONS | {"top": 1},
    "movie_scores": MIN_COMMON_OPTIONS,
    "recommender_holdout_error": MIN_COMMON_OPTIONS,
    "mean_centered_recommendations": MIN_COMMON_OPTIONS,
    "most_recommended_movies": MIN_COMMON_OPTIONS,
    "recommendation_evidence": MIN_COMMON_OPTIONS | {"length": 1},
    "stream_user_similarity": MIN_COMMON_OPTIONS,
}
EXPECTED_ROWS = {
    "top_words_per_book": [
        (1, 1, "cherry", 2),
        (1, 2, "banana", 2),
        (1, 3, "walnut", 1),
        (1, 4, "tomato", 1),
        (1, 5, "orange", 1),
        (3, 1, "grapes,", 2),
    ],
    "top_domains_per_week": [
        (date(2020, 3, 7), 1, "a.test", 1),
        (date(2020, 3, 14), 1, "b.test", 2),
        (date(2020, 3, 14), 2, "a.test", 2),
        (date(2020, 3, 14), 3, None, 2),
        (date(2020, 3, 28), 1, "a.test", 2),
        (date(2020, 3, 28), 2, "", 1),
        (date(2020, 3, 28), 3, None, 1),
    ],
    "domain_counts_since": [("a.test", 2, 1), (None, 1, 0), ("", 1, 1)],
    "approx_distinct_urls": [
        ("a.test", 5, 3),
        ("b.test", 3, 1),
        (None, 3, 2),
        ("", 1, 1),
    ],
    "urls_without_domain": [(4, "about:blank", 1), (5, None, 2)],
    "history_validation": [
        ("orphan", 1),
        ("no_domain", 3),
        ("empty_domain", 1),
        ("unset_time", 1),
        ("repeat", 1),
    ],
    "stream_top_domains": [(1, "b.test", 2), (2, "a.test", 2), (3, None, 2)],
    "stream_hourly_domain_visits": [
        (datetime(2020, 3, 13, 23), "a.test", 1),
        (datetime(2020, 3, 14, 0), "a.test", 2),
        (datetime(2020, 3, 14, 0), "b.test", 1),
        (datetime(2020, 3, 15, 10), None, 2),
        (datetime(2020, 3, 20, 23), "b.test", 1),
        (datetime(2020, 3, 28, 0), "a.test", 1),
        (datetime(2020, 3, 29, 5), "a.test", 1),
        (datetime(2020, 3, 29, 5), None, 1),
        (datetime(2020, 3, 29, 5), "", 1),
    ],
    "student_preview": [
        (1, 9, "Ana", "B"),
        (2, 9, "Ana", "B"),
        (3, 10, "Kim", "A"),
        (4, 10, " Lu", "D"),
    ],
    "drop_header_lines": [
        *(("rating_lines", *line) for line in RATING_LINES[1:7] + RATING_LINES[8:]),
        ("movie_lines", 2, "1,Old"),
        ("movie_lines", 3, '1,"One, The"'),
        ("movie_lines", 5, "3"),
        ("movie_lines", 6, "3,Three"),
    ],
    "movie_file_counts": [("rating_lines", 13, 10, 3), ("movie_lines", 6, 3, 3)],
    "user_mean_ratings": [(1, 3, 8 / 3), (2, 3, 4.0), (3, 4, 2.75)],
    "user_histories": [
        (1, [1, 1, 2], [1.0, 4.0, 3.0]),
        (2, [1, 2, 3], [3.0, 4.0, 5.0]),
        (3, [1, 2, 3, 3], [4.0, 3.0, 2.0, 2.0]),
    ],
    "movie_mean_ratings": EXPECTED_MOVIE_MEANS,
    "stream_movie_ratings": [
        (movie_id, n, mean) for movie_id, _, n, mean in EXPECTED_MOVIE_MEANS
    ],
    "stream_user_similarity": [
        (1, 2, 0.96, 2),
        (1, 3, 1.0, 2),
        (2, 3, EXPECTED_SIMILARITY, 3),
    ],
    "neighbor_co_ratings": [
        *[(1, 3, 1, 4.0, 4.0), (1, 3, 2, 3.0, 3.0)],
        *[(2, 1, 1, 3.0, 4.0), (2, 1, 2, 4.0, 3.0)],
        *[(3, 1, 1, 4.0, 4.0), (3, 1, 2, 3.0, 3.0)],
    ],
    "similar_movies": [
        (1, 1, 2, 36 / sqrt(41 * 34), 3),
        (2, 1, 3, 26 / sqrt(25 * 29), 2),
        (3, 1, 2, 26 / sqrt(25 * 29), 2),
    ],
    "movie_scores": [
        *[(1, 1, 6.88 / 1.96, 2), (1, 2, 6.84 / 1.96, 2), (1, 3, 6.8 / 1.96, 2)],
        *[(2, 1, 4.0, 2), (2, 2, 3.0, 2), (2, 3, 2.0, 1)],
        *[
            (3, 1, (4 + 3 * EXPECTED_SIMILARITY) / (1 + EXPECTED_SIMILARITY), 2),
            (3, 2, (3 + 4 * EXPECTED_SIMILARITY) / (1 + EXPECTED_SIMILARITY), 2),
            (3, 3, 5.0, 1),
        ],
    ],
    # Only user 3's rating of 4 for movie 1 is held out. The remaining neighbor, user 2, rated it 3.
    "recommender_holdout_error": [(1, 1, 1.0, 1.0)],
    "mean_centered_recommendations": [(1, 1, 3, 3.5 + (0.96 - 1) / 1.96)],
    "most_recommended_movies": [(1, 3, 3, 4 / 3), (2, 3, 3, 7 / 3), (3, 3, 2, 7 / 3)],
    "recommendation_evidence": [
        (1, 1, 2, 0.96, 3.0),
        (1, 1, 3, 1.0, 4.0),
        (2, 1, 1, 0.96, 4.0),
        (2, 1, 3, EXPECTED_SIMILARITY, 4.0),
        (3, 3, 2, EXPECTED_SIMILARITY, 5.0),
    ],
    "most_followed_people": [(1, "a", "Ana", 30, 2), (2, "b", None, None, 2)],
    "relationship_counts": [("follow", 6, 4), ("Follow", 1, 1), (None, 1, 0)],
    "people_degrees": [*EXPECTED_DEGREES, ("d", 0, 0, 0)],
    "stream_people_degrees": [*EXPECTED_DEGREES, ("ghost", 0, 1, 1)],
    "degree_distribution": [
        *[("in", 0, 1), ("in", 2, 2), ("in", 3, 1)],
        *[("out", 0, 1), ("out", 1, 1), ("out", 2, 1), ("out", 3, 1)],
        *[("total", 0, 1), ("total", 3, 1), ("total", 5, 2)],
    ],
    "airport_degrees": [
        ("v", None, 2, 0, 2, 2, None),
        ("x", "QXXA|QXXB", 2, 4, 6, 3, 1),
        ("y", None, 4, 2, 6, 1, 2),
        ("z", None, 0, 2, 2, None, 3),
    ],
    "route_frequencies": [
        ("x", "y", 3, 1, 1),
        ("y", "x", 1, 1, 3),
        ("y", "y", 1, 1, 1),
        ("z", "v", 1, 1, 0),
        ("z", "x", 1, 1, 0),
    ],
    "graph_validation": [("social", 4, 0, 8, 3, 1, 1, 1), ("air", 3, 1, 9, 4, 1, 2, 1)],
    "flight_mean_delays": [
        ("X", "A", "B", 4, 4, 30.0, 93),
        (None, "B", None, 1, 1, 0.0, 0),
        ("Y", "B", "C", 1, 0, None, None),
    ],
    "airport_traffic_delays": [("A", 4, 0, 30.0), ("B", 2, 4, 0.0), ("C", 0, 1, None)],
    "flight_log_validation": [
        ("flight_date", 0, 1),
        ("flight_time", 0, 1),
        ("actual_date", 2, 0),
        ("actual_time", 1, 0),
    ],
    "flight_features": [
        (1, 9, [0, 1, 2, 3, 5, 7], [1.0, 600.0, 1.0, 1.0, 1.0, 1.0]),
        (2, 9, [0, 1, 2, 3, 5, 7], [2.0, 1430.0, 3.0, 1.0, 1.0, 1.0]),
        (3, 9, [0, 1, 2, 3, 5, 7], [1.0, 600.0, 1.0, 1.0, 1.0, 1.0]),
        (5, 9, [0, 1, 2, 4, 6, 8], [0.0, 0.0, 0.0, 1.0, 1.0, 1.0]),
    ],
    "route_delay_models": [("A", "B", 3, -50.0, 0.1)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, data, name):
    assert_same_rows(
        to_tuples(JOBS[name](spark, data, **JOB_OPTIONS.get(name, {}))),
        EXPECTED_ROWS[name],
    )
