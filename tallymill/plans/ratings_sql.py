"""DuckDB SQL for the rating and similarity jobs. These compare all pairs, so keep inputs small."""

from tallymill.plans.ingest_sql import LOAD_MOVIES, LOAD_RATINGS

LATEST_RATINGS = f"""
SELECT user_id, movie_id, rating, line_id FROM ({LOAD_RATINGS})
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, movie_id)"""

RATINGS = f"ratings AS MATERIALIZED ({LATEST_RATINGS})"

TITLES = f"""
titles AS (SELECT movie_id, arg_max(title, line_id) AS title FROM ({LOAD_MOVIES}) GROUP BY ALL)"""

_COSINE = """
coalesce(sum(a.rating * b.rating)
         / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0)"""

# Requires a preceding ``ratings`` CTE.
NEIGHBORS = f"""
pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id, {_COSINE} AS similarity, count(*) AS n_common
    FROM ratings a JOIN ratings b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
),
neighbors AS (
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank,
           neighbor_id, similarity, n_common
    FROM pairs WHERE n_common >= 10 QUALIFY rank <= 200
)"""

USER_MEAN_RATINGS = f"""
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ({LOAD_RATINGS}) GROUP BY user_id"""

USER_HISTORIES = f"""
SELECT user_id, list(movie_id ORDER BY movie_id, rating) AS movie_ids,
       list(rating ORDER BY movie_id, rating) AS ratings
FROM ({LOAD_RATINGS}) GROUP BY user_id"""

MOVIE_MEAN_RATINGS = f"""
WITH {RATINGS}, {TITLES}
SELECT movie_id, title, count(*) AS n, avg(rating) AS mean_rating
FROM ratings LEFT JOIN titles USING (movie_id) GROUP BY movie_id, title"""

USER_SIMILARITY = f"""
WITH {RATINGS}, {NEIGHBORS}
SELECT user_id AS user_a, neighbor_id AS user_b, similarity, n_common
FROM pairs WHERE user_id < neighbor_id"""

USER_PAIR_OVERLAPS = f"""
WITH sharing AS ({USER_SIMILARITY}),
users AS (SELECT count(DISTINCT user_id) AS n FROM ({LOAD_RATINGS}))
SELECT n_common, count(*) AS n_pairs FROM sharing GROUP BY n_common
UNION ALL
SELECT 0, n * (n - 1) // 2 - (SELECT count(*) FROM sharing) AS rest FROM users WHERE rest > 0"""

TOP_NEIGHBORS = f"WITH {RATINGS}, {NEIGHBORS} SELECT * FROM neighbors"

NEIGHBOR_CO_RATINGS = f"""
WITH {RATINGS}, {NEIGHBORS}
SELECT n.user_id, n.neighbor_id, own.movie_id, own.rating, their.rating AS neighbor_rating
FROM neighbors n
JOIN ratings own ON own.user_id = n.user_id
JOIN ratings their ON their.user_id = n.neighbor_id AND their.movie_id = own.movie_id
WHERE n.rank <= 5"""

SIMILAR_MOVIES = f"""
WITH {RATINGS},
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, {_COSINE} AS similarity, count(*) AS n_common
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING n_common >= 10
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank,
       similar_id, similarity, n_common
FROM pairs QUALIFY rank <= 30"""
