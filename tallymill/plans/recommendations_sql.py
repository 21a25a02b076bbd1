"""DuckDB SQL for the neighbor-based recommendation jobs."""

from tallymill.plans.ratings_sql import LATEST_RATINGS, NEIGHBORS, RATINGS, TITLES

_SCORES = """
votes AS (
    SELECT n.user_id, r.movie_id, n.neighbor_id, n.similarity, r.rating
    FROM neighbors n JOIN ratings r ON r.user_id = n.neighbor_id
),
scores AS (
    SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score,
           count(*) AS n_raters
    FROM votes GROUP BY user_id, movie_id HAVING sum(similarity) <> 0
)"""

_SCORED = f"{RATINGS}, {TITLES}, {NEIGHBORS}, {_SCORES}"


def _lists(scores: str) -> str:
    return f"""
lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank,
           movie_id, score
    FROM {scores} QUALIFY rank <= 30
)"""


MOVIE_SCORES = f"WITH {_SCORED} SELECT * FROM scores"

MOVIE_RECOMMENDATIONS = f"""
WITH {_SCORED}, {_lists("scores")}
SELECT lists.*, title FROM lists LEFT JOIN titles USING (movie_id)"""

RECOMMEND_FOR_USER = f"""
SELECT user_id, rank, movie_id, title FROM ({MOVIE_RECOMMENDATIONS}) WHERE user_id = 2"""

UNSEEN_RECOMMENDATIONS = f"""
WITH {_SCORED}, {_lists("scores ANTI JOIN ratings USING (user_id, movie_id)")}
SELECT lists.*, title FROM lists LEFT JOIN titles USING (movie_id)"""

MEAN_CENTERED_RECOMMENDATIONS = f"""
WITH {_SCORED},
means AS (SELECT user_id, avg(rating) AS mean FROM ratings GROUP BY user_id),
centered AS (
    SELECT v.user_id, movie_id,
           own.mean + sum(similarity * (rating - their.mean)) / sum(similarity) AS score
    FROM votes v
    JOIN means own ON own.user_id = v.user_id
    JOIN means their ON their.user_id = v.neighbor_id
    GROUP BY v.user_id, movie_id, own.mean HAVING sum(similarity) <> 0
),
{_lists("centered ANTI JOIN ratings USING (user_id, movie_id)")}
SELECT * FROM lists"""

RECOMMENDATION_EVIDENCE = f"""
WITH {_SCORED}, {_lists("scores")}
SELECT * FROM votes SEMI JOIN lists USING (user_id, movie_id)"""

MOST_RECOMMENDED_MOVIES = f"""
WITH {_SCORED}, {_lists("scores")}
SELECT movie_id, count(*) AS n_users, count(rating) AS n_seen, avg(rank) AS mean_rank
FROM lists LEFT JOIN ratings USING (user_id, movie_id) GROUP BY movie_id"""

RECOMMENDER_HOLDOUT_ERROR = f"""
WITH sides AS MATERIALIZED (
    SELECT *, md5(user_id || ',' || movie_id) < 'b3333333' AS trains FROM ({LATEST_RATINGS})
),
ratings AS (SELECT * FROM sides WHERE trains), {NEIGHBORS}, {_SCORES}
SELECT count(*) AS n_test, count(score) AS n_scored, avg(abs(rating - score)) AS mae,
       sqrt(avg((rating - score) ^ 2)) AS rmse
FROM sides LEFT JOIN scores USING (user_id, movie_id) WHERE NOT trains"""
