"""DuckDB SQL for the flight model jobs. The closed-form fit requires two non-collinear features."""

from tallymill.plans.flights_sql import TYPED_FLIGHTS

_HELD_OUT = "md5(flight_id::VARCHAR) >= 'b3333333'"

USABLE_FLIGHTS = f"""
{TYPED_FLIGHTS},
usable AS MATERIALIZED (
    SELECT *, (scheduled_minute + delay_min)::DOUBLE AS label, {_HELD_OUT} AS held_out,
           (('0x' || md5(flight_id::VARCHAR)[1:8])::BIGINT % 5)::INT AS fold
    FROM typed WHERE day_offset + actual_day_offset + delay_min IS NOT NULL
)"""

PREDICTION = "(intercept + per_minute * scheduled_minute + per_day * day_offset)"


def schedule_model(predicate: str) -> str:
    """Build a subquery that fits the schedule regression on usable flights matching a predicate."""
    return f"""(
    SELECT (dd * my - md * dy) / (mm * dd - md * md) AS per_minute,
           (mm * dy - md * my) / (mm * dd - md * md) AS per_day,
           y - per_minute * m - per_day * d AS intercept
    FROM (
        SELECT avg(scheduled_minute) AS m, avg(day_offset) AS d, avg(label) AS y,
               var_pop(scheduled_minute) AS mm, var_pop(day_offset) AS dd,
               covar_pop(scheduled_minute, day_offset) AS md,
               covar_pop(scheduled_minute, label) AS my, covar_pop(day_offset, label) AS dy
        FROM usable WHERE {predicate}
    )
)"""


FLIGHT_SPLIT = f"SELECT flight_id, {_HELD_OUT} AS held_out FROM flights"

FLIGHT_FEATURES = f"""
WITH {USABLE_FLIGHTS},
entries AS (
    SELECT flight_id, unnest([1, 2, 3]) AS block, unnest([flight_no, origin, destination]) AS value
    FROM usable
),
vocabulary AS (
    SELECT block, value,
           2 + row_number() OVER (ORDER BY block, count(*) DESC, value NULLS LAST) AS position
    FROM entries GROUP BY block, value
),
indicators AS (
    SELECT flight_id, list(position::INT ORDER BY position) AS own
    FROM entries e JOIN vocabulary v ON e.block = v.block AND e.value IS NOT DISTINCT FROM v.value
    GROUP BY flight_id
)
SELECT flight_id, (SELECT 3 + count(*) FROM vocabulary)::INT AS n_features,
       [0, 1, 2] || own AS positions,
       [day_offset, scheduled_minute, actual_day_offset, 1, 1, 1]::DOUBLE[] AS feature_values
FROM usable JOIN indicators USING (flight_id)"""

FLIGHT_MODEL_COEFFICIENTS = f"""
WITH {USABLE_FLIGHTS}
SELECT unnest(['intercept', 'scheduled_minute', 'day_offset']) AS term,
       unnest([intercept, per_minute, per_day]) AS coefficient
FROM {schedule_model("NOT held_out")} WHERE intercept IS NOT NULL"""

HELD_OUT_PREDICTIONS = f"""
WITH {USABLE_FLIGHTS}
SELECT flight_id, label, {PREDICTION} AS prediction
FROM usable, {schedule_model("NOT held_out")} WHERE held_out AND intercept IS NOT NULL"""

FLIGHT_MODEL_METRICS = f"""
WITH {USABLE_FLIGHTS},
errors AS (
    SELECT label, label - {PREDICTION} AS error
    FROM usable, {schedule_model("NOT held_out")} WHERE held_out
)
SELECT (SELECT count(*) FROM usable WHERE NOT held_out) AS n_train, count(*) AS n_test,
       avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       1 - avg(error ^ 2) / nullif(var_pop(label), 0) AS r2
FROM errors"""

_FOLD_MODELS = " UNION ALL ".join(
    f"SELECT {fold} AS fold, * FROM {schedule_model(f'fold <> {fold}')}"
    for fold in range(5)
)

FLIGHT_MODEL_CROSS_VALIDATION = f"""
WITH {USABLE_FLIGHTS}, models AS ({_FOLD_MODELS})
SELECT fold, count(*) AS n, avg(abs(label - {PREDICTION})) AS mae,
       sqrt(avg((label - {PREDICTION}) ^ 2)) AS rmse
FROM usable JOIN models USING (fold) GROUP BY fold"""

SCORE_PENDING_FLIGHTS = f"""
WITH {USABLE_FLIGHTS}
SELECT flight_id, {PREDICTION} AS prediction FROM typed, {schedule_model("true")}
WHERE actual_time IS NULL AND day_offset + scheduled_minute IS NOT NULL"""

ROUTE_DELAY_MODELS = f"""
WITH {USABLE_FLIGHTS},
lines AS (
    SELECT origin, destination, count(*) AS n,
           regr_intercept(delay_min, scheduled_minute) AS a,
           regr_slope(delay_min, scheduled_minute) AS b
    FROM usable WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY origin, destination HAVING count(DISTINCT scheduled_minute) > 1
)
SELECT origin, destination, n, if(abs(a) < 1e-9, 0, a) AS intercept,
       if(abs(b) < 1e-9, 0, b) AS slope
FROM lines"""
