"""DuckDB SQL for the flight log reports."""


def _parse_date_sql(name: str) -> str:
    return f"""CASE WHEN regexp_full_match({name}, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9]')
                    THEN try_strptime({name}[1:6] || '20' || {name}[7:8], '%d/%m/%Y')::DATE END"""


def _parse_minute_sql(name: str) -> str:
    return f"""CASE WHEN regexp_full_match({name}, '([01][0-9]|2[0-3]):[0-5][0-9]')
                    THEN 60 * try_cast({name}[1:2] AS INT) + try_cast({name}[4:5] AS INT) END"""


TYPED_FLIGHTS = f"""
typed AS MATERIALIZED (
    SELECT *, ({_parse_date_sql("flight_date")} - DATE '2020-01-01')::INT AS day_offset,
           ({_parse_date_sql("actual_date")} - DATE '2020-01-01')::INT AS actual_day_offset,
           {_parse_minute_sql("flight_time")} AS scheduled_minute,
           ({_parse_minute_sql("actual_time")} - scheduled_minute + 1440) % 1440 AS delay_min
    FROM flights
)"""

FLIGHT_TIMESTAMPS = f"""
WITH {TYPED_FLIGHTS}
SELECT flight_id, day_offset,
       TIMESTAMP '2020-01-01' + to_days(day_offset) + to_minutes(scheduled_minute) AS scheduled_at,
       delay_min, scheduled_at + to_minutes(delay_min) AS actual_at,
       strftime(actual_at, '%d/%m/%y') AS actual_date_text
FROM typed"""

FLIGHT_LOG_VALIDATION = " UNION ALL ".join(
    f"""
SELECT '{name}' AS field, count(*) FILTER ({name} IS NULL) AS n_missing,
       count({name}) FILTER ({parse(name)} IS NULL) AS n_malformed
FROM flights"""
    for name, parse in [
        ("flight_date", _parse_date_sql),
        ("flight_time", _parse_minute_sql),
        ("actual_date", _parse_date_sql),
        ("actual_time", _parse_minute_sql),
    ]
)

FLIGHT_MEAN_DELAYS = f"""
WITH {TYPED_FLIGHTS}
SELECT flight_no, origin, destination, count(*) AS n, count(delay_min) AS n_timed,
       avg(delay_min) AS mean_delay, max(delay_min) AS max_delay
FROM typed GROUP BY flight_no, origin, destination"""

AIRPORT_TRAFFIC_DELAYS = f"""
WITH {TYPED_FLIGHTS}
SELECT airport, (SELECT count(*) FROM typed WHERE origin = airport) AS departures,
       (SELECT count(*) FROM typed WHERE destination = airport) AS arrivals,
       (SELECT avg(delay_min) FROM typed WHERE origin = airport) AS mean_delay
FROM (SELECT origin AS airport FROM flights UNION SELECT destination FROM flights)
WHERE airport IS NOT NULL"""

APPROX_DELAY_PERCENTILES = f"""
WITH {TYPED_FLIGHTS},
sorted AS (
    SELECT origin, count(*) AS n, list(delay_min ORDER BY delay_min) AS delays
    FROM typed WHERE delay_min IS NOT NULL GROUP BY origin
)
SELECT origin, n, delays[(n * 50 + 99) // 100] AS p50, delays[(n * 90 + 99) // 100] AS p90,
       delays[(n * 99 + 99) // 100] AS p99
FROM sorted"""
