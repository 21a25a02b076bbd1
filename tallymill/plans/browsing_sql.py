"""DuckDB reference queries for the browser history jobs."""

# ``log`` has one row per visit to a known URL. ``moment`` is null outside the years 1601 to 9999.
HISTORY = """
pages AS (
    SELECT *, CASE WHEN contains(url, '//')
                   THEN replace(regexp_extract(url, '//([^/]*)', 1), 'www.', '') END AS domain
    FROM urls
),
log AS (
    SELECT v.id AS visit_id, p.id, p.url, p.visit_count, p.domain, v.visit_time,
           CASE WHEN v.visit_time BETWEEN 0 AND 265046774399999999
                THEN TIMESTAMP '1601-01-01' + to_microseconds(v.visit_time) END AS moment
    FROM visits v JOIN pages p ON v.url = p.id
)"""

URL_DOMAINS = f"WITH {HISTORY} SELECT id, domain FROM pages"

VISIT_LOG = f"""
WITH {HISTORY}
SELECT visit_id, url, visit_count, strftime(moment, '%Y-%m-%d %H:%M:%S') AS visited_at FROM log"""

WEEK_DOMAIN_COUNTS = f"""
WITH {HISTORY}
SELECT domain, count(*) AS n FROM log
WHERE moment >= '2020-03-14' AND moment < '2020-03-21' GROUP BY domain"""

TOP_DOMAINS = f"""
SELECT row_number() OVER (ORDER BY n DESC, domain DESC NULLS LAST) AS rank, domain, n
FROM ({WEEK_DOMAIN_COUNTS}) QUALIFY rank <= 5"""

TOP_DOMAINS_PER_WEEK = f"""
WITH {HISTORY},
weeks AS (
    SELECT moment::DATE - ((dayofweek(moment) + 1) % 7)::INT AS week_start, domain, count(*) AS n
    FROM log WHERE moment >= '1970-01-01' GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY n DESC, domain DESC NULLS LAST) AS rank,
       domain, n
FROM weeks QUALIFY rank <= 5"""

DOMAIN_WEEK_CHANGE = f"""
WITH {HISTORY}
SELECT domain,
       count(*) FILTER (moment < '2020-03-14') AS n_before,
       count(*) FILTER (moment >= '2020-03-14') AS n,
       (n - n_before) / nullif(n_before, 0) AS growth
FROM log WHERE moment >= '2020-03-07' AND moment < '2020-03-21' GROUP BY domain"""

DOMAIN_COUNTS_SINCE = f"""
WITH {HISTORY}
SELECT domain, count(*) AS n, count(DISTINCT url) AS n_urls FROM log
WHERE visit_time >= date_diff('microsecond', TIMESTAMP '1601-01-01', TIMESTAMP '2020-03-28')
GROUP BY domain"""

APPROX_DISTINCT_URLS = f"""
WITH {HISTORY}
SELECT domain, count(*) AS n, count(DISTINCT id) AS estimate FROM log GROUP BY domain"""

URLS_WITHOUT_DOMAIN = f"""
WITH {HISTORY}
SELECT id, url, count(*) AS n FROM log WHERE domain IS NULL GROUP BY id, url"""

HISTORY_VALIDATION = f"""
WITH {HISTORY}
SELECT 'orphan' AS problem, count(*) AS n FROM visits WHERE url NOT IN (SELECT id FROM urls)
UNION ALL SELECT 'no_domain', count(*) FROM log WHERE domain IS NULL
UNION ALL SELECT 'empty_domain', count(*) FROM log WHERE domain = ''
UNION ALL SELECT 'unset_time', count(*) FROM visits WHERE visit_time <= 0
UNION ALL SELECT 'repeat', count(*) FROM visits
          WHERE id NOT IN (SELECT min(id) FROM visits GROUP BY url, visit_time)"""

DOMAIN_SESSIONS = f"""
WITH {HISTORY},
timed AS (
    SELECT domain, url, date_trunc('second', moment) AS tick FROM log WHERE moment >= '1970-01-01'
),
marked AS (
    SELECT *,
           tick - lag(tick) OVER (PARTITION BY domain ORDER BY tick) > INTERVAL 30 MINUTE AS opens
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY domain ORDER BY tick) AS run FROM marked
)
SELECT domain, min(tick) AS started_at, date_diff('second', min(tick), max(tick)) AS duration_s,
       count(*) AS n, count(DISTINCT url) AS n_urls
FROM numbered GROUP BY domain, run"""
