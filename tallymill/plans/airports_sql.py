"""DuckDB reference queries for the route graph jobs."""

from tallymill.plans.social_sql import known_edges, pagerank_ctes

_GRAPH = known_edges("airports", "routes")

AIRPORT_DEGREES = """
WITH counts AS (
    SELECT id,
           (SELECT string_agg(DISTINCT name, '|' ORDER BY name) FROM airports a WHERE a.id = e.id)
               AS names,
           (SELECT count(*) FROM routes WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM routes WHERE src = id) AS out_degree
    FROM (SELECT src AS id FROM routes UNION SELECT dst FROM routes) e WHERE id IS NOT NULL
)
SELECT *, in_degree + out_degree AS degree,
       CASE WHEN in_degree > 0 THEN row_number() OVER (ORDER BY in_degree DESC, id) END AS in_rank,
       CASE WHEN out_degree > 0 THEN row_number() OVER (ORDER BY out_degree DESC, id) END
           AS out_rank
FROM counts"""

ROUTE_FREQUENCIES = """
SELECT src, dst, count(*) AS n, count(DISTINCT flight_number) AS n_flight_numbers,
       (SELECT count(*) FROM routes back WHERE back.src = r.dst AND back.dst = r.src) AS n_return
FROM routes r WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""

AIRPORT_PAGERANK = f"""
WITH {_GRAPH}, {pagerank_ctes()}
SELECT id, value / avg(value) OVER () AS pagerank FROM step20"""

AIRPORT_HOPS = f"""
WITH RECURSIVE {_GRAPH},
reached(id, hops) USING KEY (id) AS (
    SELECT id, 0::BIGINT FROM busiest
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN edges ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached)
)
SELECT id, (SELECT id FROM busiest) AS hub, hops FROM ids LEFT JOIN reached USING (id)"""
