"""DuckDB SQL for the social graph jobs."""


def known_edges(vertices: str, edges: str) -> str:
    """Build CTEs for distinct vertex ids, non-dangling edges and the highest out-degree vertex."""
    return f"""
ids AS MATERIALIZED (SELECT DISTINCT id FROM {vertices}),
edges AS MATERIALIZED (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_edges FROM {edges}
    WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids)
),
busiest AS MATERIALIZED (
    SELECT id FROM ids LEFT JOIN edges ON src = id GROUP BY id ORDER BY count(src) DESC, id LIMIT 1
)"""


def pagerank_ctes(initial_rank: str = "1") -> str:
    """Build PageRank CTEs ``step0`` to ``step20``. ``initial_rank`` also scales the reset term."""
    ctes = [
        f"step0 AS MATERIALIZED (SELECT id, ({initial_rank})::DOUBLE AS value FROM ids)"
    ]
    ctes += [f"""
step{i + 1} AS MATERIALIZED (
    SELECT v.id, 0.01 * v.value + 0.99 * coalesce(sum(s.value / out_edges), 0) AS value
    FROM step0 v LEFT JOIN (edges JOIN step{i} s ON s.id = src) ON dst = v.id GROUP BY v.id, v.value
)""" for i in range(20)]
    return ",".join(ctes)


_GRAPH = known_edges("people", "relationships")

SOCIAL_GRAPH_REPORT = f"""
WITH {_GRAPH}, {pagerank_ctes()}
SELECT id, (SELECT count(*) FROM relationships WHERE dst = id) AS in_degree,
       value / avg(value) OVER () AS pagerank,
       (SELECT count(*) FROM relationships WHERE relationship = 'follow') AS n_follow
FROM step20"""

PERSONALIZED_PAGERANK = f"""
WITH {_GRAPH}, {pagerank_ctes("id = (SELECT id FROM busiest)")}
SELECT id, value / sum(value) OVER () AS pagerank FROM step20"""

SOCIAL_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT dst, min(sender.component)
    FROM labels sender JOIN both_ways ON src = sender.id
    JOIN recurring.labels receiver ON receiver.id = dst
    WHERE sender.component < receiver.component GROUP BY dst
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS n_people FROM labels"""

FOLLOW_EDGES = """
SELECT src, dst, a.name AS src_name, b.name AS dst_name
FROM relationships LEFT JOIN people a ON a.id = src LEFT JOIN people b ON b.id = dst
WHERE relationship = 'follow'"""

MOST_FOLLOWED_PEOPLE = """
SELECT row_number() OVER (ORDER BY count(DISTINCT src) DESC, id) AS rank,
       id, name, age, count(DISTINCT src) AS n_followers
FROM people JOIN relationships ON dst = id
WHERE relationship = 'follow' AND src IS NOT NULL GROUP BY id, name, age QUALIFY rank <= 20"""

RELATIONSHIP_COUNTS = """
SELECT relationship, count(*) AS n,
       count(DISTINCT (src, dst)) FILTER (src IS NOT NULL AND dst IS NOT NULL) AS n_pairs
FROM relationships GROUP BY relationship"""

PEOPLE_DEGREES = """
SELECT *, in_degree + out_degree AS degree FROM (
    SELECT id, (SELECT count(*) FROM relationships WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM relationships WHERE src = id) AS out_degree
    FROM people
)"""

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({PEOPLE_DEGREES})
SELECT 'in' AS direction, in_degree AS degree, count(*) AS n_people FROM degrees GROUP BY in_degree
UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree
UNION ALL SELECT 'total', degree, count(*) FROM degrees GROUP BY degree"""

RANKED_SOCIAL_GRAPH = f"""
WITH {_GRAPH}, {pagerank_ctes()},
ranked AS (SELECT *, value / avg(value) OVER () AS pagerank FROM step20 JOIN people USING (id))
SELECT src, dst, relationship, 1 / count(*) OVER (PARTITION BY src) AS weight,
       a.name AS src_name, a.age AS src_age, a.pagerank AS src_pagerank,
       b.name AS dst_name, b.age AS dst_age, b.pagerank AS dst_pagerank
FROM relationships JOIN ranked a ON a.id = src JOIN ranked b ON b.id = dst"""

_UNDIRECTED_EDGES = """
ties AS (FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges) WHERE src <> dst)"""

SOCIAL_TRIANGLES = f"""
WITH {_GRAPH}, {_UNDIRECTED_EDGES},
closed AS (
    SELECT a.src AS id, count(*) // 2 AS n
    FROM ties a JOIN ties b ON b.src = a.dst JOIN ties c ON c.src = b.dst AND c.dst = a.src
    GROUP BY a.src
),
counts AS (
    SELECT id, (SELECT count(*) FROM ties WHERE src = id) AS k, coalesce(n, 0) AS n
    FROM ids LEFT JOIN closed USING (id)
)
SELECT id, k AS n_neighbors, n AS n_triangles, IF(k < 2, 0, 2 * n / (k * (k - 1))) AS clustering
FROM counts"""

FRIEND_SUGGESTIONS = f"""
WITH {known_edges("people", "(FROM relationships WHERE relationship = 'friend')")}, {_UNDIRECTED_EDGES},
mutual AS (
    SELECT a.src, b.dst, count(*) AS n_mutual
    FROM ties a JOIN ties b ON b.src = a.dst AND b.dst <> a.src GROUP BY ALL
)
SELECT src AS id, row_number() OVER (PARTITION BY src ORDER BY n_mutual DESC, dst) AS rank,
       dst AS suggested_id, name AS suggested_name, n_mutual
FROM mutual ANTI JOIN ties USING (src, dst) JOIN people ON people.id = dst
QUALIFY rank <= 10"""
