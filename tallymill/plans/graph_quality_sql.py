"""DuckDB SQL for the graph data quality report."""


def _graph_validation_sql(graph_name: str, vertices: str, edges: str) -> str:
    ids = f"(SELECT id FROM {vertices})"
    return f"""
SELECT '{graph_name}' AS graph,
       (SELECT count(DISTINCT id) FROM {vertices}) AS n_vertices,
       (SELECT count(*) FROM (SELECT id FROM {vertices} GROUP BY id HAVING count(*) > 1))
           AS n_repeated_ids,
       count(*) AS n_edges,
       count(*) FILTER ((src IN {ids} AND dst IN {ids}) IS NOT TRUE) AS n_dangling,
       count(*) FILTER (src = dst) AS n_self_loops,
       (SELECT count(*) - count(DISTINCT (src, dst)) FROM {edges}
        WHERE src IS NOT NULL AND dst IS NOT NULL) AS n_parallel,
       (SELECT count(*) FROM ({ids} EXCEPT SELECT src FROM {edges} EXCEPT SELECT dst FROM {edges}))
           AS n_isolated
FROM {edges}"""


GRAPH_VALIDATION = f"""
{_graph_validation_sql("social", "people", "relationships")}
UNION ALL
{_graph_validation_sql("air", "airports", "routes")}"""
