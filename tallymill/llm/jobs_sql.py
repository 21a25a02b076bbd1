"""Brute-force, all-pairs DuckDB queries for the jobs that can be expressed in SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"

# Connected components. Requires ``nodes(id)`` and ``links(a, b)`` with edges in both directions.
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON a = other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

DOCUMENT_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id AS id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id,
           unnest([array_to_string(words[n:n + 2], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM (SELECT id, regexp_extract_all(text, {_WORD}) AS words FROM lowered) WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM lowered LEFT JOIN shingles USING (id) GROUP BY id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.id AS a, y.id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
), {_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON x.id <> y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.95
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components"""
