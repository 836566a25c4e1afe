"""DuckDB SQL stating pairwise vector distances and range joins."""

from echoqa.functions.hashing_sql import l2sq_sql

_OK = ("{v} IS NOT NULL AND len(list_filter({v}, lambda x: x IS NULL OR isnan(x))) = 0")

VECTOR_DISTANCE_SQL = f"""
WITH e AS (SELECT vec_id, embedding, lead(vec_id) OVER (ORDER BY vec_id) AS next_vec_id,
                  lead(embedding) OVER (ORDER BY vec_id) AS nb FROM embeddings),
v AS (SELECT *, ({_OK.format(v='embedding')} AND {_OK.format(v='nb')}
                 AND len(embedding) = len(nb)) AS valid FROM e WHERE next_vec_id IS NOT NULL),
d AS (SELECT *, CASE WHEN valid THEN {l2sq_sql('embedding', 'nb')} END AS l2sq,
             CASE WHEN valid THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS na,
             CASE WHEN valid THEN sqrt(list_sum(list_transform(nb, lambda x: x::DOUBLE * x::DOUBLE))) END AS nb2,
             CASE WHEN valid THEN list_sum(list_transform(list_zip(embedding, nb), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) END AS dp
      FROM v)
SELECT vec_id, next_vec_id, l2sq, sqrt(l2sq) AS l2,
       CASE WHEN na > 0 AND nb2 > 0 THEN 1 - dp / (na * nb2) END AS cosine, valid
FROM d
"""

EMBEDDINGS_RANGE_JOIN_SQL = f"""
WITH e AS (SELECT vec_id, embedding FROM embeddings
           WHERE {_OK.format(v='embedding')} AND len(embedding) = 64
)
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, {l2sq_sql('a.embedding', 'b.embedding')} AS distance
FROM e a JOIN e b ON a.vec_id < b.vec_id
WHERE {l2sq_sql('a.embedding', 'b.embedding')} < 1.2
"""
