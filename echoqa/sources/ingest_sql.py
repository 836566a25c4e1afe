"""DuckDB SQL stating the ingest jobs' clean outputs."""

INGEST_QUESTIONS_SQL = """
SELECT DISTINCT seq, session_id, user_id, asked_at, received_at, channel, index_id, question,
       force_reply, succinct_reply
FROM questions WHERE question IS NOT NULL
"""

INGEST_REPLIES_SQL = """
WITH u AS (SELECT DISTINCT * FROM replies
           WHERE answer IS NOT NULL AND finish_reason <> 'error'
             AND seq IN (SELECT seq FROM questions)),
r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY replied_at DESC, answer DESC) AS rn
      FROM u)
SELECT seq, replied_at, model, style, finish_reason, answer FROM r WHERE rn = 1
"""

INGEST_PAGES_SQL = """
WITH u AS (SELECT * FROM doc_pages
           WHERE http_status = 200 AND html IS NOT NULL
             AND starts_with(lower(content_type), 'text/html')),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM u)
SELECT page_id, url, fetched_at, html FROM r WHERE rn = 1
"""

VECTOR_VALIDATE_SQL = """
SELECT row_id, model, computed_at, len(embedding)::INTEGER AS n_dims,
       reason IS NULL AS valid, reason
FROM (SELECT *, CASE
        WHEN embedding IS NULL THEN 'null'
        WHEN len(embedding) <> 384 THEN 'dim'
        WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'nan'
        WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
        WHEN model <> 'sentence-384-v2' THEN 'model' END AS reason
      FROM question_vectors)
"""

INGEST_QUESTION_VECTORS_SQL = """
WITH v AS (SELECT * FROM question_vectors
           WHERE embedding IS NOT NULL AND len(embedding) = 384
             AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
             AND len(list_filter(embedding, lambda x: x <> 0)) > 0
             AND model = 'sentence-384-v2'),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY computed_at DESC, embedding)
        AS rn FROM v)
SELECT row_id, model, computed_at, embedding FROM r WHERE rn = 1
"""
