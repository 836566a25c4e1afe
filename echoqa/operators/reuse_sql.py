"""DuckDB SQL stating the reuse queries over the raw tables."""

from echoqa.functions.hashing_sql import hashed_vectors_cte, l2sq_sql

REQUESTS = """
q AS (SELECT seq, any_value(question) AS question, any_value(force_reply) AS force_reply,
             any_value(succinct_reply) AS succinct_reply, any_value(user_id) AS user_id
      FROM questions WHERE question IS NOT NULL GROUP BY seq),
qf AS (SELECT *, length(question) <= 512 AS cacheable,
              COALESCE(lower(force_reply) IN ('y', 'yes'), false) AS force,
              COALESCE(lower(succinct_reply) IN ('y', 'yes'), false) AS succinct FROM q),
qsrc AS (SELECT seq AS id, question AS txt FROM qf WHERE cacheable),
hd AS (SELECT row_id, any_value(question) AS question, any_value(answer) AS answer
       FROM answer_history GROUP BY row_id),
hsrc AS (SELECT row_id AS id, question AS txt FROM hd)"""

ANSWERED = """
kept AS (SELECT seq, max_by(r, (replied_at, answer)) AS r FROM replies r
         WHERE answer IS NOT NULL AND finish_reason <> 'error' AND seq IN (SELECT seq FROM questions) GROUP BY seq),
answered AS (SELECT seq, question, r.answer, r.replied_at FROM qf JOIN kept USING (seq) WHERE cacheable)"""


def pairs_sql(asked: str, stored: str) -> str:
    """(seq, row_id, distance) of all vectors that have a slot in common."""
    return f"""
SELECT c.seq, c.row_id, {l2sq_sql('a.v', 'b.v')} AS distance
FROM (SELECT DISTINCT a.id AS seq, b.id AS row_id FROM {asked}_sum a JOIN {stored}_sum b ON a.slot = b.slot) c
JOIN {asked}_vec a ON a.id = c.seq JOIN {stored}_vec b ON b.id = c.row_id"""


def nearest_sql() -> str:
    """Keeps each question's nearest row, the newest among equally near ones."""
    return "row_number() OVER (PARTITION BY seq ORDER BY round(distance, 9), row_id DESC) = 1"


_PAIRS = f"""
WITH {REQUESTS},
{hashed_vectors_cte('qv', 'qsrc')},
{hashed_vectors_cte('hv', 'hsrc')},
pairs AS ({pairs_sql('qv', 'hv')})"""

REQUEST_FLAGS_SQL = f"""
WITH {REQUESTS}
SELECT seq, cacheable, force, succinct FROM qf
"""

SIMILARITY_JOIN_SQL = f"""{_PAIRS}
SELECT seq, row_id, distance FROM pairs WHERE distance < 0.1
"""

ANSWER_LOOKUP_SQL = f"""{_PAIRS}
SELECT p.seq, p.row_id, p.distance, hd.question, hd.answer
FROM pairs p JOIN hd USING (row_id) WHERE p.distance < 0.1
"""

REUSE_LOOKUP_SQL = f"""{_PAIRS},
m AS (SELECT * FROM pairs WHERE distance < 0.1),
best AS (SELECT seq, count(*)::INTEGER AS n_matches,
                arg_min(row_id, (round(distance, 9), -row_id)) AS row_id
         FROM m GROUP BY seq)
SELECT b.seq, qf.question, b.n_matches, b.row_id, m.distance,
       hd.question AS stored_question, hd.answer
FROM best b JOIN m USING (seq, row_id) JOIN qf USING (seq) JOIN hd USING (row_id)
"""

CACHE_ROUTE_SQL = f"""{_PAIRS},
m AS (SELECT DISTINCT seq FROM pairs WHERE distance < 0.1)
SELECT qf.seq, CASE WHEN NOT qf.cacheable THEN 'bypass'
                    WHEN m.seq IS NULL THEN 'miss'
                    WHEN qf.force THEN 'refresh' ELSE 'hit' END AS route
FROM qf LEFT JOIN m USING (seq)
"""

COLLECT_MATCHES_SQL = f"""{_PAIRS},
m AS (SELECT p.*, hd.question, hd.answer FROM pairs p JOIN hd USING (row_id)
      WHERE p.distance < 0.1)
SELECT qf.seq, count(m.row_id)::INTEGER AS n_matches,
       COALESCE(list({{'distance': m.distance, 'row_id': m.row_id, 'question': m.question,
                      'answer': m.answer}} ORDER BY round(m.distance, 9), m.row_id DESC)
                FILTER (WHERE m.row_id IS NOT NULL), []) AS matches
FROM qf LEFT JOIN m USING (seq) GROUP BY qf.seq
"""

USER_REUSE_SUMMARY_SQL = f"""{_PAIRS},
m AS (SELECT DISTINCT seq FROM pairs WHERE distance < 0.1),
r AS (SELECT qf.seq, qf.user_id,
             CASE WHEN NOT qf.cacheable THEN 'bypass' WHEN m.seq IS NULL THEN 'miss'
                  WHEN qf.force THEN 'refresh' ELSE 'hit' END AS route
      FROM qf LEFT JOIN m USING (seq))
SELECT user_id, count(*) AS n_questions,
       count(*) FILTER (WHERE route = 'bypass') AS n_bypass,
       count(*) FILTER (WHERE route = 'miss') AS n_miss,
       count(*) FILTER (WHERE route = 'hit') AS n_hit,
       count(*) FILTER (WHERE route = 'refresh') AS n_refresh,
       CASE WHEN count(*) - count(*) FILTER (WHERE route = 'bypass') > 0 THEN
         (count(*) FILTER (WHERE route IN ('hit', 'refresh')))::DOUBLE
         / (count(*) - count(*) FILTER (WHERE route = 'bypass')) END AS reuse_share
FROM r GROUP BY user_id
"""

THRESHOLD_SWEEP_SQL = f"""{_PAIRS},
t AS (SELECT unnest([0.05, 0.1, 0.2, 0.4]::DOUBLE[]) AS threshold),
total AS (SELECT count(*) AS n FROM qf WHERE cacheable)
SELECT t.threshold, count(p.seq) AS n_pairs, count(DISTINCT p.seq) AS n_questions,
       count(DISTINCT p.seq)::DOUBLE / any_value(total.n) AS share
FROM t CROSS JOIN total LEFT JOIN pairs p ON p.distance < t.threshold
GROUP BY t.threshold
"""

TOPK_SIMILAR_HISTORY_SQL = f"""
WITH {REQUESTS},
{hashed_vectors_cte('qv', 'qsrc')},
{hashed_vectors_cte('hv', 'hsrc')},
d AS (SELECT a.id AS seq, b.id AS row_id, {l2sq_sql('a.v', 'b.v')} AS distance
      FROM qv_vec a CROSS JOIN hv_vec b),
r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY round(distance, 9), row_id DESC) AS rank FROM d)
SELECT seq, rank::INTEGER AS rank, row_id, distance FROM r WHERE rank <= 5
"""

HISTORY_LATEST_SQL = """
SELECT h.question, max(h.row_id) AS row_id
FROM answer_history h
WHERE h.question IN (SELECT question FROM questions WHERE question IS NOT NULL)
GROUP BY h.question
"""
