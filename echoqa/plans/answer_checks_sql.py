"""DuckDB SQL stating the checks of logged answers, the FAQ and the comparison of chunk sizes."""

from echoqa.functions.hashing_sql import dot_sql, hashed_vectors_cte
from echoqa.functions.text_sql import chunks_cte
from echoqa.operators.retrieval_sql import ANSWER_QUESTIONS_SQL, RETRIEVE_TOPK_SQL, benchmark_retrieval_sql
from echoqa.operators.reuse_sql import REQUESTS, pairs_sql
from echoqa.plans.index_sql import CHANGED_PAGES_SQL, INDEX_TEXTS
from echoqa.sources.ingest_sql import INGEST_REPLIES_SQL

_REPLIES = f"""
r AS ({INGEST_REPLIES_SQL}),
asked AS (SELECT seq, any_value(question) AS question, any_value(index_id) AS index_id FROM questions GROUP BY seq)"""

ANSWER_RELEVANCE_SQL = f"""
WITH {_REPLIES},
qsrc AS (SELECT seq AS id, question AS txt FROM asked),
asrc AS (SELECT seq AS id, answer AS txt FROM r),
{hashed_vectors_cte('q', 'qsrc')},
{hashed_vectors_cte('a', 'asrc')}
SELECT r.seq, r.model, r.style, {dot_sql('q_vec.v', 'a_vec.v')} AS similarity
FROM r LEFT JOIN q_vec ON q_vec.id = r.seq LEFT JOIN a_vec ON a_vec.id = r.seq
"""

CALLED_FUNCTIONS_SQL = f"""{INDEX_TEXTS}, {_REPLIES},
runs AS (SELECT DISTINCT seq, index_id, unnest(regexp_extract_all(answer, '([A-Za-z0-9_]+)\\(', 1)) AS name
         FROM r JOIN asked USING (seq)),
called AS (SELECT index_id, name, count(*) AS n_answers, min(seq) AS first_seq
           FROM runs WHERE NOT regexp_matches(name, '^[0-9]') GROUP BY ALL),
words AS (SELECT DISTINCT index_id, doc_id, unnest(regexp_extract_all(txt, '[A-Za-z0-9_]+')) AS name FROM src),
pages AS (SELECT index_id, name, count(*) AS n_pages FROM words GROUP BY ALL)
SELECT index_id, name, n_answers, first_seq, COALESCE(n_pages, 0) AS n_pages
FROM called LEFT JOIN pages USING (index_id, name)
"""

FAQ_BUILD_SQL = f"""
WITH RECURSIVE {REQUESTS}, {_REPLIES},
{hashed_vectors_cte('qv', 'qsrc')},
links AS (SELECT seq AS a, row_id AS b FROM ({pairs_sql('qv', 'qv')}) WHERE distance < 0.1),
reached AS (SELECT id AS a, id AS b FROM qv_vec UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
grouped AS (SELECT a AS seq, min(b) AS group_id FROM reached GROUP BY a)
SELECT group_id, min_by(qf.question, seq) AS question, count(*) AS n_questions, count(DISTINCT user_id) AS n_users,
       max_by(r.answer, (r.replied_at, seq)) FILTER (WHERE r.seq IS NOT NULL) AS answer
FROM grouped JOIN qf USING (seq) LEFT JOIN r USING (seq) GROUP BY group_id
"""

REFRESH_STALE_ANSWERS_SQL = f"""
WITH r AS ({INGEST_REPLIES_SQL}), top AS ({RETRIEVE_TOPK_SQL}), changed AS ({CHANGED_PAGES_SQL}),
fresh AS ({ANSWER_QUESTIONS_SQL}),
stale AS (SELECT r.seq, r.replied_at, max(changed.fetched_at) AS changed_at, count(DISTINCT url) AS n_pages, r.answer
          FROM r JOIN top USING (seq) JOIN doc_pages ON page_id = doc_id JOIN changed USING (url)
          WHERE changed.fetched_at > r.replied_at GROUP BY ALL)
SELECT seq, replied_at, changed_at, n_pages, stale.answer AS old_answer, fresh.answer AS new_answer
FROM stale JOIN fresh USING (seq)
"""


def _sweep_sql(size: int) -> str:
    return f"""
SELECT {size} AS size, (SELECT count(*) FROM (
         WITH src AS (SELECT doc_id, text AS txt FROM documents), {chunks_cte('ch', 'src', size)} SELECT 1 FROM ch)) AS n_chunks,
       (SELECT count(*) FROM known) AS n_items,
       count(DISTINCT item_id) FILTER (WHERE rank = 1) AS n_first, count(DISTINCT item_id) AS n_found
FROM ({benchmark_retrieval_sql(size)}) JOIN known USING (item_id) JOIN documents d USING (doc_id)
WHERE contains(d.text, known.text)"""


CHUNK_SIZE_SWEEP_SQL = f"""
WITH known AS (SELECT item_id, text FROM benchmark b WHERE EXISTS (FROM documents d WHERE contains(d.text, b.text)))
SELECT *, CASE WHEN n_items > 0 THEN n_found / n_items END AS hit_rate
FROM ({' UNION ALL '.join(map(_sweep_sql, (128, 256, 512, 1024)))})
"""
