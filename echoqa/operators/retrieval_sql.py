"""DuckDB SQL stating retrieval, context assembly, prompts and stand-in answers."""

from echoqa.functions.hashing_sql import dot_sql, hashed_vectors_cte
from echoqa.functions.text_sql import chunks_cte
from echoqa.plans.index_sql import _INDEX

_TOPK = f"""{_INDEX},
q AS (SELECT seq, any_value(question) AS question, any_value(index_id) AS index_id,
             any_value(succinct_reply) AS succinct_reply
      FROM questions WHERE question IS NOT NULL GROUP BY seq),
qsrc AS (SELECT seq AS id, question AS txt FROM q),
{hashed_vectors_cte('qv', 'qsrc')},
sc AS (SELECT q.seq, i.doc_id, i.chunk_no, i.text, {dot_sql('qv_vec.v', 'i.embedding')} AS score
       FROM q JOIN qv_vec ON qv_vec.id = q.seq
       JOIN idx i ON i.index_id = q.index_id AND i.embedding IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY round(score, 9) DESC, doc_id, chunk_no) AS rank
       FROM sc),
top AS (SELECT seq, rank::INTEGER AS rank, doc_id, chunk_no, score, text FROM rk WHERE rank <= 2),
ctx AS (SELECT q.seq, q.question, COALESCE(lower(q.succinct_reply) IN ('y', 'yes'), false) AS succinct,
               count(top.rank)::INTEGER AS n_chunks,
               COALESCE(string_agg(top.text, chr(10) || chr(10) ORDER BY top.rank), '') AS context
        FROM q LEFT JOIN top USING (seq) GROUP BY q.seq, q.question, q.succinct_reply),
tpl AS (SELECT style, template_id, body FROM prompt_templates WHERE active),
pr AS (SELECT ctx.*, tpl.template_id,
              regexp_split_to_array(tpl.body, '\\{{context_str\\}}|\\{{query_str\\}}') AS pieces,
              regexp_extract_all(tpl.body, '\\{{(context_str|query_str)\\}}', 1) AS slots
       FROM ctx JOIN tpl ON tpl.style = CASE WHEN ctx.succinct THEN 'succinct' ELSE 'standard' END),
prompts AS (SELECT seq, template_id, context, succinct,
                   array_to_string(list_transform(pieces, lambda p, i:
                     p || CASE WHEN i > len(slots) THEN ''
                               WHEN slots[i] = 'context_str' THEN context ELSE question END), '')
                     AS prompt
            FROM pr)"""

RETRIEVE_TOPK_SQL = f"""{_TOPK}
SELECT seq, rank, doc_id, chunk_no, score, text FROM top
"""

CONTEXT_ASSEMBLE_SQL = f"""{_TOPK}
SELECT seq, n_chunks, context FROM ctx
"""

PROMPT_RENDER_SQL = f"""{_TOPK}
SELECT seq, template_id, prompt FROM prompts
"""

ANSWER_QUESTIONS_SQL = f"""{_TOPK}
SELECT seq, prompt,
       array_to_string(regexp_extract_all(context, '[^ \\t\\r\\n]+')[1:CASE WHEN succinct THEN 20 ELSE 60 END], ' ')
         AS answer
FROM prompts
"""


def benchmark_retrieval_sql(size: int = 512) -> str:
    """The two best chunks of at most ``size`` words for each benchmark item."""
    return f"""
WITH src AS (SELECT doc_id, text AS txt FROM documents),
{chunks_cte('ch', 'src', size)},
chk AS (SELECT doc_id || chr(1) || chunk_no AS id, text AS txt FROM ch),
{hashed_vectors_cte('cv', 'chk')},
bsrc AS (SELECT item_id AS id, text AS txt FROM benchmark),
{hashed_vectors_cte('bv', 'bsrc')},
sc AS (SELECT b.id AS item_id, ch.doc_id, ch.chunk_no, {dot_sql('b.v', 'cv_vec.v')} AS score
       FROM bv_vec b CROSS JOIN ch JOIN cv_vec ON cv_vec.id = ch.doc_id || chr(1) || ch.chunk_no),
rk AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id, chunk_no) AS rank
       FROM sc)
SELECT item_id, rank::INTEGER AS rank, doc_id, chunk_no, score FROM rk WHERE rank <= 2
"""


BENCHMARK_RETRIEVAL_SQL = benchmark_retrieval_sql()
