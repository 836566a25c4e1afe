"""DuckDB SQL stating the reuse jobs over saved vectors, from the raw tables."""

from echoqa.functions.hashing_sql import hashed_vectors_cte
from echoqa.operators.reuse_sql import ANSWERED, REQUESTS, nearest_sql, pairs_sql

REUSE_DAILY_RUNS_SQL = f"""
WITH {REQUESTS}, {ANSWERED},
days AS (SELECT seq, any_value(asked_at)::DATE AS day FROM questions GROUP BY seq),
stored AS (SELECT row_id, question, answer, DATE '0001-01-01' AS found_from FROM hd
           UNION ALL SELECT seq + 1, question, answer, replied_at::DATE + 1 FROM answered),
ssrc AS (SELECT row_id AS id, question AS txt FROM stored),
{hashed_vectors_cte('qv', 'qsrc')},
{hashed_vectors_cte('sv', 'ssrc')},
near AS (SELECT p.*, day, answer FROM ({pairs_sql('qv', 'sv')}) p JOIN days USING (seq) JOIN stored USING (row_id)
         WHERE distance < 0.1 AND found_from <= day)
SELECT day, seq, row_id, distance, answer FROM near QUALIFY {nearest_sql()}
"""

EMBEDDER_SWITCH_SQL = f"""
WITH {REQUESTS},
{hashed_vectors_cte('qo', 'qsrc')},
{hashed_vectors_cte('ho', 'hsrc')},
{hashed_vectors_cte('qn', 'qsrc', 128)},
{hashed_vectors_cte('hn', 'hsrc', 128)},
o AS (SELECT * FROM ({pairs_sql('qo', 'ho')}) WHERE distance < 0.1 QUALIFY {nearest_sql()}),
n AS (SELECT * FROM ({pairs_sql('qn', 'hn')}) WHERE distance < 0.1 QUALIFY {nearest_sql()})
SELECT seq, o.row_id AS old_row_id, o.distance AS old_distance, n.row_id AS new_row_id, n.distance AS new_distance
FROM o FULL JOIN n USING (seq)
"""
