"""DuckDB SQL stating the daily and popularity reports."""

_DAY = "(epoch_us(asked_at) // 86400000000)"

QUESTION_VOLUME_DAILY_SQL = f"""
WITH q AS (SELECT DISTINCT ON (seq) * FROM questions),
d AS (SELECT *, DATE '1970-01-01' + {_DAY}::INTEGER AS dd FROM q),
days AS (SELECT dd, count(*) AS n_questions, count(DISTINCT user_id) AS n_users,
                count(*) FILTER (WHERE length(question) > 512) AS n_long,
                count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(asked_at) > 3600000000) AS n_late
         FROM d GROUP BY dd),
pu AS (SELECT dd, user_id, count(*) AS n FROM d WHERE user_id IS NOT NULL GROUP BY ALL),
top AS (SELECT dd, arg_max(user_id, (n, -user_id)) AS top_user, max(n) AS top_n FROM pu GROUP BY dd)
SELECT days.dd AS day, n_questions, n_users, n_long, n_late, top.top_user,
       top.top_n::DOUBLE / n_questions AS top_share
FROM days LEFT JOIN top USING (dd)
"""

POPULAR_QUESTIONS_TOPK_SQL = """
WITH q AS (SELECT seq, any_value(question) AS question, any_value(user_id) AS user_id
           FROM questions WHERE question IS NOT NULL GROUP BY seq),
f AS (SELECT *, trim(regexp_replace(lower(question), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS nf FROM q),
g AS (SELECT nf, count(*) AS n_questions, count(DISTINCT user_id) AS n_users,
             arg_min(question, seq) AS example FROM f WHERE nf <> '' GROUP BY nf),
r AS (SELECT *, row_number() OVER (ORDER BY n_questions DESC, nf) AS rank FROM g)
SELECT rank::INTEGER AS rank, nf AS normal_form, n_questions, n_users, example FROM r WHERE rank <= 20
"""
