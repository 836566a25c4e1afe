"""The hashed embedding stated in DuckDB SQL, as common table expressions.

``hashed_vectors_cte(name, source)`` turns a relation ``source(id, txt)``
into ``<name>_vec(id, v)`` with ``v`` the float values; texts without
tokens get no row. ``l2sq_sql``/``dot_sql`` state the pair arithmetic in
double from the float values.
"""


def hashed_vectors_cte(name: str, source: str, dim: int = 384) -> str:
    return f"""
{name}_tok AS (
  SELECT id, unnest(regexp_extract_all(lower(txt), '[\\p{{L}}\\p{{N}}]+')) AS tok FROM {source}),
{name}_sum AS (
  SELECT id, (('0x' || substr(md5(tok), 1, 8))::UBIGINT % {dim})::INTEGER AS slot,
         SUM(CASE WHEN substr(md5(tok), 9, 1) < '8' THEN 1 ELSE -1 END) AS s
  FROM {name}_tok GROUP BY ALL),
{name}_norm AS (
  SELECT id, sqrt(SUM(s * s)::DOUBLE) AS n FROM {name}_sum GROUP BY id HAVING SUM(s * s) > 0),
{name}_vec AS (
  SELECT i.id, list((COALESCE(s.s, 0) / i.n)::FLOAT ORDER BY g.slot) AS v
  FROM {name}_norm i CROSS JOIN range({dim}) g(slot)
  LEFT JOIN {name}_sum s ON s.id = i.id AND s.slot = g.slot
  GROUP BY i.id)"""


def l2sq_sql(a: str, b: str) -> str:
    return (f"list_sum(list_transform(list_zip({a}, {b}), "
            f"lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))")


def dot_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda x: x[1]::DOUBLE * x[2]::DOUBLE))"


EMBED_TEXT_HASHED_SQL = f"""
WITH h AS (SELECT row_id AS id, any_value(question) AS txt FROM answer_history GROUP BY row_id),
{hashed_vectors_cte('he', 'h')}
SELECT h.id AS row_id, he_vec.v AS embedding FROM h LEFT JOIN he_vec USING (id)
"""
