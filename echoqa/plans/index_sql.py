"""DuckDB SQL stating page selection, coverage, change detection and index contents."""

from echoqa.functions.hashing_sql import hashed_vectors_cte
from echoqa.functions.text_sql import CURRENT_PAGES, chunks_cte, html_text_expr

PAGE_SCAN_SQL = """
SELECT page_id, url, fetched_at, http_status, html FROM doc_pages
WHERE url IN (SELECT url FROM page_manifest WHERE index_id = 'qzv_api' AND enabled)
"""

MANIFEST_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT index_id, url FROM page_manifest WHERE enabled),
miss AS (SELECT * FROM m WHERE url NOT IN (
           SELECT url FROM doc_pages WHERE http_status = 200 AND html IS NOT NULL)),
f AS (SELECT url, count(*) AS n, arg_max(http_status, (fetched_at, page_id)) AS last_status
      FROM doc_pages GROUP BY url)
SELECT miss.index_id, miss.url, COALESCE(f.n, 0) AS n_fetches, f.last_status
FROM miss LEFT JOIN f USING (url)
"""

CHANGED_PAGES_SQL = """
WITH u AS (SELECT * FROM doc_pages WHERE http_status = 200 AND html IS NOT NULL
             AND starts_with(lower(content_type), 'text/html')),
l AS (SELECT url, page_id, fetched_at, html,
             lag(page_id) OVER w AS prev_page_id, lag(fetched_at) OVER w AS prev_fetched_at,
             lag(html) OVER w AS prev_html
      FROM u WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id))
SELECT url, page_id, prev_page_id, fetched_at, prev_fetched_at,
       (length(html) - length(prev_html))::BIGINT AS len_delta
FROM l WHERE prev_page_id IS NOT NULL AND html <> prev_html
"""

# The texts of every index, as src(index_id, doc_id, url, txt).
INDEX_TEXTS = f"""
WITH {CURRENT_PAGES},
m AS (SELECT DISTINCT index_id, url FROM page_manifest WHERE enabled),
src AS (SELECT m.index_id, cur.page_id AS doc_id, cur.url, {html_text_expr('cur.html')} AS txt
        FROM m JOIN cur USING (url))"""

_INDEX = f"""{INDEX_TEXTS},
{chunks_cte('ch', 'src')},
chk AS (SELECT index_id || chr(1) || doc_id || chr(1) || chunk_no AS id, text AS txt FROM ch),
{hashed_vectors_cte('cv', 'chk')},
idx AS (SELECT ch.index_id, ch.doc_id, ch.url, ch.chunk_no, ch.text, ch.n_tokens, cv_vec.v AS embedding
        FROM ch LEFT JOIN cv_vec ON cv_vec.id = ch.index_id || chr(1) || ch.doc_id || chr(1) || ch.chunk_no)"""

INDEX_BUILD_SQL = f"""{_INDEX}
SELECT * FROM idx WHERE index_id = 'qzv_api'
"""

CHUNK_INDEX_STATS_SQL = f"""{_INDEX},
u AS (SELECT index_id, count(*) AS n_urls FROM m GROUP BY index_id),
s AS (SELECT index_id, count(DISTINCT doc_id) AS n_docs, count(*) AS n_chunks,
             sum(n_tokens)::BIGINT AS n_tokens, max(n_tokens)::INTEGER AS max_tokens,
             count(*) FILTER (WHERE embedding IS NULL) AS n_null_vectors FROM idx GROUP BY index_id)
SELECT u.index_id, u.n_urls, COALESCE(s.n_docs, 0) AS n_docs, COALESCE(s.n_chunks, 0) AS n_chunks,
       COALESCE(s.n_tokens, 0) AS n_tokens, s.max_tokens, COALESCE(s.n_null_vectors, 0) AS n_null_vectors
FROM u LEFT JOIN s USING (index_id)
"""
