"""DuckDB SQL stating text extraction and word chunking."""


def html_text_expr(html: str) -> str:
    """The visible-text rules as nested DuckDB expressions over ``html``."""
    t = f"regexp_replace({html}, '<!--.*?-->', '', 'gs')"
    hidden = "|".join(f"<{n}(\\s[^>]*)?>.*?(</{n}\\s*>|$)" for n in ("head", "script", "style"))
    t = f"regexp_replace({t}, '{hidden}', '', 'gis')"
    blocks = "p|div|br|li|tr|pre|nav|footer|h1|h2|h3|h4|h5|h6"
    t = f"regexp_replace({t}, '</?({blocks})(\\s[^>]*|/)?>', chr(10), 'gi')"
    t = f"regexp_replace({t}, '<[A-Za-z/!][^>]*>', '', 'g')"
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"),
                    ("&nbsp;", " "), ("&middot;", "·"), ("&copy;", "©")):
        t = f"replace({t}, '{ent}', '{ch}')"
    t = f"replace({t}, '&amp;', '&')"
    t = f"regexp_replace({t}, '[ \\t]+', ' ', 'g')"
    t = f"regexp_replace({t}, '(^|\\n) +| +(\\n|$)', '\\1\\2', 'g')"
    t = f"regexp_replace({t}, '\\n{{2,}}', chr(10), 'g')"
    return f"regexp_replace({t}, '^[ \\n]+|[ \\n]+$', '', 'g')"


HTML_TO_TEXT_SQL = f"""
SELECT page_id AS doc_id, url, {html_text_expr('html')} AS text
FROM doc_pages WHERE html IS NOT NULL
"""


def chunks_cte(name: str, source: str, size: int = 512, overlap: int = 20) -> str:
    """``<name>(… columns of source except txt, chunk_no, text, n_tokens)`` from ``source(txt)``."""
    step = size - overlap
    return f"""
{name}_tok AS (SELECT *, regexp_extract_all(txt, '[^ \\t\\r\\n]+') AS toks FROM {source}),
{name}_k AS (SELECT *, unnest(range(0, (greatest(len(toks) - {overlap} - 1, 0) // {step}) + 1))
               AS chunk_no FROM {name}_tok WHERE len(toks) > 0),
{name} AS (SELECT * EXCLUDE (toks, txt, chunk_no), chunk_no::INTEGER AS chunk_no,
                  array_to_string(toks[chunk_no * {step} + 1 : chunk_no * {step} + {size}], ' ') AS text,
                  len(toks[chunk_no * {step} + 1 : chunk_no * {step} + {size}])::INTEGER AS n_tokens
           FROM {name}_k)"""


CURRENT_PAGES = """
cur AS (SELECT page_id, url, html FROM (
          SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
          FROM doc_pages WHERE http_status = 200 AND html IS NOT NULL
            AND starts_with(lower(content_type), 'text/html')) WHERE rn = 1)"""

CHUNK_DOCUMENTS_SQL = f"""
WITH {CURRENT_PAGES},
src AS (SELECT page_id AS doc_id, {html_text_expr('html')} AS txt FROM cur),
{chunks_cte('ch', 'src')}
SELECT doc_id, chunk_no, text, n_tokens FROM ch
"""
