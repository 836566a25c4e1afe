"""Text extraction and chunking as JVM-side column expressions.

``html_to_text`` approximates a browser's visible text with regular
expressions; malformed HTML is handled by the same fixed rules, applied in
order. ``chunk_spans`` cuts whitespace-delimited tokens into overlapping
windows with ``sequence``/``slice``, so chunking runs inside the executors'
generated code with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block-level tags that end a line of visible text.
BLOCK_TAGS = ["p", "div", "br", "li", "tr", "pre", "nav", "footer",
              "h1", "h2", "h3", "h4", "h5", "h6"]
# Elements whose whole content is invisible.
HIDDEN_ELEMENTS = ["head", "script", "style"]
# Named entities decoded to text, in the order applied; '&amp;' is decoded last.
NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                  ("&nbsp;", " "), ("&middot;", "·"), ("&copy;", "©")]

_COMMENT = r"(?s)<!--.*?-->"
_HIDDEN = "(?is)" + "|".join(
    rf"<{name}(?:\s[^>]*)?>.*?(?:</{name}\s*>|\z)" for name in HIDDEN_ELEMENTS)
_BLOCK = r"(?i)</?(?:" + "|".join(BLOCK_TAGS) + r")(?:\s[^>]*|/)?>"
_TAG = r"<[A-Za-z/!][^>]*>"
_NUMERIC = r"&#(?:[0-9]+|[xX][0-9a-fA-F]+);"
_TOKEN = r"[^ \t\r\n]+"


def _decode_numeric_entities(text: Column) -> Column:
    pieces = F.split(text, _NUMERIC, -1)
    refs = F.regexp_extract_all(text, F.lit("&#([0-9]+|[xX][0-9a-fA-F]+);"), 1)

    def to_char(ref: Column) -> Column:
        is_hex = F.lower(F.substring(ref, 1, 1)) == "x"
        digits = F.ltrim(F.when(is_hex, F.substring(ref, 2, 1 << 30)).otherwise(ref), F.lit("0"))
        number = F.concat(F.lit("0"), F.substring(digits, 1, 7))
        code = F.when(is_hex, F.conv(number, 16, 10)).otherwise(number).cast("long")
        # Numbers that name no character stay as they are.
        is_character = ((F.length(digits) <= 7) & code.between(1, 0x10FFFF)
                        & ~code.between(0xD800, 0xDFFF))
        safe = F.lpad(F.hex(F.when(is_character, code).otherwise(32)), 8, "0")
        return F.when(is_character, F.decode(F.unhex(safe), "UTF-32")).otherwise(
            F.concat(F.lit("&#"), ref, F.lit(";")))

    chars = F.concat(F.transform(refs, to_char), F.array(F.lit("")))
    return F.when(F.size(refs) == 0, text).otherwise(
        F.array_join(F.zip_with(pieces, chars, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), ""))


def html_to_text(html: Column) -> Column:
    """Visible text of an HTML page: one line per block, entities decoded, spaces collapsed."""
    t = F.regexp_replace(html, _COMMENT, "")
    t = F.regexp_replace(t, _HIDDEN, "")
    t = F.regexp_replace(t, _BLOCK, "\n")
    t = F.regexp_replace(t, _TAG, "")
    for entity, char in NAMED_ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = _decode_numeric_entities(t)
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    t = F.regexp_replace(t, r"[ \t]+", " ")
    t = F.regexp_replace(t, r"(?md)^ +| +$", "")
    t = F.regexp_replace(t, r"\n{2,}", "\n")
    return F.regexp_replace(t, r"^[ \n]+|[ \n]+$", "")


def tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def chunk_starts(n_tokens: Column, size: int, overlap: int) -> Column:
    """Chunk numbers 0..m-1 for ``n_tokens`` tokens; empty when there are none."""
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")
    step = size - overlap
    last = F.floor(F.greatest(n_tokens - overlap - 1, F.lit(0)) / step).cast("int")
    return F.when(n_tokens > 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>"))


def chunk_text(toks: Column, chunk_no: Column, size: int, overlap: int) -> Column:
    """Tokens of chunk ``chunk_no`` joined by single spaces."""
    start = chunk_no * (size - overlap) + 1
    return F.slice(toks, start, F.lit(size))
