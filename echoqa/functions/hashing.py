"""Signed feature hashing: the deterministic stand-in for the sentence model.

Each text maps to a 384-value unit vector (Weinberger et al., 2009). Tokens
are the maximal runs of Unicode letters and digits in the lowercased text;
every occurrence of a token adds +1 or -1 to one of 384 slots, chosen from
the MD5 of the token's UTF-8 bytes: the slot is the first 8 hex digits read
as an unsigned number modulo 384, and the sign is + when the ninth hex digit
is 0-7. The slot sums are scaled to unit length and stored as floats; a text
whose sums are all zero gets NULL.

The embedding runs like any model in an Arrow-batched pandas function: each
worker keeps a bounded cache of token codes (vocabularies are small next to
token counts), and the scatter into slots is one NumPy ``bincount`` for some hundred texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM = 384
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
CACHE_LIMIT = 100_000  # tokens; about 20 MB in each worker
TEXTS_AT_ONCE = 512  # their slot sums take about 5 MB; those of a whole Arrow batch would take hundreds

_cache: dict[str, int] = {}
_pattern = None


def _token_pattern():
    global _pattern
    if _pattern is None:
        import regex

        _pattern = regex.compile(TOKEN_PATTERN)
    return _pattern


def token_code(token: str, dim: int = DIM) -> int:
    """``slot`` for a + sign, ``slot + dim`` for a - sign."""
    key = token if dim == DIM else f"{dim}\x00{token}"
    code = _cache.get(key)
    if code is None:
        digest = hashlib.md5(token.encode("utf-8")).hexdigest()
        slot = int(digest[:8], 16) % dim
        code = slot + dim if digest[8] >= "8" else slot
        if len(_cache) >= CACHE_LIMIT:
            _cache.clear()
        _cache[key] = code
    return code


def text_codes(text: str | None, dim: int = DIM) -> list[int]:
    if text is None:
        return []
    return [token_code(t, dim) for t in _token_pattern().findall(text.lower())]


def slot_sums(texts, dim: int = DIM) -> np.ndarray:
    """Integer slot sums, one row per text."""
    codes = [text_codes(t, dim) for t in texts]
    n = len(codes)
    lengths = np.fromiter((len(c) for c in codes), dtype=np.int64, count=n)
    if n == 0 or lengths.sum() == 0:
        return np.zeros((n, dim), dtype=np.int64)
    flat = np.fromiter((c for row in codes for c in row), dtype=np.int64, count=int(lengths.sum()))
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    counts = np.bincount(rows * (2 * dim) + flat, minlength=n * 2 * dim).reshape(n, 2 * dim)
    return counts[:, :dim] - counts[:, dim:]


def unit_vectors(sums: np.ndarray) -> list:
    """Scale integer sums to unit length as float32; all-zero rows become None."""
    sums = sums.astype(np.float64)
    norms = np.sqrt((sums * sums).sum(axis=1))
    out = [None] * len(sums)
    nz = np.nonzero(norms > 0)[0]
    if len(nz):
        scaled = (sums[nz] / norms[nz, None]).astype(np.float32)
        for i, row in zip(nz, scaled):
            out[i] = row
    return out


def embed_texts(texts, dim: int = DIM) -> list:
    """Hashed embeddings of a sequence of texts (None for texts without tokens)."""
    out = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        out += unit_vectors(slot_sums(texts[start:start + TEXTS_AT_ONCE], dim))
    return out


def embedding_udf(dim: int = DIM):
    """The embedding with ``dim`` values as a function that SQL can also register."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed_batch(text: pd.Series) -> pd.Series:
        return pd.Series(embed_texts(text.tolist(), dim), dtype=object)

    # The result is deterministic, but the optimizer must not copy the call into
    # a pushed-down filter ("embedding IS NOT NULL") and so run the model twice.
    return embed_batch.asNondeterministic()


_embed = embedding_udf()


def hashed_embedding(text: Column) -> Column:
    """The 384-value hashed embedding of ``text`` (``ARRAY<FLOAT>``, NULL when empty)."""
    return _embed(text)
