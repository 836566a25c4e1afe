"""Vectors as short byte strings, for steps that store, group or shuffle very many of them.

A vector with many zeros keeps only its other values, as (slot, value) pairs behind
a pair that holds the length; any other vector is its floats and one closing byte,
so the two forms differ by an odd length. Equal vectors have equal bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PAIR = np.dtype([("slot", "<u2"), ("value", "<f4")])


def pack_vector(vector) -> bytes:
    x = np.asarray(vector, dtype="<f4") + np.float32(0)  # -0.0 becomes 0.0
    slots = np.flatnonzero(x)
    if len(x) > 0xFFFF or (len(slots) + 1) * _PAIR.itemsize >= x.nbytes:
        return x.tobytes() + b"\x00"
    pairs = np.empty(len(slots) + 1, dtype=_PAIR)
    pairs[0] = (0, len(x))
    pairs["slot"][1:] = slots
    pairs["value"][1:] = x[slots]
    return pairs.tobytes()


def unpack_vectors(rows) -> np.ndarray:
    """One float32 row per packed vector; all have the same length."""
    rows = list(rows)
    if not rows:
        return np.zeros((0, 0), dtype=np.float32)
    sizes = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
    full = np.flatnonzero(sizes % 2)
    short = np.flatnonzero(sizes % 2 == 0)
    pairs = np.frombuffer(b"".join(rows[i] for i in short), dtype=_PAIR)
    counts = sizes[short] // _PAIR.itemsize
    heads = np.cumsum(counts) - counts
    dim = int(pairs["value"][0]) if len(short) else (int(sizes[0]) - 1) // 4
    out = np.zeros((len(rows), dim), dtype=np.float32)
    if len(short):
        inner = np.ones(len(pairs), dtype=bool)
        inner[heads] = False
        out[np.repeat(short, counts - 1), pairs["slot"][inner]] = pairs["value"][inner]
    if len(full):
        out[full] = np.frombuffer(b"".join(rows[i][:-1] for i in full), dtype="<f4").reshape(len(full), dim)
    return out


def as_doubles(vector) -> np.ndarray:
    """One vector, packed or not, in double precision."""
    if isinstance(vector, bytes):
        vector = unpack_vectors([vector])[0]
    return np.asarray(vector, dtype=np.float64)


@F.pandas_udf(T.BinaryType())
def _pack(vectors: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else pack_vector(v) for v in vectors], dtype=object)


_pack = _pack.asNondeterministic()  # or the optimizer repeats the call, and the model's before it


def packed(vector: Column) -> Column:
    """An ``ARRAY<FLOAT>`` column packed; around a model's call, both run in one Python worker."""
    return _pack(vector)


def with_packed(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with their ``ARRAY<FLOAT>`` vectors packed; any other type stays, and NULL stays NULL."""
    kind = rows.schema[vector].dataType
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType):
        return rows.withColumn(vector, _pack(F.col(vector)))
    return rows
