"""Random-hyperplane buckets for sub-quadratic lookup of near questions.

Charikar's sign-random-projection hash (STOC 2002) on the integer slot sums
of the hashed embedding: bit j is 1 when hyperplane j has a non-negative dot
product with the sums. 384 bits form 24 bands of 16; two vectors share a
band's bucket with probability (1 - angle/pi)^16, so at cosine 0.95 (the
reuse distance 0.1 on unit vectors) 24 bands find a pair with probability
about 0.99. Identical vectors always share every bucket.

Hyperplane j has component i = +1 when the first hex digit of MD5 of the
text "j:i" is 0-7, else -1, so the planes are reproducible anywhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.hashing import DIM, slot_sums

BANDS = 24
BITS = 16
_PLANES: dict[tuple[int, int], np.ndarray] = {}


def hyperplanes(n_planes: int = BANDS * BITS, dim: int = DIM) -> np.ndarray:
    """The ±1 hyperplane matrix (planes × dim), cached per worker process."""
    key = (n_planes, dim)
    if key not in _PLANES:
        m = np.empty((n_planes, dim), dtype=np.int8)
        for j in range(n_planes):
            for i in range(dim):
                m[j, i] = 1 if hashlib.md5(f"{j}:{i}".encode()).hexdigest()[0] < "8" else -1
        _PLANES[key] = m
    return _PLANES[key]


def band_buckets(sums: np.ndarray, bands: int = BANDS, bits: int = BITS) -> np.ndarray:
    """Bucket numbers (rows × bands) from integer slot sums."""
    # Integer sums and ±1 planes are exact in double, and double products use BLAS.
    planes = hyperplanes(bands * bits, sums.shape[1]).astype(np.float64)
    bitmat = (sums.astype(np.float64) @ planes.T >= 0).astype(np.int64).reshape(
        len(sums), bands, bits)
    weights = (1 << np.arange(bits, dtype=np.int64))
    return (bitmat * weights).sum(axis=2)


def _bucket_udf(bands: int, bits: int):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def buckets(text: pd.Series) -> pd.Series:
        sums = slot_sums(text.tolist())
        out = band_buckets(sums, bands, bits)
        nonzero = np.abs(sums).sum(axis=1) > 0
        return pd.Series([row.astype(np.int32) if ok else None
                          for row, ok in zip(out, nonzero)], dtype=object)

    return buckets.asNondeterministic()


def history_index(history: DataFrame, id_col: str = "row_id", text_col: str = "question",
                  bands: int = BANDS, bits: int = BITS) -> DataFrame:
    """One row per (id, band) with the bucket of the text's hashed vector.

    Texts whose hashed vector is NULL (no tokens, or sums all zero) get no rows.
    """
    arr = _bucket_udf(bands, bits)(F.col(text_col))
    return (history.select(id_col, arr.alias("_b"))
            .where(F.col("_b").isNotNull())
            .select(id_col, F.posexplode("_b").alias("band", "bucket"))
            .select(id_col, F.col("band").cast("int"), F.col("bucket").cast("int")))
