"""Column expressions over float vectors stored as ``ARRAY<FLOAT>``.

All arithmetic is done in double precision from the stored float values, so
results are reproducible in any SQL engine that widens the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_NAME = "sentence-384-v2"  # name of the sentence model whose vectors the history keeps
MODEL_DIM = 384


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_clean_vector(v: Column, dim: int | None = None) -> Column:
    """True when ``v`` is non-NULL, has only finite elements and, if given, ``dim`` of them."""
    ok = v.isNotNull() & F.forall(v, _finite)
    if dim is not None:
        ok = ok & (F.size(v) == dim)
    return ok


def invalid_reason(embedding: Column, model: Column, dim: int = MODEL_DIM,
                   model_name: str = MODEL_NAME) -> Column:
    """The first rule a stored vector breaks, or NULL when it is usable.

    Rules, in order: 'null', 'dim', 'nan' (NaN, infinite or NULL element),
    'zero' (all elements 0), 'model' (not the expected model name).
    """
    return (
        F.when(embedding.isNull(), F.lit("null"))
        .when(F.size(embedding) != dim, F.lit("dim"))
        .when(F.exists(embedding, lambda x: ~_finite(x)), F.lit("nan"))
        .when(F.forall(embedding, lambda x: x == 0), F.lit("zero"))
        .when(model.isNull() | (model != model_name), F.lit("model"))
    )


def _pairs(a: Column, b: Column, fn):
    return F.aggregate(
        F.zip_with(a, b, fn), F.lit(0.0).cast("double"), lambda acc, x: acc + x
    )


def l2sq(a: Column, b: Column) -> Column:
    """Squared Euclidean distance, summed in double."""
    return _pairs(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2))


def dot(a: Column, b: Column) -> Column:
    """Dot product, summed in double."""
    return _pairs(a, b, lambda x, y: x.cast("double") * y.cast("double"))


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + F.pow(x.cast("double"), 2)))


def vector_distances(a: Column, b: Column) -> dict[str, Column]:
    """Squared Euclidean, Euclidean and cosine distance plus a validity flag.

    A pair is valid when both vectors are non-NULL, have only finite
    elements and equal lengths; otherwise all three distances are NULL.
    Cosine alone is NULL when either vector is all zeros.
    """
    def no_gaps(v: Column) -> Column:
        return v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))

    valid = no_gaps(a) & no_gaps(b) & (F.size(a) == F.size(b))
    sq = l2sq(a, b)
    na, nb = norm(a), norm(b)
    cos = F.when((na > 0) & (nb > 0), F.lit(1.0) - dot(a, b) / (na * nb))
    return {
        "l2sq": F.when(valid, sq),
        "l2": F.when(valid, F.sqrt(sq)),
        "cosine": F.when(valid, cos),
        "valid": F.coalesce(valid, F.lit(False)),
    }


def _rowwise_l2sq(a, b):
    import numpy as np
    import pandas as pd

    out = np.full(len(a), np.nan)
    ok = np.array([x is not None and y is not None and len(x) == len(y) for x, y in zip(a, b)],
                  dtype=bool)
    if ok.any():
        A = np.stack([np.asarray(x, dtype=np.float64) for x, k in zip(a, ok) if k])
        B = np.stack([np.asarray(y, dtype=np.float64) for y, k in zip(b, ok) if k])
        diff = A - B
        out[ok] = (diff * diff).sum(axis=1)
    return pd.Series(out)


def l2sq_batched(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of equal-length vectors, in Arrow batches with NumPy.

    The same arithmetic as :func:`l2sq` (double from the float values) for
    the many candidate pairs of an index lookup, where per-element SQL
    lambdas would dominate. Unequal lengths or NULL vectors give NULL.
    """
    from pyspark.sql import functions as F2
    from pyspark.sql import types as T2

    @F2.pandas_udf(T2.DoubleType())
    def _l2sq(x, y):
        s = _rowwise_l2sq(x.tolist(), y.tolist())
        return s.where(~s.isna(), None)

    return _l2sq(a, b)
