"""Exact vector similarity joins as blocked matrix products.

Both sides are hash-split into blocks of bounded size; every pair of blocks
(within the same value of an optional partition key, such as an index id)
meets in one ``cogroup``/``applyInPandas`` call that scores all its pairs
with one NumPy matrix product and emits only the survivors:

* ``threshold`` mode keeps pairs whose squared Euclidean distance is strictly
  below a threshold;
* ``topk`` mode keeps, per left row, the k best right rows of the block pair;
  a ranking window over the left id then merges the blocks.

Each row is sent to every block of the other side, so vectors travel packed (see
:mod:`echoqa.functions.packed`) and :func:`nearest_rows` compares equal vectors once.

Survivors are chosen with a small slack and rescored one pair at a time in
double precision, so ties and threshold edges are decided by the same
arithmetic whatever the block layout. Only surviving pairs ever become rows;
no group holds more than about ``block_rows`` rows per side, so a hot key is
split instead of landing in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.packed import unpack_vectors, with_packed
from echoqa.session import cut_lineage

SLACK = 1e-6
SUB_BATCH = 1024
TOPK_BLOCK = 8192  # rows a side that meet at once in a search for the best
# Every row goes to each block of the other side. So a search for the best makes larger
# blocks, not more, once a side has enough of them to keep a cluster busy.
ENOUGH_BLOCKS = 32
RIGHT_BLOCKS = 8
LARGEST_LEFT, LARGEST_RIGHT = 262_144, 32_768  # left rows are unpacked a part at a time, right rows at once
SELF_BLOCK, LARGEST_SELF_BLOCK = 16_384, 49_152  # rows; two of the largest take about 150 MB of floats
SELF_BLOCKS = 8  # they make 36 pairs of blocks
RESCORED = 16_384  # pairs rescored at a time
# Scores equal to this many decimals count as ties, so that sums taken in a
# different order never decide a tie between mathematically equal scores.
TIE_DECIMALS = 9


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / max(1, block_rows)))


def _topk_block_count(n: int, largest: int) -> int:
    return min(_block_count(n, TOPK_BLOCK), max(ENOUGH_BLOCKS if largest == LARGEST_LEFT else 1, _block_count(n, largest)))


def _topk_blocks(n_left: int, n_right: int) -> tuple[int, int]:
    """Blocks of each side in a search for the best.

    The right side is cut first. So its rows, long when they stand for documents, go to few
    left blocks: only as many as memory needs, or as make enough pairs of blocks for a cluster.
    """
    right = max(_topk_block_count(n_right, LARGEST_RIGHT), min(_block_count(n_right, TOPK_BLOCK), RIGHT_BLOCKS))
    least = max(_block_count(n_left, LARGEST_LEFT), math.ceil(ENOUGH_BLOCKS / right))
    return min(_topk_block_count(n_left, LARGEST_LEFT), least), right


def self_join_block(n: int) -> int:
    """Rows of a block when ``n`` vectors are compared with each other.

    Each vector is sent once per block. So once there are enough pairs of blocks to
    keep a cluster busy, blocks grow with the table up to what a task can hold.
    """
    return min(max(SELF_BLOCK, math.ceil(n / SELF_BLOCKS)), LARGEST_SELF_BLOCK)


def _stack(vectors: pd.Series) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    if isinstance(vectors.iloc[0], bytes):
        return unpack_vectors(vectors)
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _exact(A: np.ndarray, B: np.ndarray, ii: np.ndarray, jj: np.ndarray, metric: str) -> np.ndarray:
    """Scores of the pairs, a slice at a time: many tied or equal rows give very many pairs."""
    out = np.empty(len(ii))
    for start in range(0, len(ii), RESCORED):
        a = A[ii[start:start + RESCORED]].astype(np.float64)
        b = B[jj[start:start + RESCORED]].astype(np.float64)
        if metric == "l2sq":
            a -= b
            out[start:start + RESCORED] = (a * a).sum(axis=1)
        else:
            out[start:start + RESCORED] = (a * b).sum(axis=1)
    return out


def _rows_at_once(other: np.ndarray) -> int:
    """Rows scored together, so that memory does not grow with the other side's block."""
    return max(1, SUB_BATCH * 2048 // max(2048, len(other)))


def _rounding(vectors: np.ndarray) -> float:
    """How far rounding can move a product of two unit vectors; a pair that it could change stays a candidate."""
    return 4 * vectors.shape[1] * float(np.finfo(vectors.dtype).eps)


def _threshold_pairs(A, B, threshold, own_ids=None, other_ids=None):
    """(i, j, exact distance) of pairs strictly under ``threshold``.

    With ids, only pairs whose first id is the smaller one: a block that meets
    itself may hold its rows in another order on each side.
    """
    an = (A * A).sum(axis=1)
    bn = (B * B).sum(axis=1)
    out_i, out_j, out_d = [], [], []
    slack = SLACK + _rounding(A) * (np.sqrt(an) + np.sqrt(bn.max())) ** 2
    rows = _rows_at_once(B)
    for start in range(0, len(A), rows):
        stop = min(start + rows, len(A))
        d2 = A[start:stop] @ B.T
        d2 *= -2
        d2 += bn
        ii, jj = np.nonzero(d2 < (threshold + slack[start:stop] - an[start:stop])[:, None])
        ii = ii + start
        if own_ids is not None:
            keep = own_ids[ii] < other_ids[jj]
            ii, jj = ii[keep], jj[keep]
        if len(ii) == 0:
            continue
        exact = _exact(A, B, ii, jj, "l2sq")
        keep = exact < threshold
        out_i.append(ii[keep])
        out_j.append(jj[keep])
        out_d.append(exact[keep])
    if not out_i:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(out_i), np.concatenate(out_j), np.concatenate(out_d)


def _kth_bound(key: np.ndarray, k: int, width: int = 64) -> np.ndarray:
    """Per row, a value that at least k entries reach: the k-th largest of the maxima of column groups."""
    groups = key.shape[1] // width
    if groups < 2 * k:
        return np.partition(key, key.shape[1] - k, axis=1)[:, key.shape[1] - k]
    best = key[:, :groups * width].reshape(len(key), width, groups).max(axis=1)
    return np.partition(best, groups - k, axis=1)[:, groups - k]


def _topk_pairs(A, B, k, metric):
    """(i, j, exact score) of each row's k best, ties to the smaller j."""
    kk = min(k, B.shape[0])
    out_i, out_j, out_s = [], [], []
    bn = (B * B).sum(axis=1)
    an = (A * A).sum(axis=1)
    longest = float(np.sqrt(bn.max()))
    rows = _rows_at_once(B)
    for start in range(0, len(A), rows):
        own = slice(start, start + rows)
        key = A[own] @ B.T  # larger is better
        if metric == "l2sq":
            key *= 2
            key -= bn
        slack = SLACK + _rounding(A) * longest * (2 * np.sqrt(an[own]) + longest)
        ii, jj = np.nonzero(key >= (_kth_bound(key, kk) - slack)[:, None])
        score = _exact(A[own], B, ii, jj, metric)
        rounded = np.round(score, TIE_DECIMALS)
        order = np.lexsort((jj, rounded if metric == "l2sq" else -rounded, ii))
        first = np.searchsorted(ii, np.arange(ii[-1] + 1))  # nonzero() lists the rows in order
        order = order[np.arange(len(ii)) - first[ii] < kk]
        out_i.append(ii[order] + start)
        out_j.append(jj[order])
        out_s.append(score[order])
    return np.concatenate(out_i), np.concatenate(out_j), np.concatenate(out_s)


def _pandas_dtype(dt: T.DataType):
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType)):
        return "int64"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "float64"
    return object


def pair_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_id: str,
    right_cols: list[str],
    vector: str = "embedding",
    keys: list[str] | None = None,
    mode: str = "threshold",
    metric: str = "l2sq",
    threshold: float | None = None,
    k: int | None = None,
    right_order: list[tuple[str, bool]] | None = None,
    score_name: str = "distance",
    self_join: bool = False,
    block_rows: int | None = None,
    n_left: int | None = None,
    n_right: int | None = None,
    per_key_blocks: tuple[str, str] | None = None,
) -> DataFrame:
    """Score pairs of vectors in blocks and keep the survivors.

    ``left`` holds ``left_id``, ``vector`` and ``keys``; ``right`` holds
    ``right_cols`` (ids and tie-break columns), ``vector`` and ``keys``.
    Rows with a NULL vector take no part; other vectors must be finite and
    of one length. The result has ``keys + [left_id] + right_cols +
    [score_name]``. Block counts come from ``n_left``/``n_right`` or from
    counting ids, which never evaluates the (possibly costly) vectors.

    ``mode='threshold'``: every pair with squared Euclidean distance strictly
    below ``threshold``. With ``self_join`` (``left`` and ``right`` the same
    rows, ``left_id`` equal to ``right_cols[0]``), each unordered pair once,
    as ``left_id < right id``, never a row with itself.

    ``mode='topk'``: per left row the ``k`` best right rows, best first by
    ``metric`` (``'dot'``: larger is better; ``'l2sq'``: smaller is better),
    ties broken by ``right_order`` (column, ascending). Adds ``rank``.

    ``per_key_blocks`` names two columns, present on both sides, holding the
    left and right block counts of each key; sizes then follow each key's
    own row counts instead of the totals.
    """
    keys = list(keys or [])
    right_order = list(right_order or [])
    right_id = right_cols[0]
    by_side = mode == "topk" and block_rows is None
    block_rows = block_rows or 2048
    if per_key_blocks is None:
        if n_left is None:
            n_left = left.select(left_id).count()
        if n_right is None:
            n_right = n_left if self_join else right.select(right_id).count()
        blocks = (_topk_blocks(n_left, n_right) if by_side
                  else (_block_count(n_left, block_rows), _block_count(n_right, block_rows)))
        n_l = F.lit(blocks[0])
        n_r = n_l if self_join else F.lit(blocks[1])
    else:
        n_l = F.col(per_key_blocks[0])
        n_r = n_l if self_join else F.col(per_key_blocks[1])
    left = left.where(F.col(vector).isNotNull())
    right = right.where(F.col(vector).isNotNull())
    left, right = with_packed(left, vector), with_packed(right, vector)

    lsrc = left.select(*keys, left_id, F.col(vector).alias("_lv"), n_l.alias("_nl"),
                       n_r.alias("_nr"))
    lsrc = lsrc.withColumn("_lb", F.pmod(F.xxhash64(F.col(left_id)), F.col("_nl")).cast("int"))
    rsrc = right.select(*keys, *right_cols, F.col(vector).alias("_rv"), n_l.alias("_nl"),
                        n_r.alias("_nr"))
    rsrc = rsrc.withColumn("_rb", F.pmod(F.xxhash64(F.col(right_id)), F.col("_nr")).cast("int"))
    if self_join:
        # Only block pairs lb <= rb meet; each unordered pair is scored once.
        lsrc = lsrc.withColumn("_rb", F.explode(F.sequence(F.col("_lb"), F.col("_nr") - 1)))
        rsrc = rsrc.withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_rb"))))
    else:
        lsrc = lsrc.withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)))
        rsrc = rsrc.withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)))
    lsrc = lsrc.drop("_nl", "_nr")
    rsrc = rsrc.drop("_nl", "_nr")

    lschema = {f.name: f.dataType for f in left.schema.fields}
    rschema = {f.name: f.dataType for f in right.schema.fields}
    fields = [T.StructField(c, lschema[c]) for c in keys]
    fields.append(T.StructField(left_id, lschema[left_id]))
    if self_join:
        fields.append(T.StructField(right_id, lschema[left_id]))
        fields += [T.StructField(c, rschema[c]) for c in right_cols[1:]]
    else:
        fields += [T.StructField(c, rschema[c]) for c in right_cols]
    fields.append(T.StructField(score_name, T.DoubleType()))
    out_schema = T.StructType(fields)
    out_names = [f.name for f in fields]

    def empty() -> pd.DataFrame:
        # Typed columns: an untyped empty column can reach Arrow in a form it rejects.
        return pd.DataFrame({f.name: pd.Series([], dtype=_pandas_dtype(f.dataType))
                             for f in fields})

    def score_block(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if len(lpdf) == 0 or len(rpdf) == 0:
            return empty()
        if right_order:
            rpdf = rpdf.sort_values([c for c, _ in right_order], ascending=[a for _, a in right_order])
        B = _stack(rpdf["_rv"])
        if mode == "threshold":
            A = _stack(lpdf["_lv"])
            same = bool(lpdf["_lb"].iloc[0] == lpdf["_rb"].iloc[0])
            ids = ((lpdf[left_id].to_numpy(), rpdf[right_id].to_numpy()) if self_join and same
                   else (None, None))
            ii, jj, sc = _threshold_pairs(A, B, threshold, *ids)
        else:
            parts = []
            for start in range(0, len(lpdf), TOPK_BLOCK):
                i, j, s = _topk_pairs(_stack(lpdf["_lv"].iloc[start:start + TOPK_BLOCK]), B, k, metric)
                parts.append((i + start, j, s))
            ii, jj, sc = (np.concatenate(part) for part in zip(*parts))
        out = {c: lpdf[c].to_numpy()[ii] for c in keys}
        lid = lpdf[left_id].to_numpy()[ii]
        if self_join:
            rid = rpdf[right_id].to_numpy()[jj]
            out[left_id] = np.minimum(lid, rid)
            out[right_id] = np.maximum(lid, rid)
            for c in right_cols[1:]:
                out[c] = rpdf[c].to_numpy()[jj]
        else:
            out[left_id] = lid
            for c in right_cols:
                out[c] = rpdf[c].to_numpy()[jj]
        out[score_name] = sc
        if len(sc) == 0:
            return empty()
        return pd.DataFrame(out, columns=out_names)

    scored = (
        lsrc.groupBy(*keys, "_lb", "_rb")
        .cogroup(rsrc.groupBy(*keys, "_lb", "_rb"))
        .applyInPandas(score_block, schema=out_schema)
    )
    if mode != "topk":
        return scored
    return _ranked(scored, [*keys, left_id], k, metric, right_order, score_name)


def _ranked(scored: DataFrame, per: list[str], k: int, metric: str, right_order: list[tuple[str, bool]],
            score_name: str) -> DataFrame:
    """Adds ``rank``, from 1 to k, among the rows with equal ``per`` columns."""
    tie_key = F.round(F.col(score_name), TIE_DECIMALS)
    primary = tie_key.desc() if metric == "dot" else tie_key.asc()
    order = [primary] + [F.col(c).asc() if a else F.col(c).desc() for c, a in right_order]
    w = Window.partitionBy(*per).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def nearest_rows(left: DataFrame, right: DataFrame, *, left_id: str, right_cols: list[str], metric: str, k: int,
                 right_order: list[tuple[str, bool]], score_name: str = "distance",
                 keys: list[str] | None = None, **kw) -> DataFrame:
    """``pair_join`` in ``topk`` mode, where left rows with equal keys and vectors are compared once."""
    keys = list(keys or [])
    rows = cut_lineage(with_packed(left.where(F.col("embedding").isNotNull()).select(left_id, *keys, "embedding")))
    same = [*keys, "embedding"]
    vectors = cut_lineage(rows.groupBy(*same).agg(F.min(left_id).alias("_first")))
    # The smallest id can stand for several vectors when ids repeat.
    vectors = vectors.withColumn("_vector", F.xxhash64("_first", *same))
    best = pair_join(vectors, right, left_id="_vector", right_cols=right_cols, keys=keys, mode="topk", metric=metric,
                     k=k, right_order=right_order, score_name=score_name, **kw)
    found = (rows.join(vectors, same).select(left_id, *keys, "_vector")
             .join(best.drop("rank"), [*keys, "_vector"]).drop("_vector"))
    return _ranked(found, [*keys, left_id], k, metric, right_order, score_name)
