"""Exact threshold joins of sparse vectors by prefix filtering.

If x and y have squared distance below t, then x . y / |y| is above
tau(x) = sqrt(|x|^2 - t), whatever the length of y. Put the slots in one
global order (rarest first) and give each vector the shortest prefix of its
non-zero slots whose remaining suffix has norm below its tau. Then the two
prefixes share a slot (Bayardo, Ma and Srikant, WWW 2007; the L2 bound of
Anastasiu and Karypis, ICDE 2014): otherwise every shared slot lies in the
suffix of one of them, and by Cauchy-Schwarz that suffix contributes too
little. Vectors with |x|^2 <= t can be near without a common slot; they share
one more group of their own. So each vector
is sent only to the groups of its prefix slots, and the blocked kernel runs
per group; a pair that meets in several groups is kept once. A frequent slot
is a group split into many blocks, while rare slots share one. Results equal the full pairwise join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.packed import as_doubles, with_packed
from echoqa.operators.similarity import pair_join
from echoqa.session import cut_lineage

SLACK = 1e-5


def _nonzero_slots_udf():
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nonzero(vectors: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else np.flatnonzero(as_doubles(v)).astype(np.int32)
                          for v in vectors], dtype=object)

    return nonzero


#: Group of the vectors short enough to be near any other short one.
SHORT = -1


def _prefix_udf(used: np.ndarray, threshold: float):
    """The prefix slots of a vector; ``used`` counts the right-side vectors that use each slot."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def prefix(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            if v is None:
                out.append(None)
                continue
            x = as_doubles(v)
            nz = np.flatnonzero(x)
            # Slots past the end of ``used`` occur on the left side only.
            known = np.where(nz < len(used), used[np.minimum(nz, len(used) - 1)], 0) if len(used) else nz
            order = nz[np.argsort(known, kind="stable")]
            sq = x[order] ** 2
            # suffix_norm[i] = norm of the entries after position i
            suffix = np.sqrt(np.maximum(np.cumsum(sq[::-1])[::-1] - sq, 0.0))
            rest = sq.sum() - threshold - SLACK
            cut = np.flatnonzero(suffix < np.sqrt(rest)) if rest > 0 else []
            end = cut[0] + 1 if len(cut) else len(order)
            own = order[:end].astype(np.int32)
            out.append(own if rest > 0 else np.append(own, np.int32(SHORT)))
        return pd.Series(out, dtype=object)

    return prefix.asNondeterministic()


def _grouped_slots(counts: dict[int, tuple[int, int]], block_rows: int) -> list[tuple[list[int], int, int]]:
    """(slots, left blocks, right blocks) of each group of slots that is scored together.

    Rare slots share a group as long as neither side exceeds one block; a slot
    with more rows has a group of its own, split into blocks.
    """
    groups, own, sizes = [], [], (0, 0)
    for slot, (n_left, n_right) in sorted(counts.items(), key=lambda item: (max(item[1]), item[0])):
        if own and max(sizes[0] + n_left, sizes[1] + n_right) > block_rows:
            groups.append((own, sizes))
            own, sizes = [], (0, 0)
        own, sizes = [*own, slot], (sizes[0] + n_left, sizes[1] + n_right)
    if own:
        groups.append((own, sizes))
    return [(slots, math.ceil(n_left / block_rows), math.ceil(n_right / block_rows))
            for slots, (n_left, n_right) in groups]


def _int_array(values: list[int | None]) -> Column:
    """The values as one constant; written as text, since a call for each would take longer than the join."""
    return F.expr("array(" + ", ".join("int(null)" if v is None else str(v) for v in values) + ")")


def slot_use(vectors: DataFrame, vector: str = "embedding") -> np.ndarray:
    """How many of the vectors use each slot: the order of slots that prefixes follow, rarest first."""
    freq = (vectors.select(F.explode(_nonzero_slots_udf()(F.col(vector))).alias("slot"))
            .groupBy("slot").count().collect())
    used = np.zeros(max((row["slot"] + 1 for row in freq), default=0), dtype=np.int64)
    for row in freq:
        used[row["slot"]] = row["count"]
    return used


def prefix_slots(vector: Column, used: np.ndarray, threshold: float) -> Column:
    """The slots under which a vector is found by all that are nearer than ``threshold``.

    Both sides of a join need the same ``used``, which may come from older vectors.
    """
    return _prefix_udf(used, threshold)(vector)


def prefix_threshold_join(left: DataFrame, right: DataFrame, *, left_id: str, right_id: str,
                          threshold: float, vector: str = "embedding",
                          self_join: bool = False, block_rows: int = 2048) -> DataFrame:
    """Every (left_id, right_id, distance) with squared distance strictly below ``threshold``.

    Vectors may have any length. Rows with equal vectors are best collapsed
    beforehand. With ``self_join`` (``left`` and ``right`` the same rows under
    two id names), each unordered pair appears once with ``left_id < right_id``.
    """
    lv = with_packed(left.select(left_id, vector).where(F.col(vector).isNotNull()), vector)
    rv = lv if self_join else with_packed(right.select(right_id, vector).where(F.col(vector).isNotNull()), vector)
    prefix = prefix_slots(F.col(vector), slot_use(rv, vector), threshold)
    lp = cut_lineage(lv.withColumn("slots", prefix), "prefix-l")
    rp = lp if self_join else cut_lineage(rv.withColumn("slots", prefix), "prefix-r")
    return join_by_slots(lp, rp, left_id=left_id, right_id=right_id, threshold=threshold, vector=vector,
                         self_join=self_join, block_rows=block_rows)


def join_by_slots(lp: DataFrame, rp: DataFrame, *, left_id: str, right_id: str, threshold: float,
                  vector: str = "embedding", self_join: bool = False, block_rows: int = 2048) -> DataFrame:
    """The join of :func:`prefix_threshold_join` for rows that have their ``slots`` already."""
    # At most one row per slot and side, whatever the number of vectors.
    sides = lp.select(F.lit(0).alias("side"), "slots").unionByName(rp.select(F.lit(1).alias("side"), "slots"))
    counts: dict[int, list[int]] = {}
    for row in sides.select("side", F.explode("slots").alias("slot")).groupBy("side", "slot").count().collect():
        counts.setdefault(row["slot"], [0, 0])[row["side"]] = row["count"]
    groups = _grouped_slots({slot: (n[0], n[1]) for slot, n in counts.items() if min(n)}, block_rows)
    if not groups:
        return lp.sparkSession.createDataFrame([], f"{left_id} long, {right_id} long, distance double")
    group_of_slot = [None] * (max(counts) + 2)
    for group, (slots, _, _) in enumerate(groups):
        for slot in slots:
            group_of_slot[slot + 1] = group
    # Packed before each row is repeated for its groups.
    lp, rp = with_packed(lp, vector), with_packed(rp, vector)
    table = _int_array(group_of_slot)
    own = F.array_compact(F.array_distinct(F.transform("slots", lambda slot: F.get(table, slot + 1))))

    def in_groups(rows: DataFrame, row_id: str, out_id: str) -> DataFrame:
        # Fresh aliases, so that the two sides of a self join have their own columns.
        rows = rows.select(F.col(row_id).alias(out_id), F.col(vector).alias(vector), F.explode(own).alias("slots"))
        blocks = [_int_array([group[side] for group in groups]) for side in (1, 2)]
        return rows.select(out_id, vector, "slots", F.get(blocks[0], F.col("slots")).alias("nl"),
                           F.get(blocks[1], F.col("slots")).alias("nr"))

    pairs = pair_join(
        in_groups(lp, left_id, left_id), in_groups(rp, left_id if self_join else right_id, right_id),
        left_id=left_id, right_cols=[right_id], vector=vector, keys=["slots"],
        mode="threshold", threshold=threshold, self_join=self_join,
        block_rows=block_rows, per_key_blocks=("nl", "nr"))
    return pairs.select(left_id, right_id, "distance").dropDuplicates([left_id, right_id])
