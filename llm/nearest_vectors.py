"""Approximate nearest neighbours by counting collisions on single projections.

A block of vectors is projected on random lines and kept sorted on each line.
A query opens a window around its own projection on every line. The windows
widen together, by a constant factor each time, until enough vectors lie in the
windows of most lines; no index is built again for a wider window. Only those
vectors are compared exactly. A few vectors of the block tell how wide the first
windows are.

For the largest inner product, every vector gets one more component that brings
all to the same length, so that the nearest one by distance is the one wanted.
Beside a much longer vector, the others would be nearly that component alone and
look alike, so a block only holds vectors of similar length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import table, written

LINES = 128
#: Lines in whose window a vector must lie, as a share of all; and how much wider each window is than the last.
COLLISIONS, WIDEN = 0.6, 1.05
#: Share of a block that is compared exactly.
VERIFIED = 0.45
BLOCK = 8192
#: A block of at most this many vectors is compared whole: the k best are too large a share of it to be told by collisions.
WHOLE = 1024
#: The longest vector of a block is at most so many times as long as the shortest.
SIMILAR = 1.1
#: Cells on each line, at most 256, so that a place fits one byte.
CELLS = 256
#: One vector in so many tells how wide a query's first window is.
SAMPLED = 32


class SortedLines:
    """Vectors of one length, sorted by their projection on each of the random lines."""

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self._lines = np.random.default_rng(11).standard_normal((vectors.shape[1], LINES))
        projected = np.ascontiguousarray((vectors @ self._lines).T)
        self._sample = projected.T[::SAMPLED].astype(np.float32)
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        # Each vector's place on each line, in CELLS cells of as many vectors: it lies in a window if its cell does.
        self._cells = np.empty((LINES, n), dtype=np.uint8)
        np.put_along_axis(self._cells, order, self._cell(np.arange(n)).astype(np.uint8)[None, :], axis=1)
        self._shifted, self._inside = np.empty_like(self._cells), np.empty((LINES, n), dtype=bool)

    def _cell(self, place: np.ndarray) -> np.ndarray:
        n = self._sorted.shape[1]
        return np.clip(place, 0, n - 1) * CELLS // n

    def near(self, queries: np.ndarray, at_least: int) -> Iterator[tuple[int, np.ndarray]]:
        """(query, places) with ``at_least`` vectors or more that collide with it often enough."""
        n = self._cells.shape[1]
        if at_least >= n:
            yield from ((i, np.arange(n)) for i in range(len(queries)))
            return
        centres = queries @ self._lines
        widths = np.array([self._first_width(centre, at_least / n) for centre in centres.astype(np.float32)])
        left = np.arange(len(queries))
        while len(left):
            low, high = self._windows(centres[left], widths[left])
            short = []
            for i, first, last in zip(left.tolist(), low, high):
                found = self._colliding(first, last)
                if len(found) < at_least:
                    short.append(i)
                else:
                    yield i, found
            left = np.array(short, dtype=np.int64)
            widths[left] *= WIDEN

    def _first_width(self, centre: np.ndarray, share: float) -> float:
        """The width at which this share of a sample collides often enough."""
        needed = int(np.ceil(COLLISIONS * LINES)) - 1
        apart = np.partition(np.abs(self._sample - centre), needed, axis=1)[:, needed]
        # Never zero, as among many copies, so that it can widen.
        return max(float(np.quantile(apart, share)), 1e-6)

    def _windows(self, centres: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last cell of every query's window on every line; a window takes the cells it ends in whole."""
        low, high = np.empty((2, *centres.shape), dtype=np.uint8)
        for line, (values, centre) in enumerate(zip(self._sorted, centres.T)):
            low[:, line] = self._cell(values.searchsorted(centre - widths))
            high[:, line] = self._cell(values.searchsorted(centre + widths, side="right") - 1)
        return low, np.maximum(low, high)

    def _colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The vectors inside the windows of most lines."""
        # Unsigned cells before the window wrap round to high values.
        np.subtract(self._cells, low[:, None], out=self._shifted)
        np.less_equal(self._shifted, (high - low)[:, None], out=self._inside)
        return np.flatnonzero(self._inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= COLLISIONS * LINES)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _searched(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            vectors, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            scaled = vectors / np.linalg.norm(vectors, axis=1).max()
            rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
            lines = SortedLines(np.c_[scaled, rest])
            at_least = len(ids) if len(ids) <= WHOLE else max(k + 1, int(VERIFIED * len(ids)))
            query_ids, asked = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
            unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
            # Single precision tells which vectors can be among the k best; those are scored in double.
            rough, rough_unit = scaled.astype(np.float32), unit.astype(np.float32)
            slack = 4 * (vectors.shape[1] + 1) * np.finfo(np.float32).eps
            for i, near in lines.near(np.c_[unit, np.zeros(len(unit))], at_least):
                query_id, query = query_ids[i], asked[i]
                near = near[ids[near] != query_id]
                about = rough[near] @ rough_unit[i]
                if len(near) > k:
                    near = near[about >= np.partition(about, -k)[-k] - slack]
                scores = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = map(np.concatenate, zip(*out)) if out else (np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def is_usable(vector: Column) -> Column:
    """Not null, and all components finite."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k largest inner products found for each query.

    Takes vec_id (long) and embedding (array); other columns are ignored. Every
    row is indexed, and all but the query itself can be found. Ties go to the
    smaller vec_id. Vectors that are null or zero, or hold a null, NaN or
    infinity, take no part, nor do rows without vec_id; vectors only meet others
    with as many components. With fewer than k others, all are returned.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dim"),
        F.sqrt(squares).alias("length"), is_query.alias("is_query"),
    )
    band = F.floor(F.log("length") / math.log(SIMILAR) + 0.5)
    rows = written(rows.where("length > 0").withColumn("band", band).drop("length"), "vectors")
    bands = F.broadcast(rows.groupBy("dim", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    query_blocks = F.lit(-(-rows.where("is_query").count() // BLOCK) or 1).cast("long")
    place = F.xxhash64("vec_id")

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    # Every block of queries meets every block of vectors once.
    queries = rows.where("is_query").drop("band").join(bands, "dim")
    queries = queries.select("vec_id", "embedding", "dim", "band", F.pmod(place, query_blocks).alias("i"), each(F.col("blocks")).alias("j"))
    stored = rows.join(bands, ["dim", "band"])
    stored = stored.select("vec_id", "embedding", "dim", "band", F.pmod(place, F.col("blocks")).alias("j"), each(query_blocks).alias("i"))
    keys = ("dim", "band", "i", "j")
    found = (
        queries.groupBy(*keys)
        # New names for its columns, as both sides come from the same rows.
        .cogroup(stored.toDF(*stored.columns).groupBy(*keys))
        .applyInArrow(_searched(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
