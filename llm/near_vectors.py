"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector belongs to the filters whose directions are
nearly as close to it as the closest one is. Near vectors then share a filter
almost always, others rarely. The directions are a random product code: each
joins a word for the first half of the components with one for the second half.
So a vector's filters are listed from the few best words of each half, without
looking at all directions.

Vectors meet in their filters, as whole numbers of 16 bits, and each pair counts in
the first filter that both belong to. A pair too close to the limit to be told from
those is decided on the original vectors. No pair of a group is written: a group
gives how many links each vector has, and links enough to hold it together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.nearest_vectors import is_usable
from llm.storage import table, written

#: How far the product with a filter's direction may lie below the largest one. Of pairs with
#: cosine 0.93, 0.96 and 0.99 in 64 dimensions, this finds 97.6, 99.7 and 100 %.
BELOW_BEST = 0.06
#: There is a filter for about so many vectors of the largest label.
PER_FILTER = 1024
#: Vectors of a filter that are compared in one task; larger filters are compared block by block.
BLOCK = 1024
_SCALE = 32767


def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The words for the two halves of vectors of this size, after the rotation that comes with them."""
    random = np.random.default_rng(5)
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    halves = [random.standard_normal((part, words)) for part in (size - size // 2, size // 2)]
    halves = [half / np.maximum(np.linalg.norm(half, axis=0), 1e-12) for half in halves]
    return rotation[:, : size - size // 2] @ halves[0], rotation[:, size - size // 2 :] @ halves[1]


def filters_of(unit: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter of every row, in order."""
    near = []
    for half in _code(unit.shape[1], words):
        product = unit @ half
        below = product - product.max(axis=1, keepdims=True)
        row, word = np.nonzero(below >= -BELOW_BEST)
        near.append((row, word, below[row, word]))
    (row, first, below1), (row2, second, below2) = near
    # Join every good word of the first half with every good one of the second half of the same row.
    count = np.bincount(row2, minlength=len(unit))
    start = np.cumsum(count) - count
    times = count[row]
    at = np.repeat(start[row] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    keep = np.repeat(below1, times) + below2[at] >= -BELOW_BEST
    return np.repeat(row, times)[keep], (np.repeat(first, times) * words + second[at])[keep]


def _listed(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                vectors = rows["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                row, filters = filters_of(unit, words)
                bounds = np.r_[0, np.cumsum(np.bincount(row, minlength=len(rows)))]
                packed = np.rint(unit * _SCALE).astype("<i2")
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows[name] for name in ("vec_id", "label", "size", "mark1", "mark2")),
                        pa.array([v.tobytes() for v in packed], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(filters, pa.int64())),
                    ],
                    ["vec_id", "label", "size", "mark1", "mark2", "packed", "filters"],
                )

    return run


def forest(adjacent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every connected part of a link matrix, a row of it, all its rows and all its columns."""
    left = adjacent.any(axis=1)
    while left.any():
        root = int(left.argmax())
        rows, columns = np.zeros(len(left), dtype=bool), np.zeros(adjacent.shape[1], dtype=bool)
        new = np.array([root])
        while len(new):
            rows[new] = True
            reached = np.flatnonzero(adjacent[new].any(axis=0) & ~columns)
            columns[reached] = True
            new = np.flatnonzero(adjacent[:, reached].any(axis=1) & ~rows)
        yield root, np.flatnonzero(rows), np.flatnonzero(columns)
        left &= ~rows


def _met_before(filters: pa.Array, current: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Which rows and columns share a filter before the current one."""
    lists = [np.asarray(f) for f in filters.to_pylist()]
    earlier = [f[f < current] for f in lists]
    codes, place = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(lists), len(codes)), dtype=np.float32)
    member[np.repeat(np.arange(len(lists)), [len(e) for e in earlier]), place] = 1
    return member[rows] @ member[columns].T > 0


def _links(least: float):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        current, i, j, size = (key[n].as_py() for n in (0, 1, 2, 3))
        group = group.combine_chunks()
        ids, copies, block = (group[name].to_numpy() for name in ("vec_id", "copies", "mine"))
        vectors = np.frombuffer(b"".join(group["packed"].to_pylist()), dtype="<i2").reshape(len(ids), size)
        vectors = vectors.astype(np.float32) / _SCALE
        rows, columns = np.flatnonzero(block == i), np.flatnonzero(block == j)
        cosine = vectors[rows] @ vectors[columns].T
        off = math.sqrt(size) / (2 * _SCALE)
        slack = 2 * off + off * off + size * np.finfo(np.float32).eps
        near = cosine >= least - slack
        if i == j:
            np.fill_diagonal(near, False)
        # Only those with a near vector matter from here on.
        some_row, some_column = near.any(axis=1), near.any(axis=0)
        rows, columns = rows[some_row], columns[some_column]
        near, cosine = near[some_row][:, some_column], cosine[some_row][:, some_column]
        out = []
        if len(rows):
            near &= ~_met_before(group["filters"].combine_chunks(), current, rows, columns)
            sure = near & (cosine >= least + slack)
            a, b = np.nonzero(near & ~sure)
            a, b = ids[rows[a]], ids[columns[b]]
            once = slice(None) if i != j else a < b
            out.append((a[once], b[once], np.full(len(a[once]), -1)))
            number = sure @ copies[columns].astype(np.float64)
            out.append((ids[rows], ids[rows], number.astype(np.int64)))
            if i != j:
                number = copies[rows].astype(np.float64) @ sure
                out.append((ids[columns], ids[columns], number.astype(np.int64)))
            for root, part, other in forest(sure):
                part = np.r_[ids[rows[part]], ids[columns[other]]]
                out.append((part, np.full(len(part), ids[rows[root]]), np.zeros(len(part), dtype=np.int64)))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "links"), columns)))

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Takes vec_id (long), embedding (array) and label; other columns are ignored.
    Returns a row for each row: vec_id, n_links (other vectors linked with it),
    component_id (the smallest vec_id reachable by links) and kept (vec_id =
    component_id). Vectors that are null or zero, or hold a null, NaN or
    infinity, and rows without label or vec_id have no links. Vectors only link
    with others of as many components. Equal vectors are compared once and all
    count; repeated rows count one by one. Rows that share a vec_id are one node,
    and a row without vec_id is kept.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))
    usable = usable & F.exists("embedding", lambda x: x != 0)
    marks = [F.when(usable, F.xxhash64(F.lit(n), "embedding")).alias(f"mark{n}") for n in (1, 2)]
    same = ["label", "mark1", "mark2"]
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = max(8, math.ceil(math.sqrt(largest / PER_FILTER)))
    label = vectors.schema["label"].dataType.simpleString()
    listed = rows.where(usable).select("vec_id", "label", F.size("embedding").alias("size"), *marks, "embedding").mapInArrow(
        _listed(words),
        f"vec_id long, label {label}, size int, mark1 long, mark2 long, packed binary, filters array<long>",
    )
    first = F.min(F.struct("vec_id", "size", "packed", "filters")).alias("first")
    sets = written(
        listed.groupBy(*same).agg(first, F.count("*").alias("copies")).select(*same, "copies", "first.*"), "vectors"
    )
    met = sets.withColumn("filter", F.explode("filters"))
    keys = ["label", "size", "filter"]
    large = met.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    blocks = F.coalesce("blocks", F.lit(1))
    met = met.join(written(large, "large-filters"), keys, "left").withColumn("mine", F.pmod(F.xxhash64("vec_id"), blocks))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least("mine", other).alias("i"), F.greatest("mine", other).alias("j")),
    )
    met = met.withColumn("pair", F.explode(pairs)).select("vec_id", "copies", "packed", "filters", "mine", *keys, "pair.*")
    found = written(
        met.groupBy("filter", "i", "j", "size", "label").applyInArrow(_links(least), "a long, b long, links long"), "found"
    )
    close = _decided(rows, sets, found.where("links < 0").select("a", "b"), least)
    number = found.where("links > 0").select("a", "links").union(close.select("a", "links"))
    number = number.groupBy("a").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("links = 0").select("a", "b").union(close.select("a", "b")))
    groups = (
        sets.select(*same, "copies", F.col("vec_id").alias("a"))
        .join(number, "a", "left")
        .join(roots.withColumnRenamed("node", "a"), "a", "left")
        .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "a").alias("root"))
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id"))
    return rows.select("vec_id", "label", *marks).join(groups, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _decided(rows: DataFrame, sets: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """(a, b, links) in both directions, for the pairs whose original vectors are near enough."""
    own = sets.select("vec_id", "copies", "mark1").join(
        rows.select("vec_id", "embedding", F.xxhash64(F.lit(1), "embedding").alias("mark1")), ["vec_id", "mark1"]
    )
    own = own.dropDuplicates(["vec_id", "mark1"])
    sides = [own.select(F.col("vec_id").alias(s), F.col("copies").alias(f"n_{s}"), F.col("embedding").alias(f"v_{s}")) for s in "ab"]

    def total(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    cosine = total("v_a", "v_b") / F.sqrt(total("v_a", "v_a")) / F.sqrt(total("v_b", "v_b"))
    near = written(pairs.join(sides[0], "a").join(sides[1], "b").where(cosine >= least).select("a", "b", "n_a", "n_b"), "close")
    return near.select("a", "b", F.col("n_b").alias("links")).union(near.select("b", "a", "n_a"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among the vectors of each label."""
    return near_vectors(table(spark, data_dir, "embeddings"))
