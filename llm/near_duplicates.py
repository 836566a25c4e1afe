"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's set of word shingles gives 60 MinHash symbols of 16 bits. They are
split into 10 chunks of 6. Two signatures that differ in at most 19 symbols
have, by the pigeonhole principle, a chunk with at most one error; so each chunk
is indexed once for every place where that error may be, leaving that symbol
out. All pairs within that distance meet under some key: of sets that are just
similar enough (0.8), all but 2 in 100,000.

Documents that share a key are not paired. They form a cluster, in which each
link is confirmed on the full sets, and only links that join two groups are made.
Copies with equal sets are one document up to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.storage import table, written
from llm.wordhash import distinct, mix, shingles, slices, text_bytes, words

CHUNKS, CHUNK = 10, 6
#: A cluster of more members than this is compared block by block.
BLOCK = 10_000

_random = np.random.default_rng(7)
_PERMUTE = _random.integers(1 << 20, 1 << 31, size=CHUNKS * CHUNK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _random.integers(1, 1 << 63, size=CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, hashes, bounds) of the distinct shingles of the texts first:last."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        hashes, _, _, bounds = words(data, offsets[first : last + 1])
        yield first, last, *distinct(*shingles(hashes, bounds, size))


def index_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set hashes[starts[i]:starts[i + 1]], one key for every symbol that may be wrong."""
    top = (hashes >> np.uint64(32)).astype(np.uint32)
    symbols = np.stack([np.minimum.reduceat(top * p, starts) for p in _PERMUTE], axis=1)
    symbols = (mix(symbols.astype(np.uint64)) & np.uint64(0xFFFF)) + np.uint64(1)
    terms = (symbols * _PLACE).reshape(-1, CHUNKS, CHUNK)
    others = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms
    return mix(others.reshape(len(starts), -1) + mix(_PLACE))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in _sets(batch["text"], size):
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                keys = np.zeros((last - first, CHUNKS * CHUNK), dtype=np.uint64)
                marks = np.zeros((2, last - first), dtype=np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    keys[full] = index_keys(hashes, starts)
                    marks[0, full] = np.add.reduceat(hashes, starts)
                    marks[1, full] = np.add.reduceat(mix(hashes), starts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]),
                    pa.array(keys.ravel().view(np.int64)),
                )
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["row_key"], pa.array(n.astype(np.int64)), *(pa.array(m.view(np.int64)) for m in marks), lists],
                    ["doc_id", "row_key", "n_shingles", "mark1", "mark2", "keys"],
                )

    return run


def _packed_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in _sets(batch["text"], size):
                rows = batch.slice(first, last - first)
                packed = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["rep"], rows["cluster"], pa.array(packed, pa.binary())], ["rep", "cluster", "hashes"]
                )

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position in its component; sets link at ``percent`` of their union.

    One pass compares a set with all others. Sets outside the largest component
    each need a pass, those inside it don't: a group of copies costs a few passes.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(values), dtype=np.int32)
    label = np.arange(len(sets))
    open_ = np.ones(len(sets), dtype=bool)
    while True:
        largest = np.bincount(label).argmax()
        left = np.flatnonzero(open_ & (label != largest))
        if not len(left):
            return label
        at = left[0]
        open_[at] = False
        mine = tokens[starts[at] : starts[at] + sizes[at]]
        mark[mine] = 1
        common = np.add.reduceat(mark[tokens], starts)
        mark[mine] = 0
        near = 100 * common >= percent * (sizes + sizes[at] - common)
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _cluster_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        reps, first = np.unique(group["rep"].to_numpy(), return_index=True)
        packed = group["hashes"].combine_chunks()
        label = linked([np.frombuffer(packed[int(i)].as_buffer(), dtype=np.uint64) for i in first], percent)
        moved = label != np.arange(len(label))
        return pa.table({"a": reps[moved], "b": reps[label[moved]]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Takes doc_id (long) and text; other columns are ignored. Returns a row for
    each row: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (doc_id = component_id). A null text, or one without words,
    has no shingles and no links. A row without doc_id has no component and is
    kept. Rows with the same doc_id count as one document.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = written(
        docs.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, row_key long, n_shingles long, mark1 long, mark2 long, keys array<long>",
        ),
        "signatures",
    )
    same_set = ["n_shingles", "mark1", "mark2"]
    usable = found.where("doc_id is not null and n_shingles > 0")
    sets = written(
        usable.groupBy(*same_set).agg(F.min(F.struct("doc_id", "row_key", "keys")).alias("first")).select(
            *same_set, F.col("first.doc_id").alias("rep"), "first.row_key", "first.keys"
        ),
        "sets",
    )
    keys = sets.select("rep", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b < last")
    clusters = connected_components(keys.join(shared.select("key", "b"), "key").select(F.col("rep").alias("a"), "b"))
    clusters = written(
        clusters.join(sets.select(F.col("rep").alias("node"), "row_key"), "node").select(
            F.col("node").alias("rep"), F.col("root").alias("cluster"), "row_key"
        ),
        "clusters",
    )
    # Clusters grow with the documents, so they are never broadcast.
    members = docs.select("text", "row_key").join(clusters.hint("merge"), "row_key").select("rep", "cluster", "text")
    members = members.mapInArrow(_packed_sets(shingle_words), "rep long, cluster long, hashes binary")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, "cluster").withColumn("mine", F.pmod(F.xxhash64("rep"), "blocks"))
    # Every two blocks of a cluster meet in one group; nearly all clusters are a single block.
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("mine", other).alias("i"), F.greatest("mine", other).alias("j")),
    )
    links = (
        members.select("rep", "hashes", "cluster", F.explode(pairs).alias("pair"))
        .groupBy("cluster", "pair")
        .applyInArrow(_cluster_links(percent), "a long, b long")
    )
    roots = connected_components(links).select(F.col("node").alias("rep"), "root")
    groups = sets.select(*same_set, "rep").join(roots, "rep", "left").select(
        *same_set, F.coalesce("root", "rep").alias("component")
    )
    rows = found.select("doc_id", *same_set).join(groups, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents, on pairs of words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)
