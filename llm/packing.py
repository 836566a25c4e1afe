"""Packing tokenized documents into sequences of fixed length.

Each document ends with an end token and is cut only if it is longer than a
sequence. The pieces are placed by best fit, largest first. A local search then
empties the least filled sequences: it moves a piece to a fuller sequence, or
exchanges one or two pieces for a smaller one there. Each step increases the sum
of the squared fills, so the search ends.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

LENGTH, END = 1024, 2
#: About this many documents are packed together.
GROUP_DOCS = 8_000
#: Or about this many bytes of text, if that is less, so that groups of long documents fit in memory.
GROUP_BYTES = 256 << 20
#: How byte-level tokenizers cut a text before merging, and the string they take for their end token.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def encoder(ranks: str) -> Callable[[str], bytes]:
    """A function from text to token ids, as little-endian bytes of 4 each, for the lines of a rank file.

    A worker builds it once.
    """
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PATTERN, mergeable_ranks=tokens, special_tokens={_SPECIAL: max(tokens.values()) + 1}
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4").tobytes()


def _pieces(ranks, length: int, end: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows, row, out = batch.slice(low, 256), [], []
                for i, text in enumerate(rows["text"].to_pylist()):
                    ids = encode(text or "") + last
                    first = (len(ids) // 4 - 1) % length + 1
                    edges = [0, *range(first, len(ids) // 4 + 1, length)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        part = ids[4 * a : 4 * b]
                        row.append(i)
                        out.append((piece, a, b - a, zlib.crc32(part), part if with_ids else None))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return run


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each size: largest first, each into the fullest bin that has room."""
    bins, gaps, n = np.zeros(len(sizes), dtype=np.int64), [], 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            gap, own = gaps.pop(at)
        else:
            gap, own, n = length, n, n + 1
        bins[i] = own
        if gap > size:
            insort(gaps, (gap - size, own))
    return bins


def improve(sizes: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Empty the least filled bins by moves and exchanges, as far as the total allows fewer bins."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    spare = int((fill > 0).sum()) + (-int(sizes.sum()) // length)
    # Full bins take no part.
    part = np.flatnonzero(fill[bins] < length)
    names, own_bins = np.unique(bins[part], return_inverse=True)
    own_sizes, fill = sizes[part], fill[names]
    stuck = np.zeros(len(fill), dtype=bool)
    while spare > 0:
        left = np.where(stuck, length, fill)
        source = int(left.argmin())
        if left[source] == length:
            break
        step = _step(own_sizes, own_bins, np.where(fill > 0, length - fill, -1), source, length)
        if step is None:
            stuck[source] = True
            continue
        given, back, target = step
        change = int(own_sizes[given].sum() - own_sizes[back].sum())
        own_bins[given], own_bins[back] = target, source
        fill[target] += change
        fill[source] -= change
        if not fill[source]:
            stuck[source], spare = True, spare - 1
    bins[part] = names[own_bins]
    return bins


def _step(
    sizes: np.ndarray, bins: np.ndarray, room: np.ndarray, source: int, length: int
) -> tuple[list[int], list[int], int] | None:
    """One or two pieces to give away, none or one to take back, and the bin to do so with."""
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(-sizes[own])]
    room[source] = -1
    least = length - sizes[own].sum()
    for given in [*([i] for i in own), *map(list, combinations(own[:32], 2))]:
        size = int(sizes[given].sum())
        fits = np.flatnonzero((room >= size) & (room - size < least))
        if len(fits):
            return given, [], int(fits[room[fits].argmin()])
        # Take back the smallest piece that makes enough room.
        gain = size - sizes
        fuller = (gain > 0) & (gain <= room[bins]) & (room[bins] - gain < least)
        if fuller.any():
            back = int(np.where(fuller, gain, 0).argmax())
            return given, [back], int(bins[back])
    return None


def _packed(length: int):
    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        sizes = pieces["length"].to_numpy()
        bins = improve(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        offset = np.empty(len(sizes), dtype=np.int64)
        offset[order] = ends - sizes[order] - np.maximum.accumulate(np.where(first, ends - sizes[order], 0))
        return (
            pieces.drop_columns(["batch"])
            .append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
            .append_column("offset", pa.array(offset))
        )

    return run


def pack(docs: DataFrame, rank_file: str, length: int = LENGTH, end: int = END, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Takes doc_id and text; other columns are ignored. Returns doc_id, piece,
    start, length, ids_crc32, ids (little-endian unsigned 32-bit; null unless
    ``with_ids``), sequence_id and offset. All pieces of a document but the
    first have full length. A null or empty text is its end token alone.
    Repeated rows are packed one by one. ``rank_file`` holds the tokenizer's
    tokens and ranks; it is read here and sent to the executors.
    """
    with open(rank_file, encoding="utf-8") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text").cast("long"))).first()
    groups = max(-(-n_docs // GROUP_DOCS), -(-(n_bytes or 0) // GROUP_BYTES), 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    docs = docs.select("doc_id", "text")
    return (
        docs.mapInArrow(_pieces(ranks, length, end, with_ids), columns)
        .withColumn("batch", F.pmod(F.xxhash64("doc_id", "ids_crc32", "length", "piece"), F.lit(groups)))
        .groupBy("batch")
        .applyInArrow(_packed(length), f"{columns}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(table(spark, data_dir, "documents"), path, with_ids=False).drop("ids")
