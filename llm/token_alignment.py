"""Aligning the tokens of two tokenizers over the same text.

One tokenizer works on bytes, the other on pieces that begin with a space. Several
tokens can share one character: byte-level ones, and the single bytes that pieces fall
back to. So the bytes that the tokens stand for say where each ends.

No token of either kind reaches over the place between a visible character and a space.
So texts are cut there, and each different part is aligned once and remembered.

Two tokens are linked when their bytes overlap. How many documents of the whole corpus
link the same two ids tells a usual correspondence from a chance one. The counts
are kept on every executor for the commonest pairs, up to a fixed number, and joined
for all others.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table, written

#: Pairs of ids whose counts every executor holds, at 13 bytes each.
COMMON = 1 << 20
#: A worker forgets its aligned parts of texts beyond this many characters.
REMEMBERED = 1 << 24
#: Longer parts of a text are not remembered.
PART = 64

_SECOND = 1 << 20  # ids of the second tokenizer are smaller than this
#: Texts with a space at either end, or after another one, are not cut at every space.
_spaces = re.compile(r"^ |\s | \Z")
_cuts = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves and number the others from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Both tokenizers and the parts of texts that they have aligned so far."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        # Spark's tasks use all cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(byte_tokenizer)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_of_letter()
        self._first_bytes = {
            i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            for token, i in self._first.get_vocab().items()
        }
        self._second_bytes = [
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self._second.id_to_piece(i)) for i in range(self._second.get_piece_size()))
        ]
        self._known: dict[str, tuple] = {}
        self._size = 0

    def align(self, text: str) -> list[tuple] | None:
        """The aligned parts of a space and the text; None if the tokens don't spell it out."""
        if _spaces.search(text):
            parts = [part[1:] for part in _cuts.split(" " + text)]
        else:
            parts = text.split(" ")
        found = list(map(self._known.get, parts))
        if None in found:
            new = [part for part, aligned in zip(parts, found) if aligned is None]
            known = dict(zip(dict.fromkeys(new), self._aligned(list(dict.fromkeys(new)))))
            found = [known[part] if aligned is None else aligned for part, aligned in zip(parts, found)]
            for part, aligned in known.items():
                if len(part) <= PART and aligned is not None:
                    self._known[part] = aligned
                    self._size += len(part) + 1
            if self._size > REMEMBERED:
                self._known, self._size = {}, 0
            if None in found:
                return None
        return found

    def _aligned(self, parts: list[str]) -> Iterator[tuple | None]:
        """(tokens of the first, tokens of the second, groups, their text, linked pairs) of each part."""
        texts = [" " + part for part in parts]
        first = self._first.encode_batch_fast(texts, add_special_tokens=False)
        second = self._second.encode(parts, out_type=int, num_threads=1)
        for text, a, b_ids in zip(texts, first, second):
            data, a_ids = text.encode(), a.ids
            a_bytes, b_bytes = [self._first_bytes[i] for i in a_ids], [self._second_bytes[i] for i in b_ids]
            if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
                yield None
                continue
            if len(a_ids) == 1 or len(b_ids) == 1:
                yield _spanned(a_ids, b_ids)
            else:
                yield _grouped(a_ids, b_ids, list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes))))


@lru_cache(maxsize=1)
def aligner_for(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner of a worker, which builds it once."""
    return Aligner(byte_tokenizer, piece_model)


def _spanned(a_ids: list[int], b_ids: list[int]) -> tuple:
    """What :func:`_grouped` gives if one side is a single token: it overlaps all of the other side."""
    pairs = array("q", [a * _SECOND + b for a in a_ids for b in b_ids])
    return len(a_ids), len(b_ids), 1, f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}", pairs.tobytes()


def _grouped(a_ids: list[int], b_ids: list[int], a_ends: list[int], b_ends: list[int]) -> tuple:
    groups, pairs = [], array("q")
    i = j = a_first = b_first = 0
    while i < len(a_ids):
        pairs.append(a_ids[i] * _SECOND + b_ids[j])
        a_end, b_end = a_ends[i], b_ends[j]
        if a_end < b_end:
            i += 1
        elif b_end < a_end:
            j += 1
        else:
            i, j = i + 1, j + 1
            groups.append(f"{','.join(map(str, a_ids[a_first:i]))}|{','.join(map(str, b_ids[b_first:j]))}")
            a_first, b_first = i, j
    return len(a_ids), len(b_ids), len(groups), ";".join(groups), pairs.tobytes()


def _aligned(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*models.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows, out, linked = batch.slice(low, 256), [], []
                for text in rows["text"].to_pylist():
                    parts = (aligner.align(text) if text else None) or [(0, 0, 0, "", b"")]
                    n_a, n_b, n_groups, groups, pairs = zip(*parts)
                    pairs = np.frombuffer(b"".join(pairs), dtype=np.int64)
                    out.append((sum(n_a), sum(n_b), sum(n_groups), len(pairs), ";".join(groups)))
                    linked.append(np.unique(pairs, return_counts=True))
                bounds = pa.array(np.r_[0, np.cumsum([len(own) for own, _ in linked])], pa.int32())
                pairs, times = (pa.ListArray.from_arrays(bounds, np.concatenate(part)) for part in zip(*linked))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.string()))]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns, pairs, times], ["doc_id", *_COUNTS[:4], "groups", "pairs", "times"])

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, count = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count)], ["pair", "documents"])


def _scored(common):
    """Adds n_best and count_sum over the common pairs; the others stay in pairs and times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = common.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            bounds = np.r_[0, np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy())]

            def totals(values: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(values)][bounds])

            at = np.searchsorted(known[:-1], pairs)
            held = known[at] == pairs
            left = pa.array(np.r_[0, np.cumsum(totals(~held))], pa.int32())
            new = {
                "n_best": pa.array(totals(times * (held & best[at]))),
                "count_sum": pa.array(totals(times * held * documents[at])),
                "pairs": pa.ListArray.from_arrays(left, pairs[~held]),
                "times": pa.ListArray.from_arrays(left, times[~held]),
            }
            names = [*(c for c in batch.schema.names if c not in new), *new]
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in names], names)

    return run


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair (both ids in one number), documents that link it, and whether no pair of the same first id is in more."""
    counts = aligned.select("pairs").mapInArrow(_counted, "pair long, documents long").groupBy("pair")
    counts = written(counts.agg(F.sum("documents").alias("documents")), "pairs")
    first = F.floor(F.col("pair") / _SECOND)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return written(
        counts.join(most, first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")),
        "pair-counts",
    )


def _commonest(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counts split in two; the first part has at most COMMON pairs, all commoner than the rest."""
    size = F.floor(F.log2("documents"))
    least, total = 64, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON:
            break
        least = row["size"]
    return counts.where(size >= least), counts.where(size < least)


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, groups: Column | None = None) -> DataFrame:
    """Which tokens of two tokenizers stand for the same bytes of each text.

    Takes doc_id and text; other columns are ignored. ``byte_tokenizer`` is the file of
    a byte-level tokenizer, ``piece_model`` that of a model of pieces; both are read here
    and sent to the executors. Returns a row for each row: doc_id, n_a and n_b (tokens of
    each), n_groups, n_links, n_best (links that as many documents have as any link of
    their first id), count_sum (over the links, the documents that have them) and groups,
    like ``a1,a2|b1;a3|b2,b3`` with the ids between every two places where tokens of
    both end. Texts that are null, empty, or not spelled out by the tokens of both have no
    tokens. Repeated rows count as documents of their own. ``groups`` can replace the
    column of that name by an expression of it.
    """
    with open(byte_tokenizer, encoding="utf-8") as first, open(piece_model, "rb") as second:
        models = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS[:4])
    lists = "pairs array<long>, times array<long>"
    aligned = docs.select("doc_id", "text").mapInArrow(_aligned(models), f"doc_id {kind}, {counts}, groups string, {lists}")
    # Rows are numbered, as documents may share or lack an id.
    aligned = aligned.withColumn("groups", F.col("groups") if groups is None else groups)
    aligned = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned", compression="zstd")
    common, rare = _commonest(pair_counts(aligned))
    held = common.orderBy("pair").toArrow()
    # One more entry, so that every search ends at one.
    held = [np.append(held[c].to_numpy(), last) for c, last in (("pair", -1), ("documents", 0), ("best", False))]
    held = docs.sparkSession.sparkContext.broadcast(held)
    others = [f.name for f in aligned.schema if f.name not in ("pairs", "times")]
    kinds = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in others)
    scored = aligned.select(*others, "pairs", "times").mapInArrow(_scored(held), f"{kinds}, n_best long, count_sum long, {lists}")
    columns = ["doc_id", *_COUNTS, "groups"]
    if rare.isEmpty():
        return scored.select(columns)
    linked = scored.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    linked = linked.toDF("row", "pair", "times").join(rare, "pair").groupBy("row")
    more = linked.agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("documents")).alias("more_sum"),
    )
    scored = scored.join(more, "row", "left")
    for name, part in (("n_best", "more_best"), ("count_sum", "more_sum")):
        scored = scored.withColumn(name, F.col(name) + F.coalesce(part, F.lit(0)))
    return scored.select(columns)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a model of pieces cut every document, with the groups as a digest."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return align(table(spark, data_dir, "documents"), *files, groups=digest).withColumnRenamed("groups", "groups_sha256")
