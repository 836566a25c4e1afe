"""Removing passages that stand elsewhere already, by a depth-limited radix sort of suffixes.

Suffixes are sorted only as far as a passage is long (100 bytes), digit by digit
from the most significant one, and only groups of two or more go on to the next
digit. What is equal after the last digit is a repeated passage.

* The first digit of a suffix is the least 32-byte string (by hash) within its
  passage. Neighbouring suffixes share it, so one row stands for up to 69 of them.
* The second digit is the 34 bytes before or after that string. It splits the
  groups of strings that very many documents have.
* The last digit is the rest of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table, written
from llm.wordhash import mix, prefix_hash, seen_before, slices, span_hash, text_bytes

PASSAGE, STRING = 100, 32
#: Strings in a passage, and bytes of the second digit.
PLACES = PASSAGE - STRING + 1
SIDE = PLACES // 2
#: Bytes that are searched for first digits at a time; small, so that all arrays stay in the processor's cache.
SLICE = 1 << 17
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each place on; the end is filled up with the highest value."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out, np.r_[out[step:], np.full(min(step, len(out)), _LAST)])
        width += step
    return out


def first_digits(b: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(place, low, high, string) for each first digit in texts b[offsets[i]:offsets[i + 1]].

    The passages that start from ``low`` to ``high`` all have their least string
    at ``place``; ``string`` is its hash. Every passage belongs to one row.
    """
    n = len(b)
    starts = np.arange(n)
    left = np.repeat(offsets[1:], np.diff(offsets)) - starts
    total = prefix_hash(b)
    hashes = np.full(n, _LAST)
    inside = starts[left >= STRING]
    hashes[inside] = span_hash(total, inside, inside + STRING) >> np.uint64(1)
    least = _sliding_min(hashes, PLACES)
    is_passage = left >= PASSAGE
    # The least string changes where another value is least, where its place is left behind, and between texts.
    changes = np.r_[True, (least[1:] != least[:-1]) | (hashes[:-1] == least[:-1]) | ~is_passage[:-1]][:n]
    low = np.flatnonzero(changes & is_passage)
    high = np.flatnonzero(is_passage & np.r_[changes[1:] | ~is_passage[1:], True][:n])
    places, wanted = low.copy(), least[low]
    while len(wrong := np.flatnonzero(hashes[places] != wanted)):
        places[wrong] += 1
    return places, low, high, wanted.view(np.int64)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, id, place) for every first digit."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        ids = batch["id"].to_numpy()
        for first, last in slices(offsets, SLICE):
            own = offsets[first : last + 1] - offsets[first]
            places, _, _, strings = first_digits(data[offsets[first] : offsets[last]], own)
            text = np.searchsorted(own, places, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings), pa.array(ids[first + text]), pa.array((places - own[text]).astype(np.int32))],
                ["string", "id", "place"],
            )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, place) of the strings that occur twice or more, from rows sorted by string."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks()
        strings = rows["string"].to_numpy()
        equal = strings[1:] == strings[:-1]
        # The last row waits for the next batch; if it is known to be shared, so is what equals it there.
        keep = np.r_[False, equal] | np.r_[equal, False]
        keep[-1] = False
        held = rows.slice(len(strings) - 1).to_batches()[0]
        if len(equal) and equal[-1]:
            keep[-1], held = True, held
        yield from rows.filter(pa.array(keep)).select(["id", "place"]).to_batches()


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digits, id, row_key, low, bytes): the passages of each first digit that others have, by second digit."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i in range(batch.num_rows):
            b = data[offsets[i] : offsets[i + 1]]
            places, low, high, strings = first_digits(b, np.array([0, len(b)]))
            shared = np.isin(places, batch["places"][i].values.to_numpy())
            places, low, high, strings = places[shared], low[shared], high[shared], strings[shared].view(np.uint64)
            total, raw = prefix_hash(b), b.tobytes()
            middle = places - SIDE
            before, after = low < middle, high >= middle
            side1 = span_hash(total, middle[before], places[before])
            end = places[after] + STRING
            side2 = span_hash(total, end, end + SIDE)
            digits = np.r_[mix(strings[before] + side1), mix(strings[after] * np.uint64(3) + side2)]
            lows = np.r_[low[before], np.maximum(low, middle)[after]]
            highs = np.r_[np.minimum(high, middle - 1)[before], high[after]]
            n = len(lows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digits.view(np.int64)),
                    pa.array([batch["id"][i].as_py()] * n, pa.int64()),
                    pa.array([batch["row_key"][i].as_py()] * n, pa.int64()),
                    pa.array(lows.astype(np.int32)),
                    pa.array([raw[x : y + PASSAGE] for x, y in zip(lows.tolist(), highs.tolist())], pa.binary()),
                ],
                ["digits", "id", "row_key", "low", "bytes"],
            )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, row_key, start, end) of passages that an earlier row of the same digits has, from sorted rows."""
    known, last_digits, last_row = np.zeros(0, dtype=np.uint64), None, None
    for whole in batches:
        for low in range(0, whole.num_rows, 4096):
            batch = whole.slice(low, 4096)
            digits, keys, lows = (batch[c].to_numpy() for c in ("digits", "row_key", "low"))
            data, offsets = text_bytes_of_binary(batch["bytes"])
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            count = np.diff(offsets) - PASSAGE + 1
            # A row that occurs twice is one document, not a repeat.
            same = np.r_[(digits[0], keys[0], lows[0]) == last_row, (digits[1:] == digits[:-1]) & (keys[1:] == keys[:-1]) & (lows[1:] == lows[:-1])]
            count[same] = 0
            row = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[row] + inner
            hashes = span_hash(prefix_hash(data), start, start + PASSAGE)
            if digits[0] != last_digits:
                known = known[:0]
            again = seen_before(np.r_[known, hashes])[0][len(known) :]
            ends_open = digits[row] == digits[-1]
            known = np.unique(np.r_[known if digits[-1] == digits[0] else known[:0], hashes[ends_open]])
            last_digits, last_row = digits[-1], (digits[-1], keys[-1], lows[-1])
            at = np.flatnonzero(again)
            new = np.r_[True, (row[at][1:] != row[at][:-1]) | (inner[at][1:] != inner[at][:-1] + 1)][: len(at)]
            first, last = at[new], at[np.r_[new[1:], True][: len(at)]]
            begin = lows[row[first]] + inner[first]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(row[first])),
                    pa.array(keys[row[first]]),
                    pa.array(begin),
                    pa.array(begin + inner[last] - inner[first] + PASSAGE),
                ],
                ["id", "row_key", "start", "end"],
            )


def text_bytes_of_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes on end and the offsets of its values."""
    return text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its ranges."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        out, row_keys = [], batch["row_key"].to_pylist()
        for i, ranges in enumerate(batch["ranges"]):
            raw = data[offsets[i] : offsets[i + 1]].tobytes()
            kept, end, n_removed, n_spans = [], 0, 0, 0
            for start, stop in sorted((r["start"], r["end"]) for r in ranges.as_py() or () if r["row_key"] == row_keys[i]):
                if start > end or not n_spans:
                    n_spans += 1
                    kept.append(raw[end:start])
                n_removed += max(0, stop - max(start, end))
                end = max(end, stop)
            kept = b"".join([*kept, raw[end:]])
            out.append((len(raw), n_removed, n_spans, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        if out:
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a passage covers which also starts earlier.

    Earlier means in a row of smaller doc_id, or before in the same text.
    Takes doc_id (long) and text; other columns are ignored. Returns doc_id,
    n_bytes, n_removed, n_spans (runs removed) and kept (the bytes left) of
    every row. Passages are judged on the texts as they come in. A null text is
    empty. Rows equal in both columns are one document; a null doc_id comes first.
    """
    nobody = -(1 << 63)
    docs = docs.select(
        F.coalesce("doc_id", F.lit(nobody)).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("row_key"),
    )
    # Whole copies go at once; only the first of them takes part in the sort.
    sizes = docs.where(F.octet_length("text") >= PASSAGE).select(
        "id", "row_key", F.octet_length("text").alias("end"), F.md5("text").alias("digest")
    )
    sizes = written(sizes, "sizes")
    firsts = sizes.groupBy("digest").agg(F.min("id").alias("first"))
    copies = written(sizes.join(firsts, "digest").where("id > first").select("id", "row_key", "end"), "copies")
    places = (
        docs.mapInArrow(_strings, "string long, id long, place int")
        .repartition("string")
        .sortWithinPartitions("string")
        .mapInArrow(_shared, "id long, place int")
        .groupBy("id")
        .agg(F.collect_set("place").alias("places"))
        .join(copies.groupBy("id").agg(F.collect_set("row_key").alias("copies")), "id", "left")
    )
    # Both joins with the texts read one shuffle of them: same columns, same key, never broadcast.
    suffixes = (
        docs.join(places.hint("merge"), "id")
        .where(~F.coalesce(F.array_contains("copies", F.col("row_key")), F.lit(False)))
        .select("id", "row_key", "text", "places")
        .mapInArrow(_suffixes, "digits long, id long, row_key long, low int, bytes binary")
    )
    repeats = (
        suffixes.repartition("digits")
        .sortWithinPartitions("digits", "id", "row_key", "low")
        .mapInArrow(_repeats, "id long, row_key long, start long, end long")
    )
    ranges = (
        repeats.union(copies.select("id", "row_key", F.lit(0).cast("long"), F.col("end").cast("long")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("row_key", "start", "end")).alias("ranges"))
    )
    return (
        docs.join(ranges.hint("merge"), "id", "left")
        .select("id", "row_key", "text", "ranges")
        .mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .select(F.nullif("id", F.lit(nobody)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from all documents, and the digest of what is left of each."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
