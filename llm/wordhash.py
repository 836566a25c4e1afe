"""Vectorised hashing of the words and word shingles of whole texts.

Works on the UTF-8 bytes of an Arrow string column, many documents at a time
and without Python strings. A word is a run of bytes other than space, tab,
newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20260110)
_ODD = _RANDOM.integers(1, 1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b % (1 << 64), dtype=np.uint64)])
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes on end and the n + 1 offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``size`` bytes; a longer document is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def prefix_hash(b: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Running totals from which ``span_hash`` gets the hash of any span of the bytes."""
    total = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum(table[b] * powers(len(b) + 1)[0][:-1], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans; spans of equal bytes have equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def words(
    data: np.ndarray, offsets: np.ndarray, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, bounds) of all words of the texts data[offsets[i]:offsets[i + 1]].

    Starts and ends count from offsets[0]; the words of text i are
    bounds[i]:bounds[i + 1]. With ``fold``, A-Z hash as a-z.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    b = data[low:high]
    if not len(b):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = ~_SPACE[b]
    cut = np.zeros(len(b) + 1, dtype=bool)
    cut[offsets - low] = True
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | cut[:-1]))
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | cut[1:])) + 1
    hashes = span_hash(prefix_hash(b, _FOLDED if fold else _BYTE), starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, offsets - low)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words on end within a text, and their bounds by text.

    A text of fewer words, but at least one, has its whole sequence as the only shingle.
    """
    n_words = np.diff(bounds)
    count = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    out = np.r_[0, np.cumsum(count)]
    at = np.repeat(bounds[:-1] - out[:-1], count) + np.arange(out[-1])
    end = np.repeat(bounds[1:], count)
    padded = np.r_[hashes, np.zeros(size, dtype=np.uint64)]
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        total += np.where(at + j < end, padded[at + j], np.uint64(0)) * _ODD[j]
    return mix(total), out


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and their new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    keep = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
    keep[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[keep], np.r_[0, np.cumsum(keep)][bounds]


def seen_before(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occurred earlier, and which occur more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, often = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return again, often
