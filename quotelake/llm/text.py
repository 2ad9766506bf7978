"""Words and word windows of Arrow text batches, as numpy arrays.

The functions work on the UTF-8 bytes of a whole batch at once, so that the
cost per word stays small without a Python loop. A piece of a batch holds about
a megabyte of text; a longer document is one piece of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)

#: True for bytes of a word: all but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: True for digits, a to z and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[48:58] = LETTER_OR_DIGIT[97:123] = LETTER_OR_DIGIT[128:] = True

_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
#: Multipliers of two independent window hashes.
FACTORS = _K1, _K3
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batch with about ``limit`` bytes of text, at least one row each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offsets of the rows in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of some documents: byte ranges in ``data``; document d has words ``first[d]`` to ``first[d + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS):
        self.data = data if fold is AS_IS else fold[data]
        word = inside[self.data]
        before = np.empty_like(word)
        before[1:], before[:1] = word[:-1], False
        edges = offsets[:-1][offsets[:-1] < len(word)]
        before[edges] = False
        self.starts = np.flatnonzero(word & ~before)
        after = np.empty_like(word)
        after[:-1], after[-1:] = word[1:], False
        after[edges[edges > 0] - 1] = False
        self.ends = np.flatnonzero(word & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @classmethod
    def of(cls, column: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS) -> Words:
        return cls(*text_bytes(column), inside, fold)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * _K3
    h ^= h >> np.uint64(29)
    h *= _K2
    return h ^ (h >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes of all ranges at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    h = mix(length.astype(np.uint64) * _K1 + (eight[starts] & _LOW_BYTES[np.minimum(length, 8)]))
    at = np.flatnonzero(length > 8)
    done = 8
    while len(at):
        part = eight[starts[at] + done] & _LOW_BYTES[np.minimum(length[at] - done, 8)]
        h[at] = mix(h[at] * _K1 + part)
        done += 8
        at = at[length[at] > done]
    return h


def window_hashes(words: np.ndarray, size: int, factor: np.uint64 = _K1) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; run i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= factor
        h += words[k:k + n]
    return mix(h)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """True for each window start whose ``size`` words lie in one document (``len(words) - size + 1`` values)."""
    n = max(0, int(first[-1]) - size + 1)
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):
        at = first[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def cover(n: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """True for each of ``n`` positions that lies in one of the ranges."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(np.sum(lengths)))


def join_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The kept words of each document with one space between them.

    Returns the bytes, the offset of each document in them, and where each kept
    word starts and ends.
    """
    keep = np.ones(len(words.starts), dtype=bool) if keep is None else keep
    starts, ends = words.starts[keep], words.ends[keep]
    first = np.concatenate([[0], np.cumsum(keep)])[words.first]
    lengths = ends - starts
    steps = lengths + 1
    steps[first[1:][np.diff(first) > 0] - 1] -= 1
    offsets = np.concatenate([[0], np.cumsum(steps)])
    out = np.full(int(offsets[-1]), 32, np.uint8)
    out[_inside(len(out), offsets[:-1], offsets[:-1] + lengths)] = words.data[_inside(len(words.data), starts, ends)]
    return out, offsets[first], offsets[:-1], offsets[:-1] + lengths


def _inside(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the positions in ranges that don't overlap."""
    step = np.zeros(n + 1, np.int8)
    step[starts] = 1
    step[ends] -= 1
    return np.cumsum(step[:-1], dtype=np.int8).view(bool)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A text column from UTF-8 bytes and the offsets of its rows."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())
