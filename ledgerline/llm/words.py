"""Words and word shingles of Arrow text columns, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. ``A``-``Z`` are lower-cased and no other letter is changed. Since all
those bytes are ASCII, UTF-8 text can be split bytewise. Words and shingles are
represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_SOLID = np.ones(256, bool)
_SOLID[list(WHITE_SPACE)] = False
#: Bytes of letters and digits; every byte of a non-ASCII letter counts as one.
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits are usable as hash bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, as many as asked for."""

    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def _table_size(length: int) -> int:
    """One size for all ordinary slices, so that a task keeps a single table."""
    return max(SLICE_BYTES * 5 // 4, 1 << length.bit_length() if length > SLICE_BYTES else 0)


@dataclass
class Words:
    """Words of some texts in order. ``data[starts[i]:starts[i + 1]]`` is word ``i``, which
    began at byte ``places[i]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def strings(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(self.starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(self.data))],
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts[:-1], self.starts[1:])


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each non-empty, non-overlapping span of bytes, wherever it lies."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(_table_size(len(data)))
    edges = np.empty(2 * len(begin), np.int64)
    edges[::2], edges[1::2] = begin, end
    terms = np.append(_BYTE_VALUE[data] * power[: len(data)], np.uint64(0))
    return mix(np.add.reduceat(terms, edges)[::2] * inverse[begin] + (end - begin).astype(np.uint64))


class SpanHasher:
    """``span_hashes`` for spans of one length that may overlap, from running sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(_table_size(len(data)))
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUE[data] * power[: len(data)]))

    def __call__(self, begin: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[begin + length] - self.sums[begin]) * self.inverse[begin] + np.uint64(length))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and where each text begins and ends."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    raw = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, within: np.ndarray = _SOLID, lower: bool = True) -> Words:
    """Words of each text, lower-cased unless told otherwise; nulls count as empty.
    ``within`` tells which bytes belong to words."""
    raw, offsets = text_bytes(texts.fill_null("") if texts.null_count else texts)
    solid = within[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    joined = solid[1:] & solid[:-1] & ~first[1:-1]
    begins = solid.copy()
    begins[1:] &= ~joined
    ends = solid
    ends[:-1] &= ~joined
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    starts = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(end - begin, out=starts[1:])
    solid = within[raw]
    return Words(_LOWER[raw][solid] if lower else raw[solid], starts, np.searchsorted(begin, offsets), begin)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most`` bytes of text each, which
    bounds the memory of what is computed from them. A longer text is a run of its own."""
    if not batch.num_rows:
        return
    texts = batch.column(column)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < batch.num_rows:
        until = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        until = min(max(until, at + 1), batch.num_rows)
        yield batch.slice(at, until - at)
        at = until
    # Python workers live on after their task; they should not keep what batches needed.
    pa.default_memory_pool().release_unused()


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each, repeats included.

    A text with fewer words has one shingle, made of all of them; one without words has none.
    """
    hashes, text = words.hashes(), words.text_of_word()
    count = np.diff(words.bounds)
    n = max(0, len(hashes) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(0xD1342543DE82EF95) + hashes[k : k + n]
    whole = text[:n] == text[size - 1 : size - 1 + n] if n else np.zeros(0, bool)
    value, owner = mix(value[whole]), text[:n][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = count[short] > k
            extra[there] = extra[there] * np.uint64(0xD1342543DE82EF95) + hashes[words.bounds[short[there]] + k]
        extra = mix(extra + count[short].astype(np.uint64))
        value, owner = np.concatenate([value, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    return value, owner


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's set begins and ends."""
    value, owner = shingles(words, size)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(words.bounds)))
