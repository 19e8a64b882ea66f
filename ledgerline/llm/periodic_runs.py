"""Stretches of text that repeat one phrase over and over, found by pattern matching inside the text.

A run with a period of q words that goes on for at least four periods holds a block of 2**k
words on a regular grid, where 2**k is the first power of two from q on. The nearest other
occurrence of that block, at most one block length before or after it, is q words away. All
occurrences there form a progression with that step, so its first member gives the period.

1. A suffix array lists the places of the text in the order of what follows them. Prefix
   doubling builds it, and on the way gives the part of the array that starts with each block.
2. A wavelet matrix over the array finds the next smaller and next larger place within such a
   part. Both steps treat all blocks of many texts at once.
3. Candidates are extended word by word until the period breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, slices, split_words

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_FIELDS = ["start", "length", "period"]


class WaveletMatrix:
    """Counts and ranks within any part of an array of non-negative integers.

    There is one level for each bit. ``zeros[j]`` is how many of the first ``j`` values of a
    level have a 0 there; these come first in the next level.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values in each ``[low, high)`` are below ``than``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (than >> bit) & 1 == 1
            count += np.where(one, zeros[high] - zeros[low], 0)
            low, high = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank, from 0, in each ``[low, high)``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            below = zeros[high] - zeros[low]
            one = rank >= below
            rank = rank - np.where(one, below, 0)
            value |= one.astype(np.int64) << bit
            low, high = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))
        return value


def suffix_array(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffixes in order, and the blocks of 1, 2, 4 ... ``longest`` codes that occur again.

    Blocks start at multiples of their length. For each length there are three arrays: where
    blocks start, and the part of the suffix array whose suffixes start with them.
    """
    n, length, blocks = len(codes), 1, []
    key = codes
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        size = np.diff(np.append(first, n))
        rank = np.empty(n, np.int64)
        rank[order] = np.repeat(first, size)
        if length <= longest:
            start = np.arange(0, n, length)
            low = rank[start]
            high = low + size[np.searchsorted(first, low)]
            again = high - low > 1
            blocks.append((start[again], low[again], high[again]))
        if len(first) == n:
            return order, blocks
        key = rank * (n + 1)
        key[:-length] += rank[length:] + 1
        length *= 2


def _agreeing(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many codes from ``at`` on, in the direction ``step``, equal the one a period later."""
    count, open_, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(open_):
        place = (at[open_] + step * count[open_])[:, None] + step * np.arange(width)
        here, later = (np.clip(x, 0, len(codes) - 1) for x in (place, place + period[open_, None]))
        differs = codes[here] != codes[later]
        ends = differs.any(axis=1)
        count[open_] += np.where(ends, differs.argmax(axis=1), width)
        open_, width = open_[~ends], min(2 * width, 4096)
    return count


def runs_of(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in ``codes``, by start and then period.

    The first and the last code, and every one between two texts, must occur nowhere else.
    ``longest`` is the number of words of the longest text.
    """
    order, blocks = suffix_array(codes, max(1, longest // 2))
    places = WaveletMatrix(order)
    found = []
    for level, (start, low, high) in enumerate(blocks):
        length = 1 << level
        before = places.smaller(low, high, start)
        for near, there in ((before - 1, before > 0), (before + 1, before + 1 < high - low)):
            other = places.ranked(low[there], high[there], near[there])
            period = np.abs(other - start[there])
            fits = (period <= length) & (2 * period > length)
            begin, period = np.minimum(other, start[there])[fits], period[fits]
            found.append(np.stack([period, begin, begin + length]))
    period, begin, end = np.concatenate(found, axis=1)
    by_place = np.lexsort((begin, period))
    period, begin, end = period[by_place], begin[by_place], end[by_place]
    # Blocks of one run touch or overlap, and are extended together.
    new = np.append(True, (period[1:] != period[:-1]) | (begin[1:] > end[:-1]))[: len(period)]
    period, begin, end = period[new], begin[new], end[np.append(new[1:], True)[: len(period)]]
    begin = begin - _agreeing(codes, begin - 1, period, -1)
    end = end + _agreeing(codes, end, period, 1) + period
    whole = end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    begin, end, period = begin[whole], end[whole], period[whole]
    by_start = np.lexsort((period, end, begin))
    begin, end, period = begin[by_start], end[by_start], period[by_start]
    # A multiple of the period gives the same stretch again.
    smallest = np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[: len(begin)]
    begin, end, period = begin[smallest], end[smallest], period[smallest]
    by_period = np.lexsort((period, begin))
    return begin[by_period], (end - begin)[by_period], period[by_period]


def runs_in_texts(words: Words) -> tuple[np.ndarray, ...]:
    """Runs of some texts: the text, the first word among all words, length and period."""
    count = np.diff(words.bounds)
    if not len(words):
        return (np.zeros(0, np.int64),) * 4
    word = words.strings().dictionary_encode().indices.to_numpy().astype(np.int64)
    # One code that nothing else has stands before each text and after the last one.
    shift = words.text_of_word() + 1
    codes = np.arange(len(word) + len(count) + 1) + len(word)
    codes[np.arange(len(word)) + shift] = word
    start, length, period = runs_of(codes, int(count.max()))
    text = np.searchsorted(words.bounds + np.arange(len(words.bounds)), start, side="right") - 1
    return text, start - text - 1, length, period


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text with one space between them."""
    size, text = np.diff(words.starts), words.text_of_word()[kept]
    spaced = np.append(False, text[1:] == text[:-1])[: len(text)]
    used = size[kept]
    body = np.full(int(used.sum() + spaced.sum()), 0x20, np.uint8)
    body[np.arange(used.sum()) + np.repeat(np.cumsum(spaced), used)] = words.data[np.repeat(kept, size)]
    ends = np.append(0, np.cumsum(used + spaced))
    offsets = ends[np.searchsorted(text, np.arange(len(words.bounds)))]
    return pa.LargeStringArray.from_buffers(len(words.bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(body)).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), lower=False)
            text, start, length, period = runs_in_texts(words)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            fields = [pa.array(x) for x in (start - words.bounds[text], length, period)]
            edges = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(fields, _RUN_FIELDS))
            columns = [part.column("doc_id"), pa.array(np.diff(words.bounds)), runs, joined_words(words, kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every run of repeated words in ``text``, and the text with each phrase said once.

    A run is a stretch of at least six words in which words ``period`` places apart are
    identical, and which goes on for at least four periods. The period is the smallest one, and
    no neighbouring word extends the run. Words are separated by white space and compared
    exactly, capitals too.

    One row per input row comes back: ``doc_id``, ``n_words``, ``runs`` (``start``, the number of
    its first word from 0, ``length`` in words and ``period``, ordered by start and period) and
    ``collapsed``, the words that no run holds after its first period, with one space between
    them. Null, empty and blank texts have no runs and an empty ``collapsed``. Rows that repeat
    a ``doc_id`` are handled one by one, a null ``doc_id`` stays null, and other columns are
    ignored. Nothing is shuffled.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<{RUN}>, collapsed string"
    return texts.mapInArrow(_search, schema)
