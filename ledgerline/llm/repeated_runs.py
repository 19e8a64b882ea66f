"""Runs of text that repeat earlier ones, found by winnowing over line hashes.

Passages are copied into other texts without regard to their line breaks. So lines are cut
anew: every word begins a line of ``LINE_WORDS`` words. Of each window of ``WINDOW`` lines,
which is ``LEAST_WORDS`` words long, the one with the smallest hash is the fingerprint. Equal
windows have equal fingerprints, so only windows whose fingerprint comes again can repeat.

A word is deleted if it lies in a window that also begins at an earlier place, by document and
position. Neighbouring windows with the same fingerprint are a stretch. Stretches are looked up
as a whole first. That settles the inside of copied passages. Where a fingerprint has
different words around it, the windows of each such stretch are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.membership import may_hold
from ledgerline.llm.storage import new_folder, stored, unused_name
from ledgerline.llm.words import WHITE_SPACE, Words, mix, shingles, slices, split_words, text_bytes

LINE_WORDS = 25
WINDOW = 26
LEAST_WORDS = LINE_WORDS + WINDOW - 1
_FACTOR = np.uint64(0xD1342543DE82EF95)


def fingerprints(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the window minima, each once; of equal hashes the last one is taken.

    A text with fewer lines than a window is one window.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(text, prepend=text[0] - 1))
    ends = np.append(starts[1:], len(text))
    chosen = []
    for low, high in zip(starts.tolist(), ends.tolist(), strict=True):
        if high - low <= WINDOW:
            window = hashes[None, low:high]
        else:
            window = np.lib.stride_tricks.sliding_window_view(hashes[low:high], WINDOW)
        last = window.shape[1] - 1 - np.argmin(window[:, ::-1], axis=1)
        chosen.append(np.unique(low + np.arange(len(window)) + last))
    return np.concatenate(chosen)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines of texts that have at least one window, and the text of each."""
    hashes, text = shingles(words, LINE_WORDS)
    whole = np.diff(words.bounds)[text] >= LEAST_WORDS
    return hashes[whole], text[whole]


def _window_hashes(lines: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the window that begins with each line ``first``, from the lines it consists of."""
    return mix(lines[first] * _FACTOR + lines[first + LEAST_WORDS - LINE_WORDS])


def stretches(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, and the first and last window that each is the fingerprint of.

    Every text must have a window at least.
    """
    at = fingerprints(hashes, text)
    if not len(at):
        return at, at, at
    new = np.append(True, text[at[1:]] != text[at[:-1]])
    # A fingerprint takes over when it comes into the window or when the one before leaves it.
    enters = np.append(True, hashes[at[1:]] <= hashes[at[:-1]])
    low = np.where(enters, at - WINDOW + 1, np.append(0, at[:-1] + 1))
    low[new] = np.searchsorted(text, text[at[new]])
    high = np.append(low[1:] - 1, 0)
    last = np.append(new[1:], True)
    high[last] = np.searchsorted(text, text[at[last]], side="right") - WINDOW
    return at, low, high


def _winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, text = _lines(split_words(part.column("text")))
            at, low, high = stretches(hashes, text)
            # The first and last window overlap, so they hold all words of the stretch.
            whole = mix(_window_hashes(hashes, low) * _FACTOR + _window_hashes(hashes, high) + (high - low).astype(np.uint64))
            first = np.searchsorted(text, text[at])
            columns = [pa.array(hashes[at].view(np.int64)), pa.array(whole.view(np.int64)), part.column("doc_id").take(pa.array(text[at]))]
            columns += [pa.array((x - first).astype(np.int32)) for x in (low, high)]
            yield pa.RecordBatch.from_arrays(columns, ["line", "hash", "doc_id", "low", "high"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the asked-for stretches of a document."""
    for batch in batches:
        for part in slices(batch):
            hashes, text = _lines(split_words(part.column("text")))
            asked = part.column("stretches")
            owner = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            low, high = (asked.flatten().field(k).to_numpy() for k in ("low", "high"))
            size = high - low + 1
            place = np.repeat(low - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            owner = np.repeat(owner, size)
            value = _window_hashes(hashes, np.searchsorted(text, owner) + place)
            place = pa.array(place.astype(np.int32))
            columns = [pa.array(value.view(np.int64)), part.column("doc_id").take(pa.array(owner)), place, place]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "low", "high"])


def _runs(repeats: list[dict]) -> list[tuple[int, int]]:
    """Repeated runs of a text's words, as first word and the one after the last."""
    runs: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"] + LEAST_WORDS) for r in repeats):
        if runs and low <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], high))
        else:
            runs.append((low, high))
    return runs


def _delete(runs: str) -> Callable:
    """Take the runs that the column ``runs`` lists out of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = text_bytes(part.column("text"))
                solid = ~np.isin(raw, WHITE_SPACE)
                texts, removed = [], []
                for k, repeats in enumerate(part.column(runs).to_pylist()):
                    body, own = raw[offsets[k] : offsets[k + 1]], solid[offsets[k] : offsets[k + 1]]
                    begins = np.append(np.flatnonzero(own & ~np.append(False, own[:-1])), len(body))
                    kept, count = np.ones(len(body), bool), 0
                    for a, b in _runs(repeats):
                        kept[begins[a] : begins[b]] = False
                        count += b - a
                    texts.append(body[kept].tobytes().decode())
                    removed.append(count)
                at = part.schema.names.index("text")
                part = part.drop_columns([runs, "removed_words"]).set_column(at, "text", pa.array(texts, pa.string()))
                yield part.append_column("removed_words", pa.array(removed, pa.int64()))

    return run


def _first_places(places: DataFrame, *keys: str) -> DataFrame:
    """The first of all places with equal keys, by document and position."""
    first = places.groupBy(*keys).agg(F.min(F.struct("doc_id", "low", "high")).alias("first"))
    return first.select(*keys, "first.*")


def find_repeats(texts: DataFrame, folder: str) -> DataFrame:
    """Windows of each document that repeat earlier ones: ``doc_id`` and ``repeats``, which
    has the first and last window of each series as ``low`` and ``high``.

    The bit maps let some fingerprints pass that do not come again. Their windows are looked
    up like others, so this does not affect the result. Places are told apart by document and
    position and never joined by hash, so a common passage does not end up in one task.
    """
    place = ["hash", "doc_id", "low"]
    lines = stored(texts.mapInArrow(_winnow, "line long, hash long, doc_id long, low int, high int"), f"{folder}/lines")
    again = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    lines = stored(lines.where(may_hold(again)(F.col("line"))), f"{folder}/shared-lines")
    first = stored(_first_places(lines, "line", "hash"), f"{folder}/stretches")
    whole = lines.join(first, place, "left_anti")
    varied = first.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    asked = first.where(may_hold(varied)(F.col("line"))).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))
    asked = stored(asked, f"{folder}/asked")
    some = texts.where(may_hold(asked.select("doc_id"))(F.col("doc_id"))).join(asked.hint("shuffle_hash"), "doc_id")
    windows = stored(some.mapInArrow(_windows, "hash long, doc_id long, low int, high int"), f"{folder}/windows")
    single = windows.join(_first_places(windows, "hash"), place, "left_anti")
    every = whole.select("doc_id", "low", "high").unionByName(single.select("doc_id", "low", "high"))
    return stored(every.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("repeats")), f"{folder}/by-document")


def remove_repeated_runs(documents: DataFrame) -> DataFrame:
    """Delete runs of 50 or more words that an earlier document, or the same one, has too.

    Documents come in the order of ``doc_id``. All rows and columns come back, with the runs
    taken out of ``text`` and their number of words in ``removed_words`` (which replaces a
    column of that name). The white space after a deleted run goes with it; all else stays as
    it was. Capitals A-Z and white space do not matter when words are compared. A text that
    only repeats others becomes empty; null texts stay null. Rows without ``doc_id`` are left
    alone, and rows that repeat a ``doc_id`` are not compared with each other.
    """
    folder = new_folder(documents.sparkSession, "repeated-runs")
    documents = documents.withColumn("removed_words", F.lit(0).cast("long"))
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    owner, runs = unused_name(documents, "repeating_id"), unused_name(documents, "repeats")
    repeats = find_repeats(texts, folder).withColumnsRenamed({"doc_id": owner, "repeats": runs})
    touched = F.coalesce(may_hold(repeats.select(owner))(F.coalesce("doc_id", F.lit(0))), F.lit(False)) & F.col("text").isNotNull()
    some = documents.where(touched).join(repeats.hint("shuffle_hash"), F.col("doc_id") == F.col(owner), "left").drop(owner)
    some = some.withColumn(runs, F.coalesce(runs, F.array().cast(repeats.schema[runs].dataType)))
    return documents.where(~touched).unionByName(some.mapInArrow(_delete(runs), documents.schema))
