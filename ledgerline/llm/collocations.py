"""Phrases whose words stand together more often than apart.

1. Misra-Gries summaries find every frequent phrase in bounded memory. Phrases are dealt to
   hash partitions. Each task sums up its own phrases per partition, and a partition's
   summaries are merged into one with more counters than its mass divided by the threshold.
   What such a summary loses is below the threshold, so each frequent phrase survives.
2. A second pass over the texts counts the survivors exactly.
3. Scores and ranks are plain SQL over the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import Words, mix, slices, split_words, text_bytes

LEAST_COUNT = 10
MOST_WORDS = 3
TOP = 2000
#: A longer phrase with this share of a phrase's occurrences stands for it.
COVERED_PERCENT = 50
#: Upper bound of the phrases, repeats included, that one partition sums up.
PARTITION_MASS = 1 << 22
#: Counters that a task holds before it hands them on.
TASK_COUNTERS = 1 << 20
#: Bits of the map that tells which phrases did not survive: 8 MB at any size of the corpus.
FILTER_BITS = 1 << 26
SLICE_BYTES = 1 << 21
_FACTOR = np.uint64(0xD1342543DE82EF95)
_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORD_BYTES = ~_PIECE_ENDS & ~np.isin(np.arange(256), list(b" \t"))


def phrase_hashes(part: pa.RecordBatch, most_words: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, int]]:
    """For each phrase length: the words, the first word of every phrase, hashes and length.

    Phrases do not go beyond a piece of text. Hashes take in the language.
    """
    text = part.column("text")
    words = split_words(text, _WORD_BYTES)
    piece = np.cumsum(_PIECE_ENDS[text_bytes(text)[0]])[words.places] if len(words) else np.zeros(0, np.int64)
    owner = words.text_of_word()
    single = words.hashes()
    value = part.column("lang_hash").to_numpy().view(np.uint64)[owner]
    for size in range(1, most_words + 1):
        n = max(0, len(single) - size + 1)
        value = mix(value[:n] * _FACTOR + single[size - 1 :])
        last = slice(size - 1, size - 1 + n)
        whole = np.flatnonzero((piece[:n] == piece[last]) & (owner[:n] == owner[last]))
        yield words, whole, value[whole], size


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries summary: counters of the heaviest keys, each at most ``lost`` too low.

    ``lost`` stays below the mass divided by the number of counters, however summaries are
    merged, because each unit of it takes one from more than ``capacity`` counters.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(keys) > self.capacity:
            least = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lost += least
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts = keys, counts

    def at_least(self, threshold: int) -> np.ndarray:
        """All keys that may have occurred ``threshold`` times."""
        return self.keys[self.counts + self.lost >= threshold]


def _partial(partitions: int, most_words: int) -> Callable:
    """Each task's counters, cut by hash partition."""

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        keys, counts = summed(keys, counts)
        # The upper half of a key, scaled, is its partition, so keys in order are cut in runs.
        partition = ((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, partition[1:] != partition[:-1])) if len(keys) else np.zeros(0, np.int64)
        ends = np.append(first[1:], len(keys))
        blobs = [[x[a:b].tobytes() for a, b in zip(first, ends, strict=True)] for x in (keys, counts.astype(np.uint32))]
        columns = [pa.array(partition[first].astype(np.int64)), *(pa.array(x, pa.binary()) for x in blobs)]
        return pa.RecordBatch.from_arrays(columns, ["partition", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                keys = np.concatenate([value for _, _, value, _ in phrase_hashes(part, most_words)])
                held.append(summed(keys, np.ones(len(keys), np.int64)))
                size += len(held[-1][0])
                if size > TASK_COUNTERS:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return run


def _merged(threshold: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        # The bytes are read where they are; only the numbers are put together.
        keys, counts = (
            np.concatenate([text_bytes(chunk)[0].view(kind) for chunk in table.column(name).chunks])
            for name, kind in (("keys", np.uint64), ("counts", np.uint32))
        )
        summary = Summary(int(counts.sum(dtype=np.int64)) // threshold + 1)
        step = max(summary.capacity, TASK_COUNTERS)
        for at in range(0, len(keys), step):
            summary.merge(keys[at : at + step], counts[at : at + step].astype(np.int64))
        return pa.table({"phrase_hash": pa.array(summary.at_least(threshold).view(np.int64))})

    return run


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """Bits of the hashes that are there, one out of ``FILTER_BITS`` for each."""
    place = F.shiftrightunsigned("phrase_hash", 64 - FILTER_BITS.bit_length() + 1) + 1
    placed = hashes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("place"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in placed.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).toLocalIterator():
        bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_strings(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that begin with the words ``first``, joined by spaces."""
    word = (first[:, None] + np.arange(size)).ravel()
    length = words.starts[word + 1] - words.starts[word]
    ends = np.cumsum(length + 1)
    body = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    body[np.repeat(ends - length - 1, length) + step] = words.data[np.repeat(words.starts[word], length) + step]
    # Each phrase still ends with a space, which is cut off.
    offsets = np.append(0, ends[size - 1 :: size]).astype(np.int32)
    return pa.compute.binary_slice(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(body)]), 0, -1)


def _count_survivors(bits: Callable[[], np.ndarray], most_words: int) -> Callable:
    """Occurrences of the phrases that the bit map lets pass, and under ``words`` 0 of all words."""
    names = ["lang", "words", "phrase", "n"]

    def counted(held: list[tuple]) -> pa.RecordBatch:
        keys = np.concatenate([x[0] for x in held])
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(which, np.concatenate([x[1] for x in held]), len(first)).astype(np.int64)
        lang, size, phrase = (pa.concat_arrays([x[k] for x in held]).take(pa.array(first)) for k in (2, 3, 4))
        return pa.RecordBatch.from_arrays([lang, size, phrase.cast(pa.string()), pa.array(total)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = bits()
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                for words, first, value, size in phrase_hashes(part, most_words):
                    if size == 1:
                        n = pa.array(np.diff(words.bounds))
                        none = pa.array(np.zeros(part.num_rows, np.int32))
                        yield pa.RecordBatch.from_arrays([part.column("lang"), none, pa.array([""] * part.num_rows), n], names)
                    place = (value >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)
                    passes = (there[place >> 3] >> (place & 7)) & 1 == 1
                    value, at, count = np.unique(value[passes], return_index=True, return_counts=True)
                    first = first[passes][at]
                    lang = part.column("lang").take(pa.array(words.text_of_word()[first]))
                    sizes = pa.array(np.full(len(first), size, np.int32))
                    held.append((value, count, lang, sizes, phrase_strings(words, first, size)))
                    rows += len(value)
                if rows > TASK_COUNTERS // 2:
                    yield counted(held)
                    held, rows = [], 0
        if held:
            yield counted(held)

    return run


def frequent_phrases(texts: DataFrame, least_count: int, most_words: int) -> DataFrame:
    """Exact counts of all phrases with up to ``most_words`` words that occur ``least_count``
    times or more in a language: ``lang``, ``words``, ``phrase``, ``n``. The row with 0 words
    holds the number of all words."""
    spark = texts.sparkSession
    folder = new_folder(spark, "collocations")
    texts = texts.withColumn("lang_hash", F.xxhash64("lang"))
    # A word takes two bytes at least with the space after it, and begins a phrase of each length.
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    partitions = max(1, most_words * size // 2 // PARTITION_MASS + 1)
    partial = texts.mapInArrow(_partial(partitions, most_words), "partition long, keys binary, counts binary")
    alive = partial.groupBy("partition").applyInArrow(_merged(least_count), "phrase_hash long")
    shared = spark.sparkContext.broadcast(_bit_map(stored(alive, f"{folder}/survivors")))
    counted = texts.mapInArrow(_count_survivors(lambda: shared.value, most_words), "lang string, words int, phrase string, n long")
    counted = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= least_count) | (F.col("words") == 0)), f"{folder}/frequent")


def _first_of_each(df: DataFrame, key: str, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each key with their ``rank``. Rows are dealt to several tasks
    first, so that a key with most of the rows does not end up in one."""
    some = F.pmod(F.xxhash64("phrase"), F.lit(64))
    early = df.withColumn("rank", F.row_number().over(Window.partitionBy(key, some).orderBy(*order))).where(F.col("rank") <= top)
    return early.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= top)


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, top: int = TOP) -> DataFrame:
    """The strongest collocations of each language: phrases of 2 to ``most_words`` words.

    Words are separated by spaces and tabs, and phrases end at line breaks and ``.,;:!?``.
    A-Z are lower-cased. For a phrase with ``a`` occurrences, overlapping ones included, each cut
    in two parts with ``l`` and ``r`` occurrences gives the score ``1000000 * a * a / (l * r)``,
    rounded down. The lowest one counts, of equal ones that after the fewest words. Phrases
    with fewer than ``least_count`` occurrences do not count, and a phrase is dropped if a
    longer one contains it and has at least half as many occurrences.

    The result has the first ``top`` phrases per ``lang`` by score, occurrences (both descending)
    and bytes: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``. A null ``lang`` counts as ``und``. Null and empty texts add nothing, repeated rows
    count each time, and other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = documents.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    frequent = frequent_phrases(texts, least_count, most_words)
    phrases = frequent.where("words > 0").select("lang", "phrase", "n")
    word = F.split("phrase", " ")
    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def joined(first: Column, count: Column) -> Column:
        return F.array_join(F.slice(word, first, count), " ")

    size = F.col("words")
    cuts = F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("left"), joined(k + 1, size - k).alias("right")),
    )
    cut = candidates.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals hold these products exactly, and div neither rounds up nor loses digits.
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda count: F.transform(F.sequence(F.lit(1), size - count + 1), lambda first: joined(first, count)),
        )
    )
    longer = candidates.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = lowest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {COVERED_PERCENT} * a"))
    ranked = alone.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    first = _first_of_each(ranked, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    words = frequent.where("words = 0").select("lang", F.col("n"))
    return first.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
