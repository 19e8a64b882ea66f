"""Toxic passages: maximum-scoring segments over word log-odds.

Every word has a score, the log-odds that it comes from a toxic document rather than a
clean one. The counts behind it are smoothed with Dirichlet priors: a word is expected to
behave like other words with the same beginning, and a beginning like any word. So forms
of a toxic word that the labels lack are found too.

One linear scan finds all maximal segments of a text whose scores add up to more than those
of their parts. How high the best segment of a clean text gets follows an extreme-value
distribution, which grows with the length of the text. It turns each segment's score into a
significance. These add up over the text, and a logistic curve makes them a probability.

Passages are searched for with the scores of all words. For the probability a repeated word is
no further evidence, so there only its first place in a text scores. Both kinds of segments
have an extreme-value distribution of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTERS, Words, mix, slices, span_hashes, split_words

#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Bytes of the word beginnings that lend their log-odds to words; a word counts whole, too.
BEGINNINGS = (4, 6)
#: Weight of a prior, as a number of documents.
PRIOR = 10.0
#: Toxic documents that must hold a word or beginning before it counts.
LEAST_SUPPORT = 3
#: Taken off every word's log-odds, so that segments end where toxic words do.
DRIFT = 0.5
#: Standard errors by which log-odds are lowered, so that rare words need clear evidence.
CAUTION = 1.5
LEAST_SCALE = 0.5
REJECTED_FROM = 0.3


def word_keys(words: Words) -> list[np.ndarray]:
    """Hashes of each word's beginnings and of the whole word, from short to long."""
    begin, end = words.starts[:-1], words.starts[1:]
    keys = [span_hashes(words.data, begin, np.minimum(begin + n, end)) for n in BEGINNINGS] + [span_hashes(words.data, begin, end)]
    return [mix(k + np.uint64(level)) for level, k in enumerate(keys)]


def segments(scores: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first word, last word and score.

    Words without a positive score all count ``-drift``. A segment is grown backwards over
    earlier ones as long as that raises its score. Each one knows the nearest earlier segment
    that starts lower, so what a search has passed over is not looked at again.
    """
    # First word, last word, sum of all before it, sum up to its end, and where a lower start is.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place in np.flatnonzero(scores > 0).tolist():
        total -= drift * (place - at)
        at = place + 1
        first, last, before, total = place, place, total, total + float(scores[place])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, last, before, total, k))
    return [(a, b, up - low) for a, b, low, up, _ in found]


def segments_by_text(words: Words, scores: np.ndarray) -> list[list[tuple[int, int, float]]]:
    return [segments(scores[a:b]) if b > a else [] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def first_places(words: Words, scores: np.ndarray) -> np.ndarray:
    """Scores in which each toxic word counts at its first place in a text only."""
    high = np.flatnonzero(scores > 0)
    whole = span_hashes(words.data, words.starts[high], words.starts[high + 1])
    _, first = np.unique(mix(whole + words.text_of_word()[high].astype(np.uint64)), return_index=True)
    scores = scores.copy()
    scores[np.delete(high, first)] = -DRIFT
    return scores


@dataclass
class BestSegments:
    """Distribution of the best segment's score in clean texts."""

    scale: float = 1.0
    place: float = 0.0
    growth: float = 0.0

    def significance(self, score: float, length: int) -> float:
        """How far a segment exceeds the best one expected in a clean text of that length,
        in units of the distribution's scale."""
        return max(0.0, (score - self.place - self.growth * np.log(max(length, 1))) / self.scale)


@dataclass
class Toxicity:
    """A fitted model: word scores by key, distributions of the best segments (with all words,
    and with first places only) and logistic curve."""

    keys: np.ndarray
    scores: np.ndarray
    every: BestSegments = field(default_factory=BestSegments)
    first: BestSegments = field(default_factory=BestSegments)
    slope: float = 0.0
    offset: float = 0.0

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word, taken from its longest part that the model knows."""
        out = np.full(len(words), -DRIFT)
        if len(self.keys):
            for keys in word_keys(words):
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[at] == keys
                out[known] = self.scores[at[known]] - DRIFT
        return out

    def probability(self, significance: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * significance, -500, 500))))


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), LETTERS)
            text, toxic = words.text_of_word(), part.column("toxic").to_numpy()
            keys = word_keys(words)
            for level, own in enumerate(keys):
                order = np.lexsort((own, text))
                new = np.ones(len(order), bool)
                new[1:] = (own[order][1:] != own[order][:-1]) | (text[order][1:] != text[order][:-1])
                at = order[new]
                above = keys[level - 1][at] if level else np.zeros(len(at), np.uint64)
                columns = [np.full(len(at), level, np.int32), own[at].view(np.int64), above.view(np.int64), toxic[text[at]].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["level", "key", "above", "toxic"])


def _extreme_values(best: np.ndarray, length: np.ndarray) -> tuple[float, float, float]:
    """Scale, place and growth of a Gumbel distribution whose place moves with log(length)."""
    log_length = np.log(length)
    spread = np.var(log_length)
    growth = max(0.0, float(np.cov(best, log_length, bias=True)[0, 1] / spread)) if spread > 0 else 0.0
    rest = best - growth * log_length
    middle, high = np.quantile(rest, [0.5, 0.95])
    scale = max(LEAST_SCALE, float(high - middle) / (np.log(np.log(2)) - np.log(-np.log(0.95))))
    return scale, float(middle + np.log(np.log(2)) * scale), growth


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with a slight pull toward zero."""
    design, weight = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        weight += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * weight), -2, 2)
    return float(weight[0]), float(weight[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Toxicity:
    """Fit the model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents``.

    At most ``TRAINING_DOCUMENTS`` labels are used, so what reaches the driver is bounded.
    Null labels and ids are ignored. Of contradicting labels the larger one counts.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    chosen = chosen.agg((F.max("toxic") > 0).cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    training = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counted = training.mapInArrow(_count_keys, "level int, key long, above long, toxic int").groupBy("level", "key", "above")
    counted = counted.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    n, bad = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad or bad == n:
        return Toxicity(np.zeros(0, np.uint64), np.zeros(0), offset=float(np.log((bad + 0.01) / (n - bad + 0.01))) if n else -5.0)
    every = counted.where(F.col("level") == len(BEGINNINGS)).agg(F.sum("n"), F.sum("bad")).first()
    if not every[1] or every[1] == every[0]:
        return Toxicity(np.zeros(0, np.uint64), np.zeros(0), offset=float(np.log(bad / (n - bad))))
    share, rate, scores = every[1] / every[0], {}, {}
    for row in counted.where(F.col("bad") >= LEAST_SUPPORT).orderBy("level").toPandas().itertuples():
        toxic = row.bad + PRIOR * rate.get(row.above, share)
        clean = row.n + PRIOR - toxic
        rate[row.key] = toxic / (toxic + clean)
        scores[row.key] = np.log(toxic / clean) - np.log(share / (1 - share)) - CAUTION * np.sqrt(1 / max(toxic, 1) + 1 / max(clean, 1))
    keys = np.array(list(scores), np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = Toxicity(keys[order], np.array(list(scores.values()))[order])

    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LETTERS)
                every = shared.value.word_scores(words)
                best = [max((s for _, _, s in x), default=0.0) for x in segments_by_text(words, every)]
                found = [[s for _, _, s in x] for x in segments_by_text(words, first_places(words, every))]
                columns = [pa.array(best, pa.float64()), pa.array(found, pa.list_(pa.float64())), pa.array(np.diff(words.bounds)), part.column("toxic")]
                yield pa.RecordBatch.from_arrays(columns, ["best", "scores", "length", "toxic"])

    rows = training.mapInArrow(scan, "best double, scores array<double>, length long, toxic int").toPandas()
    length, toxic = np.maximum(rows["length"].to_numpy(float), 1), rows["toxic"].to_numpy(float)
    best = np.array([max(x, default=0.0) for x in rows["scores"]])
    model.every = BestSegments(*_extreme_values(rows["best"].to_numpy(float)[toxic == 0], length[toxic == 0]))
    model.first = BestSegments(*_extreme_values(best[toxic == 0], length[toxic == 0]))
    summed = np.array([sum(model.first.significance(s, n) for s in x) for x, n in zip(rows["scores"], length, strict=True)])
    model.slope, model.offset = _logistic(np.log1p(summed), toxic)
    return model


def probabilities(model: Toxicity, words: Words, scores: np.ndarray) -> list[float]:
    """Probability that each text is toxic, given the scores of its words."""
    found = zip(segments_by_text(words, first_places(words, scores)), np.diff(words.bounds).tolist(), strict=True)
    return [model.probability(np.log1p(sum(model.first.significance(s, length) for *_, s in own))) for own, length in found]


def passages(model: Toxicity, words: Words, scores: np.ndarray) -> list[list[tuple[int, int, float]]]:
    """Significant segments of each text, as first word, last word and significance."""
    found = zip(segments_by_text(words, scores), np.diff(words.bounds).tolist(), strict=True)
    judged = [[(a, b, model.every.significance(s, length)) for a, b, s in own] for own, length in found]
    return [[x for x in own if x[2] > 0] for own in judged]


def score_toxicity(documents: DataFrame, model: Toxicity) -> DataFrame:
    """Probability that each document is toxic, and its significant passages.

    One row per input row: ``doc_id``, ``score`` (0 to 1) and ``passages`` (for each segment
    beyond what clean texts of that length reach: number of its first and last word from 0,
    and its significance). Words are runs of letters and digits. Only ``text`` affects the
    score; null and empty texts get that of a text without passages. ``doc_id`` may be null
    or repeat, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("significance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LETTERS)
                scores = model.word_scores(words)
                found = [[{"first_word": a, "last_word": b, "significance": s} for a, b, s in x] for x in passages(model, words, scores)]
                columns = [part.column("doc_id"), pa.array(probabilities(model, words, scores), pa.float64()), pa.array(found, pa.list_(passage))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, significance: double>>")


def with_toxicity(documents: DataFrame, model: Toxicity, column: str) -> DataFrame:
    """All rows and columns of ``documents``, with the probability of being toxic in ``column``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        every = (split_words(part.column("text"), LETTERS) for part in slices(batch))
        out = [p for words in every for p in probabilities(shared.value, words, shared.value.word_scores(words))]
        return pd.Series(out, dtype=float)

    return documents.withColumn(column, probability(F.coalesce(F.col("text").cast("string"), F.lit(""))))
