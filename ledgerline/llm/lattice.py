"""Document likelihood under a unigram model over subwords, summed over all segmentations.

The pieces come from an existing vocabulary; their order in the file gives the first
scores. A word can be cut into pieces in many ways, which form a lattice. The forward
recursion adds up the probabilities of all its paths in log space. Expectation maximisation
over all training words fits the piece scores. A training word is a piece of its own too,
with its discounted frequency as score; the discount is what the lattice shares out.

Languages use different words, so each one that is common among the training documents has
scores of its own. A document's probability is the sum over all of them: its own language
is not looked at.

A word's counts and probabilities are the same wherever it occurs. Documents are dealt into
blocks, words are counted once per block and looked up once per block, and only these
dictionaries travel between tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import WHITE_SPACE, SpanHasher, slices, span_hashes, split_words

#: Passes over all training words that fit the piece scores.
PASSES = 2
#: Taken off the count of every training word and given to the lattice.
DISCOUNT = 0.7
#: Least share of the training documents for which a language has its own scores.
COMMON_SHARE = 0.05
#: Bytes of text in a block of documents.
BLOCK_BYTES = 28 << 20
BYTES_AT_ONCE = 1 << 18
_SLOT_BITS = 21


class PieceTable:
    """Numbers of the pieces by the hash of their bytes. Only the hashes are sent to tasks."""

    def __init__(self, keys: np.ndarray):
        # Two pieces per slot; where three would meet, the table is made larger.
        self.keys, bits = keys, _SLOT_BITS
        while True:
            slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            place = np.arange(len(keys)) - np.searchsorted(slot[order], slot[order])
            if place.max() < 2:
                break
            bits += 1
        self.shift = np.uint64(64 - bits)
        self.table = np.full((1 << bits, 2), -1, np.int32)
        self.table[slot[order], place] = order

    def __reduce__(self):
        return PieceTable, (self.keys,)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        found = self.table[(hashes >> self.shift).astype(np.int64)]
        right = (found >= 0) & (self.keys[found] == hashes[:, None])
        return np.where(right[:, 0], found[:, 0], np.where(right[:, 1], found[:, 1], -1))


class Pieces:
    """The vocabulary with log probabilities."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p = log_p
        # Words have no capitals and no white space but the one before them.
        self.lengths = sorted({len(p) for p in pieces if p == p.lower() and not any(b in p[1:] for b in WHITE_SPACE)})
        ends = np.cumsum([len(p) for p in pieces])
        self.table = PieceTable(span_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.append(0, ends[:-1]), ends))

    def with_scores(self, log_p: np.ndarray) -> Pieces:
        """The same pieces with other log probabilities; the table is shared."""
        other = copy(self)
        other.log_p = log_p
        return other


@dataclass
class Lattice:
    """All places where pieces fit into some words.

    Position ``i`` of word ``w`` has the number ``starts[w] + w + i``. An edge leads from
    ``begin`` to ``end`` over ``piece``. Edges are sorted by how far into its word they end.
    """

    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, pieces: Pieces, data: np.ndarray, starts: np.ndarray) -> Lattice:
        size = np.diff(starts)
        word = np.repeat(np.arange(len(size)), size)
        into = np.arange(len(data)) - starts[:-1][word]
        left, hashes, found = size[word] - into, SpanHasher(data), []
        for length in pieces.lengths:
            at = np.flatnonzero(left >= length)
            if not len(at):
                break
            piece = pieces.table.find(hashes(at, length))
            at, piece = at[piece >= 0], piece[piece >= 0]
            found.append((at + word[at], at + word[at] + length, piece, into[at] + length))
        begin, end, piece, step = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4
        order = np.lexsort((end, step))
        positions = np.arange(len(size))
        return cls(begin[order], end[order], piece[order], starts[:-1] + positions, starts[1:] + positions, step[order])

    def sums(self, log_p: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log of the summed probability of all paths to each position from its word's
        beginning, or from each position to its word's end."""
        total = np.full(int(self.last[-1]) + 1, -np.inf)
        total[self.last if backward else self.first] = 0
        source, target, step, score = self.begin, self.end, self.step, log_p[self.piece]
        if backward:
            into = self.step - (self.end - self.begin)
            order = np.lexsort((self.begin, -into))
            source, target, step, score = self.end[order], self.begin[order], -into[order], score[order]
        edges = np.flatnonzero(np.diff(step, prepend=step[:1] - 1, append=step[-1:] + 1)) if len(step) else ()
        new = np.flatnonzero(np.diff(target, prepend=-1)) if len(step) else ()
        cuts = np.searchsorted(new, edges)
        for k in range(len(edges) - 1):
            low, high, groups = edges[k], edges[k + 1], new[cuts[k] : cuts[k + 1]]
            total[target[groups]] = np.logaddexp.reduceat(total[source[low:high]] + score[low:high], groups - low)
        return total


def word_log_probabilities(words: pa.Array, pieces: Pieces | list[Pieces], counts: np.ndarray | None = None):
    """Natural log of the probability of each word, all segmentations together.

    For a list of models that share their pieces, one row for each. With ``counts`` (and one
    model), also how often each piece is expected in that many copies of the words.
    """
    models = pieces if isinstance(pieces, list) else [pieces]
    out, expected = np.zeros((len(models), len(words))), np.zeros(len(models[0].log_p))
    ends = np.cumsum(_sizes(words))
    at = 0
    while at < len(words):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES_AT_ONCE, side="right")))
        part = words.slice(at, until - at)
        starts = np.append(0, np.cumsum(_sizes(part)))
        first = np.frombuffer(part.buffers()[1], np.int32)[part.offset]
        lattice = Lattice.of(models[0], np.frombuffer(part.buffers()[2], np.uint8)[first : first + starts[-1]], starts)
        for k, model in enumerate(models):
            forward = lattice.sums(model.log_p)
            out[k, at:until] = total = forward[lattice.last]
        if counts is not None:
            word = np.searchsorted(lattice.last, lattice.end)
            share = forward[lattice.begin] + model.log_p[lattice.piece] + lattice.sums(model.log_p, backward=True)[lattice.end]
            expected += np.bincount(lattice.piece, np.exp(share - total[word]) * counts[at:until][word], len(expected))
        at = until
    out = out if isinstance(pieces, list) else out[0]
    return out if counts is None else (out, expected)


def _sizes(words: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]).astype(np.int64)


def read_pieces(vocabulary: bytes) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line, best rank first."""
    return [base64.b64decode(line.split()[0]) for line in vocabulary.splitlines() if line.strip()]


def _spaced(words: pa.Array) -> pa.Array:
    """Words with the space before them, which pieces that begin a word include."""
    size = _sizes(words)
    starts = np.append(0, np.cumsum(size + 1))
    data = np.full(starts[-1], 0x20, np.uint8)
    inner = np.ones(len(data), bool)
    inner[starts[:-1]] = False
    first = np.frombuffer(words.buffers()[1], np.int32)[words.offset]
    if size.sum():
        data[inner] = np.frombuffer(words.buffers()[2], np.uint8)[first : first + size.sum()]
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


def _count_words(classes: int):
    """Distinct words of runs of documents of one block, with their training counts by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                if not len(words):
                    continue
                text = words.text_of_word()
                block, kind = (part.column(c).to_numpy()[text] for c in ("block", "class"))
                hashes = words.hashes()
                order = np.lexsort((hashes, block))
                new = np.ones(len(order), bool)
                new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (block[order][1:] != block[order][:-1])
                at = np.flatnonzero(new)
                counts = [np.add.reduceat((kind[order] == k).astype(np.int64), at) for k in range(classes)]
                columns = [pa.array(block[order[at]]), words.strings().take(pa.array(order[at])), *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "word", *(f"n{k}" for k in range(classes))])

    return run


def _expected(pieces):
    """Expected uses of each piece by each class in the training words of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pieces.value), len(pieces.value[0].log_p)))
        for batch in batches:
            for k, own in enumerate(pieces.value):
                counts = batch.column(f"n{k}").to_numpy()
                used = np.flatnonzero(counts)
                if len(used):
                    total[k] += word_log_probabilities(_spaced(batch.column("word").take(pa.array(used))), own, counts[used])[1]
        kind, piece = np.nonzero(total)
        columns = [pa.array(kind.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(total[kind, piece])]
        yield pa.RecordBatch.from_arrays(columns, ["class", "piece", "n"])

    return run


def fit_pieces(words: DataFrame, names: list[bytes], classes: int) -> list[Pieces]:
    """Fit the piece probabilities of each class to its counted words."""
    first = -np.log(np.arange(len(names)) + 10.0)
    pieces = [Pieces(names, first - np.logaddexp.reduce(first))] * classes
    for _ in range(PASSES):
        shared = words.sparkSession.sparkContext.broadcast(pieces)
        used = words.mapInArrow(_expected(shared), "class int, piece int, n double")
        rows = used.groupBy("class", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((classes, len(names)), 0.01)
        counts[rows["class"].to_numpy(int), rows["piece"].to_numpy(int)] += rows["n"].to_numpy(float)
        pieces = [pieces[0].with_scores(np.log(c / c.sum())) for c in counts]
    return pieces


def _look_up(pieces, tokens: list[int], types: list[int]):
    """Log10 probability of each word of the dictionary in each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("word").dictionary_encode()
            place, words = runs.indices.to_numpy(), _spaced(runs.dictionary)
            lattice = word_log_probabilities(words, pieces.value)
            starts = np.frombuffer(words.buffers()[1], np.int32).astype(np.int64)[: len(words) + 1]
            keys = span_hashes(np.frombuffer(words.buffers()[2], np.uint8), starts[:-1] + 1, starts[1:])
            seen, scores = np.zeros(batch.num_rows, np.int64), []
            for k, (n, distinct) in enumerate(zip(tokens, types, strict=True)):
                counts = batch.column(f"n{k}").to_numpy()
                seen += counts
                whole = np.maximum(counts - DISCOUNT, 0) / max(n, 1)
                left = np.log(DISCOUNT * distinct / n) if distinct else 0.0
                with np.errstate(divide="ignore"):
                    scores.append(np.logaddexp(np.log(whole), left + lattice[k][place]) / np.log(10))
            columns = [batch.column("block"), pa.array(keys.view(np.int64)[place]), pa.array(seen), *map(pa.array, scores)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "key", "seen", *(f"p{k}" for k in range(len(tokens)))])

    return run


def _score(tokens: list[int], types: int, documents: list[int]):
    """Scores of one block's documents with the dictionary of its words."""
    every, ends, classes = sum(tokens), sum(documents), len(tokens)
    scale = float(every + types + (ends > 0) + 1)
    prior = np.log10((np.array(documents) + 1e-9) / (ends + classes * 1e-9))
    log_end = np.log10((np.array(documents) + 1e-9) / (np.array(tokens) + 1e-9))

    def run(texts: pa.Table, dictionary: pa.Table) -> pa.Table:
        keys = dictionary.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, seen = keys[order], dictionary.column("seen").to_numpy()[order]
        values = [seen > 0, np.log10((seen + 1) / scale), *(dictionary.column(f"p{k}").to_numpy()[order] for k in range(classes))]
        out = []
        for batch in texts.to_batches():
            for part in slices(batch):
                words = split_words(part.column("text"))
                text, at = words.text_of_word(), np.searchsorted(keys, words.hashes())
                known, base, *own = (np.bincount(text, v[at], part.num_rows) if len(at) else np.zeros(part.num_rows) for v in values)
                total = np.array(own) + (prior + log_end)[:, None]
                best = total.max(axis=0)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"),
                    "n_tokens": pa.array(np.diff(words.bounds) + 1),
                    "n_known": pa.array(np.rint(known).astype(np.int64) + (ends > 0)),
                    "train_tokens": pa.array(np.full(part.num_rows, every)),
                    "base_score": pa.array(base + np.log10((ends + 1) / scale)),
                    "score": pa.array(best + np.log10((10 ** (total - best)).sum(axis=0))),
                }
                out.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(out, OUTPUT)

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
OUTPUT = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_())]
    + [(c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")]
    + [(c, pa.float64()) for c in ("base_score", "score")]
)


def score_documents(documents: DataFrame, held_out: str, vocabulary_file: str) -> DataFrame:
    """Score every document; learn from those for which ``held_out`` (SQL over the columns
    of ``documents``) is not true.

    Tokens are the lower-cased words of a text and one end. One row per input row comes back:

    * ``n_tokens``, ``n_known`` (tokens that the training documents hold) and
      ``train_tokens`` (number of tokens in those)
    * ``base_score``: log10 probability with add-one smoothed word counts
    * ``score``: log10 probability of the text under the lattice model

    ``documents`` has ``doc_id``, ``text`` and ``lang``. ``lang`` only groups training
    documents; languages under a twentieth of them, and null, share one class.
    ``vocabulary_file`` lists the pieces, best first (base64 and rank per line). It must hold
    every single byte, so that each word has a segmentation. Null, empty and blank texts have
    only the end. ``doc_id`` may be null or repeat, and other columns are ignored. With no
    training document, the file's order alone scores the pieces.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, "rb") as file:
        names = read_pieces(file.read())
    folder = new_folder(spark, "lattice")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
    )
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    by_language = texts.where("not held_out").groupBy("lang").agg(F.count("*").alias("n"))
    train = by_language.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = by_language.where((F.col("n") >= COMMON_SHARE * train) & F.col("lang").isNotNull()).orderBy("lang").collect()
    documents_of = [r.n for r in common]
    documents_of.append(train - sum(documents_of))
    classes, blocks = len(documents_of), int(size // BLOCK_BYTES) + 1
    kind = F.lit(classes - 1)
    for k, row in enumerate(common):
        kind = F.when(F.col("lang") == row.lang, k).otherwise(kind)
    texts = texts.withColumn("class", F.when(F.col("held_out"), -1).otherwise(kind).cast("int"))
    spread = F.xxhash64("doc_id", F.octet_length("text"), F.substring("text", 1, 50))
    texts = texts.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int")).drop("lang").repartitionById(blocks, "block")

    n = [f"n{k}" for k in range(classes)]
    counted = texts.select("text", "block", "class").mapInArrow(_count_words(classes), "block int, word binary, " + ", ".join(f"{c} long" for c in n))
    by_block = counted.groupBy("block", "word").agg(*(F.sum(c).alias(c) for c in n))
    same_word = Window.partitionBy("word")
    sums = [F.sum(c).over(same_word).alias(c) for c in n]
    first = (F.col("block") == F.min("block").over(same_word)).alias("first")
    dictionary = stored(by_block.select("block", "word", *sums, first), f"{folder}/dictionary")
    trained = dictionary.where("first and " + " + ".join(n) + " > 0")
    figures = trained.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in n), *(F.count_if(F.col(c) > 0) for c in n)).first()
    tokens = [figures[1 + k] + documents_of[k] for k in range(classes)]
    pieces = spark.sparkContext.broadcast(fit_pieces(trained, names, classes))
    columns = "block int, key long, seen long, " + ", ".join(f"p{k} double" for k in range(classes))
    looked_up = dictionary.mapInArrow(_look_up(pieces, tokens, list(figures[1 + classes :])), columns)
    looked_up = looked_up.repartitionById(blocks, "block")  # one block per task, as the texts are
    score = _score(tokens, figures[0], documents_of)
    return texts.drop("class").groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(lambda a, b: score(a, b), SCORES)
