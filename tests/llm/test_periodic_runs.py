import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.periodic_runs import WaveletMatrix, periodic_runs, runs_in_texts
from ledgerline.llm.words import split_words


def all_runs(words):
    """Every period is tried on its own, smallest first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            length = last - first + period
            if last > first and length >= max(6, 4 * period):
                found.setdefault((first, length), period)
            first = max(last, first + 1)
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda run: (run[0], run[2]))


def made_up(draw):
    letters = "abcdefg"[: draw.choice([1, 2, 3, 6])]
    words = [draw.choice(letters) for _ in range(draw.randrange(40))]
    phrase = [draw.choice(letters) for _ in range(draw.randrange(1, 9))]
    middle = len(words) // 2
    return words[:middle] + (phrase * 9)[: draw.randrange(60)] + words[middle:]


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        texts = [made_up(draw) for _ in range(draw.randrange(1, 5))]
        words = split_words(pa.array([" ".join(text) for text in texts]), lower=False)
        text, start, length, period = runs_in_texts(words)
        found = [(t, s - words.bounds[t], n, p) for t, s, n, p in zip(text, start, length, period, strict=True)]
        assert found == [(t, *run) for t, words in enumerate(texts) for run in all_runs(words)]


def test_wavelet_matrix_equals_sorted_parts():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 50, 200)
    matrix = WaveletMatrix(values)
    for _ in range(200):
        low, high = np.sort(draw.choice(201, 2, replace=False))
        than, rank = draw.integers(0, 50), draw.integers(0, high - low)
        part, ask = np.sort(values[low:high]), [np.array([x]) for x in (low, high)]
        assert matrix.smaller(*ask, np.array([than]))[0] == np.sum(part < than)
        assert matrix.ranked(*ask, np.array([rank]))[0] == part[rank]


def test_rows_of_a_table(spark):
    texts = {
        1: "buy now  buy now\tbuy now buy\nnow please",
        2: "no No no No no no",
        3: "",
        4: None,
        5: " \n ",
        6: "ha " * 50_000 + "end",
        7: "a b c d " * 2 + "a b c d",
    }
    rows = [(k, text, "x") for k, text in texts.items()] + [(1, texts[1], "y"), (None, "la la la la la la", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(documents).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: (row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in found}
    assert by_id[1] == (9, [(0, 8, 2)], "buy now please")
    assert by_id[2] == (6, [], "no No no No no no")
    assert by_id[3] == by_id[4] == by_id[5] == (0, [], "")
    assert by_id[6] == (50_001, [(0, 50_000, 1)], "ha end")
    assert by_id[7] == (12, [], "a b c d a b c d a b c d")
    assert by_id[None] == (6, [(0, 6, 1)], "la")
    assert periodic_runs(documents.limit(0)).count() == 0
