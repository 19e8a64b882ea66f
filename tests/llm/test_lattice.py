import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerline.llm.lattice import Pieces, score_documents, word_log_probabilities

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 7) = 2"


def every_segmentation(word, score):
    """Sum over all ways to cut the word, by trying each."""
    if not word:
        return 1.0
    return sum(score[word[:k]] * every_segmentation(word[k:], score) for k in range(1, len(word) + 1) if word[:k] in score)


def test_forward_sum_equals_every_segmentation():
    score = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.05, b"aba": 0.15, b"bb": 0.2}
    words = [b"a", b"abab", b"bbabaab", b"abbabbaba"]
    pieces = Pieces(list(score), np.log(list(score.values())))
    found, expected = word_log_probabilities(pa.array(words, pa.binary()), pieces, np.array([1, 0, 0, 0]))
    assert np.allclose(np.exp(found), [every_segmentation(w, score) for w in words])
    assert np.allclose(expected, [1, 0, 0, 0, 0, 0])


def made_up_rows():
    texts = [f"the {k % 13} cat{k % 7} sat on The\x0bmat{k % 5}, {'again ' * (k % 4)}" for k in range(300)]
    french = [f"le chat{k % 9} sur la table{k % 4} é\u00a0É" for k in range(200)]
    rows = [(k, t, "en") for k, t in enumerate(texts)] + [(1000 + k, t, "fr") for k, t in enumerate(french)]
    return [*rows, (5000, None, "en"), (5001, "", None), (5002, " \n", "xx"), (5003, "z" * 50_000, "en"), (5004, "w " * 50_000, "en")]


def test_counts_and_base_score(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.lattice.BLOCK_BYTES", 20_000)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, block int, word int")
    found = {r.doc_id: r for r in score_documents(table, HELD_OUT, VOCABULARY).collect()}
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t, _ in rows}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    every = sum(count.values())
    assert len(found) == len(rows)
    for i, words in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[i], len(words), every)
        assert row.n_known == sum(count[w] > 0 for w in words)
        base = sum(math.log10((count[w] + 1) / (every + len(count) + 1)) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    likely = [r for r in found.values() if r.held_out and r.doc_id < 5000]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found.values())
    assert sum(r.score for r in likely) > sum(r.base_score for r in likely)


def test_empty_table_and_no_training_documents(spark):
    schema = "doc_id long, text string, lang string"
    assert score_documents(spark.createDataFrame([], schema), "true", VOCABULARY).count() == 0
    row = score_documents(spark.createDataFrame([(None, "a b", None)], schema), "true", VOCABULARY).first()
    assert row.doc_id is None and row.n_tokens == 3 and row.n_known == 0 and math.isfinite(row.score)
