import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.bpe import Encoder, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def made_up_texts():
    draw = random.Random(3)
    letters = ["th", "er", "on", "ing", "é", "ß", "ñ", "tion", " ", " ", "\n", "  ", "'s", "12", "!", "…", "日本", "🙂", "Q", "\t", "\x1c", "\x85", "　", "á"]
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(200))) for _ in range(300)]
    return [*texts, "", " ", "a <|endoftext|> b <|endoftext|>", "<|endoftext|>", "<|endof", "a" * 5000, " " * 300 + "x", "=" * 100, "don't I'll we'VE", "\x00\x7f"]


def test_ids_equal_the_library(library):
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = made_up_texts()
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_documents(spark, library):
    texts = [*made_up_texts()[:20], None, "word " * 30000]
    rows = [(k if k else None, t, 1) for k, t in enumerate(texts)] + [(1, texts[1], 1)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids long"), VOCABULARY).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for number, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = by_id[number]
        assert row.n_tokens == len(ids) and row.decoded == (text or "")
        assert hashlib.sha256(row.token_ids).digest() == hashlib.sha256(np.array(ids, "<u4").tobytes()).digest()


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
