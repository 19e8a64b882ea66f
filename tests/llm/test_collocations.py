import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm.collocations import Summary, collocations


def by_hand(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = [word for word in re.split("[ \t]+", piece) if word]
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, count in found.items():
        often = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            longer = [n for other, n in often.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, cut = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    return sorted(result)


def test_collocations_equal_brute_force(spark):
    draw = random.Random(1)
    words = ["New", "york", "CITY", "the", "of", "is", "red", "Été", "a-b", "so"]
    rows = []
    for k in range(400):
        text = [draw.choice(words) for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            text[len(text) // 2 : len(text) // 2] = ["new", "York", "city"]
        rows.append((draw.choice(["en", "de", None]), draw.choice([" ", "  ", "\t"]).join(text) + draw.choice(["", ". The end", "\nof; the"]), k))
    rows += [("en", None, 0), (None, "", 0), ("fr", " \t", 0), ("en", "very " * 60_000, 0), rows[0]]
    documents = spark.createDataFrame(rows, "lang string, text string, n long")
    for least, top in ((10, 2000), (3, 5)):
        found = sorted(tuple(row) for row in collocations(documents, least, top=top).collect())
        assert found == by_hand([row[:2] for row in rows], least, top)
    assert collocations(documents.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(2)
    for threshold in (5, 20, 100):
        keys = np.minimum(draw.zipf(1.3, 20_000), 5_000).astype(np.uint64)
        summary = Summary(len(keys) // threshold + 1)
        for part in np.array_split(keys, 13):
            summary.merge(part, np.ones(len(part), np.int64))
        value, count = np.unique(keys, return_counts=True)
        assert set(value[count >= threshold]) <= set(summary.at_least(threshold))
        assert len(summary.keys) <= summary.capacity and summary.lost < threshold
