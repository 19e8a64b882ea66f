import random

import numpy as np

from ledgerline.llm.toxicity import REJECTED_FROM, fit_toxicity, score_toxicity, segments


def all_maximal(scores):
    """Best segment first, then the same to its left and right (ties: none in the data)."""
    best = max(((sum(scores[a : b + 1]), a, b) for a in range(len(scores)) for b in range(a, len(scores))), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    total, a, b = best
    right = [(x + b + 1, y + b + 1, s) for x, y, s in all_maximal(scores[b + 1 :])]
    return [*all_maximal(scores[:a]), (a, b, total), *right]


def test_segments_equal_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.uniform(0.1, 3) if draw.random() < 0.3 else -0.9 for _ in range(draw.randrange(30))]
        found = segments(np.array(scores), drift=0.9)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in all_maximal(scores)]


def made_up(draw, toxic):
    words = [draw.choice(["ban", "lor", "mit", "sev", "tun"]) + draw.choice(["ada", "eko", "iru"]) for _ in range(draw.randrange(20, 300))]
    for _ in range(draw.randrange(2, 8) if toxic else 0):
        words[draw.randrange(len(words))] = "grobble" + draw.choice(["", "st", "ning", "ly", "ed"])  # an invented insult
    return " ".join(words)


def test_segments_of_a_very_long_text_with_scattered_words():
    # Each word alone is a segment here, and each starts lower than all before it.
    scores = np.full(2_000_000, -1.0)
    scores[::10] = 1.0
    assert len(segments(scores, drift=0.5)) == 200_000


def test_held_out_accuracy_and_odd_texts(spark):
    draw = random.Random(2)
    rows = [(k, made_up(draw, k % 5 == 0)) for k in range(1500)]
    odd = [(None, None), (9001, ""), (9002, "grobblekin " * 20000), (9003, "... !!"), (0, rows[0][1])]
    documents = spark.createDataFrame([(i, t, 3) for i, t in rows + odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= REJECTED_FROM) == (r.doc_id % 5 == 0) for r in found if r.doc_id is not None and 1000 <= r.doc_id < 1500]
    assert np.mean(right) > 0.98
    scores = {r.doc_id: r for r in found}
    assert scores[9002].score >= REJECTED_FROM and scores[9002].passages and scores[9001].score < REJECTED_FROM


def test_a_second_copy_of_a_passage_is_found_too(spark):
    draw = random.Random(3)
    rows = [(k, made_up(draw, k % 5 == 0)) for k in range(1000)]
    insults = "grobble grobblest grobbling grobblely grobbleed grobblening"  # invented
    clean = " ".join(made_up(draw, False) for _ in range(3))
    rows.append((5000, f"{insults} {clean} {insults}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)], "doc_id long, toxic int")
    found = score_toxicity(documents, fit_toxicity(documents, labels)).where("doc_id = 5000").first().passages
    last = len(rows[-1][1].split()) - 1
    assert [(p.first_word, p.last_word) for p in found] == [(0, 5), (last - 5, last)]


def test_no_documents_or_labels(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(documents, fit_toxicity(documents, none)).first().score < REJECTED_FROM
    assert score_toxicity(documents.limit(0), fit_toxicity(documents.limit(0), none)).count() == 0
