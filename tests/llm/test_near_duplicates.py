import random
import re

import numpy as np
import pyarrow as pa

from ledgerline.llm.near_duplicates import near_duplicates, signatures
from ledgerline.llm.words import shingle_sets, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def shingles(text):
    found = words(text)
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    """Smallest id reachable over all pairs of similar sets."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    low = min(group[a], group[b])
                    if group[a] != low or group[b] != low:
                        group[a] = group[b] = low
                        changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_corpus():
    """Random words, with chains of edited copies around the threshold and odd texts."""
    draw = random.Random(7)
    rows = []
    for _ in range(12):
        text = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 80, 300]))]
        for _ in range(9):
            rows.append(" ".join(text))
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = f"x{draw.randrange(5000)}"
    rows += [None, "", " \n\t", "one", "One", "one two", "a\x0bb\x0cc d", "É é", "é é", "long " * 40000, "long " * 3]
    ids = list(range(5, 5 + len(rows)))
    draw.shuffle(ids)
    return list(zip(ids, rows, strict=True))


def test_groups_equal_brute_force(spark):
    rows = made_up_corpus()
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, component long, band long")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table).collect()}
    assert found == brute_force(rows)


def test_clusters_cut_into_blocks_give_the_same_groups(spark, monkeypatch):
    rows = made_up_corpus()
    monkeypatch.setattr("ledgerline.llm.near_duplicates.BLOCK_SHINGLES", 500)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table).collect()}
    assert found == brute_force(rows)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


def test_signatures_estimate_similarity():
    left = " ".join(f"w{k}" for k in range(1000))
    right = " ".join(f"w{k}" for k in range(200, 1200))
    sets, edges = shingle_sets(split_words(pa.array([left, right])), 5)
    a, b = signatures(sets, edges)
    assert abs(np.mean(a == b) - 796 / 1196) < 0.15


def test_ids_that_repeat_with_other_texts(spark):
    texts = [" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab"]
    rows = [(5, texts[0]), (5, texts[1]), (7, texts[0] + " more"), (8, texts[1] + " more"), (9, "another text of its own")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_signatures_do_not_depend_on_where_a_long_text_is_cut(monkeypatch):
    sets, edges = shingle_sets(split_words(pa.array([" ".join(f"w{k}" for k in range(3000))])), 5)
    whole = signatures(sets, edges)
    monkeypatch.setattr("ledgerline.llm.near_duplicates._CHUNK", 100)
    assert (signatures(sets, edges) == whole).all()
