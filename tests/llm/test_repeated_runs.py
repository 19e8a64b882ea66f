import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.membership import may_hold
from ledgerline.llm.repeated_runs import LEAST_WORDS, LINE_WORDS, fingerprints, remove_repeated_runs


def fresh(draw, count):
    return [f"w{draw.randrange(10**9)}" for _ in range(count)]


def test_passages_are_cut_out_at_their_ends(spark):
    draw = random.Random(4)
    passages = [fresh(draw, n) for n in (50, 51, 77, 400)]
    short = fresh(draw, 40)
    rows, expected = [], []
    for k in range(60):
        head, tail, passage = fresh(draw, draw.randrange(90)), fresh(draw, draw.randrange(1, 90)), passages[k % 4]
        joined = (" " if k % 3 else "\n\t").join(passage).title()
        rows.append((k, f"{' '.join(head)} {joined}  {' '.join(tail)} {' '.join(short)}"))
        expected.append((k, rows[-1][1] if k < 4 else f"{' '.join(head)} {' '.join(tail)} {' '.join(short)}", 0 if k < 4 else len(passage)))
    rows += [(100, None), (101, ""), (102, " ".join(passages[3])), (None, " ".join(passages[3])), (103, "É " * 30000)]
    expected += [(100, None, 0), (101, "", 0), (102, "", 400), (None, " ".join(passages[3]), 0)]
    table = spark.createDataFrame([(i, t, 5, 1) for i, t in rows], "doc_id long, text string, place int, removed_words int")
    found = remove_repeated_runs(table)
    assert found.columns == table.columns
    got = {r.doc_id: (r.doc_id, r.text, r.removed_words) for r in found.collect()}
    assert len(got) == len(rows)
    for row in expected:
        assert got[row[0]] == row
    assert got[103][2] > 29000  # repeats itself


def removed(spark, texts):
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    return [r.removed_words for r in remove_repeated_runs(table).orderBy("doc_id").collect()]


def test_short_quotes_before_full_copies_do_not_hide_them(spark):
    draw = random.Random(5)
    texts, expected = [], []
    for n in (50, 55, 70):
        passage = fresh(draw, n)
        texts += [fresh(draw, 30) + passage[k : k + 40] + fresh(draw, 30) for k in range(0, n - 25, 15)]
        expected += [0] * (len(texts) - len(expected))
        texts += [fresh(draw, 20) + passage + fresh(draw, 60) for _ in range(3)]
        expected += [0, n, n]
    assert removed(spark, texts) == expected


def test_short_repeats_side_by_side_stay(spark):
    draw = random.Random(6)
    sources = [fresh(draw, 200) for _ in range(20)]
    joined = [a[50:95] + b[100:145] for a, b in zip(sources[::2], sources[1::2], strict=True)]
    edited = [s[10:50] + fresh(draw, 1) + s[51:91] for s in sources]
    assert removed(spark, sources + joined + edited) == [0] * 50


def test_empty_table(spark):
    assert remove_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_window_has_a_fingerprint():
    hashes = np.random.default_rng(0).integers(0, 50, 2000).astype(np.uint64)
    text = np.sort(np.random.default_rng(1).integers(0, 9, 2000))
    at = fingerprints(hashes, text)
    window = LEAST_WORDS - LINE_WORDS + 1
    for k in range(len(text) - window + 1):
        if text[k] == text[k + window - 1]:
            assert np.any((at >= k) & (at < k + window))


def test_bit_map_holds_all_keys(spark):
    keys = spark.range(0, 3000, 3)
    test = may_hold(keys)
    found = {r.id for r in spark.range(3000).where(test(F.col("id"))).collect()}
    assert set(range(0, 3000, 3)) <= found and len(found) < 1100


def test_columns_with_the_names_of_intermediate_ones(spark):
    passage = " ".join(fresh(random.Random(9), 60))
    table = spark.createDataFrame([(k, passage, 1, 2, 3) for k in range(3)], "doc_id long, text string, touched int, Repeats int, repeating_id int")
    found = remove_repeated_runs(table).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(k, "" if k else passage, 1, 2, 3, 60 if k else 0) for k in range(3)]
