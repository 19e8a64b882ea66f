import hashlib
import re
from collections import defaultdict

import numpy as np

from ledgerline.llm.exact_duplicates import build_directory, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for number, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(number)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def test_groups(spark):
    rows = [(k, f"Text {k % 37} É") for k in range(400)] + [(500 + k, "Same" if k % 2 else "sAME") for k in range(300)]
    rows += [(900, None), (901, ""), (902, " "), (903, "é"), (904, "É"), (905, "x" * 3_000_000), (906, "X" * 3_000_000), (None, "Same"), (None, "alone"), (907, "Last"), (907, "Last")]
    table = spark.createDataFrame([(i, t, 1, "b") for i, t in rows], "doc_id long, text string, hash int, bucket string")
    assert sorted(map(tuple, exact_duplicates(table).collect()), key=str) == expected(rows)


def test_many_buckets(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.exact_duplicates.BUCKET_BYTES", 500)
    rows = [(k, f"some text {k % 501}") for k in range(2000)]
    assert sorted(map(tuple, exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str) == expected(rows)


def test_directory_stays_small_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.exact_duplicates.BUCKET_BYTES", 10)
    monkeypatch.setattr("ledgerline.llm.exact_duplicates.MOST_BITS", 3)
    built = []
    monkeypatch.setattr("ledgerline.llm.exact_duplicates.build_directory", lambda *a: built.append(build_directory(*a)) or built[0])
    rows = [(k, f"some text {k % 501}") for k in range(2000)]
    assert sorted(map(tuple, exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str) == expected(rows)
    assert 1 < len(built[0]) <= 1 << (3 + 1 + 4)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = build_directory(np.array([0, 1, 6, 15]), np.array([900, 900, 10, 10]), bits=4, most=1000)
    assert len(directory) == 16 and directory[0] != directory[1]
    assert len(set(directory[8:])) == 1
    assert np.array_equal(build_directory(np.array([3]), np.array([10]), bits=4, most=1000), [0])
