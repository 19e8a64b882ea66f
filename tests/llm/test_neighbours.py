import numpy as np

from ledgerline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, part int"


def brute_force(ids, vectors, queries, k=10):
    out = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[ids.index(q)]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(ids[i], distance[i]) for i in order]
    return out


def search(spark, rows):
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_one_part_is_exact_with_ties_and_odd_rows(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 8)).astype(np.float32).astype(float)
    vectors[100:200] = vectors[100]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1020, [0.0] * 8, 1), (1040, [float("nan")] * 8, 1), (1060, [None] * 8, 1), (None, [1.0] * 8, 1), (1080, [1.0], 1), rows[20]]
    found = search(spark, rows + odd)
    expected = brute_force(list(range(400)), vectors, range(0, 400, 20))
    assert found.keys() == expected.keys()
    for q, near in expected.items():
        assert [i for i, _ in found[q]] == [i for i, _ in near]
        assert np.allclose([s for _, s in found[q]], [s for _, s in near], rtol=0, atol=1e-12)


def test_recall_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.neighbours.PART_SIZE", 300)
    monkeypatch.setattr("ledgerline.llm.neighbours.CELL_CANDIDATES", 150)
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(12, 24))[draw.integers(0, 12, 5000)] + 0.6 * draw.normal(size=(5000, 24))).astype(np.float32).astype(float)
    found = search(spark, [(k, v.tolist(), 1) for k, v in enumerate(vectors)])
    expected = brute_force(list(range(5000)), vectors, range(0, 5000, 20))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in near}) for q, near in expected.items()]
    assert all(len(x) == 10 for x in found.values()) and np.mean(hits) > 9


def test_few_rows(spark):
    assert search(spark, []) == {}
    assert search(spark, [(20, [1.0, 0.0], 1)]) == {}
    assert search(spark, [(20, [1.0, 0.0], 1), (3, [1.0, 1.0], 1)]) == {20: [(3, 1.0)]}


def test_ids_that_repeat_with_other_vectors(spark):
    rows = [(20, [1.0, 0.0], 1), (20, [4.0, 0.0], 1), (20, [4.0, 0.0], 1), (3, [2.0, 0.0], 1), (3, [7.0, 0.0], 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id = 20").collect()
    expected = [(20, 1, 3, 1.0), (20, 1, 3, 2.0), (20, 2, 20, 3.0), (20, 2, 3, 3.0), (20, 3, 20, 3.0), (20, 3, 3, 6.0)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
