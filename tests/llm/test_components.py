import random

from ledgerline.llm.components import connected_components, find, union


def test_paths_stars_and_cycles_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.components.TASK_LINKS", 40)
    draw = random.Random(5)
    links = [(k, k + 1) for k in range(100, 400)] + [(1000, k) for k in range(1001, 1400)] + [(5, 6), (6, 7), (7, 5), (9, 9), (5, 6)]
    links = [(a, b) if draw.random() < 0.5 else (b, a) for a, b in links]
    draw.shuffle(links)
    parent = {}
    for a, b in links:
        if a != b:
            union(parent, a, b)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    assert sorted(map(tuple, found)) == sorted((x, find(parent, x)) for x in parent)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
