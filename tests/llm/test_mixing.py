from collections import Counter

import numpy as np

from ledgerline.llm.mixing import find_power, mix_sources

SCHEMA = "doc_id long, text string, source string, pass int"


def made_up():
    sizes = {"large": 4000, "middle": 1000, "small": 250, None: 100}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    return [(k, "four words in here", s, 7) for k, (s, _) in enumerate(rows)]


def test_every_document_comes_and_small_sources_repeat(spark):
    rows = made_up()
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), most_passes=3.0).collect()
    count = Counter(r.doc_id for r in mixed)
    assert set(count) == {r[0] for r in rows} and max(count.values()) == 3
    per_source = Counter(r.source for r in mixed)
    assert per_source["large"] == 4000 and per_source[None] == 300
    power = 1 - np.log(3) / np.log(40)
    assert abs(per_source["small"] / per_source["large"] - (250 / 4000) ** power) < 0.01
    first = Counter(r.source for r in mixed if r.place < 0.5)
    assert abs(first["large"] / sum(first.values()) - 4000 / len(mixed)) < 0.03


def test_budget_and_entropy(spark):
    table = spark.createDataFrame(made_up(), SCHEMA)
    mixed = mix_sources(table, least_entropy=1.9, budget=4000).collect()
    share = np.array(list(Counter(r.source for r in mixed).values())) / len(mixed)
    assert abs(len(mixed) - 1000) < 60 and abs(-(share * np.log2(share)).sum() - 1.9) < 0.05


def test_power_limits():
    tokens, sources = np.array([1.0, 100.0]), np.array([3.0, 1.0])
    assert find_power(tokens, sources, 1000.0, None) == 0.0
    assert abs(find_power(tokens, sources, 10.0, None) - 0.5) < 1e-9
    assert find_power(tokens, sources, None, 0.0) == 1.0
    assert find_power(tokens, sources, None, 99.0) == 0.0
    assert abs(find_power(tokens, sources, 10.0, 99.0) - 0.5) < 1e-9


def test_columns_with_the_names_of_the_plan(spark):
    names = ["taken", "passes", "mix_words", "mix_block", "row", "words"]
    table = spark.createDataFrame([(*r[:3], *range(6)) for r in made_up()], f"doc_id long, text string, source string, {', '.join(n + ' int' for n in names)}")
    found = mix_sources(table).collect()
    assert len(found) > 5350 and {tuple(r[n] for n in names) for r in found} == {tuple(range(6))}


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "a", 0), (2, "", "b", 0)]
    assert mix_sources(spark.createDataFrame(rows, SCHEMA)).count() == 2
    rows = [(None, "x", None, None), (2, "", "b", 0), (3, "a " * 50000, "c", 0), (3, "a " * 50000, "c", 0)]
    found = Counter(r.doc_id for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == {None: 3, 2: 1, 3: 2}
