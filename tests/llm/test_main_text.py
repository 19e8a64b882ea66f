import itertools
import random

import numpy as np
import pytest

from ledgerline.llm.dom import Nodes, add_page
from ledgerline.llm.main_text import SWITCH_COST, article_nodes, article_texts, fit_article_trees, laid_out, main_text, read_pages

WORDS = "river stone market winter bridge letter garden captain silver morning".split()


def sentence(draw, most=30):
    return " ".join(draw.choice(WORDS) for _ in range(draw.randrange(3, most))).capitalize() + "."


def web_page(draw, paragraphs):
    """A made-up page in one fixed layout."""
    menu = "".join(f'<li><a href="/{k}">{draw.choice(WORDS)}</a></li>' for k in range(6))
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f'<!DOCTYPE html><head><title>{paragraphs[0]}</title><script>var t="</p><p>no";</script></head><body><nav><ul>{menu}</ul></nav>'
        f'<!-- <p>no</p> --><div class="ad">{sentence(draw)}</div><article>{body}</article><footer>&copy; {sentence(draw)}</footer>'
    )


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(1)
    texts = [[sentence(draw) for _ in range(draw.randrange(1, 12))] for _ in range(150)]
    return [(k, " ".join(text), web_page(draw, text)) for k, text in enumerate(texts)]


def test_broken_markup_still_gives_a_tree():
    nodes = Nodes()
    add_page(nodes, 0, "<div class=\"post-Content x\"><p>a <b>b<br>c<p>d</i>&amp;<ul><li>e<li>f</ul></div>g < h <a href='>'>i</a>")
    parents = [nodes.tag[parent] if parent >= 0 else None for parent in nodes.parent]
    assert list(zip(nodes.tag, parents, strict=True)) == [
        ("page", None), ("div", "page"), ("p", "div"), ("p", "div"), ("ul", "div"), ("li", "ul"), ("li", "ul"),
    ]
    assert nodes.names[1] == ("post", "content", "x")
    assert "".join(nodes.pieces).split() == ["a", "b", "c", "d&", "e", "f", "g", "<", "h", "i"]
    assert nodes.last == [6, 6, 2, 3, 6, 5, 6] and nodes.linked[0] == 1


def test_labels_are_the_best_ones_without_contradictions():
    draw = np.random.default_rng(3)
    for _ in range(60):
        size = int(draw.integers(1, 8))
        nodes = Nodes(parent=[-1, *(int(draw.integers(0, k)) for k in range(1, size))], tag=["div"] * size)
        for parent in nodes.parent:
            nodes.depth.append(0 if parent < 0 else nodes.depth[parent] + 1)
        odds = draw.normal(0, 2, size)

        def score(states):
            total = 0.0
            for node, state in enumerate(states):
                above = states[nodes.parent[node]] if node else 0
                if state < above:
                    return -np.inf
                switches = (above == 0 and state == 1) or (above == 1 and state == 2)
                total += (odds[node] if state == 1 else 0) - SWITCH_COST * switches
            return total

        best = max(itertools.product(range(3), repeat=size), key=score)
        kept = article_nodes(nodes, odds)
        assert list(kept) == [state == 1 for state in best]


def test_articles_of_known_and_new_layouts(spark, pages):
    table = spark.createDataFrame([(k, "u", page) for k, _, page in pages], "page_id long, url string, html string")
    trees = fit_article_trees(table, 100)
    assert article_texts([page for _, _, page in pages], trees) == [text for _, text, _ in pages]
    draw, right = random.Random(9), 0
    for _ in range(200):
        page = laid_out([text for _, text, _ in pages], draw)
        nodes = read_pages([page])
        main = [mark or 0 for mark in nodes.mark]
        for node, parent in enumerate(nodes.parent):
            if nodes.mark[node] is None and parent >= 0:
                main[node] = main[parent]
        text = "".join(piece for piece, node in zip(nodes.pieces, nodes.piece_node, strict=True) if main[node])
        right += article_texts([page], trees) == [" ".join(text.split())]
    assert right > 180


def test_rows_of_a_table(spark, pages):
    odd = [(None, None, None), (1000, "u", ""), (1001, "u", "<" * 50_000), (1002, "u", "<div>" * 3_000), (0, None, pages[0][2])]
    long = [(1003, "u", web_page(random.Random(5), [sentence(random.Random(k)) for k in range(20_000)]))]
    rows = [(k, "u", page) for k, _, page in pages] + odd + long
    table = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    found = main_text(table, 60).collect()
    assert len(found) == len(rows) and found[0].__fields__ == ["page_id", "url", "text"]
    texts = {(row.page_id, row.url): row.text for row in found}
    assert texts[None, None] == texts[1000, "u"] == texts[1002, "u"] == "" and texts[0, None] == texts[0, "u"] == pages[0][1]
    assert texts[1003, "u"] == " ".join(sentence(random.Random(k)) for k in range(20_000))
    empty = spark.createDataFrame([(1, "u", None)], "page_id long, url string, html string")
    assert [row.text for row in main_text(empty).collect()] == [""] and main_text(empty.limit(0)).count() == 0
