"""The article of a web page, found by boosted trees over the nodes of its document tree.

1. Trees are fitted on pages whose main part is known. A bounded sample of the given pages is
   laid out anew in many ways: its paragraphs go into the main part, and menus, notices,
   comments and the like are put around and into it, under the names that sites use for them.
   Pages that mark their only article themselves are used as they are, too.
2. Every node of every page gets a log-odds of belonging to the article. It comes from text
   and link density, names in attributes, depth, and how the node compares with its siblings.
3. The labels of a page are decoded together. On the way down from the page to a text, the
   article begins once at most and ends once at most. So nothing left out can hold article
   text, and a strong ancestor outweighs a doubtful paragraph.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.dom import Nodes, add_page
from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import slices

#: Pages that the trees learn from, at most, and how long each may be.
SAMPLE_PAGES = 300
SAMPLE_CHARS = 100_000
LAYOUTS = 6
TREES, DEPTH, STEP = 20, 5, 0.3
#: Log-odds that it takes to begin the article, or to leave a part of it out.
SWITCH_COST = 1.5

MAIN_NAMES = "article body content entry main post story text"
OTHER_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer form header login menu nav navbar navigation newsletter notice pager pagination popup privacy promo promotion "
    "related reply share sharing sidebar signup social sponsor sponsored subscribe tags toolbar warning widget"
)
MAIN_TAGS = ("article", "main")
OTHER_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset")
LIST_TAGS = ("ul", "ol", "li")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_MAIN, _OTHER = frozenset(MAIN_NAMES.split()), frozenset(OTHER_NAMES.split())


def levels(depth: np.ndarray) -> list[np.ndarray]:
    """The nodes of each depth."""
    return np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])


def node_features(nodes: Nodes) -> np.ndarray:
    """One row of numbers for each node."""
    page, parent, last, depth = (nodes.array(x) for x in ("page", "parent", "last", "depth"))
    node = np.arange(len(nodes))
    up = np.where(parent < 0, node, parent)
    root = np.searchsorted(page, page)

    def below(counts: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(counts))
        return total[last + 1] - total[node]

    own, linked, stops = (nodes.array(x) for x in ("chars", "linked", "stops"))
    chars, links, marks, inside = below(own), below(linked), below(stops), last - node + 1
    before = np.append(0, np.cumsum(own))[node] - np.append(0, np.cumsum(own))[root]
    whole = np.maximum(chars[root], 1)
    siblings = np.bincount(up, minlength=len(nodes))[up]
    groups = [np.array([tag in group for tag in nodes.tag], np.int64) for group in (MAIN_TAGS, OTHER_TAGS, LIST_TAGS, HEADINGS, ("p",))]
    named = [np.array([sum(part in group for part in names) for names in nodes.names], np.int64) for group in (_MAIN, _OTHER)]
    kinds = np.column_stack([*groups, *named])
    # How many ancestors have the tags and names of main and other parts.
    signs = np.minimum(kinds[:, [0, 1, 5, 6]], 1)
    for here in levels(depth)[1:]:
        signs[here] += signs[up[here]]
    above = np.where(parent[:, None] < 0, 0, signs[up])
    density = [links / np.maximum(chars, 1), marks / np.maximum(chars, 1), chars / inside, below(groups[-1]) / inside]
    place = [chars / whole, before / whole, depth]
    among = [siblings, chars / np.maximum(chars[up], 1), (chars[up] - own[up]) / siblings, links[up] / np.maximum(chars[up], 1)]
    return np.column_stack([np.log1p(chars), np.log1p(own), *density, *place, *among, kinds, above]).astype(np.float64)


@dataclass
class Trees:
    """Boosted trees as arrays, one row per tree. Leaves point to themselves."""

    column: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, limit, left, right, value in zip(self.column, self.limit, self.left, self.right, self.value, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = np.where(rows[every, column[at]] <= limit[at], left[at], right[at])
            total += value[at]
        return 2 * total


def article_nodes(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Which nodes belong to the article, so that the sum of log-odds is greatest.

    A node is around the article, in it, or left out. Below an article node there are article
    nodes and left-out ones; below a left-out node there are only left-out ones.
    """
    parent, by_depth = nodes.array("parent"), levels(nodes.array("depth"))
    # Scores are relative to leaving a node and all below it out, which is 0.
    around, inside = np.zeros(len(nodes)), log_odds.copy()
    for here in reversed(by_depth[1:]):
        np.add.at(around, parent[here], np.maximum(around[here], inside[here] - SWITCH_COST))
        np.add.at(inside, parent[here], np.maximum(inside[here], -SWITCH_COST))
    state = np.zeros(len(nodes), np.int8)  # 0 around, 1 in the article, 2 left out
    state[by_depth[0]] = inside[by_depth[0]] - SWITCH_COST > around[by_depth[0]]
    for here in by_depth[1:]:
        above = state[parent[here]]
        begins = inside[here] - SWITCH_COST > around[here]
        stays = np.where(inside[here] > -SWITCH_COST, 1, 2)
        state[here] = np.where(above == 0, begins, np.where(above == 1, stays, 2))
    return state == 1


def read_pages(pages: list[str]) -> Nodes:
    """The nodes of all pages, one page after the other."""
    nodes = Nodes()
    for number, page in enumerate(pages):
        add_page(nodes, number, page)
    return nodes


def laid_out(paragraphs: list[str], draw: random.Random) -> str:
    """A page in one of many layouts. Its main part is marked with ``data-main``."""

    def words(least: int, most: int) -> str:
        text = draw.choice(paragraphs).split()
        return " ".join((text * (most // max(1, len(text)) + 1))[: draw.randint(least, most)])

    def links(least: int, most: int) -> str:
        return "".join(f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(draw.randint(least, most)))

    def other(names: list[str], tags: list[str], content: str) -> str:
        name = f' class="{draw.choice(names)}"' if draw.random() < 0.85 else ""
        tag = draw.choice(tags if name else tags[:1])
        return f'<{tag}{name} data-main="0">{content}</{tag}>'

    def comment() -> str:
        return other(["comment", "comment-body", "reply"], ["div", "li", "article"], f"<p>{words(3, 60)}</p>")

    menu = other(["menu", "navbar", "top-nav", "breadcrumbs"], ["nav", "div", "ul"], f"<ul>{links(3, 12)}</ul>")
    head = other(["header", "site-header", "page-header"], ["header", "div"], f"<div>{words(1, 6)}</div>")
    advert = other(["ad", "ads", "advert", "promo", "sponsored", "banner"], ["aside", "div", "section", "p"], words(3, 30))
    notice = other(["cookie-notice", "notice", "consent", "popup", "privacy-banner"], ["aside", "div", "section"], f"<p>{words(5, 40)}</p>")
    side = other(["sidebar", "widget", "related", "related-posts"], ["aside", "div", "section"], f"<h3>{words(1, 4)}</h3><ul>{links(2, 8)}</ul><p>{words(3, 30)}</p>")
    form = other(["newsletter", "signup", "search-form", "login", "subscribe"], ["form"], f"<p>{words(2, 12)}</p><input><button>{words(1, 2)}</button>")
    share = other(["share", "social", "tags", "share-buttons"], ["aside", "div", "ul", "p"], links(2, 5))
    comments = other(["comments", "comment-list", "discussion"], ["aside", "div", "section", "ol"], f"<h3>{words(1, 3)}</h3>" + "".join(comment() for _ in range(draw.randint(1, 8))))
    foot = other(["footer", "site-footer", "copyright footer"], ["footer", "div"], f"&copy; {words(2, 30)}")

    body = [f"<h1>{words(2, 12)}</h1>"] if draw.random() < 0.7 else []
    for _ in range(draw.choice([1, 2, 4, 8, 16])):
        text = draw.choice(paragraphs) if draw.random() < 0.7 else words(1, 12)
        kind = draw.random()
        if kind < 0.85:
            body.append(f"<p>{text}</p>" if draw.random() < 0.9 else f"<div>{text}</div>")
        elif kind < 0.93:
            body.append(f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>")
        else:
            body.append(f"<h2>{words(1, 8)}</h2><blockquote><p>{text}</p></blockquote>")
    for part in (advert, share, form, side):
        if draw.random() < 0.15:
            body.insert(draw.randint(0, len(body)), part)
    if draw.random() < 0.2:
        body.append(comments)
    name = draw.choice(["content", "post", "post-content", "entry-content", "article-body", "story", "main", "text"])
    tag, name = draw.choice([("article", ""), ("main", ""), ("div", f' class="{name}"'), ("div", f' id="{name}"'), ("section", f' class="{name}"'), ("div", "")])
    main = f'<{tag}{name} data-main="1">{"".join(body)}</{tag}>'
    first = [x for x in (notice, head, menu, advert) if draw.random() < 0.5]
    after = [x for x in (side, share, form, comments, advert, notice, foot) if draw.random() < 0.4]
    draw.shuffle(first)
    middle = [main]
    if draw.random() < 0.3:
        middle = ["<div>", *([after.pop(0)] if after and draw.random() < 0.5 else []), main, "</div>"]
    return "<body>" + "".join([*first, *middle, *after]) + "</body>"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of the nodes of known pages."""
    for batch in batches:
        for number, page in zip(batch.column("number").to_pylist(), batch.column("html").to_pylist(), strict=True):
            given = read_pages([page])
            blocks: dict[int, list[str]] = {}
            for node, piece in zip(given.piece_node, given.pieces, strict=True):
                blocks.setdefault(node, []).append(piece)
            texts = [" ".join("".join(x).split()).replace("<", "&lt;") for x in blocks.values()]
            draw = random.Random(number)
            pages = [laid_out(texts or ["some words of a text"], draw) for _ in range(LAYOUTS)]
            marks = [k for k, tag in enumerate(given.tag) if tag == "article"]
            if len(marks) == 1:
                pages.append(page)
            nodes = read_pages(pages)
            label = np.zeros(len(nodes), np.int8)
            for k in range(len(nodes)):
                above = label[nodes.parent[k]] if nodes.parent[k] >= 0 else 0
                if nodes.page[k] == LAYOUTS:
                    label[k] = nodes.tag[k] == "article" or (above and nodes.tag[k] not in OTHER_TAGS)
                else:
                    label[k] = above if nodes.mark[k] is None else nodes.mark[k]
            rows = node_features(nodes)
            at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            features = pa.ListArray.from_arrays(pa.array(at), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([features, pa.array(label.astype(np.float64))], ["row", "label"])


def fit_article_trees(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Trees | None:
    """Fit the trees on ``sample`` of the pages, chosen by a hash of their text.

    Without any page there is nothing to learn from, and the result is None.
    """
    folder = new_folder(pages.sparkSession, "article-trees")
    number = F.xxhash64("html").alias("number")
    short = pages.select(number, "html").where(F.length("html").between(1, SAMPLE_CHARS))
    chosen = short.orderBy("number", "html").limit(sample).repartition(4, "number")
    examples = stored(chosen.mapInArrow(_examples, "row array<double>, label double"), f"{folder}/examples")
    if examples.isEmpty():
        return None
    rows = examples.select(array_to_vector("row").alias("features"), "label").coalesce(4)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1).fit(rows)
    model.save(f"{folder}/model")
    saved = pages.sparkSession.read.parquet(f"{folder}/model/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    shape = (TREES, 2 ** (DEPTH + 1))
    trees = Trees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape))
    for node in saved:
        place, leaf = (node.treeID, node.id), node.leftChild < 0
        trees.left[place], trees.right[place] = (node.id, node.id) if leaf else (node.leftChild, node.rightChild)
        trees.value[place] = node.prediction * model.treeWeights[node.treeID]
        if not leaf:
            trees.column[place], trees.limit[place] = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
    return trees


def article_texts(pages: list[str], trees: Trees) -> list[str]:
    """The main text of each page."""
    nodes = read_pages(pages)
    kept = article_nodes(nodes, trees.log_odds(node_features(nodes)))
    texts: list[list[str]] = [[] for _ in pages]
    for node, piece in zip(nodes.piece_node, nodes.pieces, strict=True):
        if kept[node]:
            texts[nodes.page[node]].append(piece)
    return [" ".join("".join(text).split()) for text in texts]


def _extract(trees: Trees) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = article_texts([page or "" for page in part.column("html").to_pylist()], trees)
                yield part.set_column(part.schema.names.index("html"), "text", pa.array(texts, pa.string()))

    return run


def main_text(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """The article of each page without menus, headers, footers, sidebars, notices, adverts,
    forms, comments and markup.

    ``page_id`` and ``url`` come back for every row, with the article in ``text``. White space
    within a block becomes one space, and blocks follow each other in page order after one
    space. Null and empty pages, and those without an article, have an empty text. Repeated
    rows and null ids are handled one by one, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    trees = fit_article_trees(pages, sample)
    if trees is None:
        return pages.select("page_id", "url", F.lit("").alias("text"))
    schema = pages.withColumnRenamed("html", "text").schema
    return pages.mapInArrow(_extract(trees), schema)
