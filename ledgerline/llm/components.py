"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored

#: Links that a task contracts at a time.
TASK_LINKS = 250_000


def find(parent: dict[int, int], node: int) -> int:
    """Root of ``node``; every node passed on the way is moved closer to it."""
    while (above := parent.setdefault(node, node)) != node:
        parent[node] = parent[above]
        node = parent[node]
    return node


def union(parent: dict[int, int], a: int, b: int) -> bool:
    """Join two groups under the smaller root; false if they were one group already."""
    a, b = find(parent, a), find(parent, b)
    if a == b:
        return False
    parent[max(a, b)] = min(a, b)
    return True


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links with one from each node to the smallest node that it reaches over them."""

    def contracted() -> pa.RecordBatch:
        nodes = [x for x in parent if find(parent, x) != x]
        roots = [find(parent, x) for x in nodes]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])

    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            union(parent, a, b)
        if len(parent) > TASK_LINKS:
            yield contracted()
            parent.clear()
    yield contracted()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link, and that to a node that has none."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.unionByName(links.select(F.col("root").alias("end"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    uses = ends.groupBy("end").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return uses.where("out > 1 or (out = 1 and in = 1)").isEmpty()


def _toward_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Move links to the smallest neighbour: of a node's larger neighbours (``upward``), or
    of its smaller ones and itself. Both keep the components and shorten the paths."""
    if upward:
        links = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    if upward:
        least = least.withColumn("least", F.least("node", "least"))
        moved = links.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        moved = moved.unionByName(least.withColumnRenamed("least", "root"))
    return moved.where("node != root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two integer columns without nulls. The result has one row ``node``,
    ``component`` for each node of a link between different nodes. Tasks first contract the
    links that they hold with union-find, a bounded number at a time. What is left between
    tasks moves toward the smallest node, and both steps repeat until every node points to
    its component. The rounds grow with the logarithm of the longest path. No node's links
    are ever gathered in one place, and every round is written to the shared folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root")).where("node != root")
    folder = new_folder(links.sparkSession, "components")
    now, step = stored(links.mapInArrow(_contract, "node long, root long"), f"{folder}/start"), 0
    while True:
        tasks = now.count() // TASK_LINKS + 1
        now = stored(now.coalesce(tasks).mapInArrow(_contract, "node long, root long"), f"{folder}/contracted-{step}")
        if _all_stars(now):
            break
        now, step = stored(_toward_smallest(_toward_smallest(now, upward=True), upward=False), f"{folder}/moved-{step}"), step + 1
    roots = now.select(F.col("root").alias("node"), "root").distinct()
    return now.unionByName(roots).withColumnRenamed("root", "component")
