"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample of the vectors is cut into parts of equal size that
separate few neighbours. A softmax classifier learns the parts from the vectors. It assigns
every vector of the table to its most probable part, and sends each query to as many parts
as a test on the sample shows are needed. There, distances are computed exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored

#: Vectors that the parts are learned from at most.
SAMPLE = 8192
#: Vectors per part that are aimed at, and the most parts.
PART_SIZE, MOST_PARTS = 2000, 256
#: Share of the sample's true neighbours that the chosen number of parts must reach.
WANTED_RECALL = 0.96
#: Candidates and queries that meet in one task at a time.
CELL_CANDIDATES, CELL_QUERIES = 20_000, 20_000


def nearest(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``vectors`` nearest to each query, in any order."""
    out = []
    norms = (vectors**2).sum(axis=1)
    for at in range(0, len(queries), 512):
        distance = norms - 2 * queries[at : at + 512] @ vectors.T
        out.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph in two equal halves, and those again, until there are ``parts``
    (a power of two). Halves start at the median of the main direction; then pairs of
    vertices change sides as long as fewer neighbours are separated."""
    part = np.zeros(len(vectors), np.int64)
    halves = 1
    while halves < parts:
        for number in range(halves):
            own = np.flatnonzero(part == number)
            centred = vectors[own] - vectors[own].mean(axis=0)
            direction = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
            side = np.zeros(len(own), bool)
            side[np.argsort(centred @ direction)[len(own) // 2 :]] = True
            place = np.full(len(vectors), -1)
            place[own] = np.arange(len(own))
            near = place[graph[own]]
            a, b = np.repeat(np.arange(len(own)), near.shape[1])[near.reshape(-1) >= 0], near[near >= 0]
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            for _ in range(12):
                apart = side[a] != side[b]
                gain = np.bincount(a, np.where(apart, 1, -1), len(own))
                left, right = (x[np.argsort(-gain[x])] for x in (np.flatnonzero(~side), np.flatnonzero(side)))
                pairs = min(len(left), len(right))
                moved = int((gain[left[:pairs]] + gain[right[:pairs]] > 0).sum() * 0.5)
                if not moved:
                    break
                before = side.copy()
                side[left[:moved]], side[right[:moved]] = True, False
                if (side[a] != side[b]).sum() >= apart.sum():
                    side = before
                    break
            part[own[side]] = number + halves
        halves *= 2
    return part


class Router:
    """Softmax classifier from vectors to parts."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int):
        self.middle, self.spread = vectors.mean(axis=0), vectors.std() + 1e-12
        self.weight, moment = np.zeros((vectors.shape[1] + 1, parts)), 0.0
        if parts == 1:
            return
        x, target = self._design(vectors), np.eye(parts)[part]
        for _ in range(300):
            p = self._softmax(x @ self.weight)
            moment = 0.9 * moment + x.T @ (p - target) / len(x) + 1e-5 * self.weight
            self.weight -= 0.5 * moment

    def _design(self, vectors: np.ndarray) -> np.ndarray:
        x = (vectors - self.middle) / self.spread
        return np.concatenate([x, np.ones((len(x), 1))], axis=1)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, most probable first."""
        return np.argsort(-(self._design(vectors) @ self.weight), axis=1, kind="stable")


def learn(vectors: np.ndarray, parts: int, k: int) -> tuple[Router, int]:
    """Router for a sample, and to how many parts queries must go for the wanted recall."""
    if parts == 1 or len(vectors) <= k + 1:
        return Router(vectors, np.zeros(len(vectors), int), 1), 1
    near = nearest(vectors, vectors, k + 1)
    router = Router(vectors, balanced_parts(vectors, near, parts), parts)
    order = router.order(vectors)
    rank = np.argsort(order, axis=1)
    needed = np.take_along_axis(rank, order[near, 0], axis=1)
    probes = 1 + int(np.searchsorted(np.cumsum(np.bincount(needed.reshape(-1), minlength=parts)) / needed.size, WANTED_RECALL))
    return router, min(parts, probes)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Nearest candidates of a cell for each of its queries, by exact distance."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(candidates):
        q, c = _matrix(queries.column("vector")), _matrix(candidates.column("vector"))
        query, vector = queries.column("query").to_numpy(), candidates.column("vec_id").to_numpy()
        norms = (c**2).sum(axis=1)
        for at in range(0, len(q), 256):
            part = q[at : at + 256]
            rough = norms - 2 * part @ c.T
            last = np.partition(rough, min(k, len(c)) - 1, axis=1)[:, min(k, len(c)) - 1]
            # Rounding may swap close candidates here, so all that are as near are measured.
            slack = 1e-9 * (norms.max() + (part**2).sum(axis=1) + 1e-300)
            row, column = np.nonzero(rough <= (last + slack)[:, None])
            distance = np.sqrt(((part[row] - c[column]) ** 2).sum(axis=1))
            order = np.lexsort((vector[column], distance, row))
            row, column, distance = row[order], column[order], distance[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((query[at + row[top]], vector[column[top]], distance[top]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` (SQL) is true.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision.
    Equal distances are in the order of ``vec_id``. A query gets fewer rows only if there are
    fewer others. Rows with a null id or vector, null or non-finite components, only zeros,
    or another length than most vectors have take no part. Equal vectors are searched for
    once, and of their rows only the first ``k + 1`` can be results. Rows that
    repeat both id and vector count once; those with the id of another vector are rows of their
    own, as queries and as results. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "neighbours")
    usable = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    chosen = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.expr(is_query).alias("asks")
    )
    length = chosen.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    chosen = chosen.where(F.size("vector") == (length.n if length else 0)).withColumn("same", F.xxhash64("vector"))
    chosen = chosen.dropDuplicates(["vec_id", "same"])
    first = Window.partitionBy("same", "vector").orderBy("vec_id")
    indexed = stored(chosen.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1).drop("asks"), f"{folder}/vectors")
    asking = stored(chosen.where("asks").select("vec_id", "same", "vector"), f"{folder}/queries")
    different = asking.select("same", "vector").distinct().withColumn("query", F.monotonically_increasing_id())
    queries = stored(different, f"{folder}/different-queries")
    total, several = indexed.agg(F.count("*"), F.count_if(F.col("copy") == 1)).first()
    asked = asking.count()
    parts = 1 << min(MOST_PARTS.bit_length() - 1, max(0, total // PART_SIZE).bit_length())
    # Hashes below this bound leave about as many vectors as are wanted, so tasks send no more than that.
    drawn, bound = F.xxhash64("vec_id", "same"), (1 << 63) - 1 if several <= SAMPLE else int((2 * SAMPLE / several - 1) * 2**63)
    sample = indexed.where((F.col("copy") == 1) & (drawn <= bound)).orderBy(drawn, "vec_id").select("vector").limit(SAMPLE)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [_matrix(batch.column("vector")) for batch in batches if batch.num_rows]
        if drawn:
            yield pa.record_batch({"model": [pickle.dumps(learn(np.concatenate(drawn), parts, k))]})

    model = sample.mapInArrow(fit, "model binary").first()
    router, probes = pickle.loads(model.model) if model else (None, 1)
    shared = spark.sparkContext.broadcast(router)

    def route(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    order = shared.value.order(_matrix(batch.column("vector")))[:, :most].astype(np.int32)
                    offsets = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
                    yield batch.append_column("parts", pa.ListArray.from_arrays(offsets, order.reshape(-1)))

        return run

    assigned = indexed.select("vec_id", "vector").mapInArrow(route(1), "vec_id long, vector array<double>, parts array<int>")
    assigned = stored(assigned.withColumn("part", F.col("parts")[0]).drop("parts"), f"{folder}/index")
    # A query also goes on to further parts while those it has hold fewer than k + 1 vectors.
    sizes = {r.part: r["count"] for r in assigned.groupBy("part").count().collect()}
    smallest = np.cumsum(sorted(sizes.get(p, 0) for p in range(parts)))
    probes = max(probes, min(parts, 1 + int(np.searchsorted(smallest, min(k + 1, total)))))
    routed = queries.select("query", "vector").mapInArrow(route(probes), "query long, vector array<double>, parts array<int>")
    rows, columns = max(sizes.values(), default=0) // CELL_CANDIDATES + 1, asked * probes // parts // CELL_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    routed = routed.select("query", "vector", F.explode("parts").alias("part")).withColumn("column", own("query", columns)).withColumn("row", every(rows))
    assigned = assigned.withColumn("row", own("vec_id", rows)).withColumn("column", every(columns))
    cell = ["part", "row", "column"]
    found = routed.groupBy(cell).cogroup(assigned.groupBy(cell)).applyInArrow(lambda a, b: _search(a, b, k + 1), "query long, vec_id long, score double")
    by_query = Window.partitionBy("query").orderBy("score", "vec_id")
    best = found.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1).drop("n")
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    answered = asking.join(queries, ["same", "vector"]).select("query", F.col("vec_id").alias("query_id")).join(lists, "query")
    others = F.slice(F.filter("near", lambda x: (x.vec_id != F.col("query_id")) | (x.score > 0)), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), F.col("found.score").alias("score")
    )
