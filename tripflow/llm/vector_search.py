"""Approximate nearest neighbours by cosine, with balanced posting lists.

Vectors are kept in lists around centroids. A vector near the border between
lists is kept in several of them. The centroids nearest to a vector are found
by walking a graph of neighbouring centroids in memory. A query is compared with
all centroids and opens only the lists whose centroid is not much farther away
than the nearest one. The more lists there are, the more of them it may open, as
neighbours in data without clusters lie scattered over many.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import shared, stored

#: Distinct vectors, in expectation, from which the centroids are learned.
FIT_VECTORS = 20_000
#: Distinct vectors per list, and the most lists; beyond it lists grow and are read in blocks.
LIST_SIZE = 200
MAX_LISTS = 8192
BLOCK = 2000
#: A vector joins, and a query opens, lists up to this many times as far as the nearest.
COPY_RATIO, COPIES = 1.1, 4
PROBE_RATIO = 1.5
EDGES = 16


def most_probes(lists: int) -> int:
    """The most lists that a query opens; enough for 95 % of the neighbours among vectors spread evenly in 64 dimensions."""
    return max(32, int(2 * lists**0.6))


@dataclass
class CentroidGraph:
    """Unit centroids, the neighbours of each, and entry points for the walk."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    def nearest(self, x: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Centroids by distance for each unit vector of ``x``, and which are within ``ratio`` of the first."""
        width = min(len(self.centroids), max(2 * most, 16))
        start = x @ self.centroids[self.entries].T
        first = np.argsort(-start, axis=1)[:, :width]
        held = self.entries[first]
        score = np.take_along_axis(start, first, axis=1)
        while True:
            # widen by the neighbours of the best half, keep the best
            front = self.neighbours[held[:, : max(1, width // 2)]].reshape(len(x), -1)
            more = np.einsum("nd,nkd->nk", x, self.centroids[front], optimize=False)
            both, scores = np.hstack([held, front]), np.hstack([score, more])
            order = np.argsort(both, axis=1, kind="stable")
            both, scores = np.take_along_axis(both, order, 1), np.take_along_axis(scores, order, 1)
            scores[:, 1:][both[:, 1:] == both[:, :-1]] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            found, score = np.take_along_axis(both, order, 1), np.take_along_axis(scores, order, 1)
            if found.shape == held.shape and (found == held).all():
                break
            held = found
        distance = np.sqrt(np.maximum(2 - 2 * score, 0))
        near = (distance <= ratio * distance[:, :1] + 1e-9) & np.isfinite(score)
        return held[:, :most], near[:, :most]

    def opened(self, x: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All centroids by distance for each unit vector of ``x``, and whether a query there opens their lists.

        ``sizes`` has the number of vectors nearest to each centroid; the lists
        opened hold at least ``least`` vectors, if there are so many.
        """
        score = x @ self.centroids.T
        order = np.argsort(-score, axis=1, kind="stable")
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(score, order, axis=1), 0))
        near = distance <= PROBE_RATIO * distance[:, :1] + 1e-9
        near[:, most_probes(len(self.centroids)) :] = False
        held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        return order, near | (held_before < least)


def fit_centroids(x: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
    """Spherical k-means whose overfull lists give a centroid to emptied ones, and the graph over it."""
    rng = np.random.default_rng(7)
    lists = min(lists, len(x))
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(x, len(x) // 4096 + 1)])
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        small, large = np.flatnonzero(sizes < 0.2 * len(x) / lists), np.argsort(-sizes)
        for k, full in zip(small, large, strict=False):
            if sizes[full] > 2 * len(x) / lists:
                sums[k] = x[rng.choice(np.flatnonzero(own == full))]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    near = np.vstack([
        np.argsort(-(part @ centroids.T), axis=1)[:, : EDGES + 1] for part in np.array_split(centroids, lists // 1024 + 1)
    ])
    far = rng.integers(0, lists, (lists, 2))  # a few long edges keep the graph in one piece
    entries = rng.choice(lists, min(lists, max(32, int(4 * lists**0.5))), replace=False)
    return CentroidGraph(centroids, np.hstack([near, far]), entries)


def _usable(vectors: DataFrame, id_column: str) -> DataFrame:
    """``id`` and vector as doubles, without null, zero, incomplete and non-finite vectors."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("bigint").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _matrix(column) -> np.ndarray:
    return np.array(column.tolist() if hasattr(column, "tolist") else column.to_pylist(), dtype=np.float64)


def _place(df: DataFrame, graph: CentroidGraph, choose: Callable, rows: int) -> DataFrame:
    """A row for each list that ``choose`` gives a vector, and whether it is the nearest; ``rows`` vectors at a time."""
    held = shared(df.sparkSession, graph)

    def run(batches):
        graph = held()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                x = _matrix(part["vector"])
                lists, near = choose(graph, x / np.linalg.norm(x, axis=1, keepdims=True))
                row, at = np.nonzero(near)
                yield pa.RecordBatch.from_pydict({
                    "list": lists[row, at].astype(np.int32),
                    "nearest": at == 0,
                    "id": part["id"].take(pa.array(row)),
                    "vector": part["vector"].take(pa.array(row)),
                })

    return df.select("id", "vector").mapInArrow(run, "list int, nearest boolean, id bigint, vector array<double>")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id") -> DataFrame:
    """The ``k`` nearest vectors found for each query, never the query's own row.

    Both tables have ``id_column`` and ``embedding``; queries are rows of
    ``vectors``. Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``,
    the cosine in double precision; equal scores go by the smaller id. Null,
    zero and non-finite vectors, and those of an unusual length, take no part.
    Equal vectors are searched as one and listed each. A repeated id counts
    once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = _usable(vectors, id_column)
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return empty
    usable = usable.where(F.size("vector") == length.n)
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    total = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, FIT_VECTORS / total) * (1 << 30))
    x = _matrix(sample.orderBy("id").select("vector").toArrow()["vector"])
    if not len(x):
        x = _matrix(distinct.limit(1).toArrow()["vector"])
    graph = fit_centroids(x / np.linalg.norm(x, axis=1, keepdims=True), min(MAX_LISTS, total // LIST_SIZE + 1))

    asked = _usable(queries, id_column).select(F.col("id").alias("query_id"), "vector").distinct()
    asked = stored(asked.join(distinct.select("vector", "id"), "vector"), "queries")
    postings = stored(_place(distinct, graph, lambda g, x: g.nearest(x, COPIES, COPY_RATIO), 1000), "postings")
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in postings.where("nearest").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    asked_once = asked.select("id", "vector").dropDuplicates(["id"])
    probes = stored(_place(asked_once, graph, lambda g, x: g.opened(x, sizes, k + 1), 200), "probes")

    def blocks(df, name):
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    shape = F.broadcast(blocks(postings, "p").join(blocks(probes, "q"), "list"))  # a row per list
    def dealt(df, own, other):
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return df.join(shape, "list").select(
            "list", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector"
        )

    def search(own: pd.DataFrame, probing: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(probing):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        a, b = _matrix(probing["vector"]), _matrix(own["vector"])
        a_norm, b_norm = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
        rough = (a @ b.T) / b_norm
        most = min(k + 1, len(b))
        last = -np.partition(-rough, most - 1, axis=1)[:, most - 1 :][:, :1]
        row, at = np.nonzero(rough >= last - 1e-9 * a_norm[:, None])  # all that may share the last place
        score, ids = (a[row] * b[at]).sum(axis=1) / (a_norm[row] * b_norm[at]), own["id"].to_numpy()[at]
        order = np.lexsort((ids, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)  # rows stay in order
        chosen = order[place < most]
        return pd.DataFrame({"query": probing["id"].to_numpy()[row[chosen]], "id": ids[chosen], "score": score[chosen]})

    keys = ["list", "p", "q"]
    found = (
        dealt(postings, "p", "q").groupBy(*keys).cogroup(dealt(probes, "q", "p").groupBy(*keys))
        .applyInPandas(lambda own, probing: search(own, probing), "query bigint, id bigint, score double")
        .dropDuplicates(["query", "id"])
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")

    # of equal vectors, the smallest k + 1 ids are all that any answer can hold
    again = distinct.where("n > 1").select("vector", F.col("id").alias("first_id"))
    copies = usable.distinct().join(again, "vector").select("first_id", F.col("id").alias("vec_id"))
    order = Window.partitionBy("first_id").orderBy("vec_id")
    copies = copies.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    found = found.join(copies, found["id"] == copies["first_id"], "left").select(
        "query", F.coalesce("vec_id", "id").alias("vec_id"), "score"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = (
        asked.select("query_id", "id").join(found, F.col("id") == F.col("query")).where("query_id != vec_id")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
