"""Approximate nearest neighbours over balanced posting lists.

Vectors lie in posting lists around centroids; those near a border lie in
several.  A query reads the lists whose centroids are nearly as close as the
nearest one.  How near is near enough is measured: some of the queries are compared
with every vector, and the limits are those that find their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearway.llm.sampling import bounded_sample
from clearway.llm.vectors import lengths_of, matrix, runs, unit, usable
from clearway.session import materialize


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def balanced_centroids(x: np.ndarray, count: int) -> np.ndarray:
    """Centroids of ``count`` clusters of equal size.

    A cluster is cut in two by two means, at the median of the difference of
    the distances to them, until there are enough.
    """
    if count <= 1 or len(x) < 2:
        return unit(x.mean(axis=0, keepdims=True) + 1e-12)
    two = x[[0, int(np.argmin(x @ x[0]))]]
    for _ in range(6):
        side = x @ (two[0] - two[1])
        order = np.argsort(-side, kind="stable")
        cut = round(len(x) * (count // 2) / count)
        two = np.stack([x[order[:cut]].mean(axis=0), x[order[cut:]].mean(axis=0)])
    return np.concatenate([balanced_centroids(x[order[:cut]], count // 2),
                           balanced_centroids(x[order[cut:]], count - count // 2)])


@dataclass
class ListIndex:
    """What places vectors and queries: the centroids and the limits of both searches."""

    centroids: np.ndarray
    width: int
    ratio: float
    replicas: int = 4
    border: float = 1.15

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids of each vector, nearest first, with distances."""
        far = distances(x, self.centroids)
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(far, order, 1)

    def lists_of(self, x: np.ndarray) -> list[np.ndarray]:
        """Posting lists of each vector: the nearest, and those about as near, up to ``replicas``."""
        order, far = self.nearest(x, self.replicas)
        return [o[f <= f[0] * self.border + 1e-12] for o, f in zip(order, far)]

    def lists_for(self, x: np.ndarray) -> list[np.ndarray]:
        """Posting lists that a query reads: those within ``ratio`` of its nearest centroid."""
        order, far = self.nearest(x, self.width)
        return [o[f <= f[0] * self.ratio + 1e-12] for o, f in zip(order, far)]


def true_neighbours(held: DataFrame, ids: np.ndarray, x: np.ndarray, neighbours: int) -> DataFrame:
    """The nearest rows of all for a few queries, with their vectors, by comparing every row.

    ``place`` is the query's position in ``x``.  Each task keeps only its best rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, best = np.full((len(x), 0), 0.0), np.zeros((len(x), 0, x.shape[1]))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                some = batch.slice(start, 2000)
                y = unit(matrix(some["embedding"]))
                near = x @ y.T
                near[ids[:, None] == some["vec_id"].to_numpy()[None]] = -np.inf
                top = np.argsort(-near, axis=1)[:, :neighbours]
                score = np.concatenate([score, np.take_along_axis(near, top, 1)], axis=1)
                best = np.concatenate([best, y[top]], axis=1)
                top = np.argsort(-score, axis=1)[:, :neighbours]
                score = np.take_along_axis(score, top, 1)
                best = np.take_along_axis(best, top[:, :, None], 1)
        place, i = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(score[place, i]), pa.array(list(best[place, i]), pa.list_(pa.float64()))],
            ["place", "score", "embedding"])

    nearest = Window.partitionBy("place").orderBy(F.desc("score"))
    return (held.select("vec_id", "embedding").mapInArrow(compare, "place long, score double, embedding array<double>")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours))


def set_limits(index: ListIndex, x: np.ndarray, place: np.ndarray, friends: np.ndarray, recall: float) -> None:
    """Let queries read as many lists as find ``recall`` of the true neighbours of some of them.

    ``friends`` are these neighbours, and ``place`` says whose they are in ``x``.
    """
    far = distances(x, index.centroids)
    ranks = far.argsort(axis=1, kind="stable").argsort(axis=1)
    lists = [held[ranks[i, held].argmin()] for i, held in zip(place, index.lists_of(friends))]
    share = (1 + recall) / 2  # both limits hold at once
    ratios = far[place, lists] / np.maximum(far.min(axis=1)[place], 1e-12)
    index.ratio = float(np.quantile(ratios, share, method="higher"))
    index.width = int(np.quantile(ranks[place, lists], share, method="higher")) + 1


def nearest_vectors(rows: DataFrame, queries: DataFrame, neighbours: int = 5, recall: float = 0.97,
                    sample: int = 20_000, most: int = 2000, trial: int = 400) -> DataFrame:
    """The ``neighbours`` nearest ``rows`` by cosine for every row of ``queries``.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, nearest first, ties to the smaller vec_id; a query never finds its
    own vec_id.  The centroids are fitted on about ``sample`` vectors and the index holds
    every vector; lists of more than ``most`` rows are split over tasks.  So many lists are
    read that about ``trial`` queries find ``recall`` of their neighbours.  Scores are
    exact cosines in double precision.  Rows without an id or with a vector
    that can't be compared (see ``vectors.usable``) take no part; of several
    query rows with one id the smallest vector counts.  Vectors are compared with
    those of their own length.
    """
    held = usable(rows.where("vec_id is not null").select("vec_id", "embedding"))
    asked = usable(queries.where("vec_id is not null").select("vec_id", "embedding")) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    length = F.size("embedding")
    first, *others = lengths_of(held) or [0]
    found = search_lists(held.where(length == first) if others else held, asked.where(length == first),
                         neighbours, recall, sample, most, trial)
    for n in others:
        found = found.unionByName(search_lists(held.where(length == n), asked.where(length == n),
                                               neighbours, recall, sample, most, trial))
    return found


def search_lists(held: DataFrame, asked: DataFrame, neighbours: int, recall: float, sample: int,
                 most: int, trial: int) -> DataFrame:
    """:func:`nearest_vectors` for comparable vectors of one length."""
    # Bounded by ``sample``.
    known = sorted(bounded_sample(held, sample, "vec_id").collect())
    index = ListIndex(np.zeros((1, 1)), 1, 1)
    # Bounded by ``trial``.
    tried = sorted(bounded_sample(asked, trial, "vec_id").collect()) if len(known) > 1 else []
    if tried:
        count = max(1, min(len(known) // 20, math.isqrt(held.count())))
        shuffled = np.random.default_rng(3).permutation(len(known))
        x = unit(np.array([r["embedding"] for r in known]))[shuffled]
        index = ListIndex(balanced_centroids(x, count), count, np.inf)
        ids, x = np.array([r["vec_id"] for r in tried]), unit(np.array([r["embedding"] for r in tried]))
        friends = true_neighbours(held, ids, x, neighbours).collect() if count > 1 else []
        if friends:
            set_limits(index, x, np.array([r["place"] for r in friends]),
                       np.array([r["embedding"] for r in friends]), recall)
    single = len(index.centroids) == 1

    def placed(search: str) -> F.Column:
        @F.arrow_udf("array<int>")
        def lists(vectors: pa.Array) -> pa.Array:
            if single or not len(vectors):
                return pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
            x, found = unit(matrix(vectors)), []
            for i in range(0, len(x), 512):
                found += getattr(index, search)(x[i:i + 512])
            return pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32()))
        return lists("embedding")

    postings = materialize(held.withColumn("list", F.explode(placed("lists_of"))), "posting-lists")
    # One row per list, at most as many as there are centroids.
    parts = F.broadcast(postings.groupBy("list").agg(
        F.ceil(F.count("*") / most).cast("int").alias("parts")))
    dealt = postings.join(parts, "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.lit(False).alias("asks"), "vec_id", "embedding")
    reading = asked.withColumn("list", F.explode(placed("lists_for"))).join(parts, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(True).alias("asks"), "vec_id", "embedding")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        place = np.stack([table["list"].to_numpy(), table["part"].to_numpy()], 1)
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        order = np.lexsort((ids, asks, place[:, 1], place[:, 0]))
        place, asks, ids, x = place[order], asks[order], ids[order], unit(matrix(table["embedding"]))[order]
        found: list[np.ndarray] = []
        for a, b in zip(*runs(place)):
            cut = a + int(np.argmax(asks[a:b])) if asks[a:b].any() else b
            for start in range(cut, b, 256):
                q = slice(start, min(start + 256, b))
                near = x[q] @ x[a:cut].T
                near[ids[q, None] == ids[None, a:cut]] = -np.inf
                # Repeats of an id lie side by side and count once.
                near[:, np.flatnonzero(ids[a + 1:cut] == ids[a:cut - 1])] = -np.inf
                if near.shape[1] > neighbours:
                    limit = -np.partition(-near, neighbours - 1, axis=1)[:, neighbours - 1:neighbours]
                else:
                    limit = np.full((len(near), 1), -2.0)
                i, j = np.nonzero((near >= limit - 1e-12) & (near > -2))
                score = (x[q][i] * x[a:cut][j]).sum(axis=1)
                found.append(np.rec.fromarrays([ids[q][i], ids[a:cut][j], score], names="q,v,s"))
        if not found:
            return
        every = np.concatenate(found)
        every = every[np.lexsort((every["v"], -every["s"], every["q"]))]
        new = np.r_[True, (every["q"][1:] != every["q"][:-1]) | (every["v"][1:] != every["v"][:-1])]
        every = every[new]
        starts, ends = runs(every["q"][:, None])
        every = every[np.arange(len(every)) - np.repeat(starts, ends - starts) < neighbours]
        yield pa.RecordBatch.from_arrays([pa.array(every[c].copy()) for c in "qvs"],
                                         ["query_id", "vec_id", "score"])

    found = (dealt.union(reading).repartition("list", "part")
             .mapInArrow(scan, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
