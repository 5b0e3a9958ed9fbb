"""Near-duplicate vectors by shared nearest pivots.

A vector is described by the reference points nearest to it, in order.  Close
vectors have almost the same description, so they meet in the inverted lists of
their pivots; pairs that share a pivot are verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.grouping import meeting_tasks
from clearway.llm.sampling import bounded_sample
from clearway.llm.simhash import join_roots
from clearway.llm.vectors import lengths_of, matrix, runs, unit, usable
from clearway.operators.components import connected_components
from clearway.session import materialize


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` pivots nearest to each vector, nearest first."""
    near = vectors @ pivots.T
    found = np.argpartition(-near, min(count, len(pivots)) - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
    return np.take_along_axis(found, order, 1)


def spread_pivots(vectors: np.ndarray, limit: float, count: int) -> np.ndarray:
    """The first ``count`` unit vectors whose cosines with those taken before are under ``limit``."""
    free, taken = np.ones(len(vectors), bool), []
    while free.any() and len(taken) < count:
        taken.append(int(free.argmax()))
        free &= vectors @ vectors[taken[-1]] < limit
        free[taken[-1]] = False
    return vectors[taken]


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.98, nearest: int = 6,
                           most_pivots: int = 4096, most: int = 500) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    ``rows`` has vec_id, embedding and label.  Returns vec_id, label, n_links
    (other vectors linked directly), component_id (smallest vec_id reachable,
    itself included) and kept (vec_id = component_id), one row per input row.

    Exact copies are one class, compared once and counted by their number.  The
    number of pivots, sampled from the vectors, is the square root of the number
    of classes, up to ``most_pivots``.  No two pivots lie within twice the angle of a link, so a
    group of near copies has few of its own and its members share them.  Every
    class is indexed under its ``nearest`` pivots, and pairs with a pivot in common are verified
    in double precision.  Long lists are split so that each pair still meets.
    Rows with a null label or id, or a vector that can't be compared (see
    ``vectors.usable``), have no links and are their own component.  Vectors are
    compared with those of their own length.
    """
    length = F.coalesce(F.size("embedding"), F.lit(-1))
    first, *others = lengths_of(rows) or [0]
    # Vectors that can't be compared go with the most common length.
    found = link_vectors(rows.where(~length.isin(others)) if others else rows, threshold, nearest, most_pivots, most)
    for n in others:
        found = found.unionByName(link_vectors(rows.where(length == n), threshold, nearest, most_pivots, most))
    return found


def link_vectors(rows: DataFrame, threshold: float, nearest: int, most_pivots: int, most: int) -> DataFrame:
    """:func:`near_duplicate_vectors` for vectors of one length."""
    twice = [F.xxhash64("embedding", F.lit(i)).alias(f"hash_{i}") for i in (1, 2)]
    identity = ["label", "hash_1", "hash_2"]
    known = usable(rows.where("label is not null and vec_id is not null")
                   .select("vec_id", "label", "embedding"))
    classes = materialize(known.select("*", *twice).groupBy(*identity).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding")), "vector-classes")
    count = classes.count()
    wanted = min(most_pivots, max(2 * nearest, math.isqrt(count)))
    # Bounded by ``most_pivots``; more than wanted, as close ones are passed over.
    sample = sorted(bounded_sample(classes, min(most_pivots, 4 * wanted), "hash_1")
                    .select("node", "embedding").collect())
    if not sample:
        pivots = np.zeros((1, 1))
    else:
        drawn = np.random.default_rng(5).permutation(unit(np.array([r["embedding"] for r in sample])))
        pivots = spread_pivots(drawn, 2 * threshold ** 2 - 1, wanted)

    @F.arrow_udf("array<int>")
    def describe(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        return pa.array(list(nearest_pivots(unit(matrix(vectors)), pivots, nearest).astype(np.int32)),
                        pa.list_(pa.int32()))

    described = materialize(classes.select("label", "node", "copies", "embedding",
                                           describe("embedding").alias("pivots")), "vector-pivots")
    lists = described.withColumn("pivot", F.explode("pivots"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        task = np.stack([table[c].to_numpy() for c in ("label", "pivot", "first", "second", "block")], 1)
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        order = np.lexsort((node, *task.T[::-1]))
        task, node, copies = task[order], node[order], copies[order]
        x, near = unit(matrix(table["embedding"]))[order], matrix(table["pivots"])[order]
        names, code = np.unique(node, return_inverse=True)
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        starts, ends = runs(task)
        for i, (a, b) in enumerate(zip(starts, ends)):
            same = task[a, 2] == task[a, 3]
            if same:
                c, d = a, b
            elif i + 1 < len(starts) and (task[starts[i + 1], :4] == task[a, :4]).all():
                c, d = starts[i + 1], ends[i + 1]
            else:
                continue
            close = x[a:b] @ x[c:d].T >= threshold - 1e-9
            left, right = np.nonzero(np.triu(close, 1) if same else close)
            left, right = left + a, right + c
            # A pair is counted in the first list that both are in.
            common = near[left][:, :, None] == near[right][:, None, :]
            first = np.where(common.any(axis=2), near[left], np.iinfo(np.int32).max).min(axis=1)
            good = (first == task[a, 1]) & ((x[left] * x[right]).sum(axis=1) >= threshold)
            left, right = left[good], right[good]
            np.add.at(links, code[left], copies[right])
            np.add.at(links, code[right], copies[left])
            root = join_roots(root, code[left], code[right])
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(links[linked]),
                                          pa.array(names[root[linked]])], ["a", "links", "b"])

    keys = ["label", "pivot"]
    found = materialize(meeting_tasks(lists, keys, "node", most)
                        .repartition(*keys, "first", "second")
                        .mapInArrow(verify, "a long, links long, b long"), "vector-links")
    roots = connected_components(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = materialize(
        classes.select(*identity, "node", "copies").join(links, "node", "left")
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "vector-groups")
    least = placed.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = placed.join(least, "root").select(
        *identity, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    value = F.col("embedding").cast("array<double>")
    return (rows.select("vec_id", "label", value.alias("embedding")).select("vec_id", "label", *twice)
            .join(groups, identity, "left")
            .withColumn("n_links", F.when(F.col("vec_id").isNull(), 0).otherwise(
                F.coalesce("n_links", F.lit(0))).cast("long"))
            .withColumn("component_id", F.when(F.col("vec_id").isNotNull(),
                                               F.coalesce("component_id", "vec_id")))
            .select("vec_id", "label", "n_links", "component_id",
                    (F.col("vec_id") == F.col("component_id")).alias("kept")))
