"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph as rows (node, root).

    ``links`` holds node pairs ``a``, ``b`` of one type, numbers or text.  In every
    round each node joins the neighbour, or itself, that comes first in a random
    order, and the links are redrawn between the nodes that were joined.  The order
    changes from round to round, so long chains shrink as fast as stars.  Nothing
    but the question whether links are left reaches the Spark driver.  Every node
    linked to another gets one row, and nodes share a ``root`` exactly when links connect them.
    """
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct(),
                        "links")
    joined: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(joined))).alias("h"),
                                  F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("node"))
                           .agg(F.min(F.least(rank("a"), rank("b"))).alias("best"))
                           .select("node", F.col("best.node").alias("root")), "component-round")
        joined.append(step)
        links = materialize(
            links.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined[0]
    for step in joined[1:]:
        roots = (roots.join(step.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return roots
