"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.grouping import meeting_tasks
from clearway.operators.components import connected_components
from clearway.session import materialize

#: Shingles hashed at a time, so that a very long text needs no more memory than a long one.
BLOCK = 1 << 16
#: Node pairs followed at a time.
FRONTIER = 1 << 19


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of one UTF-8 text: bit i is set if over half the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        part = np.array([hashed(joined[a:b], 42)
                         for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], np.uint64)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprint(text: str, shingle: int = 4) -> F.Column:
    """Column with the 64-bit SimHash of a text column, as a signed long.

    A-Z is lower-cased, words are runs of anything but ASCII white space, and
    each run of ``shingle`` words is hashed by XXH64, repeats included.  Shorter
    texts are one shingle; null texts and texts without words get 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                 for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(F.col(text).cast("string"))


def close_pairs(keys: np.ndarray, roots: np.ndarray, budget: int) -> Iterator[tuple]:
    """Pairs of keys that differ in ``budget`` bits or fewer, by a binary trie joined with itself.

    ``keys`` (uint64) are sorted within the ranges of ``roots``; each root is a
    row (start, end, start, end) naming two tries, or one trie twice.  A trie
    node is the range of keys with a common prefix.  Node pairs descend together one bit at a
    time; each branch apart adds a differing bit, and a pair over the budget
    is dropped with everything below it.  Pairs of single keys are compared at once.
    Yields two arrays of positions.
    """
    zeros: dict[int, np.ndarray] = {}

    def middle(low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        if depth not in zeros:
            bit = (keys >> np.uint64(63 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate(([0], np.cumsum(bit == 0)))
        return low + zeros[depth][high] - zeros[depth][low]

    todo = [(0, roots, np.zeros(len(roots), np.int8))]
    while todo:
        depth, pairs, apart = todo.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            todo += [(depth, pairs[:half], apart[:half]), (depth, pairs[half:], apart[half:])]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        if single.any():
            a, b = pairs[single, 0], pairs[single, 2]
            near = (np.bitwise_count(keys[a] ^ keys[b]) <= budget) & (a != b)
            yield a[near], b[near]
            pairs, apart = pairs[~single], apart[~single]
        if not len(pairs) or depth == 64:
            continue
        a0, a2, b0, b2 = pairs.T
        a1, b1 = middle(a0, a2, depth), middle(b0, b2, depth)
        mirrored = a0 == b0  # a trie with itself: one of the two crossings is enough
        found = [(np.stack(x, axis=1), apart + far, keep) for x, far, keep in (
            ((a0, a1, b0, b1), 0, True), ((a1, a2, b1, b2), 0, True),
            ((a0, a1, b1, b2), 1, True), ((a1, a2, b0, b1), 1, ~mirrored))]
        below = []
        for child, far, keep in found:
            keep = keep & (far <= budget) & (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3])
            below.append((child[keep], far[keep]))
        todo.append((depth + 1, np.concatenate([x for x, _ in below]),
                     np.concatenate([x for _, x in below]).astype(np.int8)))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; ``root`` holds each position's smallest member."""
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return root
        low = np.minimum(ra, rb)
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while (root[root] != root).any():
            root = root[root]


def fingerprint_links(fingerprints: DataFrame, bits: int = 4, most: int = 2000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` differing bits.

    ``fingerprints`` has distinct values in the column ``fingerprint``.  The 64
    bits are cut into ``bits`` + 1 bands; two close fingerprints agree in one of them at
    least, so the tries are built per band value.  Only links that span each
    task's groups are returned, never all pairs of a group.
    """
    edges = [round(i * 64 / (bits + 1)) for i in range(bits + 2)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"),
                               F.shiftrightunsigned("fingerprint", lo)
                               .bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
                      for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    banded = fingerprints.select("fingerprint", F.explode(bands).alias("at")).select(
        "fingerprint", "at.band", "at.value")
    keys = ["band", "value"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        column = lambda name: table[name].to_numpy()
        prints = column("fingerprint").view(np.uint64)
        order = np.lexsort((prints, column("block"), column("second"), column("first"),
                            column("value"), column("band")))
        prints = prints[order]
        task = np.stack([column(c)[order] for c in ("band", "value", "first", "second", "block")], 1)
        starts = np.flatnonzero(np.r_[True, (task[1:] != task[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(task)]
        head = task[starts]
        alone = head[:, 2] == head[:, 3]
        meets = np.flatnonzero((head[1:, :4] == head[:-1, :4]).all(axis=1))
        roots = np.concatenate([
            np.stack([starts, ends, starts, ends], 1)[alone],
            np.stack([starts[meets], ends[meets], starts[meets + 1], ends[meets + 1]], 1)])
        values, code = np.unique(prints, return_inverse=True)
        root = np.arange(len(values))
        for a, b in close_pairs(prints, roots, bits):
            root = join_roots(root, code[a], code[b])
        moved = np.flatnonzero(root != np.arange(len(values)))
        yield pa.RecordBatch.from_arrays([pa.array(values[moved].view(np.int64)),
                                          pa.array(values[root[moved]].view(np.int64))], ["a", "b"])

    dealt = meeting_tasks(banded, keys, "fingerprint", most)
    return dealt.repartition(*keys, "first", "second").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``bits`` differing bits or fewer.

    Returns doc_id, text_hash, fingerprint (long), root (the group's key) and
    component_id, the smallest doc_id reachable (null only if no document of the
    group has an id); one row per input row.
    Null and empty texts share the fingerprint 0 and link like any other.
    """
    prints = materialize(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                          fingerprint("text", shingle).alias("fingerprint")),
                         "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), bits))
    placed = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    placed = materialize(placed, "fingerprint-groups")
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "root").select("fingerprint", "root", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root",
                                                    "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Keep one document of every group: the one with the smallest doc_id, null last.

    Of several rows with that id the one with the smallest text hash stays, once.
    Columns are those of ``documents``.
    """
    placed = materialize(near_duplicates(documents, shingle, bits), "near-duplicates")
    kept = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("best"))
    stays = (F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
             & F.col("text_hash").eqNullSafe(F.col("best.text_hash")))
    # Only what needs a decision: documents that go, and ids that repeat.
    decided = materialize(
        placed.join(kept, "root")
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.max(stays).alias("__stays"), F.count("*").alias("__rows"))
        .where("not __stays or __rows > 1"), "near-duplicate-decisions")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.xxhash64("text").eqNullSafe(F.col("__hash"))
    once = documents.join(decided, same, "left_anti")
    repeated = decided.where("__stays")
    if repeated.isEmpty():
        return once
    return once.unionByName(documents.join(repeated, same).dropDuplicates(["__id", "__hash"])
                            .select(*documents.columns))
