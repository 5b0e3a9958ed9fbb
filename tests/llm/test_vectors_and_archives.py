"""Vector operators against brute force and web archives against what was written."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import zlib

import numpy as np
import pytest

from clearway.llm import vector_dedup, vector_search, warc
from clearway.session import run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, score string, node int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors: random ones, copies, near copies, and some that can't be compared."""
    dice = np.random.default_rng(8)
    x = dice.normal(size=(900, 24))
    x[300:340] = x[7]
    x[340:420] = x[8] + dice.normal(size=(80, 24)) * 0.06
    rows = [(i, v.astype(np.float32).tolist(), i % 3 if i < 300 else 1, "s", 1) for i, v in enumerate(x)]
    rows += [(2000, None, 1, "s", 1), (2001, [0.0] * 24, 1, "s", 1), (2002, [float("nan")] * 24, 1, "s", 1),
             (2003, [None] * 24, 1, "s", 1), (2004, [1.0], 1, "s", 1), (2005, rows[7][1], None, "s", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def cosines(rows):
    x = np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    return x @ x.T


def test_search_finds_the_nearest(vectors):
    rows = sorted((r for r in vectors.collect() if r.vec_id < 2000 or r.vec_id == 2005), key=lambda r: r.vec_id)
    near, ids = cosines(rows), np.array([r.vec_id for r in rows])
    found: dict = {}
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    asked = [i for i in ids if i % 10 == 0]
    assert sorted(found) == sorted(asked)
    hits = 0
    for q in asked:
        own = near[list(ids).index(q)]
        best = [i for _, i in sorted((-round(s, 12), i) for s, i in zip(own, ids) if i != q)][:5]
        got = sorted(found[q])
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(own[list(ids).index(i)]) for _, i, s in got)
        hits += len(set(best) & {i for _, i, _ in got})
    assert hits >= 0.9 * 5 * len(asked)
    few = vectors.where("vec_id in (1, 2, 10)")
    assert vector_search.nearest_vectors(few, few.where("vec_id = 10")).count() == 2
    assert vector_search.nearest_vectors(few.where("false"), few.where("false")).count() == 0


def test_search_finds_neighbours_in_many_small_groups(spark):
    # Invented vectors: 400 tight groups, far more than a list's neighbours.
    dice = np.random.default_rng(5)
    x = np.repeat(dice.normal(size=(400, 32)), 25, axis=0) + dice.normal(size=(10_000, 32)) * 0.1
    x = x[dice.permutation(len(x))]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    asked = np.arange(0, len(x), 50)
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -1
    best = {(q, v) for q, own in zip(asked.tolist(), near) for v in np.argsort(-own)[:5].tolist()}
    found = vector_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0")).collect()
    assert len(found) == len(best)
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(best)


def test_near_duplicates_match_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 2000]
    close = (cosines(rows) >= 0.98) & np.equal.outer([r.label for r in rows], [r.label for r in rows])
    group = np.arange(len(rows))
    for _ in rows:
        group, before = np.array([group[near].min() for near in close]), group
        if (group == before).all():
            break
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(vectors, most=50).collect()}
    assert len(found) == vectors.count()
    for i, r in enumerate(rows):
        assert found[i].n_links == close[i].sum() - 1
        assert found[i].component_id == group[i] and found[i].kept == (group[i] == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(2000, 2006))
    assert vector_dedup.near_duplicate_vectors(vectors.where("false")).count() == 0


def test_large_noisy_group_keeps_all_links(spark):
    # Invented vectors: a third of them are noisy copies of one.
    dice = np.random.default_rng(9)
    x = dice.normal(size=(4500, 32))
    x[:1500] = x[0] + dice.normal(size=(1500, 32)) * 0.12
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                 "vec_id long, embedding array<double>, label int")
    close = cosines(rows.collect()) >= 0.98
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert close.sum() > 1_000_000
    assert [found[i] for i in range(len(x))] == (close.sum(axis=1) - 1).tolist()


def test_vectors_of_every_length_are_compared(spark):
    """Two lengths in one table; queries and rows have different common ones."""
    dice = np.random.default_rng(8)
    made = {i: dice.normal(size=4 if i % 2 else 6).tolist() for i in range(60)}
    made |= {100 + i: made[i % 4] for i in range(8)}  # copies of both lengths
    rows = spark.createDataFrame([(i, v, 1) for i, v in made.items()] + [(900, None, 1), (901, [0.0] * 4, 1)],
                                 "vec_id long, embedding array<double>, label int")
    asked = rows.where("vec_id % 2 = 1 or vec_id = 2")
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    near = {i: sorted((-cosine(v, w), j) for j, w in made.items() if j != i and len(w) == len(v)) for i, v in made.items()}
    found = vector_search.nearest_vectors(rows, asked, neighbours=2).collect()
    assert {r.query_id for r in found} == {i for i in made if i % 2 or i == 2}
    assert all(abs(-near[r.query_id][r["rank"] - 1][0] - r.score) < 1e-9 for r in found)
    links = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert links == {i: sum(-c >= 0.98 for c, _ in near[i]) for i in made} | {900: 0, 901: 0}


def test_archives_hold_every_page(spark):
    same = "<p>" + "é" * 100
    pages = [(1, "http://a/\r\nX: y", same), (2, "http://b/", same), (3, None, None), (4, "u", ""), (5, "u", "short"),
             (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 50), (8, "u", "x" * 3_000_000), (None, "u", same)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as payload", "2 as file")
    folder = run_folder(spark, "warc-test")
    found = {r.record_id: r for r in warc.archive_pages(rows, folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, payload = found[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.record_type == ("revisit" if page == 2 else "response")
        assert r.refers_to == ("<urn:page:1>" if page == 2 else None)
    archives = [os.path.join(folder.removeprefix("file:"), "records", f)
                for f in os.listdir(os.path.join(folder.removeprefix("file:"), "records"))]
    read = 0
    for name in (f for f in archives if f.endswith(".warc.gz")):
        whole, raw = gzip.open(name).read(), open(name, "rb").read()
        entries = [json.loads(line) for line in open(name + ".index.jsonl")]
        members = [zlib.decompress(raw[e["offset"]:e["offset"] + e["length"]], 31) for e in entries]
        assert b"".join(members) == whole and all(m.startswith(b"WARC/1.1\r\n") for m in members)
        read += len(members)
    assert read == len(pages)


def test_archives_are_normalised_in_several_tasks(spark, scratch):
    pages = spark.range(0, 40, 1, 8).selectExpr("id page_id", "'u' url", "repeat(id, 100) html")
    files = warc.write_archives(warc.mark_revisits(pages), f"{scratch}/streams")
    index = warc.normalise_archives(files, f"{scratch}/records")
    assert index.count() == 40 and files.count() == 8
    assert index.select("_metadata.file_path").distinct().count() > 1


def test_records_are_found_across_pieces_and_members():
    records = [warc.record_bytes({"WARC-Type": "response"}, bytes([65 + i]) * i * 50) for i in range(20)]
    content = b"".join(records)
    for size in (1, 7, 1000):
        pieces = (content[i:i + size] for i in range(0, len(content), size))
        assert [r for _, r in warc.records_of(pieces)] == records
    with pytest.raises(ValueError):
        list(warc.records_of([content[:-10]]))
