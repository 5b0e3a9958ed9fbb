"""The jobs over a folder and the corpus pipeline, on invented tables with odd rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from clearway.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that operators also use for their results.
CLASHING = {"score": 5, "accepted": False, "lang_pred": "zz", "size": 3, "shard": 9, "fingerprint": "f", "root": 1,
            "component_id": 1, "spans": "s", "token_ids": "t", "taken": 0, "copies": 4}
ENGLISH = "the ship left the harbour with boxes for the market and the crew was glad about it".split()
GERMAN = "das schiff verliess den hafen mit kisten und die mannschaft war froh über den markt".split()


def invented_texts() -> list[str | None]:
    dice = random.Random(8)
    texts = [" ".join(dice.choices(words, k=60)) for words in (ENGLISH, GERMAN) for _ in range(40)]
    copy = " ".join(dice.choices(ENGLISH, k=90)) + " mail someone@example.org"
    return [*texts, copy, copy, None, "", "  ", "12 34", "x", "the harbour " * 3000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = invented_texts()
    rows = [(i, t, None if t is None or not t.strip() else "de" if "und" in t or "schiff" in t else "en",
             [None, "web", "books", "web"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.withColumns({c: F.lit(v) for c, v in CLASHING.items()}).write.parquet(f"{path}/documents.parquet")
    # Made-up marks: English texts are good ones, German texts bad ones.
    labels = [(i, int(i < 40), int(i >= 40)) for i in range(80)] + [(3, 1, 0), (None, 1, 1), (81, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    dice = random.Random(9)
    # Vectors of two lengths: the even ids of one, the odd ones of the other.
    vectors = [[dice.gauss(0, 1) for _ in range(4 + i % 2)] for i in range(120)]
    vectors += [vectors[0], vectors[1], None, [0.0] * 4, [float("nan")] * 4]
    spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int") \
        .write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_mix_takes_every_source_near_its_target(spark, folder):
    found = by_id(queries.mixed_documents(spark, folder))
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(invented_texts())}
    assert {i: r["size"] for i, r in found.items()} == sizes
    assert all(r.taken <= 2 * r["size"] for r in found.values())
    for target in {r.target for r in found.values()}:
        rows = [r for r in found.values() if r.target == target]
        assert abs(sum(r.taken for r in rows) - target) <= 2 * max(r["size"] for r in rows)


def test_copies_share_a_group(spark, folder):
    found, texts = by_id(queries.near_duplicate_documents(spark, folder)), invented_texts()
    assert len(found) == len(texts) and found[81].component_id == found[80].component_id
    assert {found[texts.index(t)].fingerprint for t in (None, "", "  ")} == {"0" * 16}


def test_shards_hold_every_document_once(spark, folder):
    found, texts = by_id(queries.sharded_documents(spark, folder)), invented_texts()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (found[i]["size"], found[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
    for shard in {r.shard for r in found.values()}:
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_languages_of_held_out_documents(spark, folder):
    found, texts = by_id(queries.document_languages(spark, folder)), invented_texts()
    assert {found[texts.index(t)].lang_pred for t in (None, "", "  ", "12 34")} == {"und"}
    unseen = [i for i in range(80) if found[i].held_out]
    assert unseen and all(found[i].lang_pred == ("en" if i < 40 else "de") for i in unseen)


@pytest.mark.parametrize("job, good", [(queries.document_quality, 1), (queries.document_toxicity, 0)])
def test_scores_of_held_out_documents(spark, folder, job, good):
    found = by_id(job(spark, folder))
    assert len(found) == len(invented_texts()) and all(0 <= r.score <= 1 for r in found.values())
    unseen = [i for i in range(80) if found[i].held_out]
    assert [found[i].predicted for i in unseen] == [good if i < 40 else 1 - good for i in unseen]


def test_tokens_equal_those_of_the_library(spark, folder):
    ranks = byte_bpe.read_ranks(queries.default_ranks())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.tokenized_documents(spark, folder))
    for i, t in enumerate(invented_texts()):
        ids = library.encode_ordinary(t or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(b"".join(n.to_bytes(4, "little") for n in ids)).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_personal_data_is_counted(spark, folder):
    found = by_id(queries.personal_data_spans(spark, folder))
    assert {i for i, r in found.items() if r.n_email} == {80, 81}


def test_vectors_of_both_lengths_find_neighbours_and_links(spark, folder):
    near = queries.nearest_embeddings(spark, folder).collect()
    assert {(r.query_id, r.rank) for r in near} == {(q, k) for q in (0, 50, 100) for k in range(1, 6)}
    assert next(r.vec_id for r in near if (r.query_id, r.rank) == (0, 1)) == 120
    links = by_id(queries.near_duplicate_embeddings(spark, folder), "vec_id")
    assert len(links) == 125 and links[120].component_id == 0 and links[121].component_id == 1
    assert [links[i].n_links for i in (122, 123, 124)] == [0, 0, 0]


def test_pipeline_decisions_take_effect(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in tokens.collect()}
    texts = invented_texts()
    assert not kept & {texts.index(t) for t in (None, "", "  ", "12 34")}
    assert len(kept & {80, 81}) <= 1 and len(kept) > 40
    ranks = byte_bpe.read_ranks(queries.default_ranks())
    decoded = tokens.select(byte_bpe.decode_tokens("token_ids", ranks).cast("string").alias("text")).collect()
    assert not any("someone@example.org" in r.text for r in decoded)


def test_pipeline_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for docs_in in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs_in, folder).columns == docs.columns
        assert corpus_pipeline.tokenize(spark, docs.where("false"), folder).count() == 0
