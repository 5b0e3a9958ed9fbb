"""Jobs of this subpackage over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clearway.llm import (byte_bpe, language, mixing, personal_data, quality, sharding, simhash,
                          toxicity, vector_dedup, vector_search, warc)
from clearway.llm.sampling import held_out
from clearway.session import run_folder
from clearway.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixing_plan(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return sharding.shard_by_bytes(rows, 24, "size", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is never learned from."""
    documents = read(spark, folder, "documents")
    dictionaries = language.language_dictionaries(documents.where(~held_out("doc_id")))
    return language.identify_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def default_ranks() -> str:
    """Rank file of the default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                     for x in ids], pa.string())


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of what they decode to."""
    ranks = byte_bpe.read_ranks(default_ranks())
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(documents, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decode_tokens("token_ids", ranks), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of them is never learned from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out("doc_id"))
    model = quality.learn_quality(documents, labels)
    return documents.select("doc_id", held_out("doc_id").alias("held_out"),
                            quality.quality_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is never learned from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out("doc_id"))
    model = toxicity.learn_toxicity(documents, labels)
    return documents.select("doc_id", held_out("doc_id").alias("held_out"),
                            toxicity.toxicity_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    rows = read(spark, folder, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near-duplicates of its label, and its group."""
    return vector_dedup.near_duplicate_vectors(read(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.listed(F.col("spans")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("all_spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives written from all pages hold for each page."""
    number = lambda column: F.regexp_extract(column, "([0-9-]+)>", 1).try_cast("long")
    return warc.archive_pages(read(spark, folder, "pages"), run_folder(spark, "warc")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
