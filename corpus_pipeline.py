"""From raw documents to tokens: the stages of corpus preparation, in order.

Each stage takes the documents that its predecessor kept and returns documents
of the same columns; the last returns token ids.  ``run`` applies all of them to
the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway.llm import byte_bpe, language, mixing, personal_data, simhash
from clearway.llm.queries import default_ranks
from clearway.session import materialize
from clearway.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told; set ``lang``."""
    found = language.identify_language(docs, language.language_dictionaries(docs))
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks(default_ranks()))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_identifiers),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored once."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
