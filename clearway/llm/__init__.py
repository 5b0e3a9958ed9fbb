"""Preparation of text corpora and vectors for training language models.

Every operator takes and returns DataFrames and works on whole tables; see each
module for its method, its parameters and how it treats nulls and odd rows.

    mixing        documents mixed to target weights per source
    simhash       near-duplicate documents by SimHash fingerprints
    personal_data personal identifiers found by pattern and by context
    sharding      contiguous shards of near-equal bytes
    language      language identification by compression
    vector_search approximate nearest neighbours over balanced posting lists
    warc          web archives with one gzip member per record and an offset index
    byte_bpe      byte-level BPE encoding and decoding
    quality       document quality by attention over passages
    vector_dedup  near-duplicate vectors by shared nearest pivots
    queries       jobs over a folder of tables
"""

import clearway
from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(clearway)
