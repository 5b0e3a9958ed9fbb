"""Toxicity by compression distance.

One zstandard dictionary is made of ordinary words and one of the words that only
toxic documents share.  Every word of a text is a window that is compressed with
both; the two lengths tell which kind of text explains it better.  How much a
difference in length says, and how much of it makes a document toxic, is
calibrated on labelled documents that the dictionaries were not made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.sampling import bounded_sample, hashed_share
from clearway.session import materialize

#: A-Z in lower case; ASCII that is not a letter becomes a space.
LETTERS = bytes(i if i > 127 or chr(i).islower() else i + 32 if chr(i).isupper() else 32
                for i in range(256))
#: Longer runs of letters are compressed piece by piece.
PIECE = 64
LEVEL = 9
#: Follows every window and ends both dictionaries.  It costs a few bytes each time, and
#: keeps short windows from being stored instead of compressed.
FILLER = b" the quick brown fox jumps over a lazy dog while five boxing wizards pack my liquor jugs "
#: Word beginnings of these many bytes count as well, so that inflected forms add up.
STEMS = (5, 9)
#: A window falls into a cell by its length (up to 20) and its difference in length (-15 to 16).
LENGTHS, GAINS = 21, 32
#: Windows whose length is known are remembered by each task up to this number.
REMEMBERED = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the evidence of every cell, and the weights of a document's evidence."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    weights: np.ndarray


def windows_of(text: bytes) -> set[bytes]:
    """The distinct words of a whole UTF-8 text; long runs of letters in pieces."""
    words = set(text.translate(LETTERS).split())
    long = [w for w in words if len(w) > PIECE]
    words.difference_update(long)
    return words.union(w[i:i + PIECE] for w in long for i in range(0, len(w), PIECE))


def compressor_of(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                    write_dict_id=False)


def compressed_lengths(windows: list[bytes], compressor: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes that each window needs, all windows in one call."""
    parts = [b" " + w + FILLER for w in windows]
    sizes = np.fromiter(map(len, parts), np.uint64, len(parts))
    starts = np.cumsum(sizes) - sizes
    segments = np.stack([starts, sizes], axis=1).tobytes()
    found = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(b"".join(parts), segments), threads=1)
    return np.fromiter((len(found[i]) for i in range(len(found))), np.int64, len(found))


class Windows:
    """Finds the cells of a document's windows; known windows are not compressed again."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = compressor_of(ordinary), compressor_of(toxic)
        self.known: dict[bytes, int] = {}

    def cells(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The cells of each text's windows; null counts as an empty text."""
        for text in texts:
            windows = windows_of(text.as_buffer().to_pybytes()) if text.is_valid else set()
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list(windows.difference(self.known))
            if new:
                gain = (compressed_lengths(new, self.compressors[0])
                        - compressed_lengths(new, self.compressors[1]))
                length = np.minimum(np.fromiter(map(len, new), np.int64, len(new)), LENGTHS - 1)
                cells = length * GAINS + np.clip(gain + 15, 0, GAINS - 1)
                self.known.update(zip(new, cells.tolist()))
            yield np.fromiter(map(self.known.__getitem__, windows), np.int64, len(windows))


def traits_of(cells: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """What the windows of a document say: the strongest one, two and four, all, and their number."""
    found = evidence[cells]
    strong = np.sort(np.r_[np.maximum(found, 0), np.zeros(4)])[::-1]
    return np.array([strong[0], strong[:2].sum(), strong[:4].sum(), strong.sum(), found.sum(),
                     np.log1p(len(cells)), 1.0])


def fit_weights(traits: np.ndarray, labels: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last trait is constant."""
    spread = np.maximum(traits.std(axis=0), 1e-9)
    spread[-1] = 1.0
    x, weights = traits / spread, np.zeros(traits.shape[1])
    for _ in range(50):
        score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (score - labels) / len(x) + decay * weights
        curve = (x * (score * (1 - score))[:, None]).T @ x / len(x) + decay * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights / spread


def word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with a hash of its two neighbours, once per document."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = text.as_buffer().to_pybytes().translate(LETTERS).split() if text.is_valid else []
            around = [b"", *words, b""]
            found = {(w[:PIECE], xxhash.xxh64_intdigest(a + b" " + b) >> 1)
                     for a, w, b in zip(around, words, around[2:])}
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.binary()), pa.array([c for _, c in found], pa.int64()),
                 pa.array([toxic] * len(found), pa.int32())], ["word", "context", "toxic"])


def class_dictionaries(labelled: DataFrame, size: int, least: int, contrast: float) -> tuple[bytes, bytes]:
    """A dictionary of common ordinary words and one of the words that toxic documents share.

    Words are counted by distinct neighbours, so copies of one text count once.
    A word or word beginning is toxic if it has ``least`` contexts or more in
    toxic documents and far more than its share there, measured by a likelihood
    ratio of at least ``contrast``.  Each dictionary has up to ``size`` bytes;
    no more than that reaches the Spark driver.
    """
    words = materialize(
        labelled.select("text", "toxic").mapInArrow(word_contexts, "word binary, context long, toxic int")
        .distinct().groupBy("word").agg(F.sum("toxic").alias("toxic"),
                                        F.sum(1 - F.col("toxic")).alias("ordinary")), "word-counts")
    totals = words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not totals[0] or not totals[1]:
        return b"", b""
    short, long = STEMS
    stems = F.transform(F.sequence(F.lit(short), F.least(F.length("word"), F.lit(long))),
                        lambda n: F.substring("word", 1, n))
    units = (F.when(F.length("word") < short, F.array("word"))
             .otherwise(F.array_distinct(F.array_append(stems, F.col("word")))))
    expected = (F.col("ordinary") + 1) * (totals[0] / totals[1])
    ratio = F.col("toxic") * F.ln(F.col("toxic") / expected) - F.col("toxic") + expected
    marked = (words.select(F.explode(units).alias("unit"), "toxic", "ordinary")
              .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .where((F.col("toxic") >= least) & (F.col("toxic") > expected)).withColumn("ratio", ratio)
              .where(F.col("ratio") > contrast).orderBy(F.desc("ratio"), "unit").limit(size // 6))
    toxic = [bytes(r["unit"]) for r in marked.collect()]
    common = words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(size // 6)
    known = set(toxic)
    ordinary = [w for w in (bytes(r["word"]) for r in common.select("word").collect())
                if w not in known and not any(w[:n] in known for n in range(short, long + 1))]

    def joined(best_first: list[bytes]) -> bytes:
        """The best words last, where references to them are shortest."""
        return (b" " + b" ".join(reversed(best_first)))[-size:]

    return joined(ordinary), joined(toxic)


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = 8000, size: int = 100_000,
                   least: int = 3, contrast: float = 8.0) -> ToxicityModel:
    """Learn from about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored; a document
    with both labels is toxic).  The dictionaries (see :func:`class_dictionaries`)
    are made of half of the sample, the thresholds of the other half.  Without
    labels of both kinds every text scores like the share of toxic labels, or 0.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    # Bounded by ``most``.
    sample = F.broadcast(bounded_sample(known, most, "doc_id"))
    rows = materialize(documents.select("doc_id", F.col("text").cast("string").alias("text"))
                       .join(sample, "doc_id")
                       .withColumn("calibrates", hashed_share("doc_id") * 1e6 % 2 >= 1), "toxicity-sample")
    ordinary, toxic = class_dictionaries(rows.where("not calibrates"), size, least, contrast)

    @F.arrow_udf("array<long>")
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(ordinary, toxic)
        for texts in batches:
            # Cells of one document, with the number of windows in each: bounded by the cells.
            yield pa.array([np.bincount(c, minlength=LENGTHS * GAINS) for c in windows.cells(texts)],
                           pa.list_(pa.int64()))

    found = rows.where("calibrates").select("doc_id", "toxic", cells("text").alias("cells")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["cells"]))
    counts = np.array([r["cells"] for r in found], np.int64).reshape(len(found), LENGTHS * GAINS)
    labels_of = np.array([r["toxic"] for r in found], np.float64)
    if not len(found):
        return ToxicityModel(b"", b"", np.zeros(LENGTHS * GAINS), np.array([0, 0, 0, 0, 0, 0, -30.0]))
    by_class = np.stack([counts[labels_of == 0].sum(axis=0), counts[labels_of == 1].sum(axis=0)])
    usual = by_class.sum(axis=0) / max(by_class.sum(), 1) + 1e-12
    share = (by_class + usual) / (by_class.sum(axis=1, keepdims=True) + 1)
    evidence = np.log(share[1] / share[0])
    numbers = np.arange(LENGTHS * GAINS)
    traits = np.array([traits_of(np.repeat(numbers, c), evidence) for c in counts])
    return ToxicityModel(ordinary, toxic, evidence, fit_weights(traits, labels_of))


def toxicity_score(text: str, model: ToxicityModel) -> F.Column:
    """Score (0 to 1) of every whole text; higher means that it is likelier toxic.

    Null counts as empty.  Repeated words count once, so equal texts and texts
    that repeat themselves score alike.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(model.ordinary, model.toxic)
        for texts in batches:
            traits = [traits_of(c, model.evidence) for c in windows.cells(texts)]
            found = np.array(traits).reshape(len(texts), len(model.weights)) @ model.weights
            yield pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))), pa.float64())

    return score(F.col(text).cast("string"))
