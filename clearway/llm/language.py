"""Language identification by compression.

Text compresses best with a dictionary of its own language: each language gets a
raw-content zstandard dictionary made of labelled text, a document is compressed
with every dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.sampling import hashed_share

UNDETERMINED = "und"
#: Bytes compressed at a time: short enough for the dictionary to matter in long texts.
PIECE = 4096
#: Faster levels miss short matches with the dictionary and tell languages apart less well.
LEVEL = 5
#: Ends every dictionary and every piece.  It costs the same few bytes in each language, and
#: keeps short texts from being stored instead of compressed, which would make all results equal.
FILLER = b" 0123456789 9876543210 0246813579 1357902468 5432109876 6789012345 "
#: A-Z in lower case; ASCII that is not a letter becomes a space.
LETTERS = bytes(i if i > 127 or chr(i).islower() else i + 32 if chr(i).isupper() else 32
                for i in range(256))


def letters_of(text: bytes) -> bytes:
    """The words of a UTF-8 text without digits, punctuation and ASCII case."""
    return b" ".join(text.translate(LETTERS).split())


def language_dictionaries(labelled: DataFrame, size: int = 64 * 1024,
                          passage: int = 512) -> dict[str, bytes]:
    """One dictionary of up to ``size`` bytes per language, the most common language first.

    ``labelled`` has doc_id, text and lang.  Each dictionary joins passages of
    ``passage`` characters from about ``size`` / ``passage`` documents of its
    language, chosen by hash, so what the driver gathers is bounded by the
    number of languages.  Rows without text or language are ignored.
    """
    labelled = labelled.where("text is not null and lang is not null")
    wanted = 2 * size / passage
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, wanted / n)])
    start = F.floor(hashed_share("text") * F.greatest(F.length("text") - passage, F.lit(1))) + 1
    passages = (labelled.where(hashed_share("doc_id", "text") < share[F.col("lang")])
                .select("lang", F.substring("text", start, F.lit(passage)).alias("passage")))
    found: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sorted(passages.collect()):
        found[row["lang"]].append(letters_of(row["passage"].encode()))
    return {lang: b" ".join(texts)[-size:] for lang, texts in found.items() if any(texts)}


def compressor_of(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def compressed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Bytes that each compressor needs for the whole text, piece by piece."""
    pieces = [text[i:i + PIECE] + FILLER for i in range(0, len(text), PIECE)]
    return [sum(len(c.compress(p)) for p in pieces) for c in compressors]


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes],
                      margin: float = 0.002) -> DataFrame:
    """Add lang_pred, score and accepted to ``documents``.

    ``score`` (0 to 1) is how much smaller the best result is than the second
    best, as a share of the latter.  ``accepted`` is false where it is below
    ``margin``, whatever the length of the text; ties go to the language
    that comes first in ``dictionaries``.  Texts that are null or hold no letter
    get 'und' and score 0 and are not accepted.  Columns of these names are
    replaced.
    """
    languages = list(dictionaries)

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        compressors = [compressor_of(dictionaries[x]) for x in languages]
        names, scores = [], []
        for text in texts:
            text = letters_of(text.as_buffer().to_pybytes()) if text.is_valid else b""
            sizes = compressed_sizes(text, compressors) if text else []
            if not sizes:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best, *rest = sorted(sizes)
            names.append(languages[sizes.index(best)])
            scores.append(1 - best / rest[0] if rest else 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (documents.withColumn("__found", classify(F.col("text").cast("string")))
            .withColumn("__letter", has_letter)
            .withColumn("lang_pred", F.when(F.col("__letter"), F.col("__found.lang_pred"))
                        .otherwise(UNDETERMINED))
            .withColumn("score", F.when(F.col("__letter"), F.col("__found.score")).otherwise(0.0))
            .withColumn("accepted", F.col("__letter") & (F.col("score") >= margin))
            .drop("__found", "__letter"))
