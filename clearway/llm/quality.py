"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label.  Every
passage is encoded; gated attention learns which passages tell the label, and
the weighted sum of the passages is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.sampling import bounded_sample, hashed_share

#: Bytes of a passage.
PASSAGE = 1000
#: Kinds of bytes: lower and upper case letters, digits, space, line end, end of
#: sentence, comma and quotes, other symbols one by one, parts of other characters.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
         ".?", ",;:'\"()-", "!", "#", "$", "%&", "*", "|", "<>{}[]=/\\_~^`+@"]
KIND = np.full(256, len(KINDS) + 1, np.int64)
KIND[:128] = len(KINDS)
for number, characters in enumerate(KINDS):
    KIND[list(characters.encode())] = number
SIDE = len(KINDS) + 2
#: Buckets of words; the encoder learns a vector for each of them.
WORDS = 256
#: Pairs of kinds, buckets of words, the share of distinct words and the length of the passage.
FEATURES = SIDE * SIDE + WORDS + 2


def words_of(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and a 64-bit hash of the whole word, A-Z in lower case."""
    at = np.flatnonzero(raw > 32)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    weights = np.multiply.accumulate(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    letters = raw[at].astype(np.uint64)
    letters[(letters >= 65) & (letters <= 90)] += np.uint64(32)
    found = np.add.reduceat((letters + np.uint64(1)) * weights[place], first)
    return at[first], (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def shares(passage: np.ndarray, feature: np.ndarray, count: int, features: int) -> np.ndarray:
    """Square roots of the shares of each feature in the passages."""
    found = np.bincount(passage * features + feature, minlength=count * features).reshape(count, -1)
    return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))


def passages_of(text: bytes) -> np.ndarray:
    """One row of features for every passage of a whole text; an empty text is one empty passage.

    A word belongs to the passage in which it starts.
    """
    raw = np.frombuffer(text, np.uint8)
    count = max(1, -(-len(raw) // PASSAGE))
    found = np.zeros((count, FEATURES), np.float32)
    if not len(raw):
        return found
    kinds = KIND[raw]
    pairs = SIDE * SIDE
    found[:, :pairs] = shares(np.arange(len(raw) - 1) // PASSAGE, kinds[:-1] * SIDE + kinds[1:], count, pairs)
    starts, words = words_of(raw)
    passage = starts // PASSAGE
    found[:, pairs:-2] = shares(passage, (words >> np.uint64(56)).astype(np.int64), count, WORDS)
    order = np.lexsort((words, passage))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (np.diff(passage[order]) != 0)
    found[:, -2] = np.bincount(passage[order][new], minlength=count) / np.maximum(
        np.bincount(passage, minlength=count), 1)
    found[:, -1] = np.minimum(len(raw) - np.arange(count) * PASSAGE, PASSAGE) / PASSAGE
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def attend(model: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> tuple:
    """Scores of the documents whose passages begin at ``starts``, with what the gradient needs."""
    hidden = np.tanh(x @ model["encode"] + model["encode_bias"])
    tell, gate = np.tanh(hidden @ model["tell"]), sigmoid(hidden @ model["gate"])
    weight = np.exp(np.clip((tell * gate) @ model["weigh"], -30, 30))
    sizes = np.diff(np.r_[starts, len(x)])
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    document = np.add.reduceat(hidden * weight[:, None], starts)
    return sigmoid(document @ model["score"] + model["score_bias"]), hidden, tell, gate, weight, document, sizes


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 400,
                rate: float = 0.01, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Fit the encoder, the gated attention and the scorer to document labels, by Adam."""
    random = np.random.default_rng(5)
    x = np.concatenate(bags).astype(np.float64)
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    shape = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "tell": (hidden, hidden),
             "gate": (hidden, hidden), "weigh": (hidden,), "score": (hidden,), "score_bias": (1,)}
    model = {k: random.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shape.items()}
    mean, square = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
    for step in range(1, steps + 1):
        score, h, tell, gate, weight, document, sizes = attend(model, x, starts)
        error = (score - labels) / len(labels)
        to_document = error[:, None] * model["score"]
        spread = np.repeat(to_document, sizes, axis=0)
        gain = (spread * h).sum(axis=1)
        average = np.repeat(np.add.reduceat(weight * gain, starts), sizes)
        to_weight = weight * (gain - average)
        to_both = to_weight[:, None] * model["weigh"]
        to_tell, to_gate = to_both * gate * (1 - tell ** 2), to_both * tell * gate * (1 - gate)
        to_hidden = (spread * weight[:, None] + to_tell @ model["tell"].T + to_gate @ model["gate"].T)
        to_hidden *= 1 - h ** 2
        slope = {"encode": x.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0),
                 "tell": h.T @ to_tell, "gate": h.T @ to_gate, "weigh": (tell * gate).T @ to_weight,
                 "score": document.T @ error, "score_bias": np.array([error.sum()])}
        for k, g in slope.items():
            g = g + decay * model[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model[k] = model[k] - rate * (mean[k] / (1 - 0.9 ** step)
                                          / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = 6000,
                  most_passages: int = 20_000) -> dict[str, np.ndarray]:
    """Learn from about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1; other values are ignored).  Only passages of
    the sample reach the driver, as features.  If they were more than about ``most_passages``,
    fewer documents are taken, each still whole; one longer than that alone is not learned from.
    Without labels every text scores one half.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality") \
        .dropDuplicates(["doc_id"])
    # Bounded by ``most``.
    sample = F.broadcast(bounded_sample(known, most, "doc_id"))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passages_of(t.as_buffer().to_pybytes() if t.is_valid else b"").tobytes()
                         for t in texts], pa.binary())

    size = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / PASSAGE), F.lit(1))
    known = documents.join(sample, "doc_id").where(size <= most_passages)
    passages = known.agg(F.sum(size)).first()[0] or 0
    known = known.where(hashed_share("doc_id", "quality") < most_passages / max(passages, 1))
    rows = known.select("doc_id", "quality", encode("text").alias("x")).collect()
    if not rows:
        return {k: np.zeros(s) for k, s in {
            "encode": (FEATURES, 1), "encode_bias": 1, "tell": (1, 1), "gate": (1, 1), "weigh": 1,
            "score": 1, "score_bias": 1}.items()}
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["x"])))
    bags = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in rows]
    return fit_quality(bags, np.array([r["quality"] for r in rows], np.float64))


def quality_score(text: str, model: dict[str, np.ndarray]) -> F.Column:
    """Score (0 to 1) of every whole text; higher means that label 1 is likelier.

    Null counts as empty, and an empty text is scored as one empty passage.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, bags, size = [], [], 0
        for i, t in enumerate(texts):
            bags.append(passages_of(t.as_buffer().to_pybytes() if t.is_valid else b""))
            size += len(bags[-1])
            if size > 4000 or i == len(texts) - 1:
                starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
                found.append(attend(model, np.concatenate(bags), starts)[0])
                bags, size = [], 0
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(F.col(text).cast("string"))
