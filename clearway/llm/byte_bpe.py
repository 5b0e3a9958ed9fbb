"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space; the ``\s`` of the ``re`` module also takes some control characters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: How texts are split into words before merging; merges never cross words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A coarser split at white space that every word of SPLIT fits into.
CHUNK = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Distinct chunks whose ids a task remembers, and characters of text worked on at a time.
REMEMBERED, AT_ONCE = 300_000, 500_000
#: Words of more bytes are merged one by one, with a heap.
LONG = 256
NO_RANK = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ranked merges of one word, with the pairs in a heap and the parts in a linked list."""
    parts, count = [word[i:i + 1] for i in range(len(word))], len(word)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(ranks[pair], i, pair) for i in range(count - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j == count or parts[i] + parts[j] != pair:
            continue  # one of the two has been merged meanwhile
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[i] < count:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < count:
                pair = parts[left] + parts[after[left]]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], left, pair))
    return [ranks[part] for part in parts if part]


class Merges:
    """Ids of distinct words: ranked merges folded over the byte arrays of many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbouring tokens make, or NO_RANK."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_RANK)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as little-endian 32-bit integers.

        In each round every word merges its pair of lowest rank, the leftmost on
        ties; words without such a pair are done.
        """
        found: list[bytes] = [b""] * len(words)
        short = []
        for i, word in enumerate(words):
            if len(word) > LONG:
                found[i] = np.array(merge_long_word(word, self.ranks), "<i4").tobytes()
            elif word:
                short.append(i)
        sizes = np.array([len(words[i]) for i in short], np.int64)
        word = np.repeat(np.arange(len(short)), sizes)
        ids = self.bytes[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        rank = np.full(len(ids), NO_RANK)
        inside = np.flatnonzero(word[1:] == word[:-1])
        if len(inside):
            rank[inside] = self.rank_of(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            ends = np.r_[starts[1:], len(word)]
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == NO_RANK
            if over.any():
                raw = ids.astype("<i4").tobytes()
                for w, a, b in zip(word[starts[over]].tolist(), starts[over].tolist(), ends[over].tolist()):
                    found[short[w]] = raw[4 * a:4 * b]
                stays = np.repeat(~over, ends - starts)
                ids, word, rank, lowest = ids[stays], word[stays], rank[stays], lowest[~over]
                starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else starts[:0]
                ends = np.r_[starts[1:], len(word)]
            if not len(ids):
                break
            low = np.flatnonzero(rank == np.repeat(lowest, ends - starts))
            at = low[np.r_[True, word[low[1:]] != word[low[:-1]]]]
            ids[at] = lowest
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))  # one part before it is gone for every earlier word
            for left in (at - 1, at):
                whole = (left >= 0) & (left + 1 < len(ids))
                whole[whole] = word[left[whole]] == word[left[whole] + 1]
                rank[at[~whole]] = np.where(left[~whole] == at[~whole], NO_RANK, rank[at[~whole]])
                rank[left[whole]] = self.rank_of(ids[left[whole]], ids[left[whole] + 1])
        return found


class ChunkIds:
    """Ids of the chunks of texts; chunks seen before are looked up."""

    def __init__(self, merges: Merges):
        self.merges, self.known = merges, {}
        self.chunks, self.words = re.compile(CHUNK), regex.compile(SPLIT)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.chunks.findall(text) for text in texts]
        here = dict.fromkeys(set().union(*split))
        new = [chunk for chunk in here if chunk not in self.known]
        words = [self.words.findall(chunk) for chunk in new]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, self.merges.encode([w.encode() for w in distinct])))
        if len(self.known) + len(new) > REMEMBERED:
            here.update((c, self.known.get(c)) for c in here)
            self.known.clear()
        self.known.update((c, b"".join([ids[w] for w in ws])) for c, ws in zip(new, words))
        for chunk, found in here.items():
            if found is None:
                here[chunk] = self.known[chunk]
        return [b"".join([here[c] for c in chunks]) for chunks in split]


def in_portions(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with about AT_ONCE characters of text each; null counts as empty."""
    start, portion, size = 0, [], 0
    for i, value in enumerate(batch.column(text)):
        portion.append(value.as_py() or "")
        size += len(portion[-1])
        if size > AT_ONCE or i == batch.num_rows - 1:
            yield batch.slice(start, len(portion)), portion
            start, portion, size = i + 1, [], 0


def encode_texts(rows: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the tokens of each whole text.

    Each task merges a distinct word once, many words at a time, and joins the
    ids of a text's words.
    There are no special tokens: their strings are ordinary text.  Null and
    empty texts get an empty array.  A column of that name is replaced.
    """
    rows = rows.drop(ids)
    schema = rows.select("*", F.lit(None).cast("array<int>").alias(ids)).schema

    merges = Merges(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkIds(merges)
        for batch in batches:
            for part, texts in in_portions(batch, text):
                found = chunks.encode(texts)
                ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
                flat = np.frombuffer(b"".join(found), "<i4")
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return rows.mapInArrow(encode, schema)


def decode_tokens(ids: str, ranks: dict[bytes, int]) -> F.Column:
    """Bytes of a column of token ids: the pieces of the tokens, concatenated.

    Null gives null.  The bytes of a text's own tokens are its UTF-8 form.
    """
    pieces = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    place = {rank: i for i, rank in enumerate(sorted(ranks.values()))}
    dense = len(place) == max(place, default=-1) + 1
    by_rank = pieces if dense else {rank: pieces[i] for rank, i in place.items()}

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else
                         b"".join([by_rank[i] for i in x.values.to_numpy().tolist()])
                         for x in tokens], pa.binary())

    return decode(F.col(ids))
