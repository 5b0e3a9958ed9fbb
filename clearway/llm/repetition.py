"""Stretches of text that repeat with a fixed period.

A run is a stretch of consecutive words that are equal at a distance of its
period.  A text is first split at words too rare to lie in a run, again and again
until nothing changes; what is left is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"


def surviving_segments(codes: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Segments (start, end) in which every word occurs at least twice.

    A run repeats each of its words, so a word that occurs once in its segment
    lies in no run and splits the segment; segments under ``shortest`` words are
    dropped.  Splitting makes other words rare, hence the recursion.
    """
    at = np.arange(len(codes))
    while len(at) >= shortest:
        edges = np.flatnonzero(np.diff(at) != 1) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(at)]
        segment = np.repeat(np.arange(len(starts)), ends - starts)
        _, which, count = np.unique(segment * (int(codes.max()) + 1) + codes[at],
                                    return_inverse=True, return_counts=True)
        stays = (count[which] > 1) & ((ends - starts)[segment] >= shortest)
        if stays.all():
            return list(zip(at[starts].tolist(), (at[ends - 1] + 1).tolist()))
        at = at[stays]
    return []


def matching_reach(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` whose words equal those ``lag`` later, as (start, end)."""
    low = high = at
    step, last = 64, len(codes) - lag
    while high < last:
        stop = min(high + step, last)
        differ = np.flatnonzero(codes[high:stop] != codes[high + lag:stop + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, step = stop, step * 2
    step = 64
    while low > 0:
        stop = max(low - step, 0)
        differ = np.flatnonzero(codes[stop:low] != codes[stop + lag:low + lag])
        if len(differ):
            low = stop + int(differ[-1]) + 1
            break
        low, step = stop, step * 2
    return low, high


def scan_lags(codes: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment, by comparing it with itself at every lag.

    A run of period q has q matches in a row or more, so it contains a whole
    block of b words that starts at a multiple of b, for any b up to q / 2.  Only
    those blocks are compared at each lag, by names that equal blocks share; the
    work grows with the length times its logarithm.
    """
    size = len(codes)
    until, period = np.zeros(size, np.int64), np.ones(size, np.int64)
    found: list[tuple[int, int, int]] = []
    block, names = 1, codes
    lags = range(1, min(4, size // 2 + 1))
    while len(lags):
        anchors = np.arange(0, size - block + 1, block)
        for lag in lags:
            here = anchors[:np.searchsorted(anchors, size - block - lag, side="right")]
            here = here[names[here] == names[here + lag]]
            # Inside a run of a shorter period that explains this lag as well.
            known = (until[here] >= here + block + lag) & (
                (period[here] <= block) | (lag % period[here] == 0))
            passed = -1
            for at in here[~known].tolist():
                if at < passed:
                    continue
                low, passed = matching_reach(codes, at, lag)
                length = passed - low + lag
                if length < max(shortest, 2 * lag) or until[low] >= low + length:
                    continue  # too short, or part of a run with a shorter period
                found.append((low, length, lag))
                inside = slice(low, low + length)
                further = until[inside] < low + length
                period[inside][further] = lag
                until[inside][further] = low + length
        lags = range(lags.stop, min(8 * block, size // 2 + 1))
        paired = names[:-block].astype(np.int64) * (int(names.max()) + 1) + names[block:]
        names = np.unique(paired, return_inverse=True)[1]
        block *= 2
    return found


def periodic_runs(words: list[bytes], shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every run (start, length, period) of a list of words, by start and period."""
    if len(words) < shortest:
        return []
    codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    return sorted((start + low, length, lag) for start, end in surviving_segments(codes, shortest)
                  for low, length, lag in scan_lags(codes[start:end], shortest))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, with the first period of every run only."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, lag in runs:
            kept[start + lag:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_repetition(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to documents with a ``text``.

    Words are runs of anything but ASCII white space.  A run has its smallest
    period q, at least ``shortest`` and 2 q words, and can't be extended.
    ``collapsed_text`` keeps the first q words of every run, unless another run
    drops them.  Null and empty texts have no runs and an empty ``collapsed_text``.
    Columns of these names are replaced.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed_text string")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, shorter = [], []
            for text in texts:
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = periodic_runs(words, shortest)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                shorter.append(collapsed(words, runs))
            runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.StructArray.from_arrays(
                [pa.array(found, runs_type), pa.array(shorter, pa.binary()).cast(pa.string())],
                ["runs", "collapsed_text"])

    return (documents.withColumn("__found", scan(F.col("text").cast("string")))
            .withColumns({"runs": F.col("__found.runs"), "collapsed_text": F.col("__found.collapsed_text")})
            .drop("__found"))
