"""Stretches of text that repeat themselves, found while reading word by word.

A square is a stretch of words that stands twice in a row.  Squares are caught as the text grows:

* Every completed block of 2^k words, counted from the start of the text, has a catcher for periods
  from 2^k to 2^(k+1) words.  An appended word completes one suffix of 2^k words, and exactly one of
  those catchers is at the right distance to compare its block with that suffix.  So a word costs one
  comparison for each power of two, and a text of n words n * log(n) in all.
* Blocks and suffixes are compared by names of 64 bits; those of one size are made from those of half
  the size.  Numpy does the comparisons of one size for all words of a text at once.
* Squares that were caught side by side with the same period are one run.  Its ends lie within a block
  of the caught ones and are found by comparing words.

A run here repeats three times at least, so it holds a completed block that is caught.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import mix

LEAST_WORDS = 24  # words in a run, at least
_PAIR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # first word, number of words, period


def _caught(names: np.ndarray, size: int, shortest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, first word, end) of the blocks that were met again, neighbours of one period joined.

    ``names`` are those of all suffixes of ``size`` words.  The shortest blocks also catch periods below their size.
    """
    blocks = np.repeat(names[::size], size)
    met = np.flatnonzero(names[size:] == blocks[:len(names) - size]) + size
    block = met // size - 1
    if shortest:
        again = np.flatnonzero(names == blocks[:len(names)])
        again = again[again % size > 0]
        met, block = np.concatenate([met, again]), np.concatenate([block, again // size])
    period = met - block * size
    order = np.lexsort((block, period))
    period, block = period[order], block[order]
    new = np.ones(len(period), bool)
    new[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)
    last = np.roll(new, -1)
    return period[new], block[new] * size, (block[last] + 1) * size


def _within(found: list[Run], period: np.ndarray, first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of the caught squares only repeat a run of a shorter period that was found before.

    Runs of periods below ``size`` share fewer than 2 * ``size`` words, so at most one can hold a square.
    """
    long = np.array([r for r in found if r[1] >= 2 * size and r[2] < size], np.int64).reshape(-1, 3)
    if not len(long):
        return np.zeros(len(period), bool)
    start, length, short = long[np.argsort(long[:, 0])].T
    holder = np.searchsorted(start, first, side="right") - 1
    return (holder >= 0) & (end + period <= (start + length)[holder]) & (period % short[holder] == 0)


def runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """All runs of at least ``least`` words and three periods, in order of first word and period.

    ``words`` holds a 64-bit name for each word of one text.  A run has the smallest period that its words
    have, and no neighbouring word continues it.  ``least`` must be 3 or more.
    """
    n, size, names = len(words), 1, words
    while size * 2 <= (2 * -(-least // 3) + 1) // 2 and len(names) > size:
        names, size = mix(names[:-size] * _PAIR + names[size:]), 2 * size
    shortest, found = size, {}
    while n >= (least if size == shortest else 3 * size):
        period, first, end = _caught(names, size, size == shortest)
        new = ~_within([(s, e - s, p) for (s, e), p in found.items()], period, first, end, size)
        for p, a, b in zip(period[new].tolist(), first[new].tolist(), end[new].tolist()):
            low, high = max(0, a - size), min(n - p, b + size)
            differ = np.flatnonzero(words[low:a] != words[low + p:a + p])
            a = low + int(differ[-1]) + 1 if len(differ) else low
            differ = np.flatnonzero(words[b:high] != words[b + p:high + p])
            b = (b + int(differ[0]) if len(differ) else high) + p
            if b - a >= max(least, 3 * p):
                found.setdefault((a, b), p)  # shorter periods come first
        names, size = mix(names[:-size] * _PAIR + names[size:]), 2 * size
    return sorted((a, b - a, p) for (a, b), p in found.items())


def find(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs, and its text with every run cut to one period.

    Words are separated by spaces and the control characters 09 to 0D, numbered from 0, and equal only
    when all their bytes are.  ``runs`` holds (start, length, period) in words, ordered by start and
    period.  ``collapsed`` joins by one space the words that no run holds after its first period.  A null
    or empty text has no runs and an empty ``collapsed``.  Rows are worked on one by one: a doc_id may be
    null or repeated, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for value in batch.column(1).cast(pa.binary()):
                words = (value.as_py() or b"").split()
                own = runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), least) if len(words) >= least else []
                if own:
                    keep = np.ones(len(words), bool)
                    for start, length, period in own:
                        keep[start + period:start + length] = False
                    words = compress(words, keep.tolist())
                found.append([dict(zip(("start", "length", "period"), r)) for r in own])
                collapsed.append(b" ".join(words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(collapsed, pa.binary()).view(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summaries(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """One row for each row of ``documents``: the run that repeats most often, and digests to compare versions by.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 * length / period, rounded down) belong to
    the run with the greatest length / period, then smallest start, then smallest period; without a run they
    are null.  ``runs_sha256`` is taken over a line "start,length,period" for each run, ``collapsed_sha256``
    over the collapsed text.
    """
    most = F.get(F.array_sort("runs", lambda a, b: (
        F.when(a.length * b.period != b.length * a.period, F.when(a.length * b.period > b.length * a.period, -1).otherwise(1))
        .otherwise(F.when((a.start < b.start) | ((a.start == b.start) & (a.period < b.period)), -1).when(a == b, 0).otherwise(1)))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return find(documents, least).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
