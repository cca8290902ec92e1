"""Runs of repeated words against a search of every period; all texts are made up here."""

import hashlib
import random

import numpy as np
import pytest

from transitlake.llm import repetitions


def _runs(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 3 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@pytest.mark.parametrize("least", [3, 4, 7, 24, 40])
def test_runs_equal_a_search_of_every_period(least):
    pick, found = random.Random(least), 0
    names = [np.uint64(pick.getrandbits(64)) for _ in range(200)]
    for _ in range(300):
        words = pick.choices(range(pick.choice([1, 2, 3, 200])), k=pick.randrange(140))
        for _ in range(pick.randrange(3) if words else 0):
            start, period = pick.randrange(len(words)), pick.randrange(1, len(words) // 3 + 2)
            for i in range(start + period, pick.randrange(start, len(words))):
                words[i] = words[i - period]
        expected = _runs(words, least)
        assert repetitions.runs(np.array([names[w] for w in words], np.uint64), least) == expected
        found += len(expected)
    assert found > 50


def test_long_periodic_text_is_one_run():
    assert repetitions.runs(np.full(300_000, 7, np.uint64)) == [(0, 300_000, 1)]


def test_collapsed_texts_and_summaries(spark):
    line = " ".join(f"w{i}" for i in range(9))
    rows = [(1, f"start {line} {line}\t{line}\n{line} end"), (2, line), (3, None), (4, "  "), (None, "x " * 30), (1, line.upper() + " " + line)]
    table = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, runs string").repartition(2)
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in repetitions.find(table).collect()}
    assert got == {(1, f"start {line} end"): [(1, 36, 9)], (2, line): [], (3, ""): [], (4, ""): [], (None, "x"): [(0, 30, 1)],
                   (1, line.upper() + " " + line): []}
    of = {r.doc_id: r for r in repetitions.summaries(table.where("doc_id is null or doc_id > 1")).collect()}
    assert tuple(of[None])[1:6] == (1, 0, 30, 1, 30_000) and tuple(of[3])[1:6] == (0, None, None, None, None)
    assert of[None].runs_sha256 == hashlib.sha256(b"0,30,1\n").hexdigest() and of[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_summary_takes_the_run_that_repeats_most(spark):
    text = "a b " * 13 + "- " + "c " * 26 + "- " + "d " * 26
    row = repetitions.summaries(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (1, 3, 27, 26, 1, 26_000)


def test_no_rows(spark):
    assert repetitions.summaries(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
