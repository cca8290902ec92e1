"""Fingerprints and their groups against a comparison of all pairs; all rows are made up here."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from transitlake.llm import simhash


def _groups(prints, distance):
    """Smallest member that each number hangs together with."""
    label = {p: p for p in prints}
    while True:
        least = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= distance) for p in prints}
        if least == label:
            return label
        label = least


@pytest.mark.parametrize("most, distance", [(2048, 3), (4, 3), (16, 2)])
def test_links_equal_all_pairs(spark, monkeypatch, most, distance):
    monkeypatch.setattr(simhash, "MOST", most)
    pick = random.Random(most)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:8]:
        for _ in range(25):
            for bit in pick.sample(range(64), pick.randint(1, 6)):
                centre ^= 1 << bit if pick.random() < 0.7 else 0
            prints.add(centre)
    signed = [(p - (p >> 63 << 64),) for p in prints]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long").repartition(3), distance).collect()
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in ((r.a % 2**64, r.b % 2**64) for r in found):
            label[a] = label[b] = min(label[a], label[b])
    expected = _groups(sorted(prints), distance)
    assert label == expected and len(set(expected.values())) < len(prints)


def test_documents_equal_their_definition(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["Bus", "bus", "line", "été", "a\tb"], k=pick.randint(1, 400))) for _ in range(60)]
    texts += [texts[0].upper().replace("É", "é"), None, "", " \n", "one", "one two"]
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    label = _groups(sorted(set(prints)), 3)
    least = {}
    for i, p in enumerate(prints):
        least.setdefault(label[p], i)
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    got = sorted(map(tuple, simhash.components(table, 3, 3).collect()))
    assert got == [(i, f"{p:016x}", least[label[p]]) for i, p in enumerate(prints)]
    same = table.select("doc_id", F.xxhash64("text").alias("h")).where("doc_id = 64").first().h % 2**64
    assert f"{same:016x}" == got[64][1]  # one word is its own shingle


def test_null_and_repeated_keys_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "g h i j k l"), (None, "m n o p q r")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.component_id) for r in simhash.components(table).collect()) == ["5", "5", "5", "None"]
    assert simhash.components(table.limit(0)).isEmpty()
