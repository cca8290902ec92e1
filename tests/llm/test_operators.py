"""Training-data operators against brute force, round trips and held-out answers; all rows are made up here."""

import base64
import functools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import (bit_sliced, byte_bpe, html_text, language_id, language_model, multi_index, near_duplicates,
                             packing, quality, sharding)
from transitlake.llm.jobs import rank_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _documents(n=120):
    pick = random.Random(4)
    words = ["bus", "line", "stop", "don't", "they'll", "é'a", "12", "...", "　", "中文", "😀", "'s", " ", "\n\n", "a" * 60]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(1, 60))), "en", f"s{i % 3}", 5, "clash") for i in range(n)]
    base = " ".join(f"w{j}" for j in range(100))
    rows += [(n + k, base.replace(f"w{k * 9} ", "changed "), None, None, None, None) for k in range(6)]
    return rows + [(n + 10, None, None, "s1", None, None), (n + 11, "", "en", "s1", 0, None), (n + 12, base * 30, "en", "s2", 1, None),
                   (n + 13, rows[0][1], "en", "s0", 5, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    codec = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {r[0]: codec.encode_ordinary(r[1] or "") for r in _documents()}


def test_encoding_equals_the_library_and_decodes(documents, ids):
    encoded = byte_bpe.encode(documents, rank_file())
    assert {r.doc_id: r.ids for r in encoded.collect()} == ids
    texts = {r[0]: r[1] or "" for r in _documents()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(encoded, rank_file()).collect()} == texts


@pytest.mark.parametrize("weights", [None, {"s0": 3.0, "s1": 1.0, "s2": 1.0, None: 2.0}])
def test_packing_places_every_token_once(documents, ids, weights):
    rows = packing.pack(documents, rank_file(), weights, sequence_tokens=64, window_sequences=4).collect()
    tokens, places = Counter(), Counter()
    for r in rows:
        piece = np.array((ids[r.doc_id] + [0])[r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.length > 0 and r.offset + r.length <= 64
        tokens.update((r.doc_id, r.start + i) for i in range(r.length))
        places.update(r.sequence_id * 64 + r.offset + i for i in range(r.length))
    assert set(tokens) == {(d, i) for d, own in ids.items() for i in range(len(own) + 1)} and max(tokens.values()) == 1
    assert sorted(places) == list(range(len(tokens)))


def test_shards_are_even_and_keep_equal_texts(documents):
    rows = sharding.shard_documents(documents.where("doc_id <> 132"), 4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 50
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[0] == shard[133] and shard[130] == shard[131]


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for doc_id, text, *_ in _documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    got = near_duplicates.components(documents, width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == group and all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_rows_of_one_document_share_a_component(spark):
    a, b, c = (" ".join(f"{name}{j}" for j in range(40)) for name in "abc")
    rows = [(3, a), (5, a), (5, b), (5, None), (6, b), (7, c), (8, None), (9, c), (9, b + " more"), (-2, None), (-2, "")]
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((d, d if d in (8, -2) else 3) for d, _ in rows)


def test_different_texts_are_kept_whatever_their_doc_id(spark):
    a, b, c, d = (" ".join(f"{name}{j}" for j in range(40)) for name in "abcd")
    rows = [(1, a), (7, a), (7, b), (None, c), (None, d), (None, a), (8, d + " more"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(1, a), (7, b), (None, c), (8, d + " more"), (9, None)])


def test_searches_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = {i: (v / np.linalg.norm(v)).round(2) for i, v in enumerate(random_.normal(size=(300, 16)))}
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    found = {"exact": bit_sliced.top_k(table, F.col("vec_id") % 20 == 0, 5), "near": multi_index.nearest(table, F.col("vec_id") % 20 == 0, 5)}
    whole, hits = {i: np.floor(64 * v).astype(int) for i, v in vectors.items()}, 0
    exact, near = ({(r.query_id, r.rank): (r.vec_id, r.score) for r in found[k].collect()} for k in ("exact", "near"))
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [exact[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
        close = {i for _, i in sorted((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]}
        hits += len(close & {near[q, n + 1][0] for n in range(5)})
    assert hits >= 0.9 * 75


def test_language_and_quality_on_held_out_rows(spark):
    pick, rows = random.Random(1), []
    for i in range(300):
        words = (["haus", "gehen", "nicht", "und", "strasse"], ["maison", "aller", "pas", "et", "rue"])[i % 2]
        text = " ".join(pick.choices(words, k=30))
        rows.append((i, text.upper() + "!!" if i % 5 == 0 else text, "de" if i % 2 == 0 else "fr"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema)
    found = language_id.identify(table.union(odd), language_id.learn(table.where("doc_id < 150")), "doc_id", "lang").collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found if r.doc_id >= 150)
    labels = table.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    scored = quality.classify(table.union(odd), quality.learn(table, labels.where("doc_id < 150")), "doc_id").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 != 0) for r in scored if 150 <= r.doc_id < 900) and len(scored) == 302


def test_language_model_is_normalised(documents):
    rows = {r.doc_id: r for r in language_model.score(documents, F.col("doc_id") % 10 == 0).collect()}
    counts = Counter()
    texts = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) + ["\n"] for r in _documents()}
    for doc_id, words in texts.items():
        counts.update(words if doc_id % 10 else [])
    total = sum(counts.values())
    for doc_id, words in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[doc_id].base_score == pytest.approx(base) and rows[doc_id].n_tokens == len(words) and rows[doc_id].score < 0


def test_language_model_does_not_shuffle_answers(documents, capsys):
    language_model.score(documents, F.col("doc_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Exchange" not in plan


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_backs_off_order_by_order(documents, order):
    texts = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) + ["\n"] for r in _documents()}
    counts, after = Counter(), {}
    for doc_id, words in texts.items():
        padded = ["\n"] * (order - 1) + words
        for i in range(order - 1, len(padded)) if doc_id % 10 else ():
            for n in range(order):
                counts[tuple(padded[i - n:i + 1])] += 1
                after.setdefault(tuple(padded[i - n:i]), set()).add(padded[i])
    total = {c: sum(counts[(*c, w)] for w in ws) for c, ws in after.items()}
    often = {n: np.array([sum(c == r for s, c in counts.items() if len(s) == n) for r in range(1, 7)], float) for n in range(1, order + 1)}
    kept = {n: language_model.discounts(often[n]) for n in often}

    def share(s):
        return counts[s] * (kept[len(s)][counts[s]] if counts[s] <= 5 else 1) / (total[s[:-1]] + 1)

    @functools.cache
    def left(context):
        return 1 - sum(share((*context, w)) for w in after[context])

    @functools.cache
    def backoff(context):
        return left(context) / (1 - sum(probability((*context[1:], w)) for w in after[context]))

    def probability(s):
        if counts[s]:
            return share(s)
        if len(s) == 1:
            return left(())
        return probability(s[1:]) * (backoff(s[:-1]) if s[:-1] in after else 1)

    vocabulary = [*after[()], "never seen"]
    for context in list(after)[:200]:
        assert sum(probability((*context, w)) for w in vocabulary) == pytest.approx(1)
    rows = {r.doc_id: r.score for r in language_model.score(documents, F.col("doc_id") % 10 == 0, order).collect()}
    for doc_id, words in texts.items():
        padded = ["\n"] * (order - 1) + words
        expected = sum(math.log10(probability(tuple(padded[i:i + order]))) for i in range(len(words)))
        assert rows[doc_id] == pytest.approx(expected, rel=1e-6)


def test_article_is_found_in_known_and_new_layouts(spark):
    body = "<h1>Title {0}</h1><p>The bus number {0} stops here &amp; there.</p><p>It goes on in the morning.</p>"
    page = "<html><body><nav><a href='/'>Home</a></nav><article>" + body + "</article><footer>All rights</footer></body></html>"
    pages = [(i, "u", page.format(i)) for i in range(60)]
    other = "<body><div class='menu'><a href='/'>Home</a></div><div class='post-content'>" + body.format(9) + "</div><div class='comments'><p>Nice.</p></div>"
    table = spark.createDataFrame([*pages, (100, "u", other), (101, None, None), (102, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(table, html_text.learn(table)).collect()}
    expected = "Title {0} The bus number {0} stops here & there. It goes on in the morning."
    assert all(got[i] == expected.format(i) for i in range(60)) and got[100] == expected.format(9) and got[101] == got[102] == ""


def test_labeller_is_trained_on_whole_pages(spark, monkeypatch):
    page = "<body><article>" + "<p>The bus stops here.</p>" * 150 + "<!--" + "-" * 100_000 + "--></article><footer>All rights</footer></body>"
    seen = []
    monkeypatch.setattr(html_text.BlockLabeller, "fit", lambda self, pages, labels: seen.extend(zip(map(len, pages), labels)))
    table = spark.createDataFrame([(1, page), (2, page), (3, "<p>x</p>" * 20_001)], "page_id long, html string")
    html_text.learn(table)
    assert [n for n, labels in seen if n == len(labels) == 151 and labels[:150].all() and not labels[150]] == [151, 151]
    assert len(seen) == 2 * (1 + html_text.LAYOUTS) and all(n >= 150 for n, _ in seen)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.components(none).isEmpty() and sharding.shard_documents(none).isEmpty()
    assert packing.pack(none, rank_file()).isEmpty() and language_model.score(none, F.lit(False)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_sliced.top_k(vectors, F.lit(True)).isEmpty() and multi_index.nearest(vectors, F.lit(True)).isEmpty()
    assert os.path.basename(rank_file())
