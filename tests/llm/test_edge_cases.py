"""Clashing columns, odd texts and empty tables, and models against plain loops; all rows are made up here."""

import math
import time
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import bit_sliced, byte_bpe, html_text, language_id, multi_index, quality
from transitlake.llm.jobs import rank_file

CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score double, accepted string, row_number int, `odd. name` string"


@pytest.fixture(scope="module")
def corpus(spark):
    words = {"de": "haus gehen nicht und strasse bahnhof", "fr": "maison aller pas et rue gare"}
    rows = [(i, f"{words[lang]} " * 6 + f"{lang}{i} " * 9, lang, "s", 5, -1.0, "no", 7, "kept") for i in range(80) for lang in [("de", "fr")[i % 2]]]
    rows += [(100, rows[3][1], "fr", None, None, None, None, None, None), (101, None, None, "s", None, 9.0, "x", 1, ""), (102, "12 ½ ²", None, "s", 1, 9.0, "x", 1, "")]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


def test_stages_keep_columns_with_any_name(spark, corpus, scratch_dir):
    corpus.select("doc_id", "text", "n_chars").write.parquet(f"{scratch_dir}/clashing/documents.parquet")
    labels = corpus.select("doc_id", F.lit(1).alias("quality")).where("doc_id < 80")
    labels.union(spark.createDataFrame([(101, 0), (102, 0)], "doc_id long, quality int")).write.parquet(f"{scratch_dir}/clashing/labels.parquet")
    docs = corpus
    for stage, lost in ((corpus_pipeline.good_quality, set()), (corpus_pipeline.known_language, {101, 102}), (corpus_pipeline.one_of_each, {100})):
        kept = stage(spark, docs, f"{scratch_dir}/clashing").cache()
        assert kept.schema == docs.schema
        gone = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()}
        assert gone == lost or stage is corpus_pipeline.good_quality and gone <= {101, 102}, stage.__name__
        docs = kept if stage is not corpus_pipeline.good_quality else corpus
    first = docs.where("doc_id = 0").first()
    assert (first.score, first.accepted, first.row_number, first["odd. name"]) == (-1.0, "no", 7, "kept")


def test_empty_tables(spark, corpus):
    none, pages = corpus.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    assert language_id.identify(none, language_id.learn(none), "doc_id").isEmpty()
    assert quality.classify(none, quality.learn(none, spark.createDataFrame([], "doc_id long, quality int")), "doc_id").isEmpty()
    assert html_text.extract(pages, html_text.learn(pages)).isEmpty() and byte_bpe.round_trip_digests(none, rank_file()).isEmpty()
    assert corpus_pipeline.one_of_each(spark, none, "").isEmpty() and corpus_pipeline.packed(spark, none, "").isEmpty()


def test_signs_and_fractions_are_no_letters(corpus):
    found = language_id.identify(corpus, language_id.learn(corpus), "doc_id").where("doc_id > 100").collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in found] == [("und", 0.0, False)] * 2


def test_dictionaries_take_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHARACTERS", 100)
    texts = {1: "a" * 60, 2: "b" * 101, 3: "c" * 60, 4: "d" * 40, 5: "e" * 40}
    held = language_id.learn(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, lang string"))["x"].decode().split()
    assert set(held) < set(texts.values()) and sum(map(len, held)) in (80, 100)


def test_round_trip_digests(spark):
    texts = ["The bus", None, "", "été\n\n 12", "The bus"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = {r.doc_id: r.ids for r in byte_bpe.encode(table, rank_file()).collect()}
    for row in byte_bpe.round_trip_digests(table, rank_file()).collect():
        assert row.n_tokens == len(ids[row.doc_id]) and row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
        assert row.ids_sha256 == sha256(" ".join(map(str, ids[row.doc_id])).encode()).hexdigest()


def test_quality_score_equals_a_sum_over_all_pairs():
    model = quality.FactorisationMachine(np.zeros(2), np.ones(2), 0.3)
    random = np.random.default_rng(1)
    model.weights, model.vectors = random.normal(size=model.weights.shape), random.normal(size=model.vectors.shape)
    row, feature, value, stats = np.array([0, 0, 1]), np.array([4, 9, 4]), np.array([0.5, 1.0, 2.0]), np.array([[1.0, -2.0], [0.5, 0.0]])
    for text, score in enumerate(model.score(row, feature, value, stats)):
        own = [(int(f), float(v)) for r, f, v in zip(row, feature, value) if r == text]
        own += [(len(model.weights) - 2 + i, x / math.sqrt(2)) for i, x in enumerate(stats[text])]
        total = 0.3 + sum(model.weights[f] * v for f, v in own)
        total += sum(model.vectors[f] @ model.vectors[g] * v * w for i, (f, v) in enumerate(own) for g, w in own[i + 1:])
        assert score == pytest.approx(1 / (1 + math.exp(-total)), rel=1e-4)


def test_labeller_equals_a_plain_loop():
    model, random = html_text.BlockLabeller(), np.random.default_rng(2)
    page = random.normal(size=(7, html_text.PATHS + html_text.WORDS + html_text.OTHERS)).astype(np.float32)
    size, total = html_text.HIDDEN, np.full(7, float(model.parameters[5][0]))
    for way, (into, turn) in enumerate((model.parameters[:2], model.parameters[2:4])):
        state = memory = np.zeros(size)
        for i in range(7)[::-1] if way else range(7):
            gates = page[i] @ into + state @ turn
            entry, keep, out = (1 / (1 + np.exp(-gates[g * size:(g + 1) * size])) for g in range(3))
            memory = keep * memory + entry * np.tanh(gates[3 * size:])
            state = out * np.tanh(memory)
            total[i] += state @ model.parameters[4][way * size:(way + 1) * size]
    assert model.label([page]) == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-5)


def test_deep_pages_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert len(html_text.blocks("".join(f"<div id=a{i}>x" for i in range(n)) + "</section>" * n)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000)


def test_vectors_of_any_length_and_repeated_ids(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.normal(size=10).round(3) for i in range(90)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] * 2, "vec_id long, embedding array<double>")
    for search, scale in ((bit_sliced.top_k, 64), (multi_index.nearest, None)):
        hits = 0
        for q in search(table, F.col("vec_id") % 30 == 0, 4).groupBy("query_id").agg(F.collect_list("vec_id").alias("found")).collect():
            used = {i: np.floor(scale * v) if scale else v for i, v in vectors.items()}
            best = sorted(set(used) - {q.query_id}, key=lambda i: (-used[q.query_id] @ used[i], i))[:4]
            hits += len(set(best) & set(q.found))
            assert len(q.found) == len(set(q.found)) == 4
        assert hits == 12 if scale else hits >= 11
