"""Ranked search against its statement in SQL; all rows are made up here."""

import random

import duckdb
import pyarrow as pa
import pytest

from transitlake.llm import lexical_search

DOCUMENTS, ITEMS = "doc_id long, text string, score string", "item_id long, text string"


def _tables():
    pick = random.Random(8)
    words = ["the", "The", "of"] * 6 + [f"w{i}" for i in range(150)] + ["été", "12", "中文"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(400)]
    documents = [(i, t) for i, t in enumerate(texts)] + [(1000 - i, texts[5]) for i in range(60)]
    documents += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 5000)]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(30)] + [(40, None), (41, "?"), (42, "never-seen"), (43, texts[5])]
    return documents, items


@pytest.mark.parametrize("limits", [{}, {"GROUP_TERMS": 20, "PASS_TERMS": 100, "BLOCK": 32}])
def test_search_equals_its_statement(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    documents, items = _tables()
    connection = duckdb.connect()
    for name, key, rows in (("documents", "doc_id", documents), ("benchmark", "item_id", items)):
        connection.register(name, pa.table({key: [r[0] for r in rows], "text": pa.array([r[1] for r in rows], pa.string())}))
    expected = sorted(connection.execute(lexical_search.LEXICAL_SEARCH_SQL).fetchall())
    found = lexical_search.search(spark.createDataFrame([(*r, "other") for r in documents], DOCUMENTS).repartition(3),
                                  spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect())) == expected


def test_null_and_repeated_keys(spark):
    documents = spark.createDataFrame([(None, "bus stop", ""), (3, "bus stop", ""), (3, "bus stop", ""), (4, "tram", "")], DOCUMENTS)
    found = lexical_search.search(documents, spark.createDataFrame([(1, "stop"), (1, "tram"), (None, "BUS")], ITEMS), k=2)
    assert sorted(((r.item_id or 0, r.rank, r.doc_id) for r in found.collect())) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 1, 4), (1, 2, 3)]


def test_no_rows(spark):
    documents, items = (spark.createDataFrame(rows, schema) for rows, schema in ((_tables()[0][:5], "doc_id long, text string"), ([(1, "the")], ITEMS)))
    assert lexical_search.search(documents.limit(0), items).isEmpty() and lexical_search.search(documents, items.limit(0)).isEmpty()
