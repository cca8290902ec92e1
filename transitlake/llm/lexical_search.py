"""Ranked search for words, exact, over a tree of documents.

A document is a sparse vector with a whole number for each term, made of the term's rarity and its
frequency in the document; an item's score is the sum of the numbers of its terms.  Only terms that an
item has matter, so the other terms are counted once and left out.

Each task takes its documents in blocks and builds a tree over each: documents are halved by the two
that are furthest apart until few are left.  A node knows its centroid and how far its documents go
beyond it.  That radius is kept for each term, since vectors of words have little in common and one
radius for all terms would rule out almost nothing; centroid and radius add up to the largest number that
the term has below the node.  Their sum over an item's terms is what a document below can score at most.
Nodes are visited from the highest bound down, and the search ends when the next bound is lower than the
scores found.  Bounds are rounded up, and documents in the leaves are scored in whole numbers, so the
result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.storage import scratch_table

LEAF = 8                # documents in a leaf
BLOCK = 1 << 11         # documents in a tree, at most
BLOCK_VALUES = 1 << 23  # documents in a tree times terms, about
GROUP_TERMS = 1 << 13   # terms of the items that are searched for together, about
PASS_TERMS = 1 << 18    # terms of the items that one pass over the documents searches for, about

# Terms are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

LEXICAL_SEARCH_SQL = """
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM documents
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM benchmark
), lengths AS (
  SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id
), totals AS (
  SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), frequencies AS (
  SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY doc_id, term
), rarity AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM frequencies, totals GROUP BY term, docs
), scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
  FROM wanted JOIN frequencies USING (term) JOIN rarity USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


class Tree:
    """Documents of one block, halved until leaves are small, with the highest number of each term in every node."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, documents: int, terms: int):
        self.leaves = 1
        while self.leaves * LEAF < documents:
            self.leaves *= 2
        size = self.leaves * LEAF  # places without a document score 0
        self.values = np.zeros((size, terms), np.int64)
        self.values[row, column] = value
        self.order = np.arange(size)
        value, square = value.astype(float), np.bincount(row, value.astype(float) ** 2, size)
        groups = 1
        while groups < self.leaves:
            group = np.empty(size, np.int64)
            group[self.order] = np.arange(size) // (size // groups)
            own, members = group[row], self.order.reshape(groups, -1)

            def along(points: np.ndarray) -> np.ndarray:
                """Inner product of every document with the point of its node."""
                return np.bincount(row, value * points[own, column], size)[members]

            centre = np.bincount(own * terms + column, value, groups * terms).reshape(groups, terms) / (size // groups)
            here = np.arange(groups)
            first = self.values[members[here, (square[members] - 2 * along(centre)).argmax(axis=1)]]
            second = self.values[members[here, (square[members] - 2 * along(first)).argmax(axis=1)]]
            self.order = np.take_along_axis(members, along(first - second).argsort(axis=1, kind="stable"), axis=1).ravel()
            groups *= 2
        # Node i has the nodes 2i and 2i + 1 below it; leaves come last.
        self.reach = np.zeros((2 * self.leaves, terms), np.float32)
        highest = self.values[self.order].reshape(self.leaves, LEAF, terms).max(axis=1)
        rounded = highest.astype(np.float32)
        self.reach[self.leaves:] = np.where(rounded < highest, np.nextafter(rounded, np.float32(np.inf)), rounded)
        while groups > 1:
            groups //= 2
            self.reach[groups:2 * groups] = self.reach[2 * groups:4 * groups].reshape(groups, 2, terms).max(axis=1)

    def search(self, wanted: np.ndarray, doc_ids: list[int | None], best: list[tuple], k: int) -> None:
        """Bring ``best``, a heap of (score, -doc_id, doc_id), up to date with the documents of this tree."""
        # Rounded up numbers are whole and far below 2^53, so their sums are exact.
        ahead = [(-float(self.reach[1, wanted].sum(dtype=float)), 1)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            if bound == 0 or len(best) == k and -bound < best[0][0]:
                break
            if node < self.leaves:
                below = self.reach[2 * node:2 * node + 2, wanted].sum(axis=1, dtype=float).tolist()
                heapq.heappush(ahead, (-below[0], 2 * node))
                heapq.heappush(ahead, (-below[1], 2 * node + 1))
                continue
            leaf = self.order[(node - self.leaves) * LEAF:(node - self.leaves + 1) * LEAF]
            for place, score in zip(leaf.tolist(), self.values[leaf[:, None], wanted].sum(axis=1).tolist()):
                if score > 0:
                    doc_id = doc_ids[place]
                    entry = (score, -math.inf if doc_id is None else -doc_id, doc_id)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry[:2] > best[0][:2]:
                        heapq.heapreplace(best, entry)


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): number of all terms of each document, and the counts of those in the vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                own = terms(text.as_py())
                often = Counter(map(number, own))
                often.pop(None, None)
                sizes.append(len(own)), found.append(list(often)), counts.append(list(often.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    return scratch_table(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>"), "term-vectors")


def _search(documents: DataFrame, items: list[tuple[int | None, int, set[bytes]]], k: int) -> DataFrame:
    """(item_id, item, doc_id, score): the best documents that each task found for every item."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(wanted for *_, wanted in items))))}
    vectors = _vectors(documents, vocabulary)
    total, often = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first(), np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        often[term] = n
    filled, length = total[0], total[1] or 1
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in often.tolist()], np.int64)
    groups, held = [[]], 0
    for item_id, item, wanted in items:
        if held + len(wanted) > GROUP_TERMS and groups[-1]:
            groups.append([])
            held = 0
        groups[-1].append((item_id, item, np.array([vocabulary[term] for term in wanted], np.int64)))
        held += len(wanted)
    shared = documents.sparkSession.sparkContext.broadcast((weights, groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, groups = shared.value
        columns = [np.unique(np.concatenate([wanted for *_, wanted in group])) for group in groups]
        room = max(LEAF, min(BLOCK, BLOCK_VALUES // max(map(len, columns))))
        best: dict[int, list[tuple]] = {item: [] for group in groups for _, item, _ in group}
        for batch in batches:
            for start in range(0, batch.num_rows, room):
                doc_id, n, found, counts = batch.slice(start, room).columns
                doc_ids, n = doc_id.to_pylist(), n.to_numpy()
                row = np.repeat(np.arange(len(n)), found.value_lengths().to_numpy())
                term, count = found.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
                spread = (10 + 90 * n * filled // length)[row]
                value = weights[term] * (1000000000 * count // (1000 * count + 8 * spread))
                for group, own in zip(groups, columns):
                    place = np.full(len(weights), -1)
                    place[own] = np.arange(len(own))
                    column = place[term]
                    held = column >= 0
                    tree = Tree(row[held], column[held], value[held], len(n), len(own))
                    for _, item, wanted in group:
                        tree.search(place[wanted], doc_ids, best[item], k)
        rows = [(item_id, item, doc_id, score) for group in groups for item_id, item, _ in group for score, _, doc_id in best[item]]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                                         names=["item_id", "item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item_id long, item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each item: (item_id, rank, doc_id, score), ranks from 1.

    Equal scores are ranked by ascending doc_id, null last.  Documents that share no term with an item, or
    only terms so common that they count nothing, aren't returned for it.  Every row of ``items`` (item_id,
    text) is searched for by itself, also if its item_id is null or repeated, and every row of ``documents``
    (doc_id, text) can be found; null and empty texts have no terms.  Items are read in turns of about
    PASS_TERMS terms, each a pass over the documents, so their number isn't bounded.
    """
    found, turn, held = None, [], 0

    def searched() -> DataFrame:
        part = _search(documents, turn, k)
        return part if found is None else found.union(part)

    for item, (item_id, text) in enumerate(items.select(F.col("item_id").cast("long"), "text").toLocalIterator()):
        wanted = set(terms((text or "").encode()))
        if wanted:
            turn.append((item_id, item, wanted))
            held += len(wanted)
        if held >= PASS_TERMS:
            found, turn, held = searched(), [], 0
    if turn:
        found = searched()
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
