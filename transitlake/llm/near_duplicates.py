"""Near-duplicate documents by an inverted join over MinHash signatures, confirmed on full shingle sets.

Every document has a set of word shingles, and a signature of 24 minima over that set.  Two sets agree
in a coordinate with a probability equal to their similarity, so similar documents agree in at least T
of the 24, and T is set so low that about one such pair in 100,000 would fall short.

* Documents with equal sets are joined first, and one stands for all.
* Each is posted under its coordinate-value pairs.  Values that no other document has can't match, and
  a document with fewer than T others is done.  Two documents that agree in T places also agree in one
  of the m - T + 1 rarest of their m values, so only that prefix is posted; values of passages that many
  documents share are skipped unless the documents consist of little else.
* Postings with a common value would repeat the same documents under many values.  Each value is
  therefore renamed to its most central document, and a document is posted once under each name.
* Documents of one name are compared in blocks of bounded size: collisions of signatures are counted,
  and pairs from T upwards are confirmed on their full sets.  A task returns who hangs together with
  whom, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.llm.words import distinct, mix, per_piece
from transitlake.operators.graph import connected_components
from transitlake.operators.joins import broadcast_if_small
from transitlake.storage import scratch_table

COORDINATES = 24
MISSED = 1e-5            # accepted chance that a pair at the similarity asked for isn't compared
BLOCK_SHINGLES = 1 << 20  # shingles compared with each other at a time, and documents, about
BLOCK_DOCUMENTS = 1024

_TURNS = np.random.default_rng(17).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def match_threshold(percent: int) -> int:
    """Largest T such that sets of this similarity agree in fewer than T coordinates with chance MISSED at most."""
    p, missed, t = percent / 100, 0.0, 0
    while (missed := missed + comb(COORDINATES, t) * p ** t * (1 - p) ** (COORDINATES - t)) <= MISSED:
        t += 1
    return max(t, 1)


def shingle_sets(hashes: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, end to end, and how many each text has.

    A text of fewer words than ``width``, but at least one, has one shingle, the whole text.
    """
    text = np.repeat(np.arange(len(words)), words)
    end = np.cumsum(words)[text] if len(words) else words
    place, total = np.arange(len(hashes)), np.full(len(hashes), width, np.uint64)
    for j in range(width):
        inside = place + j < end
        total[inside] += hashes[place[inside] + j] * np.uint64(pow(int(_STEP), j, 1 << 64))
    first = place == end - words[text]
    whole = (place + width <= end) | first
    total, text = mix(total[whole]), text[whole]
    order = np.argsort(total)
    order = order[np.argsort(text[order].astype(np.uint16 if len(words) <= 1 << 16 else np.int64), kind="stable")]
    total, text = total[order], text[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.bincount(text[new], minlength=len(words))


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Minima of every non-empty set under each of the 24 orders, a row for each set."""
    begin = (np.cumsum(sizes) - sizes)[sizes > 0]
    return np.stack([np.minimum.reduceat(shingles * turn, begin) >> np.uint64(32) for turn in _TURNS], axis=1).astype(np.uint32)


def _summaries(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of every document; key and signature are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, words in per_piece(batch.column(1)):
                shingles, sizes = shingle_sets(hashes, words, width)
                keys, rows = np.zeros((last - first, 2), np.uint64), np.zeros((last - first, COORDINATES), np.uint32)
                some = sizes > 0
                if some.any():
                    begin = (np.cumsum(sizes) - sizes)[some]
                    keys[some, 0] = np.add.reduceat(mix(shingles), begin)
                    keys[some, 1] = np.add.reduceat(mix(shingles ^ _STEP), begin)
                    rows[some] = signatures(shingles, sizes)
                empty = pa.array(~some)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.view(np.int32).ravel()), COORDINATES)
                raw = keys.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(sizes),
                    pa.array([raw[i:i + 16] if s else None for i, s in zip(range(0, len(raw), 16), some.tolist())], pa.binary()),
                    pa.compute.if_else(empty, None, flat.cast(pa.list_(pa.int32()))),
                ], names=["doc_id", "n_shingles", "set_key", "signature"])

    return scratch_table(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature array<int>"), "signatures")


def _postings(sets: DataFrame, threshold: int) -> DataFrame:
    """(name, doc_id): documents that may be alike share a name."""
    values = sets.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", (F.col("coordinate").cast("long") * (1 << 32) + F.col("value")).alias("posted"))
    shared = values.groupBy("posted").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("doc_id")
    prefix = (values.join(shared, "posted")
              .withColumn("m", F.count("*").over(own)).withColumn("weight", F.sum(F.log("often")).over(own))
              .where(F.col("m") >= threshold)
              .withColumn("rarity", F.row_number().over(own.orderBy("often", "posted")))
              .where(F.col("rarity") <= F.col("m") - threshold + 1).select("posted", "doc_id", "weight"))
    prefix = scratch_table(prefix, "postings")
    central = prefix.groupBy("posted").agg(F.min(F.struct(-F.col("weight"), "doc_id")).alias("central"), F.count("*").alias("n"))
    named = central.where("n > 1").select("posted", F.col("central.doc_id").alias("name"))
    return scratch_table(prefix.join(named, "posted").select("name", "doc_id").distinct(), "named")


def _full_sets(documents: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the chosen documents' texts that have any, as 64-bit numbers in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, words in per_piece(batch.column(1)):
                shingles, sizes = shingle_sets(hashes, words, width)
                raw, ends = shingles.tobytes(), (8 * np.concatenate([[0], np.cumsum(sizes)])).tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names=["doc_id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(chosen), "doc_id", "left_semi")
    return scratch_table(texts.mapInArrow(run, "doc_id long, shingles binary").where(F.length("shingles") > 0), "sets")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    values = np.concatenate(sets)
    keys, column = distinct(values)
    often = np.bincount(column, minlength=len(keys)) > 1
    number = np.cumsum(often) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(1, (1 << 22) // len(sets))
    for first in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        marks = np.zeros((len(sets), width), np.float32)
        marks[row[a:b], column[a:b] - first] = 1
        common += marks @ marks.T
    return common


def linked(ids: np.ndarray, block: np.ndarray, sets: list[np.ndarray], percent: int, threshold: int) -> list[tuple[int, int]]:
    """(document, smallest document that it hangs together with) among documents of one or two blocks."""
    order = np.argsort(ids, kind="stable")
    ids, block, sets = ids[order], block[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    signature = signatures(np.concatenate(sets), sizes)
    agreed = np.zeros((len(ids), len(ids)), np.uint8)
    for values in signature.T:
        agreed += values[:, None] == values
    alike = (agreed >= threshold) & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))
    if block.min() != block.max():
        alike &= block[:, None] != block
    np.fill_diagonal(alike, False)
    if not alike.any():
        return []
    some = np.flatnonzero(alike.any(axis=1))
    common = overlaps([sets[i] for i in some])
    alike = alike[np.ix_(some, some)] & (100 * common >= percent * (np.add.outer(sizes[some], sizes[some]) - common))
    np.fill_diagonal(alike, True)
    label = np.arange(len(some))
    while True:
        least = np.where(alike, label, len(some)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            break
        label = least
    return [(int(ids[some[i]]), int(ids[some[j]])) for i, j in enumerate(label.tolist()) if i != j]


def _links(postings: DataFrame, sets: DataFrame, percent: int, threshold: int) -> DataFrame:
    """(a, b) for documents that hang together, few for each document."""
    sized = postings.join(sets.select("doc_id", (F.length("shingles") / 8).alias("n")), "doc_id")
    blocks = sized.groupBy("name").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    placed = postings.join(blocks, "name").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = [F.col("name"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    spark = postings.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    rows = (placed.select(*group, "block", "doc_id").join(sets, "doc_id").select("name", "low", "high", "block", "doc_id", "shingles")
            .repartition(tasks, "name", "low", "high").sortWithinPartitions("name", "low", "high"))

    def compare(members: list[tuple]) -> list[tuple[int, int]]:
        if len(members) < 2:
            return []
        return linked(np.array([m[1] for m in members]), np.array([m[0] for m in members]),
                      [np.frombuffer(m[2], np.uint64) for m in members], percent, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members = None, []
        for batch in batches:
            found = []
            name, low, high, block, doc_id = (batch.column(i).to_pylist() for i in range(5))
            for i, key in enumerate(zip(name, low, high)):
                if key != at:
                    found += compare(members)
                    at, members = key, []
                members.append((block[i], doc_id[i], batch.column(5)[i].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in (0, 1)], names=["a", "b"])
        found = compare(members)
        yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in (0, 1)], names=["a", "b"])

    return scratch_table(rows.mapInArrow(run, "a long, b long").distinct(), "links")


def _set_of_document(doc_id: Column) -> Column:
    """A key that stands for the document itself, shorter than those of sets."""
    return F.unhex(F.lpad(F.hex(doc_id), 16, "0"))


def _repeats(summaries: DataFrame, equal: DataFrame) -> DataFrame:
    """(a, b) for each doc_id of several rows and the documents that stand for its sets."""
    several = scratch_table(summaries.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    own = summaries.select("doc_id", "set_key").join(broadcast_if_small(several), "doc_id", "left_semi")
    return own.join(equal, "set_key").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()


def components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    Documents are linked when their sets of ``width``-word shingles have at least ``percent`` / 100 of
    their union in common.  Returns (doc_id, n_shingles, component_id, kept) for every row: the size of
    the set, the smallest doc_id that can be reached, and whether that is the document itself.  Rows that
    repeat a doc_id are one document and share a component, also when their texts differ.  Otherwise a text
    that is null or has no word is linked with nothing.
    """
    threshold = match_threshold(percent)
    summaries = _summaries(documents, width)
    equal = scratch_table(summaries.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least")), "equal")
    sets = summaries.join(equal.withColumnRenamed("least", "doc_id"), ["doc_id", "set_key"], "left_semi")
    postings = _postings(sets.select("doc_id", "signature"), threshold)
    full = _full_sets(documents, postings.select("doc_id").distinct(), width)
    groups = connected_components(_links(postings, full, percent, threshold).union(_repeats(summaries, equal)))
    reached = equal.join(groups, F.col("least") == F.col("node"), "left").select("set_key", F.coalesce("component", "least").alias("reached"))
    # Rows without a word follow the other rows of their document.
    reached = reached.union(groups.select(_set_of_document(F.col("node")), "component"))
    component = F.coalesce("reached", "doc_id")
    keyed = summaries.drop("signature").withColumn("set_key", F.coalesce("set_key", _set_of_document(F.col("doc_id"))))
    return keyed.join(reached, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
