"""Approximate nearest neighbours by multi-index hashing of binary codes.

A code has one bit for each axis of several learned rotations, turned so that the signs of the rotated
components lose as little as possible.  Codes are cut into substrings of 8 bits and every substring has
its own index.  Two codes that differ in at most r bits must, by the pigeonhole principle, be close in
some substring: with r = a + m * s over m substrings, within s bits in one of the first a + 1, or
within s - 1 bits in one of the rest.  Probing the indexes with those bounds therefore finds every code
within r bits.  The vectors of those codes are then ranked by their inner products in double precision.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.llm.vectors import matrix, pack_blocks, pack_queries, packed, search_blocks, usable_vectors
from transitlake.storage import scratch_table

FIT_VECTORS = 10_000   # vectors that the rotations are learned from, at most
PROBE_VECTORS = 200    # vectors whose true neighbours set the radius, at most
REACHED = 0.98         # share of those neighbours that the radius takes in
ROTATIONS = 4
BLOCK_ROWS = 1 << 15
CHUNK_QUERIES = 512

_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, turns: int = 25) -> np.ndarray:
    """Orthogonal axes, side by side, turned so that components and their signs are alike."""
    random, n = np.random.default_rng(5), sample.shape[1]
    found = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(n, n)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        found.append(turn)
    return np.hstack(found)


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes, a row of bytes for each vector."""
    return np.packbits(vectors @ rotations > 0, axis=1)


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as rows of 64-bit words, the last one filled up with zeros."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def _nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to the smaller id (ids ascend)."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rest = np.flatnonzero(scores >= least)
    else:
        rest = np.arange(len(scores))
    return rest[np.lexsort((ids[rest], -scores[rest]))][:k]


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, each summed in the same order whatever rows stand beside it."""
    return np.einsum("ij,j->i", vectors, query)


def _probe(codes: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each asked code, the rows that some substring index finds.

    An index keeps, for each value that a query's substring takes, the rows near it as a set of bits;
    the rows of a query are the union over its substrings.
    """
    substrings = codes.shape[1]
    whole, rest = divmod(radius, substrings)
    found = np.zeros((len(asked), -(-len(codes) // 8)), np.uint8)
    for s in range(substrings):
        bound = whole if s <= rest else whole - 1
        if bound < 0:
            continue
        values, at = np.unique(asked[:, s], return_inverse=True)
        own = codes[:, s]
        near = np.stack([np.packbits((_BITS[np.arange(256, dtype=np.uint8) ^ v] <= bound)[own]) for v in values])
        found |= near[at]
    for row in found:
        yield np.flatnonzero(np.unpackbits(row, count=len(codes)))


def _search(k: int, radius: int):
    def search(block: bytes, chunk: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        with np.load(io.BytesIO(block)) as own, np.load(io.BytesIO(chunk)) as asked:
            ids, codes, vectors = own["ids"], own["codes"], own["vectors"]
            query_ids, query_codes, queries = asked["ids"], asked["codes"], asked["vectors"]
        words, query_words = _words(codes), _words(query_codes)
        for i, rows in enumerate(_probe(codes, query_codes, radius)):
            rows = rows[np.bitwise_count(words[rows] ^ query_words[i]).sum(axis=1, dtype=np.int64) <= radius]
            rows = rows[ids[rows] != query_ids[i]]
            scores = products(vectors[rows].astype(np.float64), queries[i].astype(np.float64))
            best = _nearest(ids[rows], scores, k)
            yield np.full(len(best), query_ids[i]), ids[rows[best]], scores[best]

    return search


def choose_radius(vectors: DataFrame, rotations: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> int:
    """Smallest radius that takes in the share REACHED of the true k nearest neighbours of the sample, among all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encode(sample, rotations)
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * len(sample)
        for batch in batches:
            ids, own = matrix(pa.Table.from_batches([batch]))
            scores, own_codes = own @ sample.T, encode(own, rotations)
            for q in range(len(sample)):
                best = _nearest(ids, scores[:, q], k + 1)
                best = best[ids[best] != sample_ids[q]]
                merged = [np.concatenate(x) for x in zip(found[q], (ids[best], scores[best, q], _distances(own_codes[best], codes[q])))]
                first = np.lexsort((merged[0], -merged[1]))[:k]
                found[q] = tuple(x[first] for x in merged)
        for q, (ids, scores, bits) in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int32()), pa.array(ids), pa.array(scores), pa.array(bits)],
                                             names=["q", "vec_id", "score", "bits"])

    best = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))
    found = vectors.mapInArrow(run, "q int, vec_id long, score double, bits long").withColumn("rank", best)
    bits = [row.bits for row in found.where(F.col("rank") <= k).select("bits").collect()]
    return int(np.quantile(bits, REACHED, method="higher")) if bits else 0


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """About the k vectors of largest inner product with every query, but for the query itself.

    Returns (query_id, rank, vec_id, score) with rank from 1, the inner product of the original vectors
    in double precision, and ties to the smaller vec_id.  Rotations and radius are fitted on bounded
    samples chosen by a hash of vec_id; every vector is indexed.  A query with fewer than k codes in
    the radius is searched again with all codes in reach.  Vectors that are null, zero, hold null or non-finite components or have an unusual length take no part, and a
    repeated vec_id is one vector.
    """
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toArrow()
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    ids, rows = matrix(sample)
    rotations = learn_rotations(rows)
    radius = choose_radius(vectors, rotations, rows[:PROBE_VECTORS], ids[:PROBE_VECTORS], k)
    pack = lambda ids, v: packed(ids=ids, codes=encode(v, rotations), vectors=v)
    blocks = pack_blocks(vectors, BLOCK_ROWS, pack, "block")
    queries = vectors.where(is_query)
    found = scratch_table(search_blocks(blocks, pack_queries(queries, blocks, CHUNK_QUERIES, pack), _search(k, radius), k, "double"), "found")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = scratch_table(queries.join(full, "vec_id", "left_anti"), "short")
    if short.isEmpty():
        return found
    again = search_blocks(blocks, pack_queries(short, blocks, CHUNK_QUERIES, pack), _search(k, rotations.shape[1]), k, "double")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(again)
