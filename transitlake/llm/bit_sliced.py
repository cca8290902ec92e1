"""Exact top-k search over a bit-sliced index of quantised vectors.

Component d of every vector is an integer.  Its bits are stored as slices: slice b holds bit b of all
vectors of a block, one bit each.  The score of a query, the sum of its components times theirs, is
computed for 64 vectors at a time: a slice is added once for every set bit of the query's component,
with three slices of one weight becoming a sum and a carry.  The slices of the sums are then read from
the most significant one down.  Vectors with the bit set beat those without, until the k best are
known; vectors that stay equal to the last slice are settled by their ids.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame

from transitlake.llm.vectors import pack_blocks, pack_queries, packed, search_blocks, usable_vectors

BLOCK_ROWS = 1 << 16
CHUNK_QUERIES = 128


def _quantise(vectors: np.ndarray, steps: int) -> np.ndarray:
    return np.floor(steps * vectors).astype(np.int64)


def _slice_block(ids: np.ndarray, values: np.ndarray) -> bytes:
    """Slices of all components, counted from the smallest value of each, and of their complements."""
    low = values.min(axis=0)
    above = np.ascontiguousarray((values - low).T)
    bits, words = max(1, int(above.max()).bit_length()), -(-len(ids) // 64)
    slices = np.zeros((2, above.shape[0], bits, words * 8), np.uint8)
    for b in range(bits):
        slices[0, :, b, :-(-len(ids) // 8)] = np.packbits((above >> b & 1).astype(bool), axis=1, bitorder="little")
    slices[1] = ~slices[0]
    return packed(ids=ids, low=low, slices=slices.view(np.uint64))


def _sum_slices(terms: list[np.ndarray]) -> list[np.ndarray]:
    """Slices of the sum of many slices; ``terms[w]`` are those of weight 2 ** w, a row each."""
    sums, carries, w = [], [], 0
    while w < len(terms) or carries:
        rows = np.concatenate([*carries, *terms[w:w + 1]])
        carries, w = [], w + 1
        while len(rows) > 2:
            n = len(rows) // 3
            a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
            odd = a ^ b
            carries.append(a & b | odd & c)
            rows = np.concatenate([odd ^ c, rows[3 * n:]]) if 3 * n < len(rows) else odd ^ c
        if len(rows) == 2:
            carries.append(rows[:1] & rows[1:])
            rows = rows[:1] ^ rows[1:]
        sums.append(rows[0] if len(rows) else np.zeros(terms[0].shape[1], np.uint64))
    return sums


def _best(sums: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest sums among the marked vectors, ties to the first."""
    chosen, equal = np.zeros_like(among), among
    for bits in reversed(sums):
        ahead = equal & bits
        n = int(np.bitwise_count(ahead).sum())
        if n > k:
            equal = ahead
        else:
            chosen, equal, k = chosen | ahead, equal & ~bits, k - n
        if not k:
            break
    positions = lambda marks: np.flatnonzero(np.unpackbits(marks.view(np.uint8), bitorder="little"))
    return np.concatenate([positions(chosen), positions(equal)[:k]])


def _search(k: int):
    def search(block: bytes, chunk: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        with np.load(io.BytesIO(block)) as own, np.load(io.BytesIO(chunk)) as asked:
            ids, low, slices = own["ids"], own["low"], own["slices"]
            query_ids, queries = asked["ids"], asked["values"]
        _, dimensions, bits, words = slices.shape
        slices = slices.reshape(-1, words)
        every = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
        for query_id, query in zip(query_ids, queries):
            size, negative = np.abs(query), query < 0
            first = (negative * dimensions + np.arange(dimensions)) * bits
            set_ = [first[size >> j & 1 == 1] for j in range(int(size.max()).bit_length())]
            terms = [slices[np.concatenate([set_[w - b] + b for b in range(bits) if 0 <= w - b < len(set_)])]
                     for w in range(len(set_) + bits - 1)] if set_ else [slices[:0]]
            sums = _sum_slices(terms)
            among, at = every, int(np.searchsorted(ids, query_id))
            if at < len(ids) and ids[at] == query_id:
                among = every.copy()
                among[at >> 6] ^= np.uint64(1 << (at & 63))
            best = _best(sums, among, k)
            score = np.zeros(len(best), np.int64)
            for w, row in enumerate(sums):
                score += (row[best >> 6] >> (best & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << w
            score += int((query * low).sum()) - int(size[negative].sum()) * ((1 << bits) - 1)
            yield np.full(len(best), query_id), ids[best], score

    return search


def top_k(embeddings: DataFrame, is_query: Column, k: int = 20, steps: int = 64) -> DataFrame:
    """The k vectors of largest integer inner product with every query, but for the query itself.

    Component x counts as floor(steps * x).  Returns (query_id, rank, vec_id, score) with rank from 1
    and ties to the smaller vec_id; fewer than k rows where there are fewer vectors.  Vectors that are
    null, hold null or non-finite components or have an unusual length take no part, and a repeated
    vec_id is one vector.  Scores must fit into 64 bits.
    """
    vectors = usable_vectors(embeddings)
    blocks = pack_blocks(vectors, BLOCK_ROWS, lambda ids, v: _slice_block(ids, _quantise(v, steps)), "block")
    queries = pack_queries(vectors.where(is_query), blocks, CHUNK_QUERIES, lambda ids, v: packed(ids=ids, values=_quantise(v, steps)))
    return search_blocks(blocks, queries, _search(k), k, "long")
