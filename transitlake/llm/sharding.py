"""Shards of nearly equal bytes from groups of documents that stay together, by Karmarkar-Karp differencing.

A partial partition is a way to deal some groups over the shards, known by the bytes of each shard.
Differencing joins the two partial partitions of largest spread (bytes of the fullest less those of
the emptiest shard) with their shards in opposite order, the fullest of one with the emptiest of the
other, until one is left.  Joined partitions are partial partitions again, so tasks difference their
own groups side by side, and their results, 16 numbers each, are differenced in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.operators.joins import broadcast_if_small
from transitlake.storage import scratch_table

GROUPS_PER_TASK = 50_000
ROWS_PER_RUN = 100_000


def difference(partitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join partial partitions (a row each, the bytes of every shard) into one.

    Returns the bytes of each final shard, and the final shard of every shard of every partition.
    """
    n, shards = partitions.shape
    order = np.argsort(-partitions, axis=1, kind="stable")
    sums = [*np.take_along_axis(partitions, order, axis=1)]
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        ranked = np.argsort(-both, kind="stable")
        joined.append((a, b, ranked))
        sums[a] = sums[b] = None
        sums.append(both[ranked])
        heapq.heappush(heap, (int(both[ranked[-1]] - both[ranked[0]]), len(sums) - 1))
    place = [None] * len(sums)
    place[-1] = np.arange(shards)
    for i in range(len(joined) - 1, -1, -1):
        a, b, ranked = joined[i]
        own = np.empty(shards, np.int64)
        own[ranked] = place[n + i]
        place[a], place[b] = own, own[::-1]
        place[n + i] = None
    final = np.empty((n, shards), np.int64)
    np.put_along_axis(final, order, np.array(place[:n]).reshape(n, shards), axis=1)
    return sums[-1], final


def _deal(groups: DataFrame, shards: int, parts: int) -> DataFrame:
    """(part, group, bytes, own): the shard of each group in its part's partial partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("part", pa.int32()), ("group", pa.binary()), ("bytes", pa.int64())]))
        parts_here = table.column("part").to_numpy()
        for part in np.unique(parts_here):
            own = table.filter(pa.array(parts_here == part))
            sizes = np.zeros((len(own), shards), np.int64)
            sizes[:, 0] = own.column("bytes").to_numpy()
            for batch in own.append_column("own", pa.array(difference(sizes)[1][:, 0].astype(np.int32))).to_batches():
                yield batch

    part = F.pmod(F.xxhash64("group"), F.lit(parts)).cast("int").alias("part")
    return groups.select(part, "group", "bytes").repartition(parts, "part").mapInArrow(
        run, "part int, group binary, bytes long, own int")


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """(group, shard) for a table of groups (a binary key that is unique) and their ``bytes``."""
    parts = max(1, -(-groups.count() // GROUPS_PER_TASK))
    dealt = scratch_table(_deal(groups, shards, parts), "dealt")
    sums = np.zeros((parts, shards), np.int64)
    for row in dealt.groupBy("part", "own").agg(F.sum("bytes").alias("n")).collect():
        sums[row.part, row.own] = row.n
    final = difference(sums)[1]
    rows = [(p, s, int(final[p, s])) for p in range(parts) for s in range(shards)]
    places = groups.sparkSession.createDataFrame(rows, "part int, own int, shard int")
    return dealt.join(broadcast_if_small(places), ["part", "own"]).select("group", "shard")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Deal all documents over shards of nearly equal bytes; documents of equal text stay together.

    A document takes the UTF-8 bytes of its text and one more; null counts as an empty text.  A text
    whose copies take more than a shard's share still stays whole, in a shard that gets little else.
    ``slot`` numbers the documents of a shard from 0 without gaps.  Repeated rows keep a slot each,
    and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = scratch_table(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group")), "sizes")
    groups = scratch_table(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    dealt = rows.join(balance(groups, shards), "group")
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    dealt = scratch_table(dealt.select("doc_id", "size", "text_crc32", "shard",
                                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)).alias("run")), "sharded")
    counts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = counts.select("shard", "run", (F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id")) - 1
    return dealt.withColumn("inside", inside).join(broadcast_if_small(before), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("inside")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
