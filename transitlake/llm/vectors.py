"""Searches of a set of query vectors against all vectors, in blocks.

Vectors are packed into blocks of bounded size, a table row each; so are the queries.  Every block
of vectors meets every block of queries once, as a pair of rows in some task, which returns the best
few vectors of the block for each query.  The best of all blocks are then ranked by a window over
those few.  No task holds more than a block of each kind.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.storage import scratch_table

MOST_QUERIES = 1 << 13  # queries in a group


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without null vectors, null or non-finite components, and odd lengths.

    Vectors of another length than most can't be compared and take no part.  A repeated vec_id stands
    for one vector, the smallest in component order.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id is not null").where(whole)
    rows = scratch_table(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where((F.size("vector") == (usual.n if usual else 0)) & (F.size("vector") > 0))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors as the rows of a matrix."""
    table = table.sort_by("vec_id")
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), flat.reshape(len(table), -1)


def packed(**arrays: np.ndarray) -> bytes:
    """Named arrays as bytes, for ``numpy.load``."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def pack_blocks(vectors: DataFrame, rows: int, pack: Callable[[np.ndarray, np.ndarray], bytes], name: str) -> DataFrame:
    """(name, data): blocks of about ``rows`` vectors, each packed into bytes by ``pack(ids, vectors)``."""
    blocks = max(1, -(-vectors.count() // rows))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({name: pa.array([key[0].as_py()], pa.int32()), "data": pa.array([pack(*matrix(table))], pa.binary())})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(name)
    return scratch_table(vectors.select(block, "vec_id", "vector").groupBy(name).applyInArrow(run, f"{name} int, data binary"), name)


def pack_queries(queries: DataFrame, blocks: DataFrame, least: int, pack: Callable[[np.ndarray, np.ndarray], bytes]) -> DataFrame:
    """(chunk, data): queries in as few groups as keep all tasks busy, since each group needs a copy of all blocks."""
    groups = -(-_tasks(queries.sparkSession) // max(1, blocks.count()))
    return pack_blocks(queries, min(MOST_QUERIES, max(least, -(-queries.count() // groups))), pack, "chunk")


def _tasks(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def search_blocks(blocks: DataFrame, queries: DataFrame, search: Callable[[bytes, bytes], Iterator[tuple[np.ndarray, ...]]],
                  k: int, score: str) -> DataFrame:
    """The k best vectors of every query: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    ``blocks`` has columns block and data, ``queries`` has chunk and data.  ``search(block, chunk)``
    yields (query ids, vector ids, scores) of at least the k best in that block.
    """
    tasks = _tasks(blocks.sparkSession)
    numbers = {name: [r[0] for r in table.select(name).collect()] for name, table in (("block", blocks), ("chunk", queries))}

    def every(name: str) -> Column:
        return F.explode(F.array(*map(F.lit, numbers[name])).cast("array<int>")).alias(name)

    left = blocks.select("block", every("chunk"), F.col("data").alias("vectors")).repartition(tasks, "block", "chunk")
    right = queries.select(every("block"), "chunk", F.col("data").alias("queries")).repartition(tasks, "block", "chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, chunk in zip(batch.column(0), batch.column(1)):
                for found in search(block.as_py(), chunk.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    found = left.join(right, ["block", "chunk"]).select("vectors", "queries").mapInArrow(
        run, f"query_id long, vec_id long, score {score}")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
