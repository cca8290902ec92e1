"""Near-duplicate documents by fingerprints that differ in few bits, joined as a binary trie with itself.

A document's fingerprint sums up the hashes of its word shingles bit by bit, so similar texts have
fingerprints that differ in few of 64 bits.  All fingerprints form a binary trie.  The join goes through
pairs of its nodes, from the top: two nodes differ in as many bits as their paths do, and a pair that
differs in more than the distance asked for is left, with everything below it.

* D differing bits leave one of D + 1 equal blocks of bits unchanged.  The trie is therefore built D + 1
  times, each time with another block on top, and no difference is allowed within that block.  So a
  fingerprint goes to D + 1 tasks instead of to one for every node that its path may differ from.
* A pair of nodes with many fingerprints is split into the pairs of nodes eight bits below, by joins of
  tables of nodes, until a task can hold what is left.
* Tasks walk down the rest, all pairs of nodes at once, and return who hangs together with whom.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from transitlake.operators.graph import connected_components
from transitlake.operators.joins import broadcast_if_small
from transitlake.storage import scratch_table

SEED = 42
MOST = 2048        # fingerprints of a pair of nodes that a task takes as it is
STEP = 8           # bits that a larger pair goes down at a time
AT_ONCE = 1 << 16  # fingerprints that a task joins at a time, about
PAIRS = 1 << 18    # pairs of nodes that a task follows at a time

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(words: list[bytes], width: int) -> int:
    """Bits set in over half of the hashes of all shingles, repeats included; 0 without words."""
    if not words:
        return 0
    text, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    begins, ends = ends - sizes, ends[min(width, len(words)) - 1:]
    counts = np.zeros((8, 8), np.int64)  # by place in the byte, then byte
    for i in range(0, len(ends), AT_ONCE):
        spans = map(slice, begins[i:i + AT_ONCE].tolist(), ends[i:i + AT_ONCE].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(text.__getitem__, spans), repeat(SEED)), np.uint64)
        # Eight counters of a byte each are added up side by side, for at most 255 hashes.
        sums = np.add.reduceat(hashes >> _SHIFTS & _LANES, np.arange(0, len(hashes), 255), axis=1)
        counts += sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int.from_bytes(np.packbits((2 * counts > len(ends)).T, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed number of 64 bits.

    Words are separated by spaces and the control characters 09 to 0D, A-Z count as a-z, and a shingle is
    ``width`` words joined by spaces, hashed by XXH64.  A text of fewer words is one shingle; one that is
    null or has no word gets 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or b"").lower().split(), width) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(keys: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all keys that differ in at most ``distance`` bits, within the given pairs of trie nodes.

    A row of ``nodes`` holds two ranges of ``keys`` (first and end of each), which are the same or apart.  The
    keys of a range are different and in ascending order, and agree in their bits above those that vary in it.
    """
    ones = np.zeros(len(keys) + 1, np.int64)
    below = [(63, np.column_stack([nodes, np.zeros(len(nodes), np.int64)]))] if len(nodes) else []
    at = None
    while below:
        bit, part = below.pop()
        if len(part) > PAIRS:
            below += [(bit, part[PAIRS:]), (bit, part[:PAIRS])]
            continue
        a, a_end, b, b_end, _ = part.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():  # leaves: all that is left of both paths is compared
            i, j = a[single], b[single]
            near = (np.bitwise_count(keys[i] ^ keys[j]) <= distance) & (i != j)
            yield i[near], j[near]
            part = part[~single]
        if not len(part) or bit < 0:
            continue
        if at != bit:
            np.cumsum(keys >> np.uint64(bit) & np.uint64(1), out=ones[1:], dtype=np.int64)
            at = bit
        a, a_end, b, b_end, differ = part.T
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same, apart = a == b, differ < distance
        children = np.concatenate([
            np.column_stack([a, a_cut, b, b_cut, differ]), np.column_stack([a_cut, a_end, b_cut, b_end, differ]),
            np.column_stack([a, a_cut, b_cut, b_end, differ + 1])[apart],
            np.column_stack([a_cut, a_end, b, b_cut, differ + 1])[apart & ~same]])
        a, a_end, b, b_end, _ = children.T
        below.append((bit - 1, children[(a < a_end) & (b < b_end) & ~((a == b) & (a_end - a == 1))]))


def hang_together(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Let ``label`` give linked places the same, smallest place, besides those that share one already."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _node(depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned("key", 64 - depth)


def _node_pairs(keys: DataFrame, top: int, distance: int) -> DataFrame:
    """(turn, a, b, key): every key once for each pair of trie nodes that it is to be joined in.

    Nodes are numbered by their paths after a leading 1, so nodes of different depths never meet.  A pair
    holds few keys once little of the path is left, so the way down ends before the last bits.
    """
    def nodes(of: DataFrame, depth: int) -> DataFrame:
        return of.groupBy("turn", _node(depth).alias("node")).agg(F.count("*").alias("n"))

    pairs = nodes(keys, top).where("n > 1").select("turn", F.col("node").alias("a"), F.col("node").alias("b"), "n")
    depth, dealt = top, []
    while True:
        pairs = scratch_table(pairs, "node-pairs")
        ends = pairs.where(f"n <= {MOST}").withColumn("node", F.explode(F.array_distinct(F.array("a", "b"))))
        mark = 1 << depth % 64
        dealt.append(keys.withColumn("node", _node(depth)).join(broadcast_if_small(ends), ["turn", "node"])
                     .select("turn", (F.col("a") + mark).alias("a"), (F.col("b") + mark).alias("b"), "key"))
        large = pairs.where(f"n > {MOST}").select("turn", "a", "b")
        if large.isEmpty():
            break
        held = large.select("turn", F.explode(F.array("a", "b")).alias("node")).distinct()
        inside = keys.withColumn("node", _node(depth)).join(broadcast_if_small(held), ["turn", "node"], "left_semi")
        below = scratch_table(nodes(inside, depth + STEP).withColumn("above", F.shiftrightunsigned("node", STEP)), "nodes")
        first, second = (below.select("turn", F.col("above").alias(side), F.col("node").alias(f"{side}_node"), F.col("n").alias(f"{side}_n"))
                         for side in "ab")
        pairs = (large.join(first, ["turn", "a"]).join(second, ["turn", "b"])
                 .where((F.bit_count(F.col("a_node").bitwiseXOR(F.col("b_node"))) <= distance) & ((F.col("a") != F.col("b")) | F.expr("a_node <= b_node")))
                 .select("turn", F.col("a_node").alias("a"), F.col("b_node").alias("b"),
                         F.when(F.expr("a_node = b_node"), F.col("a_n")).otherwise(F.col("a_n") + F.col("b_n")).alias("n")).where("n > 1"))
        depth += STEP
    out = dealt[0]
    for more in dealt[1:]:
        out = out.union(more)
    return out


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): fingerprints that hang together by links of at most ``distance`` bits, few for each fingerprint.

    ``distinct`` has a column ``fingerprint`` without repeats.
    """
    top = 64 // (distance + 1)
    turns = F.explode(F.sequence(F.lit(0), F.lit(distance)))
    turned = distinct.select("fingerprint", turns.alias("turn")).select(
        F.col("turn").cast("byte"), F.expr(f"shiftleft(fingerprint, turn * {top}) | if(turn = 0, 0L, shiftrightunsigned(fingerprint, 64 - turn * {top}))").alias("key"))
    keys = scratch_table(turned, "trie-keys")
    spark = distinct.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    rows = _node_pairs(keys, top, distance).repartition(tasks, "turn", "a", "b").sortWithinPartitions("turn", "a", "b")

    def join(turn: np.ndarray, a: np.ndarray, b: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        # Ranges of equal (turn, a, b); a pair of two nodes is cut where the second begins.
        new = np.flatnonzero(np.concatenate([[True], (turn[1:] != turn[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        end = np.append(new[1:], len(key))
        order = np.lexsort((key, np.repeat(np.arange(len(new)), end - new)))  # as numbers without a sign
        key, turn = key[order], turn[order]
        differ = key[new] ^ key[end - 1]
        two, cut = a[new] != b[new], new.copy()
        for g in np.flatnonzero(two):
            low, high = int(new[g]), int(end[g])
            bit = np.uint64(int(differ[g]).bit_length() - 1)  # the highest bit in which the two nodes differ
            cut[g] = low + np.searchsorted(key[low:high] >> bit, key[high - 1] >> bit)
        nodes = np.column_stack([new, np.where(two, cut, end), np.where(two, cut, new), end])
        label = np.arange(len(key))
        for i, j in close_pairs(key, nodes, distance):
            hang_together(label, i, j)
        linked = np.flatnonzero(label != np.arange(len(key)))
        back = (turn * top).astype(np.uint64)
        own = np.where(back == 0, key, key >> back | key << (np.uint64(64) - back) % np.uint64(64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, kind) for kind in (np.int8, np.int64, np.int64, np.uint64)]
        for batch in batches:
            fresh = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate([h, f.view(h.dtype)]) for h, f in zip(held, fresh)]
            if len(held[0]) > AT_ONCE:  # the last pair of nodes may go on in the next batch
                whole = np.flatnonzero(np.any([h != h[-1] for h in held[:3]], axis=0)) + 1
                if len(whole):
                    yield join(*(h[:whole[-1]] for h in held))
                    held = [h[whole[-1]:] for h in held]
        if len(held[0]):
            yield join(*held)

    return scratch_table(rows.mapInArrow(run, "a long, b long").distinct(), "links")


def components(documents: DataFrame, width: int = 5, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns (doc_id, fingerprint, component_id) for every row: the fingerprint as 16 hexadecimal digits and the
    smallest doc_id that can be reached.  Texts without a word have fingerprint zero and are linked like any
    other.  A repeated doc_id links nothing by itself: each row goes by its own text.  A null doc_id is never
    the smallest, unless a group has no other; other columns are ignored.
    """
    prints = scratch_table(fingerprints(documents, width), "fingerprints")
    distinct = scratch_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    groups = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = scratch_table(distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "members")
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    reached = members.join(least, "component").select("fingerprint", "component_id")
    return prints.join(reached, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
