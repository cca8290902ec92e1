"""Log-probabilities of whole texts under a Katz backoff model of word sequences, learned from the corpus.

A text is its words and one end token, and end tokens also stand before its first word.  In a model of
order n, the probability of a word after n - 1 others is its discounted count after them where that
sequence was seen.  Otherwise it is the word's probability after the last n - 2 of them, found in the same
way down to single words, times a backoff weight that makes all probabilities after those n - 1 words sum
to 1.  Words never seen share what discounting leaves of the single words.  Discounts are Good-Turing's
for counts up to 5, and each order has its own.

Counts are tables partitioned by hash.  The corpus is cut into chunks of about 1.5 million tokens,
each with its own numbered vocabulary.  A chunk asks every partition for the counts of its distinct words,
then of its distinct pairs, and so on up to the order, in sorted arrays; the partition adds up what all
chunks sent and answers in the order asked.  So no task holds more than a chunk or a partition, and sequences
that begin with a very frequent context are spread over all partitions.

Three things keep the exchanges small.  Answers are stored by chunk, so chunks read them without a shuffle.  The
partitions number all words, frequent ones first, so a word takes about two bytes in a request.  They also tell a
chunk which of its sequences no other chunk has: whatever follows those is counted inside the chunk, and only sums
over it are sent.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.words import distinct, mix, per_piece
from transitlake.storage import ensure_checkpoint_dir

CHUNK_TOKENS = 1_500_000
DISCOUNTED = 5      # counts above this are not discounted
FREQUENT = 1000     # contexts before more than one token in this many, so fewer than this number of contexts
ORDER = 3           # words in the longest sequences counted
END = np.uint64(1)  # stands for the end token among word hashes
SPREAD = np.uint64(0x9E3779B97F4A7C15)
UNIT = 4096         # discounts are whole multiples of one part in this many
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TOTALS = -1        # chunk number of rows with sums over a partition

Arrays = dict[str, np.ndarray]


def _pack(**arrays: np.ndarray) -> bytes:
    """Compress arrays; numbers are stored byte by byte, the first bytes of all of them first."""
    planes = {name: (a.dtype.str, np.ascontiguousarray(a.reshape(-1, 1).view(np.uint8).reshape(*a.shape, a.itemsize).T))
              for name, a in arrays.items()}
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(planes, protocol=5))


def _unpack(data: bytes) -> Arrays:
    planes = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return {name: np.ascontiguousarray(plane.T).view(kind)[..., 0] for name, (kind, plane) in planes.items()}


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def discounts(often: np.ndarray) -> np.ndarray:
    """Share of a count that is kept, for counts 0 to DISCOUNTED, given how many things were counted 1, 2, ... times.

    Where Good-Turing gives no share between 0 and 1, as in very small corpora, half a count is taken.
    Shares are rounded to a 4096th, so that sums over discounted counts are exact and take few bytes.
    """
    kept = np.zeros(DISCOUNTED + 1)
    tail = (DISCOUNTED + 1) * often[DISCOUNTED] / often[0] if often[0] else 1
    for r in range(1, DISCOUNTED + 1):
        kept[r] = ((r + 1) * often[r] / (r * often[r - 1]) - tail) / (1 - tail) if often[r - 1] and tail < 1 else 0
        if not 0 < kept[r] < 1:
            kept[r] = (r - 0.5) / r
        kept[r] = min(max(round(kept[r] * UNIT), 1), UNIT - 1) / UNIT
    return kept


def _discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.where(counts > DISCOUNTED, 1.0, kept[np.minimum(counts, DISCOUNTED)])


class Words:
    """Probabilities of single words, from totals over the training texts."""

    def __init__(self, totals: np.ndarray):
        self.tokens, self.types = float(totals[6]), float(totals[7])
        self.kept = discounts(totals[:6])
        lost = sum(r * (1 - self.kept[r]) * totals[r - 1] for r in range(1, DISCOUNTED + 1))
        self.unknown = (1 + lost) / (self.tokens + 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.kept) / (self.tokens + 1), self.unknown)


def _histogram(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... DISCOUNTED + 1."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]


def _chunks(documents: DataFrame, held_out: Column) -> DataFrame:
    """(chunk, data): the corpus as numbered words, with the documents of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, tokens = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            ids, held, sizes, words = map(np.concatenate, zip(*parts))
            vocabulary, place = distinct(np.append(words, END))
            by_count = np.argsort(-np.bincount(place), kind="stable")
            rank = np.empty_like(by_count)
            rank[by_count] = np.arange(len(by_count))
            data = _pack(number=np.array([number]), ids=ids, held=held, sizes=_narrow(sizes), vocabulary=vocabulary[by_count],
                         tokens=_narrow(rank[place[:-1]]))
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([data], pa.binary())], names=["chunk", "data"])

        for batch in batches:
            ids, held = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, hashes, words in per_piece(batch.column(2)):
                own = np.full(len(hashes) + last - first, END)
                inside = np.ones(len(own), bool)
                inside[np.cumsum(words + 1) - 1] = False
                own[inside] = hashes
                parts.append((ids[first:last], held[first:last], words + 1, own))
                tokens += len(own)
                if tokens >= CHUNK_TOKENS:
                    yield flush()
                    number, parts, tokens = number + 1, [], 0
        if parts:
            yield flush()

    table = documents.select(F.col("doc_id").cast("long"), held_out.alias("held"), "text")
    spark = documents.sparkSession
    with _table(spark, "chunks") as name:
        return _add_by_chunk(table.mapInArrow(run, "chunk long, data binary"), name)


@contextmanager
def _table(spark: SparkSession, kind: str) -> Iterator[str]:
    """A name for a table while rows are added to it; then only the name goes, and the files stay."""
    name = f"{kind}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _add_by_chunk(rows: DataFrame, name: str) -> DataFrame:
    """Add rows to a table stored by chunk, and return the whole table.

    Bringing answers to the chunks then shuffles neither the corpus nor the answers.
    """
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "chunk").option("path", path).saveAsTable(name, format="parquet", mode="append")
    return spark.table(name)


def _chunk(data: bytes) -> Arrays:
    """A stored chunk with its vocabulary in order; it is stored with frequent words first, which takes less room."""
    own = _unpack(data)
    vocabulary, place = distinct(own["vocabulary"])
    return own | {"vocabulary": vocabulary, "tokens": place[own["tokens"]], "sizes": own["sizes"].astype(np.int64)}


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let the files of every shuffle go as soon as the query that needed them has ended."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _slices(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """The partition that counts each hash; ascending hashes have ascending partitions."""
    return ((hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def _word_requests(own: Arrays, partitions: int) -> Iterator[tuple[int, bytes]]:
    training = np.repeat(~own["held"], own["sizes"])
    counts = np.bincount(own["tokens"][training], minlength=len(own["vocabulary"]))
    cuts = np.searchsorted(_slices(own["vocabulary"], partitions), np.arange(partitions + 1))
    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield p, _pack(words=own["vocabulary"][a:b], counts=counts[a:b].astype(np.uint32))


def _count_words(asked: list[Arrays], part: int, partitions: int) -> tuple[list[bytes], bytes]:
    """Count words and number them from 1 over all partitions, the most frequent of each partition first."""
    _, place = distinct(np.concatenate([a["words"] for a in asked]))
    counts = np.bincount(place, np.concatenate([a["counts"] for a in asked])).astype(np.int64)
    alone, ids = np.bincount(place) == 1, np.empty(len(counts), np.uint64)
    ids[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * partitions + part + 1
    answers = np.split(place, np.cumsum([len(a["words"]) for a in asked])[:-1])
    return [_pack(counts=counts[a], alone=alone[a], ids=_narrow(ids[a])) for a in answers], _pack(words=np.zeros(1, np.uint64), sums=_overall(counts))


def _overall(counts: np.ndarray) -> np.ndarray:
    """One row of sums over everything counted."""
    return np.array([[*_histogram(counts), counts.sum(), (counts > 0).sum()]], float)


def _before(own: Arrays, ids: np.ndarray, order: int, tokens: np.ndarray) -> np.ndarray:
    """Numbers of the order - 1 words before some tokens of a chunk, the nearest first; before a text are end tokens."""
    sizes, end = own["sizes"], ids[np.searchsorted(own["vocabulary"], END)]
    inside = tokens - np.repeat(np.cumsum(sizes) - sizes, sizes)[tokens]
    return np.stack([np.where(inside >= back, ids[own["tokens"][tokens - back]], end) for back in range(1, order)])


def _followed(names: np.ndarray | np.uint64, ids: np.ndarray) -> np.ndarray:
    """64-bit names of sequences with one more word each."""
    return mix(names + ids * SPREAD)


def _named(before: np.ndarray) -> np.ndarray:
    """64-bit names of contexts, given the numbers of their words."""
    names = np.uint64(0)
    for ids in before:
        names = _followed(names, ids.astype(np.uint64))
    return names


def _sums(counts: np.ndarray, shorter: np.ndarray, owner: np.ndarray, contexts: int, kept: np.ndarray) -> np.ndarray:
    """What follows each context: how many sequences occur 1 to DISCOUNTED times, 0, all occurrences, and what the shorter model gives them."""
    seen = counts > 0
    return np.stack([np.bincount(owner[counts == r], minlength=contexts) for r in range(1, DISCOUNTED + 1)] + [
        np.zeros(contexts), np.bincount(owner, counts, contexts),
        np.bincount(owner[seen], _discounted(shorter[seen], kept), contexts)], axis=1)


class Sequences:
    """Distinct sequences of ``order`` tokens of a chunk, in the order in which partitions are asked for them.

    ``context`` numbers what stands before every token, ``often`` tells how often that stands in the training
    texts, and ``alone`` whether no other chunk has it.  Sequences after such contexts come last, and no
    partition is asked for them.
    """

    def __init__(self, own: Arrays, ids: np.ndarray, order: int, context: np.ndarray, often: np.ndarray, alone: np.ndarray,
                 words: Words, partitions: int):
        example = np.full(context.max() + 1, -1)
        example[context] = np.arange(len(context))
        used = np.flatnonzero(example >= 0)
        before = _before(own, ids, order, example[used])
        names, inner = _named(before), alone[example[used]]
        outer = np.flatnonzero(~inner)
        ranked = np.append(outer[np.argsort(names[outer])], np.flatnonzero(inner))
        names, inner, before, example, used = names[ranked], inner[ranked], before[:, ranked], example[used[ranked]], used[ranked]
        number = np.empty(context.max() + 1, np.int64)
        number[used] = np.arange(len(used))
        context = number[context]
        frequent = (often[example] * FREQUENT > words.tokens) & ~inner
        bits = len(ids).bit_length()
        found, place = distinct(context << bits | own["tokens"])
        context, after = found >> bits, found & (1 << bits) - 1
        spread, wide = names[context], frequent[context]
        spread[wide] = _followed(spread[wide], ids[after[wide]])
        partition = np.where(inner[context], partitions, _slices(spread, partitions))
        order_asked = np.argsort(_narrow(partition), kind="stable")
        back = np.empty_like(order_asked)
        back[order_asked] = np.arange(len(order_asked))
        context, partition = context[order_asked], partition[order_asked]
        self.place, self.after = back[place], ids[after[order_asked]]
        self.cuts = np.searchsorted(partition, np.arange(partitions + 1))
        new = np.ones(len(context), bool)
        new[1:] = (context[1:] != context[:-1]) | (partition[1:] != partition[:-1])
        self.runs = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        first = context[self.runs]
        self.names, self.frequent, self.before = names[first], frequent[first], before[:, first]


class Order:
    """What all partitions together know of the sequences of one order: discounts, and sums after frequent contexts."""

    def __init__(self, totals: dict[int, np.ndarray]):
        self.kept = discounts(totals[0][:6])
        names = np.array(list(totals), np.int64).view(np.uint64)
        rank = np.argsort(names)
        self.names, self.sums = names[rank], np.array(list(totals.values()))[rank]


class Tokens:
    """Every token of a chunk in the longest sequences that have been counted so far.

    ``seen`` is how often the sequence ending at the token stands in the training texts, ``total`` how often
    its context does, ``alone`` whether no other chunk has the sequence, and ``probability`` that of the token
    after its context.
    """

    def __init__(self, own: Arrays, found: dict[str, list[Arrays]], words: Words, orders: list[Order], partitions: int):
        counts, alone, ids = (np.concatenate([a[name] for a in found["words"]]) for name in ("counts", "alone", "ids"))
        self.own, self.words, self.partitions, self.order, self.kept = own, words, partitions, 1, words.kept
        self.training = np.repeat(~own["held"], own["sizes"])
        self.ids, self.alone, self.place = ids.astype(np.uint64), alone[own["tokens"]], own["tokens"]
        self.texts = counts[np.searchsorted(own["vocabulary"], END)]
        self.single = self.seen = counts[own["tokens"]].astype(np.int64)
        self.total = np.full(len(self.seen), words.tokens)
        self.probability = words.probability(self.seen)
        for order in orders:
            self._lengthen(order, found[_kind(self.order + 1)])

    def longer(self) -> tuple[Sequences, np.ndarray, np.ndarray, np.ndarray]:
        """The sequences with one more token, how often each stands in this chunk's training texts and how often it does
        without its first token in all of them, and how often the context of each token was seen."""
        begin = np.cumsum(self.own["sizes"]) - self.own["sizes"]
        context, often, alone = (np.roll(a, 1) for a in (self.place, self.seen, self.alone))
        context[begin], often[begin], alone[begin] = self.place.max() + 1, self.texts, False
        sequences = Sequences(self.own, self.ids, self.order + 1, context, often, alone, self.words, self.partitions)
        shorter = np.zeros(len(sequences.after), np.int64)
        shorter[sequences.place] = self.seen
        return sequences, np.bincount(sequences.place[self.training], minlength=len(shorter)), shorter, often

    def _lengthen(self, order: Order, answers: list[Arrays]) -> None:
        sequences, own, shorter, often = self.longer()
        inner = sequences.cuts[-1]
        first = np.searchsorted(sequences.runs, inner)
        after = _sums(own[inner:], shorter[inner:], sequences.run[inner:] - first, len(sequences.runs) - first, self.kept)
        sums = np.concatenate([*(a["sums"] for a in answers), after[:, :DISCOUNTED]])
        taken = np.concatenate([*(a["taken"] / UNIT for a in answers), after[:, 7]])
        lost = sums @ (np.arange(1, DISCOUNTED + 1) * (1 - order.kept[1:]))
        wide = np.flatnonzero(sequences.frequent)
        all_after = order.sums[np.searchsorted(order.names, sequences.names[wide])]
        lost[wide] = all_after[:, :DISCOUNTED] @ (np.arange(1, DISCOUNTED + 1) * (1 - order.kept[1:]))
        taken[wide] = all_after[:, 7]
        run = sequences.run[sequences.place]
        seen = np.concatenate([*(a["counts"] for a in answers), own[inner:]])[sequences.place].astype(np.int64)
        backoff = np.where(often > 0, (1 + lost[run]) / (often + 1) * (self.total + 1) / (self.total + 1 - taken[run]), 1.0)
        self.probability = np.where(seen > 0, _discounted(seen, order.kept) / (often + 1), backoff * self.probability)
        self.alone = np.concatenate([*(a["alone"] for a in answers), np.ones(len(own) - inner, bool)])[sequences.place]
        self.place, self.seen, self.total, self.order, self.kept = sequences.place, seen, often, self.order + 1, order.kept


def _kind(order: int) -> str:
    return f"order {order}"


def _sequence_requests(tokens: Tokens) -> Iterator[tuple[int, bytes]]:
    sequences, counts, shorter, _ = tokens.longer()
    ends = np.append(sequences.runs, len(sequences.after))
    inner = _overall(counts[sequences.cuts[-1]:])
    # One partition also gets the sums over what was counted inside the chunk.
    home = _slices(mix(tokens.own["number"].astype(np.uint64)), tokens.partitions)[0]
    for p, (a, b) in enumerate(zip(sequences.cuts, sequences.cuts[1:])):
        if a < b or p == home:
            first, last = np.searchsorted(sequences.runs, [a, b])
            yield p, _pack(before=_narrow(sequences.before[:, first:last]), sizes=_narrow(np.diff(ends[first:last + 1])),
                           frequent=sequences.frequent[first:last], after=_narrow(sequences.after[a:b]),
                           shorter=_narrow(shorter[a:b]), counts=_narrow(counts[a:b]), inner=inner if p == home else 0 * inner)


def _count_sequences(kept: np.ndarray) -> Callable[[list[Arrays], int], tuple[list[bytes], bytes]]:
    """Count sequences, given the discounts of those that are one token shorter."""

    def count(asked: list[Arrays], part: int) -> tuple[list[bytes], bytes]:
        names, run = distinct(np.concatenate([_named(a["before"]) for a in asked]))
        before = np.repeat(run, np.concatenate([a["sizes"] for a in asked]))
        keys, place = distinct(_followed(names[before], np.concatenate([a["after"] for a in asked]).astype(np.uint64)))
        counts = np.bincount(place, np.concatenate([a["counts"] for a in asked]), len(keys)).astype(np.int64)
        alone, example = np.bincount(place, minlength=len(keys)) == 1, np.empty(len(keys), np.int64)
        example[place] = np.arange(len(place))
        sums = _sums(counts, np.concatenate([a["shorter"] for a in asked])[example].astype(np.int64), before[example], len(names), kept)
        few, taken, answers, rows, runs = sums[:, :DISCOUNTED].astype(np.uint32), (sums[:, 7] * UNIT).astype(np.int64), [], 0, 0
        for a in asked:
            n, m = len(a["counts"]), a["before"].shape[1]
            mine, own = run[runs:runs + m], place[rows:rows + n]
            answers.append(_pack(counts=_narrow(counts[own]), alone=alone[own], sums=_narrow(few[mine]), taken=taken[mine]))
            rows, runs = rows + n, runs + m
        frequent = np.zeros(len(names), bool)
        frequent[run] = np.concatenate([a["frequent"] for a in asked])
        totals = _overall(counts) + sum(a["inner"] for a in asked)
        return answers, _pack(words=np.append(names[frequent], np.uint64(0)), sums=np.concatenate([sums[frequent], totals]))

    return count


def _exchange(requests: DataFrame, count: Callable[[list[Arrays], int], tuple[list[bytes], bytes]], kind: str, table: str) -> DataFrame:
    """Answer the requests of (part, chunk, data) part by part: (kind, chunk, part, data), and totals as chunk -1.

    Returns all answers in the table so far.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        answers, totals = count([_unpack(d.as_py()) for d in table.column("data")], key[0].as_py())
        n = len(table) + 1
        return pa.table({"kind": [kind] * n, "chunk": pa.array([*table.column("chunk").to_pylist(), _TOTALS], pa.int64()),
                         "part": pa.array([key[0].as_py()] * n, pa.int32()), "data": pa.array([*answers, totals], pa.binary())})

    answers = requests.groupBy("part").applyInArrow(run, "kind string, chunk long, part int, data binary")
    return _add_by_chunk(answers, table)


def _totals(answers: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """Sums over all partitions: under 0 those of everything counted, and those after each very frequent context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                own = _unpack(data.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(own["words"].view(np.int64)), *map(pa.array, own["sums"].T)],
                                                 names=["word", *(f"s{i}" for i in range(8))])

    sums = answers.where((F.col("chunk") == _TOTALS) & (F.col("kind") == kind)).select("data").mapInArrow(run, "word long, " + ", ".join(f"s{i} double" for i in range(8)))
    rows = sums.groupBy("word").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(8))).collect()
    return {row.word: np.array(row[1:]) for row in rows} or {0: np.zeros(8)}


def _with_answers(chunks: DataFrame, answers: DataFrame, make: Callable[[Arrays, dict[str, list[Arrays]]], pa.Table], schema: str) -> DataFrame:
    """Bring each chunk together with the answers to its requests, in the order of their partitions."""

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by([("kind", "ascending"), ("part", "ascending")])
        by_kind: dict[str, list[Arrays]] = {}
        for kind, data in zip(found.column("kind").to_pylist(), found.column("data")):
            by_kind.setdefault(kind, []).append(_unpack(data.as_py()))
        return make(_chunk(own.column("data")[0].as_py()), by_kind)

    return chunks.groupBy("chunk").cogroup(answers.where(F.col("chunk") != _TOTALS).groupBy("chunk")).applyInArrow(run, schema)


def score(documents: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score every whole text by a model of this order of the texts that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens that occur in training
    texts), train_tokens, base_score (single words, 0.1 added to every count) and score (this model), both
    as log10 of the text's probability.  A null or empty text is its end token.  Repeated rows are
    learned and scored as often as they occur; without training texts all words are unknown.
    """
    chunks = _chunks(documents, held_out)
    partitions = max(1, chunks.count())  # a partition then counts about as many sequences as a chunk has

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part, asked in _word_requests(_chunk(data.as_py()), partitions):
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([chunk]), pa.array([asked], pa.binary())],
                                                     names=["part", "chunk", "data"])

    orders: list[Order] = []
    with _table(documents.sparkSession, "answers") as table, _shuffles_freed(documents.sparkSession):
        answers = _exchange(chunks.mapInArrow(requests, "part int, chunk long, data binary"),
                            partial(_count_words, partitions=partitions), "words", table)
        words = Words(_totals(answers, "words")[0])
        kept = words.kept

        for longer in range(2, order + 1):
            def sequence_requests(own: Arrays, found: dict[str, list[Arrays]], known: tuple[Order, ...] = tuple(orders)) -> pa.Table:
                asked = list(_sequence_requests(Tokens(own, found, words, known, partitions)))
                return pa.table({"part": pa.array([p for p, _ in asked], pa.int32()), "chunk": pa.array([int(own["number"][0])] * len(asked), pa.int64()),
                                 "data": pa.array([d for _, d in asked], pa.binary())})

            asked = _with_answers(chunks, answers, sequence_requests, "part int, chunk long, data binary")
            answers = _exchange(asked, _count_sequences(kept), _kind(longer), table)
            orders.append(Order(_totals(answers, _kind(longer))))
            kept = orders[-1].kept

    def scores(own: Arrays, found: dict[str, list[Arrays]]) -> pa.Table:
        tokens = Tokens(own, found, words, orders, partitions)
        begin = np.cumsum(own["sizes"]) - own["sizes"]
        base = np.log10((tokens.single + 0.1) / (words.tokens + 0.1 * (words.types + 1)))
        return pa.table({
            "doc_id": own["ids"], "held_out": own["held"], "n_tokens": own["sizes"].astype(np.int64),
            "n_known": np.add.reduceat((tokens.single > 0).astype(np.int64), begin), "train_tokens": np.full(len(begin), int(words.tokens)),
            "base_score": np.add.reduceat(base, begin), "score": np.add.reduceat(np.log10(tokens.probability), begin)})

    return _with_answers(chunks, answers, scores, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                         "train_tokens long, base_score double, score double")
