"""Byte-level BPE encoding and decoding of whole texts against a published rank file.

Texts are first cut into pre-tokens: a contraction ('s 't 're 've 'm 'll 'd), a run of letters, of
numbers or of other signs, each with at most one space before it, or white space.  No regular
expression runs.  Every character is a symbol of a small automaton, every symbol is a function from
state to state, and composing those functions is associative, so a scan in two levels (along the
columns of a table of bytes, then over its rows) gives the automaton's state at every byte.  The
state before a character and the character itself tell whether a pre-token begins there.

Each distinct pre-token is then merged into ids once, always joining the leftmost pair of lowest
rank, for many pre-tokens at a time; frequent ones are kept per process.  Token lengths give the
byte offset of every id, from which decoding restores the text.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.words import HashTable, distinct, pieces, span_hashes, text_bytes

# Symbols.  A white-space character is "last" when a character other than white space follows it.
LETTER, NUMBER, SIGN, SHORT, LONG, LAST_SPACE, LAST_BLANK, BLANK, INNER = range(9)
# States: what the pre-token that holds the last character is.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_SPACE, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

KEPT_WORDS = 1 << 18   # pre-tokens whose ids a process keeps; others are merged again when they return
LONGEST_ROW = 40       # longer pre-tokens are merged one by one
ROWS = 4096            # pre-tokens merged at a time
_NONE = np.int32(2**31 - 1)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether a pre-token begins at it."""
    if symbol == INNER:
        return state, False
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (LETTER, NUMBER, SIGN):
        inside = symbol + IN_LETTERS
        return inside, state not in (inside, AFTER_SPACE)
    if symbol in (SHORT, LONG):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    return (AFTER_SPACE if symbol == LAST_SPACE else CLOSED), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each symbol, their compositions, states after each function, beginnings by state and symbol).

    Symbols from 9 on stand for the first character of a text, which forgets the state before it.
    """
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    functions += [(_step(CLOSED, x)[0],) * 8 for x in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in list(known):
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in known:
                    known[h] = len(known)
                    todo.append(h)
    if len(known) > 256:
        raise AssertionError("the automaton has too many functions for one byte")
    after = np.array(list(known), np.uint8)
    composed = np.zeros((256, 256), np.uint8)
    for (f, i), (g, j) in product(known.items(), known.items()):
        composed[i, j] = known[tuple(g[s] for s in f)]
    begins = np.array([[_step(s, x)[1] for x in range(9)] + [True] * 9 for s in range(8)])
    return np.array([known[f] for f in functions], np.uint8), composed.ravel(), after, begins


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Symbol of every code point, white space as BLANK."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], SIGN) for i in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = BLANK
    return table


def _symbols(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Symbol of every byte; bytes after the first of a character are INNER."""
    classes, n = _classes(), len(data)
    byte_class = np.full(256, INNER, np.uint8)
    byte_class[:128] = classes[:128]
    symbols = byte_class[data]
    first = np.zeros(n + 1, bool)
    first[starts[starts < n]] = True
    first[n] = True
    wide = np.flatnonzero(data >= 0xC0)
    if len(wide):
        lead = data[wide].astype(np.int64)
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        point = lead & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | data[np.minimum(wide[more] + k, n - 1)] & 0x3F
        symbols[wide] = classes[np.minimum(point, 0x10FFFF)]
    blanks = np.flatnonzero(symbols == BLANK)
    after = blanks + 1
    if len(wide):
        lead = data[blanks]
        after += (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0)
    last = ~first[np.minimum(after, n)]
    last[last] = symbols[after[last]] != BLANK
    symbols[blanks[last]] = np.where(data[blanks[last]] == 32, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero(data == 39)
    if len(marks):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one = np.where(first[np.minimum(marks + 1, n)], 0, padded[marks + 1])
        two = np.where((one == 0) | first[np.minimum(marks + 2, n)], 0, padded[marks + 2])
        symbols[marks[np.isin(one, np.frombuffer(b"stmd", np.uint8))]] = SHORT
        long = (np.isin(one, np.frombuffer(b"rv", np.uint8)) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        symbols[marks[long]] = LONG
    starts = starts[starts < n]
    symbols[starts] += 9
    return symbols


def pre_token_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte offsets at which pre-tokens begin, for texts that lie end to end and begin at ``starts``."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    function, composed, after, begins = _automaton()
    symbols = _symbols(data, np.unique(starts))
    columns = max(1, int((n / 8) ** 0.5))
    rows = -(-n // columns)
    scan = np.full(rows * columns, function[INNER], np.uint8)
    scan[:n] = function[symbols]
    scan = np.ascontiguousarray(scan.reshape(rows, columns).T)
    for c in range(1, columns):
        composed.take(scan[c - 1].astype(np.intp) << 8 | scan[c], out=scan[c])
    carried, state = np.empty(rows, np.uint8), CLOSED
    table = after.tolist()
    for r, f in enumerate(scan[-1].tolist()):
        carried[r] = state
        state = table[f][state]
    states = after.ravel()[scan.astype(np.intp) * 8 + carried].T.ravel()[:n]
    before = np.empty(n, np.uint8)
    before[0], before[1:] = CLOSED, states[:-1]
    return np.flatnonzero(begins.ravel()[before.astype(np.intp) * 18 + symbols])


class Codec:
    """A vocabulary of byte strings by rank, which encodes and decodes texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = len(self.tokens)
        self._token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._token_begin = np.cumsum(self.lengths) - self.lengths
        self.pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left * self.size + right] = rank
        self._pairs = HashTable(len(self.pairs))
        self._pairs.add(np.fromiter(self.pairs, np.int64, len(self.pairs)),
                        np.fromiter(self.pairs.values(), np.int32, len(self.pairs)))
        self._kept = HashTable(KEPT_WORDS)
        self._begin = np.zeros(1, np.int64)
        self._flat = np.zeros(0, np.int32)

    @classmethod
    def parse(cls, lines: bytes) -> Codec:
        """Read a rank file: a line for each token, its bytes in base64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines.splitlines()))})

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get(left.astype(np.int64) * self.size + right)
        ranks[ranks < 0] = _NONE
        return ranks

    def _merge_long(self, word: bytes) -> list[int]:
        """Ids of one long pre-token, the next pair taken from a heap."""
        ids, n = [int(self.bytes[b]) for b in word], len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs, size = self.pairs, self.size
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (rank := pairs.get(ids[i] * size + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else n
            if j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := pairs.get(ids[a] * size + ids[b])) is not None:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _merge_rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokens of up to LONGEST_ROW bytes end to end, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n, width = len(words), int(sizes.max()) + 1
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width), -1, np.int32)
        ids[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (n, 1))
        ranks = np.full((n, width), _NONE, np.int32)
        pair = inside[:, 1:]
        ranks[:, :-1][pair] = self._pair_ranks(ids[:, :-1][pair], ids[:, 1:][pair])
        rows = np.arange(n)
        ids_, after_, before_, ranks_ = ids.ravel(), after.ravel(), before.ravel(), ranks.ravel()
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            base = rows * width
            best = ranks_[base + at]
            live = best != _NONE
            rows, at, base, best = rows[live], at[live], base[live], best[live]
            here = base + at
            gone = base + after_[here]
            then = after_[gone]
            ids_[here], ids_[gone] = best, -1
            after_[here] = then
            ranks_[gone] = _NONE
            before_[base + np.minimum(then, width - 1)] = at
            follows = ids_[base + np.minimum(then, width - 1)]
            ranks_[here] = np.where(follows >= 0, self._pair_ranks(best, np.maximum(follows, 0)), _NONE)
            left = before_[here]
            has = left >= 0
            left = (base + left)[has]
            ranks_[left] = self._pair_ranks(ids_[left], best[has])
        kept = ids >= 0
        return ids[kept], kept.sum(axis=1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the given pre-tokens end to end, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        counts = np.zeros(len(words), np.int64)
        parts, short = [], int(np.searchsorted(sizes[order], LONGEST_ROW, side="right"))
        for i in range(0, short, ROWS):
            chosen = order[i:min(i + ROWS, short)]
            ids, counts[chosen] = self._merge_rows([words[j] for j in chosen.tolist()])
            parts.append(ids)
        for j in order[short:].tolist():
            parts.append(np.array(self._merge_long(words[j]), np.int32))
            counts[j] = len(parts[-1])
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        begin = np.empty(len(words), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return flat[spread(begin, counts)], counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie end to end, and where each text's ids begin (one more at the end)."""
        starts = pre_token_starts(data, offsets[:-1])
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        numbers = self._kept.get(hashes).astype(np.int64)
        flat, begin = self._flat, self._begin
        new = np.flatnonzero(numbers < 0)
        if len(new):
            keys, place = distinct(hashes[new])
            sample = np.empty(len(keys), np.int64)
            sample[place] = new
            raw = data.tobytes()
            ids, counts = self.merge([raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())])
            numbers[new] = len(begin) - 1 + place
            flat = np.concatenate([flat, ids])
            begin = np.concatenate([begin, begin[-1] + np.cumsum(counts)])
            if len(begin) <= KEPT_WORDS:
                self._kept.add(keys, np.arange(len(self._begin) - 1, len(begin) - 1))
                self._flat, self._begin = flat, begin
        counts = (begin[1:] - begin[:-1])[numbers]
        total = np.concatenate([[0], np.cumsum(counts)])
        return flat[spread(begin[numbers], counts)], total[np.searchsorted(starts, offsets)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of every id in the bytes that the ids stand for."""
        return np.cumsum(self.lengths[ids]) - self.lengths[ids]

    def text_offsets(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Byte offset of every text whose ids begin at ``begin`` (without the closing entry)."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])[begin[:-1]]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return self._token_bytes[spread(self._token_begin[ids], self.lengths[ids])].tobytes()


def spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for counts[0] places, then the same for every other entry."""
    shift = begin - (np.cumsum(counts) - counts)
    return np.repeat(shift, counts) + np.arange(int(counts.sum()))


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> Codec:
    return Codec.parse(lines)


def shared_codec(spark: SparkSession, ranks_path: str) -> Callable[[], Codec]:
    """A function that gives each worker process its codec; the rank file (under 1 MB) is sent along."""
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())
    return lambda: _codec(lines.value)


def encoded_pieces(codec: Codec, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text, ids, where each text's ids begin) for each piece of a text column."""
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets):
        part = offsets[first:last + 1]
        yield first, last, *codec.encode(data[part[0]:part[-1]], part - part[0])


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of every whole text: the id column, ``ids`` and the byte offset in the text of each id.

    Null and empty texts have no ids.  Rows are neither merged nor dropped, so repeated rows return
    as often as they came; columns other than the two named are not read.
    """
    codec = shared_codec(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec()
        for batch in batches:
            for first, last, ids, begin in encoded_pieces(own, batch.column(1)):
                places = own.offsets(ids) - np.repeat(own.text_offsets(ids, begin), np.diff(begin))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.ListArray.from_arrays(begin.astype(np.int32), ids),
                    pa.ListArray.from_arrays(begin.astype(np.int32), places.astype(np.int32)),
                ], names=[id_column, "ids", "offsets"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The bytes that each row's ids stand for, as ``decoded`` (UTF-8 if the ids came from a whole text)."""
    codec = shared_codec(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec()
        for batch in batches:
            texts = [own.decode(np.asarray(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())],
                                             names=[id_column, "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, ids_column).mapInArrow(run, f"`{id_column}` {kind}, decoded binary")


def _decimals(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id as decimal text after a space, end to end, and the length of each."""
    table = np.array([f" {i}".encode() for i in range(size)])
    width = table.dtype.itemsize
    digits = table.view(np.uint8).reshape(size, width)
    chosen = digits[ids]
    return chosen[chosen > 0], (digits > 0).sum(axis=1)[ids]


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256`` over the
    decoded bytes, which must equal the UTF-8 bytes of the text.  Ids and bytes are hashed where
    they are made, so only digests leave the workers.  A null text counts as empty.
    """
    codec = shared_codec(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec()
        for batch in batches:
            for first, last, ids, begin in encoded_pieces(own, batch.column(1)):
                decimals, sizes = _decimals(ids, own.size)
                ends = np.concatenate([[0], np.cumsum(sizes)])[begin].tolist()
                decoded, cuts = own.decode(ids), [*own.text_offsets(ids, begin).tolist(), 0]
                cuts[-1] = len(decoded)
                decimals = memoryview(decimals.tobytes())
                decoded = memoryview(decoded)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array(np.diff(begin)),
                    pa.array([sha256(decimals[a + 1:b]).hexdigest() for a, b in zip(ends, ends[1:])]),
                    pa.array([sha256(decoded[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
