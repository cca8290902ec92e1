"""Mixture-controlled packing of documents into token sequences of one length.

Every source is a queue of tokens: its documents in storage order, each followed by an end token.
Deficit round-robin serves the queues window by window.  In each window a source is due its share
of the window; it gets the whole tokens of what it is due, and the fraction left over is carried to
the next window as its deficit.  With constant shares, what a source has been served after r windows
is the whole part of r times its share, so each task can compute the place of its own tokens without
running the windows before them, and deficits carry over from partition to partition.

The served tokens make one stream that is cut into sequences, so only the last one is padded.  A
window spans many sequences (64 unless set otherwise, a training batch): each window keeps to the
mixture, and most documents stay in one piece or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.llm.byte_bpe import encoded_pieces, shared_codec, spread
from transitlake.operators.joins import broadcast_if_small
from transitlake.storage import scratch_table

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 64
END_TOKEN = 0


class Mixture:
    """Which tokens of each source every window holds, for sources of the given numbers of tokens.

    ``weights`` are the token proportions aimed at, by default the sources' own sizes, with which all
    queues end together.  With other weights a queue may end early; from then on the others share
    the windows by their weights.  Each such phase has constant shares.
    """

    def __init__(self, tokens: np.ndarray, window: int, weights: np.ndarray | None = None):
        tokens = np.asarray(tokens, np.int64)
        weights = tokens.astype(float) if weights is None else np.asarray(weights, float)
        if (weights[tokens > 0] <= 0).any():
            raise ValueError("every source with tokens needs a weight above 0")
        served, first, place = np.zeros(len(tokens), np.int64), 0, 0
        self.served, self.due, self.windows, self.first, self.place = [], [], [], [], []
        while (left := tokens - served).any():
            ends = np.where(left > 0, left / np.where(weights > 0, weights, 1), np.inf)
            due = np.minimum(left, np.floor(weights * ends.min()).astype(np.int64))
            done = np.isclose(ends, ends.min(), rtol=1e-12)
            due[done] = left[done]
            windows = max(1, -(-int(due.sum()) // window))
            for values, value in ((self.served, served.copy()), (self.due, due), (self.windows, windows),
                                  (self.first, first), (self.place, place)):
                values.append(value)
            served, first, place = served + due, first + windows, place + int(due.sum())
        self.served, self.due = np.array(self.served), np.array(self.due)
        self.windows, self.first, self.place = map(np.array, (self.windows, self.first, self.place))

    def _by(self, phase: np.ndarray, r: np.ndarray, due: np.ndarray) -> np.ndarray:
        """Whole tokens of r windows' shares in a phase (r * due / windows, without overflow)."""
        windows = self.windows[phase]
        return r * (due // windows) + r * (due % windows) // windows

    def segments(self, source: int, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut spans of a source's queue where windows end: (span, offset in the queue, length, place in the stream)."""
        stop = start + count
        low, high = self._window(source, start), self._window(source, np.maximum(stop - 1, start))
        span = np.repeat(np.arange(len(start)), high - low + 1)
        window = spread(low, high - low + 1)
        phase = np.searchsorted(self.first, window, side="right") - 1
        r = window - self.first[phase]
        begin = self.served[phase, source] + self._by(phase, r, self.due[phase, source])
        end = self.served[phase, source] + self._by(phase, r + 1, self.due[phase, source])
        first, last = np.maximum(begin, start[span]), np.minimum(end, stop[span])
        keys, at = np.unique(window, return_inverse=True)
        phases = np.searchsorted(self.first, keys, side="right") - 1
        r = (keys - self.first[phases])[:, None]
        before = self._by(phases[:, None], r, self.due[phases])
        within = self._by(phases[:, None], r + 1, self.due[phases])[:, :source] - before[:, :source]
        base = self.place[phases] + before.sum(axis=1) + within.sum(axis=1)
        some = last > first
        return span[some], first[some], (last - first)[some], (base[at] + first - begin)[some]

    def _window(self, source: int, token: np.ndarray) -> np.ndarray:
        """The window that serves each token of a source."""
        phase = np.searchsorted(self.served[:, source], token, side="right") - 1
        due, windows = self.due[phase, source], self.windows[phase]
        inside = token - self.served[phase, source]
        r = np.minimum((inside / np.maximum(due, 1) * windows).astype(np.int64), windows - 1)
        for _ in range(2):
            r -= self._by(phase, r, due) > inside
            r += self._by(phase, r + 1, due) <= inside
        return self.first[phase] + r


def _stored_as(vocabulary: int) -> np.dtype:
    """Type in which ids are stored between the two passes."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def tokenize(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Store every document's ids with its place in its partition's part of its source's queue."""
    codec = shared_codec(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, length = codec(), TaskContext.get().partitionId(), {}
        kind = _stored_as(own.size)
        for batch in batches:
            sources = batch.column(1).to_pylist()
            for first, last, ids, begin in encoded_pieces(own, batch.column(2)):
                ends = (begin * kind.itemsize).tolist()
                raw, counts, places = ids.astype(kind).tobytes(), (np.diff(begin) + 1).tolist(), []
                for source, n in zip(sources[first:last], counts):
                    places.append(length.get(source, 0))
                    length[source] = places[-1] + n
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    batch.column(1).slice(first, last - first),
                    pa.array([part] * len(counts), pa.int32()),
                    pa.array(places, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["doc_id", "source", "part", "place", "doc_tokens", "ids"])

    table = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return scratch_table(table.mapInArrow(
        run, "doc_id long, source string, part int, place long, doc_tokens long, ids binary"), "tokens")


def pack(documents: DataFrame, ranks_path: str, weights: dict[str | None, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pack every document of (doc_id, source, text) into sequences; one row for each piece of a document.

    A document's tokens are the ids of its text and an end token.  A piece has ``length`` of them from
    ``start`` on, at ``offset`` in sequence ``sequence_id``, and the CRC-32 of its ids as little-endian
    32-bit numbers.  Null texts count as empty and take one token; a null source is a queue of its
    own; repeated rows are packed as often as they occur; an empty table gives no piece.  ``weights``
    are the token proportions of the sources (by default those of the documents).  The number of
    tokens of each source, a row for each source, is held by every task.
    """
    tokens = tokenize(documents, ranks_path)
    parts = tokens.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n"))
    totals = {row.source: row.n for row in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is not None, s or ""))
    mixture = Mixture([totals[s] for s in sources], sequence_tokens * window_sequences,
                      None if weights is None else [weights.get(s, 0) for s in sources])
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    parts = parts.select(F.col("part").alias("p"), F.col("source").alias("s"), before.alias("before"))
    placed = tokens.join(broadcast_if_small(parts), (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    number = {s: i for i, s in enumerate(sources)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = np.array([number[s] for s in batch.column(1).to_pylist()])
            start, count = (batch.column(i).to_numpy() for i in (2, 3))
            ids = batch.column(4)
            for s in np.unique(source):
                rows = np.flatnonzero(source == s)
                span, first, length, place = mixture.segments(int(s), start[rows], count[rows])
                cuts = (place + length - 1) // sequence_tokens - place // sequence_tokens + 1
                again = np.repeat(np.arange(len(place)), cuts)
                sequence = spread(place // sequence_tokens, cuts)
                begin = np.maximum(place[again], sequence * sequence_tokens)
                end = np.minimum((place + length)[again], (sequence + 1) * sequence_tokens)
                row = rows[span[again]]
                offset = first[again] + begin - place[again] - start[row]
                checks, at, raw = [], -1, b""
                for r, a, n in zip(row.tolist(), offset.tolist(), (end - begin).tolist()):
                    if r != at:
                        own = np.frombuffer(ids[r].as_buffer(), kind)
                        raw, at = memoryview(np.append(own, END_TOKEN).astype("<u4").tobytes()), r
                    checks.append(crc32(raw[4 * a:4 * (a + n)]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row)), pa.array(offset), pa.array(end - begin),
                    pa.array(checks, pa.int64()), pa.array(count[row]), pa.array(sequence),
                    pa.array(begin - sequence * sequence_tokens), batch.column(1).take(pa.array(row)),
                ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    kind = _stored_as(shared_codec(documents.sparkSession, ranks_path)().size)
    return placed.select("doc_id", "source", (F.col("place") + F.col("before")).alias("at"), "doc_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")
