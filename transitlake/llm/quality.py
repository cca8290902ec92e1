"""Quality of documents by a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector, and two features that occur together add the product
of their vectors to the score.  All pairs are summed in linear time, since the sum over pairs is half
of (square of the sum less sum of the squares).  Words are hashed to a fixed number of features;
structure statistics tell how a text is built whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import pieces, text_bytes, word_hashes

TRAINING_DOCUMENTS = 8000  # labelled documents that the model is fitted on, at most
BITS = 14                  # hashed words fall into 2 ** BITS features
FACTORS = 6
STEPS = 1500               # updates of the fit, each on BATCH documents
BATCH = 64

_KINDS = np.zeros((256, 8), np.float32)  # upper case, lower case, digits, blanks, line ends, signs, bars, bytes of wide characters
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = _KINDS[[9, 32], 3] = _KINDS[10, 4] = 1
_KINDS[33:48, 5] = _KINDS[58:65, 5] = _KINDS[91:97, 5] = _KINDS[123:127, 5] = 1
_KINDS[124, 6] = _KINDS[128:, 7] = 1
_COMMON_SIGNS = np.zeros(256, np.float32)
_COMMON_SIGNS[[33, 44, 46, 63]] = 1
STATISTICS = 16


def features(texts: pa.Array, n_chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, feature, value) of the distinct hashed words of some texts, and the statistics of each.

    Word values have length 1 in each text.  ``n_chars`` is the length stated with the document, NaN
    if it is unknown.
    """
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets):
        part = offsets[first:last + 1]
        own, part = data[part[0]:part[-1]], part - part[0]
        n = last - first
        hashes, words = word_hashes(own, part)
        text = np.repeat(np.arange(n), words)
        keys = np.sort(text << BITS | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        row, feature = keys[new] >> BITS, keys[new] & (1 << BITS) - 1
        value = np.log1p(np.diff(new, append=len(keys)))
        value /= np.sqrt(np.bincount(row, value ** 2, n))[row]
        stats = np.zeros((n, STATISTICS), np.float32)
        size = np.maximum(np.diff(part), 1)
        histogram = np.bincount(np.repeat(np.arange(n), np.diff(part)) << 8 | own, minlength=n << 8).reshape(n, 256)
        stats[:, :8] = np.sqrt(histogram @ _KINDS / size[:, None])
        stats[:, 8] = np.sqrt(histogram @ _COMMON_SIGNS / size)
        some = np.maximum(words, 1)
        stats[:, 9] = np.log1p(size) / 10
        stats[:, 10] = np.log1p(size / some) / 3
        stats[:, 11] = np.bincount(row, minlength=n) / some
        if len(hashes) > 1:
            again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
            stats[:, 12] = np.bincount(text[1:][again], minlength=n) / some
        known = np.isfinite(n_chars[first:last])
        stats[:, 13] = np.where(known, np.log1p(np.maximum(np.nan_to_num(n_chars[first:last]), 0)) / 10, 0)
        stats[:, 14] = ~known
        stats[:, 15] = words == 0
        yield row, feature, value.astype(np.float32), stats


class FactorisationMachine:
    """Weights and vectors of all features; statistics come after the hashed words and are standardised."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, bias: float):
        self.mean, self.scale, self.bias = mean, scale, bias
        n = (1 << BITS) + len(mean)
        self.weights = np.zeros(n, np.float32)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (n, FACTORS)).astype(np.float32)

    def _joined(self, row, feature, value, stats):
        """Words and statistics as one list of (text, feature, value), sorted by text."""
        n, k = stats.shape
        usual = np.clip((stats - self.mean) / self.scale, -4, 4).astype(np.float32)
        rows = np.concatenate([row, np.repeat(np.arange(n), k)])
        order = np.argsort(rows, kind="stable")
        return (rows[order], np.concatenate([feature, np.tile((1 << BITS) + np.arange(k), n)])[order],
                np.concatenate([value, usual.ravel() / np.sqrt(k)])[order])

    def _sums(self, row, feature, value):
        """Linear part, sum of vectors and sum of their squares for each text (every text has statistics)."""
        begin = np.flatnonzero(np.diff(row, prepend=-1))
        scaled = self.vectors[feature] * value[:, None]
        return (np.add.reduceat(self.weights[feature] * value, begin), np.add.reduceat(scaled, begin),
                np.add.reduceat(scaled ** 2, begin), scaled)

    def score(self, row, feature, value, stats) -> np.ndarray:
        """Probability of label 1 for each text."""
        linear, total, squares, _ = self._sums(*self._joined(row, feature, value, stats))
        return 1 / (1 + np.exp(-(self.bias + linear + (total ** 2 - squares).sum(axis=1) / 2).astype(float)))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Logistic loss, AdaGrad steps over small batches in a fixed random order."""
        order, rate, decay = np.random.default_rng(11), 0.1, 1e-4
        seen_w, seen_v, seen_b = np.full_like(self.weights, 0.1), np.full_like(self.vectors, 0.1), 0.1
        for _ in range(-(-STEPS * BATCH // len(texts))):
            shuffled = order.permutation(len(texts))
            for chosen in np.array_split(shuffled, -(-len(texts) // BATCH)):
                own = [texts[i] for i in chosen]
                row = np.repeat(np.arange(len(own)), [len(t[0]) for t in own])
                row, feature, value = self._joined(row, *(np.concatenate([t[i] for t in own]) for i in (0, 1)),
                                                   np.stack([t[2] for t in own]))
                linear, total, squares, scaled = self._sums(row, feature, value)
                guess = 1 / (1 + np.exp(-(self.bias + linear + (total ** 2 - squares).sum(axis=1) / 2)))
                error = ((guess - labels[chosen]) / len(own)).astype(np.float32)
                used, at = np.unique(feature, return_inverse=True)
                step = error[row] * value
                gradient = np.bincount(at, step, len(used)) + decay * self.weights[used]
                seen_w[used] += gradient ** 2
                self.weights[used] -= rate * gradient / np.sqrt(seen_w[used])
                pulls = step[:, None] * (total[row] - scaled)
                for f in range(FACTORS):
                    gradient = np.bincount(at, pulls[:, f], len(used)) + decay * self.vectors[used, f]
                    seen_v[used, f] += gradient ** 2
                    self.vectors[used, f] -= rate * gradient / np.sqrt(seen_v[used, f])
                seen_b += error.sum() ** 2
                self.bias -= rate * float(error.sum()) / seen_b ** 0.5


def _inputs(documents: DataFrame, *keep: str | Column) -> DataFrame:
    stated = F.col("n_chars").cast("double") if "n_chars" in documents.columns else F.lit(None).cast("double")
    return documents.select(*keep, F.col("text").alias("_text"), stated.alias("_n_chars"))


def _columns(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(float)


def learn(documents: DataFrame, labels: DataFrame) -> FactorisationMachine | None:
    """Fit on documents with a non-null ``quality`` in ``labels``, TRAINING_DOCUMENTS of them at most.

    The sample is chosen by a hash of doc_id, so it is the same on every run.  None without labels.
    """
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_chars = _columns(batch)
            done = 0
            for row, feature, value, stats in features(texts, n_chars):
                ends = np.searchsorted(row, np.arange(len(stats) + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(stats)), batch.column(1).slice(done, len(stats)),
                    pa.array([feature[a:b].astype("<u2").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array([value[a:b].astype("<f2").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array([s.astype("<f4").tobytes() for s in stats], pa.binary()),
                ], names=["doc_id", "label", "feature", "value", "stats"])
                done += len(stats)

    sample = documents.join(F.broadcast(chosen), "doc_id")
    rows = _inputs(sample, F.col("doc_id").cast("long"), F.col("_label").cast("int")).mapInArrow(
        run, "doc_id long, label int, feature binary, value binary, stats binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, bytes(r.stats)))
    texts = [(np.frombuffer(r.feature, "<u2").astype(np.int64), np.frombuffer(r.value, "<f2").astype(np.float32),
              np.frombuffer(r.stats, "<f4")) for r in rows]
    stats, answers = np.stack([t[2] for t in texts]), np.array([r.label for r in rows], np.float32)
    share = min(max(float(answers.mean()), 1e-3), 1 - 1e-3)
    model = FactorisationMachine(stats.mean(axis=0), stats.std(axis=0) + 1e-3, float(np.log(share / (1 - share))))
    model.fit(texts, answers)
    return model


def classify(documents: DataFrame, model: FactorisationMachine | None, *keep: str | Column) -> DataFrame:
    """Add ``score``, the probability of quality label 1, to the ``keep`` columns of every document.

    Null and empty texts are scored by their statistics alone.  Without a model every score is 0.5.
    Columns other than text and n_chars (which may be absent) don't matter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.select(*keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if own is None:
                scores = np.full(batch.num_rows, 0.5)
            else:
                scores = np.concatenate([own.score(*f) for f in features(*_columns(batch))] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names[:-2], "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return _inputs(documents, *keep).mapInArrow(run, f"{schema}, score double")
