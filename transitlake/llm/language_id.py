"""Language of whole texts by how well samples of each language help to compress them.

Each language has a dictionary: raw text of a bounded sample of labelled documents, given to
Zstandard as content that it has already seen.  A text is compressed with every dictionary, in
blocks short enough for the dictionary to matter to the last one, and takes the language of the
smallest total.  When the runner-up is nearly as small, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.storage import scratch_table

SAMPLE_DOCUMENTS = 500  # labelled documents that a language's dictionary is chosen from, at most
SAMPLE_CHARACTERS = 400_000  # characters of all texts in it together, at most
BLOCK = 2048            # characters compressed at a time
FILLER = " " * 64       # ends every block; without something to compress, Zstandard stores short texts as they are
LEVEL = 5
NARROW = 0.002          # a runner-up larger by less than this share of the smallest total rejects
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def plain(text: str) -> str:
    """The words of a text in lower case, without digits and signs."""
    return " ".join(_LETTERS.findall(text.lower()))


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary of each language from rows of (doc_id, text, lang); rows without text or language don't count.

    The sample is bounded by SAMPLE_DOCUMENTS and SAMPLE_CHARACTERS for each language and chosen by a
    hash of doc_id, so it is the same on every run.  Texts are taken whole: one that would go beyond the
    bound is left out, and those after it are still tried.  Counts per range of hashes tell which ranges hold
    the sample, so that only the documents of those are put in order, however many a language has.
    """
    usable = labelled.where("lang is not null and text is not null")
    ranged = scratch_table(usable.select("doc_id", "lang", F.length("text").alias("size"),
                                         F.shiftright(F.xxhash64("doc_id"), 54).alias("range")), "labelled")
    earlier = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = ranged.groupBy("lang", "range").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    needed = needed.where(F.col("before") < SAMPLE_DOCUMENTS).select("lang", "range")  # 1024 for each language at most
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ranged.join(F.broadcast(needed), ["lang", "range"]).withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= SAMPLE_DOCUMENTS)
    taken, room = [], {}
    for row in chosen.select("lang", "n", "doc_id", "size").orderBy("lang", "n").collect():
        if row.size <= room.setdefault(row.lang, SAMPLE_CHARACTERS):
            room[row.lang] -= row.size
            taken.append((row.lang, row.n, row.doc_id))
    wanted = labelled.sparkSession.createDataFrame(taken, chosen.select("lang", "n", "doc_id").schema)
    rows = usable.join(F.broadcast(wanted), ["doc_id", "lang"]).select("lang", "n", "text").collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n, r.text)):
        samples.setdefault(row.lang, []).append(plain(row.text))
    return {lang: " ".join(texts).encode() for lang, texts in samples.items() if any(texts)}


def sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed size of a plain text under each dictionary."""
    blocks = [(text[i:i + BLOCK] + FILLER).encode() for i in range(0, len(text), BLOCK)]
    return np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)


def identify(documents: DataFrame, dictionaries: dict[str, bytes], *keep: str | Column) -> DataFrame:
    """Add lang_pred, score (0 to 1) and accepted to the ``keep`` columns of every document.

    A null text, or one without a letter, is ``und`` with score 0 and is rejected, as is every text
    if there is no dictionary.  Equal sizes go to the first language in order, and are rejected as
    narrow.  ``score`` falls from 1 towards 1 / number of languages as the margins narrow.
    """
    languages = sorted(dictionaries)
    shared = documents.sparkSession.sparkContext.broadcast([dictionaries[lang] for lang in languages])
    kept = documents.select(*keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for content in shared.value:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        for batch in batches:
            found, scores, accepted = [], [], []
            for value in batch.column(batch.num_columns - 1):
                text = plain(value.as_py() or "")
                if not compressors or not any(map(str.isalpha, text)):
                    found.append(UNDETERMINED), scores.append(0.0), accepted.append(False)
                    continue
                total = sizes(text, compressors)
                best = int(total.argmin())
                margins = (total - total[best]) / total[best]
                found.append(languages[best])
                scores.append(float(1 / np.exp(-50 * margins).sum()))
                accepted.append(len(total) == 1 or float(np.partition(margins, 1)[1]) >= NARROW)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=[*batch.schema.names[:-1], "lang_pred", "score", "accepted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(
        run, f"{schema}, lang_pred string, score double, accepted boolean")
