"""The language of a text, by multinomial naive Bayes over hashed character n-grams.

A text is reduced to lower-case letters with one space around every word. Every run of one to
``LONGEST`` characters falls into a bucket, and a language is a distribution over the buckets. The
logarithms of all distributions form one matrix, which is broadcast; a text's score for a language
is the sum of the matrix entries of its runs plus the log of the language's share of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, with_text_columns

LONGEST = 4
BUCKETS = 1 << 15
PIECE = 1 << 20         # runs handled at a time, so that long texts need little more memory
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, single spaces between and around words, and the text of each."""
    texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
    sizes = np.array([len(t) + 2 for t in texts])
    points = _letters()[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)]
    keep = points != 32
    keep[1:] |= points[:-1] != 32
    keep[np.cumsum(sizes) - sizes] = True
    return points[keep], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[keep]


def runs(letters: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every run of 1 to ``LONGEST`` characters inside one text, in pieces."""
    for at in range(0, len(letters), PIECE):
        codes = np.zeros(min(PIECE, len(letters) - at), dtype=np.uint64)
        for size in range(LONGEST):
            more = letters[at + size:at + size + PIECE]
            codes = (codes[:len(more)] + more + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            starts = owner[at:at + len(more)]
            inside = starts == owner[at + size:at + size + len(more)]
            yield (codes[inside] >> np.uint64(49)).astype(np.int64), starts[inside]


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> dict:
    """Languages and their log-probabilities from ``labelled`` (text, lang); rows without a lang
    or a letter are left out. Counts cover every other row. Each task adds up its own texts, and
    the driver receives one row of ``BUCKETS`` sums per language, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for row, data, offsets in T.slices(batch.column(0)):
                coded = batch.column(1)[row:row + len(offsets) - 1].dictionary_encode()
                names, lang = coded.dictionary.to_pylist(), coded.indices.to_numpy()
                letters, owner = letters_of(data, offsets)
                sums = np.zeros((len(names), BUCKETS + 1), dtype=np.int64)
                for bucket, text in runs(letters, owner):
                    sums += np.bincount(lang[text] * (BUCKETS + 1) + bucket, minlength=sums.size).reshape(sums.shape)
                sums[:, BUCKETS] = np.bincount(lang[np.unique(owner[letters != 32])], minlength=len(names))
                for name, own in zip(names, sums):
                    total[name] = total.get(name, 0) + own
        for name, own in total.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(own[some])],
                                             ["lang", "bucket", "n"])

    rows = by_batches(labelled.where("lang IS NOT NULL").select("text", "lang"), count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted({name for name, bucket in zip(rows["lang"].to_pylist(), rows["bucket"].to_pylist()) if bucket == BUCKETS})
    rows = rows.filter(pc.is_in(rows["lang"], pa.array(names, pa.string())))
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), BUCKETS + 1))
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    seen = counts[:, :BUCKETS] + smoothing
    return {"names": names, "runs": np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32),
            "texts": np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)) if names else np.empty(0)}


def with_language(docs: DataFrame, model: dict) -> DataFrame:
    """All columns of ``docs`` plus ``language`` and ``language_probability``; columns of these
    names are replaced. Texts that are null or have no letter, and all texts under a model without
    languages, are ``und`` with probability 0. Equal scores go to the first name in order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        model, texts = shared.value, len(offsets) - 1
        names = [*model["names"], UNDETERMINED]
        best, share = np.full(texts, len(names) - 1), np.zeros(texts)
        if len(names) > 1:
            letters, owner = letters_of(data, offsets)
            scores = np.repeat(model["texts"][:, None], texts, axis=1)
            for bucket, text in runs(letters, owner):
                for own, log in zip(scores, model["runs"]):
                    own += np.bincount(text, log[bucket], texts)
            some = np.unique(owner[letters != 32])
            scores = scores[:, some]
            best[some] = scores.argmax(axis=0)
            share[some] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [pa.array(names, pa.string()).take(pa.array(best)), pa.array(share)]

    return with_text_columns(docs, predict, "language string, language_probability double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language; a third of the documents is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), fit_languages(docs.where("NOT held_out"))) \
        .select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_probability").alias("score"))
