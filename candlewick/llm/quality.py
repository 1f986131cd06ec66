"""Quality of texts by a factorisation machine.

Features are hashed words, binned statistics of a text's structure and its length. Besides a
weight, every feature has a short vector, and two features interact by the dot product of their
vectors. The sum over all pairs equals half the difference between the square of the sum and
the sum of squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, free_names
from candlewick.sources.tables import read_table

WORD_BUCKETS = 1 << 15
BINS = 24
FACTORS = 4
_KINDS = np.zeros(256, dtype=np.int64)      # byte classes whose shares are features
for _kind, _bytes in enumerate([range(48, 58), range(65, 91), (10,), (46, 44, 33, 63, 59, 58),
                                b"|*#$%&=<>{}[]_~^@/\\", range(128, 256)], start=1):
    _KINDS[list(_bytes)] = _kind
STATISTICS = 13
SIZE = WORD_BUCKETS + STATISTICS * BINS


def structure(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, first: np.ndarray,
              distinct: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Statistics of each text, scaled to 0..1: (texts, STATISTICS)."""
    n, size, texts = np.diff(first), np.diff(offsets), len(offsets) - 1
    owner = np.repeat(np.arange(texts), size)
    share = np.bincount(owner * 7 + _KINDS[data], minlength=7 * texts).reshape(texts, 7)[:, 1:] \
        / np.maximum(size, 1)[:, None]
    again = np.zeros(len(words), dtype=np.int64)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][n > 0]] = 0
    repeats = np.bincount(np.repeat(np.arange(texts), n), weights=again, minlength=texts)
    pairs, owners, _ = T.distinct_per_text(*T.shingle_hashes(words, first, 2), texts)
    some = np.maximum(n, 1)
    return np.column_stack([
        np.sqrt(share), np.log1p(size) / 14, np.log1p(n) / 12, distinct / some, most / some, repeats / some,
        size / some / 20, np.bincount(owners, minlength=texts) / np.maximum(n - 1, 1)]).clip(0, 1)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text: starts (with the total last), indices and values."""
    low, texts = T.lower(data), len(offsets) - 1
    starts, ends, first = T.word_bounds(low, offsets)
    words = T.span_hashes(low, starts, ends)
    owner = np.repeat(np.arange(texts), np.diff(first))
    unique, owner, times = T.distinct_per_text(words, owner, texts)
    distinct = np.bincount(owner, minlength=texts)
    most = np.zeros(texts, dtype=np.int64)
    np.maximum.at(most, owner, times)
    stats = structure(data, offsets, words, first, distinct, most)
    bins = WORD_BUCKETS + np.arange(STATISTICS) * BINS + np.minimum(stats * BINS, BINS - 1).astype(np.int64)
    rows = np.concatenate([owner, np.repeat(np.arange(texts), STATISTICS)])
    index = np.concatenate([(unique % np.uint64(WORD_BUCKETS)).astype(np.int64), bins.ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[owner]), np.ones(texts * STATISTICS)])
    order = np.argsort(rows, kind="stable")
    return (np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=texts))]), index[order],
            value[order].astype(np.float32))


def margins(model: dict, starts: np.ndarray, index: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output per text and the factor sums its gradient needs. No text is without
    features, so every segment of the sums is filled."""
    linear = np.add.reduceat(model["w"][index] * value, starts[:-1])
    parts = model["v"][index] * value[:, None]
    sums = np.add.reduceat(parts, starts[:-1])
    squares = np.add.reduceat(parts * parts, starts[:-1])
    return model["b"] + linear + 0.5 * (sums * sums - squares).sum(axis=1), sums


def train(starts: np.ndarray, index: np.ndarray, value: np.ndarray, labels: np.ndarray,
          rounds: int = 20, batch: int = 128, rate: float = 0.1, decay: float = 1e-5) -> dict:
    """Fit the machine to labels 0/1 by logistic loss with per-parameter step sizes."""
    draw = np.random.default_rng(5)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = {"b": float(np.log(share / (1 - share))), "w": np.zeros(SIZE, np.float32),
             "v": draw.normal(0, 0.05, (SIZE, FACTORS)).astype(np.float32)}
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-4), np.full((SIZE, FACTORS), 1e-4), 1e-4
    for _ in range(rounds):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            sizes = starts[rows + 1] - starts[rows]
            begin = np.concatenate([[0], np.cumsum(sizes)])
            take = np.arange(begin[-1]) + np.repeat(starts[rows] - begin[:-1], sizes)
            i, x = index[take], value[take]
            out, sums = margins(model, begin, i, x)
            error = 1 / (1 + np.exp(-out)) - labels[rows]
            each = np.repeat(error, sizes) * x
            used, place = np.unique(i, return_inverse=True)
            g = np.bincount(place, weights=each) / len(rows) + decay * model["w"][used]
            seen_w[used] += g * g
            slope = each[:, None] * (np.repeat(sums, sizes, axis=0) - model["v"][i] * x[:, None])
            h = np.column_stack([np.bincount(place, weights=slope[:, f]) for f in range(FACTORS)]) / len(rows) \
                + decay * model["v"][used]
            seen_v[used] += h * h
            model["w"][used] -= (rate * g / np.sqrt(seen_w[used])).astype(np.float32)
            model["v"][used] -= (0.3 * rate * h / np.sqrt(seen_v[used])).astype(np.float32)
            seen_b += error.mean() ** 2
            model["b"] -= rate * error.mean() / np.sqrt(seen_b)
    return model


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in T.slices(batch.column(1)):
            starts, index, value = features(data, offsets)
            cuts = pa.array(starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(offsets) - 1],
                 pa.ListArray.from_arrays(cuts, pa.array(index.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(value))], ["label", "index", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, most_rows: int = 12_000) -> dict | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Rows of fold ``held_out_fold`` (crc32 of the id modulo 5) are never used. At most
    ``most_rows`` labelled rows are, picked by a hash of the id. Labels that are null are left
    out; an id labelled both ways counts by its mean. Without labelled rows there is no model.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & (fold != held_out_fold)) \
        .groupBy("doc_id").agg(F.avg("quality").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = by_batches(rows, _with_features, "label double, index array<int>, value array<float>").toArrow()
    if not found.num_rows:
        return None
    found = found.combine_chunks()
    index, value = (found[c].combine_chunks() for c in ("index", "value"))
    index, value = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (index, value))
    starts = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
    return train(starts, index.flatten().to_numpy(), value.flatten().to_numpy(), found["label"].to_numpy())


def with_quality(docs: DataFrame, model: dict | None) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score`` (0 to 1; a column of that name is replaced).
    Null and empty texts are scored by their structure. Without a model every score is 0.5."""
    docs = docs.drop("quality_score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, result = batch.column(names.index("text")), []
            for _, data, offsets in T.slices(texts):
                if shared.value is None:
                    result.append(np.full(len(offsets) - 1, 0.5))
                else:
                    out, _ = margins(shared.value, *features(data, offsets))
                    result.append(1 / (1 + np.exp(-out.astype(np.float64))))
            scores = pa.array(np.concatenate(result) if result else np.empty(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "quality_score"])

    from pyspark.sql.types import DoubleType, StructType
    schema = StructType([*docs.schema.fields]).add("quality_score", DoubleType())
    return by_batches(docs, score, schema)


def of_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``, all columns unchanged."""
    # A column that happens to be called like the score keeps its values under a free name.
    own, = free_names(docs, "quality_score")
    scored = with_quality(docs.withColumnRenamed("quality_score", own), fit_quality(docs, labels))
    scored = scored.where(F.col("quality_score") >= threshold).drop("quality_score")
    return scored.withColumnRenamed(own, "quality_score").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its score; a fifth of the documents is held out of training."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
