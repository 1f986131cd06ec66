"""Draw the documents that look most like a target corpus, by importance resampling.

Features are words and short runs of words, hashed to buckets by their CRC-32. The shares of the
buckets in the corpus and in the target give every bucket a gain, the log of their ratio, and a
document's weight is the sum of its features' gains. Adding Gumbel noise to the weights and taking
the highest scores draws documents without replacement in proportion to those ratios.

The checksums are computed for whole batches: the distinct features of equal length form a matrix
of bytes, and all their checksums advance together, one column of bytes at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, pick_rows, stored, text_key, with_text_columns
from candlewick.sources.tables import read_table

#: Longer features are rare; their checksums are computed one by one.
LONGEST_COLUMN = 64
#: Bytes of words in lower case; every other byte becomes a space.
_WORD_BYTES = np.full(256, 32, dtype=np.uint8)
for _bytes in (range(48, 58), range(97, 123), range(128, 256)):
    _WORD_BYTES[list(_bytes)] = list(_bytes)
_WORD_BYTES[65:91] = np.arange(97, 123)
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(values: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    result = np.empty(len(values), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths, np.split(order, first[1:])):
        if length > LONGEST_COLUMN:
            result[rows] = [zlib.crc32(data[offsets[r]:offsets[r + 1]]) for r in rows]
            continue
        sums = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in data[np.arange(length)[:, None] + offsets[rows]]:
            sums = _CRC[(sums ^ column) & np.uint32(255)] ^ (sums >> np.uint32(8))
        result[rows] = ~sums
    return result


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest_run: int,
                    buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it belongs to, and the words in each text."""
    data = _WORD_BYTES[data]
    starts, ends, first = T.word_bounds(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    cuts = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(cuts), pa.py_buffer(data[data != 32])])
    found, owners, runs = [], [], words
    for more in range(longest_run):
        if more:
            runs = pc.binary_join_element_wise(runs[:-1], words[more:], pa.scalar(b" ", pa.large_binary()))
        inside = owner[:len(runs)] == owner[more:]
        coded = (runs if inside.all() else runs.filter(pa.array(inside))).dictionary_encode()
        found.append((checksums(coded.dictionary) % np.uint32(buckets))[coded.indices.to_numpy()])
        owners.append(owner[:len(runs)][inside])
        if len(runs) < 2:
            break
    return np.concatenate(found), np.concatenate(owners), np.diff(first)


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Every task adds up its own
    texts, so what is shuffled and what reaches the driver depends on ``buckets`` alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                total += np.bincount(feature_buckets(data, offsets, longest_run, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    result = np.zeros(buckets, dtype=np.int64)
    rows = by_batches(texts.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    result[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of a bucket's share in the target over its share in the corpus, rounded
    down; each bucket counts once more than it was seen."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (of_corpus + buckets)
                                                / (float(s + 1) * (of_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """All columns of ``docs`` plus n_words, n_features and weight of each text; columns of these
    names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found, owner, words = feature_buckets(data, offsets, longest_run, len(shared.value))
        weight = np.bincount(owner, shared.value[found], len(words)).astype(np.int64)
        return [pa.array(words), pa.array(np.bincount(owner, minlength=len(words))), pa.array(weight)]

    return with_text_columns(docs, weigh, "n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id and the seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                      longest_run: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, n_words, n_features, weight,
    score, rank.

    ``target`` (text) is the corpus to resemble. Of the documents with at least ``least_words``
    words, ``percent`` per cent are drawn; ``rank`` numbers them by falling score, ties by doc_id
    (null last), and is null for all others. Null, empty and wordless texts have weight 0. An
    empty target or corpus gives gains by the bucket sizes of the other alone.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    rows = stored(with_weights(docs.select("doc_id", text_key().alias("text_key"), "text"), gains, longest_run)
                  .drop("text").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance-weights")
    # A range sort deals the order over many tasks; ranks follow from the number of rows in each.
    fits = F.col("n_words") >= least_words
    rows = stored(rows.orderBy(~fits, F.desc("score"), F.asc_nulls_last("doc_id"), "text_key")
                  .withColumn("place", F.monotonically_increasing_id()), "importance-scores") \
        .withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if(fits).alias("fit"))
    ahead = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("ahead"),
                         F.floor(F.sum("fit").over(Window.partitionBy(F.lit(0))) * percent / 100).alias("drawn"))
    rank = F.col("ahead") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", "text_key", "n_words", "n_features", "weight", "score",
        F.when(rank <= F.col("drawn"), rank).alias("rank"))


def resembling(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents, with all columns of ``docs`` unchanged and in no fixed order.

    Rows that repeat an id with its text are drawn together.
    """
    drawn = importance_scores(docs, target, **settings).where("rank IS NOT NULL")
    return pick_rows(docs, drawn.select("doc_id", "text_key").distinct())


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its rank among the tenth that most resembles the benchmark texts."""
    return importance_scores(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank", "n_words")
