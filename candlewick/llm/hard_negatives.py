"""Hard negatives for contrastive training: rows of another label nearly as close to an anchor as
its positives.

Vectors are cut into segments, and each segment is summed up by its mean and its deviation. The
inner product of two vectors lies within the sum of the products of their deviations around the
sum of the products of their means (each times the segment's length), so most rows are ruled out
by short summaries. Segments are refined level by level, and only the pairs that remain are
multiplied in full.

Anchors are taken in blocks of bounded size. Each block is sent to all tasks, which read their part
of the rows once and keep the best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import by_batches, stored
from candlewick.session import scratch_path

#: Components per segment, from coarse to fine; each length divides the one before.
SEGMENTS = (16, 4, 2)
ANCHOR_ROWS, ROWS = 512, 2048       # pairs that a task compares at a time
PAIRS_PER_TASK = 1 << 30


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers floor(scale * x); missing components at the end are 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(vectors), width))
    result[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return result


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments at each level, both times the root of their length."""
    levels = []
    for size in SEGMENTS:
        parts = vectors.reshape(len(vectors), -1, size)
        levels.append((parts.mean(axis=2) * size ** 0.5, parts.std(axis=2) * size ** 0.5))
    return levels


def close_pairs(anchors: dict, rows: dict, allowed: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and inner product of the ``allowed`` pairs whose product can lie between the
    anchor's ``low`` and ``high``. Scores are whole numbers, so half a unit covers rounding."""
    left = np.arange(len(rows["id"]))
    for (mean, spread), (row_mean, row_spread) in zip(anchors["levels"], rows["levels"]):
        middle, reach = mean @ row_mean[left].T, spread @ row_spread[left].T
        allowed = allowed & (middle + reach >= low[:, None] - 0.5) & (middle - reach <= high[:, None] + 0.5)
        some = allowed.any(axis=0)
        left, allowed = left[some], allowed[:, some]
    anchor, row = np.nonzero(allowed)
    row = left[row]
    return anchor, row, np.einsum("ij,ij->i", anchors["vector"][anchor], rows["vector"][row])


def _best(query: np.ndarray, score: np.ndarray, row_id: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first ``most`` entries of each query by falling score, then id, and the
    place of each within its query."""
    order = np.lexsort((row_id, -score, query))
    ordered = query[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < most], place[place < most]


def _search(rows: DataFrame, anchors: dict, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """For each anchor and each of its windows, columns of ``low`` and ``high``, the first ``most``
    rows of the same or of another label whose score lies in the window: query (anchor times windows
    plus window), score, id, rank. A row with the anchor's id is never its partner."""
    width, scale, windows = anchors["vector"].shape[1], anchors["scale"], low.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        blocks = []
        for at in range(0, len(anchors["id"]), ANCHOR_ROWS):
            part = slice(at, at + ANCHOR_ROWS)
            own = {k: anchors[k][part] for k in ("id", "label", "vector")}
            blocks.append({"anchors": own | {"levels": summaries(own["vector"])}, "low": low[part].copy(), "high": high[part],
                           "kept": tuple(np.empty(0, dtype=np.int64) for _ in range(3))})
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                vec_id, label, vector = batch.slice(at, ROWS).columns
                found = {"id": vec_id.to_numpy(), "vector": matrix(vector, width, scale)}
                found["levels"], label = summaries(found["vector"]), label.to_numpy()
                for block in blocks:
                    _extend(block, found, label)
        for number, block in enumerate(blocks):
            query, score, row_id = block["kept"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query + number * ANCHOR_ROWS * windows), pa.array(score), pa.array(row_id)], ["query", "score", "id"])

    def _extend(block: dict, found: dict, label: np.ndarray) -> None:
        own, low, high = block["anchors"], block["low"], block["high"]
        allowed = ((own["label"][:, None] == label) == same_label) & (own["id"][:, None] != found["id"])
        anchor, row, score = close_pairs(own, found, allowed, low.min(axis=1), high.max(axis=1))
        new = [block["kept"]]
        for window in range(windows):
            fits = (score >= low[anchor, window]) & (score <= high[anchor, window])
            new.append((anchor[fits] * windows + window, score[fits].astype(np.int64), found["id"][row[fits]]))
        query, score, row_id = (np.concatenate(x) for x in zip(*new))
        best, place = _best(query, score, row_id, most)
        block["kept"] = query[best], score[best], row_id[best]
        # Once a window is full, only rows at least as good as its last one matter.
        last = best[place == most - 1]
        low.reshape(-1)[query[last]] = score[last]

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return by_batches(rows, search, "query long, score long, id long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: float = 256.0, anchors_at_once: int = 1 << 14) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, embedding, label).

    A score is the inner product of the vectors in whole numbers floor(scale * x); higher scores
    come first, ties by vec_id. An anchor's positives are its first ``positives`` other rows of the
    same label. For each, the first ``negatives`` rows of other labels are returned that score at
    most as high as the positive and at least ``least_percent`` per cent of it: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. A positive without such rows
    has no result.

    Rows without an id, a label or a vector, or with a null, NaN or infinite component take no part.
    Shorter vectors count as filled up with zeros. Every copy of a repeated row counts, except that
    rows with the anchor's own id are never its partners. Scores are exact below 2**53.
    """
    spark = rows.sparkSession
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~broken) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                x.cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size(x)).alias("width")).first()
    rounds = -(-size["anchors"] // anchors_at_once)
    tasks = max(spark.sparkContext.defaultParallelism, size["rows"] * min(size["anchors"], anchors_at_once) // PAIRS_PER_TASK)
    rows = stored(rows.repartition(tasks, "vec_id"), "vectors")
    width = max(-(-(size["width"] or 0) // SEGMENTS[0]), 1) * SEGMENTS[0]
    path, result = scratch_path(spark, "hard-negatives"), \
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(path)
    vectors = rows.select("vec_id", "label", "embedding")
    for number in range(rounds):
        block = vectors.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number)).orderBy("vec_id").toArrow()
        if block.num_rows:
            _mine(vectors, block.combine_chunks(), width, scale, positives, negatives, least_percent).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)


def _mine(vectors: DataFrame, block: pa.Table, width: int, scale: float, positives: int, negatives: int,
          least_percent: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    anchors = {"id": block["vec_id"].to_numpy(), "label": block["label"].to_numpy(), "scale": scale,
               "vector": np.concatenate([matrix(c, width, scale) for c in block["embedding"].chunks])}
    count = len(anchors["id"])
    everything = np.full((count, 1), np.inf)
    found = _search(vectors, anchors, -everything, everything, True, positives).toArrow()
    anchor, slot = found["query"].to_numpy(), found["rank"].to_numpy() - 1
    low, high = np.full((count, positives), np.inf), np.full((count, positives), -np.inf)
    score = found["score"].to_numpy()
    high[anchor, slot] = score
    low[anchor, slot] = -(-least_percent * score // 100)
    chosen = vectors.sparkSession.createDataFrame(pa.table({
        "query": anchor * positives + slot, "anchor_id": anchors["id"][anchor], "positive_id": found["id"], "positive_score": score}))
    return _search(vectors, anchors, low, high, False, negatives).join(F.broadcast(chosen), "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
