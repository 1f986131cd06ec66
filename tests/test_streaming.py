import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import dashboard as D
from candlewick.operators import grading as G
from candlewick.operators import model as M
from candlewick.operators import rolling as R
from candlewick.plans import features as PF
from candlewick.streaming import jobs as J


def split_in_order(df, order, parts, folder):
    """Write ``df`` as ``parts`` files whose rows follow ``order`` across files."""
    ranked = df.withColumn("_r", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    n = ranked.count()
    size = math.ceil(n / parts)
    for i in range(parts):
        ranked.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r") \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def as_stream_folder(spark, paths, folder):
    """Copy the part folders' files into one folder, oldest first, for a file stream."""
    import glob
    import os
    import shutil
    import time
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        for f in sorted(glob.glob(f"{p}/*.parquet")):
            target = f"{folder}/{i:04d}.parquet"
            shutil.copy(f, target)
            os.utime(target, (time.time() + i, time.time() + i))
    return folder


def approx_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=str), sorted(b, key=str)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12) or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def ticks_as_delivered(spark, sf_mid, tmp_path_factory):
    """Tick messages in the order of their delivery, in which some come late."""
    base = tmp_path_factory.mktemp("delivered")
    raw = spark.read.parquet(f"{sf_mid}/tick_messages.parquet")
    paths = split_in_order(raw, [F.col("timestamp"), F.col("partition"), F.col("offset")], 8, str(base / "parts"))
    return raw, paths


@pytest.fixture(scope="module")
def preds_as_scored(spark, sf_mid, tmp_path_factory):
    """Predictions in the order of the batches that scored them, in which some come late."""
    base = tmp_path_factory.mktemp("scored")
    preds = spark.read.parquet(f"{sf_mid}/predictions.parquet")
    return preds, split_in_order(preds, [F.col("batch_id"), F.col("doc_id")], 8, str(base / "parts"))


def replay_with_a_stop(spark, paths, folder, per_batch, start, finish):
    """Stream the first half of the files and finish, then go on with all of them."""
    for part in (paths[:4], paths):
        as_stream_folder(spark, part, folder)
        start(J.read_folder(spark, folder, max_files_per_trigger=per_batch)).awaitTermination()
        finish()


@pytest.fixture(scope="module")
def preds_in_order(spark, sf_mid, tmp_path_factory):
    base = tmp_path_factory.mktemp("preds")
    preds = spark.read.parquet(f"{sf_mid}/predictions.parquet")
    order = [F.col("timestamp_ms").asc_nulls_first(), F.col("symbol").asc_nulls_first(),
             F.col("ingest_ts").asc_nulls_first(), F.col("doc_id")]
    paths = split_in_order(preds, order, 4, str(base / "parts"))
    return preds, as_stream_folder(spark, paths, str(base / "stream"))


@pytest.mark.parametrize("mode,horizon,per_batch", [("as_coded", 1, 1), ("next_candle", 3, 3)])
def test_grade_stream_equals_batch(spark, preds_as_scored, tmp_path, mode, horizon, per_batch):
    preds, paths = preds_as_scored
    acc, ckpt = str(tmp_path / "acc"), str(tmp_path / "ckpt")
    replay_with_a_stop(spark, paths, str(tmp_path / "in"), per_batch,
                       lambda stream: J.grade_stream(stream, acc, ckpt, mode, horizon, available_now=True),
                       lambda: J.finish_grades(spark, acc, ckpt, mode, horizon))
    snaps = spark.read.parquet(acc)
    assert snaps.select("batch_id").distinct().count() > 1
    columns = ["doc_id", "timestamp_ms", "correct", "total", "correct_total"]
    batch = G.running_accuracy(G.grade(preds, mode, horizon)).select(*columns).collect()
    assert sorted(map(tuple, snaps.select(*columns).collect())) == sorted(map(tuple, batch))


def test_rows_later_than_the_wait_are_graded_after_the_others(spark, tmp_path):
    """Made-up predictions; the third batch comes after newer ones were released."""
    schema = "doc_id string, symbol string, timestamp_ms long, ingest_ts timestamp, close double, prediction string"
    acc, ckpt = str(tmp_path / "acc"), str(tmp_path / "ckpt")
    table = J._accuracy_table(acc, ckpt, "as_coded", 1, 0)
    batches = [[("a", "X", 1000, None, 1.0, "UP"), ("b", "X", 9000, None, 2.0, "UP")], [], [("c", "X", 2000, None, 3.0, "UP")],
               [("d", "X", 3000, None, 2.5, "UP"), ("e", "X", 9500, None, 2.0, "DOWN")]]
    for number, rows in enumerate(batches):
        for _ in range(2):          # a repeated batch changes nothing
            table(spark.createDataFrame(rows, schema), number)
    table.finish(spark)
    rows = spark.read.parquet(acc).orderBy("total").collect()
    assert [(r.doc_id, r.timestamp_ms, r.correct, r.total) for r in rows] == \
        [("b", 9000, True, 1), ("c", 2000, True, 2), ("d", 3000, False, 3), ("e", 9500, True, 4)]


def test_serving_streams_equal_batch(spark, preds_in_order, tmp_path):
    preds, folder = preds_in_order
    q = J.label_series_stream(J.read_folder(spark, folder, max_files_per_trigger=1),
                              str(tmp_path / "series"), str(tmp_path / "c1"), available_now=True)
    q.awaitTermination()
    got = J.read_label_series(spark, str(tmp_path / "series")).collect()
    want = preds.where(F.col("ingest_ts").isNotNull() & F.col("prediction").isNotNull()) \
        .groupBy((F.floor(F.unix_millis("ingest_ts") / 60000) * 60000).cast("bigint").alias("b"),
                 "prediction").count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    q = J.latest_quote_stream(J.read_folder(spark, folder, max_files_per_trigger=1),
                              str(tmp_path / "latest"), str(tmp_path / "c2"), available_now=True)
    q.awaitTermination()
    got = J.read_latest_quotes(spark, str(tmp_path / "latest"))
    cols = ["symbol", "rows", "doc_id", "ingest_ts", "timestamp_ms", "exchange", "open", "high",
            "low", "close", "volume", "prediction"]
    want = D.newest_per_symbol(preds, ["doc_id", "ingest_ts", "timestamp_ms", "exchange", "open",
                                       "high", "low", "close", "volume", "prediction"])
    approx_rows([tuple(r) for r in got.select(*cols).collect()],
                [tuple(r) for r in want.select(*cols).collect()])


def test_unreadable_model_fails_at_start(spark, sf_mid, tmp_path):
    from candlewick.plans import streams
    with pytest.raises(Exception):
        streams.stream_score_ticks(spark, sf_mid, model=str(tmp_path / "missing"))


def test_console_preview_runs(spark, sf_mid, tmp_path):
    cand = PF.candles_of(spark, sf_mid)
    rows = R.direction_labels(R.candle_features(cand))
    model = M.train_classifier(rows, M.scaler_stats(rows, M.OHLC_FEATURES), maxIter=2)
    q = J.score_stream(J.read_folder(spark, sf_mid, "tick_messages"), model, None,
                       str(tmp_path / "ckpt"), available_now=True, console=True)
    q.awaitTermination()
    assert q.lastProgress is not None and q.lastProgress["numInputRows"] > 0


def test_read_folder_accepts_a_table_folder(spark, sf_mid, tmp_path):
    spark.read.parquet(f"{sf_mid}/predictions.parquet").repartition(3) \
        .write.parquet(str(tmp_path / "predictions.parquet"))
    stream = J.read_folder(spark, str(tmp_path), "predictions", max_files_per_trigger=1)
    q = stream.writeStream.format("parquet").option("path", str(tmp_path / "copy")) \
        .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "copy")).count() == \
        spark.read.parquet(f"{sf_mid}/predictions.parquet").count()
