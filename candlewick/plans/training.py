"""Model jobs: ordered split, standardizer, training, holdout, batch scoring, back-test and
the nightly retrain.

The labelled table is written once, before the split, the scaler fit and the trees use it.
Training saves its model. The jobs that need one (holdout, batch scoring, back-test) take it as
``model``, a model or its folder, and train one only without it.
"""

from __future__ import annotations

import logging
import math
import uuid
from itertools import batched
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import grading as G
from candlewick.operators import market_trees as T
from candlewick.operators import model as M
from candlewick.operators import rolling as R
from candlewick.operators.sequence import (BLOCK, CONTEXT, DEFAULT_BLOCK_ROWS, blocked_frames,
                                           dense_position)
from candlewick.plans import features as PF
from candlewick.plans.common import table, written
from candlewick.session import checkpoint_root, scratch_path
from candlewick.sources.models import load_model, publish_model

log = logging.getLogger(__name__)


def _split_labels(spark: SparkSession, data_dir: str, shift: int, test_size: float,
                  order=("timestamp_ms", "symbol")) -> DataFrame:
    return M.ordered_split(PF.direction_labels(spark, data_dir, shift), test_size, order)


def ordered_train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                             order=("timestamp_ms", "symbol"), shift: int = 5) -> DataFrame:
    """Labelled rows numbered in ``order``; the last ceil(test_size * n) are 'test'."""
    return _split_labels(spark, data_dir, shift, test_size, order) \
        .select("symbol", "timestamp_ms", "row_no", "split", "target")


def feature_scaler_stats(spark: SparkSession, data_dir: str, fit_on: str = "train",
                         test_size: float = 0.2, shift: int = 5) -> DataFrame:
    """Mean, population deviation and scale of the four model features over the training
    rows (``fit_on='all'``: every labelled row)."""
    if fit_on not in ("train", "all"):
        raise ValueError("fit_on must be 'train' or 'all'")
    rows = _split_labels(spark, data_dir, shift, test_size)
    if fit_on == "train":
        rows = rows.where(F.col("split") == "train")
    return M.stats_frame(spark, M.scaler_stats(rows, M.ROLLING_FEATURES))


def scaled_feature_vectors(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                           shift: int = 5) -> DataFrame:
    """Each labelled row's standardized feature vector (scaler fitted on train rows), label
    and split."""
    rows = _split_labels(spark, data_dir, shift, test_size)
    stats = M.scaler_stats(rows.where(F.col("split") == "train"), M.ROLLING_FEATURES)
    return rows.select("symbol", "timestamp_ms", M.scaled_array(stats).alias("features"),
                       "target", "split")


def _train(spark: SparkSession, data_dir: str, features: list[str], shift: int,
           test_size: float, max_iter: int, seed: int, model_dir: str | None):
    rows = _split_labels(spark, data_dir, shift, test_size)
    train = rows.where(F.col("split") == "train")
    stats = M.scaler_stats(train, features)
    model = M.train_classifier(train, stats, seed=seed, maxIter=max_iter)
    test = M.predict_class(rows.where(F.col("split") == "test"), model)
    model.write().overwrite().save(model_dir or scratch_path(spark, "model"))
    return model, test, {"n_train": stats[0]["n"]}


def _report(test: DataFrame, n_train: int) -> DataFrame:
    agg = test.agg(F.count(F.lit(1)).alias("n_test"),
                   F.sum(F.col("target")).cast("bigint").alias("test_positives"),
                   M.holdout_accuracy(test).alias("holdout_accuracy"))
    return agg.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test",
                      F.coalesce("test_positives", F.lit(0)).cast("bigint").alias("test_positives"),
                      "holdout_accuracy")


def train_direction_model(spark: SparkSession, data_dir: str, shift: int = 5,
                          test_size: float = 0.2, max_iter: int = 100, seed: int = 42,
                          model_dir: str | None = None) -> DataFrame:
    """Train on the standardized rolling features with an unshuffled holdout; one row with
    train and test sizes, test positives and holdout accuracy. ``model_dir`` saves the
    model (scaler and feature names included), overwriting the folder."""
    _, test, summary = _train(spark, data_dir, M.ROLLING_FEATURES, shift, test_size,
                              max_iter, seed, model_dir)
    return _report(test, summary["n_train"])


def train_ohlc_direction_model(spark: SparkSession, data_dir: str, shift: int = 5,
                               test_size: float = 0.2, max_iter: int = 100, seed: int = 42,
                               model_dir: str | None = None) -> DataFrame:
    """Train the same classifier on raw open, high, low and close (the live stream's inputs)."""
    _, test, summary = _train(spark, data_dir, M.OHLC_FEATURES, shift, test_size, max_iter,
                              seed, model_dir)
    return _report(test, summary["n_train"])


def trained_model(spark: SparkSession, data_dir: str, features=tuple(M.ROLLING_FEATURES),
                  shift: int = 5, test_size: float = 0.2, max_iter: int = 100,
                  seed: int = 42) -> PipelineModel:
    return _train(spark, data_dir, list(features), shift, test_size, max_iter, seed, None)[0]


def holdout_predictions(spark: SparkSession, data_dir: str, shift: int = 5,
                        test_size: float = 0.2, max_iter: int = 100,
                        seed: int = 42, model: PipelineModel | str | None = None) -> DataFrame:
    """The trained model's class for every test row next to its label."""
    if model is None:
        _, test, _ = _train(spark, data_dir, M.ROLLING_FEATURES, shift, test_size, max_iter, seed, None)
    else:
        test = M.predict_class(_split_labels(spark, data_dir, shift, test_size).where("split = 'test'"), load_model(spark, model))
    return test.select("symbol", "timestamp_ms", "target", "predicted",
                       (F.col("predicted") == F.col("target")).alias("correct"))


def batch_predict_history(spark: SparkSession, data_dir: str,
                          model: PipelineModel | str | None = None, interval: str = "1m",
                          max_iter: int = 100) -> DataFrame:
    """Score every candle (warm-up rows included) with the model: UP, DOWN, or UNKNOWN /
    ERROR where an input is missing / infinite."""
    model = load_model(spark, model or trained_model(spark, data_dir, max_iter=max_iter))
    rows = PF.rolling_indicators(spark, data_dir, interval)
    return M.direction_label(rows, model).select("symbol", "timestamp_ms", "close", "prediction")


def backtest(predicted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per symbol, each prediction against the next candle's close (both closes non-null
    and not 0): graded, correct and accuracy."""
    pos = dense_position(predicted, ["symbol"], ["timestamp_ms"],
                         F.floor(F.col("timestamp_ms") / F.lit(86_400_000)))
    framed = blocked_frames(pos, "pos", block_rows, after=1)
    w = Window.partitionBy("symbol", BLOCK).orderBy("pos")
    nxt = F.lead("close", 1).over(w)
    g = framed.withColumn("_next", nxt).where(~F.col(CONTEXT))
    usable = F.col("close").isNotNull() & (F.col("close") != 0) \
        & F.col("_next").isNotNull() & (F.col("_next") != 0)
    g = g.where(usable)
    right = ((F.col("prediction") == "UP") & (F.col("_next") > F.col("close"))) \
        | ((F.col("prediction") == "DOWN") & (F.col("_next") < F.col("close")))
    return g.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("graded"),
        F.sum(right.cast("int")).cast("bigint").alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("graded"))


def backtest_accuracy_by_symbol(spark: SparkSession, data_dir: str,
                                model: PipelineModel | str | None = None,
                                max_iter: int = 100) -> DataFrame:
    """Back-test accuracy per symbol of the model's predictions over the history."""
    return backtest(batch_predict_history(spark, data_dir, model, max_iter=max_iter))


def walk_forward_backtest(spark: SparkSession, data_dir: str, folds: int = 4, shift: int = 5,
                          max_iter: int = 100, seed: int = 42, parallel: int = 4) -> DataFrame:
    """Train on growing history and test each model on the period that follows, to see whether its
    accuracy lasts. The labelled rows, in order, are cut into ``folds`` + 1 blocks of equal size;
    fold f trains on the blocks before block f and tests on it. ``parallel`` models are trained at a time."""
    if folds < 1:
        raise ValueError("folds must be positive")
    rows = _split_labels(spark, data_dir, shift, 0.2)
    rows = written(rows.withColumn("block", F.expr(f"CAST((row_no - 1) * {folds + 1} DIV {max(rows.count(), 1)} AS INT)")), "blocks")

    def tested(part: tuple[int, list[dict]]) -> tuple:
        fold, stats = part
        model = M.train_classifier(rows.where(F.col("block") < fold), stats, seed=seed, maxIter=max_iter)
        test = M.predict_class(rows.where(F.col("block") == fold), model)
        return (fold, stats[0]["n"], *test.agg(
            F.count(F.lit(1)), F.min("timestamp_ms"), F.max("timestamp_ms"), F.avg("target"), M.holdout_accuracy(test)).first())

    found = M.in_parallel(spark, tested, list(enumerate(M.growing_stats(rows, "block", M.ROLLING_FEATURES)[:-1], 1)), parallel)
    return spark.createDataFrame(found, "fold int, train_rows bigint, test_rows bigint, first_test_ms bigint, last_test_ms bigint, "
                                        "up_share double, accuracy double")


def tune_direction_model(spark: SparkSession, data_dir: str, depth=(2, 4, 6), learning_rate=(0.05, 0.1), shift: int = 5,
                         test_size: float = 0.2, max_iter: int = 100, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Find the classifier settings that predict best on later candles and train the model with them.

    The newest part of the training rows (``test_size`` of them) validates each pair of ``depth`` and
    ``learning_rate``; ties go to the smaller depth, then the smaller rate. The best pair is trained again
    on all training rows, saved to ``model_dir`` and tested on the test rows, which have no say in the
    choice. The pairs are tried in one job, from counts of equal rows. One row per pair."""
    rows = written(_split_labels(spark, data_dir, shift, test_size), "tuning-rows")
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    n_train = train.count()
    n_fit = n_train - math.ceil(float(test_size) * float(n_train))
    settings = sorted({(int(d), float(r)) for d in depth for r in learning_rate})
    parts = train.select("*", F.lit("all").alias("market")).withColumn("split", F.when(F.col("row_no") <= n_fit, "train").otherwise("test"))
    stats = written(T.group_stats(parts, "market", M.ROLLING_FEATURES), "tuning-statistics")
    tried = T.train_groups(parts, stats, "market", M.ROLLING_FEATURES, seed=seed, maxIter=max_iter,
                           settings=[{"maxDepth": d, "stepSize": r} for d, r in settings]).collect()
    if any(r["trees"] is None for r in tried):
        raise RuntimeError("training failed for some settings; the executors' logs say why")
    found = dict.fromkeys(settings) | {settings[r["setting"]]: r["accuracy"] for r in tried}
    best = max(settings, key=lambda s: (found[s] or 0.0, -s[0], -s[1]))
    model = M.train_classifier(train, M.scaler_stats(train, M.ROLLING_FEATURES), seed=seed, maxIter=max_iter, maxDepth=best[0], stepSize=best[1])
    model.write().overwrite().save(model_dir or scratch_path(spark, "model"))
    tested = M.predict_class(test, model).agg(M.holdout_accuracy(test).alias("a")).first()["a"]
    return spark.createDataFrame(
        [(*s, n_fit, n_train - n_fit, found[s], s == best, tested if s == best else None) for s in settings],
        "depth int, learning_rate double, n_fit bigint, n_validation bigint, validation_accuracy double, chosen boolean, test_accuracy double")


def train_models_by_symbol(spark: SparkSession, data_dir: str, shift: int = 5, test_size: float = 0.2, max_iter: int = 100,
                           seed: int = 42, model_dir: str | None = None, parallel: int = 8) -> DataFrame:
    """Train a direction model for every market and compare it with one shared by all, to learn which
    markets deserve their own.

    The newest ``test_size`` of each symbol's rows test both. Models are saved below ``model_dir``: the
    shared one in ``shared``, the others in ``symbol=<its name, URL-encoded>``. All symbols' own models are
    trained in one job, from counts of equal rows, and saved ``parallel`` at a time. A symbol whose training
    fails has a null own_accuracy and does not stop the others. One row per symbol with a training row."""
    features = M.ROLLING_FEATURES
    rows = written(M.split_by_symbol(PF.direction_labels(spark, data_dir, shift), test_size), "rows-by-symbol")
    stats = written(T.group_stats(rows, "symbol", features), "symbol-statistics")
    own = written(T.train_groups(rows, stats, "symbol", features, seed=seed, maxIter=max_iter), "symbol-models")
    folder = model_dir or scratch_path(spark, "models-by-symbol")

    def saved(row: Row) -> tuple[str, float | None]:
        try:
            T.group_model(row, features).write().overwrite().save(f"{folder}/symbol={quote(row['symbol'], safe='')}")
            return row["symbol"], row["accuracy"]
        except Exception:
            log.exception("saving the model of %s failed", row["symbol"])
            return row["symbol"], None

    def own_accuracy() -> dict:
        trained = stats.join(own.where("trees IS NOT NULL"), "symbol").toLocalIterator()
        return dict(x for some in batched(trained, 200) for x in M.in_parallel(spark, saved, some, parallel))

    def shared_accuracy() -> dict:
        train = rows.where("split = 'train'")
        model = M.train_classifier(train, M.scaler_stats(train, features), seed=seed, maxIter=max_iter)
        model.write().overwrite().save(f"{folder}/shared")
        test = M.predict_class(rows.where("split = 'test'"), model)
        return {r["symbol"]: r["a"] for r in test.groupBy("symbol").agg(M.holdout_accuracy(test).alias("a")).collect()}

    accuracy, right = M.in_parallel(spark, lambda job: job(), [own_accuracy, shared_accuracy], 2)
    return spark.createDataFrame(
        [(*r, accuracy.get(r["symbol"]), right.get(r["symbol"])) for r in stats.select("symbol", "n_train", "n_test", "test_positives").collect()],
        "symbol string, n_train bigint, n_test bigint, test_positives bigint, own_accuracy double, shared_accuracy double")


def challenge_live_model(spark: SparkSession, data_dir: str, model: PipelineModel | str | None = None, max_iter: int = 100,
                         report_output: str | None = None, publish_dir: str | None = None) -> DataFrame:
    """Label the stored live predictions again with a new model (by default one trained on open, high,
    low and close) and compare both per symbol on the same rows.

    The accuracy of both over all symbols is written to ``report_output``. With ``publish_dir`` the
    new model is published there if it was right more often than the live one, and only then.
    """
    model = load_model(spark, model or trained_model(spark, data_dir, tuple(M.OHLC_FEATURES), max_iter=max_iter))
    labelled = M.direction_label(G.evaluable(table(spark, data_dir, "predictions")), model, "challenger")
    result = written(G.compare_labels(labelled, "challenger"), "model-comparison")
    right = {name: F.sum(f"{name}_correct") for name in ("live", "challenger")}
    report = written(result.agg(F.sum("graded").alias("graded"), *[
        (n / F.sum("graded")).alias(f"{name}_accuracy") for name, n in right.items()]), "model-report", report_output)
    if publish_dir and not report.where("challenger_accuracy > live_accuracy").isEmpty():
        publish_model(spark, model, publish_dir)
    return result


def nightly_retrain_and_backtest(spark: SparkSession, data_dir: str,
                                 publish_dir: str | None = None, shift: int = 5,
                                 test_size: float = 0.2, max_iter: int = 100,
                                 seed: int = 42) -> DataFrame:
    """Rebuild the training table from every candle source (history table, crawled pages and
    landed files, one-minute candles merged per symbol and open time), retrain, back-test
    and publish the model under ``publish_dir`` (a new version folder, then a marker that
    makes it the version the live scorer loads; default: a folder under the checkpoint root).

    One row: candles, n_train, n_test, holdout_accuracy, backtest_accuracy, model_dir.
    """
    from candlewick.plans import ingest as PI

    checkpoint_root(spark)
    union = PI.union_candle_sources(spark, data_dir).where(F.col("interval") == "1m")
    as_klines = union.select("symbol", "interval", F.timestamp_millis("timestamp_ms")
                             .alias("open_time"), "open", "high", "low", "close", "volume") \
        .where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    candles = C.canonical_candles(as_klines).checkpoint(eager=True)
    labelled = R.direction_labels(R.candle_features(candles), shift).checkpoint(eager=True)
    rows = M.ordered_split(labelled, test_size)
    train = rows.where(F.col("split") == "train")
    stats = M.scaler_stats(train, M.ROLLING_FEATURES)
    model = M.train_classifier(train, stats, seed=seed, maxIter=max_iter)
    publish_dir = publish_dir or f"{checkpoint_root(spark)}/candlewick/models/direction-{uuid.uuid4().hex[:8]}"
    target = publish_model(spark, model, publish_dir)
    test = M.predict_class(rows.where(F.col("split") == "test"), model)
    hold = test.agg(F.count(F.lit(1)).alias("n"), M.holdout_accuracy(test).alias("acc")).first()
    scored = M.direction_label(R.rolling_indicators(candles), model)
    bt = backtest(scored.select("symbol", "timestamp_ms", "close", "prediction")) \
        .agg(F.sum("graded").alias("g"), F.sum("correct").alias("c")).first()
    return spark.createDataFrame(
        [(candles.count(), train.count(), hold["n"], hold["acc"],
          (bt["c"] / bt["g"]) if bt["g"] else None, target)],
        "candles bigint, n_train bigint, n_test bigint, holdout_accuracy double, "
        "backtest_accuracy double, model_dir string")
