"""Jobs that share one saved model, folds over time, and the served candle table."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import grading as G
from candlewick.operators import model as M
from candlewick.plans import training as PT
from candlewick.sources.models import is_publish_dir


@pytest.fixture(scope="module")
def saved(spark, sf_mid, tmp_path_factory):
    """Reports and folders of the two models."""
    base, found = tmp_path_factory.mktemp("models"), {}
    for name, train in (("rolling", PT.train_direction_model), ("ohlc", PT.train_ohlc_direction_model)):
        found[name] = str(base / name)
        found[name + " report"] = train(spark, sf_mid, max_iter=3, model_dir=found[name]).first()
    return found


def test_one_saved_model_serves_all_jobs(spark, sf_mid, saved):
    report = saved["rolling report"]
    held = PT.holdout_predictions(spark, sf_mid, model=saved["rolling"]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("up"), F.avg(F.col("correct").cast("int")).alias("accuracy")).first()
    assert (held.n, held.up) == (report.n_test, report.test_positives) and held.accuracy == pytest.approx(report.holdout_accuracy)
    assert saved["ohlc report"].n_train == report.n_train
    scored = PT.batch_predict_history(spark, sf_mid, model=saved["rolling"]).orderBy("symbol", "timestamp_ms").collect()
    want = {}
    for a, b in zip(scored, scored[1:]):
        if a.symbol == b.symbol and a.close and b.close:
            n, hits = want.get(a.symbol, (0, 0))
            want[a.symbol] = n + 1, hits + (a.prediction == "UP" and b.close > a.close or a.prediction == "DOWN" and b.close < a.close)
    got = PT.backtest_accuracy_by_symbol(spark, sf_mid, model=saved["rolling"]).collect()
    assert {r.symbol: (r.graded, r.correct) for r in got} == want


def test_growing_stats(spark):
    rows = spark.createDataFrame([(i % 3, float(i * i % 17), 5.0) for i in range(50)], "block int, x double, same double")
    for block, stats in enumerate(M.growing_stats(rows, "block", ["x", "same"])):
        for a, b in zip(stats, M.scaler_stats(rows.where(F.col("block") <= block), ["x", "same"])):
            assert a["n"] == b["n"] and all(math.isclose(a[k], b[k], abs_tol=1e-12) for k in ("mean", "std", "scale"))


def test_walk_forward(spark, sf_mid):
    rows = PT.walk_forward_backtest(spark, sf_mid, folds=3, max_iter=2).collect()
    labels = PT.ordered_train_test_split(spark, sf_mid).orderBy("row_no").collect()
    blocks = {}
    for r in labels:
        blocks.setdefault((r.row_no - 1) * 4 // len(labels), []).append(r)
    assert [(r.fold, r.train_rows, r.test_rows, r.first_test_ms, r.last_test_ms) for r in rows] == [
        (f, sum(len(blocks[b]) for b in range(f)), len(blocks[f]), blocks[f][0].timestamp_ms, blocks[f][-1].timestamp_ms) for f in (1, 2, 3)]
    assert all(r.up_share == pytest.approx(sum(x.target for x in blocks[r.fold]) / r.test_rows) and 0 <= r.accuracy <= 1 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_challenger_is_graded_on_the_same_rows(spark, data_root, saved, tmp_path, folder):
    d, report, pub = f"{data_root}/{folder}", str(tmp_path / "report"), str(tmp_path / "published")
    got = {r.symbol: tuple(r[1:]) for r in PT.challenge_live_model(spark, d, saved["ohlc"], report_output=report, publish_dir=pub).collect()}
    preds = spark.read.parquet(f"{d}/predictions.parquet")
    label = M.direction_label(G.evaluable(preds), M.PipelineModel.load(saved["ohlc"]), "other")
    want = {}
    for who, rows in enumerate((preds, label.withColumn("prediction", F.col("other")))):
        for r in G.grade(rows, "next_candle").collect():
            want.setdefault(r.symbol, [0, 0, 0, {}, 0])
            own = want[r.symbol]
            own[0] += who
            own[1 + who] += r.correct
            own[4] += who and own[3][r.doc_id] == r.graded_prediction
            own[3][r.doc_id] = r.graded_prediction
    assert got == {s: (n, live, new, agree) for s, (n, live, new, _, agree) in want.items()}
    totals = spark.read.parquet(report).first()
    assert totals.live_accuracy == pytest.approx(sum(x[1] for x in got.values()) / totals.graded)
    assert is_publish_dir(spark, pub) == (totals.challenger_accuracy > totals.live_accuracy)


def test_tuned_settings(spark, sf_mid, tmp_path):
    out = str(tmp_path / "tuned")
    rows = PT.tune_direction_model(spark, sf_mid, depth=(1, 2), learning_rate=(0.1, 0.5), max_iter=2, model_dir=out).collect()
    split = PT.ordered_train_test_split(spark, sf_mid)
    n = split.where("split = 'train'").count()
    assert len(rows) == 4 and {(r.n_fit, r.n_validation) for r in rows} == {(n - math.ceil(0.2 * n), math.ceil(0.2 * n))}
    best, = [r for r in rows if r.chosen]
    assert best == max(rows, key=lambda r: (r.validation_accuracy, -r.depth, -r.learning_rate))
    assert all((r.test_accuracy is None) != r.chosen for r in rows)
    held = PT.holdout_predictions(spark, sf_mid, model=out).agg(F.avg(F.col("correct").cast("int")).alias("a")).first()
    assert held.a == pytest.approx(best.test_accuracy)


def test_models_by_symbol(spark, sf_mid, tmp_path):
    out = str(tmp_path / "models")
    rows = {r.symbol: r for r in PT.train_models_by_symbol(spark, sf_mid, max_iter=2, model_dir=out).collect()}
    labels = {}
    for r in PT.PF.direction_labels(spark, sf_mid).orderBy("symbol", "timestamp_ms").collect():
        labels.setdefault(r.symbol, []).append(r)
    assert rows.keys() == labels.keys()
    for s, own in labels.items():
        test = own[len(own) - math.ceil(0.2 * len(own)):]
        assert (rows[s].n_train, rows[s].n_test, rows[s].test_positives) == (len(own) - len(test), len(test), sum(r.target for r in test))
        for name, accuracy in ((f"symbol={PT.quote(s, safe='')}", rows[s].own_accuracy), ("shared", rows[s].shared_accuracy)):
            predicted = M.predict_class(spark.createDataFrame(test), M.PipelineModel.load(f"{out}/{name}"))
            assert accuracy == pytest.approx(predicted.agg(M.holdout_accuracy(predicted)).first()[0])


def test_one_class_predicts_itself(spark):
    rows = spark.createDataFrame([(float(i), 1) for i in range(9)], "x double, target int")
    model = M.train_classifier(rows, M.scaler_stats(rows, ["x"]), maxIter=2)
    assert {r.predicted for r in M.predict_class(rows, model).collect()} == {1}
