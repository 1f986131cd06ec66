import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from candlewick.operators import market_trees as T
from candlewick.operators import model as M
from candlewick.plans import training as PT


def test_split_edges(spark):
    df = spark.createDataFrame([("A", i * 60000) for i in range(100)], "symbol string, timestamp_ms bigint")
    out = M.ordered_split(df, 0.07).collect()
    assert sum(r.split == "test" for r in out) == 8          # ceil(0.07 * 100) in doubles
    assert {r.row_no for r in out if r.split == "test"} == set(range(93, 101))
    ramp = spark.createDataFrame([("A", i * 60000) for i in range(6)], "symbol string, timestamp_ms bigint")
    assert sum(r.split == "train" for r in M.ordered_split(ramp).collect()) == 4


def planted(spark, n=600, seed=1):
    """Made-up rows where the label is 1 exactly when the first feature is positive."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    rows = [(f"S{i % 3}", i * 60000, *map(float, x[i]), int(x[i, 0] > 0)) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, timestamp_ms bigint, returns double, ma_5 double, "
                                       "ma_20 double, volatility double, target int")


def test_planted_signal_and_reload(spark, tmp_path):
    rows = M.ordered_split(planted(spark))
    train = rows.where(F.col("split") == "train")
    stats = M.scaler_stats(train, M.ROLLING_FEATURES)
    model = M.train_classifier(train, stats, maxIter=10)
    test = M.predict_class(rows.where(F.col("split") == "test"), model)
    acc = test.agg(M.holdout_accuracy(test)).first()[0]
    assert acc > 0.9
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert M.model_features(again) == M.ROLLING_FEATURES
    a = sorted((r.timestamp_ms, r.predicted) for r in test.collect())
    b = sorted((r.timestamp_ms, r.predicted) for r in M.predict_class(rows.where(F.col("split") == "test"), again).collect())
    assert a == b
    model.write().overwrite().save(path)  # an existing folder is overwritten


def test_direction_labels_for_unusable_inputs(spark):
    rows = M.ordered_split(planted(spark, 200))
    model = M.train_classifier(rows, M.scaler_stats(rows, M.ROLLING_FEATURES), maxIter=3)
    inf = float("inf")
    df = spark.createDataFrame(
        [(1, 0.1, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, 1.0), (2, None, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, 1.0),
         (3, float("nan"), 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, 1.0), (4, inf, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, 1.0),
         (5, 0.1, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, None), (6, 0.1, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, -inf)],
        "id int, returns double, ma_5 double, ma_20 double, volatility double, open double, high double, "
        "low double, close double")
    got = {r.id: r.prediction for r in M.direction_label(df, model).collect()}
    assert got[2] == got[3] == got[5] == "UNKNOWN" and got[4] == got[6] == "ERROR"
    assert got[1] in ("UP", "DOWN")
    kept = M.direction_label(df, model).where("id = 4").first()
    assert kept.returns == inf


def test_publish_points_at_newest_complete_model(spark, tmp_path):
    from candlewick.sources.models import current_model_path, load_current_model, publish_model
    rows = M.ordered_split(planted(spark, 200))
    model = M.train_classifier(rows, M.scaler_stats(rows, M.ROLLING_FEATURES), maxIter=2)
    first = publish_model(spark, model, str(tmp_path / "pub"))
    second = publish_model(spark, model, str(tmp_path / "pub"))
    assert first != second and current_model_path(spark, str(tmp_path / "pub")) == second
    assert M.model_features(load_current_model(spark, str(tmp_path / "pub"))) == M.ROLLING_FEATURES


def test_nightly_retrain_publishes_and_reports(spark, sf_mid, tmp_path):
    from candlewick.sources.models import current_model_path, load_current_model
    out = PT.nightly_retrain_and_backtest(spark, sf_mid, publish_dir=str(tmp_path / "pub"), max_iter=3)
    row = out.collect()
    assert len(row) == 1
    r = row[0]
    assert r.candles > 0 and r.n_train > r.n_test > 0
    assert 0 <= r.holdout_accuracy <= 1 and 0 <= r.backtest_accuracy <= 1
    assert r.model_dir == current_model_path(spark, str(tmp_path / "pub"))
    assert M.model_features(load_current_model(spark, str(tmp_path / "pub"))) == M.ROLLING_FEATURES


def _made_up(spark, n, groups=1):
    """Made-up rows: the target follows from x and y, but in groups 'one' it is always 1."""
    group = F.when(F.col("id") % (groups + 1) == groups, "one").otherwise(F.concat(F.lit("g/"), F.col("id") % (groups + 1)))
    rows = spark.range(n).select("id", group.alias("symbol"), F.rand(1).alias("x"), F.randn(2).alias("y"), F.lit(3.0).alias("z"),
                                 F.when(F.rand(3) < 0.8, "train").otherwise("test").alias("split"))
    return rows.withColumn("target", F.when((F.col("symbol") == "one") | ((F.col("x") > 0.4) == (F.col("y") > 0)), 1).otherwise(0)).localCheckpoint()


def test_models_of_many_groups_in_one_job(spark, tmp_path):
    rows, features = _made_up(spark, 20_000, groups=19), ["x", "y", "z"]
    stats = T.group_stats(rows, "symbol", features)
    found = {r.symbol: r for r in stats.join(T.train_groups(rows, stats, "symbol", features, maxIter=20), "symbol").collect()}
    assert len(found) == 20 and found["one"].accuracy == 1.0 and all(r.accuracy > 0.85 for r in found.values())
    for name in ("g/3", "one"):
        T.group_model(found[name], features).write().save(str(tmp_path / name))
        model, test = M.PipelineModel.load(str(tmp_path / name)), rows.where((F.col("symbol") == name) & (F.col("split") == "test"))
        assert M.model_features(model) == features
        assert M.predict_class(test, model).agg(M.holdout_accuracy(test)).first()[0] == pytest.approx(found[name].accuracy)


def test_trees_learn_from_counts_of_equal_rows(spark, monkeypatch):
    rows, features = _made_up(spark, 60_000), ["x", "z"]
    monkeypatch.setattr(M, "CONDENSED_ABOVE", 1_000)
    stats = M.scaler_stats(rows, features)
    with M.training_rows(rows, stats) as (stages, counts):
        assert counts.count() <= M.BINS * 2 * 8 and counts.agg(F.sum("_rows")).first()[0] == rows.count()
    both = rows.where("symbol <> 'one'")
    model = M.train_classifier(both, M.scaler_stats(both, ["x", "y"]), maxIter=5)
    assert M.model_features(model) == ["x", "y"]
    assert M.predict_class(both, model).agg(M.holdout_accuracy(both)).first()[0] > 0.9


def test_settings_tried_in_one_job(spark):
    rows = _made_up(spark, 8_000).where("symbol <> 'one'")
    stats = T.group_stats(rows, "symbol", ["x", "y"])
    tried = T.train_groups(rows, stats, "symbol", ["x", "y"], maxIter=1, settings=[{"maxDepth": 0}, {"maxDepth": 1}, {"maxDepth": 3}]).collect()
    found = {r.setting: r.accuracy for r in tried}
    assert len(tried) == 3 and found[0] < 0.65 < 0.9 < found[2]       # one answer for all rows; both features
