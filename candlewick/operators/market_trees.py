"""Classifiers for many groups of rows, such as one per market, or for many settings, trained in one Spark job.

Boosting a model over the cluster takes hundreds of short jobs. For one model that is fine; for
thousands of markets, or to compare settings, it is not. So Spark standardizes each group's features, cuts them into bins at
the group's own quantiles and counts equal rows. What is left of a group is bounded by the number of
bins, however many rows it has, and one task trains its model from the counts. The method is that of
MLlib's boosted trees: logistic loss, trees on the remaining error, each from a random part of the rows.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlewick.operators.model import BINS, GBT_PARAMS, scaled_name, scaler_transformer
from candlewick.session import ship_package

log = logging.getLogger(__name__)


def _walk(bins: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """One level down: rows above their node's cut go right."""
    return 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])


def boosted_trees(bins: np.ndarray, target: np.ndarray, rows: np.ndarray, seed: int, maxIter: int, maxDepth: int,
                  stepSize: float, subsamplingRate: float) -> tuple[list, np.ndarray]:
    """Trees for points that stand for ``rows`` equal rows each, and every point's margin (above 0: class 1).

    A tree is a list of levels (feature and cut of each node) and the values of its leaves."""
    rng, width = np.random.default_rng(seed), int(bins.max()) + 1
    sign, margin, trees = np.where(target == 1, 1.0, -1.0), np.zeros(len(bins)), []
    for number in range(maxIter):
        error = 4 * sign / (1 + np.exp(2 * sign * margin)) if number else sign
        drawn = rng.binomial(rows, subsamplingRate)
        drawn = drawn if drawn.any() else rows
        node, levels = np.zeros(len(bins), dtype=np.int64), []
        for level in range(maxDepth):
            # Rows and error up to each cut, by node and feature.
            n, e = (np.stack([np.bincount(node * width + b, w, width << level).reshape(-1, width) for b in bins.T], 1).cumsum(2)
                    for w in (drawn, drawn * error))
            all_n, all_e = n[:, :, -1:], e[:, :, -1:]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = e ** 2 / n + (all_e - e) ** 2 / (all_n - n) - all_e ** 2 / all_n
            gain = np.where((n > 0) & (n < all_n), gain, 0.0).reshape(1 << level, -1)
            feature, cut = np.divmod(gain.argmax(1), width)
            cut[gain.max(1) <= 1e-9] = width        # nothing to gain: all rows go left
            levels.append((feature.tolist(), cut.tolist()))
            node = _walk(bins, node, feature, cut)
        n, e = (np.bincount(node, w, 1 << maxDepth) for w in (drawn, drawn * error))
        leaves = (stepSize if number else 1.0) * e / np.maximum(n, 1)
        margin += leaves[node]
        trees.append((levels, leaves.tolist()))
    return trees, margin


class BinnedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The trees of one group as a stage of a saved pipeline: adds ``_class`` from ``_features``."""

    trees = Param(Params._dummy(), "trees", "the trees, as JSON", TypeConverters.toString)
    cuts = Param(Params._dummy(), "cuts", "the upper bounds of each feature's bins, as JSON", TypeConverters.toString)

    def __init__(self, trees: str | None = None, cuts: str | None = None) -> None:
        super().__init__()
        if trees is not None:
            self._set(trees=trees, cuts=cuts)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees, cuts = json.loads(self.getOrDefault("trees")), json.loads(self.getOrDefault("cuts"))

        @F.pandas_udf("double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            ready = [([(np.array(f), np.array(c)) for f, c in levels], np.array(leaves)) for levels, leaves in trees]
            for batch in batches:
                values = np.array(batch.tolist(), dtype=float).reshape(len(batch), len(cuts))
                bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)], 1)
                margin = np.zeros(len(bins))
                for levels, leaves in ready:
                    node = np.zeros(len(bins), dtype=np.int64)
                    for feature, cut in levels:
                        node = _walk(bins, node, feature, cut)
                    margin += leaves[node]
                yield pd.Series((margin > 0).astype(float))

        return dataset.withColumn("_class", predicted(vector_to_array("_features")))


def _scaled(f: str) -> Callable[[Column], Column]:
    return lambda value: (value - F.col(f"{f}__mean")) / F.col(f"{f}__scale")


def group_stats(rows: DataFrame, group: str, features: Sequence[str], label: str = "target") -> DataFrame:
    """Per group with a row whose ``split`` is 'train': n_train, n_test, test_positives and, from its train
    rows, each feature's mean, scale (deviation, or 1 when it is 0) and the upper bounds of its bins."""
    train, test = F.col("split") == "train", F.col("split") == "test"
    inner = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    found = rows.groupBy(group).agg(
        F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"),
        F.count_if(test & (F.col(label) == 1)).alias("test_positives"),
        *[how(F.when(train, F.col(f))).alias(f"{f}__{name}") for f in features for name, how in (
            ("mean", F.avg), ("std", F.stddev_pop), ("cuts", lambda c: F.percentile_approx(c, inner, 1000)))]).where("n_train > 0")
    found = found.withColumns({f"{f}__scale": F.when(F.col(f"{f}__std") == 0, 1.0).otherwise(F.col(f"{f}__std")) for f in features})
    return found.withColumns({f"{f}__cuts": F.array_distinct(F.transform(f"{f}__cuts", _scaled(f))) for f in features})


def train_groups(rows: DataFrame, stats: DataFrame, group: str, features: Sequence[str], label: str = "target",
                 seed: int = 42, settings: Sequence[dict] = ({},), **params) -> DataFrame:
    """Trains a model per group of ``stats`` (see ``group_stats``) and per one of ``settings`` on the group's train
    rows: group, setting (its number, from 0), trees, accuracy on the group's test rows. A model whose training
    fails has nulls and does not stop the others."""
    ship_package(rows.sparkSession)
    settings = [{**GBT_PARAMS, **params, **s} for s in settings]
    names = [f"_bin{i}" for i in range(len(features))]

    def place(f: str) -> Column:
        return F.size(F.filter(f"{f}__cuts", lambda cut: cut < _scaled(f)(F.col(f))))

    known = stats.select(group, *[f"{f}__{x}" for f in features for x in ("mean", "scale", "cuts")])
    points = rows.join(known, group).select(group, F.col(label).alias("_target"), "split", *[place(f).alias(n) for f, n in zip(features, names)]) \
        .groupBy(group, "_target", *names).agg(F.count_if(F.col("split") == "train").alias("_train"), F.count_if(F.col("split") == "test").alias("_test"))

    def train(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
        trees, accuracy = None, None
        try:
            points = points.sort_values([*names, "_target"])        # the order decides which rows are drawn
            target, test = points["_target"].to_numpy(), points["_test"].to_numpy()
            found, margin = boosted_trees(points[names].to_numpy(), target, points["_train"].to_numpy(), seed, **settings[key[1]])
            trees = json.dumps(found)
            accuracy = float(test[(margin > 0) == (target == 1)].sum() / test.sum()) if test.any() else None
        except Exception:
            log.exception("training the model of %s failed", key[0])
        return pd.DataFrame({group: [key[0]], "setting": [key[1]], "trees": [trees], "accuracy": pd.Series([accuracy], dtype=float)})

    return points.withColumn("setting", F.explode(F.lit(list(range(len(settings)))))) \
        .repartition(max(1, stats.count() * len(settings)), group, "setting").groupBy(group, "setting") \
        .applyInPandas(train, f"`{group}` string, setting int, trees string, accuracy double")


def group_model(row: Row, features: Sequence[str]) -> PipelineModel:
    """The model of one group, from its row of ``group_stats`` and ``train_groups``, to score and to save."""
    scaler = scaler_transformer([{"feature": f, "mean": row[f"{f}__mean"], "scale": row[f"{f}__scale"]} for f in features])
    assembler = VectorAssembler(inputCols=[scaled_name(f) for f in features], outputCol="_features", handleInvalid="keep")
    return PipelineModel(stages=[scaler, assembler, BinnedTrees(row["trees"], json.dumps([row[f"{f}__cuts"] for f in features]))])
