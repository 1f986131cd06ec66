"""The up/down direction classifier: ordered split, standardizer, boosted trees, scoring.

The model is one MLlib ``PipelineModel``: a standardizing ``SQLTransformer`` (train-row mean
and population deviation, a constant feature scaled by 1), a ``VectorAssembler`` over the
named features, and a ``GBTClassificationModel``. Saving it keeps the scaler and the feature
names together; scoring selects features by name, so the live stream feeds the model the
inputs it was trained on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import is_infinite
from candlewick.operators.sequence import dense_position

ROLLING_FEATURES = ["returns", "ma_5", "ma_20", "volatility"]
OHLC_FEATURES = ["open", "high", "low", "close"]
# Classifier settings the training job uses: 100 rounds of depth-4 trees, learning rate 0.05,
# 80% row subsample.
GBT_PARAMS = {"maxIter": 100, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.8}
ROWS_PER_TRAINING_TASK = 500_000
COUNTS_PER_TRAINING_TASK = 25_000
# Values per feature that trees tell apart, and the number of rows from which equal ones are counted.
BINS = 32
CONDENSED_ABOVE = 100_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def ordered_split(labelled: DataFrame, test_size: float = 0.2,
                  order: Sequence[str] = ("timestamp_ms", "symbol")) -> DataFrame:
    """Number rows from 1 in ``order`` and mark the last ceil(test_size * n) as 'test'.

    No shuffle of rows: the split is by position. Positions come from a two-phase prefix sum
    (``dense_position``) instead of a window without partitions. n is one scalar aggregate.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must be between 0 and 1")
    order = list(order)
    if order == ["timestamp_ms", "symbol"]:
        bucket = F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS))
    elif order == ["symbol", "timestamp_ms"]:
        bucket = F.struct(F.col("symbol"), F.floor(F.col("timestamp_ms") / F.lit(DAY_MS)))
    else:
        raise ValueError("order must be (timestamp_ms, symbol) or (symbol, timestamp_ms)")
    n = labelled.count()
    n_test = math.ceil(float(test_size) * float(n))
    pos = dense_position(labelled, [], [F.col(c) for c in order], bucket, "_pos")
    return pos.withColumn("row_no", F.col("_pos") + 1) \
        .withColumn("split", F.when(F.col("row_no") > n - n_test, F.lit("test"))
                    .otherwise(F.lit("train"))).drop("_pos")


def split_by_symbol(labelled: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Mark the last ceil(test_size * n) of each symbol's n rows, by time, as 'test'."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must be between 0 and 1")
    pos = dense_position(labelled, ["symbol"], ["timestamp_ms"], F.floor(F.col("timestamp_ms") / F.lit(DAY_MS)), "_pos")
    sizes = labelled.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    late = F.col("_pos") >= F.col("_n") - F.ceil(F.lit(float(test_size)) * F.col("_n").cast("double"))
    return pos.join(sizes, "symbol").withColumn("split", F.when(late, "test").otherwise("train")).drop("_pos", "_n")


def in_parallel(spark: SparkSession, job: Callable, items: Sequence, parallel: int) -> list:
    """``job`` of each item, ``parallel`` at a time: boosting runs many short jobs, which leave room for others."""
    with ThreadPool(max(1, min(parallel, len(items)))) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items)


def scaler_stats(rows: DataFrame, features: Sequence[str]) -> list[dict]:
    """Mean, population deviation and scale (deviation, or 1 when it is 0) per feature, and
    the number of rows used. One global aggregate; only 3 numbers per feature leave Spark."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    r = rows.agg(*aggs).first()
    out = []
    for f in features:
        std = r[f"{f}__std"]
        out.append({"feature": f, "mean": r[f"{f}__mean"], "std": std,
                    "scale": 1.0 if std in (None, 0.0) else std, "n": r["n"]})
    return out


def growing_stats(rows: DataFrame, block: str, features: Sequence[str]) -> list[list[dict]]:
    """``scaler_stats`` of the rows of block 0, of blocks 0 and 1, and so on. The rows are read once:
    each block gives a count, a mean and a variance per feature, and these add up."""
    per = rows.groupBy(block).agg(F.count(F.lit(1)).alias("n"), *[
        f(x).alias(f"{x}__{name}") for x in features for name, f in (("mean", F.avg), ("var", F.var_pop))]).orderBy(block).collect()
    result, n, mean, square = [], 0, dict.fromkeys(features, 0.0), dict.fromkeys(features, 0.0)
    for r in per:
        total = n + r["n"]
        for x in features:
            apart = r[f"{x}__mean"] - mean[x]
            square[x] += r[f"{x}__var"] * r["n"] + apart ** 2 * n * r["n"] / total
            mean[x] += apart * r["n"] / total
        n = total
        spread = {x: math.sqrt(square[x] / n) for x in features}
        result.append([{"feature": x, "mean": mean[x], "std": spread[x], "scale": spread[x] or 1.0, "n": n} for x in features])
    return result


def stats_frame(spark, stats: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(s["feature"], s["mean"], s["std"], s["scale"], s["n"]) for s in stats],
        "feature string, mean double, std double, scale double, n bigint")


def scaled_name(f: str) -> str:
    return f"{f}__scaled"


def binned_name(f: str) -> str:
    return f"{scaled_name(f)}__bin"


def scaler_transformer(stats: list[dict]) -> SQLTransformer:
    """A model stage adding ``<feature>__scaled`` = (x - mean) / scale for each feature."""
    def lit(x) -> str:
        return f"CAST('{float(0.0 if x is None else x)!r}' AS DOUBLE)"

    exprs = ", ".join(f"(`{s['feature']}` - {lit(s['mean'])}) / {lit(s['scale'])} "
                      f"AS `{scaled_name(s['feature'])}`" for s in stats)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def scaled_array(stats: list[dict]) -> Column:
    return F.array(*[((F.col(s["feature"]) - F.lit(float(s["mean"] or 0.0)))
                       / F.lit(float(s["scale"]))) for s in stats])


def condensed(scaled: DataFrame, features: Sequence[str], label: str, shares: int = 8) -> tuple[Bucketizer, DataFrame]:
    """Rows counted by what trees can tell apart: the bin of each feature, and the label.

    The number of bins bounds the result, however many rows there are. Rows are first dealt over ``shares``
    by their values, so that a random part of the counts is a random part of the rows of every bin."""
    binned = [binned_name(f) for f in features]
    bins = QuantileDiscretizer(numBucketsArray=[BINS] * len(features), inputCols=[scaled_name(f) for f in features],
                               outputCols=binned, handleInvalid="keep").fit(scaled)
    share = F.pmod(F.xxhash64(*features), F.lit(shares)).alias("_share")
    return bins, bins.transform(scaled).groupBy(label, share, *binned).agg(F.count(F.lit(1)).cast("double").alias("_rows"))


@contextmanager
def training_rows(train: DataFrame, stats: list[dict], label: str = "target") -> Iterator[tuple[list, DataFrame]]:
    """The stages before the trees and the cached rows (_features, label, _rows) to fit trees on, once or with many settings."""
    features = [s["feature"] for s in stats]
    n = stats[0]["n"] if stats else 0
    stages, inputs = [scaler_transformer(stats)], [scaled_name(f) for f in features]
    rows = stages[0].transform(train)
    if n > CONDENSED_ABOVE:
        bins, rows = condensed(rows, features, label)
        stages, inputs = [*stages, bins], [binned_name(f) for f in features]
        rows = rows.persist()
        n = rows.count()
    else:
        rows = rows.withColumn("_rows", F.lit(1.0))
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep"))
    prepared = stages[-1].transform(rows).select("_features", label, "_rows")
    # Enough work per task to amortize the per-round jobs of boosting, and still spread over the
    # cluster when the table is large.
    parts = max(1, math.ceil(n / (ROWS_PER_TRAINING_TASK if len(stages) == 2 else COUNTS_PER_TRAINING_TASK)))
    prepared = (prepared.coalesce(parts) if parts <= prepared.rdd.getNumPartitions()
                else prepared.repartition(parts)).persist()
    try:
        yield stages, prepared
    finally:
        prepared.unpersist()
        rows.unpersist()


def fit_trees(ready: tuple[list, DataFrame], label: str = "target", seed: int = 42, **params) -> PipelineModel:
    """Fit the boosted trees on ``training_rows``; returns the stages before them and the trees."""
    stages, rows = ready
    gbt = GBTClassifier(featuresCol="_features", labelCol=label, predictionCol="_class", weightCol="_rows",
                        seed=seed, **{**GBT_PARAMS, **params})
    return PipelineModel(stages=[*stages, gbt.fit(rows)])


def train_classifier(train: DataFrame, stats: list[dict], label: str = "target",
                     seed: int = 42, **params) -> PipelineModel:
    """Fit the boosted trees on standardized features; returns scaler + assembler + trees."""
    with training_rows(train, stats, label) as ready:
        return fit_trees(ready, label, seed, **params)


def model_features(model: PipelineModel) -> list[str]:
    """The raw feature names a saved model expects, in order."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [c.removesuffix("__bin").removesuffix("__scaled") for c in assembler.getInputCols()]


def predict_class(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``predicted`` (0 or 1) from the model; other model columns are dropped."""
    out = model.transform(df)
    extra = [c for c in out.columns if c not in df.columns and c != "_class"]
    return out.drop(*extra).withColumn("predicted", F.col("_class").cast("int")).drop("_class")


def _unusable(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | is_infinite(c)


def direction_label(df: DataFrame, model: PipelineModel, out_col: str = "prediction",
                    also_required: Sequence[str] = OHLC_FEATURES) -> DataFrame:
    """'UNKNOWN' when a model feature or a price is null (NaN counts as null), 'ERROR' when
    one is infinite, else 'UP' for class 1 and 'DOWN' for class 0. No row is dropped: the
    trees see 0 in place of unusable inputs and their answer is then overwritten."""
    feats = model_features(model)
    names = list(dict.fromkeys([*feats, *also_required]))
    unknown = F.lit(False)
    infinite = F.lit(False)
    for c in names:
        unknown = unknown | F.col(c).isNull() | F.isnan(c)
        infinite = infinite | is_infinite(F.col(c))
    flagged = df.withColumn("__unknown", F.coalesce(unknown, F.lit(True))) \
        .withColumn("__infinite", F.coalesce(infinite, F.lit(False)))
    originals = {f: f"__orig_{f}" for f in feats}
    for f, o in originals.items():
        flagged = flagged.withColumn(o, F.col(f)).withColumn(
            f, F.when(_unusable(F.col(f)), F.lit(0.0)).otherwise(F.col(f)))
    scored = predict_class(flagged, model)
    label = F.when(F.col("__unknown"), F.lit("UNKNOWN")) \
        .when(F.col("__infinite"), F.lit("ERROR")) \
        .when(F.col("predicted") == 1, F.lit("UP")).otherwise(F.lit("DOWN"))
    scored = scored.withColumn(out_col, label)
    for f, o in originals.items():
        scored = scored.withColumn(f, F.col(o)).drop(o)
    return scored.drop("__unknown", "__infinite", "predicted")


def holdout_accuracy(predicted: DataFrame, label: str = "target") -> Column:
    return F.avg((F.col("predicted") == F.col(label)).cast("double"))
