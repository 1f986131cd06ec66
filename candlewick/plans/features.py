"""Feature jobs over the crawled candle history (``klines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import rolling as R
from candlewick.operators.drift import distribution_distance
from candlewick.operators.sequence import DEFAULT_BLOCK_ROWS
from candlewick.plans.common import table, written
from candlewick.sources import tick_messages as TM


def candles_of(spark: SparkSession, data_dir: str, interval: str = "1m") -> DataFrame:
    return C.canonical_candles(table(spark, data_dir, "klines"), interval)


def rolling_indicators(spark: SparkSession, data_dir: str, interval: str = "1m",
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per-symbol returns, 5/20-candle moving averages and 10-return volatility for every
    candle of one interval, warm-up rows included with null features."""
    return R.rolling_indicators(candles_of(spark, data_dir, interval), block_rows)


def candle_features(spark: SparkSession, data_dir: str, interval: str = "1m",
                    output: str | None = None,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The model's feature table (rows with any missing feature or price dropped)."""
    df = R.candle_features(candles_of(spark, data_dir, interval), block_rows)
    return written(df, "candle-features", output)


def direction_labels(spark: SparkSession, data_dir: str, shift: int = 5, interval: str = "1m",
                     output: str | None = None,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows labelled with whether the close is higher ``shift`` candles later."""
    labels = R.labels_from_candles(candles_of(spark, data_dir, interval), shift, block_rows)
    return written(labels, "direction-labels", output)


def label_balance(spark: SparkSession, data_dir: str, shift: int = 5) -> DataFrame:
    """Share of up-labels per symbol in the labelled training table."""
    labels = direction_labels(spark, data_dir, shift)
    return labels.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
    ).withColumn("share_up", F.col("positives") / F.col("rows"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of the live ticks have moved from those the model is trained on, per
    symbol and feature, to decide when to retrain."""
    ticks = TM.parse_ticks(table(spark, data_dir, "tick_messages")).where("symbol IS NOT NULL AND timestamp_ms IS NOT NULL")
    live = R.rolling_features(ticks, R.tick_order(), bucket_ms=60_000)
    train = R.candle_features(candles_of(spark, data_dir))
    return distribution_distance(train, live, R.FEATURES, lambda rows: written(rows, "feature-counts"))


def resample_candles(spark: SparkSession, data_dir: str, target: str = "1h",
                     source_interval: str = "1m") -> DataFrame:
    """One-minute candles rolled up to epoch-aligned ``target`` buckets (OHLCV rules)."""
    if target not in ("5m", "1h", "1d"):
        raise ValueError("target must be 5m, 1h or 1d")
    return C.resample_candles(candles_of(spark, data_dir, source_interval), target)
