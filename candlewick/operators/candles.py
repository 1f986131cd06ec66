"""Canonical candles from the crawled history, and rolling them up to coarser intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import bucket_start_ms, epoch_ms, nan_to_null, parse_duration_ms

CANDLE_COLUMNS = ["symbol", "timestamp_ms", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def canonical_candles(klines: DataFrame, interval: str = "1m") -> DataFrame:
    """One candle per (symbol, open time) of one interval, prices with NaN read as null.

    Exact repeats from overlapping crawls collapse to one row; when a symbol and open time
    still has several different rows, the one with the greatest close wins, then volume, open,
    high and low (nulls lowest). Symbols are taken exactly as stored. The aggregation is
    partial on the map side, so a busy symbol does not load one task.
    """
    k = klines.where(F.col("interval") == F.lit(interval)).select(
        "symbol",
        epoch_ms(F.col("open_time")).alias("timestamp_ms"),
        *[nan_to_null(F.col(c)).alias(c) for c in ["open", "high", "low", "close", "volume"]],
    )
    best = F.max(F.struct("close", "volume", "open", "high", "low")).alias("b")
    return k.groupBy("symbol", "timestamp_ms").agg(best).select(
        "symbol", "timestamp_ms", "b.open", "b.high", "b.low", "b.close", "b.volume")


def resample_candles(candles: DataFrame, target: str = "1h") -> DataFrame:
    """Roll candles up to epoch-aligned buckets of ``target`` (for example 5m, 1h, 1d).

    open is the earliest candle's open (null if that value is null), close the latest
    candle's close, high/low the extremes of non-null values, volume the sum of non-null
    volumes (null if none) and n_candles the number of candles in the bucket.
    """
    width = parse_duration_ms(target)
    b = candles.withColumn("_bucket", bucket_start_ms(F.col("timestamp_ms"), width))
    agg = b.groupBy("symbol", "_bucket").agg(
        F.min(F.struct("timestamp_ms", "open")).alias("_first"),
        F.max(F.struct("timestamp_ms", "close")).alias("_last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_candles"),
    )
    return agg.select(
        "symbol",
        F.timestamp_millis("_bucket").alias("bucket_start"),
        F.col("_first.open").alias("open"), "high", "low",
        F.col("_last.close").alias("close"), "volume", "n_candles")
