"""Audits of the live tick topic: repeated deliveries, broker lateness, minute coverage, and
replaying history candles as tick messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_ms, is_infinite, iso_utc_text, nan_to_null
from candlewick.sources.kline_pages import tick_json

MINUTE_MS = 60_000


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values (compared byte for byte, null and empty excluded) delivered more than once,
    with the number of copies and the first and last broker time. One aggregation with a
    map-side combine, so a value repeated very many times is reduced before the shuffle."""
    v = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    g = v.groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                               F.min("timestamp").alias("first_broker_ts"),
                               F.max("timestamp").alias("last_broker_ts"))
    return g.where(F.col("copies") > 1).select(
        F.col("value").cast("string").alias("value"), "copies", "first_broker_ts",
        "last_broker_ts")


def lateness(ticks: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Per symbol: messages, how many reached the broker more than ``threshold_ms`` after the
    producer stamped them, and the least and greatest lag (whole ms, truncated toward 0)."""
    t = ticks.where(F.col("symbol").isNotNull() & F.col("ingest_ts").isNotNull())
    lag = F.expr("(unix_micros(broker_ts) - unix_micros(ingest_ts)) div 1000")
    t = t.withColumn("lag_ms", lag)
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("lag_ms") > threshold_ms, 1).otherwise(0)).cast("bigint").alias("late"),
        F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"))


def minute_coverage(ticks: DataFrame) -> DataFrame:
    """Per symbol: messages, distinct candle minutes, first and last, minutes skipped on the
    one-minute grid from the first, and minutes seen in more than one message.

    Messages are first reduced to one row per (symbol, minute) (map-side combine); the window
    runs over that reduced table, whose size per symbol is bounded by the time span.
    """
    t = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp_ms").isNotNull())
    per_min = t.groupBy("symbol", "timestamp_ms").agg(F.count(F.lit(1)).alias("_n"))
    per_min = per_min.withColumn("_first", F.min("timestamp_ms").over(Window.partitionBy("symbol")))
    on_grid = ((F.col("timestamp_ms") - F.col("_first")) % MINUTE_MS == 0)
    agg = per_min.groupBy("symbol").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("minutes"),
        F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"),
        F.sum(on_grid.cast("int")).cast("bigint").alias("_grid"),
        F.sum((F.col("_n") > 1).cast("int")).cast("bigint").alias("multi_seen"))
    skipped = F.floor((F.col("last_ms") - F.col("first_ms")) / MINUTE_MS) + 1 - F.col("_grid")
    return agg.select("symbol", "messages", "minutes", "first_ms", "last_ms",
                      skipped.cast("bigint").alias("skipped"), "multi_seen")


def history_as_ticks(klines: DataFrame, exchange: str = "binance") -> DataFrame:
    """One tick message per one-minute history row (repeats kept): '@timestamp' is the close
    time, timestamp_ms the open time; NaN and null prices become JSON null. Keyed by symbol."""
    k = klines.where(F.col("interval") == "1m")
    prices = [nan_to_null(F.col(c)) for c in ["open", "high", "low", "close", "volume"]]
    ts_ms = epoch_ms(F.col("open_time"))
    value = tick_json(F.col("symbol"), F.lit(exchange), iso_utc_text(F.col("close_time")), ts_ms,
                      prices)
    return k.select(F.col("symbol").alias("key"), value.alias("value"), "symbol",
                    ts_ms.alias("timestamp_ms"), prices[3].alias("close"))


def to_documents(scored: DataFrame, *keys: str) -> DataFrame:
    """Scored ticks as stored prediction documents: the columns ``keys`` and ten fields, '@timestamp' restored from
    the tick's text (empty text becomes null); NaN and infinite numbers, which JSON lacks, as null."""
    return scored.select(
        *keys, F.when(F.col("ts_iso") != "", F.col("ts_iso")).alias("@timestamp"), "timestamp_ms",
        "symbol", "exchange", *[F.when(~is_infinite(F.col(c)), nan_to_null(F.col(c))).alias(c) for c in
                                ["open", "high", "low", "close", "volume"]],
        "prediction")


def tick_candles(ticks: DataFrame) -> DataFrame:
    """One-minute candles from live ticks. A tick is a partial view of a still-open candle, so
    each (symbol, candle minute) takes its latest observation, by (ingest_ts nulls first,
    partition, offset), for open, high, low, close and volume; n_ticks counts the
    observations. One aggregation with a map-side combine."""
    t = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp_ms").isNotNull())
    last = F.max(F.struct("ingest_ts", "partition", "offset", "open", "high", "low", "close",
                          "volume")).alias("_last")
    g = t.groupBy("symbol", "timestamp_ms").agg(last, F.count(F.lit(1)).alias("n_ticks"))
    return g.select("symbol", "timestamp_ms", *[F.col(f"_last.{c}").alias(c) for c in
                                                ["open", "high", "low", "close", "volume"]],
                    "n_ticks")
