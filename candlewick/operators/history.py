"""Maintaining the candle history: union of sources, merge (upsert), partition overwrite,
quality rules, coverage and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import INTERVAL_MS, epoch_ms, interval_ms, is_infinite, missing, nan_to_null, whole_candle
from candlewick.operators.sequence import (BLOCK, CONTEXT, DEFAULT_BLOCK_ROWS, blocked_frames,
                                           dense_position)
from candlewick.sources.history_files import interval_from_file_name
from candlewick.sources.kline_pages import HISTORY_COLUMNS

_OHLCV = ["open", "high", "low", "close", "volume"]


def union_sources(klines: DataFrame, page_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
    """All canonical candles of the three sources by column name, duplicates kept."""
    hist = klines.select(F.lit("history").alias("source"), "symbol", "interval",
                         epoch_ms(F.col("open_time")).alias("timestamp_ms"),
                         *[nan_to_null(F.col(c)).alias(c) for c in _OHLCV])
    pages = page_rows.select(F.lit("pages").alias("source"), "symbol", "interval",
                             epoch_ms(F.col("open_time")).alias("timestamp_ms"),
                             *[nan_to_null(F.col(c)).alias(c) for c in _OHLCV])
    files = file_rows.select(F.lit("files").alias("source"), "symbol",
                             interval_from_file_name(F.col("file_name")).alias("interval"),
                             "timestamp_ms", *[nan_to_null(F.col(c)).alias(c) for c in _OHLCV])
    return hist.unionByName(pages).unionByName(files)


def merge_history(klines: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Upsert decoded page candles into the history: one row per (symbol, interval,
    open_time). A key held by new rows takes the row of the latest fetched page (then the
    largest page_id, then the largest page_pos); otherwise the history row with the greatest
    close, then volume, open, high, low (null and NaN lowest).

    One aggregation of a struct ranking key with the row as payload: partial on the map side
    and idempotent (merging the same pages again changes nothing).
    """
    keys = ["symbol", "interval", "open_time"]
    payload = [c for c in HISTORY_COLUMNS if c not in keys]
    old = klines.select(
        *keys, F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("fetched"),
                        F.lit(None).cast("bigint").alias("page"), F.lit(None).cast("int").alias("pos"),
                        *[nan_to_null(F.col(c)).alias(f"k_{c}") for c in
                          ["close", "volume", "open", "high", "low"]],
                        *[F.col(c) for c in payload]).alias("_r"))
    new = page_rows.select(
        *keys, F.struct(F.lit(1).alias("src"), F.col("fetched_at").alias("fetched"),
                        F.col("page_id").alias("page"), F.col("page_pos").alias("pos"),
                        *[F.lit(None).cast("double").alias(f"k_{c}") for c in
                          ["close", "volume", "open", "high", "low"]],
                        *[F.col(c) for c in payload]).alias("_r"))
    best = old.unionByName(new).groupBy(*keys).agg(F.max("_r").alias("_r"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c)
                         for c in HISTORY_COLUMNS])


def serve_candles(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """One-minute candles from history and, where it has none yet, from live ticks: symbol,
    open_time, source ('history' or 'live'), open, high, low, close, volume.

    A history row is taken whole, even where its values are null. A tick is a partial view of an
    open candle, so a live candle is its newest tick (by ingest_ts, then broker_ts, partition,
    offset, topic); ticks without symbol, timestamp_ms or a finite close are skipped. One
    aggregation that combines before the shuffle.
    """
    place = {"ingest_ts": "timestamp", "broker_ts": "timestamp", "partition": "int", "offset": "bigint", "topic": "string"}
    values = [nan_to_null(F.col(c)).alias(c) for c in _OHLCV]
    old = history.where(F.col("interval") == "1m").select("symbol", "open_time", F.struct(
        F.lit(True).alias("kept"), *[F.lit(None).cast(kind).alias(c) for c, kind in place.items()], *values).alias("_r"))
    usable = F.col("symbol").isNotNull() & F.col("timestamp_ms").isNotNull() & ~missing(F.col("close")) & ~is_infinite(F.col("close"))
    new = ticks.where(usable).select("symbol", F.timestamp_millis("timestamp_ms").alias("open_time"), F.struct(
        F.lit(False).alias("kept"), *[F.col(c).cast(kind).alias(c) for c, kind in place.items()], *values).alias("_r"))
    best = old.unionByName(new).groupBy("symbol", "open_time").agg(F.max("_r").alias("_r"))
    return best.select("symbol", "open_time", F.when(F.col("_r.kept"), "history").otherwise("live").alias("source"),
                       *[F.col(f"_r.{c}").alias(c) for c in _OHLCV])


def overwrite_partitions(klines: DataFrame, page_rows: DataFrame) -> DataFrame:
    """New rows, plus history rows of every (symbol, interval) the new crawl does not
    touch; history rows of touched partitions are replaced. Multiplicity kept."""
    touched = page_rows.select("symbol", "interval").distinct()
    kept = klines.join(touched, ["symbol", "interval"], "left_anti")
    return page_rows.select(*HISTORY_COLUMNS).unionByName(kept.select(*HISTORY_COLUMNS))


def quality_violations(klines: DataFrame) -> DataFrame:
    """One row per history row and broken rule (a row can break several):
    missing_price, nonpositive_price, range, missing_volume, negative_volume, bad_interval,
    close_time (close time is not open time + interval - 1 ms). NaN counts as missing."""
    o, h, lo, c, v = (F.col(x) for x in _OHLCV)
    prices = [o, h, lo, c]
    any_missing = missing(o) | missing(h) | missing(lo) | missing(c)
    nonpos = F.lit(False)
    for p in prices:
        nonpos = nonpos | (~missing(p) & (p <= 0))
    all_present = ~any_missing
    bad_range = all_present & ((h < lo) | (h < F.greatest(o, c)) | (lo > F.least(o, c)))
    iv = interval_ms(F.col("interval"))
    expected_close = F.unix_micros("open_time") + iv * 1000 - 1000
    rules = [
        ("missing_price", any_missing),
        ("nonpositive_price", nonpos),
        ("range", bad_range),
        ("missing_volume", missing(v)),
        ("negative_volume", ~missing(v) & (v < 0)),
        ("bad_interval", ~F.col("interval").isin(*INTERVAL_MS)),
        ("close_time", iv.isNotNull() & (F.unix_micros("close_time") != expected_close)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    hits = F.filter(flags, lambda x: x.isNotNull())
    cols = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume",
            "close_time", "quote_asset_volume", "num_trades", "taker_buy_base",
            "taker_buy_quote", "ignore"]
    return klines.select(F.explode(hits).alias("rule"), *cols)


def coverage(klines: DataFrame) -> DataFrame:
    """Per (symbol, interval) of a known interval: rows, distinct open times, repeated rows,
    first and last open time, missing intervals in between and rows without a close."""
    k = klines.where(F.col("interval").isin(*INTERVAL_MS))
    agg = k.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("open_time").alias("distinct_times"),
        F.min("open_time").alias("first_open"), F.max("open_time").alias("last_open"),
        F.sum(F.when(missing(F.col("close")), 1).otherwise(0)).cast("bigint")
        .alias("null_close_rows"))
    span = F.unix_millis("last_open") - F.unix_millis("first_open")
    return agg.select(
        "symbol", "interval", "rows", "distinct_times",
        (F.col("rows") - F.col("distinct_times")).alias("extra_rows"),
        "first_open", "last_open",
        (F.floor(span / interval_ms(F.col("interval"))) + 1 - F.col("distinct_times"))
        .cast("bigint").alias("missing"),
        "null_close_rows")


def faulty_candles(klines: DataFrame) -> DataFrame:
    """symbol, interval, open_ms and fault of every candle between the first and the last of its series (of
    a known interval) that is 'missing', or 'damaged': stored, but never with usable numbers.

    Each day of a series is compared with the open times it should have, so a task holds a day at most.
    """
    day_ms, step = 86_400_000, interval_ms(F.col("interval"))
    k = klines.where(F.col("interval").isin(*INTERVAL_MS) & F.col("open_time").isNotNull()).select(
        "symbol", "interval", epoch_ms(F.col("open_time")).alias("open_ms"), (F.unix_micros("open_time") % 1000 == 0).alias("even"),
        whole_candle(*[F.col(c) for c in _OHLCV]).alias("whole"))
    series = k.groupBy("symbol", "interval").agg(F.min("open_ms").alias("first"), F.max("open_ms").alias("last"))
    days = series.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / day_ms), F.floor(F.col("last") / day_ms))))
    stored = k.where(F.col("even") & (F.col("open_ms") % step == 0)).groupBy("symbol", "interval", F.floor(F.col("open_ms") / day_ms).alias("day")).agg(
        F.collect_set("open_ms").alias("stored"), F.collect_set(F.when(F.col("whole"), F.col("open_ms"))).alias("whole"))
    none = F.array().cast("array<bigint>")
    slots = F.filter(F.sequence(F.col("day") * day_ms, (F.col("day") + 1) * day_ms - step, step),
                     lambda t: (t >= F.col("first")) & (t <= F.col("last")))
    faulty = days.join(stored, ["symbol", "interval", "day"], "left").select(
        "symbol", "interval", F.coalesce("stored", none).alias("stored"),
        F.explode(F.array_except(slots, F.coalesce("whole", none))).alias("open_ms"))
    return faulty.select("symbol", "interval", "open_ms",
                         F.when(F.array_contains("stored", F.col("open_ms")), "damaged").otherwise("missing").alias("fault"))


def replace_candles(klines: DataFrame, repaired: DataFrame) -> DataFrame:
    """``klines`` with the rows of ``repaired`` in place of those with the same symbol, interval and open time."""
    kept = klines.join(repaired.select("symbol", "interval", "open_time"), ["symbol", "interval", "open_time"], "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(repaired.select(*HISTORY_COLUMNS))


def gaps(klines: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Every hole in each (symbol, interval) series of a known interval: consecutive distinct
    open times more than one interval apart give one row with the first and last missing
    open time and the number of missing candles (fractional steps rounded down).

    Series are ordered with ``dense_position`` and blocked windows, so a long, busy series is
    spread over many tasks.
    """
    k = klines.where(F.col("interval").isin(*INTERVAL_MS)) \
        .select("symbol", "interval", epoch_ms(F.col("open_time")).alias("open_ms")).distinct()
    pos = dense_position(k, ["symbol", "interval"], ["open_ms"],
                         F.floor(F.col("open_ms") / F.lit(86_400_000)))
    framed = blocked_frames(pos, "pos", block_rows or DEFAULT_BLOCK_ROWS, before=1)
    w = Window.partitionBy("symbol", "interval", BLOCK).orderBy("pos")
    iv = interval_ms(F.col("interval"))
    g = framed.withColumn("_prev", F.lag("open_ms", 1).over(w)).where(~F.col(CONTEXT))
    g = g.where(F.col("_prev").isNotNull() & (F.col("open_ms") - F.col("_prev") > iv))
    return g.select(
        "symbol", "interval",
        F.timestamp_millis(F.col("_prev") + iv).alias("gap_start"),
        F.timestamp_millis(F.col("open_ms") - iv).alias("gap_end"),
        (F.floor((F.col("open_ms") - F.col("_prev")) / iv) - 1).cast("bigint")
        .alias("missing_candles"))
