"""Per-symbol rolling features and direction labels over row-count windows.

Windows count rows, not time: a missing minute is no gap. Each symbol is numbered densely
(``dense_position``) and cut into blocks with the rows of context each window needs, so a busy
symbol is spread over many tasks while results stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import nan_to_null
from candlewick.operators.sequence import (
    BLOCK, CONTEXT, DEFAULT_BLOCK_ROWS, blocked_frames, dense_position)

FEATURES = ["returns", "ma_5", "ma_20", "volatility"]
DAY_MS = 86_400_000
# The longest window reaches 19 rows back (20-candle moving average).
_REACH = 19


def _day(col: str = "timestamp_ms"):
    return F.floor(F.col(col) / F.lit(DAY_MS))


def rolling_features(df: DataFrame, order: list[str], keys: tuple[str, ...] = ("symbol",),
                     block_rows: int = DEFAULT_BLOCK_ROWS, bucket_ms: int = DAY_MS) -> DataFrame:
    """``_rolling_blocked`` without its position and block columns (see there)."""
    return _rolling_blocked(df, order, keys, block_rows, bucket_ms).drop("pos", BLOCK)


def _rolling_blocked(df: DataFrame, order: list[str], keys: tuple[str, ...] = ("symbol",),
                     block_rows: int = DEFAULT_BLOCK_ROWS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Adds returns, ma_5, ma_20 and volatility to every row of ``df``, per key in ascending
    ``order`` (column names, nulls first; unique within a key; the first is timestamp_ms);
    warm-up rows keep nulls.

    returns = filled close / previous filled close - 1, where the filled close is the row's
    close or else the last earlier non-null close; null on a key's first row or when the
    divisor is null or 0. ma_5 / ma_20 are trailing means of close over 5 / 20 rows, null
    unless all are non-null. volatility is the sample standard deviation of the last 10
    returns, null unless all 10 are non-null. ``bucket_ms`` is the width of the time buckets
    rows are counted in: a day suits one-minute candles (at most 1,440 per symbol and day);
    use a minute for ticks, whose count per minute grows with the data.

    Two passes over the input: one aggregation per (key, bucket) gives both the row count
    and the last non-null close of the bucket; a running sum and a running "last non-null"
    over that small table give each bucket's first position and the close carried into it.
    The window that numbers rows inside a bucket also forward-fills the close, and the
    blocked windows then need only ``_REACH`` rows of context.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_ms)))
    per = b.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("close").isNotNull(),
                     F.struct(*[F.col(c) for c in order], F.col("close").alias("_c"))))
        .alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    small = per.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_bucket").alias("_s_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.last(F.col("_last._c"), ignorenulls=True).over(before).alias("_carry"))
    cond = b["_bucket"] == small["_s_bucket"]
    for k in keys:
        cond = cond & b[k].eqNullSafe(small[f"_s_{k}"])
    joined = b.join(small, cond, "inner")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    pos = joined.withColumn("pos", F.col("_offset") + F.row_number().over(inner) - 1) \
        .withColumn("_filled", F.coalesce(
            F.last("close", ignorenulls=True).over(
                inner.rowsBetween(Window.unboundedPreceding, 0)), F.col("_carry")))
    framed = blocked_frames(pos, "pos", block_rows, before=_REACH)
    w = Window.partitionBy(*keys, BLOCK).orderBy("pos")
    out = framed.withColumn(
        "returns", F.try_divide(F.col("_filled"), F.lag("_filled", 1).over(w)) - F.lit(1.0))

    def trailing_mean(n: int):
        f = w.rowsBetween(1 - n, 0)
        return F.when(F.count("close").over(f) == n, F.avg("close").over(f))

    f10 = w.rowsBetween(-9, 0)
    out = out.withColumns({
        "ma_5": trailing_mean(5), "ma_20": trailing_mean(20),
        "volatility": F.when(F.count("returns").over(f10) == 10,
                             F.stddev_samp("returns").over(f10))})
    # A NaN feature (only possible from infinite prices) is missing, like NaN inputs.
    return out.where(~F.col(CONTEXT)).select(
        *df.columns, "pos", BLOCK, *[nan_to_null(F.col(c)).alias(c) for c in FEATURES])


def rolling_indicators(candles: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rolling features for every candle (one row per symbol and timestamp_ms)."""
    return rolling_features(candles.select(*_CANDLE_COLUMNS), ["timestamp_ms"],
                            block_rows=block_rows)


_CANDLE_COLUMNS = ["symbol", "timestamp_ms", "open", "high", "low", "close", "volume"]
_KEPT_COLUMNS = ["open", "high", "low", "close", "volume", *FEATURES]


def labels_from_candles(candles: DataFrame, shift: int = 5,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``direction_labels(candle_features(candles), shift)`` in fewer passes.

    The kept feature rows are numbered inside the feature blocks: a count of kept rows per
    (symbol, block) and a running sum over that small table give each block's first kept
    position, and a ``row_number`` in the blocks' own partitioning adds the rest, so the
    feature table is not shuffled again just to be numbered.
    """
    if shift < 1:
        raise ValueError("shift must be positive")
    rolled = _rolling_blocked(candles.select(*_CANDLE_COLUMNS), ["timestamp_ms"],
                              block_rows=block_rows)
    kept = rolled.dropna(how="any", subset=_KEPT_COLUMNS)
    per = kept.groupBy("symbol", BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("symbol").orderBy(BLOCK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(F.col("symbol").alias("_s_symbol"), F.col(BLOCK).alias("_s_block"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_koff"))
    joined = kept.join(offsets, (kept["symbol"] == offsets["_s_symbol"])
                       & (kept[BLOCK] == offsets["_s_block"]), "inner")
    within = Window.partitionBy("symbol", BLOCK).orderBy("pos")
    numbered = joined.withColumn("_lpos", F.col("_koff") + F.row_number().over(within) - 1) \
        .select(*_CANDLE_COLUMNS, *FEATURES, "_lpos")
    framed = blocked_frames(numbered, "_lpos", max(block_rows, shift + 1), after=shift)
    w = Window.partitionBy("symbol", BLOCK).orderBy("_lpos")
    out = framed.withColumn("future_close", F.lead("close", shift).over(w))
    out = out.where(~F.col(CONTEXT) & F.col("future_close").isNotNull())
    return out.select(*_CANDLE_COLUMNS, *FEATURES, "future_close",
                      (F.col("future_close") > F.col("close")).cast("int").alias("target"))


def tick_order() -> list[str]:
    """Order of ticks within a symbol: candle time, then fetch time (nulls first), then the
    message's place in the topic."""
    return ["timestamp_ms", "ingest_ts", "partition", "offset"]


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(how="any", subset=columns)


def candle_features(candles: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The model's feature table: rolling indicators with incomplete rows dropped.

    Windows are computed over all candles first; the drop comes after.
    """
    return drop_incomplete(rolling_indicators(candles, block_rows),
                           ["open", "high", "low", "close", "volume", *FEATURES])


def direction_labels(features: DataFrame, shift: int = 5,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Label each feature row: future_close is the close ``shift`` kept rows later for the
    symbol, target = 1 when it is strictly higher, else 0; rows without one are dropped."""
    if shift < 1:
        raise ValueError("shift must be positive")
    pos = dense_position(features, ["symbol"], ["timestamp_ms"], _day(), "_lpos")
    framed = blocked_frames(pos, "_lpos", max(block_rows, shift + 1), after=shift)
    w = Window.partitionBy("symbol", BLOCK).orderBy("_lpos")
    out = framed.withColumn("future_close", F.lead("close", shift).over(w))
    out = out.where(~F.col(CONTEXT) & F.col("future_close").isNotNull())
    return out.select(
        *features.columns,
        "future_close",
        (F.col("future_close") > F.col("close")).cast("int").alias("target"))
