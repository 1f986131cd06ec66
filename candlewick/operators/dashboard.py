"""Dashboard queries over stored predictions: label counts, bucketed series, top symbols and
latest quotes.

Every query is a pruned scan, a partial (map-side) aggregate, one small shuffle and, where the
panel shows a top list, Spark's distributed top-k (``TakeOrderedAndProject``). Windows only
run over the already-aggregated, small results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import bucket_start_ms, epoch_ms, iso_utc_text, parse_duration_ms

# Prediction labels the scoring job writes, in name order (the chart's column order).
LABELS = ["DOWN", "ERROR", "UNKNOWN", "UP"]

QUOTE_COLUMNS = ["ingest_ts", "symbol", "exchange", "open", "high", "low", "close", "volume",
                 "prediction"]


def to_micros(as_of: dt.datetime | int) -> int:
    """An instant as epoch microseconds; naive datetimes are read as UTC."""
    if isinstance(as_of, int):
        return as_of
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    delta = as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _ts(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def in_range(df: DataFrame, as_of: dt.datetime | int, minutes: int) -> DataFrame:
    """Rows with ``as_of - minutes <= ingest_ts <= as_of`` (both ends included); a null
    ingest_ts is outside every range. A stored ``ingest_date`` partition column, when
    present, gets the matching predicate so whole days are pruned at planning time."""
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    hi = to_micros(as_of)
    lo = hi - minutes * 60_000_000
    cond = F.col("ingest_ts").between(_ts(lo), _ts(hi))
    if "ingest_date" in df.columns:
        cond = cond & F.col("ingest_date").between(F.to_date(_ts(lo)), F.to_date(_ts(hi)))
    return df.where(cond)


def prediction_counts(df: DataFrame, as_of, minutes: int = 15, top: int = 5) -> DataFrame:
    """Count per label in the range (null labels omitted), the ``top`` labels by count (ties
    by label), each with its share of all non-null labels in range."""
    if not 1 <= minutes <= 1440:
        raise ValueError("minutes must be between 1 and 1440")
    counts = in_range(df, as_of, minutes).where(F.col("prediction").isNotNull()) \
        .groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.desc("count"), F.asc("prediction"))
    ranked = counts.withColumn("share", F.col("count") / F.sum("count").over(everything)) \
        .withColumn("rank", F.row_number().over(ordered))
    return ranked.where(F.col("rank") <= top).select("rank", "prediction", "count", "share")


def prediction_timeseries(df: DataFrame, as_of, minutes: int = 60, interval: str = "1m",
                          top: int = 5) -> DataFrame:
    """Count per epoch-aligned bucket of ``interval`` and label; per bucket the ``top``
    labels by count (ties by label). Only buckets with rows appear."""
    width = parse_duration_ms(interval)
    b = in_range(df, as_of, minutes).where(F.col("prediction").isNotNull()) \
        .withColumn("bucket_ms", bucket_start_ms(epoch_ms(F.col("ingest_ts")), width))
    counts = b.groupBy("bucket_ms", "prediction").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("bucket_ms").orderBy(F.desc("count"), F.asc("prediction"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top) \
        .select("bucket_ms", "prediction", "count")


def dense_timeseries(df: DataFrame, as_of, minutes: int = 60, interval: str = "1m",
                     top: int = 5) -> DataFrame:
    """The bucketed series with every bucket of the range present for every label (the four
    standard labels and any other seen in range); absent counts are 0.

    The bucket grid is generated from the parameters (its size is minutes / interval), one
    ``sequence`` per label, and left-joined with the sparse counts.
    """
    width = parse_duration_ms(interval)
    hi_ms = to_micros(as_of) // 1000
    lo_ms = hi_ms - minutes * 60_000
    first = (lo_ms // width) * width
    last = (hi_ms // width) * width
    sparse = prediction_timeseries(df, as_of, minutes, interval, top)
    seen = in_range(df, as_of, minutes).where(F.col("prediction").isNotNull()) \
        .select("prediction").distinct()
    standard = df.sparkSession.createDataFrame([(lab,) for lab in LABELS], "prediction string")
    labels = standard.unionByName(seen).distinct()
    grid = labels.select(
        F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"),
                             F.lit(width).cast("bigint"))).alias("bucket_ms"),
        "prediction")
    return grid.join(sparse, ["bucket_ms", "prediction"], "left") \
        .select("bucket_ms", "prediction",
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def timeseries_matrix(series: DataFrame) -> DataFrame:
    """One row per bucket present in the series, one count column per standard label in name
    order, 0 where the label has no count in that bucket; ascending by bucket."""
    wide = series.groupBy("bucket_ms").pivot("prediction", LABELS).agg(F.sum("count"))
    return wide.select("bucket_ms", *[F.coalesce(F.col(lab), F.lit(0)).cast("bigint").alias(lab)
                                      for lab in LABELS]).orderBy("bucket_ms")


def top_symbols(df: DataFrame, as_of, minutes: int = 60, size: int = 10) -> DataFrame:
    """The ``size`` symbols with the most rows in range (ties by symbol), ranked from 1."""
    counts = in_range(df, as_of, minutes).where(F.col("symbol").isNotNull()) \
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("symbol")).limit(size)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("count"), F.asc("symbol"))
    return top.select(F.row_number().over(w).alias("rank"), "symbol", "count")


def newest_per_symbol(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per non-null symbol: its row count and the newest row's ``columns``.

    Newest is the greatest ingest_ts, then greatest timestamp_ms (nulls lowest), then the
    smallest doc_id. One aggregate, combined before the shuffle, does for stored tables and
    streams alike.
    """
    other = [c for c in columns if c not in ("symbol", "doc_id")]
    last = F.lit(2 ** 63 - 1)
    # Flipping all bits reverses the order of integers, so the newest row is the minimum.
    order = [F.coalesce(F.bitwise_not(F.unix_micros("ingest_ts")), last).alias("_ingest"),
             F.coalesce(F.bitwise_not("timestamp_ms"), last).alias("_time")]
    newest = df.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*order, "doc_id", *other)).alias("_n"))
    return newest.select("symbol", "rows", *[F.col(f"_n.{c}").alias(c)
                                             for c in ["doc_id", *other]])


def latest_per_symbol(df: DataFrame, size: int = 50) -> DataFrame:
    """The newest row of each of the ``size`` most frequent symbols (ties by symbol), newest
    first: ``pos`` orders by ingest_ts desc (nulls last), timestamp_ms desc, symbol."""
    newest = newest_per_symbol(df, ["doc_id", *QUOTE_COLUMNS, "timestamp_ms"]) \
        .orderBy(F.desc("rows"), F.asc("symbol")).limit(size)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("ingest_ts").desc_nulls_last(),
                                             F.col("timestamp_ms").desc_nulls_last(),
                                             F.col("symbol").asc())
    return newest.select(F.row_number().over(w).alias("pos"), *QUOTE_COLUMNS)


def _display_number(col: Column, decimals: int) -> Column:
    """Round half away from zero, then format with grouped thousands and no trailing zeros.
    Only the SQL form of format_number takes a pattern; rounding first keeps it exact."""
    pattern = "#,##0." + "#" * decimals
    x = F.round(F.coalesce(col, F.lit(0.0)), decimals)
    return F.call_function("format_number", x, F.lit(pattern))


def format_quotes(latest: DataFrame) -> DataFrame:
    """Display strings for latest-quote rows: missing numbers as 0, missing exchange as '',
    prices to at most 6 decimals and volume to 2 (half away from zero), thousands grouped,
    trailing zeros dropped; time as ISO-8601 UTC text ('' when missing)."""
    return latest.select(
        "pos", "symbol",
        F.coalesce(iso_utc_text(F.col("ingest_ts")), F.lit("")).alias("time_text"),
        F.coalesce(F.col("exchange"), F.lit("")).alias("exchange"),
        *[_display_number(F.col(c), 6).alias(c) for c in ["open", "high", "low", "close"]],
        _display_number(F.col("volume"), 2).alias("volume"),
        "prediction")
