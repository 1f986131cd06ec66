"""Dashboard jobs over the stored predictions.

``as_of`` defaults to the newest ``ingest_ts`` in the table (the data's own 'now'); pass an
explicit instant (datetime, naive read as UTC, or epoch microseconds) for a live clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import dashboard as D
from candlewick.plans.common import latest_ingest, table


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "predictions")


def _as_of(preds: DataFrame, as_of):
    if as_of is not None:
        return as_of
    newest = latest_ingest(preds)
    return newest if newest is not None else 0


def predictions_in_range(spark: SparkSession, data_dir: str, as_of=None,
                         minutes: int = 60) -> DataFrame:
    """Stored predictions of the last ``minutes`` up to ``as_of``, unchanged, repeats kept."""
    preds = _preds(spark, data_dir)
    return D.in_range(preds, _as_of(preds, as_of), minutes)


def dashboard_counts(spark: SparkSession, data_dir: str, as_of=None,
                     minutes: int = 15) -> DataFrame:
    """Label counts and shares for the dashboard donut."""
    preds = _preds(spark, data_dir)
    return D.prediction_counts(preds, _as_of(preds, as_of), minutes)


def dashboard_timeseries(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 60,
                         interval: str = "1m") -> DataFrame:
    """Per-bucket label counts for the dashboard chart (only buckets with rows)."""
    preds = _preds(spark, data_dir)
    return D.prediction_timeseries(preds, _as_of(preds, as_of), minutes, interval)


def dashboard_timeseries_dense(spark: SparkSession, data_dir: str, as_of=None,
                               minutes: int = 60, interval: str = "1m") -> DataFrame:
    """Per-bucket label counts with every bucket of the range and every label present."""
    preds = _preds(spark, data_dir)
    return D.dense_timeseries(preds, _as_of(preds, as_of), minutes, interval)


def dashboard_chart_matrix(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 60,
                           interval: str = "1m") -> DataFrame:
    """The chart's label-by-bucket matrix with zero-filled gaps."""
    return D.timeseries_matrix(dashboard_timeseries(spark, data_dir, as_of, minutes, interval))


def dashboard_top_symbols(spark: SparkSession, data_dir: str, as_of=None, minutes: int = 60,
                          size: int = 10) -> DataFrame:
    """The most active symbols of the last ``minutes``."""
    preds = _preds(spark, data_dir)
    return D.top_symbols(preds, _as_of(preds, as_of), minutes, size)


def dashboard_latest(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Newest prediction of each of the ``size`` most frequent symbols, newest first."""
    return D.latest_per_symbol(_preds(spark, data_dir), size)


def latest_quotes_formatted(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """The latest-quote rows formatted for display."""
    return D.format_quotes(dashboard_latest(spark, data_dir, size))


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, count_minutes: int = 15,
                      chart_minutes: int = 60, interval: str = "1m", top_minutes: int = 60,
                      top_size: int = 10, latest_size: int = 50) -> DataFrame:
    """All four dashboard panels for one ``as_of``, as one long table.

    Columns: panel ('counts', 'timeseries', 'top_symbols', 'latest'), rank (rank or position),
    bucket_ms, label (prediction label), symbol, count, share, ingest_ts, close. The panels
    share one resolved ``as_of``; each reads only its own range, so Parquet pruning applies.
    """
    preds = _preds(spark, data_dir)
    at = _as_of(preds, as_of)
    null = F.lit(None)
    counts = D.prediction_counts(preds, at, count_minutes).select(
        F.lit("counts").alias("panel"), "rank", null.cast("bigint").alias("bucket_ms"),
        F.col("prediction").alias("label"), null.cast("string").alias("symbol"), "count",
        "share", null.cast("timestamp").alias("ingest_ts"), null.cast("double").alias("close"))
    series = D.prediction_timeseries(preds, at, chart_minutes, interval).select(
        F.lit("timeseries").alias("panel"), null.cast("int").alias("rank"), "bucket_ms",
        F.col("prediction").alias("label"), null.cast("string").alias("symbol"), "count",
        null.cast("double").alias("share"), null.cast("timestamp").alias("ingest_ts"),
        null.cast("double").alias("close"))
    top = D.top_symbols(preds, at, top_minutes, top_size).select(
        F.lit("top_symbols").alias("panel"), "rank", null.cast("bigint").alias("bucket_ms"),
        null.cast("string").alias("label"), "symbol", "count",
        null.cast("double").alias("share"), null.cast("timestamp").alias("ingest_ts"),
        null.cast("double").alias("close"))
    latest = D.latest_per_symbol(preds, latest_size).select(
        F.lit("latest").alias("panel"), F.col("pos").alias("rank"),
        null.cast("bigint").alias("bucket_ms"), F.col("prediction").alias("label"), "symbol",
        null.cast("bigint").alias("count"), null.cast("double").alias("share"), "ingest_ts",
        "close")
    return counts.unionByName(series).unionByName(top).unionByName(latest)
