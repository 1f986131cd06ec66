"""Evaluator and audit jobs over the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import grading as G
from candlewick.operators.sequence import DEFAULT_BLOCK_ROWS
from candlewick.operators.trading import hourly_returns, market_correlations, paper_trades
from candlewick.plans.common import table, written

PREDICTION_COLUMNS = ["doc_id", "ingest_ts", "timestamp_ms", "symbol", "exchange", "open",
                      "high", "low", "close", "volume", "prediction", "batch_id"]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "predictions")


def evaluable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions the evaluator can grade, unchanged."""
    return G.evaluable(_preds(spark, data_dir))


def grade_predictions(spark: SparkSession, data_dir: str, mode: str = "as_coded",
                      horizon: int = 1, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each evaluable prediction graded against its symbol's earlier close."""
    return G.grade_predictions(_preds(spark, data_dir), mode, horizon, block_rows)


def running_accuracy(spark: SparkSession, data_dir: str, mode: str = "as_coded") -> DataFrame:
    """Cumulative graded and correct counts and accuracy across all symbols."""
    graded = G.grade(_preds(spark, data_dir), mode)
    return G.running_accuracy(graded).select(
        "doc_id", "symbol", "timestamp_ms", "correct", "total", "correct_total", "accuracy")


def accuracy_by_symbol(spark: SparkSession, data_dir: str, mode: str = "as_coded") -> DataFrame:
    """Graded count, correct count and accuracy per symbol."""
    return G.accuracy_by_symbol(G.grade(_preds(spark, data_dir), mode))


def accuracy_by_hour(spark: SparkSession, data_dir: str, mode: str = "as_coded") -> DataFrame:
    """Graded count, correct count and accuracy per hour of candle time."""
    return G.accuracy_by_hour(G.grade(_preds(spark, data_dir), mode))


def recent_predictions(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """The newest stored predictions, as the evaluator polls them, in candle-time order."""
    return G.recent(_preds(spark, data_dir), size)


def evaluator_poll_totals(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """The totals one evaluator poll would print."""
    return G.poll_totals(_preds(spark, data_dir), size)


def paper_trade_predictions(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """What following the predictions would have earned per symbol, and the worst loss on the way."""
    return paper_trades(_preds(spark, data_dir), block_rows)


def correlated_markets(spark: SparkSession, data_dir: str, least_hours: int = 3) -> DataFrame:
    """Correlation of the hourly returns of each pair of markets, so that whoever follows the
    predictions doesn't take the same risk twice."""
    return market_correlations(hourly_returns(_preds(spark, data_dir)), least_hours)


def dedupe_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Collapse rows written twice by retried micro-batches: rows equal in every column but
    doc_id (nulls and NaN equal) become one row, the smallest doc_id, with ``copies``.

    One aggregation with a map-side combine, so even a very large group of copies is reduced
    before the shuffle. Writing to ``output`` overwrites it, so a rerun changes nothing.
    """
    preds = _preds(spark, data_dir)
    rest = [c for c in PREDICTION_COLUMNS if c != "doc_id"]
    out = preds.groupBy(*rest).agg(F.min("doc_id").alias("doc_id"),
                                   F.count(F.lit(1)).alias("copies"))
    return written(out.select("doc_id", *rest, "copies"), "predictions-once", output)


def prediction_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: rows, distinct rows (ignoring doc_id), how many times the batch was
    written (null when its rows do not repeat evenly) and its ingest time span."""
    preds = _preds(spark, data_dir)
    rest = [c for c in PREDICTION_COLUMNS if c != "doc_id"]
    per_row = preds.groupBy(*rest).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("_n").alias("_lo"), F.max("_n").alias("_hi"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"))
    return per_batch.select(
        "batch_id", "rows", "distinct_rows",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi")).cast("bigint").alias("copies"),
        "first_ingest_ts", "last_ingest_ts")


def stale_predictions(spark: SparkSession, data_dir: str,
                      threshold_ms: int = 120_000) -> DataFrame:
    """Predictions scored on a candle more than ``threshold_ms`` older than its fetch time."""
    preds = _preds(spark, data_dir).where(
        F.col("ingest_ts").isNotNull() & F.col("timestamp_ms").isNotNull())
    aged = preds.withColumn("age_ms", F.unix_millis("ingest_ts") - F.col("timestamp_ms"))
    return aged.where(F.col("age_ms") > threshold_ms).select(
        "doc_id", "symbol", "ingest_ts", "timestamp_ms", "age_ms", "prediction")


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the history and prediction tables that are not listed markets, with their
    row counts. Counts are aggregated first; the market list (fixed, a few hundred rows) is
    broadcast for the anti-join."""
    markets = table(spark, data_dir, "markets").select("symbol").distinct()
    parts = []
    for source in ("klines", "predictions"):
        counts = table(spark, data_dir, source).where(F.col("symbol").isNotNull()) \
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(F.broadcast(markets), "symbol", "left_anti")
                     .select(F.lit(source).alias("source"), "symbol", "rows"))
    return parts[0].unionByName(parts[1])
