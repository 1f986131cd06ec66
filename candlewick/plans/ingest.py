"""Ingest jobs: landed CSV files, the union of candle sources, history quality and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import history as H
from candlewick.plans.common import table, update_series, written, written_history
from candlewick.session import exists, scratch_path
from candlewick.sources import history_files as HF
from candlewick.sources import kline_pages as KP
from candlewick.sources import tick_messages as TM


def history_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each landed CSV file by its header, naming the missing columns."""
    return HF.validate_files(table(spark, data_dir, "csv_lines")).drop("columns")


def load_history_files(spark: SparkSession, data_dir: str,
                       rejects_output: str | None = None) -> DataFrame:
    """Canonical candles from the landed CSV files, bound by column name.

    Rejected files (with their missing columns) are written to ``rejects_output``. Raises
    ValueError when no file is accepted.
    """
    lines = table(spark, data_dir, "csv_lines")
    validation = HF.validate_files(lines)
    written(validation.where(~F.col("accepted")).drop("columns"), "rejected-files", rejects_output)
    if validation.where("accepted").limit(1).count() == 0:
        raise ValueError("no landed history file has the required columns")
    return HF.load_files(lines, validation)


def history_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded candle rows per delivery folder and symbol, with file and null-time counts."""
    rows = load_history_files(spark, data_dir)
    return rows.groupBy("dir", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        F.sum(F.when(F.col("timestamp_ms").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("null_time_rows"))


def union_candle_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical candles of the history table, crawled pages and landed files, by name."""
    return H.union_sources(table(spark, data_dir, "klines"),
                           KP.decode_pages(table(spark, data_dir, "kline_pages")),
                           load_history_files(spark, data_dir))


def kline_quality_violations(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """History rows that break price, volume or time rules, one row per broken rule."""
    return written(H.quality_violations(table(spark, data_dir, "klines")), "quality-violations", output)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, candle count, repeats and missing intervals of each history series."""
    return H.coverage(table(spark, data_dir, "klines"))


def merge_history_klines(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Upsert freshly crawled page candles into the history (one row per key)."""
    merged = H.merge_history(table(spark, data_dir, "klines"),
                             KP.decode_pages(table(spark, data_dir, "kline_pages")))
    return written_history(merged, "history", output, replace_all=True)


def serving_candles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One table of one-minute candles from the history and the live ticks. A rerun with newer
    history replaces live candles and rewrites only the series that changed."""
    history = H.merge_history(table(spark, data_dir, "klines"), KP.decode_pages(table(spark, data_dir, "kline_pages")))
    rows = H.serve_candles(history, TM.parse_ticks(table(spark, data_dir, "tick_messages")))
    return update_series(rows, output or scratch_path(spark, "serving-candles"))


def overwrite_history_partitions(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Replace the history partitions a new crawl covers; others are kept as they are. In a
    history that exists at ``output`` only the replaced partitions are written."""
    new = KP.decode_pages(table(spark, data_dir, "kline_pages"))
    if output is not None and exists(spark, output):
        return written_history(new.select(*KP.HISTORY_COLUMNS), "history", output)
    return written_history(H.overwrite_partitions(table(spark, data_dir, "klines"), new), "history", output)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each history series has holes: first and last missing open time and the
    number of missing candles of every gap."""
    return H.gaps(table(spark, data_dir, "klines"))
