"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("markets", "crawl_settings", "klines", "kline_pages", "csv_lines",
          "tick_messages", "predictions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
