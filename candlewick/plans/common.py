"""Shared pieces of the jobs: reading tables, writing results, default clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.history import merge_history
from candlewick.session import exists, scratch_path, use_utc
from candlewick.sources.kline_pages import HISTORY_COLUMNS
from candlewick.sources.sinks import read_history, write_history
from candlewick.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def written(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``output``, by default a new folder under the checkpoint root,
    and return the written table."""
    output = output or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)


def written_history(df: DataFrame, name: str, output: str | None = None, replace_all: bool = False) -> DataFrame:
    """``written`` for candles, partitioned by symbol and interval. In a history that exists only
    the series of ``df`` are replaced, unless ``replace_all``."""
    output = output or scratch_path(df.sparkSession, name)
    write_history(df, output, replace_all)
    return read_history(df, output)


def add_to_history(candles: DataFrame, path: str) -> DataFrame:
    """Merge decoded page candles into the history at ``path`` (see ``merge_history``), rewriting
    only the series they belong to, and return the history. The merged series are complete in a
    folder of their own before any of the old ones is replaced."""
    spark = candles.sparkSession
    old = candles.select(*HISTORY_COLUMNS).limit(0)
    if exists(spark, path):
        series = candles.select("symbol", "interval").distinct()
        old = read_history(old, path).join(series, ["symbol", "interval"], "left_semi").select(*HISTORY_COLUMNS)
    return written_history(written(merge_history(old, candles), "merged-series"), "history", path)


def update_series(rows: DataFrame, path: str) -> DataFrame:
    """Write a table of series (by symbol) to ``path`` and return it. Of a table that exists, only the
    series that differ from ``rows`` are rewritten; those that ``rows`` lacks stay."""
    spark, keyed = rows.sparkSession, rows.withColumn("series", F.concat(F.lit("s-"), F.url_encode("symbol")))
    if exists(spark, path):
        def sums(table: DataFrame) -> DataFrame:
            return table.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.sum(
                F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum"))
        keyed = written(keyed, "series-update")
        same = sums(keyed).join(sums(spark.read.schema(keyed.schema).parquet(path)), ["series", "n", "sum"], "left_semi")
        keyed = written(keyed.join(same, "series", "left_anti").select(*keyed.columns), "series-update")
    keyed.sortWithinPartitions("series").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("series").parquet(path)
    return spark.read.schema(keyed.schema).parquet(path).select(*rows.columns)


def latest_ingest(predictions: DataFrame) -> dt.datetime | None:
    """The newest ``ingest_ts`` in the predictions: the data's own 'now', used when no
    ``as_of`` is given. One scalar aggregate; nothing but that value reaches the driver."""
    row = predictions.agg(F.max("ingest_ts").alias("m")).first()
    return row["m"] if row else None
