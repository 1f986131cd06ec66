"""Approximate summaries for very large stores, each from a mergeable sketch built per
partition and combined, so memory stays bounded however much data there is:

- approx_top_symbols: frequent-items sketch (``approx_top_k``); with 16,384 tracked items
  every estimate is within about 0.0003 N of the true count.
- approx_return_quantiles: quantile summaries (``percentile_approx``, accuracy 10,000), rank
  error about 0.0001 n per symbol.
- approx_symbols_per_bucket: theta sketch with 2^14 nominal entries: exact below that many
  distinct symbols per hour, about 0.8% relative standard error above. Symbols get a fixed
  one-character prefix because the sketch skips empty strings, and '' is a symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.plans import features as PF
from candlewick.plans.common import table

QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]
TRACKED_ITEMS = 16_384


def approx_top_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent symbols among stored predictions with estimated counts."""
    preds = table(spark, data_dir, "predictions").where(F.col("symbol").isNotNull())
    top = preds.agg(F.expr(f"approx_top_k(symbol, {int(k)}, {TRACKED_ITEMS})").alias("t"))
    items = top.select(F.explode("t").alias("i")).select(
        F.col("i.item").alias("symbol"), F.col("i.count").cast("bigint").alias("est_count"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("est_count"), F.asc("symbol"))
    return items.select(F.row_number().over(w).alias("rank"), "symbol", "est_count")


def approx_return_quantiles(spark: SparkSession, data_dir: str,
                            quantiles: list[float] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Per symbol and quantile p: a one-minute return of rank close to ceil(p n)."""
    r = PF.rolling_indicators(spark, data_dir).where(F.col("returns").isNotNull())
    agg = r.groupBy("symbol").agg(
        F.percentile_approx("returns", quantiles, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"))
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return agg.select("symbol", F.arrays_zip(ps.alias("p"), F.col("_v").alias("value"))
                      .alias("_z"), "n") \
        .select("symbol", F.explode("_z").alias("_e"), "n") \
        .select("symbol", F.col("_e.p").alias("p"), F.col("_e.value").alias("value"), "n")


def approx_symbols_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of ingest time: exact row count and estimated distinct symbols."""
    preds = table(spark, data_dir, "predictions").where(
        F.col("ingest_ts").isNotNull() & F.col("symbol").isNotNull())
    return preds.groupBy(F.date_trunc("hour", "ingest_ts").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), "symbol"), 14))
        .cast("double").alias("distinct_symbols"))
