"""Crawl jobs over the stored API pages and the crawler settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_ms, whole_candle
from candlewick.operators import backfill as B
from candlewick.operators import history as H
from candlewick.plans.common import add_to_history, table, written, written_history
from candlewick.session import scratch_path
from candlewick.sources import kline_pages as KP
from candlewick.sources.sinks import write_messages


def crawl_history_backfill(spark: SparkSession, data_dir: str, output: str | None = None,
                           quarantine_output: str | None = None) -> DataFrame:
    """Decode crawled pages into candle history rows (one per candle element), written
    partitioned by symbol and interval. Failed pages give no rows and do not stop the others;
    they are written to ``quarantine_output``."""
    pages = table(spark, data_dir, "kline_pages")
    written(KP.quarantine(pages), "page-quarantine", quarantine_output)
    return written_history(KP.decode_pages(pages).drop("fetched_at"), "crawled-history", output)


def kline_page_quarantine(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Crawled pages that cannot be decoded, with the reason, for retry."""
    return written(KP.quarantine(table(spark, data_dir, "kline_pages")), "page-quarantine", output)


def crawl_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched, failed and candles received per crawled symbol and interval."""
    return KP.load_summary(table(spark, data_dir, "kline_pages"))


def crawl_cursor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded page checked against the cursor paging rule."""
    return KP.cursor_check(table(spark, data_dir, "kline_pages"))


def produce_ticks_from_pages(spark: SparkSession, data_dir: str, exchange: str = "binance",
                             output: str | None = None) -> DataFrame:
    """The tick message of each successful latest-candle response, keyed by symbol and published
    to the folder ``output``."""
    ticks = KP.ticks_from_pages(table(spark, data_dir, "kline_pages"), exchange)
    write_messages(ticks, output or scratch_path(spark, "ticks"))
    return ticks


def symbol_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured symbol list items with canonical, API and file-name forms."""
    return B.symbol_items(table(spark, data_dir, "crawl_settings"),
                          table(spark, data_dir, "markets"))


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request slices of one page each for every configured symbol and range."""
    return B.plan_slices(table(spark, data_dir, "crawl_settings"),
                         table(spark, data_dir, "markets"))


def crawl_slices_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Crawl the planned backfill slices against recorded API responses, before the real API is
    asked: one row per request, so that failed slices can be retried. The candles are merged into
    the history at ``output``; a slice that fails leaves the others as they are."""
    settings = table(spark, data_dir, "crawl_settings")
    slices = backfill_slices(spark, data_dir).join(settings.select("settings_id", "page_limit"), "settings_id")
    asked = B.with_recorded_answers(slices, table(spark, data_dir, "api_days"), table(spark, data_dir, "kline_pages"))
    pages = written(B.crawl_slices(asked, B.recorded_api, max_parallel=None), "crawled-pages")
    candles = KP.decode_pages(pages.withColumns({"page_id": F.monotonically_increasing_id(), "fetched_at": F.current_timestamp()}))
    add_to_history(candles, output or scratch_path(spark, "crawled-history"))
    opens = F.transform("_elements", KP.element_open_ms)
    failed = ~F.col("usable")
    return KP.with_usable(pages).select(
        "settings_id", "symbol", "interval", "slice_no", "page_no", F.col("start_time").alias("cursor_ms"),
        failed.alias("failed"), "status", F.when(failed, 0).otherwise(F.size("_elements")).alias("n_candles"),
        F.when(~failed, F.array_min(opens)).alias("first_open_ms"), F.when(~failed, F.array_max(opens)).alias("last_open_ms"))


def repair_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fetch again every candle that is missing inside a stored series or stored without usable numbers,
    from recorded API responses. One row per such candle with its fault, the outcome ('repaired', 'failed'
    where the request failed, 'unavailable' where the API has no usable candle) and the new numbers.

    Only the faulty ranges are requested. The completed history is written to ``output`` by symbol and
    interval, with the new candles in place of damaged ones; a second run over it repairs nothing."""
    klines = table(spark, data_dir, "klines")
    faults = written(H.faulty_candles(klines), "faulty-candles")
    asked = B.with_recorded_answers(B.faulty_ranges(faults), table(spark, data_dir, "api_days"), table(spark, data_dir, "kline_pages"))
    pages = written(B.crawl_slices(asked, B.recorded_api, max_parallel=None), "repair-pages")
    day = F.floor(F.col("open_ms") / B.DAY_MS)
    failed = KP.with_usable(pages).where(~F.col("usable")).select(
        "symbol", "interval", F.floor(F.col("start_time") / B.DAY_MS).alias("day"), F.lit(True).alias("failed")).distinct()
    candles = KP.decode_pages(pages.withColumns({"page_id": F.lit(0), "fetched_at": F.current_timestamp()}))
    numbers = ["open", "high", "low", "close", "volume"]
    whole = candles.where(whole_candle(*[F.col(c) for c in numbers])).withColumn("open_ms", epoch_ms(F.col("open_time")))
    repaired = written(whole.join(faults.select("symbol", "interval", "open_ms"), ["symbol", "interval", "open_ms"], "left_semi"), "repaired-candles")
    written_history(H.replace_candles(klines, repaired), "history", output, replace_all=True)
    rows = faults.withColumn("day", day).join(failed, ["symbol", "interval", "day"], "left") \
        .join(repaired.select("symbol", "interval", "open_ms", *numbers), ["symbol", "interval", "open_ms"], "left")
    outcome = F.when(F.col("close").isNotNull(), "repaired").when(F.col("failed"), "failed").otherwise("unavailable")
    return rows.select("symbol", "interval", F.timestamp_millis("open_ms").alias("open_time"), "fault", outcome.alias("outcome"), *numbers)


def backfill_klines_paged(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                          end_ms: int | None = None, limit: int = 1000) -> DataFrame:
    """Every page the cursor-paging crawler would fetch from a stand-in API serving the
    stored history. Without ``start_ms``/``end_ms`` the whole stored history is covered
    (from its first open time to one past its last)."""
    klines = table(spark, data_dir, "klines")
    opens = klines.select("symbol", "interval", epoch_ms(F.col("open_time")).alias("open_ms"))
    if start_ms is None or end_ms is None:
        span = opens.agg(F.min("open_ms").alias("lo"), F.max("open_ms").alias("hi")).first()
        start_ms = span["lo"] if start_ms is None else start_ms
        end_ms = span["hi"] + 1 if end_ms is None else end_ms
    return B.simulate_paging(opens, int(start_ms), int(end_ms), limit)
