"""Raw responses of the exchange's candle API (one row per HTTP request).

A page is usable when its status is 200 and its body is a JSON array whose elements are all
arrays; each element is one candle of 12 positional values. Bodies are parsed once into
``array<array<string>>`` (numbers arrive as their text), which is null for anything that is not
such an array and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import iso_utc_text, parse_number, parse_one_json

HISTORY_COLUMNS = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume",
                   "close_time", "quote_asset_volume", "num_trades", "taker_buy_base",
                   "taker_buy_quote", "ignore"]
# Positions 1-5, 7, 9, 10 of a candle element hold these decimal values.
_DOUBLE_POSITIONS = {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 5,
                     "quote_asset_volume": 7, "taker_buy_base": 9, "taker_buy_quote": 10}


def parsed_body(body: Column) -> Column:
    return parse_one_json(body, "array<array<string>>")


def with_usable(pages: DataFrame) -> DataFrame:
    """Adds ``_elements`` (the parsed body) and ``usable``.

    The body is parsed inside a one-element ``inline``: later filters on ``usable`` then stay
    above it instead of being pushed below with the (large) parse copied into them.
    """
    parsed = pages.select("*", F.inline(F.array(F.struct(parsed_body(F.col("body"))
                                                          .alias("_elements")))))
    els = F.col("_elements")
    usable = (F.col("status") == 200) & els.isNotNull() & F.forall(els, lambda e: e.isNotNull())
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def to_long(text: Column) -> Column:
    """Integer text to bigint; an integral decimal text also converts; anything else null."""
    t = F.trim(text)
    as_double = parse_number(t)
    return F.coalesce(t.try_cast("bigint"),
                      F.when(as_double == F.floor(as_double), as_double.cast("bigint")))


def element_open_ms(element: Column) -> Column:
    return to_long(F.get(element, 0))


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per candle element of every usable page (repeated pages give repeated rows),
    with page_id and the element's 0-based page_pos. A value that does not convert gives
    null for that field only."""
    usable = with_usable(pages).where("usable")
    el = usable.select("page_id", "symbol", "interval", "fetched_at",
                       F.posexplode("_elements").alias("page_pos", "_e"))
    e = F.col("_e")
    return el.select(
        "page_id", F.col("page_pos").cast("int").alias("page_pos"), "symbol", "interval",
        F.timestamp_millis(element_open_ms(e)).alias("open_time"),
        *[parse_number(F.get(e, i)).alias(n) for n, i in list(_DOUBLE_POSITIONS.items())[:5]],
        F.timestamp_millis(to_long(F.get(e, 6))).alias("close_time"),
        parse_number(F.get(e, 7)).alias("quote_asset_volume"),
        to_long(F.get(e, 8)).alias("num_trades"),
        parse_number(F.get(e, 9)).alias("taker_buy_base"),
        parse_number(F.get(e, 10)).alias("taker_buy_quote"),
        F.get(e, 11).alias("ignore"),
        "fetched_at")


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be decoded, with the reason: 'http_status' (status not 200),
    'no_body' (null or blank body) or 'bad_json'."""
    p = with_usable(pages).where(~F.col("usable"))
    reason = F.when(F.col("status") != 200, F.lit("http_status")) \
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("no_body")) \
        .otherwise(F.lit("bad_json"))
    return p.select("page_id", "symbol", "interval", "start_time", "status",
                    reason.alias("reason"))


def load_summary(pages: DataFrame) -> DataFrame:
    """Per (symbol, interval): pages fetched, usable and failed; candles received (repeats
    counted), distinct candle open times and the first and last open time."""
    p = with_usable(pages)
    per_page = p.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("usable").cast("int")).cast("bigint").alias("ok_pages"))
    candles = p.where("usable").select("symbol", "interval",
                                       F.explode("_elements").alias("_e")) \
        .select("symbol", "interval", element_open_ms(F.col("_e")).alias("_open"))
    per_candle = candles.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_distinct("_open").alias("distinct_candles"),
        F.min("_open").alias("first_open_ms"), F.max("_open").alias("last_open_ms"))
    out = per_page.join(per_candle, ["symbol", "interval"], "left")
    return out.select(
        "symbol", "interval", "pages", "ok_pages",
        (F.col("pages") - F.col("ok_pages")).alias("failed_pages"),
        F.coalesce("candles", F.lit(0)).cast("bigint").alias("candles"),
        F.coalesce("distinct_candles", F.lit(0)).cast("bigint").alias("distinct_candles"),
        "first_open_ms", "last_open_ms")


def cursor_check(pages: DataFrame) -> DataFrame:
    """Each usable page against the paging rule: element count, first and last open time,
    the next cursor (last + 1), whether it ends the crawl (fewer than page_limit candles)
    and whether every open time is at or after the request cursor."""
    p = with_usable(pages).where("usable")
    opens = F.transform("_elements", element_open_ms)
    last = F.array_max(opens)
    ok = F.coalesce(F.forall(opens, lambda o: o >= F.col("start_time")), F.lit(False))
    return p.select(
        "page_id", "symbol", "interval", "start_time",
        F.size("_elements").cast("int").alias("n_candles"),
        F.array_min(opens).alias("first_open_ms"), last.alias("last_open_ms"),
        (last + 1).alias("next_start"),
        (F.size("_elements") < F.col("page_limit")).alias("is_last"),
        F.when(F.col("start_time").isNull(), F.lit(True)).otherwise(ok).alias("cursor_ok"))


def tick_json(symbol: Column, exchange: Column, ts_iso: Column, timestamp_ms: Column,
              prices: list[Column]) -> Column:
    """The producer's tick message: one JSON object with exactly nine fields, nulls kept."""
    return F.to_json(
        F.struct(symbol.alias("symbol"), exchange.alias("exchange"), ts_iso.alias("@timestamp"),
                 timestamp_ms.alias("timestamp_ms"),
                 *[p.alias(n) for p, n in zip(prices, ["open", "high", "low", "close", "volume"])]),
        {"ignoreNullFields": "false"})


def ticks_from_pages(pages: DataFrame, exchange: str = "binance") -> DataFrame:
    """The tick message the live producer publishes for each usable latest-candle response
    with at least one element (element 0), keyed by symbol."""
    p = with_usable(pages).where(F.col("usable") & (F.size("_elements") > 0))
    e = F.get(F.col("_elements"), 0)
    t = p.select("page_id", "symbol", F.lit(exchange).alias("exchange"),
                 iso_utc_text(F.col("fetched_at")).alias("ts_iso"),
                 element_open_ms(e).alias("timestamp_ms"),
                 *[parse_number(F.get(e, i)).alias(n) for n, i in
                   [("open", 1), ("high", 2), ("low", 3), ("close", 4), ("volume", 5)]])
    prices = [F.col(c) for c in ["open", "high", "low", "close", "volume"]]
    return t.withColumn("key", F.col("symbol")).withColumn(
        "value", tick_json(F.col("symbol"), F.col("exchange"), F.col("ts_iso"),
                           F.col("timestamp_ms"), prices))
