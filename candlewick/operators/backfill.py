"""Planning and running a distributed history backfill.

The crawler pages through the candle API per symbol: a page returns up to ``limit`` candles
at or after the cursor, the next cursor is the last open time + 1, and a short (or empty)
page ends the crawl. Here a symbol's requested range is cut into slices of one page each,
so slices are independent requests that many tasks can fetch in parallel, and a failed slice
is reported as a row instead of stopping the other symbols.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import interval_ms, parse_number, whole_candle
from candlewick.functions.symbols import api_symbol, canonical_symbol, file_prefix, strip_blanks
from candlewick.operators.sequence import dense_position
from candlewick.session import ship_package
from candlewick.sources.kline_pages import element_open_ms, with_usable

DAY_MS = 86_400_000


def symbol_items(settings: DataFrame, markets: DataFrame) -> DataFrame:
    """Split each setting's comma-separated symbol list into numbered items (empty items
    count in the numbering but give no row) with canonical, API and file-name forms and
    whether the canonical form is a listed market. The market list is small and fixed, so
    it is broadcast."""
    items = settings.select("settings_id", F.posexplode(F.split(F.col("symbols"), ",", -1))
                            .alias("_i", "raw"))
    items = items.where(strip_blanks(F.col("raw")) != "")
    canon = canonical_symbol(F.col("raw"))
    listed = markets.select(F.col("symbol").alias("_listed")).distinct()
    out = items.withColumn("canonical", canon).join(
        F.broadcast(listed), F.col("canonical") == F.col("_listed"), "left")
    return out.select(
        "settings_id", (F.col("_i") + 1).cast("int").alias("item_no"), "raw", "canonical",
        api_symbol(F.col("canonical")).alias("api_symbol"),
        file_prefix(F.col("canonical")).alias("file_prefix"),
        F.col("_listed").isNotNull().alias("listed"))


def plan_slices(settings: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per (setting, listed symbol, slice): slices of ``page_limit`` candles that
    tile [start_ms, end_ms) without overlap. Settings without a valid range are skipped."""
    ranged = settings.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()
                            & (F.col("end_ms") > F.col("start_ms")))
    width = (F.col("page_limit").cast("bigint") * interval_ms(F.col("interval")))
    ranged = ranged.withColumn("_w", width).where(F.col("_w") > 0)
    symbols = symbol_items(ranged, markets).where("listed") \
        .select("settings_id", F.col("canonical").alias("symbol")).distinct()
    n = F.ceil((F.col("end_ms") - F.col("start_ms")) / F.col("_w")).cast("int")
    per = ranged.join(symbols, "settings_id").select(
        "settings_id", "symbol", "interval", "start_ms", "end_ms", "_w",
        F.explode(F.sequence(F.lit(0), n - 1)).alias("slice_no"))
    start = F.col("start_ms") + F.col("slice_no").cast("bigint") * F.col("_w")
    return per.select(
        "settings_id", "symbol", "interval", F.col("slice_no").cast("int").alias("slice_no"),
        start.alias("slice_start"),
        F.least(start + F.col("_w"), F.col("end_ms")).alias("slice_end"))


def simulate_paging(open_times: DataFrame, start_ms: int, end_ms: int,
                    limit: int = 1000) -> DataFrame:
    """Every page the cursor-paging crawler would fetch from an API that serves the given
    (symbol, interval, open_ms) rows, over [start_ms, end_ms).

    Page p holds the candles ranked p*limit .. (p+1)*limit-1 among the series' distinct open
    times in range; its cursor is start_ms for page 0, else the previous page's last open
    time + 1; paging stops after the first page with fewer than ``limit`` candles (an empty
    page when the count is a multiple of ``limit``). Series are ranked with ``dense_position``
    so no series sits in one task; the per-page table is ``limit`` times smaller than the data.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    keys = ["symbol", "interval"]
    series = open_times.select(*keys).distinct()
    inrange = open_times.where((F.col("open_ms") >= start_ms) & (F.col("open_ms") < end_ms)) \
        .select(*keys, "open_ms").distinct()
    pos = dense_position(inrange, keys, ["open_ms"], F.floor(F.col("open_ms") / F.lit(DAY_MS)))
    pages = pos.groupBy(*keys, (F.floor(F.col("pos") / limit)).cast("int").alias("page_no")) \
        .agg(F.count(F.lit(1)).cast("int").alias("n_candles"),
             F.min("open_ms").alias("first_open_ms"), F.max("open_ms").alias("last_open_ms"))
    w = Window.partitionBy(*keys).orderBy("page_no")
    full = pages.withColumn(
        "cursor_ms", F.coalesce(F.lag("last_open_ms").over(w) + 1, F.lit(start_ms).cast("bigint")))
    totals = pages.groupBy(*keys).agg(F.sum("n_candles").cast("bigint").alias("_n"),
                                      F.max("last_open_ms").alias("_last"))
    tail = series.join(totals, keys, "left").where(
        F.coalesce(F.col("_n"), F.lit(0)) % limit == 0)
    tail = tail.select(
        *keys, (F.coalesce(F.col("_n"), F.lit(0)) / limit).cast("int").alias("page_no"),
        F.coalesce(F.col("_last") + 1, F.lit(start_ms).cast("bigint")).alias("cursor_ms"),
        F.lit(0).alias("n_candles"), F.lit(None).cast("bigint").alias("first_open_ms"),
        F.lit(None).cast("bigint").alias("last_open_ms"))
    cols = [*keys, "page_no", "cursor_ms", "n_candles", "first_open_ms", "last_open_ms"]
    return full.select(*cols).unionByName(tail.select(*cols))


PAGE_SCHEMA = ("settings_id bigint, symbol string, interval string, slice_no int, page_no int, "
               "start_time bigint, page_limit int, status int, body string, error string")

# One request: (symbol, interval, start_ms, end_ms, limit) -> (HTTP status, body).
Fetch = Callable[[str, str, int, int, int], tuple[int, str | None]]


def crawl_slice(fetch: Fetch, symbol: str, interval: str, start: int, end: int,
                limit: int = 1000, pause_seconds: float = 0.0) -> Iterator[tuple]:
    """Cursor paging over one slice: (page_no, cursor, status, body, error) of each request.

    Pages from ``start`` until a short page, an empty page, a non-200 status or ``end``; the
    next cursor is the last open time + 1. ``pause_seconds`` throttles requests. An exception
    ends the slice with one row carrying ``error`` instead of failing the task, and so does a
    page that does not move the cursor forward.
    """
    cursor, page = int(start), 0
    try:
        while cursor < int(end):
            if page and pause_seconds:
                time.sleep(pause_seconds)
            status, body = fetch(symbol, interval, cursor, int(end), limit)
            yield (page, cursor, status, body, None)
            if status != 200:
                return
            rows = json.loads(body) if body else []
            if not rows or len(rows) < limit:
                return
            page += 1
            if int(rows[-1][0]) < cursor:
                raise ValueError(f"the page at {cursor} does not move the cursor")
            cursor = int(rows[-1][0]) + 1
    except Exception as exc:  # one failed slice is reported, the rest go on
        yield (page, cursor, None, None, f"{type(exc).__name__}: {exc}")


def crawl_slices(slices: DataFrame, connect: Callable[[object], Fetch], max_parallel: int | None = 8,
                 pause_seconds: float = 0.0) -> DataFrame:
    """Run the cursor crawl for every slice (columns of ``plan_slices``) on the executors.

    ``connect(slice)`` gives the function that performs the requests of a slice: a throttled HTTP
    client, or ``recorded_api``. A failure of one slice is returned as a row with ``error`` and
    does not stop the others. ``max_parallel`` bounds concurrent requests (the number of tasks);
    None sets no bound. Output rows are raw pages, in the layout of the stored API responses,
    ready for ``kline_pages.decode_pages``.
    """
    columns = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for s in pdf.itertuples(index=False):
                pages = crawl_slice(connect(s), s.symbol, s.interval, s.slice_start, s.slice_end,
                                    int(s.page_limit), pause_seconds)
                while some := list(islice(pages, 50)):     # page bodies are long
                    yield pd.DataFrame([(s.settings_id, s.symbol, s.interval, s.slice_no, number, cursor,
                                         s.page_limit, *answer) for number, cursor, *answer in some], columns=columns)

    ship_package(slices.sparkSession)
    if max_parallel is not None:
        slices = slices.repartition(max_parallel, "symbol", "slice_no")
    return slices.mapInPandas(run, PAGE_SCHEMA)


def _ranked(element: Column) -> Column:
    """A candle of a response after what decides between several of the same open time."""
    values = dict(zip(["open", "high", "low", "close", "volume"], [parse_number(F.get(element, i)) for i in range(1, 6)]))
    return F.struct(whole_candle(**values).alias("whole"), *[values[c].alias(c) for c in ("close", "volume", "open", "high", "low")],
                    F.to_json(element).alias("json"))


def with_recorded_answers(slices: DataFrame, days: DataFrame, pages: DataFrame) -> DataFrame:
    """``slices`` with what the API is known to answer in their span, for ``recorded_api``.

    ``days`` holds one response per (symbol, interval, day_ms), ``pages`` other stored responses.
    Candles of all usable responses count, one per open time: a whole one if there is any, then that
    with the greatest close, volume, open, high and low. A day whose response is not usable
    fails every request that reaches into it, with its status (the smallest, if it has several).
    Slices and answers meet by series and day, so a slice gets its own days only.
    """
    columns = ["symbol", "interval", "day_ms", "status", "body"]
    stored = days.select(*columns).unionByName(
        pages.select(*columns[:2], F.lit(None).cast("bigint").alias("day_ms"), *columns[3:]))
    none = F.lit(None)
    answers = F.when(F.col("usable"), F.transform("_elements", lambda e: F.struct(
        element_open_ms(e).alias("open_ms"), _ranked(e).alias("candle"), none.cast("int").alias("failure")))) \
        .when(F.col("day_ms").isNotNull(), F.array(F.struct(
            none.cast("bigint").alias("open_ms"), none.alias("candle"), F.col("status").alias("failure"))))
    known = with_usable(stored).select("symbol", "interval", "day_ms", F.inline(answers)) \
        .where(F.col("open_ms").isNotNull() | F.col("failure").isNotNull())
    known = known.groupBy("symbol", "interval", F.floor(F.coalesce("open_ms", "day_ms") / DAY_MS).alias("_day"), "open_ms") \
        .agg(F.max("candle")["json"].alias("candle"), F.min("failure").alias("failure"))
    span = slices.withColumn("_day", F.explode(F.sequence(
        F.floor(F.col("slice_start") / DAY_MS), F.floor((F.col("slice_end") - 1) / DAY_MS))))
    inside = (F.col("open_ms") >= F.col("slice_start")) & (F.col("open_ms") < F.col("slice_end"))
    return span.join(known, ["symbol", "interval", "_day"], "left").groupBy(*slices.columns).agg(
        F.sort_array(F.collect_list(F.when(inside, F.struct("open_ms", "candle")))).alias("candles"),
        F.sort_array(F.collect_list(F.when(F.col("failure").isNotNull(), F.struct(
            (F.col("_day") * DAY_MS).alias("day_ms"), "failure")))).alias("failures"))


def recorded_api(asked) -> Fetch:
    """The requests of one slice of ``with_recorded_answers``, answered as the API would: the first
    ``limit`` candles of the span in order, or the status of the first failing day in it."""
    times = [c["open_ms"] for c in asked.candles]

    def fetch(symbol: str, interval: str, start: int, end: int, limit: int) -> tuple[int, str | None]:
        for failure in asked.failures:
            if failure["day_ms"] < end and failure["day_ms"] + DAY_MS > start:
                return failure["failure"], None
        first, last = bisect_left(times, start), bisect_left(times, end)
        return 200, f"[{','.join(c['candle'] for c in asked.candles[first:min(last, first + limit)])}]"

    return fetch


def faulty_ranges(faults: DataFrame, page_limit: int = 1000) -> DataFrame:
    """Request slices (as in ``plan_slices``) that cover the candles of ``faults`` (symbol, interval, open_ms)
    and nothing else: one per run of neighbouring candles, cut at the end of each day, so that a request
    that fails spoils one day at most. ``slice_no`` counts a series' candles since 1970."""
    place = F.floor(F.col("open_ms") / interval_ms(F.col("interval")))
    day = Window.partitionBy("symbol", "interval", F.floor(F.col("open_ms") / DAY_MS)).orderBy("open_ms")
    runs = faults.withColumn("_run", place - F.row_number().over(day)).groupBy(
        "symbol", "interval", F.floor(F.col("open_ms") / DAY_MS).alias("_day"), "_run").agg(
        F.min("open_ms").alias("slice_start"), (F.max("open_ms") + F.first(interval_ms(F.col("interval")))).alias("slice_end"))
    return runs.select(F.lit(0).cast("bigint").alias("settings_id"), "symbol", "interval",
                       (F.col("slice_start") / interval_ms(F.col("interval"))).cast("int").alias("slice_no"),
                       "slice_start", "slice_end", F.lit(page_limit).alias("page_limit"))
