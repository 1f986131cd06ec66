"""Correlated markets, repaired tick messages and the repaired history, checked by brute force."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from candlewick.functions.columns import INTERVAL_MS
from candlewick.operators.trading import market_correlations
from candlewick.plans import crawl, evaluation
from tests.oracle import compare_with_sql

DAY_MS = 86_400_000
NUMBERS = ["open", "high", "low", "close", "volume"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlated_markets(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    compare_with_sql(evaluation.correlated_markets(spark, d), d, "correlated_markets", rel=1e-6)


def test_correlation_needs_common_hours_and_variation(spark):
    returns = {"A": [1, 2, 4, 3], "B": [-2, -4, -8, -6], "C": [5, 5, 5, 5], "D": [1, 2]}
    rows = [(s, h, x / 100) for s, xs in returns.items() for h, x in enumerate(xs)]
    got = market_correlations(spark.createDataFrame(rows, "symbol string, hour bigint, ret double")).collect()
    assert {(r.symbol_a, r.symbol_b): (r.hours, r.correlation and round(r.correlation, 9)) for r in got} == {
        ("A", "B"): (4, -1.0), ("A", "C"): (4, None), ("B", "C"): (4, None)}


def _tick(**changes):
    fields = {"symbol": "ARX/USDQ", "exchange": "x", "@timestamp": "2024-03-01T00:00:00Z", "timestamp_ms": 60000, **dict.fromkeys(NUMBERS, 1.5)}
    return json.dumps(fields | changes)


# Made-up messages with one fault or several: (value, the fields that a repair changes, or None if there is none).
FAULTY = [
    (_tick(close=" 2.5e1\n", more={"a": [1, "2"]}), {"close": 25.0}), (_tick(timestamp_ms="120000", open="-3"), {"timestamp_ms": 120000, "open": -3}),
    (_tick(**{"@timestamp": "yesterday"}), {"@timestamp": "2024-03-01T10:00:00.000250Z"}), (_tick(**{"@timestamp": "", "low": "7"}), {"@timestamp": "2024-03-01T10:00:00.000250Z", "low": 7}),
    (_tick(timestamp_ms="6e4"), None), (_tick(close="1e999"), None), (_tick(close="NaN"), None), (_tick(close="one"), None), (_tick(symbol=5, close="1"), None),
    (_tick(close=float("nan"), open="1"), None), ("[1]", None), ("", None), (None, None), ("{", None)]


def _whole(values):
    return all(v is not None and math.isfinite(v) for v in values) and min(values[:4]) > 0 and values[4] >= 0


def _number(text):
    return float(text) if isinstance(text, (int, float)) or re.fullmatch(r"\s*[+-]?\d+\.?\d*([eE][+-]?\d+)?\s*", text or "") else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_history(spark, data_root, tmp_path, folder):
    d, out = f"{data_root}/{folder}", str(tmp_path / "history.parquet")
    tables = {t: spark.read.parquet(f"{d}/{t}.parquet") for t in ("klines", "api_days", "kline_pages")}
    stored, offered, failed = {}, {}, set()
    for r in tables["klines"].withColumn("t", F.unix_millis("open_time")).where(F.col("interval").isin(*INTERVAL_MS)).collect():
        stored.setdefault((r.symbol, r.interval), {}).setdefault(r.t, []).append(_whole([r[c] for c in NUMBERS]))
    for name in ("api_days", "kline_pages"):
        for r in tables[name].collect():
            try:
                elements = json.loads(r.body) if r.status == 200 else None
            except (TypeError, ValueError):
                elements = None
            if isinstance(elements, list) and all(isinstance(e, list) for e in elements):
                for e in elements:
                    values = [_number(x) for x in e[1:6]]
                    if len(values) == 5 and _whole(values):
                        offered.setdefault((r.symbol, r.interval, int(e[0])), []).append(values)
            elif name == "api_days":
                failed.add((r.symbol, r.interval, r.day_ms // DAY_MS))
    want = {}
    for (symbol, interval), times in stored.items():
        step = INTERVAL_MS[interval]
        for t in range(-(-min(times) // step) * step, max(times) + 1, step):
            if not any(times.get(t, [])):
                outcome, values = "unavailable", [None] * 5
                if (symbol, interval, t // DAY_MS) in failed:
                    outcome = "failed"
                elif (symbol, interval, t) in offered:
                    outcome, values = "repaired", max(offered[symbol, interval, t], key=lambda v: (v[3], v[4], *v[:3]))
                want[symbol, interval, t] = ("damaged" if t in times else "missing", outcome, *values)
    rows = crawl.repair_history(spark, d, out).withColumn("t", F.unix_millis("open_time")).collect()
    assert len(rows) == len(want) and {(r.symbol, r.interval, r.t): (r.fault, r.outcome, *(r[c] for c in NUMBERS)) for r in rows} == want
    assert folder == "sf0.01" or any(r.outcome == "repaired" for r in rows)     # no stored response fits that history

    # A second run, over the completed history, finds nothing to repair.
    again = tmp_path / "again"
    again.mkdir()
    spark.read.schema(tables["klines"].schema).parquet(out).write.parquet(str(again / "klines.parquet"))
    for name in ("api_days", "kline_pages"):
        tables[name].write.parquet(str(again / f"{name}.parquet"))
    left = crawl.repair_history(spark, str(again)).collect()
    assert len(left) == sum(v[1] != "repaired" for v in want.values()) and all(r.outcome != "repaired" for r in left)


def test_repair_takes_the_best_candle_and_goes_on_after_a_failed_day(spark, data_root, tmp_path):
    """Made-up hourly candles of three days: the API fails on the second and holds two versions of one candle."""
    hour, tables = 3_600_000, {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("klines", "api_days", "kline_pages")}
    base = 19_800 * DAY_MS

    def save(name, rows, schema):
        made = spark.createDataFrame(rows, schema)
        tables[name].limit(0).unionByName(made, allowMissingColumns=True).write.parquet(str(tmp_path / f"{name}.parquet"))

    stored = [(dt.datetime.fromtimestamp((base + h * hour) / 1000, dt.timezone.utc), "A/B", "1h", *[1.0] * 4, -1.0 if h == 3 else 1.0)
              for h in range(72) if h not in (5, 30, 60, 61)]
    save("klines", stored, "open_time timestamp, symbol string, interval string, open double, high double, low double, close double, volume double")

    def body(*candles):
        return json.dumps([[base + h * hour, *[str(price)] * 4, volume, 0, "0", 0, "0", "0", "0"] for h, price, volume in candles])
    save("api_days", [(1, "A/B", "1h", base, 200, body((3, 2, "1"), (4, 9, "1"), (5, 2, "1"))), (2, "A/B", "1h", base + DAY_MS, 429, ""),
                      (3, "A/B", "1h", base + 2 * DAY_MS, 200, body((60, 7, "-1")))],
         "api_day_id bigint, symbol string, interval string, day_ms bigint, status int, body string")
    save("kline_pages", [(1, "A/B", "1h", 200, body((5, 3, "1"), (5, 8, "-1"), (30, 5, "1")))], "page_id bigint, symbol string, interval string, status int, body string")
    rows = crawl.repair_history(spark, str(tmp_path), str(tmp_path / "out")).withColumn("h", (F.unix_millis("open_time") - base) / hour).collect()
    assert {int(r.h): (r.fault, r.outcome, r.close) for r in rows} == {
        3: ("damaged", "repaired", 2.0), 5: ("missing", "repaired", 3.0), 30: ("missing", "failed", None),
        60: ("missing", "unavailable", None), 61: ("missing", "unavailable", None)}
    assert spark.read.parquet(str(tmp_path / "out")).where("close <> 1").count() == 2
