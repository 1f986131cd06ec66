import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from candlewick.operators import backfill as B
from candlewick.plans import crawl as PC
from candlewick.plans import features as PF
from candlewick.plans import ingest as PI
from candlewick.sources import history_files as HF
from candlewick.sources import kline_pages as KP

SQL_CHECKED = {
    "history_file_validation": PI.history_file_validation,
    "kline_quality_violations": PI.kline_quality_violations,
    "history_coverage": PI.history_coverage,
    "history_gaps": PI.history_gaps,
    "merge_history_klines": PI.merge_history_klines,
    "overwrite_history_partitions": PI.overwrite_history_partitions,
    "crawl_history_backfill": PC.crawl_history_backfill,
    "kline_page_quarantine": PC.kline_page_quarantine,
    "crawl_load_summary": PC.crawl_load_summary,
    "crawl_cursor_check": PC.crawl_cursor_check,
    "symbol_forms": PC.symbol_forms,
    "backfill_slices": PC.backfill_slices,
    "backfill_klines_paged": PC.backfill_klines_paged,
    "resample_candles": PF.resample_candles,
    "candle_features": PF.candle_features,
    "direction_labels": PF.direction_labels,
    "label_balance": PF.label_balance,
}


def brute_force_load(rows):
    """Straightforward per-file Python reading of the landed lines, for comparison."""
    import datetime as dt
    import re
    files = {}
    for r in rows:
        if "/" in r.file_name or not r.file_name.endswith(".csv"):
            continue
        files.setdefault((r.dir, r.file_name), []).append((r.line_no, r.line))
    out = []
    num = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    for (d, f), lines in files.items():
        lines.sort()
        text = {n: (t[:-1] if t.endswith("\r") else t) for n, t in lines}
        header = text.get(1)
        if header is None:
            continue
        header = header.lstrip("﻿")
        names = ["timestamp" if h.strip() == "open_time" else h.strip() for h in header.split(",")]
        if any(c not in names for c in HF.REQUIRED):
            continue
        for n, t in sorted(text.items()):
            if n == 1:
                continue
            fields = next(csv.reader(io.StringIO(t))) if t else [""]
            if len(fields) != len(names):
                continue
            rec = dict(zip(names, fields))
            sym = rec.get("symbol") or f.split("_")[0]
            ts = rec["timestamp"].strip()
            if re.fullmatch(r"[0-9]+", ts):
                ms = int(ts)
            else:
                try:
                    v = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
                    if v.tzinfo is None:
                        v = v.replace(tzinfo=dt.timezone.utc)
                    ms = int(v.timestamp() * 1000)
                    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", ts):
                        ms = None
                except ValueError:
                    ms = None
            vals = [float(rec[c].strip()) if num.match(rec[c].strip()) else None
                    for c in ["open", "high", "low", "close", "volume"]]
            out.append((d, f, n, sym, ms, *vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_history_files_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in PI.load_history_files(spark, d).collect())
    want = sorted(brute_force_load(spark.read.parquet(f"{d}/csv_lines.parquet").collect()))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:4] == b[:4] and a[4] == b[4], (a, b)
        for x, y in zip(a[5:], b[5:]):
            assert (x is None and y is None) or x == pytest.approx(y)


def lines(spark, files):
    rows = [(d, f, i + 1, t) for (d, f), ts in files.items() for i, t in enumerate(ts)]
    return spark.createDataFrame(rows, "dir string, file_name string, line_no bigint, line string")


def test_dirty_csv_folder(spark):
    full = "open_time,open,high,low,close,volume,close_time,quote_asset_volume,num_trades,taker_buy_base,taker_buy_quote,ignore,symbol"
    files = {
        ("d", "BTC_USDT_1m.csv"): ["﻿" + full + "\r", "2024-01-01 00:00:00,1,2,0.5,1.5,10,x,1,1,1,1,0,BTC/USDT\r"],
        ("d", "ETH_USDT_1m.csv"): ["timestamp,open,high,low,close,volume", "1704067200000,1,2,0.5,\"1.5\",1e1"],
        ("d", "SOL_USDT_1m.csv"): ["symbol,timestamp,close,open,low,high,volume", ",2024-01-01T00:00:00Z,3,1,0.5,4,nan"],
        ("d", "XRP_USDT_1m.csv"): ["timestamp,open,high,low,close", "1704067200000,1,2,0.5,1.5"],
        ("d", "ADA_USDT_1m.csv"): ["timestamp,open,high,low,close,volume"],
        ("d", "notes.txt"): ["hello"],
        ("d", "archive/BTC_USDT_1m.csv"): [full, "2024-01-01 00:00:00,1,2,0.5,1.5,10,x,1,1,1,1,0,BTC/USDT"],
    }
    df = lines(spark, files)
    val = {r.file_name: r for r in HF.validate_files(df).collect()}
    assert set(val) == {"BTC_USDT_1m.csv", "ETH_USDT_1m.csv", "SOL_USDT_1m.csv", "XRP_USDT_1m.csv", "ADA_USDT_1m.csv"}
    assert val["XRP_USDT_1m.csv"].missing == ["volume"] and not val["XRP_USDT_1m.csv"].accepted
    assert val["ADA_USDT_1m.csv"].accepted and val["ADA_USDT_1m.csv"].data_lines == 0
    rows = {r.file_name: r for r in HF.load_files(df).collect()}
    assert set(rows) == {"BTC_USDT_1m.csv", "ETH_USDT_1m.csv", "SOL_USDT_1m.csv"}
    assert rows["BTC_USDT_1m.csv"].symbol == "BTC/USDT" and rows["BTC_USDT_1m.csv"].timestamp_ms == 1704067200000
    assert rows["ETH_USDT_1m.csv"].symbol == "ETH" and rows["ETH_USDT_1m.csv"].close == 1.5
    assert rows["ETH_USDT_1m.csv"].volume == 10.0
    sol = rows["SOL_USDT_1m.csv"]
    assert (sol.symbol, sol.open, sol.high, sol.close, sol.volume) == ("SOL", 1.0, 4.0, 3.0, None)


def test_no_accepted_file_is_an_error(spark, tmp_path):
    df = lines(spark, {("d", "X_1m.csv"): ["timestamp,open"]})
    path = str(tmp_path / "csv_lines.parquet")
    df.write.parquet(path)
    folder = str(tmp_path)
    with pytest.raises(ValueError):
        PI.load_history_files(spark, folder)


def test_union_row_count_law(spark, sf_mid):
    u = PI.union_candle_sources(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/klines.parquet").count() \
        + PC.crawl_history_backfill(spark, sf_mid).count() + PI.load_history_files(spark, sf_mid).count()
    assert u.count() == n
    files = u.where(F.col("source") == "files").select("interval").distinct().collect()
    assert all(r.interval in ("1m", "5m", "1h", "1d") for r in files)


def test_merge_is_idempotent(spark, sf_mid, tmp_path):
    from candlewick.operators import history as H
    from candlewick.sources import kline_pages as KP
    k = spark.read.parquet(f"{sf_mid}/klines.parquet")
    new = KP.decode_pages(spark.read.parquet(f"{sf_mid}/kline_pages.parquet"))
    once = H.merge_history(k, new)
    twice = H.merge_history(once, new)
    def norm(rows):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)
    assert norm(once.collect()) == norm(twice.collect())


def test_paging_laws(spark, sf_mid):
    pages = PC.backfill_klines_paged(spark, sf_mid, limit=50).collect()
    by_series = {}
    for p in pages:
        by_series.setdefault((p.symbol, p.interval), []).append(p)
    k = spark.read.parquet(f"{sf_mid}/klines.parquet")
    distinct = {(r.symbol, r.interval): r.n for r in
                k.groupBy("symbol", "interval").agg(F.count_distinct("open_time").alias("n")).collect()}
    for key, ps in by_series.items():
        ps.sort(key=lambda p: p.page_no)
        assert [p.page_no for p in ps] == list(range(len(ps)))
        assert sum(p.n_candles for p in ps) == distinct[key]
        assert all(p.n_candles == 50 for p in ps[:-1]) and ps[-1].n_candles < 50
        for a, b in zip(ps, ps[1:]):
            assert b.cursor_ms == a.last_open_ms + 1


SLICES = "settings_id bigint, symbol string, interval string, slice_no int, slice_start bigint, slice_end bigint, page_limit int"


def test_crawl_slices_over_http(spark):
    """A made-up API serving 7 one-minute candles; one symbol always fails."""
    def fetch(symbol, interval, start, end, limit):
        if symbol == "BAD":
            raise ConnectionError("refused")
        times = [t for t in range(0, 7 * 60000, 60000) if start <= t < end][:limit]
        return 200, json.dumps([[t, "1", "2", "0.5", "1.5", "3", t + 59999, "1", 1, "1", "1", "0"] for t in times])

    slices = spark.createDataFrame([(1, "OK", "1m", 0, 0, 4 * 60000, 3), (1, "OK", "1m", 1, 4 * 60000, 10 ** 9, 3),
                                    (1, "BAD", "1m", 0, 0, 10 ** 9, 3)], SLICES)
    pages = B.crawl_slices(slices, lambda _: fetch, max_parallel=2)
    found = pages.collect()
    assert sorted((p.slice_no, p.page_no, len(json.loads(p.body))) for p in found if p.symbol == "OK") == \
        [(0, 0, 3), (0, 1, 1), (1, 0, 3), (1, 1, 0)]  # a full last page is followed by an empty one
    bad = [p for p in found if p.symbol == "BAD"]
    assert len(bad) == 1 and bad[0].error.startswith("ConnectionError")
    assert KP.decode_pages(pages.selectExpr("*", "1L AS page_id", "now() AS fetched_at")).count() == 7


def _requests(slices, days, pages):
    """Every request of the crawl, from the rules alone."""
    day, usable, candles, failing = 86_400_000, [], {}, {}
    for r in [*days, *pages]:
        try:
            body = json.loads(r.body)
            ok = r.status == 200 and isinstance(body, list) and all(isinstance(e, list) for e in body)
        except (TypeError, ValueError):
            ok = False
        if ok:
            candles.setdefault((r.symbol, r.interval), set()).update(int(e[0]) for e in body)
        elif "day_ms" in r:
            failing.setdefault((r.symbol, r.interval), []).append((r.day_ms // day * day, r.status))
    for s in slices:
        cursor, page, key = s.slice_start, 0, (s.symbol, s.interval)
        while cursor < s.slice_end:
            bad = sorted(f for f in failing.get(key, []) if f[0] < s.slice_end and f[0] + day > cursor)
            found = [] if bad else sorted(t for t in candles.get(key, ()) if cursor <= t < s.slice_end)[:s.page_limit]
            yield (s.settings_id, s.symbol, s.interval, s.slice_no, page, cursor, bool(bad), bad[0][1] if bad else 200,
                   len(found), min(found, default=None), max(found, default=None))
            if len(found) < s.page_limit:
                break
            cursor, page = found[-1] + 1, page + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_of_recorded_slices(spark, data_root, tmp_path, folder):
    d, out = f"{data_root}/{folder}", str(tmp_path / "history")
    got = PC.crawl_slices_run(spark, d, output=out)
    limits = spark.read.parquet(f"{d}/crawl_settings.parquet").select("settings_id", "page_limit")
    want = list(_requests(PC.backfill_slices(spark, d).join(limits, "settings_id").collect(),
                          *(spark.read.parquet(f"{d}/{t}.parquet").collect() for t in ("api_days", "kline_pages"))))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert any(r[6] for r in want) and any(r[8] for r in want)
    history = spark.read.parquet(out)
    assert history.count() == history.select("symbol", "interval", "open_time").distinct().count() > 0
    before = history.count()
    PC.crawl_slices_run(spark, d, output=out)           # a second crawl adds nothing
    assert spark.read.parquet(out).count() == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gaps_brute_force(spark, data_root, folder):
    from candlewick.functions.columns import INTERVAL_MS
    from candlewick.operators import history as H
    d = f"{data_root}/{folder}"
    k = spark.read.parquet(f"{d}/klines.parquet")
    series = {}
    for r in k.where(F.col("interval").isin(*INTERVAL_MS)).select(
            "symbol", "interval", F.unix_millis("open_time").alias("t")).distinct().collect():
        series.setdefault((r.symbol, r.interval), []).append(r.t)
    want = []
    for (s, i), ts in series.items():
        ts.sort()
        step = INTERVAL_MS[i]
        for a, b in zip(ts, ts[1:]):
            if b - a > step:
                want.append((s, i, a + step, b - step, (b - a) // step - 1))
    got = [(r.symbol, r.interval, r.s, r.e, r.missing_candles) for r in
           H.gaps(k, block_rows=37).select("symbol", "interval", F.unix_millis("gap_start").alias("s"),
                                           F.unix_millis("gap_end").alias("e"), "missing_candles").collect()]
    assert sorted(got) == sorted(want)
    total = {(r.symbol, r.interval): r.missing for r in PI.history_coverage(spark, d).collect()}
    per = {}
    for s, i, _, _, n in want:
        per[(s, i)] = per.get((s, i), 0) + n
    aligned = all(t % INTERVAL_MS[i] == 0 for (s, i), ts in series.items() for t in ts)
    if aligned:
        assert all(per.get(key, 0) == total[key] for key in total)
