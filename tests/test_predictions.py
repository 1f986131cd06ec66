import datetime as dt

import pytest

from candlewick.operators import dashboard as D
from candlewick.operators import grading as G
from candlewick.plans import dashboard as PD
from candlewick.plans import evaluation as PE

SQL_CHECKED = {
    "predictions_in_range": PD.predictions_in_range,
    "dashboard_counts": PD.dashboard_counts,
    "dashboard_timeseries": PD.dashboard_timeseries,
    "dashboard_timeseries_dense": PD.dashboard_timeseries_dense,
    "dashboard_chart_matrix": PD.dashboard_chart_matrix,
    "dashboard_top_symbols": PD.dashboard_top_symbols,
    "dashboard_latest": PD.dashboard_latest,
    "evaluable_predictions": PE.evaluable_predictions,
    "grade_predictions": PE.grade_predictions,
    "running_accuracy": PE.running_accuracy,
    "accuracy_by_symbol": PE.accuracy_by_symbol,
    "accuracy_by_hour": PE.accuracy_by_hour,
    "recent_predictions": PE.recent_predictions,
    "evaluator_poll_totals": PE.evaluator_poll_totals,
    "dedupe_predictions": PE.dedupe_predictions,
    "prediction_batch_summary": PE.prediction_batch_summary,
    "stale_predictions": PE.stale_predictions,
    "unlisted_symbols": PE.unlisted_symbols,
}


SCHEMA = ("doc_id string, ingest_ts timestamp, timestamp_ms bigint, symbol string, exchange string, "
          "open double, high double, low double, close double, volume double, prediction string, "
          "batch_id bigint")


def eight(spark):
    """The eight-prediction example: ingest_ts equals the candle time."""
    rows = [("BTC", 60000, 100.0, "UP"), ("ETH", 60000, 10.0, "DOWN"),
            ("BTC", 120000, 101.0, "UP"), ("ETH", 120000, 9.0, "UP"),
            ("BTC", 180000, 101.0, "DOWN"), ("ETH", 180000, 0.0, "DOWN"),
            ("BTC", 240000, 99.0, "UNKNOWN"), ("ETH", 240000, 8.0, "DOWN")]
    data = [(f"d{i}", dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), ms, s, "x",
             c, c, c, c, 1.0, p, 1) for i, (s, ms, c, p) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_eight_predictions_grading(spark):
    df = eight(spark)
    coded = G.running_accuracy(G.grade(df)).orderBy("total").collect()
    assert [(r.symbol, r.correct, r.correct_total, r.total) for r in coded] == [
        ("BTC", True, 1, 1), ("ETH", False, 1, 2), ("BTC", False, 1, 3), ("BTC", False, 1, 4),
        ("ETH", True, 2, 5)]
    nxt = G.running_accuracy(G.grade(df, "next_candle")).orderBy("total").collect()
    assert [(r.correct_total, r.total) for r in nxt] == [(1, 1), (2, 2), (2, 3), (3, 4), (3, 5)]


def test_eight_predictions_dashboards(spark):
    df = eight(spark)
    as_of = 240000 * 1000
    counts = [(r.prediction, r["count"]) for r in D.prediction_counts(df, as_of, 2).orderBy("rank").collect()]
    assert counts == [("DOWN", 3), ("UP", 2), ("UNKNOWN", 1)]
    ts = sorted((r.bucket_ms, r.prediction, r["count"]) for r in
                D.prediction_timeseries(df, as_of, 2).collect())
    assert ts == [(120000, "UP", 2), (180000, "DOWN", 2), (240000, "DOWN", 1), (240000, "UNKNOWN", 1)]
    assert D.timeseries_matrix(D.prediction_timeseries(df, as_of, 2)).count() == 3
    top = [(r.symbol, r["count"]) for r in D.top_symbols(df, as_of, 2).orderBy("rank").collect()]
    assert top == [("BTC", 3), ("ETH", 3)]
    latest = D.latest_per_symbol(df, 1).collect()
    assert len(latest) == 1 and latest[0].symbol == "BTC" and latest[0].close == 99.0


def test_grading_horizon_and_blocks(spark, sf_mid):
    preds = spark.read.parquet(f"{sf_mid}/predictions.parquet")
    for mode in G.MODES:
        for horizon in (1, 3):
            a = G.grade_predictions(preds, mode, horizon).collect()
            b = G.grade_predictions(preds, mode, horizon, block_rows=7).collect()
            assert sorted(a) == sorted(b)
    g = G.grade_predictions(preds, "as_coded", 2).count()
    per_symbol = G.evaluable(preds).groupBy("symbol").count().collect()
    assert g == sum(max(r["count"] - 2, 0) for r in per_symbol)


def test_format_quotes(spark):
    df = spark.createDataFrame(
        [(1, None, "A", None, 1234.5, 0.000123, -2.0, 1234567.1234567, 12.345, "UP"),
         (2, dt.datetime(2024, 3, 1, 0, 0, 30, 250000), "B", "x", 2.5e-7, 1.0, None, 0.0, None, "DOWN")],
        "pos int, ingest_ts timestamp, symbol string, exchange string, open double, high double, "
        "low double, close double, volume double, prediction string")
    rows = {r.symbol: r for r in D.format_quotes(df).collect()}
    a, b = rows["A"], rows["B"]
    assert (a.time_text, a.exchange, a.open, a.high, a.low, a.close, a.volume) == (
        "", "", "1,234.5", "0.000123", "-2", "1,234,567.123457", "12.35")
    assert (b.time_text, b.open, b.low, b.volume) == ("2024-03-01T00:00:30.250000Z", "0", "0", "0")


def test_counts_minutes_bounds(spark):
    df = eight(spark)
    with pytest.raises(ValueError):
        D.prediction_counts(df, 0, 0)
    with pytest.raises(ValueError):
        D.prediction_counts(df, 0, 1441)


def test_dashboard_refresh_panels_match_single_queries(spark, sf_mid):
    out = PD.dashboard_refresh(spark, sf_mid)
    panels = {p: out.where(f"panel = '{p}'") for p in ["counts", "timeseries", "top_symbols", "latest"]}
    counts = sorted((r.rank, r.label, r["count"]) for r in panels["counts"].collect())
    assert counts == sorted((r.rank, r.prediction, r["count"]) for r in PD.dashboard_counts(spark, sf_mid).collect())
    series = sorted((r.bucket_ms, r.label, r["count"]) for r in panels["timeseries"].collect())
    assert series == sorted(tuple(r) for r in PD.dashboard_timeseries(spark, sf_mid).collect())
    top = sorted((r.rank, r.symbol, r["count"]) for r in panels["top_symbols"].collect())
    assert top == sorted(tuple(r) for r in PD.dashboard_top_symbols(spark, sf_mid).collect())
    latest = sorted((r.rank, r.symbol) for r in panels["latest"].collect())
    assert latest == sorted((r.pos, r.symbol) for r in PD.dashboard_latest(spark, sf_mid).collect())
