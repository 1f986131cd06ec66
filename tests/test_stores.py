"""Document store, packed tables, paper trades and feature drift."""

import collections
import json
import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.drift import distribution_distance
from candlewick.plans import evaluation as PE
from candlewick.plans import features as PF
from candlewick.plans import streams as PS
from candlewick.sources.packed import data_files, pack, read_packed
from candlewick.streaming import jobs as J
from tests.oracle import compare_with_sql


def _plain(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_read_back(spark, data_root, tmp_path, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/predictions.parquet")
    fields = ["ingest_ts", "timestamp_ms", "symbol", "exchange", "open", "high", "low", "close", "volume", "prediction"]
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "predictions.parquet"))
    for _ in range(2):          # a restart writes nothing again
        got = PS.index_prediction_documents(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    want = [(r.doc_id, *(None if isinstance(v, float) and not math.isfinite(v) else v for v in r[1:]))
            for r in rows.select("doc_id", *fields).collect()]
    assert collections.Counter(map(tuple, got.select("doc_id", *fields).collect())) == collections.Counter(want)
    names = {"@timestamp", *fields[1:]}
    assert all(set(json.loads(r.document)) == names for r in got.collect())


def test_repeated_batch_replaces_its_documents(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/predictions.parquet")
    rows.write.parquet(str(tmp_path / "in"))
    for checkpoint in "ab":     # a lost checkpoint sends the first batch again
        J.document_stream(J.read_folder(spark, str(tmp_path / "in")), str(tmp_path / "store"), str(tmp_path / checkpoint),
                          available_now=True).awaitTermination()
    assert J.read_documents(spark, str(tmp_path / "store")).count() == rows.count()


def _add(rows, path, files):
    rows.withColumn("ingest_date", F.to_date("ingest_ts")).repartition(files).write.mode("append").partitionBy("ingest_date").parquet(path)


@pytest.mark.parametrize("target", [1 << 27, 20_000])
def test_packing_keeps_every_row(spark, data_root, tmp_path, target, monkeypatch):
    path = str(tmp_path / "predictions")
    rows = spark.read.parquet(f"{data_root}/odd/predictions.parquet")
    _add(rows, path, 5)

    def check(expected):
        got = read_packed(spark, path)
        assert collections.Counter(map(_plain, got.select(*rows.columns).collect())) == expected
        assert got.where("NOT ingest_date <=> to_date(ingest_ts)").count() == 0

    once = collections.Counter(map(_plain, rows.collect()))
    check(once)
    report = pack(spark, path, target).collect()
    check(once)
    assert sum(r.rows for r in report) == rows.count() and any(r.ingest_date is None for r in report)
    assert all(r.files_after <= r.files_before for r in report) and any(r.files_after < r.files_before for r in report)
    assert target < 1 << 20 or all(r.files_after == 1 for r in report)
    files = {r.path for r in data_files(spark, path).collect()}
    again = pack(spark, path, target).collect()         # nothing left to merge
    assert {r.path for r in data_files(spark, path).collect()} == files
    assert all(r.files_before == r.files_after for r in again)
    _add(rows, path, 12)                                # the stream goes on
    twice = collections.Counter({k: 2 * n for k, n in once.items()})
    check(twice)
    with monkeypatch.context() as m:                    # a run that fails before its list is complete
        m.setattr("candlewick.sources.packed._listed", lambda s, p, real=data_files.__globals__["_listed"]:
                  real(s, p) if "_packs" not in p else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pack(spark, path, target)
    check(twice)
    pack(spark, path, target)
    check(twice)


@pytest.mark.parametrize("folder,block_rows", [("sf0.01", 50_000), ("sf0.01", 7), ("odd", 100)])
def test_paper_trades(spark, data_root, folder, block_rows):
    d = f"{data_root}/{folder}"
    compare_with_sql(PE.paper_trade_predictions(spark, d, block_rows), d, "paper_trade_predictions", rel=1e-7)


def _distance(a, b):
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_feature_distance(spark):
    """Made-up samples with ties, repeats and unusable values."""
    nan, inf = float("nan"), float("inf")
    train = [("A", [0.1, 0.2, 0.2, 0.5, None, nan]), ("B", [1.0]), ("a", [3.0] * 40), ("C", [inf, None])]
    live = [("A", [0.2, 0.3, 0.5, 0.5, 0.9, -inf]), ("B", [2.0]), ("a", [3.0, 3.00000000001]), ("C", [1.0]), ("D", [1.0])]

    def rows(side, repeat=1):
        return spark.createDataFrame([(s, x, None) for s, xs in side for x in xs] * repeat, "symbol string, f double, g double")

    def distances(a, b):
        return {r.symbol: (r.n_train, r.n_live, r.distance) for r in
                distribution_distance(a, b, ["f", "g"], DataFrame.persist).collect()}
    good = {s: [[round(x, 10) for x in xs if x is not None and math.isfinite(x)] for xs in (a, dict(live)[s])] for s, a in train}
    want = {s: (len(a), len(b), pytest.approx(_distance(a, b))) for s, (a, b) in good.items() if a and b}
    assert distances(rows(train), rows(live)) == want
    assert {s: d for s, (_, _, d) in distances(rows(live, 3), rows(train)).items()} == {s: d for s, (_, _, d) in want.items()}


def test_feature_drift(spark, sf_mid):
    rows = PF.feature_drift(spark, sf_mid).collect()
    assert len(rows) > 4 and {r.feature for r in rows} <= {"returns", "ma_5", "ma_20", "volatility"}
    assert all(0 <= r.distance <= 1 and r.n_train and r.n_live for r in rows)
