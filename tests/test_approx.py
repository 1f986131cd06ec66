import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.plans import approx as PA
from candlewick.plans import features as PF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_top_symbols_bounds(spark, folder):
    k = 10
    syms = [r.symbol for r in spark.read.parquet(f"{folder}/predictions.parquet").select("symbol").collect()
            if r.symbol is not None]
    n = len(syms)
    true = Counter(syms)
    got = PA.approx_top_symbols(spark, folder, k).orderBy("rank").collect()
    assert len(got) <= k
    for r in got:
        assert abs(r.est_count - true[r.symbol]) <= 0.001 * n
    shown = {r.symbol for r in got}
    for s, c in true.items():
        if c > n / k + 0.001 * n:
            assert s in shown
    ranks = [(-r.est_count, r.symbol) for r in got]
    assert ranks == sorted(ranks) and [r.rank for r in got] == list(range(1, len(got) + 1))


def test_return_quantiles_rank_bounds(spark, folder):
    rets = {}
    for r in PF.rolling_indicators(spark, folder).where(F.col("returns").isNotNull()).collect():
        rets.setdefault(r.symbol, []).append(r.returns)
    got = PA.approx_return_quantiles(spark, folder).collect()
    assert len(got) == len(rets) * len(PA.QUANTILES)
    for r in got:
        values = sorted(rets[r.symbol])
        n = len(values)
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_distinct_symbols_per_hour(spark, folder):
    exact = (spark.read.parquet(f"{folder}/predictions.parquet")
             .where(F.col("ingest_ts").isNotNull() & F.col("symbol").isNotNull())
             .groupBy(F.date_trunc("hour", "ingest_ts").alias("b"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("d")).collect())
    exact = {r.b: r for r in exact}
    got = PA.approx_symbols_per_bucket(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.bucket_start]
        assert r.rows == e.rows
        assert abs(r.distinct_symbols - e.d) <= 0.05 * e.d
