import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import rolling as R


def ramp(spark, n=30, symbol="BTC", start=0, step=1.0, const=None):
    rows = [(symbol, start + i * 60000, 1.0, 2.0, 0.5, (const if const is not None else step * (i + 1)), 1.0)
            for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, timestamp_ms bigint, open double, high double, "
                                       "low double, close double, volume double")


def test_ramp_features_and_labels(spark):
    feats = R.candle_features(ramp(spark)).orderBy("timestamp_ms").collect()
    assert len(feats) == 11
    first = feats[0]
    assert first.close == 20
    assert first.returns == pytest.approx(0.052632, abs=1e-6)
    assert first.ma_5 == pytest.approx(18)
    assert first.ma_20 == pytest.approx(10.5)
    assert first.volatility == pytest.approx(0.015749, abs=1e-6)
    labels = R.direction_labels(R.candle_features(ramp(spark))).collect()
    assert len(labels) == 6 and all(r.target == 1 for r in labels)


def test_constant_close(spark):
    labels = R.direction_labels(R.candle_features(ramp(spark, const=5.0))).collect()
    assert labels and all(r.target == 0 and r.returns == 0 and r.volatility == 0 for r in labels)


def test_other_symbol_does_not_change_features(spark):
    one = R.rolling_indicators(ramp(spark)).collect()
    both = R.rolling_indicators(ramp(spark).unionByName(ramp(spark, symbol="ETH", step=3.0)))
    assert sorted(one) == sorted(both.where(F.col("symbol") == "BTC").collect())


def test_blocks_give_same_result(spark, sf_mid):
    cand = C.canonical_candles(spark.read.parquet(f"{sf_mid}/klines.parquet"))
    big = R.direction_labels(R.candle_features(cand)).collect()
    small = R.direction_labels(R.candle_features(cand, block_rows=23), block_rows=23).collect()
    assert sorted(big) == sorted(small)
    roll_big = R.rolling_indicators(cand).collect()
    roll_small = R.rolling_indicators(cand, block_rows=20).collect()
    assert sorted(roll_big) == sorted(roll_small)


def test_null_close_forward_fill_across_blocks(spark):
    rows = [("S", i * 60000, 1.0, 1.0, 1.0, (None if 3 <= i < 30 else float(i + 1)), 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, timestamp_ms bigint, open double, high double, "
                                     "low double, close double, volume double")
    a = sorted(R.rolling_indicators(df).collect())
    b = sorted(R.rolling_indicators(df, block_rows=20).collect())
    assert a == b
    by_ts = {r.timestamp_ms: r for r in a}
    assert by_ts[30 * 60000].returns == pytest.approx(31 / 3 - 1)
    assert by_ts[10 * 60000].returns == 0


def test_fused_labels_equal_two_step_labels(spark, sf_mid):
    cand = C.canonical_candles(spark.read.parquet(f"{sf_mid}/klines.parquet"))
    two_step = R.direction_labels(R.candle_features(cand)).collect()
    for block in (50_000, 23, 31):
        fused = R.labels_from_candles(cand, block_rows=block).collect()
        assert sorted(fused) == sorted(two_step)
