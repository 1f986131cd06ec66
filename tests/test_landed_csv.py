import os

from pyspark.sql import functions as F

from candlewick.operators.ticks import to_documents
from candlewick.sources import history_files as HF
from candlewick.sources.landed_csv import read_landed_csv, write_candles_csv


def materialize(spark, lines, folder):
    """Write the stored landed lines back out as real files, one folder per delivery."""
    rows = lines.orderBy("dir", "file_name", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault((r.dir, r.file_name), []).append(r.line)
    for (d, f), ls in files.items():
        path = os.path.join(folder, d, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ls) + "\n")
    return sorted({d for d, _ in files})


def test_folder_read_matches_line_table(spark, sf_mid, tmp_path):
    lines = spark.read.parquet(f"{sf_mid}/csv_lines.parquet")
    dirs = materialize(spark, lines, str(tmp_path))
    want = HF.load_files(lines)
    for d in dirs:
        try:
            got, validation = read_landed_csv(spark, str(tmp_path / d))
        except ValueError:
            assert want.where(F.col("dir") == d).count() == 0
            continue
        expect = list(tuple(r)[1:] for r in want.where(F.col("dir") == d).drop("dir", "line_no")
                        .select("file_name", "file_name", "symbol", "timestamp_ms", "open", "high",
                                "low", "close", "volume").collect())
        have = list(tuple(r)[1:] for r in got.select("file_name", "file_name", "symbol",
                                                        "timestamp_ms", "open", "high", "low",
                                                        "close", "volume").collect())
        def norm(rows):
            return sorted((tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows),
                          key=repr)
        assert norm(have) == norm(expect), d
        assert all(r.file_name.endswith(".csv") for r in validation.collect())


def test_write_candles_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("A/B", "1m", 1, 1.5), ("A/B", "1m", 2, 2.5), ("C", "5m", 3, 3.5)],
                               "symbol string, interval string, timestamp_ms bigint, close double")
    write_candles_csv(df, str(tmp_path / "out"))
    write_candles_csv(df.where("symbol = 'C'"), str(tmp_path / "out"))
    back = spark.read.option("header", "true").schema("timestamp_ms bigint, close double, symbol string, interval string") \
        .csv(str(tmp_path / "out"))
    assert sorted((r.symbol, r.interval, r.timestamp_ms, r.close) for r in back.collect()) == \
        sorted(tuple(r) for r in df.select("symbol", "interval", "timestamp_ms", "close").collect())


def test_to_documents(spark):
    df = spark.createDataFrame([("", 1, "A", "x", 1.0, float("nan"), 1.0, 1.0, None, "UP")],
                               "ts_iso string, timestamp_ms bigint, symbol string, exchange string, open double, "
                               "high double, low double, close double, volume double, prediction string")
    r = to_documents(df).first()
    assert r["@timestamp"] is None and r.high is None and len(r) == 10
