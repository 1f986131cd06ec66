"""Reading landed candle CSV files straight from a folder, and writing candles as CSV.

Files of one folder differ in column order and content, and Spark's CSV reader binds columns
by position, so one scan over all files would silently swap values. Files are grouped by
their header line; each group is one CSV scan with that header as its (string) schema, and
the groups are normalized to canonical candles and unioned by name. Only the header lines
are read on the driver (one short read per file); all data lines are read by executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.history_files import PRICE_FIELDS, REQUIRED, parse_time_ms
from candlewick.functions.columns import parse_number


def _list_csv(spark: SparkSession, folder: str) -> list[str]:
    """Top-level '*.csv' files of ``folder`` (no subfolders), through Hadoop's file system so
    any cluster storage works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path)
                  if s.isFile() and s.getPath().getName().endswith(".csv"))


def _header(spark: SparkSession, file_path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file_path)
    stream = path.getFileSystem(conf).open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("\ufeff").rstrip("\r")


def read_landed_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Canonical candles from a folder of landed CSV files, and the per-file validation.

    Returns (candles, validation). candles: file_name, symbol, timestamp_ms and OHLCV, one
    row per data line that has exactly the header's number of fields. validation: file_name,
    accepted, missing (required columns the header lacks). Raises ValueError when the folder
    has no CSV file or no file is accepted.
    """
    files = _list_csv(spark, folder)
    if not files:
        raise ValueError(f"no CSV files in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    checks = []
    for f in files:
        names = tuple("timestamp" if n.strip() == "open_time" else n.strip()
                      for n in _header(spark, f).split(","))
        missing = [c for c in REQUIRED if c not in names]
        checks.append((f.rsplit("/", 1)[-1], not missing, missing))
        if not missing:
            groups.setdefault(names, []).append(f)
    validation = spark.createDataFrame(
        checks, "file_name string, accepted boolean, missing array<string>")
    if not groups:
        raise ValueError(f"no CSV file in {folder} has the required columns")
    parts = []
    for names, paths in groups.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))]
                              + [T.StructField("_corrupt", T.StringType())])
        raw = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", "_corrupt").csv(paths)
               .withColumn("file_name", F.col("_metadata.file_name")))
        by_name = {n: F.col(f"_c{i}") for i, n in enumerate(names)}
        sym = by_name.get("symbol")
        symbol = F.substring_index(F.col("file_name"), "_", 1)
        if sym is not None:
            symbol = F.when(sym.isNotNull() & (sym != ""), sym).otherwise(symbol)
        parts.append(raw.where(F.col("_corrupt").isNull()).select(
            "file_name", symbol.alias("symbol"),
            parse_time_ms(by_name["timestamp"]).alias("timestamp_ms"),
            *[parse_number(by_name[c]).alias(c) for c in PRICE_FIELDS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, validation


def write_candles_csv(df: DataFrame, folder: str) -> None:
    """Write candles as CSV with a header, one folder per symbol and interval; only the
    (symbol, interval) folders present in ``df`` are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("header", "true").partitionBy("symbol", "interval").csv(folder)
