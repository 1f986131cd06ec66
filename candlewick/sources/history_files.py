"""Landed candle CSV files, stored one row per text line (dir, file_name, line_no, line).

Files differ in layout (column order, epoch or text times, with or without a symbol column),
so columns are bound by *name* through each file's header rather than by position: one Spark
scan over files of different orders would silently swap values. Each file's header is one
row of a small per-file table joined back to its data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_ms, parse_datetime_text, parse_number

# Columns a history file must have ('open_time' counts as 'timestamp').
REQUIRED = ["timestamp", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
# Split on commas outside double quotes (standard CSV quoting).
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _cleaned(csv_lines: DataFrame) -> DataFrame:
    """Lines of top-level '.csv' files, with one trailing CR and a leading byte-order mark
    (on the header line) removed."""
    files = csv_lines.where(~F.col("file_name").contains("/")
                            & F.col("file_name").endswith(".csv"))
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return files.withColumn("line", line)


def _header_names(header: Column) -> Column:
    names = F.transform(F.split(F.coalesce(header, F.lit("")), ","), lambda x: F.trim(x))
    return F.transform(names, lambda x: F.when(x == "open_time", F.lit("timestamp")).otherwise(x))


def validate_files(csv_lines: DataFrame) -> DataFrame:
    """One row per file: accepted, the required columns its header lacks (in order) and its
    number of data lines. Names are case-sensitive."""
    lines = _cleaned(csv_lines)
    per_file = lines.groupBy("dir", "file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.sum(F.when(F.col("line_no") > 1, 1).otherwise(0)).cast("bigint").alias("data_lines"))
    names = _header_names(F.col("_header"))
    required = F.array(*[F.lit(c) for c in REQUIRED])
    missing = F.filter(required, lambda r: ~F.array_contains(names, r))
    return per_file.select(
        "dir", "file_name", (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing"), "data_lines", names.alias("columns"))


def _field(fields: Column, names: Column, name: str) -> Column:
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1)
    return F.when(field.rlike(r'^\s*".*"\s*$'), F.regexp_replace(inner, '""', '"')) \
        .otherwise(field)


def parse_time_ms(text: Column) -> Column:
    """All digits: epoch milliseconds; otherwise ISO-8601 or 'YYYY-MM-DD HH:MM:SS[.fff]' text
    read as UTC; anything else null. Decided per value, not per file."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint")) \
        .otherwise(epoch_ms(parse_datetime_text(t)))


def load_files(csv_lines: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Canonical candles from the accepted files, one row per data line whose field count
    matches its header (repeated lines kept).

    symbol is the file's own symbol value when present and non-empty, else the file name up
    to its first '_'. Returns dir, file_name, line_no, symbol, timestamp_ms and OHLCV.
    """
    validation = validation if validation is not None else validate_files(csv_lines)
    accepted = validation.where("accepted").select(
        F.col("dir").alias("_dir"), F.col("file_name").alias("_file"), "columns")
    lines = _cleaned(csv_lines).where(F.col("line_no") > 1)
    joined = lines.join(accepted, (lines["dir"] == accepted["_dir"])
                        & (lines["file_name"] == accepted["_file"]), "inner")
    fields = F.transform(F.split(F.col("line"), _CSV_SPLIT, -1), _unquote)
    rows = joined.withColumn("_f", fields).where(F.size("_f") == F.size("columns"))
    names = F.col("columns")
    sym = _field(F.col("_f"), names, "symbol")
    symbol = F.when(sym.isNotNull() & (sym != ""), sym) \
        .otherwise(F.substring_index(F.col("file_name"), "_", 1))
    return rows.select(
        "dir", "file_name", "line_no", symbol.alias("symbol"),
        parse_time_ms(_field(F.col("_f"), names, "timestamp")).alias("timestamp_ms"),
        *[parse_number(_field(F.col("_f"), names, c)).alias(c) for c in PRICE_FIELDS])


def interval_from_file_name(file_name: Column) -> Column:
    """The interval code in a file name: text after the last '_' up to the first '.' or
    space ('1m' for 'ARX_USDQ_1m (1).csv')."""
    return F.regexp_extract(F.substring_index(file_name, "_", -1), r"^([^. ]*)", 1)
