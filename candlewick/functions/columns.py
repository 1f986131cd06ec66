"""Scalar column expressions: missing values, epoch times, ISO text, numbers, intervals."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candle interval codes of the exchange API and their length in milliseconds.
INTERVAL_MS = {"1m": 60_000, "5m": 300_000, "1h": 3_600_000, "1d": 86_400_000}

_UNIT_MS = {"ms": 1, "s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}

# ISO-8601 instant (date, 'T', time, optional fraction, 'Z' or an offset).
ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
# ISO-8601 date-time, or the 'YYYY-MM-DD HH:MM:SS[.fff]' text of exported files (zone optional).
DATETIME_TEXT_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
# A decimal number, optionally in exponent form.
NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_duration_ms(text: str) -> int:
    """'30s', '1m', '5m', '1h', '1d' (also '1 minute') to milliseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*(ms|s|m|h|d|seconds?|minutes?|hours?|days?)\s*", text)
    if not m:
        raise ValueError(f"unsupported interval: {text!r}")
    unit = m.group(2)
    unit = {"second": "s", "seconds": "s", "minute": "m", "minutes": "m", "hour": "h",
            "hours": "h", "day": "d", "days": "d"}.get(unit, unit)
    value = int(m.group(1)) * _UNIT_MS[unit]
    if value <= 0:
        raise ValueError(f"interval must be positive: {text!r}")
    return value


def interval_ms(col: Column) -> Column:
    """Length in ms of a candle interval code column; null for unknown codes."""
    expr = F.lit(None).cast("bigint")
    for code, ms in INTERVAL_MS.items():
        expr = F.when(col == code, F.lit(ms).cast("bigint")).otherwise(expr)
    return expr


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value (nulls, infinities) is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


def missing(col: Column) -> Column:
    """True when a double is null or NaN."""
    return col.isNull() | F.isnan(col)


def is_infinite(col: Column) -> Column:
    return col.isin(float("inf"), float("-inf"))


def whole_candle(open: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """True when all prices are finite and positive and the volume is finite and not negative."""
    finite = [~missing(c) & ~is_infinite(c) for c in (open, high, low, close, volume)]
    whole = (open > 0) & (high > 0) & (low > 0) & (close > 0) & (volume >= 0)
    for c in finite:
        whole = whole & c
    return F.coalesce(whole, F.lit(False))


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (truncated)."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text ending in 'Z'; the fraction is written only when it is not zero.

    Needs a UTC session clock (see ``session.use_utc``).
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.when(ts.isNull(), F.lit(None)).when(F.unix_micros(ts) % 1_000_000 == 0, whole) \
        .otherwise(frac)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 instant text (with or without fraction) to a timestamp; anything else null."""
    return F.when(text.rlike(ISO_INSTANT_RE), text).try_cast("timestamp")


def parse_datetime_text(text: Column) -> Column:
    """ISO-8601 or 'YYYY-MM-DD HH:MM:SS[.fff]' text read as UTC; anything else null."""
    return F.when(text.rlike(DATETIME_TEXT_RE), text).try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Decimal or exponent number text to double; 'nan', empty and other text null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_RE), t).try_cast("double")


def bucket_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms`` (floor for negatives)."""
    return (F.floor(ms / F.lit(width_ms)) * F.lit(width_ms)).cast("bigint")


def parse_one_json(text: Column, kind: str) -> Column:
    """``text`` read as exactly one JSON value of the SQL type ``kind``; null when anything
    follows the value or names are in single quotes.

    Spark stops reading after the first value. So the text is read as the first element of an
    array with a closing null, which only arrives when the value was all there is.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<{kind}>",
                        {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parts), lambda p: F.size(p) == 2)
    return F.get(F.get(whole, 0), 0)
