"""Market symbol spellings: configured list items, canonical form, API and file-name forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")


def canonical_symbol(raw: Column) -> Column:
    """'  btc/usdt\t' -> 'BTC/USDT'."""
    return F.upper(strip_blanks(raw))


def api_symbol(canonical: Column) -> Column:
    """'BTC/USDT' -> 'BTCUSDT' (the exchange API's form)."""
    return F.regexp_replace(canonical, "/", "")


def file_prefix(canonical: Column) -> Column:
    """'BTC/USDT' -> 'BTC_USDT' (the landed file name's form)."""
    return F.regexp_replace(canonical, "/", "_")
