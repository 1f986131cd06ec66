import datetime as dt
import json
import math
import re

import pytest

from candlewick.functions.columns import ISO_INSTANT_RE
from candlewick.plans import crawl as PC
from candlewick.sources import kline_pages as KP

UTC = dt.timezone.utc


def py_instant(text):
    if not isinstance(text, str) or not re.fullmatch(ISO_INSTANT_RE.strip("^$"), text):
        return None
    try:
        v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(UTC).replace(tzinfo=None)


def py_load(value):
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_produce_ticks_round_trip(spark, sf_mid):
    ticks = PC.produce_ticks_from_pages(spark, sf_mid).collect()
    assert ticks
    for t in ticks:
        v = json.loads(t.value)
        assert len(v) == 9 and v["symbol"] == t.symbol == t.key and v["@timestamp"] == t.ts_iso
        assert v["timestamp_ms"] == t.timestamp_ms and v["close"] == t.close
        assert t.ts_iso.endswith("Z")


def test_only_one_whole_json_array_is_a_page(spark):
    """Made-up response bodies."""
    bodies = {"[[1]]": True, " [[1, 2], [3]] ": True, "[]": True, "[[1]] <html>": False, "[]garbage": False,
              "[[1]][[2]]": False, "[1]": False, "[[1], null]": False, "{}": False, "": False}
    pages = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    assert {r.body: r.usable for r in KP.with_usable(pages).collect()} == bodies
