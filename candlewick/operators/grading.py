"""Grading stored predictions against the price move of their symbol.

The evaluator's rules: a row is evaluable when symbol, close, candle time and prediction are
all present and truthy (close not 0 or NaN, time not 0, strings not empty). Per symbol, in
(timestamp_ms, ingest_ts nulls first, doc_id) order, a row is compared with the row
``horizon`` places earlier. UP is right when the close rose, DOWN when it fell; flat moves,
UNKNOWN and ERROR are wrong.

Per-symbol order uses ``dense_position`` and ``blocked_frames`` (no whole symbol in one task);
the global running accuracy uses a two-phase prefix sum (no unpartitioned window over rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.sequence import (
    BLOCK, CONTEXT, DEFAULT_BLOCK_ROWS, blocked_frames, dense_position)

MODES = ("as_coded", "next_candle")
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

GRADE_COLUMNS = ["doc_id", "symbol", "timestamp_ms", "close", "prev_close", "graded_prediction",
                 "correct"]


def evaluable_condition() -> Column:
    """True for rows the evaluator can grade: symbol non-null and non-empty, close non-null
    and not 0 or NaN, timestamp_ms non-null and not 0, prediction non-null and non-empty."""
    c = F.col("close")
    cond = (F.col("symbol").isNotNull() & (F.col("symbol") != "")
            & c.isNotNull() & (c != 0) & ~F.isnan(c)
            & F.col("timestamp_ms").isNotNull() & (F.col("timestamp_ms") != 0)
            & F.col("prediction").isNotNull() & (F.col("prediction") != ""))
    return F.coalesce(cond, F.lit(False))


def evaluable(df: DataFrame) -> DataFrame:
    """Only the rows the evaluator can grade (see ``evaluable_condition``)."""
    return df.where(evaluable_condition())


def symbol_order() -> list[Column]:
    return [F.col("timestamp_ms").asc(), F.col("ingest_ts").asc_nulls_first(),
            F.col("doc_id").asc()]


def is_correct(prediction: Column, close: Column, prev_close: Column) -> Column:
    return ((prediction == "UP") & (close > prev_close)) \
        | ((prediction == "DOWN") & (close < prev_close))


def grade(df: DataFrame, mode: str = "as_coded", horizon: int = 1,
          block_rows: int = DEFAULT_BLOCK_ROWS, carry: Sequence[str] = ()) -> DataFrame:
    """Graded rows with ``GRADE_COLUMNS`` plus ingest_ts and prediction (for later ordering)
    and the columns named in ``carry``.

    A symbol's first ``horizon`` evaluable rows are not graded.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if horizon < 1:
        raise ValueError("horizon must be positive")
    ev = evaluable(df).select("doc_id", "symbol", "timestamp_ms", "ingest_ts", "close",
                              "prediction", *carry)
    pos = dense_position(ev, ["symbol"], symbol_order(),
                         F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS)))
    framed = blocked_frames(pos, "pos", max(block_rows, horizon + 1), before=horizon)
    w = Window.partitionBy("symbol", BLOCK).orderBy("pos")
    out = framed.withColumn("prev_close", F.lag("close", horizon).over(w)) \
        .withColumn("_prev_pred", F.lag("prediction", horizon).over(w))
    out = out.where(~F.col(CONTEXT) & (F.col("pos") >= horizon))
    graded = F.col("prediction") if mode == "as_coded" else F.col("_prev_pred")
    out = out.withColumn("graded_prediction", graded)
    return out.withColumn("correct", F.coalesce(
        is_correct(F.col("graded_prediction"), F.col("close"), F.col("prev_close")),
        F.lit(False))).select(*GRADE_COLUMNS, "ingest_ts", "prediction", *carry)


def grade_predictions(df: DataFrame, mode: str = "as_coded", horizon: int = 1,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per graded prediction: its close, the earlier close, the prediction tested
    and whether it was right."""
    return grade(df, mode, horizon, block_rows).select(*GRADE_COLUMNS)


def compare_labels(predictions: DataFrame, other: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Two labels of the same rows, ``prediction`` and the column ``other``, tested against the move
    to the symbol's next evaluable close: per symbol graded, live_correct, challenger_correct and
    agree (both labels equal)."""
    rows = evaluable(predictions).select("doc_id", "symbol", "timestamp_ms", "ingest_ts", "close", "prediction", other)
    pos = dense_position(rows, ["symbol"], symbol_order(), F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS)))
    order = Window.partitionBy("symbol", BLOCK).orderBy("pos")
    framed = blocked_frames(pos, "pos", block_rows, after=1).withColumn("_next", F.lead("close").over(order)) \
        .where(~F.col(CONTEXT) & F.col("_next").isNotNull())
    return framed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("graded"),
        *[F.count_if(is_correct(F.col(label), F.col("_next"), F.col("close"))).alias(name)
          for label, name in (("prediction", "live_correct"), (other, "challenger_correct"))],
        F.count_if(F.col("prediction") == F.col(other)).alias("agree"))


def running_totals(df: DataFrame, order: list[Column], bucket: Column, flag: str,
                   total_col: str = "total", hits_col: str = "correct_total") -> DataFrame:
    """Cumulative row count and count of true ``flag`` in one global ``order``.

    Rows are counted per ``bucket`` (a coarse value that never decreases along ``order``),
    offsets come from a running sum over that small table, and windows inside each bucket
    add the rest, so no task ever holds more than one bucket.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_hit", F.col(flag).cast("int"))
    per = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.sum("_hit").alias("_h"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(F.col("_bucket").alias("_ob"),
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off_n"),
                         F.coalesce(F.sum("_h").over(w), F.lit(0)).alias("_off_h"))
    joined = b.join(offsets, b["_bucket"] == offsets["_ob"], "inner")
    wb = Window.partitionBy("_bucket").orderBy(*order)
    return joined.withColumn(total_col, (F.col("_off_n") + F.row_number().over(wb)).cast("bigint")) \
        .withColumn(hits_col, (F.col("_off_h") + F.sum("_hit").over(
            wb.rowsBetween(Window.unboundedPreceding, 0))).cast("bigint")) \
        .drop("_bucket", "_hit", "_ob", "_off_n", "_off_h")


def global_order() -> list[Column]:
    return [F.col("timestamp_ms").asc(), F.col("symbol").asc(),
            F.col("ingest_ts").asc_nulls_first(), F.col("doc_id").asc()]


def running_accuracy(graded: DataFrame) -> DataFrame:
    """Running totals across all symbols, in (timestamp_ms, symbol, ingest_ts nulls first,
    doc_id) order: total graded so far, correct so far and their ratio.

    ``graded`` is the output of ``grade`` (it carries ingest_ts for the order).
    """
    out = running_totals(graded, global_order(),
                         F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS)), "correct")
    return out.withColumn("accuracy", F.col("correct_total") / F.col("total"))


def accuracy_by(graded: DataFrame, key: Column, name: str) -> DataFrame:
    return graded.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("graded"),
        F.sum(F.col("correct").cast("int")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("graded"))


def accuracy_by_symbol(graded: DataFrame) -> DataFrame:
    return accuracy_by(graded, F.col("symbol"), "symbol")


def accuracy_by_hour(graded: DataFrame) -> DataFrame:
    hour = (F.floor(F.col("timestamp_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("bigint")
    return accuracy_by(graded, hour, "hour_ms")


def recent(df: DataFrame, size: int = 200) -> DataFrame:
    """The ``size`` rows with the newest ingest_ts (nulls lowest, ties by smaller doc_id),
    re-sorted by (timestamp_ms nulls first, ingest_ts desc, doc_id) and numbered from 1."""
    newest = df.orderBy(F.col("ingest_ts").desc_nulls_last(), F.col("doc_id").asc()).limit(size)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("timestamp_ms").asc_nulls_first(),
                                             F.col("ingest_ts").desc_nulls_last(),
                                             F.col("doc_id").asc())
    return newest.select(F.row_number().over(w).alias("pos"), *df.columns)


def poll_totals(df: DataFrame, size: int = 200) -> DataFrame:
    """One evaluator poll: read the newest ``size`` rows, grade them (as coded, one row
    back), and report rows read, evaluable, graded, correct and accuracy (null when nothing
    was graded). One aggregate over the tagged union of the rows read and the graded rows."""
    rows = recent(df, size).drop("pos")
    read = rows.select(F.lit(1).alias("r"), evaluable_condition().cast("int").alias("e"),
                       F.lit(0).alias("g"), F.lit(0).alias("c"))
    graded = grade(rows).select(F.lit(0).alias("r"), F.lit(0).alias("e"), F.lit(1).alias("g"),
                                F.col("correct").cast("int").alias("c"))
    totals = read.unionByName(graded).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(n)
          for k, n in [("r", "rows_read"), ("e", "evaluable"), ("g", "graded"),
                       ("c", "correct")]])
    return totals.withColumn(
        "accuracy", F.when(F.col("graded") > 0, F.col("correct") / F.col("graded")))
