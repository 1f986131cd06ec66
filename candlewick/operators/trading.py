"""What following the stored predictions would have earned, and which markets carry the same risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import is_infinite
from candlewick.operators.grading import HOUR_MS, MINUTE_MS, evaluable, symbol_order
from candlewick.operators.sequence import BLOCK, CONTEXT, DEFAULT_BLOCK_ROWS, blocked_frames, dense_position


def _priced(predictions: DataFrame) -> DataFrame:
    """The evaluable predictions whose close is positive and finite."""
    return evaluable(predictions).where((F.col("close") > 0) & ~is_infinite(F.col("close")))


def paper_trades(predictions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per symbol with at least two usable rows: steps, trades, wins, log_return, max_drawdown.

    Each row but a symbol's last is a step to the next one: long after UP, short after DOWN, else
    out of the market. Its gain is the log of the price ratio, signed by the position; there are no
    fees. max_drawdown is the greatest fall of the summed gains below their highest value so far,
    starting from 0.

    Symbols are cut into blocks of rows. A block is summed up by its total gain, its highest and
    lowest running sum and its own greatest fall; these four numbers are enough to join blocks in
    order, so no task holds a whole symbol.
    """
    rows = _priced(predictions).select("doc_id", "symbol", "timestamp_ms", "ingest_ts", "close", "prediction")
    pos = dense_position(rows, ["symbol"], symbol_order(), F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS)))
    order = Window.partitionBy("symbol", BLOCK).orderBy("pos")
    steps = blocked_frames(pos, "pos", block_rows, after=1).withColumn("next", F.lead("close").over(order)) \
        .where(~F.col(CONTEXT) & F.col("next").isNotNull())
    side = F.when(F.col("prediction") == "UP", 1).when(F.col("prediction") == "DOWN", -1).otherwise(0)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("side", side) \
        .withColumn("sum", F.sum(F.col("side") * (F.log("next") - F.log("close"))).over(so_far)) \
        .withColumn("fall", F.max("sum").over(so_far) - F.col("sum"))
    won = F.signum(F.col("next") - F.col("close")) == F.col("side")
    blocks = steps.groupBy("symbol", BLOCK).agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(F.col("side") != 0).alias("trades"),
        F.count_if((F.col("side") != 0) & won).alias("wins"), F.max_by("sum", "pos").alias("gain"),
        F.max("sum").alias("high"), F.min("sum").alias("low"), F.max("fall").alias("fall"))
    before = Window.partitionBy("symbol").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("gain").over(before), F.lit(0.0))) \
        .withColumn("peak", F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("high")).over(before)))
    return blocks.groupBy("symbol").agg(
        F.sum("steps").alias("steps"), F.sum("trades").alias("trades"), F.sum("wins").alias("wins"),
        F.sum("gain").alias("log_return"),
        F.greatest(F.lit(0.0), F.max("fall"), F.max(F.col("peak") - F.col("start") - F.col("low"))).alias("max_drawdown"))


def hourly_returns(predictions: DataFrame) -> DataFrame:
    """symbol, hour (hours since 1970), ret: the log of a symbol's last close in that hour over its last
    close in the hour before, to 10 decimals. An hour without a close in both has no row."""
    last = F.max(F.struct("timestamp_ms", "ingest_ts", "doc_id", "close"))
    closes = _priced(predictions).groupBy("symbol", F.floor(F.col("timestamp_ms") / HOUR_MS).alias("hour")).agg(last["close"].alias("close"))
    before = closes.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("before"))
    return closes.join(before, ["symbol", "hour"]).select("symbol", "hour", F.round(F.log(F.col("close") / F.col("before")), 10).alias("ret"))


def market_correlations(returns: DataFrame, least_hours: int = 3) -> DataFrame:
    """How closely the markets of each pair move together: symbol_a < symbol_b, hours (in which both have
    a return; pairs with fewer than ``least_hours`` have no row) and the correlation of their returns,
    null where one side never varies.

    Returns meet by hour, and each task adds up its hours before anything is shuffled by pair.
    """
    a, b = (returns.select("hour", F.col("symbol").alias(f"symbol_{x}"), F.col("ret").alias(x)) for x in "ab")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))     # corr fails on equal returns
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("hours"), varies.alias("varies"), r.alias("r"))
    return pairs.where(F.col("hours") >= least_hours).select(
        "symbol_a", "symbol_b", "hours", F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))).alias("correlation"))
