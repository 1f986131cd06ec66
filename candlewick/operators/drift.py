"""How far two samples of the same features lie apart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import is_infinite


def _values(rows: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(f, 10).alias("value")) for f in features]))
    usable = F.col("value").isNotNull() & ~F.isnan("value") & ~is_infinite(F.col("value"))
    return rows.select("symbol", pairs).where(usable).groupBy("symbol", "feature", "value") \
        .agg(*[(F.count(F.lit(1)) if s == side else F.lit(0)).cast("bigint").alias(s) for s in ("n_train", "n_live")])


def distribution_distance(train: DataFrame, live: DataFrame, features: Sequence[str],
                          store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per symbol and feature found on both sides: n_train, n_live and the greatest difference
    between the shares of values up to x, over all x (0: same distribution, 1: no overlap).

    Null, NaN and infinite values are left out; the others are rounded to 10 decimals. Equal values
    are counted first. The counts are then sorted over all tasks and written with ``store``, so the
    running counts need only the sums of earlier parts, and no task holds a whole symbol.
    """
    counts = _values(train, features, "n_train").unionByName(_values(live, features, "n_live")) \
        .groupBy("symbol", "feature", "value").agg(F.sum("n_train").alias("n_train"), F.sum("n_live").alias("n_live"))
    keys = ["symbol", "feature"]
    rows = store(counts.orderBy(*keys, "value").withColumn("part", F.spark_partition_id()))
    parts = rows.groupBy(*keys, "part").agg(F.sum("n_train").alias("_t"), F.sum("n_live").alias("_l"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "part", *[x for side in "tl" for x in (
        F.coalesce(F.sum(f"_{side}").over(before), F.lit(0)).alias(f"before_{side}"), F.sum(f"_{side}").over(whole).alias(f"all_{side}"))])
    so_far = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs((F.col("before_t") + F.sum("n_train").over(so_far)) / F.col("all_t")
                - (F.col("before_l") + F.sum("n_live").over(so_far)) / F.col("all_l"))
    return rows.join(parts.where("all_t > 0 AND all_l > 0"), [*keys, "part"]).withColumn("gap", gap).groupBy(*keys) \
        .agg(F.max("all_t").alias("n_train"), F.max("all_l").alias("n_live"), F.max("gap").alias("distance"))
