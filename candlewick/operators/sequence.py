"""Ordered positions and row-count windows that do not put a whole group in one task.

A plain ``Window.partitionBy(symbol).orderBy(time)`` sends every row of a symbol to one task,
and a window with no partition at all sends the whole table to one task. One busy market can
hold a large share of all rows, so the jobs here work in two phases instead:

1. ``dense_position`` numbers the rows of each key 0, 1, 2, ... in a given order. Rows are
   counted per (key, bucket) where the bucket is a coarse, order-preserving value such as the
   day; a running sum over that small count table gives each bucket's offset, and a
   ``row_number`` inside (key, bucket) adds the rest.
2. ``blocked_frames`` cuts each key's positions into blocks of a fixed row count and copies
   the few neighbouring rows a window needs (``before`` rows from the previous block,
   ``after`` rows from the next) into each block as context. Any row-frame window over
   ``Window.partitionBy(*keys, BLOCK).orderBy(pos)`` then gives exact results for the block's
   own rows, and every block is one bounded task.

The small tables (counts per bucket, carry values per block) are joined back without a
broadcast hint; adaptive execution broadcasts them once their real size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
CONTEXT = "_context"
DEFAULT_BLOCK_ROWS = 50_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def dense_position(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   bucket: Column, pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: 0-based position of each row within its key group in ``order``.

    ``bucket`` must never decrease along ``order`` within a key (for example the day of the
    first order column). Ties in ``order`` are broken arbitrarily, so pass a unique order when
    positions must be deterministic. ``keys`` may be empty for one global numbering.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    offsets = offsets.withColumnsRenamed({k: f"_o_{k}" for k in keys + ["_bucket"]})
    cond = None
    for k in keys + ["_bucket"]:
        c = b[k].eqNullSafe(offsets[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = b.join(offsets, cond, "inner").drop(*[f"_o_{k}" for k in keys + ["_bucket"]])
    wr = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    return joined.withColumn(pos_col, F.col("_offset") + F.row_number().over(wr) - 1) \
        .drop("_offset", "_bucket")


def blocked_frames(df: DataFrame, pos_col: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                   before: int = 0, after: int = 0) -> DataFrame:
    """Assign each row to block ``pos // block_rows`` and add context copies.

    Rows within ``before`` of the end of a block are also emitted into the next block, and
    rows within ``after`` of the start of a block into the previous one, flagged ``_context``.
    One pass: each row explodes into its own block plus at most one neighbour. Window over
    ``partitionBy(*keys, BLOCK).orderBy(pos_col)`` and keep the ``~_context`` rows.
    """
    if block_rows <= max(before, after):
        raise ValueError("block_rows must exceed the window reach")
    pos = F.col(pos_col)
    blk = F.floor(pos / F.lit(block_rows)).cast("bigint")
    within = pos - blk * F.lit(block_rows)
    blocks = F.array(blk)
    if before:
        blocks = F.when(within >= block_rows - before, F.array(blk, blk + 1)).otherwise(blocks)
    if after:
        blocks = F.when((within < after) & (blk > 0), F.concat(blocks, F.array(blk - 1))) \
            .otherwise(blocks)
    out = df.withColumn(BLOCK, F.explode(blocks))
    return out.withColumn(CONTEXT, F.col(BLOCK) != blk)


def carry_last_non_null(df: DataFrame, keys: Sequence[str], pos_col: str, value_col: str,
                        block_rows: int, before: int, out_col: str) -> DataFrame:
    """Per (key, block): the last non-null ``value_col`` strictly before the block's first
    row *including* its ``before`` context rows, i.e. before position block*block_rows-before.

    Returns a small table with ``keys``, ``BLOCK`` and ``out_col`` (null when there is none),
    used to seed forward fills that start inside a block.
    """
    keys = list(keys)
    seg = F.floor((F.col(pos_col) + F.lit(before)) / F.lit(block_rows)).cast("bigint")
    per_seg = df.groupBy(*keys, seg.alias(BLOCK)).agg(
        F.max(F.when(F.col(value_col).isNotNull(),
                     F.struct(F.col(pos_col).alias("p"), F.col(value_col).alias("v"))))
        .alias("_last"))
    w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return per_seg.select(*keys, BLOCK,
                          F.last(F.col("_last.v"), ignorenulls=True).over(w).alias(out_col))


def join_small(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a small per-key table on ``keys`` with null-safe equality."""
    renamed = small.withColumnsRenamed({k: f"_s_{k}" for k in keys})
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_s_{k}" for k in keys])
