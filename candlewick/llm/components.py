"""Connected components of a large graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the edges (a, b): the component is its smallest node, which itself
    has no row. Loops and repeated edges do no harm.

    Each round hangs every node's larger neighbours below its smallest one, then does the same
    with the smaller neighbours (alternating stars), which ends after about log(n) rounds. Every
    round is written to the shared folder, so nothing is recomputed after a loss.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(least.select("a", F.col("m").alias("b"))
                     .unionByName(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                     .distinct(), "edges")
