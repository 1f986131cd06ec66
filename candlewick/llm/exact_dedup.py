"""Exact duplicates: texts that are the same once white space is removed.

A sketch of frequent items (a mergeable form of Misra-Gries counting) names the digests that
occur most often. Those few digests are counted exactly with map-side aggregation, and their
winners are broadcast, so the rows of the largest groups are settled where they lie. Every
other digest goes through an ordinary shuffle, where no group can be large any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.common import documents, free_names, drop_rows, pick_rows, stored, text_key, whole_text

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(column: str = "text"):
    """SHA-256 (hex) of the text without white space; null counts as empty."""
    return F.sha2(F.translate(whole_text(column), WHITE_SPACE, ""), 256)


def exact_copies(docs: DataFrame, frequent: int = 4096, tracked: int = 32_768) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others are ignored): doc_id,
    keep_id, group_size, kept, text_sha256, text_key.

    Of each group the longest original text stays, then the smallest doc_id (null last).
    Of fully repeated rows one is kept. Null and empty texts form one group. ``frequent``
    bounds the broadcast list of digests, ``tracked`` the sketch each task holds.
    """
    rows = stored(docs.select(
        "doc_id", text_key().alias("text_key"), text_digest().alias("text_sha256"),
        F.char_length(whole_text()).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row")), "text-digests")
    best = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id").alias("id"), "row")
    common = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top")) \
        .select(F.explode("top.item").alias("text_sha256"))
    winners = rows.join(F.broadcast(common), "text_sha256", "left_semi") \
        .groupBy("text_sha256").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(common), "text_sha256", "left_anti") \
        .withColumns({"best": F.min(best).over(group), "group_size": F.count(F.lit(1)).over(group)})
    return settled.unionByName(others).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "text_key")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of exact copies, all columns unchanged."""
    rows = stored(exact_copies(docs).groupBy("doc_id", "text_key")
                  .agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("times")), "exact-copies")
    # Of rows repeated with the same id and text, one stays.
    repeated = rows.where("stays AND times > 1").select("doc_id", "text_key")
    key, = free_names(docs, "_key")
    once = pick_rows(docs, repeated).withColumn(key, text_key()).dropDuplicates(["doc_id", key])
    return drop_rows(docs, rows.where("NOT stays OR times > 1")).unionByName(once.select(*docs.columns))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
