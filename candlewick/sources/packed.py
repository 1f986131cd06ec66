"""Packing the small files of a table that a stream appends to.

A packing run merges the small files of each date into new files beside the table and then lists,
in one step, which files are now read and which are merged into them. Until the list is complete,
readers see the table as it was; afterwards they see the merged files and whatever the stream has
added since. So a run that fails changes nothing. Merged files stay where they are, for readers that
started before; whoever keeps the table can delete them later. One run at a time may pack a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.session import exists, file_system

PACKS = "_packs"
TARGET_BYTES = 128 << 20


def _date(path: Column) -> Column:
    """The date folder of a file; null for rows without a date."""
    return F.regexp_extract(path, r"/ingest_date=([^/]+)/[^/]+$", 1).try_cast("date")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """The data files below a folder; only their names and sizes are read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
        .load(folder).select("path", F.col("length").alias("bytes"))


def _current_pack(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete packing run."""
    root, files = file_system(spark, f"{path}/{PACKS}")
    if not files.exists(root):
        return None
    names = sorted((x.getPath().getName() for x in files.listStatus(root)), reverse=True)
    return next((f"{path}/{PACKS}/{n}" for n in names if exists(spark, f"{path}/{PACKS}/{n}/files/_SUCCESS")), None)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the table's rows now: path, bytes, packed, ingest_date."""
    live, pack = _listed(spark, path).withColumn("packed", F.lit(False)), _current_pack(spark, path)
    if pack is not None:
        known = spark.read.parquet(f"{pack}/files")
        live = live.join(known.where("merged"), "path", "left_anti") \
            .unionByName(known.where("NOT merged").select("path", "bytes", F.lit(True).alias("packed")))
    return live.withColumn("ingest_date", _date(F.col("path")))


def _read(spark: SparkSession, files: DataFrame, like: DataFrame) -> DataFrame:
    """The rows of some data files, with their date. Only the names of the files reach the driver."""
    paths = [r.path for r in files.select("path").collect()]
    schema = like.drop("ingest_date").schema
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.select("*", _date(F.col("_metadata.file_path")).alias("ingest_date"),
                       F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")) if paths else \
        rows.withColumns({"ingest_date": F.lit(None).cast("date"), "_place": F.lit(0)})


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The whole table, each row once, whether its file was merged or not."""
    return _read(spark, data_files(spark, path), spark.read.parquet(path)).drop("_place")


def pack(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each date of the table at ``path`` (partitioned by ingest_date).

    A date whose files fit into ``target_bytes`` gets one file. Of a larger date, the files under
    half that size are merged into files of about that size. Dates without new small files are left
    alone, so a second run writes nothing. Returns ingest_date, rows, files_before, files_after.
    """
    path = path.rstrip("/")
    before = data_files(spark, path).persist()
    try:
        day = Window.partitionBy("ingest_date")
        small = before.withColumn("_all", F.sum("bytes").over(day)) \
            .where((F.col("_all") <= target_bytes) | (F.col("bytes") < target_bytes / 2))
        small = small.withColumns({"_files": F.count(F.lit(1)).over(day), "_new": F.bool_or(~F.col("packed")).over(day)}) \
            .where("_files > 1 AND _new").persist()
        days = small.groupBy("ingest_date").agg(F.ceil(F.sum("bytes") / target_bytes).cast("int").alias("_parts"))
        total = days.agg(F.sum("_parts")).first()[0]
        if total:
            _merge(spark, path, before, small, days, int(total))
        small.unpersist()
        count = F.count(F.lit(1))
        sides = before.groupBy("ingest_date").agg(count.alias("files_before"), F.lit(0).alias("files_after"), F.lit(0).alias("rows")) \
            .unionByName(data_files(spark, path).groupBy("ingest_date").agg(
                F.lit(0).alias("files_before"), count.alias("files_after"), F.lit(0).alias("rows"))) \
            .unionByName(read_packed(spark, path).groupBy("ingest_date").agg(
                F.lit(0).alias("files_before"), F.lit(0).alias("files_after"), count.alias("rows")))
        report = sides.groupBy("ingest_date").agg(*[F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")])
        return spark.createDataFrame(report.toArrow())
    finally:
        before.unpersist()


def _merge(spark: SparkSession, path: str, before: DataFrame, small: DataFrame, days: DataFrame, total: int) -> None:
    last = _current_pack(spark, path)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    target = f"{path}/{PACKS}/{number:08d}-{uuid.uuid4().hex[:8]}"
    ahead = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    slots = days.select(F.col("ingest_date").alias("_day"), "_parts", F.coalesce(F.sum("_parts").over(ahead), F.lit(0)).alias("_first"))
    rows = _read(spark, small, spark.read.parquet(path))
    slotted = rows.join(slots, rows["ingest_date"].eqNullSafe(slots["_day"]))
    part = (F.col("_first") + F.pmod("_place", F.col("_parts"))).cast("int")
    slotted.repartitionById(total, part).drop("_day", "_parts", "_first", "_place") \
        .write.partitionBy("ingest_date").parquet(f"{target}/data")
    known = small.where("NOT packed").select("path", "bytes", F.lit(True).alias("merged")) \
        .unionByName(before.where("packed").join(small, "path", "left_anti").select("path", "bytes", F.lit(False).alias("merged"))) \
        .unionByName(_listed(spark, f"{target}/data").withColumn("merged", F.lit(False)))
    if last is not None:
        known = known.unionByName(spark.read.parquet(f"{last}/files").where("merged"))
    known.write.parquet(f"{target}/files")
