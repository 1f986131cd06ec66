"""Stream rows taken in event order, although some come late.

Rows wait until the newest event is ``lateness_ms`` past them. Then they are released, together
with the few earlier rows per symbol that the computation reaches back to, and the batch operators
run on both. So results do not depend on where micro-batches end, as long as no row is later than
``lateness_ms``. Rows that come even later are not lost: they count as events right after all
that was released before them.

What still waits and what is reached back to is written for every micro-batch under the batch's
number, and a batch reads only the files of the one before. A repeated batch therefore gives the
same result and replaces its own output.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import exists, file_system

TIME = "timestamp_ms"
EVENT = "event_ms"          # the row's own time; TIME is where it stands in the order
EARLIER = "earlier"         # released by an earlier batch, here for others to reach back to


class EventOrder:
    """A ``foreachBatch`` function for rows with a non-null ``timestamp_ms``.

    ``publish(rows, batch_id, totals)`` gets the released rows and the earlier ones, which are
    marked ``earlier``, writes the results of the released ones under ``batch_id`` in place of what
    is there, and returns the totals (JSON values) that the next batch gets; the first gets none.
    ``reach(rows)`` picks the rows that later batches need.
    """

    def __init__(self, folder: str, lateness_ms: int, reach: Callable[[DataFrame], DataFrame],
                 publish: Callable[[DataFrame, int, dict], dict]) -> None:
        self.folder, self.lateness_ms, self.reach, self.publish = folder, lateness_ms, reach, publish
        self._written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumns({EVENT: F.col(TIME), EARLIER: F.lit(False)})
        progress: dict = {"newest": None, "released": None, "totals": {}}
        if batch_id:
            progress = _progress(spark, f"{self.folder}/{batch_id - 1}")
            rows = spark.read.schema(rows.schema).parquet(f"{self.folder}/{batch_id - 1}/rows").unionByName(rows)
        self._release(rows, batch_id, progress, self.lateness_ms, f"{self.folder}/{batch_id}")

    def finish(self, spark: SparkSession) -> None:
        """Release what still waits after the last batch. If the stream goes on later, its next
        batch starts from the same waiting rows and replaces this output."""
        last = _last_batch(spark, self.folder)
        if last is not None:
            folder = f"{self.folder}/{last}"
            self._release(spark.read.parquet(f"{folder}/rows"), last + 1, _progress(spark, folder), 0, None)

    def _release(self, rows: DataFrame, batch_id: int, progress: dict, lateness_ms: int, folder: str | None) -> None:
        spark, released = rows.sparkSession, progress["released"]
        rows = rows.persist()
        try:
            late = F.lit(False) if released is None else ~F.col(EARLIER) & (F.col(EVENT) <= released)
            seen = rows.agg(F.max(EVENT).alias("newest"), F.coalesce(F.bool_or(late), F.lit(False)).alias("late")).first()
            newest = max((x for x in (seen["newest"], progress["newest"]) if x is not None), default=None)
            due = F.col(EARLIER) if newest is None else F.col(EARLIER) | (F.col(EVENT) <= newest - lateness_ms)
            place = F.col(TIME) if released is None else \
                F.when(F.col(EARLIER), F.col(TIME)).otherwise(F.greatest(F.col(TIME), F.lit(released + 1)))
            work = rows.where(due).withColumn(TIME, place)
            totals = self.publish(work, batch_id, progress["totals"])
            if folder is None:
                return
            self.reach(work).withColumn(EARLIER, F.lit(True)).select(*rows.columns).unionByName(rows.where(~due)) \
                .write.mode("overwrite").parquet(f"{folder}/rows")
            if newest is not None:
                released = max(newest - lateness_ms, newest - lateness_ms if released is None else released + seen["late"])
            state = json.dumps({"newest": newest, "released": released, "totals": totals})
            spark.range(1, numPartitions=1).select(F.lit(state).alias("value")).write.mode("overwrite").text(f"{folder}/progress")
        finally:
            rows.unpersist()
        # The batch before this one is needed if this one is repeated; older ones are not.
        if folder not in self._written:
            self._written.append(folder)
        for old in self._written[:-2]:
            path, files = file_system(spark, old)
            files.delete(path, True)
        self._written = self._written[-2:]


def write_batch(rows: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write the rows of one batch in place of what an earlier try wrote, and return their folder.
    Readers of ``folder`` see one table with a column ``batch_id``."""
    path = f"{folder}/batch_id={batch_id}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return path


def _progress(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/progress").first()["value"])


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    """The newest batch that was written completely."""
    path, files = file_system(spark, folder)
    if not files.exists(path):
        return None
    found = [int(x.getPath().getName()) for x in files.listStatus(path)]
    done = [n for n in found if exists(spark, f"{folder}/{n}/progress/_SUCCESS")]
    return max(done, default=None)
