"""Structured Streaming jobs.

- ``score_stream``: the live tick topic -> parsed ticks -> (rolling features) -> model ->
  append-only predictions table partitioned by ingest date.
- ``tick_feature_stream``: rolling features per symbol over ticks.
- ``grade_stream``: grades and running totals, written as accuracy snapshots.
  Features and grades take late rows in event order (``event_order``).
- ``label_series_stream`` / ``latest_quote_stream``: serving tables kept current.

Every job takes a streaming DataFrame and sink/checkpoint paths, so the same code runs on a
broker source, a folder of files, or a table replayed with ``availableNow``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.columns import bucket_start_ms, epoch_ms, iso_utc_text, parse_duration_ms, parse_iso_instant
from candlewick.operators import grading as G
from candlewick.operators import model as M
from candlewick.operators import rolling as R
from candlewick.operators.dashboard import newest_per_symbol
from candlewick.operators.ticks import to_documents
from candlewick.sources import tick_messages as TM
from candlewick.streaming.event_order import EARLIER, EVENT, EventOrder, write_batch

SCORED_COLUMNS = ["topic", "partition", "offset", "symbol", "exchange", "ingest_ts",
                  "timestamp_ms", "open", "high", "low", "close", "volume", "prediction"]
# How long rows of features and grades wait for earlier ones that are still on their way.
LATENESS_MS = 4 * 3_600_000
FEATURE_COLUMNS = ["topic", "partition", "offset", "symbol", "timestamp_ms", "close",
                   "returns", "ma_5", "ma_20", "volatility"]


def read_topic(spark: SparkSession, bootstrap: str, topic: str,
               max_offsets_per_trigger: int = 2000, starting: str = "latest") -> DataFrame:
    """The live tick topic from a broker (needs Spark's Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger).load())


def read_folder(spark: SparkSession, folder: str, name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream: every file of ``folder``, or with ``name`` the table
    '<name>.parquet' in it (a single file, or a folder of part files as Spark writes it)."""
    source = folder.rstrip("/")
    glob = None
    if name:
        table = f"{source}/{name}.parquet"
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getFileStatus(jpath).isDirectory():
            source = table
        else:
            glob = f"{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(
        f"{folder.rstrip('/')}/{name}.parquet" if name else source).schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def parsed_ticks(messages: DataFrame) -> DataFrame:
    return TM.parse_ticks(messages)


def _tick_features(checkpoint: str, lateness_ms: int, write: Callable[[DataFrame, int], None]) -> EventOrder:
    """Rolling features of each released tick, in (timestamp_ms, ingest_ts nulls first, partition,
    offset) order of its symbol, given to ``write`` with the batch's number."""
    def publish(ticks: DataFrame, batch_id: int, totals: dict) -> dict:
        feats = R.rolling_features(ticks, R.tick_order(), bucket_ms=G.MINUTE_MS)
        write(feats.where(~F.col(EARLIER)).withColumn("timestamp_ms", F.col(EVENT)), batch_id)
        return totals

    # Averages reach 19 rows back and returns 10. A missing close takes the last one before it,
    # so as many rows with a close are kept as without.
    def reach(ticks: DataFrame) -> DataFrame:
        latest = Window.partitionBy("symbol", F.col("close").isNotNull()).orderBy(*[F.desc(c) for c in R.tick_order()])
        return ticks.withColumn("_recency", F.row_number().over(latest)).where("_recency <= 21").drop("_recency")

    return EventOrder(f"{checkpoint}/event-order", lateness_ms, reach, publish)


def _placed() -> Column:
    """True for ticks that have a place in a symbol's order."""
    return F.col("symbol").isNotNull() & F.col("timestamp_ms").isNotNull()


def score_stream(messages: DataFrame, model: PipelineModel, sink_path: str, checkpoint: str,
                 available_now: bool = False, console: bool = False,
                 processing_time: str | None = None) -> StreamingQuery:
    """Score the tick topic and append every scored tick to the predictions table at
    ``sink_path``, partitioned by ingest date. A restart neither loses nor repeats rows.
    ``console`` previews to the console instead.

    Ticks with missing or infinite inputs are labelled UNKNOWN or ERROR. With a rolling-feature
    model, each tick first gets the features of its place in its symbol's order. Ticks are scored
    at once, so one that comes late counts as the newest; those without a symbol or a candle time
    have no features and are UNKNOWN.
    """
    ticks = parsed_ticks(messages)
    if set(M.model_features(model)) <= set(M.OHLC_FEATURES):
        scored = _labelled(ticks, model)
        if console:
            writer = scored.writeStream.format("console").option("truncate", "false")
        else:
            writer = scored.writeStream.format("parquet").partitionBy("ingest_date").option("path", sink_path)
    else:
        def write(rows: DataFrame, batch_id: int, part: str) -> None:
            if console:
                _labelled(rows, model).show(truncate=False)
            else:
                write_batch(_labelled(rows, model), f"{sink_path}/part={part}", batch_id, ("ingest_date",))

        features = _tick_features(checkpoint, 0, lambda rows, batch_id: write(rows, batch_id, "placed"))

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            features(batch.where(_placed()), batch_id)
            write(batch.where(~_placed()).withColumns({c: F.lit(None).cast("double") for c in M.ROLLING_FEATURES}),
                  batch_id, "unplaced")
        writer = ticks.writeStream.foreachBatch(score_batch)
    return _trigger(writer.outputMode("append").option("checkpointLocation", checkpoint), available_now, processing_time).start()


def _labelled(ticks: DataFrame, model: PipelineModel) -> DataFrame:
    return M.direction_label(ticks, model).select(*SCORED_COLUMNS, F.to_date("ingest_ts").alias("ingest_date"))


def tick_feature_stream(messages: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False,
                        lateness_ms: int = LATENESS_MS) -> StreamingQuery:
    """Rolling features per symbol over the tick topic, appended to ``sink_path``. Ticks without a
    symbol or a candle time are skipped; the others appear once they are ``lateness_ms`` old."""
    writer = parsed_ticks(messages).where(_placed()).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_feature_table(sink_path, checkpoint, lateness_ms))
    return _trigger(writer, available_now).start()


def finish_tick_features(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Write the features of the ticks that still wait, when a stream has ended."""
    _feature_table(sink_path, checkpoint, 0).finish(spark)


def _feature_table(sink_path: str, checkpoint: str, lateness_ms: int) -> EventOrder:
    return _tick_features(checkpoint, lateness_ms,
                          lambda rows, batch_id: write_batch(rows.select(*FEATURE_COLUMNS), sink_path, batch_id))


def grade_stream(predictions: DataFrame, accuracy_path: str, checkpoint: str,
                 mode: str = "as_coded", horizon: int = 1, available_now: bool = False,
                 processing_time: str | None = "10 seconds", lateness_ms: int = LATENESS_MS) -> StreamingQuery:
    """Grade predictions as they arrive and append one accuracy snapshot per graded row, once it is
    ``lateness_ms`` old: the grade and the totals over all rows up to it, stamped with the
    processing time."""
    rows = G.evaluable(predictions).select("doc_id", "symbol", "timestamp_ms", "ingest_ts", "close", "prediction")
    writer = rows.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_accuracy_table(accuracy_path, checkpoint, mode, horizon, lateness_ms))
    return _trigger(writer, available_now, processing_time).start()


def finish_grades(spark: SparkSession, accuracy_path: str, checkpoint: str, mode: str = "as_coded",
                  horizon: int = 1) -> None:
    """Write the snapshots of the predictions that still wait, when a stream has ended."""
    _accuracy_table(accuracy_path, checkpoint, mode, horizon, 0).finish(spark)


def _accuracy_table(accuracy_path: str, checkpoint: str, mode: str, horizon: int, lateness_ms: int) -> EventOrder:
    if mode not in G.MODES:
        raise ValueError(f"mode must be one of {G.MODES}")

    def publish(rows: DataFrame, batch_id: int, totals: dict) -> dict:
        graded = G.grade(rows, mode, horizon, carry=(EARLIER, EVENT)).where(~F.col(EARLIER)).persist()
        try:
            running = G.running_totals(graded, G.global_order(), F.floor(F.col("timestamp_ms") / F.lit(G.MINUTE_MS)), "correct")
            total = F.col("total") + totals.get("total", 0)
            hits = F.col("correct_total") + totals.get("correct_total", 0)
            path = write_batch(running.select(
                F.current_timestamp().alias("@timestamp"), "doc_id", "symbol", F.col(EVENT).alias("timestamp_ms"),
                F.col("graded_prediction").alias("prediction"), "correct", total.alias("total"),
                hits.alias("correct_total"), (hits / total).alias("accuracy")), accuracy_path, batch_id)
        finally:
            graded.unpersist()
        last = rows.sparkSession.read.parquet(path).agg(F.max("total").alias("total"), F.max("correct_total").alias("correct_total"))
        return totals | {k: v for k, v in last.first().asDict().items() if v is not None}

    def reach(rows: DataFrame) -> DataFrame:
        latest = Window.partitionBy("symbol").orderBy(F.desc("timestamp_ms"), F.desc("ingest_ts"), F.desc("doc_id"))
        return rows.withColumn("_recency", F.row_number().over(latest)).where(F.col("_recency") <= horizon).drop("_recency")

    return EventOrder(f"{checkpoint}/event-order", lateness_ms, reach, publish)


def label_series_stream(predictions: DataFrame, serving_path: str, checkpoint: str,
                        width: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Per-bucket label counts kept current in a serving table.

    A streaming aggregation in update mode (no watermark, so no row is discarded as late):
    each micro-batch appends only the (bucket, label) counts it changed, under its batch id;
    ``read_label_series`` takes the newest count per key.
    """
    w = parse_duration_ms(width)
    counts = predictions.where(F.col("ingest_ts").isNotNull() & F.col("prediction").isNotNull()) \
        .groupBy(bucket_start_ms(epoch_ms(F.col("ingest_ts")), w).alias("bucket_ms"),
                 "prediction").agg(F.count(F.lit(1)).alias("count"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(serving_path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_label_series(spark: SparkSession, serving_path: str) -> DataFrame:
    log = spark.read.parquet(serving_path)
    best = log.groupBy("bucket_ms", "prediction").agg(F.max_by("count", "batch_id").alias("count"))
    return best.select("bucket_ms", "prediction", F.col("count").cast("bigint").alias("count"))


_LATEST_COLUMNS = ["doc_id", "ingest_ts", "timestamp_ms", "exchange", "open", "high", "low",
                   "close", "volume", "prediction"]


def latest_quote_stream(predictions: DataFrame, serving_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """The newest prediction and row count per symbol, kept in a changelog table: each
    micro-batch appends the symbols it changed under its batch id; readers take the row of
    the greatest batch id per symbol (``read_latest_quotes``)."""
    latest = newest_per_symbol(predictions, _LATEST_COLUMNS)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(serving_path)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_latest_quotes(spark: SparkSession, serving_path: str) -> DataFrame:
    log = spark.read.parquet(serving_path)
    newest = log.groupBy("symbol").agg(
        F.max_by(F.struct("rows", *_LATEST_COLUMNS), "batch_id").alias("_n"))
    return newest.select("symbol", "_n.*")


_DOCUMENT_TYPE = "`@timestamp` string, timestamp_ms bigint, symbol string, exchange string, open double, high double, " \
                 "low double, close double, volume double, prediction string"


def document_stream(predictions: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write scored ticks to the document store at ``store`` as they stream in: one JSON document per
    row under its doc_id. A repeated batch replaces its own documents. (For a search server, use
    ``sinks.document_batch_writer`` instead.)"""
    def publish(rows: DataFrame, batch_id: int) -> None:
        found = to_documents(rows.withColumn("ts_iso", iso_utc_text(F.col("ingest_ts"))), "doc_id")
        document = F.to_json(F.struct(*found.drop("doc_id").columns), {"ignoreNullFields": "false"})
        write_batch(found.select("doc_id", document.alias("document")), store, batch_id)

    return _trigger(predictions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), available_now).start()


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents and their fields, with ingest_ts from '@timestamp'."""
    rows = spark.read.parquet(store).select("doc_id", "document", F.from_json("document", _DOCUMENT_TYPE).alias("_d"))
    return rows.select("doc_id", "document", parse_iso_instant(F.col("_d.@timestamp")).alias("ingest_ts"), "_d.*").drop("@timestamp")


def _trigger(writer, available_now: bool, processing_time: str | None = None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer
