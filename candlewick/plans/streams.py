"""Streaming jobs run over a data folder's stored tables.

Each job reads its table as a stream (``availableNow``: every stored row, in as many
micro-batches as the source yields), writes to a sink under a new folder in the checkpoint
root, and returns the sink's contents as a DataFrame. Against a live broker use the
functions of ``candlewick.streaming.jobs`` directly with your own paths and trigger.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import model as M
from candlewick.plans.training import trained_model
from candlewick.session import scratch_path, use_utc
from candlewick.sources.models import load_model
from candlewick.streaming import jobs as J


# Files per micro-batch when a stored table is replayed: keeps each batch bounded however large
# the table is.
REPLAY_FILES_PER_TRIGGER = 8


def _stream_of(spark: SparkSession, data_dir: str, name: str,
               max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    use_utc(spark)
    return J.read_folder(spark, data_dir, name, max_files_per_trigger)


def stream_score_ticks(spark: SparkSession, data_dir: str, model: PipelineModel | str | None = None,
                       output: str | None = None, max_iter: int = 100) -> DataFrame:
    """Score the tick topic with the direction model and append every scored tick to the
    predictions table (partitioned by ingest date). ``model`` is a PipelineModel, a saved
    model folder, or a publish folder (its newest published version; loaded once; an unreadable model
    fails before the stream starts); by default the open/high/low/close model trained on
    this folder's history."""
    model = load_model(spark, model or trained_model(spark, data_dir, features=tuple(M.OHLC_FEATURES), max_iter=max_iter))
    base = output or scratch_path(spark, "stream_score_ticks")
    sink = f"{base}/predictions"
    q = J.score_stream(_stream_of(spark, data_dir, "tick_messages"), model, sink,
                       f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(sink).select(*J.SCORED_COLUMNS)


def stream_tick_features(spark: SparkSession, data_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Rolling features per symbol over the tick topic, also right for ticks that come late."""
    base = output or scratch_path(spark, "stream_tick_features")
    q = J.tick_feature_stream(_stream_of(spark, data_dir, "tick_messages", max_files_per_trigger),
                              f"{base}/features", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    J.finish_tick_features(spark, f"{base}/features", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/features").select(*J.FEATURE_COLUMNS)


def stream_grade_predictions(spark: SparkSession, data_dir: str, mode: str = "as_coded",
                             horizon: int = 1, output: str | None = None,
                             max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Grade stored predictions as they arrive; one accuracy snapshot per graded row with
    the running totals across all symbols."""
    base = output or scratch_path(spark, "stream_grade_predictions")
    q = J.grade_stream(_stream_of(spark, data_dir, "predictions", max_files_per_trigger),
                       f"{base}/accuracy", f"{base}/_checkpoint", mode, horizon,
                       available_now=True)
    q.awaitTermination()
    J.finish_grades(spark, f"{base}/accuracy", f"{base}/_checkpoint", mode, horizon)
    return spark.read.parquet(f"{base}/accuracy").select(
        "doc_id", "symbol", "timestamp_ms", "prediction", "correct", "total", "correct_total",
        "accuracy")


def index_prediction_documents(spark: SparkSession, data_dir: str, output: str | None = None,
                               max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Scored ticks written to the document store that the dashboard and the evaluator read."""
    base = output or scratch_path(spark, "prediction_documents")
    J.document_stream(_stream_of(spark, data_dir, "predictions", max_files_per_trigger), f"{base}/documents",
                      f"{base}/_checkpoint", available_now=True).awaitTermination()
    return J.read_documents(spark, f"{base}/documents")


def stream_prediction_timeseries(spark: SparkSession, data_dir: str, width: str = "1 minute",
                                 output: str | None = None,
                                 max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Per-minute label counts kept current as predictions stream in."""
    base = output or scratch_path(spark, "stream_prediction_timeseries")
    q = J.label_series_stream(_stream_of(spark, data_dir, "predictions", max_files_per_trigger),
                              f"{base}/serving", f"{base}/_checkpoint", width,
                              available_now=True)
    q.awaitTermination()
    return J.read_label_series(spark, f"{base}/serving")


def stream_latest_quotes(spark: SparkSession, data_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Newest prediction and row count per symbol, kept current as predictions stream in."""
    base = output or scratch_path(spark, "stream_latest_quotes")
    q = J.latest_quote_stream(_stream_of(spark, data_dir, "predictions", max_files_per_trigger),
                              f"{base}/serving", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return J.read_latest_quotes(spark, f"{base}/serving")
