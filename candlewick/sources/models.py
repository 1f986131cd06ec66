"""Publishing models for the live stream: versioned folders and markers of published ones.

A new model is written in full to its own version folder first; only then is an empty
marker named after the version added under ``_published/``. The current model is the newest
marked version, so a scoring job never loads a half-written model, and nothing is ever
deleted or replaced in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

MARKERS = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_model(spark: SparkSession, model: PipelineModel, publish_dir: str) -> str:
    """Save ``model`` under a new version folder of ``publish_dir`` and mark it published."""
    version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%fZ")
    root = publish_dir.rstrip("/")
    target = f"{root}/{version}"
    model.write().save(target)
    marker, fs = _fs(spark, f"{root}/{MARKERS}/{version}")
    fs.create(marker, False).close()
    return target


def current_model_path(spark: SparkSession, publish_dir: str) -> str:
    """Folder of the newest published version (raises when nothing is published)."""
    root = publish_dir.rstrip("/")
    markers, fs = _fs(spark, f"{root}/{MARKERS}")
    versions = sorted(s.getPath().getName() for s in fs.listStatus(markers))
    if not versions:
        raise FileNotFoundError(f"no model published in {publish_dir}")
    return f"{root}/{versions[-1]}"


def load_current_model(spark: SparkSession, publish_dir: str) -> PipelineModel:
    """The newest published model (raises if there is none or it cannot be read)."""
    return PipelineModel.load(current_model_path(spark, publish_dir))


def load_model(spark: SparkSession, model: PipelineModel | str) -> PipelineModel:
    """A model given as such, as the folder it is saved in, or as a publish folder."""
    if not isinstance(model, str):
        return model
    return load_current_model(spark, model) if is_publish_dir(spark, model) else PipelineModel.load(model)


def is_publish_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds published-version markers (not a single model folder)."""
    markers, fs = _fs(spark, f"{path.rstrip('/')}/{MARKERS}")
    return bool(fs.exists(markers))
