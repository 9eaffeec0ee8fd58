"""Versioned model storage. Retraining adds a version to the folder, and scoring loads the latest complete one."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from annals.sinks.files import Folder

_LATEST_VERSION_FILE = "versions/latest.json"


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    folder = Folder(spark, model_dir)
    version = uuid.uuid4().hex
    model.save(folder.path(f"versions/{version}"))
    folder.put(_LATEST_VERSION_FILE, {"version": version})


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    folder = Folder(spark, model_dir)
    latest = folder.read(_LATEST_VERSION_FILE)
    if latest is None:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return PipelineModel.load(folder.path(f"versions/{latest['version']}"))
