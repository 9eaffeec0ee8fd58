"""Classify a call's purpose from its title."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import date_sql
from annals.models.store import load_model, save_model
from annals.reports.views import call_fields
from annals.session import materialize, tidying_up, new_work_folder
from annals.sources.tables import read_current

# Total pseudo-count that additive smoothing gives each purpose, spread evenly across the features.
_PRIOR_WORDS = 1000


def _tokenize_titles(calls: DataFrame) -> DataFrame:
    """Add a ``words`` column with the lowercase tokens of each title."""
    words_sql = r"regexp_extract_all(lower(coalesce(title, '')), r'[\p{L}\p{M}]+', 0)"
    return calls.selectExpr("*", f"{words_sql} AS words")


def train_purpose_model(
    calls: DataFrame, model_dir: str, num_features: int = 2**15
) -> None:
    """Fit and save a naive Bayes model that predicts ``purpose`` from the words in ``title``.

    Words are hashed into ``num_features`` buckets, so every word is used and no vocabulary has to be collected.
    """
    stages = [
        StringIndexer(
            inputCol="purpose", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=_PRIOR_WORDS / num_features),
    ]
    indexer, *scoring_stages = (
        Pipeline(stages=stages).fit(_tokenize_titles(calls)).stages
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_purpose", labels=indexer.labels
    )
    save_model(
        calls.sparkSession, PipelineModel([*scoring_stages, label_converter]), model_dir
    )


def predict_purposes(calls: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_purpose`` and its ``confidence``. Only the ``title`` is used."""
    scored = load_model(calls.sparkSession, model_dir).transform(
        _tokenize_titles(calls)
    )
    confidence = F.round(F.array_max(vector_to_array("probability")), 6)
    return scored.select(
        *calls.columns, "predicted_purpose", confidence.alias("confidence")
    )


@tidying_up
def classify_call_purpose(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on calls registered before ``cutoff`` that have a purpose, and predict the purpose of all other calls."""
    model_dir = model_dir or new_work_folder(spark, "purpose-model")
    current_calls = read_current(
        spark, data_dir, "call_history", **call_fields("title", "purpose")
    )
    is_known_sql = f"coalesce(purpose IS NOT NULL AND reg_date < {date_sql(cutoff)}, false) AS is_known"
    calls = materialize(
        current_calls.selectExpr("natural_key", "title", "purpose", is_known_sql),
        "call-titles",
    )
    train_df = calls.where("is_known")
    inference_df = calls.where("NOT is_known")
    if train_df.isEmpty():
        predictions = inference_df.selectExpr(
            "*", "string(NULL) AS predicted_purpose", "double(NULL) AS confidence"
        )
    else:
        train_purpose_model(train_df, model_dir)
        predictions = predict_purposes(inference_df, model_dir)
    return predictions.drop("title", "is_known")
