"""Predict which newly seen grants will soon be corrected."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import timestamp_sql, utc_midnight, utc_date_sql
from annals.models.store import load_model, save_model
from annals.operators.groups import aggregate_by_keys, top_n_per_group
from annals.operators.versions import get_first_versions
from annals.reports.views import grant_fields
from annals.session import materialize, tidying_up, new_work_folder
from annals.sources.tables import read_table

# All features are available when a grant is first seen. Numeric ones are bucketed so that many grants share a value.
_FEATURES = {
    "instrument": "instrument",
    "agency_level": "agency_level",
    "has_project": "has_project",
    "lacks_amount": "amount IS NULL",
    "magnitude": "round(2 * log2(1 + abs(amount))) / 2",
    # Corrections come soon after registration, so a grant that is already old when first seen rarely gets more.
    "age_class": f"string(int(log2(1 + greatest(datediff({utc_date_sql('valid_from')}, reg_date), 0)) / 2))",
}


def label_grants(history: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the features of each key's first version, labelled by whether it changed within ``window_days``."""
    distinct_versions = aggregate_by_keys(
        history, ["natural_key", "row_hash"], since="min(valid_from)"
    )
    first_corrections = (
        top_n_per_group(distinct_versions, ["natural_key"], "since", 2, "place")
        .where("place = 2")
        .select("natural_key", "since")
    )
    first_versions = get_first_versions(
        history, **grant_fields("instrument", "agency_level", "has_project", "amount")
    )
    return first_versions.join(first_corrections, "natural_key", "left").selectExpr(
        "natural_key",
        "valid_from",
        f"coalesce(unix_micros(since) - unix_micros(valid_from) <= {window_days} * 86400000000, false) AS corrected",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )


def train_risk_model(grants: DataFrame, model_dir: str) -> bool:
    """Fit and save a logistic regression. Skip training and return ``False`` if either class is missing.

    Identical examples are aggregated into weighted rows, so the solver's iterations never rescan the grants.
    """
    labelled = grants.selectExpr(*_FEATURES, "double(corrected) AS label")
    examples = materialize(
        aggregate_by_keys(labelled, labelled.columns, weight="count(*)"),
        "risk-examples",
    )
    if examples.select("label").distinct().count() < 2:
        return False
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30, tol=1e-5),
    ]
    save_model(grants.sparkSession, Pipeline(stages=stages).fit(examples), model_dir)
    return True


def score_risk(grants: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``risk`` score, rounded to hide floating-point noise from summation order in training."""
    scored = load_model(grants.sparkSession, model_dir).transform(grants)
    return scored.select(
        *grants.columns, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


@tidying_up
def predict_grant_correction(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = utc_midnight(2025, 1, 1),
) -> DataFrame:
    """Train on grants first seen before ``cutoff``, and score the correction risk of those seen from then on."""
    model_dir = model_dir or new_work_folder(spark, "risk-model")
    grants = materialize(
        label_grants(read_table(spark, data_dir, "grant_history")), "labelled-grants"
    )
    train_df, inference_df = (
        grants.where(f"valid_from {op} {timestamp_sql(cutoff)}") for op in ("<", ">=")
    )
    has_model = train_risk_model(train_df, model_dir)
    scored = (
        score_risk(inference_df, model_dir)
        if has_model
        else inference_df.withColumn("risk", F.lit(0.5))
    )
    return scored.select("natural_key", "corrected", "risk")
