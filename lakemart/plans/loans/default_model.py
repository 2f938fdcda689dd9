"""Predict the probability of first-payment default on phone loans from application data.

Logistic regression is used because its probabilities are calibrated and credit officers can interpret its coefficients.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.errors import InputNotReady
from lakemart.functions.columns import flag
from lakemart.functions.numbers import or_zero, safe_divide, total
from lakemart.plans.loans.risk import get_first_instalments
from lakemart.plans.loans.rules import filter_disbursed_phone_loans
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A first instalment counts as a default if it is more than this many days late.
GRACE_DAYS = 3
# Number of probability bins used to approximate ROC AUC.
SCORE_BINS = 10_000


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Nulls are imputed with 0, and a missing-value indicator captures their effect."""
    amount = F.col("loan_amount")
    income = F.col("annual_income")
    raw_features = {
        "terms": F.col("terms"),
        "kyc_level": F.col("kyc_level"),
        "experience": F.log1p("working_years"),
        "size": F.log(amount),
        "burden": F.log(safe_divide(amount, income)),
        "financed_share": F.log(safe_divide(amount, "apply_amount")),
    }
    imputed_features = {
        f"{name}_value": or_zero(value).cast("double")
        for name, value in raw_features.items()
    }
    return imputed_features | {
        f"{name}_unknown": flag(value.isNull()) for name, value in raw_features.items()
    }


def build_labelled_loans(
    orders: DataFrame, repayments: DataFrame, day: date
) -> DataFrame:
    """Return disbursed phone loans with their features and ``label``, which is null until the grace period has passed."""
    matured_instalments = get_first_instalments(repayments, day).filter(
        F.col("age") > GRACE_DAYS
    )
    labels = matured_instalments.select(
        "order_id", flag(F.col("delay") > GRACE_DAYS).alias("label")
    )
    features = _feature_columns()
    loans = (
        filter_disbursed_phone_loans(orders)
        .withColumns(features)
        .select("order_id", "entry_date", *features)
    )
    return loans.join(labels, "order_id", "left")


def fit_default_model(loans: DataFrame) -> PipelineModel:
    """Fit the model on the loans with a non-null label."""
    training_data = loans.filter(F.col("label").isNotNull())
    if training_data.isEmpty():
        raise InputNotReady(
            "there are no loans with a decided first instalment to learn from"
        )
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training_data)


def score_loans(model: PipelineModel, loans: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1].alias("default_probability")
    return model.transform(loans).select("order_id", "label", probability)


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled scores: observed and predicted default rates, and ROC AUC."""
    bins = (
        scores.filter(F.col("label").isNotNull())
        .groupBy(F.floor(F.col("default_probability") * SCORE_BINS).alias("step"))
        .agg(
            F.sum("label").alias("bad"),
            F.sum(1 - F.col("label")).alias("good"),
            F.sum("default_probability").alias("expected"),
        )
    )
    cumulative_bins = bins.withColumn(
        "good_below", F.sum("good").over(Window.orderBy("step")) - F.col("good") / 2
    )
    loan_count = total("bad") + total("good")
    return cumulative_bins.agg(
        loan_count.alias("labelled_loans"),
        safe_divide(F.sum("bad"), loan_count).alias("default_rate"),
        safe_divide(F.sum("expected"), loan_count).alias("mean_probability"),
        safe_divide(
            safe_divide(F.sum(F.col("bad") * F.col("good_below")), F.sum("bad")),
            F.sum("good"),
        ).alias("area_under_roc"),
    )


def first_payment_default_model(
    spark: SparkSession,
    source_dir: str,
    day: date,
    split_day: date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train and save a first-payment default model on loans entered before ``split_day``, then score the rest.

    Evaluation metrics for the holdout loans are logged and stored in ``app_default_score_quality``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_raw(spark, source_dir, "loan_orders")
    repayments = read_raw(spark, source_dir, "loan_repayments")
    loans = materialize(build_labelled_loans(orders, repayments, day))
    in_training_period = F.col("entry_date") < split_day

    model = warehouse.store_model(
        "model_first_payment_default",
        fit_default_model(loans.filter(in_training_period)),
    )
    scores = warehouse.store(
        "app_default_score", score_loans(model, loans.filter(~in_training_period))
    )
    metrics = warehouse.store("app_default_score_quality", evaluate_scores(scores))
    logger.info(
        "default model on the loans from %s on: %s", split_day, metrics.first().asDict()
    )
    return scores
