"""Fare model trained on completed rides to estimate the price to quote at booking.

A fare is a distance-based tariff multiplied by factors for product, city and time of day. The model is therefore
linear in log price, which also keeps every estimate positive.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.errors import InputNotReady
from lakemart.functions.columns import alias_columns
from lakemart.functions.numbers import or_zero
from lakemart.functions.times import hour_of_day
from lakemart.periods import epoch_seconds
from lakemart.plans.rides.rules import is_completed
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_count
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("product", "city", "hour_of_day")
NUMERIC_FEATURES = ("log_distance", "log_distance_squared")
# Distances are normalised by this value, which is also imputed for missing distances.
REFERENCE_DISTANCE_METRES = 5000
# Cap on the absolute log distance in the quadratic term. Beyond it, the tariff curve is extrapolated linearly.
QUADRATIC_LOG_DISTANCE_CAP = 3.0


def _is_valid_training_order() -> Column:
    return is_completed() & (F.col("price") > 0) & (F.col("distance") > 0)


def _build_booking_features(orders: DataFrame) -> DataFrame:
    log_distance = or_zero(F.log(F.col("distance") / REFERENCE_DISTANCE_METRES))
    categorical_columns = zip(
        CATEGORICAL_FEATURES,
        (F.col("product_id"), F.col("city_id"), hour_of_day("create_time")),
    )
    return orders.select(
        "order_id",
        F.when(_is_valid_training_order(), F.col("price")).alias("actual_price"),
        log_distance.alias("log_distance"),
        F.pow(F.least(F.abs(log_distance), F.lit(QUADRATIC_LOG_DISTANCE_CAP)), 2).alias(
            "log_distance_squared"
        ),
        *(
            F.coalesce(column.cast("string"), F.lit("unknown")).alias(name)
            for name, column in categorical_columns
        ),
    )


def fit_fare_model(orders: DataFrame) -> PipelineModel:
    """Fit the fare model on completed orders with a positive price and distance.

    Orders are grouped by categorical features and distance bucket, and each group is averaged into one weighted
    example. Orders are thus scanned only once, and fitting runs on a table that does not grow with order volume.
    """
    buckets = _build_booking_features(
        orders.filter(_is_valid_training_order())
    ).groupBy(*CATEGORICAL_FEATURES, F.floor(F.col("log_distance") * 10))
    aggregates = {
        "label": F.avg(F.log("actual_price")),
        "weight": F.count("*"),
        **{name: F.avg(name) for name in NUMERIC_FEATURES},
    }
    examples, example_count = materialize_with_count(
        buckets.agg(*alias_columns(aggregates)).select(
            *CATEGORICAL_FEATURES, *aggregates
        )
    )
    if not example_count:
        raise InputNotReady("there are no completed rides to learn fares from")
    index_columns, vector_columns = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES,
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=vector_columns),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *vector_columns], outputCol="features"
        ),
        # Light L2 regularisation centres each one-hot coefficient group, so an unseen city or product is priced as average.
        LinearRegression(weightCol="weight", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def estimate_fares(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``estimate_price``, along with its ``actual_price`` where valid."""
    scored = model.transform(_build_booking_features(orders))
    return scored.select(
        "order_id", "actual_price", F.exp("prediction").alias("estimate_price")
    )


def evaluate_fare_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row of error metrics comparing estimated and actual prices."""
    error = F.col("estimate_price") - F.col("actual_price")
    return estimates.agg(
        F.count("actual_price").alias("compared_orders"),
        F.avg("actual_price").cast("double").alias("mean_price"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("mean_error"),
    )


def ride_fare_estimate_model(
    spark: SparkSession,
    source_dir: str,
    split_day: date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train the fare model on orders before ``split_day``, store it, and score the orders from that day on.

    Error metrics for these holdout orders are logged and stored in ``app_fare_estimate_quality``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_raw(spark, source_dir, "ride_orders")
    in_training_period = F.col("create_time") < epoch_seconds(
        LOCAL_ZONE.start_of(split_day)
    )

    model = warehouse.store_model(
        "model_fare_estimate", fit_fare_model(orders.filter(in_training_period))
    )
    estimates = warehouse.store(
        "app_fare_estimate", estimate_fares(model, orders.filter(~in_training_period))
    )
    metrics = warehouse.store(
        "app_fare_estimate_quality", evaluate_fare_estimates(estimates)
    )
    logger.info(
        "fare model on the orders from %s on: %s", split_day, metrics.first().asDict()
    )
    return estimates
