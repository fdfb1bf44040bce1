"""Ride duration prediction."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.models.features import (
    BIKE_TYPES,
    RIDER_CLASSES,
    Feature,
    binned_feature,
    categorical_feature,
    binary_feature,
    hour_of_week,
    split_by_day,
    with_geometry,
)
from kickstand.models.scorecard import Scorecard
from kickstand.schema import MINUTES
from kickstand.sources.cleaned import load_cleaned

# Fallback prediction for an empty training set.
_DEFAULT_MINUTES = 10


def train_duration_model(rides: DataFrame) -> Scorecard:
    """Regress log duration on distance, rider class, bike type and hour.

    The log transform makes effects multiplicative, limits the influence of rides left running for
    hours, and keeps predictions close to the median. Rounding to 5% steps limits label cardinality.
    """
    label = F.round(F.log(MINUTES) * 20) / 20
    estimator = LinearRegression(regParam=0.001, solver="normal")
    prior_labels = [math.log(_DEFAULT_MINUTES)]
    return Scorecard.fit(
        with_geometry(rides), _build_features(), label, estimator, prior_labels
    )


def predict_durations(rides: DataFrame, model: Scorecard) -> DataFrame:
    """Add a `predicted_minutes` column. The ride's end time is not used."""
    minutes = F.exp(model.score(_build_features())).alias("predicted_minutes")
    return with_geometry(rides).select(*rides.columns, minutes)


def _build_features() -> dict[str, Feature]:
    rider = categorical_feature("member_casual", RIDER_CLASSES).by(
        categorical_feature("rideable_type", BIKE_TYPES)
    )
    return {
        "distance": binned_feature(F.log2("km"), -3, 4, 42),
        "rider": rider.by(binary_feature(F.col("round_trip"))),
        "hour": hour_of_week(),
    }


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model and return predicted and actual durations for the held-out days."""
    train_df, test_df = split_by_day(load_cleaned(spark, data_dir))
    predictions = predict_durations(test_df, train_duration_model(train_df))
    return predictions.select("ride_id", "started_at", MINUTES, "predicted_minutes")
