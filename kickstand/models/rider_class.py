"""Casual/member ride classification, and detection of casual riders who behave like members."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.conditions import indicator
from kickstand.functions.rides import is_casual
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
from kickstand.operators.ordered import assign_range_blocks, with_running_totals
from kickstand.schema import MINUTES, ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.folders import Folder
from kickstand.sources.scratch import materialize, scratch_path

# Pseudocount added to each class to smooth low-volume stations towards an even class ratio.
_STATION_PRIOR = 3


@dataclass(frozen=True)
class RiderClassModel:
    """A logistic regression scorecard on a ride's hour, season, duration, speed and start station.

    `stations` holds the training ride counts per start station and class. It is kept as a
    DataFrame because the number of distinct station names grows with the data.
    """

    stations: DataFrame
    scorecard: Scorecard

    @classmethod
    def train(cls, rides: DataFrame) -> "RiderClassModel":
        """Train on the rides whose class is exactly "member" or "casual"."""
        labelled_df = _filter_known_rider_classes(rides)
        station_counts = materialize(
            labelled_df.groupBy(ORIGIN).agg(
                F.count_if(is_casual()).alias("station_casual"),
                F.count_if(~is_casual()).alias("station_member"),
            )
        )
        label = is_casual().cast("int")
        train_df = _leave_one_out_counts(
            with_geometry(labelled_df).join(station_counts, ORIGIN)
        )
        estimator = LogisticRegression(regParam=0.002, maxIter=40, tol=1e-5)
        return cls(
            station_counts,
            Scorecard.fit(train_df, _build_features(), label, estimator, (0.0, 1.0)),
        )

    def save(self, path: str) -> None:
        """Save the model atomically to a new directory."""
        with Folder(self.stations.sparkSession, path).publish() as staging:
            self.stations.write.parquet((staging / "stations").path)
            staging.write_note("scorecard.json", self.scorecard.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiderClassModel":
        """Load a model written by `save`."""
        folder = Folder(spark, path)
        scorecard = Scorecard.from_json(folder.read_note("scorecard.json"))
        return cls(spark.read.parquet((folder / "stations").path), scorecard)

    def predict(self, rides: DataFrame, trained_on: bool = False) -> DataFrame:
        """Add `casual_probability`. Set `trained_on` for training rides to avoid target leakage."""
        probability = 1 / (1 + F.exp(-self.scorecard.score(_build_features())))
        joined = with_geometry(rides).join(self.stations, ORIGIN, "left")
        if trained_on:
            joined = _leave_one_out_counts(joined)
        return joined.select(*rides.columns, probability.alias("casual_probability"))


def rank_likely_converts(
    rides: DataFrame, model: RiderClassModel, trained_on: bool = True
) -> DataFrame:
    """Rank (start station, hour) pairs by the total member probability of their casual rides.

    `likely_converts` sums each casual ride's predicted probability of being a member ride, and
    `member_like_rides` counts the rides where that probability exceeds 0.5.
    `trained_on` indicates whether the model was trained on these rides.
    """
    member_probability = (1 - F.col("casual_probability")).cast("decimal(7,6)")
    station_hours = (
        model.predict(rides.filter(is_casual()), trained_on)
        .groupBy(ORIGIN, "start_hour")
        .agg(
            F.count("*").alias("casual_rides"),
            F.count_if(member_probability > 0.5).alias("member_like_rides"),
            F.avg(member_probability).cast("double").alias("mean_likeness"),
            F.sum(member_probability).cast("double").alias("likely_converts"),
        )
    )
    order_by = [F.desc("likely_converts"), ORIGIN, "start_hour"]
    blocks = assign_range_blocks(station_hours, order_by)
    ranked = with_running_totals(blocks, [], order_by, {"target_rank": F.lit(1)})
    return ranked.select("target_rank", *station_hours.columns)


def _leave_one_out_counts(rides: DataFrame) -> DataFrame:
    """Subtract each ride from its station's class counts to avoid target leakage."""
    indicators = {
        f"station_{name}": indicator(F.col("member_casual") == name)
        for name in RIDER_CLASSES
    }
    return rides.withColumns(
        {column: F.col(column) - flag for column, flag in indicators.items()}
    )


def _filter_known_rider_classes(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("member_casual").isin(*RIDER_CLASSES))


def _build_features() -> dict[str, Feature]:
    def smooth(count_column: str) -> Column:
        return F.coalesce(count_column, F.lit(0)) + _STATION_PRIOR

    speed = binned_feature(F.log2(F.col("km") / F.col(MINUTES) * 60), 2, 4.5, 10)
    return {
        "hour": hour_of_week(),
        "season": Feature(F.quarter("started_at") - 1, 4),
        "length": binary_feature(F.col("round_trip")).by(
            binned_feature(F.log2(MINUTES), 2, 6, 4)
        ),
        "speed": categorical_feature("rideable_type", BIKE_TYPES).by(speed),
        "station": binned_feature(
            F.log(smooth("station_casual") / smooth("station_member")), -2, 2, 10
        ),
    }


def rider_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rider class model, then reload it and score the held-out days."""
    train_df, test_df = split_by_day(
        _filter_known_rider_classes(load_cleaned(spark, data_dir))
    )
    path = scratch_path(spark, "rider_class_model")
    RiderClassModel.train(train_df).save(path)
    predictions = RiderClassModel.load(spark, path).predict(test_df)
    return predictions.select(
        "ride_id", "started_at", "member_casual", "casual_probability"
    )


def member_like_casual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations and hours by their volume of casual rides that resemble member rides."""
    rides = load_cleaned(spark, data_dir)
    return rank_likely_converts(rides, RiderClassModel.train(rides))
