"""Destination prediction from a ride's start location."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.geo import grid_cell, is_valid_point
from kickstand.models.features import split_by_day
from kickstand.operators.ranking import top_per_group
from kickstand.operators.reshape import compute_once, stack
from kickstand.schema import DESTINATION, ORIGIN, START
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.scratch import materialize

TOP_K = 3

# Start location levels from finest to coarsest, each with the minimum number of rides that a
# destination needs at that level to be a candidate.
_MIN_RIDES = {"station": 3, "neighbourhood": 3, "quarter": 2, "anywhere": 1}


@dataclass(frozen=True)
class DestinationModel:
    """A backoff model of the most frequent destinations per start station and enclosing area.

    Predictions come from the finest location level with enough rides. Low-volume and unseen
    stations fall back to their neighbourhood, and rides without coordinates to the global ranking.
    """

    favourites: DataFrame

    @classmethod
    def train(cls, rides: DataFrame) -> "DestinationModel":
        """Compute the top destinations for all location levels in a single scan."""
        levels = (
            {"circle": F.lit(level), "place": F.col(level), "needed": F.lit(min_rides)}
            for level, min_rides in _MIN_RIDES.items()
        )
        counts = (
            compute_once(rides, **_location_levels())
            .groupBy(*_MIN_RIDES, DESTINATION)
            .count()
            .select(stack(*levels), DESTINATION, "count")
            .groupBy("circle", "place", "needed", DESTINATION)
            .agg(F.sum("count").alias("rides"))
            .filter(F.col("rides") >= F.col("needed"))
        )
        group_keys = ["circle", "place"]
        top_k = top_per_group(
            counts, group_keys, [F.desc("rides"), DESTINATION], TOP_K, "rank"
        )
        ranked = F.sort_array(F.collect_list(F.struct("rank", DESTINATION)))[
            DESTINATION
        ]
        return cls(
            materialize(top_k.groupBy(*group_keys).agg(ranked.alias("destinations")))
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `guess_1` to `guess_3`, using only the cleaned start name and start coordinates."""
        *local_levels, global_level = _MIN_RIDES
        global_top_k = self._favourites_of(global_level).select("destinations").scalar()
        joined = compute_once(rides, **_location_levels()).withColumn(
            f"from_{global_level}", global_top_k
        )
        for level in local_levels:
            lookup_df = self._favourites_of(level).toDF(level, f"from_{level}")
            joined = joined.join(lookup_df, level, "left")
        candidates = (F.coalesce(f"from_{level}", F.array()) for level in _MIN_RIDES)
        joined = joined.withColumn("guesses", F.array_distinct(F.concat(*candidates)))
        predictions = (
            F.get("guesses", i).alias(f"guess_{i + 1}") for i in range(TOP_K)
        )
        return joined.select(*rides.columns, *predictions)

    def _favourites_of(self, level: str) -> DataFrame:
        return self.favourites.filter(F.col("circle") == level).drop("circle")


def _location_levels() -> dict[str, Column]:
    def build_grid_key(cells_per_degree: int) -> Column:
        cell = F.concat_ws(",", *grid_cell(START.point, cells_per_degree))
        return F.when(is_valid_point(START.point), cell)

    location_keys = (F.col(ORIGIN), build_grid_key(96), build_grid_key(24), F.lit(""))
    return dict(zip(_MIN_RIDES, location_keys))


def predict_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three destinations of each held-out ride, as if its end were missing."""
    train_df, test_df = split_by_day(load_cleaned(spark, data_dir))
    predictions = DestinationModel.train(train_df).predict(test_df)
    return predictions.select(
        "ride_id", "started_at", DESTINATION, *predictions.columns[-TOP_K:]
    )
