"""Station and route rankings by cleaned ride count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.aggregates import share_of_group_total
from kickstand.functions.times import month_index, truncate_to_month, year_month
from kickstand.operators import ranking
from kickstand.operators.joins import join_null_safe
from kickstand.operators.quantiles import histogram, quantile
from kickstand.operators.ranking import rank_by_count, top_per_group
from kickstand.operators.reshape import ride_ends
from kickstand.schema import DESTINATION, MINUTES, ORIGIN, ROUTE
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.scratch import materialize


def rank_start_and_end_stations(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` start stations and top `k` end stations by ride count, in one scan."""
    ends = ride_ends(cleaned, "side", "station_name")
    counts = ends.groupBy(*ends.columns).agg(F.count("*").alias("count_station"))
    order_by = [F.desc("count_station"), "station_name"]
    top_stations = top_per_group(counts, ["side"], order_by, k, "station_rank")
    return top_stations.select("side", "station_rank", "station_name", "count_station")


def rank_stations_per_class(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` stations per rider class and side, with the class's share of their rides."""
    ends = ride_ends(cleaned, "member_casual", "side", "station_name")
    counts = (
        ends.groupBy(*ends.columns)
        .agg(F.count("*").alias("rides"))
        .withColumn(
            "station_share", share_of_group_total("rides", "side", "station_name")
        )
    )
    keys = ["member_casual", "side"]
    top_stations = top_per_group(
        counts, keys, [F.desc("rides"), "station_name"], k, "station_rank"
    )
    return top_stations.select(
        *keys, "station_rank", "station_name", "rides", "station_share"
    )


def rank_routes_per_class(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Return each rider class's top `k` routes by ride count, with their median duration.

    The top routes are selected first so that only their durations are shuffled.
    """
    keys = ["member_casual", *ROUTE]
    counts = cleaned.groupBy(*keys).agg(F.count("*").alias("rides"))
    top_routes = top_per_group(
        counts, ["member_casual"], [F.desc("rides"), *ROUTE], k, "route_rank"
    )
    top_route_rides = join_null_safe(cleaned, materialize(top_routes), keys)
    group_keys = ["member_casual", "route_rank", *ROUTE, "rides"]
    durations = histogram(top_route_rides, group_keys, MINUTES)
    return durations.groupBy(*group_keys).agg(quantile(MINUTES).alias("median_minutes"))


def compute_monthly_rank_changes(cleaned: DataFrame) -> DataFrame:
    """Rank start stations per month, with the places gained since the previous calendar month."""
    counts = cleaned.groupBy(
        truncate_to_month("started_at").alias("period"), ORIGIN
    ).agg(F.count("*").alias("rides"))
    prev_month_window = (
        Window.partitionBy(ORIGIN).orderBy(month_index("period")).rangeBetween(-1, -1)
    )
    return rank_by_count(counts, ["period"], "rides", "station_rank").select(
        year_month("period").alias("start_month"),
        ORIGIN,
        "rides",
        "station_rank",
        (F.max("station_rank").over(prev_month_window) - F.col("station_rank")).alias(
            "places_gained"
        ),
    )


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rides that start at each station, busiest first."""
    return ranking.station_counts(load_cleaned(spark, data_dir), ORIGIN)


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten start stations by cleaned ride count."""
    return ranking.top_stations(load_cleaned(spark, data_dir), ORIGIN)


def top_end_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten end stations by cleaned ride count."""
    return ranking.top_stations(load_cleaned(spark, data_dir), DESTINATION)


def top_stations_by_rider_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten start and end stations for each rider class."""
    return rank_stations_per_class(load_cleaned(spark, data_dir))


def top_routes_by_rider_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes for each rider class, with their median duration."""
    return rank_routes_per_class(load_cleaned(spark, data_dir))


def station_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in station rank."""
    return compute_monthly_rank_changes(load_cleaned(spark, data_dir))
