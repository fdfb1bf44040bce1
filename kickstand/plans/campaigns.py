"""Station and rider targeting for membership campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.functions.aggregates import total, sum_if
from kickstand.functions.geo import is_valid_point
from kickstand.functions.rides import is_casual, is_round_trip, is_weekend
from kickstand.functions.times import time_bucket
from kickstand.operators.joins import SiteIndex
from kickstand.operators.ordered import assign_range_blocks, with_running_totals
from kickstand.operators.ranking import top_per_group
from kickstand.operators.reshape import constant_rows
from kickstand.operators.timelines import label_runs
from kickstand.rules import AS_INTENDED
from kickstand.schema import ENDS, ORIGIN, ROUTE
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import create_empty_df

COMMUTE_HOURS = (7, 8, 9, 16, 17, 18)

_SITE_SELECTION_SCHEMA = "site_rank int, station_id string, reached_rides long, added_rides long, covered long"


def rank_commuter_stations(cleaned: DataFrame) -> DataFrame:
    """Rank start stations with casual commutes by their commute count, with a cumulative share."""
    is_commute = is_casual() & ~is_weekend() & F.col("start_hour").isin(*COMMUTE_HOURS)
    stations = (
        cleaned.groupBy(ORIGIN)
        .agg(
            F.count_if(is_commute & ~is_round_trip()).alias("commute_rides"),
            F.count_if(is_casual()).alias("casual_rides"),
            F.count("*").alias("rides"),
        )
        .filter(F.col("commute_rides") > 0)
    )
    order_by = [F.desc("commute_rides"), ORIGIN]
    stations = assign_range_blocks(stations, order_by)
    running_total_exprs = {"target_rank": F.lit(1), "covered": F.col("commute_rides")}
    total_commutes = stations.agg(F.sum("commute_rides")).scalar()
    return with_running_totals(stations, [], order_by, running_total_exprs).select(
        ORIGIN,
        F.col("target_rank").cast("int"),
        "commute_rides",
        "casual_rides",
        (F.col("casual_rides") / F.col("rides")).alias("casual_share"),
        (F.col("covered") / total_commutes).alias("cumulative_share"),
    )


def find_lookalikes(
    cleaned: DataFrame, num_seeds: int = 10, num_matches: int = 5
) -> DataFrame:
    """Match each top casual station to others by cosine similarity of casual hour-of-week usage."""
    hour_keys = ["day_of_week", "start_hour"]
    station_window = Window.partitionBy("station_name")
    profiles = materialize(
        cleaned.filter(is_casual())
        .groupBy(F.col(ORIGIN).alias("station_name"), *hour_keys)
        .count()
        .select(
            "station_name",
            *hour_keys,
            F.sum("count").over(station_window).alias("casual_rides"),
            (
                F.col("count") / F.sqrt(F.sum(F.pow("count", 2)).over(station_window))
            ).alias("unit"),
        )
    )
    seed_stations = (
        profiles.select("station_name", "casual_rides")
        .distinct()
        .orderBy(F.desc("casual_rides"), "station_name")
        .limit(num_seeds)
    )
    # The limit keeps both broadcasts small: `num_seeds` stations, with up to 168 hourly rows each.
    seed_profiles = profiles.join(
        F.broadcast(seed_stations), "station_name", "semi"
    ).select(
        F.col("station_name").alias("seed_station"),
        *hour_keys,
        F.col("unit").alias("seed_unit"),
    )
    similarities = (
        profiles.join(F.broadcast(seed_profiles), hour_keys)
        .filter(F.col("station_name") != F.col("seed_station"))
        .groupBy("seed_station", "station_name", "casual_rides")
        .agg(
            F.least(F.sum(F.col("unit") * F.col("seed_unit")), F.lit(1.0)).alias(
                "similarity"
            )
        )
    )
    order_by = [F.round("similarity", 9).desc(), "station_name"]
    matches = top_per_group(
        similarities, ["seed_station"], order_by, num_matches, "match_rank"
    )
    return matches.select(
        "seed_station", "match_rank", "station_name", "similarity", "casual_rides"
    )


def find_group_rides(
    cleaned: DataFrame, max_gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find sessions of two or more distinct rides per route, with start gaps up to `max_gap`."""
    bucket_keys = [*ROUTE, "slot"]
    rides = cleaned.filter(F.isnotnull("ride_id")).withColumn(
        "slot", time_bucket("started_at", max_gap)
    )
    buckets = rides.groupBy(*bucket_keys).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count("*").alias("rows"),
    )
    session_window = Window.partitionBy(*ROUTE, "run")
    session_buckets = label_runs(buckets, ROUTE, max_gap).select(
        *bucket_keys,
        F.min("first_start").over(session_window).alias("first_start"),
        F.max("last_start").over(session_window).alias("last_start"),
        F.sum("rows").over(session_window).alias("rows"),
    )
    session_keys = [*ROUTE, "first_start", "last_start"]
    return (
        rides.join(materialize(session_buckets.filter(F.col("rows") > 1)), bucket_keys)
        .groupBy(*session_keys, "ride_id")
        .agg(F.bool_or(is_casual()).alias("casual"))
        .groupBy(*session_keys)
        .agg(F.count("*").alias("riders"), F.count_if("casual").alias("casual_riders"))
        .filter(F.col("riders") > 1)
    )


def choose_sites(
    rides: DataFrame, stations: DataFrame, radius_m: float = 300, max_sites: int = 10
) -> DataFrame:
    """Greedily select stations for maximum coverage, each adding the most uncovered rides.

    A station covers a ride that starts or ends within `radius_m` of it. Ties go to the smaller
    id, and selection stops early if no station adds coverage. The rides are scanned once and
    counted by their set of covering stations. Every iteration then reuses those counts.
    """
    index = SiteIndex(stations, "station_id", radius_m)
    for end in ENDS:
        lat, lng = (
            F.when(is_valid_point(end.point), F.col(name)) for name in end.point
        )
        rides = index.with_all_in_reach(
            rides.withColumns({"lat": lat, "lng": lng}), end.side
        )
    covering_stations = F.sort_array(F.array_union(*(end.side for end in ENDS))).alias(
        "reach"
    )
    coverage_counts = materialize(rides.groupBy(covering_stations).count())

    site_rows, selected_ids, covered_rides = [], [], 0
    while len(site_rows) < max_sites:
        is_uncovered = ~F.arrays_overlap(
            "reach", F.lit(selected_ids).cast("array<string>")
        )
        best = (
            coverage_counts.withColumn("station_id", F.explode("reach"))
            .groupBy("station_id")
            .agg(total("count"), sum_if(is_uncovered, "count").alias("added"))
            .orderBy(F.desc("added"), "station_id")
            .first()
        )
        if not best or not best.added:
            break
        selected_ids = [*selected_ids, best.station_id]
        covered_rides = covered_rides + best.added
        site_rows.append((len(selected_ids), *best, covered_rides))

    spark = rides.sparkSession
    schema = StructType.fromDDL(_SITE_SELECTION_SCHEMA)
    sites = (
        constant_rows(spark, schema.names, site_rows)
        if site_rows
        else create_empty_df(spark, schema)
    )
    share = (F.col("covered") / coverage_counts.agg(F.sum("count")).scalar()).alias(
        "covered_share"
    )
    sites_with_names = sites.to(schema).join(stations, "station_id")
    return sites_with_names.select(
        "site_rank", "station_id", "station_name", "reached_rides", "added_rides", share
    )


def conversion_target_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by casual commute-hour rides, whose riders benefit most from a membership."""
    return rank_commuter_stations(load_cleaned(spark, data_dir))


def lookalike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations similar to the top casual stations, for extending a successful campaign."""
    return find_lookalikes(load_cleaned(spark, data_dir))


def group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find riders who travel together and are candidates for a group membership."""
    return find_group_rides(load_cleaned(spark, data_dir))


def choose_campaign_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten stations for advertising by their combined coverage of casual rides."""
    casual_rides = load_cleaned(spark, data_dir, AS_INTENDED).filter(is_casual())
    return choose_sites(casual_rides, load(spark, data_dir, "stations"))
