"""Impute missing values in raw rides from the station register so that cleaning drops fewer rides.

A repaired table retains the raw table's columns and is a drop-in replacement for it in any job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.conditions import case_when, is_true
from kickstand.functions.geo import distance_km, is_valid_point
from kickstand.functions.rides import passes_cleaning, is_out_of_station
from kickstand.operators.joins import SiteIndex
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import ENDS, RideEnd
from kickstand.sources.inputs import load

_REGISTER_COORDINATE_COLUMNS = ("listed_lat", "listed_lng")


def repair(
    trips: DataFrame,
    stations: DataFrame,
    snap_radius_m: float = 150,
    max_distance_m: float = 500,
) -> DataFrame:
    """Impute missing station fields, recording any method used in `start_repair` and `end_repair`.

    - "snapped": name and id are missing, and come from the nearest station within `snap_radius_m`.
    - "named": the name is missing, and is looked up by id. Ids get reused, so this is skipped if
      the ride end is more than `max_distance_m` from that station.
    - "placed": coordinates are missing or invalid, and come from the station matching id and name.
    """
    station_index = SiteIndex(stations, "station_id", snap_radius_m)
    for end in ENDS:
        trips = _repair_ride_end(
            _with_nearest_station_id(trips, end, station_index),
            end,
            stations,
            max_distance_m,
        )
    return trips


def measure_repair_impact(
    trips: DataFrame, stations: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Count repaired rides per rider class, and rides that pass cleaning before and after repair."""
    flagged_trips = trips.withColumn("was_kept", passes_cleaning(options))
    return (
        repair(flagged_trips, stations)
        .groupBy("member_casual")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count(F.coalesce("start_repair", "end_repair")).alias("repaired_rows"),
            F.count_if("was_kept").alias("kept_before"),
            F.count_if(passes_cleaning(options)).alias("kept_after"),
        )
    )


def _with_nearest_station_id(
    trips: DataFrame, end: RideEnd, station_index: SiteIndex
) -> DataFrame:
    """Add the `station_id` join key: the ride end's own id, or that of the station it snaps to."""
    can_snap = is_out_of_station(end) & is_valid_point(end.point)
    point = {
        "lat": F.when(can_snap, F.col(end.lat)),
        "lng": F.when(can_snap, F.col(end.lng)),
    }
    snapped = station_index.with_nearest(trips.withColumns(point))
    return snapped.select(
        *trips.columns, F.coalesce(end.id, "station_id").alias("station_id")
    )


def _repair_ride_end(
    trips: DataFrame, end: RideEnd, stations: DataFrame, max_distance_m: float
) -> DataFrame:
    station_lookup = stations.select("station_id", "station_name", "lat", "lng")
    station_lookup = station_lookup.toDF(
        "station_id", "listed_name", *_REGISTER_COORDINATE_COLUMNS
    )
    can_fill_name = F.isnull(end.name) & F.isnotnull("listed_name")
    is_too_far = is_true(
        1000 * distance_km(end.point, _REGISTER_COORDINATE_COLUMNS) > max_distance_m
    )
    can_fill_coordinates = ~is_valid_point(end.point) & is_valid_point(
        _REGISTER_COORDINATE_COLUMNS
    )
    cases = [
        (can_fill_name & F.isnull(end.id), "snapped"),
        (can_fill_name & ~is_too_far, "named"),
        (can_fill_coordinates & (F.col(end.name) == F.col("listed_name")), "placed"),
    ]
    method_column = f"{end.side}_repair"
    fill_sources = {
        end.id: ("station_id", ["snapped"]),
        end.name: ("listed_name", ["snapped", "named"]),
        end.lat: ("listed_lat", ["placed"]),
        end.lng: ("listed_lng", ["placed"]),
    }
    filled_columns = {
        column: F.when(F.col(method_column).isin(methods), F.col(source)).otherwise(
            F.col(column)
        )
        for column, (source, methods) in fill_sources.items()
    }
    joined = trips.join(station_lookup, "station_id", "left").withColumn(
        method_column, case_when(cases)
    )
    return joined.withColumns(filled_columns).drop(*station_lookup.columns)


def repair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing station names, ids and coordinates from the station register."""
    return repair(load(spark, data_dir, "trips"), load(spark, data_dir, "stations"))


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many more rides in each rider class pass cleaning after repair."""
    return measure_repair_impact(
        load(spark, data_dir, "trips"), load(spark, data_dir, "stations")
    )
