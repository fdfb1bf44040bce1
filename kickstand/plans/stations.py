"""Station names, coordinates and identities derived from the raw rides."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.aggregates import most_frequent, total, sum_if
from kickstand.functions.conditions import case_when
from kickstand.functions.geo import distance_km, is_valid_point
from kickstand.functions.names import cleaned_name
from kickstand.functions.times import date_of, time_bucket
from kickstand.operators.graph import connected_components
from kickstand.operators.joins import SiteIndex
from kickstand.operators.ordered import BLOCK, with_previous_value
from kickstand.operators.quantiles import continuous_medians
from kickstand.operators.reshape import ride_ends
from kickstand.schema import START
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize

_POINT = ("lat", "lng")

# Initial bucket resolution for the median coordinate search; buckets are a few metres wide.
_POSITION_RESOLUTION = 2**20


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Return usage, most frequent cleaned name, median position and active period per station id."""
    ends = ride_ends(trips, "station_id", "raw_name", "event_time").dropna(
        subset="station_id"
    )
    usage_aggs = (
        F.sum("uses").alias("uses"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    station_stats = (
        ends.groupBy("station_id", "raw_name")
        .agg(
            F.count("*").alias("uses"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .groupBy("station_id", cleaned_name("raw_name").alias("name"))
        .agg(*usage_aggs)
        .groupBy("station_id")
        .agg(
            *usage_aggs,
            F.count("name").alias("name_count"),
            most_frequent("name", "uses").alias("usual_name"),
        )
    )
    points = (
        ride_ends(trips, "station_id", *_POINT).dropna().filter(is_valid_point(_POINT))
    )
    median_positions = continuous_medians(
        points, ["station_id"], _POINT, _POSITION_RESOLUTION
    )
    return station_stats.join(median_positions, "station_id", "left").select(
        "station_id",
        "uses",
        "name_count",
        "usual_name",
        "median_lat",
        "median_lng",
        "first_seen",
        "last_seen",
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the raw name of each start station id.

    Rides are first aggregated to one name per id and day, so the window only sorts daily rows.
    """
    daily_names = (
        trips.dropna(subset=[START.id, START.name, START.time])
        .groupBy(
            F.col(START.id).alias("station_id"),
            date_of(START.time).alias("day"),
            START.name,
        )
        .count()
        .groupBy("station_id", "day")
        .agg(most_frequent(START.name, "count").alias("station_name"))
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    flagged = daily_names.withColumns(
        {
            "renamed": F.col("station_name")
            != F.lag("station_name").over(station_window),
            "is_last_day": F.lead("day").over(station_window).isNull(),
        }
    )
    return (
        flagged.withColumn("period", F.count_if("renamed").over(station_window))
        .groupBy("station_id", "period", "station_name")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("observed_days"),
            F.bool_or("is_last_day").alias("is_current"),
        )
        .select(
            "station_id",
            "first_date",
            "last_date",
            "station_name",
            "observed_days",
            "is_current",
        )
    )


def forward_fill_names(trips: DataFrame) -> DataFrame:
    """Return the last known station name for each ride end that has an id but no name.

    This is an as-of join. Ends with and without a name share one timeline per id, which is
    deduplicated by timestamp and name and processed in one-hour blocks.
    """
    join_keys = ["station_id", "event_time"]
    is_unnamed = F.isnull("raw_name")
    ends = ride_ends(trips, "ride_id", "side", *join_keys, "raw_name").dropna(
        subset="station_id"
    )
    unnamed_ends = materialize(ends.filter(is_unnamed))
    timeline = _prune_ride_ends(
        ride_ends(trips, *join_keys, "raw_name").dropna(subset=join_keys), unnamed_ends
    )
    # On timestamp ties, the smallest name sorts just before the null names, so it fills them.
    order_by = ["event_time", F.desc_nulls_last("raw_name")]
    observed_name = F.when(
        ~is_unnamed,
        F.struct(
            F.col("raw_name").alias("filled_name"),
            F.col("event_time").alias("name_seen_at"),
        ),
    )
    name_lookup = with_previous_value(
        timeline, ["station_id"], order_by, "last", observed_name, only=is_unnamed
    )
    filled = unnamed_ends.join(
        materialize(name_lookup.select(*join_keys, "last.*")), join_keys, "left"
    )
    return filled.select("ride_id", "side", *join_keys, "filled_name", "name_seen_at")


def _prune_ride_ends(ends: DataFrame, unnamed_ends: DataFrame) -> DataFrame:
    """Deduplicate `ends`, assign hourly blocks and prune rows the as-of join cannot match.

    For a station id and hour with no unnamed ends, only the latest end per name is kept.
    """
    hour = time_bucket("event_time", timedelta(hours=1))
    unnamed_counts = materialize(
        unnamed_ends.groupBy("station_id", hour.alias(BLOCK)).count()
    )
    dedup_time_key = F.when(F.isnotnull("count"), F.col("event_time"))
    # Grouping by the join key column would reuse its shuffle and leave a skewed hour in one task.
    return (
        ends.withColumn(BLOCK, hour)
        .join(unnamed_counts, ["station_id", BLOCK], "left")
        .groupBy("station_id", hour.alias(BLOCK), "raw_name", dedup_time_key)
        .agg(F.max("event_time").alias("event_time"))
        .select(*ends.columns, BLOCK)
    )


def snap_out_of_station_ends(
    trips: DataFrame, stations: DataFrame, radius_m: float = 150
) -> DataFrame:
    """Match each out-of-station ride end to the nearest registered station within `radius_m`."""
    ends = ride_ends(trips, "ride_id", "side", *_POINT, "station_id", "raw_name")
    out_of_station = ends.filter(
        F.isnull("station_id") & F.isnull("raw_name") & is_valid_point(_POINT)
    )
    station_index = SiteIndex(stations, "station_id", radius_m)
    return station_index.with_nearest(out_of_station.drop("station_id", "raw_name"))


def reconcile_register(
    trips: DataFrame, stations: DataFrame, max_distance_m: float = 500
) -> DataFrame:
    """Compare rides with the register, returning match status and mismatch counts per station id."""
    register = stations.select(
        "station_id", cleaned_name("station_name"), *_POINT
    ).toDF("listed_id", "listed_name", "listed_lat", "listed_lng")
    ends = ride_ends(trips, "station_id", "raw_name", *_POINT).filter(
        F.isnotnull("station_id")
    )
    is_too_far = (
        1000 * distance_km(_POINT, ("listed_lat", "listed_lng")) > max_distance_m
    )
    # Grouping by the join key itself would prevent skew join optimization for busy stations.
    coalesced_id = F.coalesce("listed_id", "station_id").alias("station_id")
    compared = (
        ends.join(register, F.col("station_id") == F.col("listed_id"), "left")
        .groupBy(coalesced_id, "raw_name", "listed_name", is_too_far.alias("far"))
        .agg(F.count("*").alias("uses"))
        .withColumn("other_name", cleaned_name("raw_name") != F.col("listed_name"))
    )
    is_registered = F.count("listed_id") > 0
    status = case_when(
        [(~is_registered, "unregistered"), (total("uses") == 0, "unused")], "matched"
    )
    return (
        compared.unionByName(register.select("listed_id"), allowMissingColumns=True)
        .groupBy(coalesced_id)
        .agg(
            status.alias("status"),
            total("uses").alias("uses"),
            F.when(is_registered, sum_if(F.col("other_name"), "uses")).alias(
                "other_name_uses"
            ),
            F.when(is_registered, sum_if(F.col("far"), "uses")).alias("far_uses"),
        )
    )


def resolve_station_identities(trips: DataFrame) -> DataFrame:
    """Group cleaned station names into connected components linked by shared station ids."""
    id_name_pairs = materialize(
        ride_ends(trips, "station_id", "raw_name")
        .filter((F.col("station_id") != "") & F.isnotnull("raw_name"))
        .groupBy("station_id", "raw_name")
        .agg(F.count("*").alias("uses"))
        .select("station_id", cleaned_name("raw_name").alias("station_name"), "uses")
    ).filter(F.col("station_name") != "")

    def build_node_id(column: str) -> Column:
        return F.concat(F.lit(f"{column}:"), column)

    edges = id_name_pairs.select(
        build_node_id("station_name").alias("src"),
        build_node_id("station_id").alias("dst"),
    )
    components = connected_components(edges)
    name_counts = id_name_pairs.groupBy("station_name").agg(F.sum("uses").alias("uses"))
    nodes = components.join(
        name_counts, F.col("node") == build_node_id("station_name"), "left"
    )
    component_stats = nodes.groupBy("group").agg(
        most_frequent("station_name", "uses").alias("group_name"),
        F.count("station_name").alias("group_names"),
        F.count_if(F.isnull("station_name")).alias("group_ids"),
    )
    name_nodes = nodes.filter(F.isnotnull("station_name")).join(
        materialize(component_stats), "group"
    )
    return name_nodes.select(
        "station_name", "uses", "group_name", "group_names", "group_ids"
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station directory from the rides alone."""
    return build_station_directory(load(spark, data_dir, "trips"))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each station id was renamed or temporarily moved."""
    return build_name_history(load(spark, data_dir, "trips"))


def backfill_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing station names by station id to recover rides that cleaning would drop."""
    return forward_fill_names(load(spark, data_dir, "trips"))


def snap_to_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match out-of-station ride ends to the nearest registered station within 150 metres."""
    return snap_out_of_station_ends(
        load(spark, data_dir, "trips"), load(spark, data_dir, "stations")
    )


def check_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the station ids, names and coordinates in the rides with the operator's register."""
    return reconcile_register(
        load(spark, data_dir, "trips"), load(spark, data_dir, "stations")
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that refer to the same station across name and id changes."""
    return resolve_station_identities(load(spark, data_dir, "trips"))
