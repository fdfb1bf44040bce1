"""Fleet sizing, station balance, outage detection and station coverage gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.aggregates import most_frequent
from kickstand.functions.geo import grid_cell, is_valid_point
from kickstand.functions.rides import is_casual, is_out_of_station
from kickstand.functions.times import date_of
from kickstand.operators.graph import connected_components
from kickstand.operators.reshape import ride_ends
from kickstand.operators.timelines import daily_peaks
from kickstand.rules import AS_INTENDED
from kickstand.schema import END, START
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize

# Offsets to the cell itself and half of its neighbours; symmetry covers the other half.
_NEIGHBOUR_CELL_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def compute_station_balance(cleaned: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the minimum midnight inventory per station and date."""
    events = ride_ends(cleaned, "station_name", "side", "event_time")
    return daily_peaks(events, ["station_name"], timedelta(hours=1)).select(
        "station_name",
        "event_date",
        F.col("starts").alias("departures"),
        F.col("ends").alias("arrivals"),
        (F.col("ends") - F.col("starts")).alias("net_flow"),
        F.greatest("rise", F.lit(0)).alias("bikes_needed"),
    )


def find_daily_peaks(rides: DataFrame) -> DataFrame:
    """Return peak concurrent rides per date with departures. Rides must end after they start."""
    daily_stats = daily_peaks(
        ride_ends(rides, "side", "event_time"), [], timedelta(minutes=1)
    )
    net_change = F.col("starts") - F.col("ends")
    # This window is unpartitioned, but its input is only one row per calendar date.
    active_at_midnight = (
        F.sum(net_change).over(Window.orderBy("event_date")) - net_change
    )
    peaks = daily_stats.select(
        F.col("event_date").alias("ride_date"),
        F.col("starts").alias("started_rides"),
        (active_at_midnight + F.col("rise")).alias("peak_rides"),
        "peak_at",
    )
    return peaks.filter(F.col("started_rides") > 0)


def find_station_outages(trips: DataFrame, alpha: float = 1e-4) -> DataFrame:
    """Find statistically significant gaps in the daily departures of each station id.

    `expected_rides` is the station's usual share of all station departures during the gap, so bad
    weather or missing data is not flagged as an outage. A gap is reported if the Poisson
    probability of zero rides, given that mean, is below `alpha`. `is_ongoing` marks gaps that
    extend to the table's last date. If another id took over the station's name and at least a
    quarter of its expected rides, the station was `renumbered_as` that id rather than closed.
    """
    name_counts = materialize(
        trips.dropna(subset=[START.id, START.time])
        .groupBy(
            F.col(START.id).alias("station_id"),
            date_of(START.time).alias("day"),
            F.col(START.name).alias("name"),
        )
        .count()
    )
    station_daily = name_counts.groupBy("station_id", "day").agg(
        F.sum("count").alias("rides"), most_frequent("name", "count").alias("name")
    )
    # This window is unpartitioned, but its input is only one row per calendar date.
    date_window = Window.orderBy("day")
    all_dates_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum(F.sum("count")).over(date_window)
    system_totals = name_counts.groupBy("day").agg(
        (running_total - F.sum("count")).alias("town_before"),
        running_total.alias("town_through"),
        F.sum(F.sum("count")).over(all_dates_window).alias("town_total"),
        F.max("day").over(all_dates_window).alias("final_day"),
    )

    station_window = Window.partitionBy("station_id").orderBy("day")
    lifetime_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    system_rides = F.max("town_through").over(lifetime_window) - F.min(
        "town_before"
    ).over(lifetime_window)
    system_rides_in_gap = F.coalesce(
        F.lead("town_before").over(station_window), "town_total"
    ) - F.col("town_through")
    next_active_day = F.lead("day").over(station_window)
    gaps = station_daily.join(system_totals, "day").select(
        "station_id",
        F.date_add("day", 1).alias("first_date"),
        F.coalesce(F.date_sub(next_active_day, 1), "final_day").alias("last_date"),
        (
            F.sum("rides").over(lifetime_window) / system_rides * system_rides_in_gap
        ).alias("expected_rides"),
        F.isnull(next_active_day).alias("is_ongoing"),
        F.sum("rides").over(lifetime_window).alias("own_rides"),
        F.min("day").over(lifetime_window).alias("opened"),
        "name",
    )
    # A short-lived id has no reliable baseline share. Treat it as permanently closed only if the
    # rides between its first and last are unlikely to have all occurred that early by chance.
    observed = F.col("own_rides")
    expected = F.col("expected_rides")
    has_baseline = ~F.col("is_ongoing") | (
        F.pow(observed / (observed + expected), observed - 2) < alpha
    )
    return _with_successor_ids(
        gaps.filter((F.exp(-expected) < alpha) & has_baseline), name_counts
    )


def _with_successor_ids(outages: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Add the busiest newer id that took the station's name on or after its last active day."""
    candidates = (
        name_counts.groupBy("station_id", "name")
        .agg(F.min("day"), F.sum("count"))
        .toDF("new_id", "new_name", "since", "new_rides")
    )
    join_conditions = [
        F.col("new_name") == F.col("name"),
        F.col("new_id") != F.col("station_id"),
        F.col("since") > F.col("opened"),
        F.col("since").between(F.date_sub("first_date", 1), F.col("last_date")),
        4 * F.col("new_rides") >= F.col("expected_rides"),
    ]
    return (
        outages.join(candidates, join_conditions, "left")
        .groupBy(
            "station_id", "first_date", "last_date", "expected_rides", "is_ongoing"
        )
        .agg(most_frequent("new_id", "new_rides").alias("renumbered_as"))
    )


def aggregate_out_of_station_ends(
    trips: DataFrame, cells_per_degree: int = 256
) -> DataFrame:
    """Return the grid cells where rides end outside any station, with the share of such rides."""
    ends_out_of_station = is_out_of_station(END)
    return (
        trips.filter(is_valid_point(END.point))
        .groupBy(*grid_cell(END.point, cells_per_degree))
        .agg(
            F.count("*").alias("ended_rides"),
            F.count_if(ends_out_of_station).alias("out_of_station_rides"),
            F.count_if(ends_out_of_station & is_casual()).alias(
                "casual_out_of_station_rides"
            ),
        )
        .filter(F.col("out_of_station_rides") > 0)
        .withColumn(
            "out_of_station_share", F.col("out_of_station_rides") / F.col("ended_rides")
        )
    )


def cluster_out_of_station_ends(
    trips: DataFrame,
    cells_per_degree: int = 1024,
    min_rides: int = 2,
    max_cells: int = 5000,
) -> DataFrame:
    """Cluster dense grid cells into connected components, each identified by its minimum cell.

    A cell is dense if it contains at least `min_rides` out-of-station ride ends and at least
    1 / `max_cells` of their total. There are therefore at most `max_cells` dense cells.
    """
    cells = materialize(
        trips.filter(is_out_of_station(END) & is_valid_point(END.point))
        .groupBy(*grid_cell(END.point, cells_per_degree))
        .agg(F.count("*").alias("rides"), F.count_if(is_casual()).alias("casual_rides"))
    )
    total_rides = cells.agg(F.sum("rides")).first()[0] or 0
    dense_cells = cells.filter(
        (F.col("rides") >= min_rides) & (F.col("rides") * max_cells >= total_rides)
    )
    dense_cells = dense_cells.select(
        F.struct("lat_cell", "lng_cell").alias("node"), "rides", "casual_rides"
    )
    neighbours = (
        F.struct(
            (F.col("node.lat_cell") + lat_offset).alias("lat_cell"),
            (F.col("node.lng_cell") + lng_offset).alias("lng_cell"),
        )
        for lat_offset, lng_offset in _NEIGHBOUR_CELL_OFFSETS
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("dst")), "dst", "semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("group")
        .agg(
            F.min("node").alias("corner"),
            F.count("*").alias("cells"),
            F.sum("rides").alias("rides"),
            F.sum("casual_rides").alias("casual_rides"),
        )
        .select("corner.*", "cells", "rides", "casual_rides")
    )


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily inflow and outflow, and the bikes it needs to start the day."""
    return compute_station_balance(load_cleaned(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size the fleet by daily peak concurrency, including overnight and out-of-station rides."""
    return find_daily_peaks(load_cleaned(spark, data_dir, AS_INTENDED))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely station closures, which cause a station to be ranked too low."""
    return find_station_outages(load(spark, data_dir, "trips"))


def out_of_station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where rides end outside stations. Standard cleaning drops these rides."""
    return aggregate_out_of_station_ends(load(spark, data_dir, "trips"))


def parking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose sites for new stations from clusters of out-of-station parking."""
    return cluster_out_of_station_ends(load(spark, data_dir, "trips"))
