"""Graph analysis of the station network, with stations as nodes and routes as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import share_of_group_total
from kickstand.functions.rides import is_casual, is_round_trip
from kickstand.operators.graph import modularity_communities, page_rank, shortest_paths
from kickstand.operators.quantiles import histogram, quantile
from kickstand.schema import ENDS, MINUTES, ORIGIN, ROUTE
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize


def count_district_flows(cleaned: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rides between each pair of districts. Unknown station ids get a null district."""
    flows = cleaned.groupBy(*(end.id for end in ENDS)).agg(
        F.count("*").alias("rides"), F.count_if(is_casual()).alias("casual_rides")
    )
    for end in ENDS:
        districts = stations.select("station_id", "district").toDF(
            end.id, f"{end.side}_district"
        )
        flows = flows.join(districts, end.id, "left")
    return (
        flows.groupBy("start_district", "end_district")
        .agg(F.sum("rides").alias("rides"), F.sum("casual_rides").alias("casual_rides"))
        .withColumn("origin_share", share_of_group_total("rides", "start_district"))
    )


def compute_station_page_rank(cleaned: DataFrame) -> DataFrame:
    """Compute each station's PageRank, weighted by ride count and excluding round trips."""
    return page_rank(_build_route_edges(cleaned)).withColumnRenamed(
        "node", "station_name"
    )


def find_shortest_paths_from_hub(cleaned: DataFrame, min_rides: int = 2) -> DataFrame:
    """Find the shortest path from the busiest start station to each reachable station.

    Edges are routes with at least `min_rides` rides, weighted by median duration.
    """
    routes = materialize(
        histogram(cleaned, ROUTE, MINUTES)
        .groupBy(*ROUTE)
        .agg(F.sum("frequency").alias("rides"), quantile(MINUTES).alias("minutes"))
    )
    departures = routes.groupBy(F.col(ORIGIN).alias("node")).agg(
        F.sum("rides").alias("rides")
    )
    hub = departures.orderBy(F.desc("rides"), "node").limit(1)
    edges = routes.filter(~is_round_trip() & (F.col("rides") >= min_rides)).select(
        *ROUTE, "minutes"
    )
    paths = shortest_paths(edges.toDF("src", "dst", "weight"), hub)
    return paths.toDF("station_name", "minutes", "legs")


def detect_station_communities(cleaned: DataFrame) -> DataFrame:
    """Assign each station a modularity-based `community`, labelled by its minimum station name."""
    edges = _build_route_edges(cleaned)
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"), "weight")
    weighted_degrees = endpoints.groupBy("node").agg(F.sum("weight").alias("ride_ends"))
    communities = modularity_communities(edges)
    labels = materialize(
        communities.groupBy("group").agg(F.min("node").alias("community"))
    )
    labelled = weighted_degrees.join(communities, "node").join(labels, "group")
    return labelled.select(
        F.col("node").alias("station_name"), "ride_ends", "community"
    )


def _build_route_edges(cleaned: DataFrame) -> DataFrame:
    """Build an edge list of routes between different stations, weighted by ride count.

    Round trips are filtered out after the counts are materialized. Otherwise, predicate pushdown
    would inline the name cleaning expression into the filter and evaluate it twice per ride.
    """
    routes = materialize(cleaned.groupBy(*ROUTE).count())
    return routes.filter(~is_round_trip()).toDF("src", "dst", "weight")


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and casual rides between each pair of districts."""
    return count_district_flows(
        load_cleaned(spark, data_dir), load(spark, data_dir, "stations")
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank over casual rides."""
    return compute_station_page_rank(load_cleaned(spark, data_dir).filter(is_casual()))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical travel time from the busiest station to each reachable station."""
    return find_shortest_paths_from_hub(load_cleaned(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into communities for use as campaign regions."""
    return detect_station_communities(load_cleaned(spark, data_dir))
