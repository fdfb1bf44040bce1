"""Station clustering by time of use and rider class."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.rides import is_casual, is_weekend
from kickstand.schema import ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.scratch import materialize

_DAY_PARTS = {f"from_{hour}h": (hour, hour + 3) for hour in range(0, 24, 4)}
PROFILE_COLUMNS = (*_DAY_PARTS, "weekend", "casual")

_STATIONS_PER_TASK = 200_000
_MAX_ITERATIONS = 200

Centroid = tuple[float, ...]


def profile_stations(rides: DataFrame, min_rides: int = 20) -> DataFrame:
    """Return ride counts and `PROFILE_COLUMNS` shares for start stations that meet `min_rides`."""
    conditions = [F.col("start_hour").between(*hours) for hours in _DAY_PARTS.values()]
    conditions += [is_weekend(), is_casual()]
    shares = (
        (F.count_if(c) / F.count("*")).alias(name)
        for name, c in zip(PROFILE_COLUMNS, conditions)
    )
    profiles = rides.groupBy(ORIGIN).agg(F.count("*").alias("rides"), *shares)
    return profiles.filter(F.col("rides") >= min_rides)


def segment_stations(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each station's k-means `segment` and its `distance` from the segment centroid.

    The run with the lowest training cost is used. Segments are numbered by ascending casual share.
    """
    assigned = _assign_segments(materialize(profiles), num_segments, num_runs)
    centroids = assigned.groupBy("segment").agg(
        *(F.avg(x).alias(f"mean_{x}") for x in PROFILE_COLUMNS)
    )
    distance = F.sqrt(
        sum(F.pow(F.col(x) - F.col(f"mean_{x}"), 2) for x in PROFILE_COLUMNS)
    )
    # Safe to broadcast: there is only one row per segment.
    joined = assigned.join(F.broadcast(centroids), "segment")
    return joined.select(
        ORIGIN, "rides", "segment", F.round(distance, 12).alias("distance")
    )


def _assign_segments(
    profiles: DataFrame, num_segments: int, num_runs: int
) -> DataFrame:
    num_stations, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct(*PROFILE_COLUMNS)
    ).first()
    k = min(num_segments, num_distinct)
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    # K-means samples initial centroids per partition, so partitioning and row order must depend
    # only on the data.
    partitioned = profiles.repartition(num_stations // _STATIONS_PER_TASK + 2, ORIGIN)
    assembler = VectorAssembler(inputCols=list(PROFILE_COLUMNS), outputCol="features")
    features_df = assembler.transform(partitioned.sortWithinPartitions(ORIGIN))
    k_means = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=1e-9, solver="row")
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    centroids = _reseed_empty_clusters(
        profiles, [tuple(c.tolist()) for c in best_model.clusterCenters()], k
    )
    centroids.sort(key=lambda centroid: centroid[PROFILE_COLUMNS.index("casual")])
    return profiles.withColumn("segment", _nearest(centroids)["segment"])


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Return converged centroids for `k` non-empty clusters, since k-means may produce fewer.

    While a cluster is missing, add the profile farthest from its nearest centroid as a new
    centroid, then recompute all centroids.
    """
    for _ in range(_MAX_ITERATIONS):
        segments = profiles.groupBy(_nearest(centroids)["segment"]).avg(
            *PROFILE_COLUMNS
        )
        means = [row[1:] for row in sorted(segments.collect())]
        if len(means) < k:
            by_distance = profiles.orderBy(_nearest(means)["squared"].desc(), ORIGIN)
            means.append(tuple(by_distance.select(*PROFILE_COLUMNS).first()))
        elif np.allclose(means, centroids, rtol=0, atol=1e-9):
            break
        centroids = means
    return centroids


def _nearest(centroids: list[Centroid]) -> Column:
    """Return a struct with the nearest centroid's `squared` distance and `segment` index."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        squared_dist = sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(PROFILE_COLUMNS, centroid)
        )
        return F.struct(squared_dist.alias("squared"), F.lit(index).alias("segment"))

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids)))
    )


def station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four segments, from commuter to leisure, for campaign targeting."""
    return segment_stations(profile_stations(load_cleaned(spark, data_dir)))
