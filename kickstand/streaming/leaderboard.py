"""A streaming daily ranking of start stations, where corrections supersede earlier ride records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from kickstand.functions.rides import passes_cleaning
from kickstand.functions.times import date_of
from kickstand.operators.cleaning import with_clean_names
from kickstand.operators.ranking import top_per_group
from kickstand.plans.versions import get_latest_records
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import ARRIVAL_ORDER, ORIGIN
from kickstand.sources.folders import Folder
from kickstand.sources.scratch import scratch_path
from kickstand.sources.tables import read_folders
from kickstand.streaming.change_log import ChangeLog
from kickstand.streaming.inputs import load_stream
from kickstand.streaming.job import LARGE_STATE_SETTINGS, StreamJob

RANKING_SCHEMA = (
    StructType()
    .add("ride_date", DateType())
    .add("station_rank", IntegerType())
    .add(ORIGIN, StringType())
    .add("count_station", LongType())
)
_COUNT_SCHEMA = StructType(
    [field for field in RANKING_SCHEMA if field.name != "station_rank"]
)


class DailyLeaderboard(StreamJob):
    """Maintains the `k` busiest start stations per date, based on each ride's latest record.

    The state holds the latest record per ride, so arrival order does not matter. Each batch writes
    its new or updated `rides`, the resulting deltas to the `counts`, and the new `ranking`, in
    which only the affected dates are reranked.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        feed: DataFrame,
        target: str,
        options: CleaningOptions = STANDARD,
        k: int = 10,
    ) -> None:
        super().__init__(feed, target)
        self._k = k
        # A record that fails cleaning is kept with a null date, so that it retracts its ride.
        ride_date = F.when(passes_cleaning(options), date_of("started_at")).alias(
            "ride_date"
        )
        rides = with_clean_names(feed, options).select(
            "ride_id", *ARRIVAL_ORDER, ride_date, ORIGIN
        )
        # In a stream this is the batch's checkpointed start time, which is unchanged on replay.
        rides = rides.withColumn("batch_time", F.current_timestamp())
        first_seen = F.min(F.struct("batch_time", date_of("received_at").alias("date")))
        self._latest = get_latest_records(
            rides,
            first_seen["date"].alias("known_since"),
            (first_seen["batch_time"] < F.max("batch_time")).alias("seen_before"),
        ).drop("batch_time")
        self._rides = ChangeLog(
            self.batches, "rides", self._latest.schema, _compact_rides
        )
        self._counts = ChangeLog(
            self.batches, "counts", _COUNT_SCHEMA, _sum_count_deltas
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"ranking": self._publish_batches(self._latest, self._apply)}

    def result(self) -> DataFrame:
        return self._ranking_after(self._published("ranking"))

    def _ranking_after(self, batch_count: int) -> DataFrame:
        folders = [self.batches[batch_count - 1] / "ranking"] if batch_count else []
        return read_folders(self.spark, folders, RANKING_SCHEMA)

    def _apply(self, batch_df: DataFrame, staging: Folder, batch_id: int) -> None:
        updates = self._rides.append(batch_df, staging, batch_id)
        added = updates.withColumn("count_station", F.lit(1))
        retracted = self._superseded_by(updates, batch_id).withColumn(
            "count_station", F.lit(-1)
        )
        deltas = self._counts.append(
            _sum_count_deltas(added.union(retracted)), staging, batch_id
        )

        dates = deltas.select("ride_date").distinct()
        previous_counts = self._counts.entries(batch_id).join(
            dates, "ride_date", "semi"
        )
        counts = _sum_count_deltas(previous_counts.union(deltas))
        order = [F.desc("count_station"), ORIGIN]
        reranked = top_per_group(counts, ["ride_date"], order, self._k, "station_rank")
        ranking = (
            self._ranking_after(batch_id)
            .join(dates, "ride_date", "anti")
            .unionByName(reranked)
        )
        ranking.write.parquet((staging / "ranking").path)

    def _superseded_by(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest record before batch `batch_id` for each ride in `updates`.

        Only previously seen rides are looked up. A ride's `known_since` never changes, so the scan
        skips the files of all other dates, and is avoided entirely if every ride is new.
        """
        existing_rides = updates.filter("seen_before")
        dates = [
            date
            for (date,) in existing_rides.select("known_since").distinct().collect()
        ]
        history = self._rides.entries(batch_id).filter(F.col("known_since").isin(dates))
        return get_latest_records(
            history.join(existing_rides, "ride_id", "semi")
        ).select(*updates.columns)


def _compact_rides(entries: DataFrame) -> DataFrame:
    partitioned = get_latest_records(entries).repartitionByRange(
        "known_since", "ride_id"
    )
    return partitioned.sortWithinPartitions("known_since")


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    counts = changes.groupBy("ride_date", ORIGIN).agg(
        F.sum("count_station").alias("count_station")
    )
    return counts.filter(F.isnotnull("ride_date") & (F.col("count_station") != 0))


def stream_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's ten busiest start stations as rides and corrections arrive."""
    feed = load_stream(spark, data_dir, "trip_feed")
    return DailyLeaderboard(feed, scratch_path(spark, "leaderboard")).run()
