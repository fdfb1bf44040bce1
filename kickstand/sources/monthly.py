"""Versioned storage for the cleaned table, partitioned by month and updated atomically."""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.functions.conditions import any_of
from kickstand.functions.times import year_month
from kickstand.operators.bloom import split_by_bloom_filter
from kickstand.operators.ranking import latest_per_key
from kickstand.schema import ARRIVAL_ORDER, FEED_SCHEMA, check_reserved_columns
from kickstand.session import temporary_settings
from kickstand.sources.folders import Folder
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import (
    NumberedFolders,
    repartition_by_group,
    create_empty_df,
)

TARGET_FILE_BYTES = 128 * 2**20

_VERSION = "version"
_MANIFEST_FILE = "_contents.json"
_MERGED_RECORDS_FOLDER = "merged_records"
_MERGED_RECORDS_SCHEMA = StructType(
    [FEED_SCHEMA[name] for name in ("ride_id", *ARRIVAL_ORDER)]
)
# Skip the sort by month, which can spill, unless a task encounters a second month.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class _Manifest:
    """The table's schema, and the versions that wrote its partitions and merge records."""

    schema: dict
    months: dict[str, list[int]] = field(default_factory=dict)
    merges: list[int] = field(default_factory=list)
    # Uncompacted merges, whose superseded rows may still be in the data files.
    open_merges: list[int] = field(default_factory=list)
    # Total record count of those merges, or None if any of them did not record its count.
    open_records: int | None = None


class MonthlyTable:
    """Rides partitioned by `start_month`. Each commit writes only its new data, to `version=N`.

    A version holds month partitions and a manifest listing the folders, across all versions, that
    make up its snapshot. A merge also stores its records, which supersede earlier rows of the same
    rides at read time until `compact` removes those rows. Every commit specifies its base version
    and fails if that is no longer the latest, which prevents lost updates from concurrent writers.
    """

    MONTH = "start_month"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = NumberedFolders(spark, path, _VERSION)
        self._written: list[Folder] = []

    def version(self) -> int:
        """Return the latest version number."""
        versions = self._versions.numbers()
        if not versions:
            raise FileNotFoundError(f"{self._versions.root.path} holds no table")
        return versions[-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the rides with their `start_month`. Filtering on that column prunes partitions."""
        manifest = self._contents(version)
        if not manifest.open_merges:
            return self._stored(manifest).drop(_VERSION)
        return self._rows(manifest, "anti")

    def merged_records(self, version: int) -> DataFrame:
        """Return the `ride_id` and arrival order of merged records, including each ride's latest."""
        return self._merged(self._contents(version).merges).drop(_VERSION)

    def month_files(self, version: int | None = None) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes of each month."""
        file_stats = {}
        for month, versions in self._contents(version).months.items():
            file_counts, sizes = zip(*(self._month(v, month).usage() for v in versions))
            file_stats[month] = sum(file_counts), sum(sizes)
        return file_stats

    def create(
        self,
        rides: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write `rides`, or `transform(rides)`, as the first version. Fails if it already exists.

        `transform` is a row-wise step such as cleaning. It runs after the rides are rebalanced by
        month, so the columns that it adds are not shuffled.
        """
        rides = self._dated(rides).hint("rebalance", self.MONTH)
        if transform:
            rides = self._dated(transform(rides.drop(self.MONTH)))
        self._publish(0, _Manifest(rides.schema.jsonValue()), rides)

    def append(self, rides: DataFrame, version: int) -> None:
        """Append `rides`, writing separate files for each partition."""
        self._publish(version + 1, self._contents(version), self._dated(rides))

    def merge(
        self,
        records: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Upsert `transform(records)`, superseding all earlier rows of every ride in `records`.

        The feed records are computed, counted and written in one pass. `transform` reads that copy.
        """
        manifest = self._contents(version)
        new_version = version + 1
        observation = Observation()
        observed = records.observe(observation, F.count("*").alias("records"))
        with self._staged(new_version) as staging:
            rides = self._dated(
                transform(materialize(observed, staging / _MERGED_RECORDS_FOLDER))
            )
            updated = _with_merge(manifest, new_version, observation.get["records"])
            self._write_rides(
                staging, new_version, updated, rides.hint("rebalance", self.MONTH)
            )

    def replace(self, months: Collection[str], rides: DataFrame, version: int) -> None:
        """Overwrite `months` with their rows in `rides`. A month with no rows is dropped."""
        rides = self._dated(rides.filter(any_of(map(_starts_in_month, months))))
        base_manifest = _without_months(self._contents(version), months)
        self._publish(version + 1, base_manifest, rides.hint("rebalance", self.MONTH))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite only the months that have superseded rows or too many files.

        A month is allowed one file, plus two for every `file_bytes` of its size. Each task writes
        one file from at most about `file_bytes` of input.
        """
        while True:
            version = self.version()
            manifest, stats = self._contents(version), self.month_files(version)
            months = {
                m
                for m, (count, size) in stats.items()
                if count > 1 + 2 * size / file_bytes
            }
            if manifest.open_merges:
                stale_months = (
                    self._rows(manifest, "semi").select(self.MONTH).distinct()
                )
                months.update(month for (month,) in stale_months.collect())
                self._close_merges(
                    version, {m: ceil(stats[m][1] / file_bytes) for m in months}
                )
            elif months:
                self._pack_files(version, months, file_bytes)
            else:
                return

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List deletable folders: those not referenced by the last `keep_versions` versions."""
        versions = self._versions.numbers()
        referenced = set()
        for manifest in map(self._contents, versions[-max(keep_versions, 1) :]):
            referenced.update(folder.path for folder in self._month_folders(manifest))
            referenced.update(
                (self._versions[v] / _MERGED_RECORDS_FOLDER).path
                for v in manifest.merges
            )
        roots = map(self._versions.__getitem__, versions)
        data_folders = (
            root / name for root in roots for name in root.names() if name[0] != "_"
        )
        return sorted({folder.path for folder in data_folders} - referenced)

    def discard_own_superseded(self) -> None:
        """Delete the superseded folders written by this instance, keeping those of other runs."""
        superseded = set(self.superseded_folders())
        for folder in self._written:
            if folder.path in superseded:
                folder.delete()

    def _dated(self, rides: DataFrame) -> DataFrame:
        check_reserved_columns(rides, [self.MONTH, _VERSION], "a monthly table")
        return rides.withColumn(self.MONTH, year_month("started_at"))

    def _close_merges(self, version: int, max_files: dict[str, int]) -> None:
        """Rewrite the given months without superseded rows, in at most `max_files[month]` files."""
        manifest = self._contents(version)
        month = F.col(self.MONTH)
        base_manifest = replace(
            _without_months(manifest, max_files),
            merges=[version + 1],
            open_merges=[],
            open_records=0,
        )
        salt = F.xxhash64("ride_id", "started_at", F.spark_partition_id())
        rides = repartition_by_group(
            self.read(version).filter(month.isin(*max_files)), month, max_files, salt
        )
        records = latest_per_key(
            self._merged(manifest.merges), ["ride_id"], ARRIVAL_ORDER
        )
        with self._staged(version + 1) as staging:
            self._write_rides(staging, version + 1, base_manifest, rides)
            records.select(*_MERGED_RECORDS_SCHEMA.names).write.parquet(
                (staging / _MERGED_RECORDS_FOLDER).path
            )

    def _pack_files(
        self, version: int, months: Collection[str], file_bytes: int
    ) -> None:
        """Bin-pack the files of months that have no superseded rows, without a shuffle.

        Each month is scanned separately, and Spark assigns up to `file_bytes` of files to a task.
        """
        manifest = self._contents(version)
        schema = StructType.fromJson(manifest.schema)
        scans = (
            self._read([self._month(v, m) for v in manifest.months[m]], schema)
            for m in months
        )
        rides = reduce(DataFrame.union, scans).drop(_VERSION)
        bin_packing_settings = {
            "spark.sql.files.maxPartitionBytes": str(file_bytes),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        }
        with temporary_settings(self.spark, bin_packing_settings):
            self._publish(version + 1, _without_months(manifest, months), rides)

    def _stored(self, manifest: _Manifest) -> DataFrame:
        return self._read(
            self._month_folders(manifest), StructType.fromJson(manifest.schema)
        )

    def _rows(self, manifest: _Manifest, how: str) -> DataFrame:
        """Return the rows superseded by an uncompacted merge ("semi"), or all other rows ("anti").

        Only rows that predate a merge and pass a Bloom filter of the merged IDs enter the join.
        """
        stored = self._stored(manifest)
        merged = self._merged(manifest.open_merges)
        predates_merge = F.col(_VERSION) < max(manifest.open_merges)
        candidates, unmatched = split_by_bloom_filter(
            stored.filter(predates_merge),
            merged,
            "ride_id",
            key_count=manifest.open_records,
        )
        is_superseded = [
            F.col("stored.ride_id") == F.col("merged.ride_id"),
            F.col(f"stored.{_VERSION}") < F.col(f"merged.{_VERSION}"),
        ]
        result = candidates.alias("stored").join(
            merged.alias("merged"), is_superseded, how
        )
        if how == "anti":
            result = unmatched.union(stored.filter(~predates_merge)).union(result)
        return result.drop(_VERSION)

    def _merged(self, versions: list[int]) -> DataFrame:
        return self._read(
            [self._versions[v] / _MERGED_RECORDS_FOLDER for v in versions],
            _MERGED_RECORDS_SCHEMA,
        )

    def _read(self, folders: list[Folder], schema: StructType) -> DataFrame:
        schema = StructType([*schema]).add(_VERSION, "integer")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._versions.root.path
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _month(self, version: int, month: str) -> Folder:
        return self._versions[version] / f"{self.MONTH}={month}"

    def _month_folders(self, manifest: _Manifest) -> list[Folder]:
        return [
            self._month(v, m)
            for m, versions in manifest.months.items()
            for v in versions
        ]

    def _contents(self, version: int | None) -> _Manifest:
        folder = self._versions[self.version() if version is None else version]
        return _Manifest(**json.loads(folder.read_note(_MANIFEST_FILE)))

    def _publish(
        self, version: int, base_manifest: _Manifest, rides: DataFrame
    ) -> None:
        with self._staged(version) as staging:
            self._write_rides(staging, version, base_manifest, rides)

    @contextmanager
    def _staged(self, version: int) -> Iterator[Folder]:
        with self._versions[version].publish() as staging:
            yield staging
            written_names = staging.names()
        self._written += [self._versions[version] / name for name in written_names]

    def _write_rides(
        self, staging: Folder, version: int, base_manifest: _Manifest, rides: DataFrame
    ) -> None:
        empty_df = create_empty_df(
            self.spark, StructType.fromJson(base_manifest.schema)
        )
        schema = empty_df.unionByName(rides, allowMissingColumns=True).schema
        with temporary_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            rides.write.mode("append").partitionBy(self.MONTH).parquet(staging.path)
        written_months = [
            name.partition("=")[2] for name in staging.names() if "=" in name
        ]
        updates = {
            m: [*base_manifest.months.get(m, []), version] for m in written_months
        }
        manifest = replace(
            base_manifest,
            schema=schema.jsonValue(),
            months=base_manifest.months | updates,
        )
        staging.write_note(_MANIFEST_FILE, json.dumps(asdict(manifest)))


def _with_merge(manifest: _Manifest, version: int, record_count: int) -> _Manifest:
    previous_count = manifest.open_records if manifest.open_merges else 0
    return replace(
        manifest,
        merges=[*manifest.merges, version],
        open_merges=[*manifest.open_merges, version],
        open_records=None if previous_count is None else previous_count + record_count,
    )


def _without_months(manifest: _Manifest, months: Collection[str]) -> _Manifest:
    return replace(
        manifest, months={m: v for m, v in manifest.months.items() if m not in months}
    )


def _starts_in_month(month: str) -> Column:
    """Check whether a ride starts in `month`, using a time range to allow predicate pushdown."""
    first_day = F.lit(f"{month}-01").cast("date")
    start, end = (
        day.cast("timestamp_ntz") for day in (first_day, F.add_months(first_day, 1))
    )
    return (F.col("started_at") >= start) & (F.col("started_at") < end)
