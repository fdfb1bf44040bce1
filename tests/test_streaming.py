"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from kickstand.session import temporary_settings
from kickstand.sources.folders import Folder
from kickstand.sources.inputs import load, table_path
from kickstand.sources.tables import NumberedFolders
from kickstand.streaming import change_log
from kickstand.streaming.departures import BusySpells, HourlyDepartures
from kickstand.streaming.inputs import read_export_stream, read_table_stream
from kickstand.streaming.intake import CleanExports, CleanFeed, DropRepeats
from kickstand.streaming.leaderboard import DailyLeaderboard
from kickstand.streaming.monitoring import (
    HourlyAudit,
    NewStationNames,
    known_station_names,
)
from tests.building import make_arrow_table, at, feed_record, values
from tests.comparing import assert_same_table, run_reference_sql
from tests.stopping import stopped_before

IN_ORDER, BACKWARDS = "ascending", "descending"

STREAM_CASES = [
    (CleanFeed, "stream_clean_trips", BACKWARDS),
    (DropRepeats, "stream_drop_repeats", BACKWARDS),
    (HourlyAudit, "stream_audit_counts", BACKWARDS),
    (NewStationNames, "stream_new_station_names", BACKWARDS),
    (DailyLeaderboard, "stream_top_stations", BACKWARDS),
    (DailyLeaderboard, "stream_top_stations", IN_ORDER),
    (HourlyDepartures, "stream_hourly_departures", BACKWARDS),
    (BusySpells, "stream_busy_spells", BACKWARDS),
]


@pytest.fixture(autouse=True)
def small_scale(spark, monkeypatch):
    monkeypatch.setattr("kickstand.streaming.change_log.FAN_IN", 3)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def write_landing_file(landing: Path, records) -> None:
    file_index = len(list(landing.iterdir()))
    file = landing / f"{file_index}.parquet"
    pq.write_table(records, file)
    os.utime(file, (file_index + 1, file_index + 1))


def delete_last_commits(target: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch is written."""
    for commits_dir in Path(target).glob("_checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job_class, name, order", STREAM_CASES)
def test_stream_matches_reference_across_batches_and_restarts(
    spark, odd_dir, landing, target, job_class, name, order
):
    def make_job():
        feed = read_table_stream(spark, str(landing), "trip_feed", files_per_batch=1)
        if job_class is not NewStationNames:
            return job_class(feed, target)
        known_names = known_station_names(
            load(spark, odd_dir, "trips"), load(spark, odd_dir, "stations")
        )
        return NewStationNames(feed, target, known_names)

    records = pq.read_table(table_path(odd_dir, "trip_feed")).sort_by(
        [("received_at", order)]
    )
    write_landing_file(landing, records[:130])
    write_landing_file(landing, records[130:420])
    make_job().run()
    delete_last_commits(target)
    write_landing_file(landing, records[420:640])
    write_landing_file(landing, records[640:])
    assert_same_table(make_job().run(), run_reference_sql(odd_dir, name))


def test_correction_updates_or_retracts_ride_after_restart(spark, landing, target):
    def write_records(*records):
        write_landing_file(landing, make_arrow_table("trip_feed", list(records)))

    job = DailyLeaderboard(read_table_stream(spark, str(landing), "trip_feed"), target)
    assert values(job.run()) == []
    write_records(
        feed_record(1, "2023-01-04", "A"),
        feed_record(2, "2023-01-04", "B", "2023-01-02 10:00"),
    )
    assert len(values(job.run())) == 2
    write_records(
        feed_record(3, "2023-01-05", "A", start_station_name="Ash"),
        feed_record(4, "2023-01-05", "B", rideable_type="docked_bike"),
    )
    with stopped_before("batch=1"):
        job.run()
    assert values(job.run()) == [(at("2023-01-03").date(), 1, "Ash", 1)]


def test_far_future_event_time_does_not_mark_other_records_late(spark, landing, target):
    for record in (
        feed_record(1, "2023-01-04 10:00", start="2031-01-01 10:00"),
        feed_record(2, "2023-01-04 10:00", start="2023-01-03 09:59:59"),
        feed_record(3, "2023-01-04 10:00", start="2023-01-03 10:00"),
    ):
        write_landing_file(landing, make_arrow_table("trip_feed", [record]))
    job = HourlyDepartures(
        read_table_stream(spark, str(landing), "trip_feed", 1), target
    )
    assert values(job.run(), "hour_start") == [
        at("2023-01-03 10:00"),
        at("2031-01-01 10:00"),
    ]
    assert values(job.late_records(), "record_id") == [2]


def test_change_log_paths_are_derived_from_batch_count(spark, monkeypatch):
    monkeypatch.setattr(change_log, "FAN_IN", 10)
    monkeypatch.setattr(
        change_log, "read_folders", lambda _, folders, __: [f.path for f in folders]
    )
    log = change_log.ChangeLog(
        NumberedFolders(spark, "/job", "batch"), "rows", None, None
    )
    assert log.entries(100) == ["/job/batch=99/rows_of_last_100"]
    assert log.entries(10_000) == ["/job/batch=9999/rows_of_last_10000"]
    recent_paths = ["/job/batch=10010/rows", "/job/batch=10009/rows_of_last_10"]
    assert log.entries(10_011) == recent_paths + log.entries(10_000)


@pytest.mark.parametrize("job_class", [DailyLeaderboard, DropRepeats])
def test_old_batches_are_compacted_and_never_listed(
    spark, landing, target, monkeypatch, job_class
):
    def guarded_names(folder, original_names=Folder.names):
        assert folder.path != target
        return original_names(folder)

    monkeypatch.setattr(change_log, "FAN_IN", 2)
    monkeypatch.setattr(Folder, "names", guarded_names)
    for day in (1, 2, 3, 4):
        record = feed_record(
            day, f"2023-02-0{day}", f"R{day % 3}", f"2023-01-0{day} 10:00"
        )
        write_landing_file(landing, make_arrow_table("trip_feed", [record]))
    job = job_class(read_table_stream(spark, str(landing), "trip_feed", 1), target)
    job.run()
    for batch_id in (0, 1, 2):
        shutil.rmtree(f"{target}/batch={batch_id}")
    write_landing_file(
        landing,
        make_arrow_table(
            "trip_feed", [feed_record(5, "2023-02-05", "R2", "2023-01-03 10:00")]
        ),
    )
    if job_class is DropRepeats:
        assert values(job.run(), "ride_id") == ["R0", "R1", "R1", "R2", "R2"]
        assert len(list(Path(target).glob("batch=3/records_of_last_4/*.parquet"))) == 1
    else:
        daily_counts = values(job.run().selectExpr("day(ride_date)", "count_station"))
        assert daily_counts == [(3, 2), (4, 1)]


def test_batch_accesses_same_number_of_paths_after_100_and_10_000_batches(
    spark, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "FAN_IN", 10)
    write_landing_file(
        landing, make_arrow_table("trip_feed", [feed_record(1, "2023-01-04", "A")])
    )
    feed = read_table_stream(spark, str(landing), "trip_feed")
    DailyLeaderboard(feed, str(tmp_path / "young")).run()
    first_batch_dir = tmp_path / "young" / "batch=0"
    overrides = {"start_station_name_3": F.lit("Ash"), "seen_before": F.lit(True)}
    correction_df = spark.read.parquet(str(first_batch_dir / "rides")).withColumns(
        overrides
    )

    def count_accessed_paths(num_batches: int) -> int:
        job_dir = tmp_path / str(num_batches)
        accessed_paths = []
        for batch_id in range(num_batches):
            (job_dir / f"batch={batch_id}").mkdir(parents=True)
        last_batch_dir = job_dir / f"batch={num_batches - 1}"
        shutil.copytree(first_batch_dir / "ranking", last_batch_dir / "ranking")
        for name in ("rides", "counts"):
            shutil.copytree(
                first_batch_dir / name, last_batch_dir / f"{name}_of_last_{num_batches}"
            )

        def spy_parquet(reader, *paths, original_parquet=DataFrameReader.parquet):
            accessed_paths.extend(paths)
            return original_parquet(reader, *paths)

        def spy_names(folder, original_names=Folder.names):
            accessed_paths.extend(listing := original_names(folder))
            return listing

        job = DailyLeaderboard(feed, str(job_dir))
        with pytest.MonkeyPatch.context() as patch, job.batches[
            num_batches
        ].publish() as staging:
            patch.setattr(DataFrameReader, "parquet", spy_parquet)
            patch.setattr(Folder, "names", spy_names)
            job._apply(correction_df, staging, num_batches)
        assert values(job._ranking_after(num_batches + 1)) == [
            (at("2023-01-03").date(), 1, "Ash", 1)
        ]
        return len(accessed_paths)

    assert 0 < count_accessed_paths(10_000) == count_accessed_paths(100) < 10


def test_running_stream_merges_sessions_when_file_arrives_days_late(
    spark, landing, target
):
    def ingest_file(received_at, *starts):
        records = [
            feed_record(0, received_at, start=f"{received_at[:10]} {start}")
            for start in starts
        ]
        pq.write_table(make_arrow_table("trip_feed", records), landing / "_incoming")
        (landing / "_incoming").rename(landing / f"{received_at[:13]}.parquet")
        query.processAllAvailable()

    job = BusySpells(read_table_stream(spark, str(landing), "trip_feed"), target)
    (query,) = job.start(every="100 milliseconds")
    try:
        ingest_file("2023-01-03 11:00", "10:00", "10:05", "10:25", "10:30")
        assert values(job.result(), "rides") == [2, 2]
        ingest_file("2023-01-09 11:00", "10:00")
        ingest_file("2023-01-09 12:00", "10:01")
        ingest_file("2023-01-03 12:00", "10:15")
        assert values(job.result(), "rides") == [2, 5]
    finally:
        query.stop()


def test_ingests_csv_files_from_landing_folder(spark, odd_dir, landing, target):
    lines = (
        pq.read_table(table_path(odd_dir, "trip_file_lines"))
        .sort_by("line_no")
        .to_pandas()
    )
    files = list(lines.groupby("file_name")["line_text"])
    for file_group in (files[6:], files[:6]):
        for name, file_lines in file_group:
            (landing / name).write_bytes(
                "".join(f"{line}\n" for line in file_lines).encode()
            )
        job = CleanExports(
            read_export_stream(spark, str(landing), files_per_batch=4), target
        )
        job.run()
        delete_last_commits(target)
    assert_same_table(job.result(), run_reference_sql(odd_dir, "stream_trip_files"))
    statuses = run_reference_sql(odd_dir, "judged_lines")["status"].to_pylist()
    expected_reasons = sorted(
        status for status in statuses if status not in ("good", "header")
    )
    assert values(job.quarantine(), "reason") == expected_reasons
