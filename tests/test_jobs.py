"""Tests for jobs that write output: idempotency, incremental loads and failure recovery."""

import json
import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kickstand import AS_INTENDED, clean
from kickstand.plans import cleaning, loading, maintenance, study
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.monthly import MonthlyTable
from tests.building import at, make_input_df, feed_record, ride, make_trips_df, values
from tests.comparing import assert_same_table, run_reference_sql
from tests.planning import plan_of, recorded_writes
from tests.stopping import fail_first_task_attempt, stopped_before


def parquet_file_mtimes(folder) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def test_load_exports_is_idempotent_and_recovers_from_interruption(
    spark, odd_dir, tmp_path
):
    lines = load(spark, odd_dir, "trip_file_lines")
    target = str(tmp_path)
    loading.load_exports(lines.filter(F.col("file_name") < "rides_2022"), target)
    with stopped_before("load=1"):
        loading.load_exports(lines, target)
    loading.load_exports(lines, target)
    mtimes_before = parquet_file_mtimes(target)
    assert_same_table(
        loading.load_exports(lines, target),
        run_reference_sql(odd_dir, "load_trip_files"),
    )
    assert parquet_file_mtimes(target) == mtimes_before

    validated_lines = (
        run_reference_sql(odd_dir, "judged_lines").drop_columns("field").to_pylist()
    )
    bad_lines = sorted(
        tuple(row.values())
        for row in validated_lines
        if row["status"] not in ("good", "header")
    )
    assert (
        values(loading.read_bad_lines(spark, target), "file_name", "line_no", "reason")
        == bad_lines
    )


def test_out_of_order_deliveries_are_appended_exactly_once(spark, odd_dir, tmp_path):
    feed = load(spark, odd_dir, "trip_feed")
    target = str(tmp_path)
    loading.append_deliveries(feed.filter(F.col("received_at") >= "2023-08-15"), target)
    with stopped_before("load=1"):
        loading.append_deliveries(feed, target)
    loading.append_deliveries(feed, target)
    load_log = loading.append_deliveries(feed, target)
    assert_same_table(load_log, run_reference_sql(odd_dir, "append_feed_daily"))
    stored_df = loading.read_delivered_records(spark, target).drop("delivery_date")
    assert_same_table(stored_df, run_reference_sql(odd_dir, "stream_clean_trips"))


def test_delivery_split_across_overlapping_batches_is_fully_loaded(spark, tmp_path):
    morning = feed_record(1, "2023-01-03 11:00", "A")
    rejected = feed_record(2, "2023-01-03 12:00", minutes=0)
    evening = feed_record(3, "2023-01-03 20:00", "B")
    for batch in (
        [morning, rejected],
        [rejected, evening],
        [evening],
        [morning, rejected, evening],
    ):
        load_log = loading.append_deliveries(
            make_input_df(spark, "trip_feed", batch), str(tmp_path)
        )
    assert values(load_log) == [(at("2023-01-03").date(), 3, 2, 0, 2)]
    assert values(loading.read_delivered_records(spark, str(tmp_path)), "ride_id") == [
        "A",
        "B",
    ]
    assert len(list(tmp_path.glob("load=*"))) == 2


def test_upsert_result_is_unaffected_by_batching_replay_or_interruption(
    spark, odd_dir, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path))
    feed = load(spark, odd_dir, "trip_feed")
    table.create(load_cleaned(spark, odd_dir))
    with stopped_before("version=1"):
        maintenance.upsert_feed(table, feed)
    assert_same_table(
        table.read().drop("start_month"), run_reference_sql(odd_dir, "clean_trips")
    )

    is_early = F.col("received_at") < "2023-01-02"
    expected = run_reference_sql(odd_dir, "upsert_cleaned_trips")
    for batches in ([feed.filter(is_early), feed.filter(~is_early)], [feed]):
        for batch in batches:
            maintenance.upsert_feed(table, batch)
        assert_same_table(table.read().drop("start_month"), expected)


def test_upsert_handles_null_empty_and_duplicate_ids_and_empty_feed(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(
        make_trips_df(spark, *map(ride, [None, "", "stays", "goes"] * 2)), clean
    )
    null_id = feed_record(1, "2023-08-01", None)
    invalid = feed_record(2, "2023-08-01", "goes", ended_at=None)
    for batch in ([], [null_id], [invalid], [feed_record(3, "2023-08-01", "")] * 2):
        maintenance.upsert_feed(table, make_input_df(spark, "trip_feed", batch))
    actual = values(table.read(), "ride_id", "record_id")
    assert actual == [
        (None, None),
        (None, None),
        ("", 3),
        ("stays", None),
        ("stays", None),
    ]


def test_open_record_count_accumulates_unless_missing_from_manifest(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(make_trips_df(spark, *(ride(f"R{n}") for n in range(7))), clean)

    def upsert_and_read_manifest(*record_ids: int) -> dict:
        feed = [feed_record(n, "2023-08-01", f"R{n}") for n in record_ids]
        maintenance.upsert_feed(table, make_input_df(spark, "trip_feed", feed))
        return json.loads(
            (tmp_path / f"version={table.version()}/_contents.json").read_text()
        )

    assert [
        upsert_and_read_manifest(1, 2)["open_records"],
        upsert_and_read_manifest(3)["open_records"],
    ] == [2, 3]
    table.compact()
    manifest = upsert_and_read_manifest(4)
    assert manifest.pop("open_records") == 1

    latest_version_dir = tmp_path / f"version={table.version()}"
    (latest_version_dir / "_contents.json").write_text(json.dumps(manifest))
    (latest_version_dir / "._contents.json.crc").unlink()
    assert upsert_and_read_manifest(5, 6)["open_records"] is None
    assert values(table.read(), "record_id") == [None, 1, 2, 3, 4, 5, 6]


def test_stale_batch_does_not_overwrite_newer_changes_even_after_compaction(
    spark, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path))
    rides = [ride("moves"), ride("goes"), ride("stays", "2023-02-01 10:00")]
    table.create(clean(make_trips_df(spark, *rides)))
    old_batch = [
        feed_record(1, "2023-08-01", "moves"),
        feed_record(2, "2023-08-01", "goes"),
    ]
    new_batch = [feed_record(3, "2023-08-02", "moves", "2023-03-01")]
    new_batch += [feed_record(4, "2023-08-02", "goes", minutes=0)]
    expected = [("2023-02", "stays", None), ("2023-03", "moves", 3)]
    for batch in (old_batch, new_batch, old_batch):
        maintenance.upsert_feed(table, make_input_df(spark, "trip_feed", batch))
    assert values(table.read(), "start_month", "ride_id", "record_id") == expected
    assert [folder.name for folder in tmp_path.glob("version=2/*=*")] == [
        "start_month=2023-03"
    ]

    table.compact()
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    maintenance.upsert_feed(table, make_input_df(spark, "trip_feed", old_batch))
    assert values(table.read(), "start_month", "ride_id", "record_id") == expected
    partition_dirs = sorted(
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/*=*")
    )
    assert partition_dirs == [
        "version=0/start_month=2023-02",
        "version=2/start_month=2023-03",
    ]


def test_compaction_merges_small_files_and_cleanup_deletes_only_own_files(
    spark, tmp_path
):
    rides = [ride(f"R{n}", f"2023-0{n % 2 + 1}-03 10:00") for n in range(32)]
    MonthlyTable(spark, str(tmp_path)).create(
        clean(make_trips_df(spark, *rides).repartition(16))
    )
    initial_mtimes = parquet_file_mtimes(tmp_path)
    table = MonthlyTable(spark, str(tmp_path))
    feed = [feed_record(day, f"2023-08-0{day}", None) for day in (1, 2, 3)]
    maintenance.append_by_day(table, make_input_df(spark, "trip_feed", feed))
    assert [
        file_count for _, (file_count, _) in sorted(table.month_files().items())
    ] == [4, 1]

    before = table.read().toArrow()
    with stopped_before("version=2"):
        table.compact()
    for _ in range(2):
        table.compact()
        table.discard_own_superseded()
    assert_same_table(table.read(), before)
    assert table.version() == 2 and [
        file_count for file_count, _ in table.month_files().values()
    ] == [1, 1]
    assert (
        initial_mtimes.items() < parquet_file_mtimes(tmp_path).items()
        and len(parquet_file_mtimes(tmp_path)) == 3
    )
    assert table.superseded_folders() == [f"{tmp_path}/version=0/start_month=2023-01"]


@pytest.mark.parametrize("merged", [False, True])
def test_compaction_writes_one_file_per_task(spark, tmp_path, merged):
    rides = [ride(f"R{n}", f"2023-{n % 12 + 1:02}-03 10:00") for n in range(48)]
    table = MonthlyTable(spark, str(tmp_path))
    cleaned = clean(make_trips_df(spark, *rides))
    table.create(cleaned)
    table.append(cleaned, 0)
    if merged:
        maintenance.upsert_feed(
            table, make_input_df(spark, "trip_feed", [feed_record(1, "2023-08-01")])
        )
    before = table.read().toArrow()
    table.compact()
    output_files = list(
        tmp_path.glob(f"version={table.version()}/start_month=*/*.parquet")
    )
    task_ids = {file.name.split("-")[1] for file in output_files}
    assert len(task_ids) == len(output_files) == 12
    assert_same_table(table.read(), before)


def test_compaction_bin_packs_large_month_without_shuffle(spark, tmp_path):
    rides = make_trips_df(spark, *(ride(f"R{n}") for n in range(12_000)))
    table = MonthlyTable(spark, str(tmp_path))
    table.create(rides.limit(1))
    table.append(rides.repartition(24), 0)
    target_bytes = table.month_files()["2023-01"][1] // 5
    before = table.read().toArrow()
    original_conf = spark.conf.getAll
    with recorded_writes() as writes:
        table.compact(target_bytes)
    assert writes and not any("Exchange" in plan_of(df) for df in writes)
    file_count, total_bytes = table.month_files()["2023-01"]
    assert (
        total_bytes / target_bytes <= file_count <= 1 + 2 * total_bytes / target_bytes
        and file_count > 1
    )
    assert_same_table(table.read(), before)
    assert spark.conf.getAll == original_conf


def test_append_by_day_splits_large_delivery_across_tasks_without_mixing_days(
    spark, tmp_path
):
    days = ["2023-08-01"] * 90 + ["2023-08-02"] * 5
    feed = make_input_df(
        spark, "trip_feed", [feed_record(n, day, day) for n, day in enumerate(days)]
    )
    table = MonthlyTable(spark, str(tmp_path))
    table.create(clean(make_trips_df(spark)))
    maintenance.append_by_day(table, feed, records_per_task=30)
    ids_per_file = (
        pq.read_table(file)["ride_id"].unique().to_pylist()
        for file in parquet_file_mtimes(tmp_path)
    )
    assert sorted(ids_per_file) == [["2023-08-01"]] * 3 + [["2023-08-02"]]
    assert values(table.read(), "ride_id") == days


def test_compacted_table_contains_history_and_deliveries_in_one_file_per_month(
    spark, odd_dir
):
    columns = ["started_at", "trip_duration_minutes"]
    tables = (
        run_reference_sql(odd_dir, name)
        for name in ("clean_trips", "stream_clean_trips")
    )
    rides = pa.concat_tables(table.select(columns) for table in tables)
    durations_by_month = defaultdict(list)
    for start, duration in zip(*rides.to_pydict().values()):
        durations_by_month[start.isoformat()[:7]].append(duration)
    expected = sorted(
        (month, len(durations), sum(durations), 1)
        for month, durations in durations_by_month.items()
    )
    assert values(maintenance.compact_cleaned_table(spark, odd_dir)) == expected


def test_refresh_counts_is_idempotent(spark, odd_dir, tmp_path):
    history = load_cleaned(spark, odd_dir)
    feed = load(spark, odd_dir, "trip_feed")
    maintenance.write_station_counts(history, str(tmp_path))
    for feed_snapshot in (feed.filter(F.col("received_at") < "2023-01-02"), feed, feed):
        counts = maintenance.refresh_counts(history, feed_snapshot, str(tmp_path))
    assert_same_table(counts, run_reference_sql(odd_dir, "refresh_station_counts"))


def test_rebuild_replaces_and_removes_only_selected_months(spark, tmp_path):
    rides = [ride(f"R{month}", f"2023-0{month}-01 10:00") for month in (1, 2, 3)]
    table = MonthlyTable(spark, str(tmp_path))
    table.create(clean(make_trips_df(spark, *rides)))
    (january_file,) = parquet_file_mtimes(tmp_path / "version=0/start_month=2023-01")
    trips = make_trips_df(
        spark, rides[1], ride("night", "2023-02-01 23:55"), ride("not chosen")
    )
    with pytest.raises(ValueError, match="unlike 2023-2"):
        maintenance.reclean_months(table, trips, ["2023-2"], AS_INTENDED)
    with stopped_before("version=1"):
        maintenance.reclean_months(table, trips, ["2023-02", "2023-03"], AS_INTENDED)
    for _ in range(2):
        maintenance.reclean_months(table, trips, ["2023-02", "2023-03"], AS_INTENDED)
        assert values(table.read(), "ride_id") == ["R1", "R2", "night"]
    assert any(file.endswith(str(january_file)) for file in table.read().inputFiles())


def test_interrupted_study_resumes_without_rewriting_completed_outputs(
    spark, odd_dir, tmp_path
):
    inputs = load(spark, odd_dir, "trips"), load(spark, odd_dir, "trip_file_lines")
    with stopped_before("cleaned_data"):
        study.run_study_pipeline(*inputs, str(tmp_path))
    mtimes_before = parquet_file_mtimes(tmp_path)
    assert (tmp_path / "audit").exists() and not (tmp_path / "ranking").exists()
    assert_same_table(
        study.run_study_pipeline(*inputs, str(tmp_path)),
        run_reference_sql(odd_dir, "run_study"),
    )
    assert mtimes_before.items() <= parquet_file_mtimes(tmp_path).items()
    cleaned = spark.read.parquet(str(tmp_path / "cleaned_data"))
    assert_same_table(cleaned, run_reference_sql(odd_dir, "both_years_cleaned"))


def test_study_recovers_from_task_failures(spark, odd_dir, tmp_path):
    inputs = (
        fail_first_task_attempt(load(spark, odd_dir, table))
        for table in ("trips", "trip_file_lines")
    )
    assert_same_table(
        study.run_study_pipeline(*inputs, str(tmp_path)),
        run_reference_sql(odd_dir, "run_study"),
    )
    cleaned = spark.read.parquet(str(tmp_path / "cleaned_data"))
    assert_same_table(cleaned, run_reference_sql(odd_dir, "both_years_cleaned"))


def test_study_writes_nothing_when_input_schema_is_invalid(spark, odd_dir, tmp_path):
    trips = load(spark, odd_dir, "trips")
    lines = load(spark, odd_dir, "trip_file_lines")
    with pytest.raises(ValueError, match="ended_at is missing"):
        study.run_study_pipeline(trips.drop("ended_at"), lines, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_quarantine_is_partitioned_by_reason_and_must_reconcile(
    spark, tmp_path, monkeypatch
):
    trips = make_trips_df(
        spark, ride(), ride(minutes=0), ride(ended_at=at("2023-01-04 09:00"))
    )
    cleaning.store_rejected(trips, str(tmp_path / "right"))
    reasons = sorted(folder.name for folder in (tmp_path / "right").glob("reason=*"))
    assert reasons == ["reason=date_ignored", "reason=too_short"]

    monkeypatch.setattr(
        cleaning, "rejection_reason", lambda options: F.lit("everything")
    )
    with pytest.raises(cleaning.ReconciliationError):
        cleaning.store_rejected(trips, str(tmp_path / "wrong"))
    assert not (tmp_path / "wrong").exists()
