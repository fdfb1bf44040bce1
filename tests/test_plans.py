"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from kickstand import AS_INTENDED, STANDARD
from kickstand.models import destinations, rider_class
from kickstand.operators.bloom import split_by_bloom_filter
from kickstand.plans import (
    audit,
    campaigns,
    cleaning,
    loading,
    maintenance,
    quality,
    rankings,
    riders,
    sketches,
    stations,
    study,
    versions,
)
from kickstand.schema import STATION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from kickstand.session import temporary_settings
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load, table_path
from kickstand.sources.monthly import MonthlyTable
from tests.building import (
    make_df,
    make_input_df,
    feed_record,
    ride,
    make_trips_df,
    values,
)
from tests.comparing import assert_same_table, run_reference_sql
from tests.planning import (
    get_executed_plan,
    plan_of,
    recorded_counts,
    recorded_writes,
    count_shuffled_rows,
)

# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000

SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}", plan, flags=re.MULTILINE))


def columns_read(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("options", [STANDARD, AS_INTENDED])
def test_cleaning_has_no_shuffle_and_pushes_down_filters(spark, odd_dir, options):
    plan = plan_of(load_cleaned(spark, odd_dir, options))
    assert count_plan_nodes(plan, "Exchange") == 0
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(rideable_type,docked_bike\)\)", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        load_cleaned,
        audit.audit_trips,
        cleaning.cleaning_option_impact,
        loading.validate_trip_files,
        quality.implausible_rides,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, query):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(query(spark, odd_dir), "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < HUGE_METHOD_LIMIT
    )


def test_top_ten_prunes_columns_and_avoids_global_sort(spark, odd_dir):
    plan = plan_of(rankings.top_start_stations(spark, odd_dir))
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject")
        == count_plan_nodes(plan, "Exchange")
        == 1
    )
    (scanned_columns,) = columns_read(plan)
    assert (
        scanned_columns
        == "rideable_type started_at ended_at start_station_name end_station_name".split()
    )


def test_top_ten_per_group_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = plan_of(rankings.top_stations_by_rider_class(spark, odd_dir))
    assert "row_number(), 10, Partial" in plan


def test_rider_class_summary_uses_single_scan(spark, odd_dir):
    assert (
        count_plan_nodes(
            plan_of(riders.rider_class_summary(spark, odd_dir)), "Scan parquet"
        )
        == 1
    )


@pytest.mark.parametrize("query", [audit.audit_trips, audit.duplicate_rows])
def test_duplicate_detection_uses_single_scan(spark, odd_dir, query):
    with recorded_writes() as writes:
        result = query(spark, odd_dir)
    assert writes == [] and columns_read(plan_of(result)) == [list(TRIP_COLUMNS)]


def test_deduplication_shuffles_full_rows_only_for_duplicate_ids(spark):
    ids = [f"R{n}" for n in range(5000)]
    trips = make_trips_df(spark, *map(ride, ids + ids[:50] + ["hot", None] * 1000))
    with temporary_settings(spark, SCALED_DOWN_SETTINGS), recorded_writes() as writes:
        deduplicated_df = versions.deduplicate_by_completeness(trips)
        assert 0 < count_shuffled_rows(deduplicated_df) < 500
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(map(plan_of, writes))
    )
    assert re.findall(r"(\w+)#", shuffle_input) == ["id_hash", "count"]
    expected = dict.fromkeys(ids, 1) | dict.fromkeys(ids[:50], 2) | {"hot": 1000}
    assert values(deduplicated_df, "ride_id", "source_rows") == [
        (None, 1000),
        *sorted(expected.items()),
    ]


def test_study_scans_raw_rides_twice(spark, odd_dir):
    with recorded_writes() as writes:
        study.run_study(spark, odd_dir)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert sum(plan_of(df).count("/trips.parquet]") for df in writes) == 2


def test_snapping_to_small_station_table_avoids_shuffle(spark, odd_dir):
    assert (
        count_plan_nodes(
            plan_of(stations.snap_to_nearest_station(spark, odd_dir)), "Exchange"
        )
        == 0
    )


def test_month_filter_prunes_partitions(spark, odd_dir, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(load_cleaned(spark, odd_dir))
    plan = plan_of(table.read().filter("start_month = '2023-01'"))
    assert re.search(r"PartitionFilters: .*= 2023-01", plan)


def test_upsert_does_not_scan_existing_rides(spark, odd_dir, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(load_cleaned(spark, odd_dir))
    feed = make_input_df(
        spark, "trip_feed", [feed_record(1, "2023-08-01", "new", "2023-01-03 10:00")]
    )
    with recorded_writes() as writes:
        maintenance.upsert_feed(table, feed)
    assert writes and not any(
        "version=0" in file for df in writes for file in df.inputFiles()
    )


def test_upsert_writes_records_once_and_read_triggers_no_count(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(make_trips_df(spark, ride("A"), ride("B")))
    with recorded_writes() as writes:
        maintenance.upsert_feed(
            table, make_input_df(spark, "trip_feed", [feed_record(1, "2023-08-01")])
        )
    with recorded_counts(spark) as count_calls:
        rides = table.read()
    assert (len(writes), len(count_calls)) == (2, 0)
    assert values(rides, "ride_id", "record_id") == [
        ("A", None),
        ("B", None),
        ("R1", 1),
    ]


def test_merge_on_read_shuffles_few_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(make_trips_df(spark, *(ride(f"R{n}") for n in range(5000))))
    feed = [
        feed_record(n, "2023-08-01", f"R{n}", minutes=n % 2 * 9)
        for n in range(4950, 5050)
    ]
    maintenance.upsert_feed(table, make_input_df(spark, "trip_feed", feed))
    with temporary_settings(spark, SCALED_DOWN_SETTINGS):
        assert 0 < count_shuffled_rows(table.read()) < 500
        actual = values(table.read(), "ride_id", "record_id")
    unchanged_rows = [(f"R{n}", None) for n in range(4950)]
    assert actual == sorted(
        unchanged_rows + [(f"R{n}", n) for n in range(4951, 5050, 2)]
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_split_preserves_rows_without_false_negatives_even_when_saturated(
    spark, max_blocks
):
    ids = [None, None, "", "7", *map(str, range(600))]
    df = make_df(
        spark, "id string, block int, word_0 int", [(row_id, 1, 2) for row_id in ids]
    )
    keys = ["", *map(str, range(200))]
    keys_df = make_df(spark, "id string", [(key,) for key in (None, *keys)])
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id", max_blocks)
    assert values(candidates_df.union(unmatched_df)) == values(df)
    assert set(values(unmatched_df, "id")) & {None, *keys} == {None}


def test_partitioning_by_month_shuffles_only_raw_columns(spark, odd_dir):
    with recorded_writes() as writes:
        maintenance.materialize_cleaned(spark, odd_dir)
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(writes[0])
    )
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {*TRIP_COLUMNS, "start_month"}


def test_rebuild_pushes_down_start_time_range(spark, odd_dir):
    with recorded_writes() as writes:
        maintenance.rebuild_months(spark, odd_dir, ["2023-12"])
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(writes[-1]))
    assert "GreaterThanOrEqual(started_at,2023-12-01" in pushed_filters
    assert "LessThan(started_at,2024-01-01" in pushed_filters


@pytest.fixture(scope="module")
def hot_dir(spark, data_root, tmp_path_factory):
    """Create a skewed data directory where 75% of rides share one route and one rider class."""
    sample_dir = str(data_root / "sf0.01")
    output_dir = str(tmp_path_factory.mktemp("hot"))
    trips = load(spark, sample_dir, "trips")
    hot_key_df = trips.withColumns(
        {name: F.lit(name) for name in (*STATION_COLUMNS, "member_casual")}
    )
    trips.union(hot_key_df).union(hot_key_df).union(hot_key_df).write.parquet(
        table_path(output_dir, "trips")
    )
    load(spark, sample_dir, "stations").write.parquet(
        table_path(output_dir, "stations")
    )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        quality.duration_outliers,
        rankings.top_routes_by_rider_class,
        stations.check_station_register,
    ],
)
def test_hot_key_uses_skew_join_with_broadcast_disabled(spark, hot_dir, query):
    with temporary_settings(spark, SCALED_DOWN_SETTINGS):
        result = query(spark, hot_dir)
        assert_same_table(result, run_reference_sql(hot_dir, query.__name__))
        assert "skew=true" in plan_of(result, "simple")


@pytest.fixture(scope="module")
def rush_dir(spark, odd_dir, tmp_path_factory):
    """Create a skewed data directory where most rides share a route and start in the same second.

    Half of those rides have a null end station name.
    """
    output_dir = str(tmp_path_factory.mktemp("rush"))
    fields = {
        name: F.lit(str(value))
        for name, value in ride(start="2023-01-05 10:00").items()
    }
    fields["ride_id"] = F.md5(F.col("id").cast("string"))
    fields["end_station_name"] = F.when(F.col("id") % 2 == 0, "Elm St")
    fields["member_casual"] = F.lit("casual")
    fields["started_at"] = F.format_string("2023-01-05 10:00:00.%06d", "id")
    fields["end_station_id"] = fields["start_station_id"]
    fields["start_lat"] = 41.5 + F.col("id") / 1e12
    hot_key_df = spark.range(0, 40_000, numPartitions=8).select(
        *(fields[field.name].cast(field.dataType) for field in TRIP_SCHEMA)
    )
    load(spark, odd_dir, "trips").union(hot_key_df).write.parquet(
        table_path(output_dir, "trips")
    )
    return output_dir


def screen_one_hot_id(spark, data_dir):
    trips = load(spark, data_dir, "trips")
    bloom_filter = sketches.write_ride_id_bloom_filter(trips, f"{data_dir}/known_ids")
    feed = trips.select(F.xxhash64("ride_id"), "end_station_id").toDF(
        "record_id", "ride_id"
    )
    return sketches.flag_maybe_known_rides(feed, bloom_filter)


@pytest.mark.parametrize(
    "query, key",
    [
        (campaigns.group_rides, "slot"),
        (destinations.predict_end_station, "station"),
        (rider_class.rider_class_model, "start_station_name_3"),
        (stations.backfill_station_names, "_block"),
        (stations.backfill_station_names, "event_time"),
        (stations.station_directory, "_bucket"),
        (screen_one_hot_id, "block"),
    ],
)
def test_ride_level_join_on_hot_key_uses_skew_join(spark, rush_dir, query, key):
    def has_skew_join(df) -> bool:
        skew_join_pattern = rf"SortMergeJoin\(skew=true\) .*\b{key}#"
        return "Join" in plan_of(df) and re.search(
            skew_join_pattern, get_executed_plan(df)
        )

    with temporary_settings(spark, SCALED_DOWN_SETTINGS):
        with recorded_writes() as writes:
            result = query(spark, rush_dir)
        assert any(map(has_skew_join, (*writes, result)))
