"""Tests that sketch estimates stay within their stated error bounds."""

import pandas as pd
import pytest

from kickstand.operators import bloom
from kickstand.plans import sketches
from kickstand.schema import MINUTES, ORIGIN, ROUTE
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import table_path
from tests.building import values
from tests.comparing import run_reference_sql


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def cleaned(data_dir):
    rides = run_reference_sql(data_dir, "clean_trips").to_pandas()
    return rides.assign(rider=rides["member_casual"].map(repr))


def test_column_cardinality(spark, data_dir):
    trips = pd.read_parquet(table_path(data_dir, "trips"))
    periods = {
        "all": trips,
        **dict(list(trips.groupby(trips["started_at"].dt.strftime("%Y-%m")))),
    }
    actual = values(sketches.approx_column_cardinality(spark, data_dir))
    assert len(actual) == 5 * len(periods)
    for period, column, non_null_count, estimate in actual:
        assert non_null_count == periods[period][column].count()
        assert estimate == pytest.approx(periods[period][column].nunique(), rel=0.05)


def test_duration_percentiles(spark, data_dir, cleaned):
    groups = cleaned.groupby([ORIGIN, "rider"])[MINUTES].apply(sorted).to_dict()
    actual = values(sketches.approx_duration_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for station, rider, ride_count, *estimates in actual:
        durations = groups[station, repr(rider)]
        assert ride_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, minutes in enumerate(durations, 1) if minutes == estimate
            ]
            assert (
                min(abs(rank - quantile * ride_count) for rank in ranks)
                <= ride_count / 200 + 1
            )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_routes(spark, data_dir, cleaned, partitions):
    exact_counts = cleaned.groupby(list(ROUTE)).size()
    ride_count = len(cleaned)
    repartitioned_df = load_cleaned(spark, data_dir).repartition(partitions)
    actual = values(sketches.estimate_frequent_routes(repartitioned_df))
    assert {row[:2] for row in actual} >= set(
        exact_counts[exact_counts > ride_count / 1000].index
    )
    for origin, destination, estimate, total in actual:
        assert total == ride_count
        assert exact_counts[origin, destination] >= ride_count / 2000
        assert abs(estimate - exact_counts[origin, destination]) <= ride_count / 2000


def test_rolling_route_counts(spark, data_dir, cleaned):
    route_ids = cleaned.groupby(list(ROUTE)).ngroup()
    route_ids.index = [cleaned["rider"], cleaned["started_at"].dt.normalize()]
    route_ids = route_ids.sort_index()
    actual = values(sketches.approx_rolling_route_counts(spark, data_dir))
    assert len(actual) == route_ids.index.nunique()
    routes_by_rider = {rider: route_ids[rider] for rider in cleaned["rider"].unique()}
    for day, rider, ride_count, estimate in actual:
        window_end = pd.Timestamp(day)
        window = routes_by_rider[repr(rider)][
            window_end - pd.Timedelta(days=29) : window_end
        ]
        assert ride_count == len(window)
        assert estimate == pytest.approx(window.nunique(), rel=0.05)


def test_known_rides_have_no_false_negatives(spark, data_dir):
    known_ids = set(pd.read_parquet(table_path(data_dir, "trips"))["ride_id"].dropna())
    feed = pd.read_parquet(table_path(data_dir, "trip_feed"))
    actual = values(sketches.approx_known_rides(spark, data_dir))
    assert [row[0] for row in actual] == sorted(feed["record_id"])
    assert all(is_hit for _, ride_id, is_hit in actual if ride_id in known_ids)
    assert all(is_hit is False for _, ride_id, is_hit in actual if ride_id is None)
    false_positives = {ride_id for _, ride_id, is_hit in actual if is_hit} - known_ids
    assert len(false_positives) <= len(set(feed["ride_id"]) - known_ids) / 100


def test_stored_bloom_filter_uses_under_two_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(300_000).selectExpr(
        "id < 200000 AS stored", "md5(string(id)) AS ride_id"
    )
    bloom_filter = sketches.write_ride_id_bloom_filter(
        ids_df.where("stored"), str(tmp_path / "known")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 200_000
    )
    hits_df = bloom.with_membership_flag(ids_df, "ride_id", bloom_filter, "hit").where(
        "hit"
    )
    hit_counts = dict(values(hits_df.groupBy("stored").count()))
    assert hit_counts[True] == 200_000 and hit_counts[False] < 700
