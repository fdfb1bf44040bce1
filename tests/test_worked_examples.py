"""Tests for report queries on small inputs with hand-computed expected results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickstand.catalog import named_queries
from kickstand.sources.inputs import table_path
from tests.building import make_arrow_table, at, ride, station, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rides and stations."""

    def run_query(name, *rides, stations=()):
        pq.write_table(
            make_arrow_table("trips", list(rides)), table_path(tmp_path, "trips")
        )
        pq.write_table(
            make_arrow_table("stations", list(stations)),
            table_path(tmp_path, "stations"),
        )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def january(day: int) -> date:
    return date(2023, 1, day)


@pytest.mark.parametrize("name", ["scan_trips", "min_duration", "materialize_cleaned"])
def test_extra_column_passes_through(spark, tmp_path, name):
    trips = make_arrow_table("trips", [ride()]).append_column("fare", pa.array([2.5]))
    pq.write_table(trips, table_path(tmp_path, "trips"))
    assert values(named_queries()[name](spark, str(tmp_path)), "fare") == [2.5]


def test_duplicates_are_sorted_by_code_point_with_nulls_last(run):
    ids = ["b", None, "\U0001f6b2", "", "B", "\uffff"]
    rides = [ride(ride_id, end_lat=float("nan"), end_lng=None) for ride_id in ids] * 2
    rides += [rides[0], ride("once"), ride("once", member_casual="Member")]
    actual = [
        (row.ride_id, row["count"]) for row in run("duplicate_rows", *rides).collect()
    ]
    assert actual == [
        ("", 2),
        ("B", 2),
        ("b", 3),
        ("\uffff", 2),
        ("\U0001f6b2", 2),
        (None, 2),
    ]


def test_dedupe_keeps_most_complete_row_and_breaks_ties_by_smallest_values(run):
    rides = [
        ride("A", rideable_type="a", end_lat=None),
        ride("A", end_lat=float("nan")),
    ]
    rides += [
        ride("A", end_lat=50.0),
        ride("B", start_lat=None),
        ride("B", end_lat=None),
    ]
    rides += [ride(None), ride(None), ride(None, end_lat=1.0)]
    actual = values(run("dedupe_rides", *rides), "ride_id", "end_lat", "source_rows")
    assert actual == [(None, 1.0, 1), (None, 41.51, 2), ("A", 50.0, 3), ("B", None, 2)]


@pytest.mark.parametrize("copies", [1, 2])
def test_dedupe_handles_null_and_empty_ids_with_and_without_duplicates(run, copies):
    rides = [
        dict.fromkeys(ride()),
        ride(""),
        ride("A"),
        ride("a", end_lat=float("nan")),
    ] * copies
    actual = values(run("dedupe_rides", *rides), "ride_id", "source_rows")
    assert actual == [(ride_id, copies) for ride_id in (None, "", "A", "a")]


def test_backfill_uses_latest_station_name_as_of_ride_start(run):
    rides = [
        ride("old", "2020-01-01 08:00", 10, end_station_id="S1", end_station_name="Old")
    ]
    rides += [
        ride("tie", "2023-01-03 10:20", start_station_name=name)
        for name in ("Yew", "Ash")
    ]
    rides += [ride("later", "2023-01-03 10:50", start_station_name="New")]
    starts = {
        "a": "2019-01-01",
        "b": "2023-01-03 10:19",
        "c": "2023-01-03 10:20",
        "d": "2023-05-01",
    }
    rides += [
        ride(ride_id, time, start_station_name=None) for ride_id, time in starts.items()
    ]
    rides += [ride("e", start_station_name=None, started_at=None)]
    actual = values(
        run("backfill_station_names", *rides), "ride_id", "filled_name", "name_seen_at"
    )
    assert actual == [
        ("a", None, None),
        ("b", "Old", at("2020-01-01 08:10")),
        ("c", "Ash", at("2023-01-03 10:20")),
        ("d", "New", at("2023-01-03 10:50")),
        ("e", None, None),
    ]


def test_group_rides_are_sessionized_with_two_minute_gap(run):
    rides = [ride("A", "2023-01-03 10:00"), ride("B", "2023-01-03 10:02")]
    rides += [
        ride("B", "2023-01-03 10:03", member_casual="casual"),
        ride("C", "2023-01-03 10:05"),
    ]
    rides += [ride("D", "2023-01-03 10:07:00.000001")] * 2 + [
        ride(None, "2023-01-03 10:06")
    ]
    rides += [ride("E", "2023-01-03 10:01", end_station_name="Ash")]
    expected_group = (
        "Oak St",
        "Elm St",
        at("2023-01-03 10:00"),
        at("2023-01-03 10:05"),
        3,
        1,
    )
    assert values(run("group_rides", *rides)) == [expected_group]


def test_peak_concurrency_includes_overnight_rides_and_treats_end_time_as_exclusive(
    run,
):
    rides = [ride(start="2023-01-03 10:00", minutes=30), ride(start="2023-01-03 10:30")]
    rides += [ride(start="2023-01-03 23:50", minutes=20)] * 2 + [
        ride(start="2023-01-04 09:00")
    ]
    assert values(run("peak_concurrent_rides", *rides)) == [
        (january(3), 4, 2, at("2023-01-03 23:50")),
        (january(4), 1, 2, at("2023-01-04 00:00")),
    ]


def test_arrival_offsets_departure_at_same_timestamp(run):
    return_route = {"start_station_name": "Elm St", "end_station_name": "Oak St"}
    rides = [
        ride(start=f"2023-01-03 {time}", minutes=10)
        for time in ("08:00", "08:05", "09:10")
    ]
    rides += [ride(start="2023-01-03 09:00", minutes=10, **return_route)]
    assert values(run("station_daily_balance", *rides)) == [
        ("Elm St", january(3), 1, 3, 2, 0),
        ("Oak St", january(3), 3, 1, -2, 2),
    ]


def test_reverted_station_name_starts_new_history_period(run):
    day_names = [
        (1, "Oak"),
        (5, "Oak"),
        (5, "Oak"),
        (5, "Ash"),
        (6, "Yew"),
        (6, "Ash"),
        (9, "Oak"),
    ]
    rides = (
        ride(start=f"{january(day)} 10:00", start_station_name=name)
        for day, name in day_names
    )
    assert values(run("station_name_history", *rides)) == [
        ("S1", january(1), january(5), "Oak", 2, False),
        ("S1", january(6), january(6), "Ash", 1, False),
        ("S1", january(9), january(9), "Oak", 1, True),
    ]


def test_alerts_when_drop_rate_exceeds_150_percent_of_28_day_baseline(run):
    def make_daily_rides(day, num_valid, num_invalid):
        start = f"{january(day)} 10:00"
        return [ride(start=start)] * num_valid + [
            ride(start=start, minutes=0)
        ] * num_invalid

    rides = [
        *make_daily_rides(1, 2, 1),
        *make_daily_rides(29, 1, 1),
        *make_daily_rides(30, 1, 4),
        ride(started_at=None),
    ]
    assert values(run("daily_quality_alerts", *rides)) == [
        (january(1), 3, 1, 1 / 3, None, False),
        (january(29), 2, 1, 0.5, 1 / 3, False),
        (january(30), 5, 4, 0.8, 0.5, True),
    ]


def test_diagonally_adjacent_dense_cells_form_one_cluster(run):
    def make_dockless_ride(lat_cell, lng_cell, **overrides):
        point = {"end_lat": (lat_cell + 0.5) / 1024, "end_lng": (lng_cell + 0.5) / 1024}
        return ride(end_station_name=None, end_station_id=None, **point, **overrides)

    rides = [
        make_dockless_ride(10, -5),
        make_dockless_ride(11, -6, member_casual="casual"),
        make_dockless_ride(13, -6),
    ] * 2
    actual = values(
        run("parking_clusters", *rides, make_dockless_ride(12, -6), ride(), ride())
    )
    assert actual == [(10, -5, 2, 4, 2), (13, -6, 1, 2, 0)]


def test_outages_are_classified_as_resolved_ongoing_or_renumbered(run):
    def make_rides(station_id, name, days):
        station_fields = {"start_station_id": station_id, "start_station_name": name}
        return [
            ride(start=f"{january(day)} 10:00", **station_fields) for day in days
        ] * 20

    rides = make_rides("open", "Ash", range(1, 10)) + make_rides(
        "paused", "Elm", [1, 2, 8, 9]
    )
    rides += make_rides("closed", "Oak", [1, 2, 3]) + make_rides(
        "old", "Yew", [1, 2, 3, 4]
    )
    rides += make_rides("new", "Yew", range(5, 10)) + make_rides("typo", "Ash", [1])[:2]
    columns = ("station_id", "first_date", "last_date", "is_ongoing", "renumbered_as")
    assert values(run("station_outages", *rides), *columns) == [
        ("closed", january(4), january(9), True, None),
        ("old", january(5), january(9), True, "new"),
        ("paused", january(3), january(7), False, None),
    ]


def test_campaign_sites_are_chosen_greedily_by_marginal_coverage(run):
    def make_casual_ride(start_lat, end_lat):
        return ride(
            start_lat=start_lat, end_lat=end_lat, end_lng=-87.5, member_casual="casual"
        )

    # A thousandth of a degree of latitude is 111 metres.
    latitudes = {"A": 41.0, "A2": 41.0, "B": 41.004, "C": 42.0, "D": 43.0, "E": None}
    stations = [
        station(station_id, station_id.lower(), lat)
        for station_id, lat in latitudes.items()
    ]
    rides = (
        [make_casual_ride(41.0, 41.001)] * 2
        + [make_casual_ride(41.002, None)] * 3
        + [make_casual_ride(41.005, 50.0)]
    )
    rides += (
        [make_casual_ride(50.0, 42.0026)] * 2
        + [make_casual_ride(42.0028, 50.0)] * 2
        + [ride(start_lat=43.0)]
    )
    assert values(run("choose_campaign_sites", *rides, stations=stations)) == [
        (1, "A", "a", 5, 5, 0.5),
        (2, "C", "c", 2, 2, 0.7),
        (3, "B", "b", 4, 1, 0.8),
    ]
