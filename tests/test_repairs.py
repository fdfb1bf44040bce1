"""Tests for station repair, name canonicalization and outage detection on synthetic data."""

import pytest

from kickstand.plans.fleet import find_station_outages
from kickstand.plans.names import choose_canonical_names
from kickstand.plans.repair import measure_repair_impact, repair
from kickstand.schema import START
from tests.building import (
    at,
    make_df,
    make_input_df,
    ride,
    station,
    make_trips_df,
    values,
)

# Each case: start station (name, id, latitude), expected values after repair, repair type.
START_REPAIR_CASES = [
    (("Oak St", "S1", 41.5), ("Oak St", "S1", 41.5), None),
    ((None, None, 41.501), ("Oak St", "S1", 41.501), "snapped"),
    ((None, None, 41.502), (None, None, 41.502), None),
    ((None, "S1", 41.502), ("Oak St", "S1", 41.502), "named"),
    ((None, "S1", None), ("Oak St", "S1", None), "named"),
    ((None, "S1", 41.6), (None, "S1", 41.6), None),
    ((None, "unlisted", 41.5), (None, "unlisted", 41.5), None),
    (("Oak St", "S1", 410.5), ("Oak St", "S1", 41.5), "placed"),
    (("Former holder", "S1", None), ("Former holder", "S1", None), None),
    (("Pop-up", None, 41.5), ("Pop-up", None, 41.5), None),
]

# Each case: name, station id, occurrence count, canonical name. The misspellings are deliberate.
SPELLING_CASES = [
    ("Harbour Street", "S1", 50, "Harbour Street"),
    (" HARBOUR \N{NO-BREAK SPACE}STREET\n", None, 40, "Harbour Street"),
    ("Habrour street", "S1", 10, "Harbour Street"),
    ("Habrour sreet", "S1", 1, "Habrour sreet"),
    ("Harbour Streets", "S1", 30, "Harbour Streets"),
    ("Arbour Street", "S2", 1, "Arbour Street"),
    ("Harbor Street", None, 1, "Harbor Street"),
    ("", "", 1, ""),
]


@pytest.fixture(scope="module")
def register(spark):
    return make_input_df(spark, "stations", [station("S1", "Oak St")])


@pytest.fixture(scope="module")
def trips(spark):
    starts = (
        dict(zip((START.name, START.id, START.lat), before))
        for before, _, _ in START_REPAIR_CASES
    )
    return make_trips_df(
        spark, *(ride(f"{n:02}", **start) for n, start in enumerate(starts))
    )


def test_repairs_only_trips_that_match_station_register(trips, register):
    repaired_df = repair(trips, register)
    assert repaired_df.columns == [*trips.columns, "start_repair", "end_repair"]
    actual = values(
        repaired_df, "ride_id", START.name, START.id, START.lat, "start_repair"
    )
    assert [row[1:] for row in actual] == [
        (*after, kind) for _, after, kind in START_REPAIR_CASES
    ]


def test_repair_impact_counts_recovered_rides(trips, register):
    assert values(measure_repair_impact(trips, register)) == [("member", 10, 4, 4, 7)]


def test_rare_spellings_map_to_canonical_name(spark):
    rows = [
        (name, station_id)
        for name, station_id, n, _ in SPELLING_CASES
        for _ in range(n)
    ]
    names_df = choose_canonical_names(
        make_df(spark, "station_name string, station_id string", rows)
    )
    assert values(names_df) == sorted(
        (name, n, canonical) for name, _, n, canonical in SPELLING_CASES
    )


def test_outages_exclude_low_volume_stations_and_system_wide_gaps(spark):
    active_days = {
        "open": [1, 2, 3, 4, 9] * 20,
        "closed": [1, 4, 9] * 20,
        "quiet": [1, 9],
    }
    rides = (
        ride(start=f"2023-01-0{day} 10:00", start_station_id=station_id)
        for station_id in active_days
        for day in active_days[station_id]
    )
    expected_gap = ("closed", at("2023-01-02").date(), at("2023-01-03").date())
    outages_df = find_station_outages(make_trips_df(spark, *rides))
    assert values(outages_df) == [
        (*expected_gap, pytest.approx(60 / 162 * 40), False, None)
    ]
