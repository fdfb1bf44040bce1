"""Tests for daily peaks, covering shuffle volume and edge cases on synthetic events."""

from datetime import date, timedelta

import pytest

from kickstand import clean
from kickstand.operators.timelines import daily_peaks
from kickstand.plans.fleet import compute_station_balance
from tests.building import at, make_df, ride, make_trips_df, values
from tests.planning import count_shuffled_rows

DAY = date(2023, 1, 3)


@pytest.mark.parametrize("copies", [0, 5000])
def test_shuffles_events_once_and_preaggregates_skewed_timestamps(spark, copies):
    rides = [ride(start=f"{DAY} 10:{n // 60:02}:{n % 60:02}") for n in range(500)]
    balance_df = compute_station_balance(
        clean(make_trips_df(spark, *rides, *[rides[7]] * copies))
    )
    assert count_shuffled_rows(balance_df) < 1100
    total = 500 + copies
    assert values(balance_df) == [
        ("Elm St", DAY, 0, total, total, 0),
        ("Oak St", DAY, total, 0, -total, total),
    ]


@pytest.mark.parametrize("tied", [1, 2000])
def test_peaks_with_ties_nulls_and_events_at_midnight(spark, tied):
    midnight, early, late = (
        at(f"{DAY} {time}") for time in ("00:00", "08:59", "09:00")
    )
    rows = [("A", "start", early), ("A", "start", late), ("A", None, late)]
    rows += [("A", "start", late), ("A", "end", late), ("A", "end", None)] * tied
    rows += [(None, "start", late), (None, "end", late), ("", "end", midnight)]
    events_df = make_df(
        spark, "name string, side string, event_time timestamp_ntz", rows
    )
    assert values(daily_peaks(events_df, ["name"], timedelta(hours=1))) == [
        (None, DAY, 1, 1, 0, midnight),
        ("", DAY, 0, 1, -1, midnight),
        ("A", None, 0, tied, -tied, None),
        ("A", DAY, 2 + tied, tied, 2, late),
    ]
