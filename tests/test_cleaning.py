"""Test the cleaning rules on handwritten ride records."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand import AS_INTENDED, STANDARD, CleaningOptions, NameRule, clean
from kickstand.functions.names import cleaned_name, strip_first_match
from kickstand.functions.rides import rejection_reason
from kickstand.operators.cleaning import ADDED_COLUMNS
from kickstand.operators.ranking import top_stations
from kickstand.plans.audit import audit
from kickstand.plans.names import clean_names_until_stable
from kickstand.plans.steps import derive_ride_time_fields
from kickstand.schema import MINUTES, ORIGIN, TRIP_COLUMNS
from kickstand.session import temporary_settings
from tests.building import at, make_df, ride, make_trips_df, values

# Field overrides for a valid ride, and the expected rejection reason under standard cleaning.
DROP_REASON_CASES = [
    ({}, None),
    ({"end_lat": None, "end_lng": None}, None),
    ({"start_station_id": None}, None),
    ({"start_station_name": ""}, None),
    ({"start_station_name": "Oak St - test"}, None),
    ({"start_station_name": "Oak St - Test*"}, None),
    ({"rideable_type": "Docked_Bike"}, None),
    (
        {"start_station_name": None, "start_station_id": None, "start_lng": None},
        "no_endpoint",
    ),
    ({"rideable_type": None}, "null_bike_type"),
    ({"rideable_type": "docked_bike", "end_station_name": None}, "docked_bike"),
    (
        {"end_station_name": "Elm Vaccination Site", "start_station_name": None},
        "service_station",
    ),
    ({"start_station_name": "REPAIR MOBILE STATION"}, "service_station"),
    ({"start_station_name": "Oak - TESTING"}, "service_station"),
    ({"end_station_name": "Elm - Test"}, "service_station"),
    ({"start_station_name": None}, "null_station_name"),
    ({"ended_at": None}, "null_time"),
    ({"start": "2023-01-03 23:50", "minutes": 20}, "date_ignored"),
    ({"minutes": 1}, "too_short"),
    ({"minutes": -5}, "too_short"),
]

# Raw name, expected name with standard cleaning, and expected name with longest-suffix matching.
NAME_CASES = [
    ("Oak St**", "Oak St*", "Oak St*"),
    ("Oak St *", "Oak St ", "Oak St "),
    ("Oak St N*", "Oak St N", "Oak St N"),
    ("Oak St NE", "Oak St NE", "Oak St NE"),
    ("Oak St - NE", "Oak St", "Oak St"),
    ("Oak St - W", "Oak St -", "Oak St"),
    ("Oak St - N", "Oak St -", "Oak St -"),
    ("Oak St - midblock south", "Oak St", "Oak St"),
    ("Oak St (South)", "Oak St (South)", "Oak St (South)"),
    ("City Rack - Oak St N", "City Rack - Oak St", "City Rack - Oak St"),
    ("Public Rack - Oak St - SW", "Oak St -", "Oak St"),
    ("City Rack - Public Rack - Oak St", "Oak St", "Oak St"),
    ("Oak St N\n", "Oak St N\n", "Oak St N\n"),
]

# Start, end, weekday, month, time-of-day difference in minutes, and elapsed minutes.
TIME_CASES = [
    ("2022-08-01 10:00", "2022-08-02 10:10", "MON", "AUG", "10.00", "1450.00"),
    ("2022-12-31 23:50", "2023-01-01 00:10", "SAT", "DEC", "-1420.00", "20.00"),
    ("2023-01-03 10:00", "2023-01-03 10:01:01", "TUES", "JAN", "1.02", "1.02"),
    ("2023-01-04 10:00", "2023-01-04 10:01:00.299999", "WED", "JAN", "1.00", "1.00"),
    ("2023-01-05 10:00", "2023-01-05 10:01:00.300000", "THURS", "JAN", "1.01", "1.01"),
    ("2023-01-06 10:01:00.300000", "2023-01-06 10:00", "FRI", "JAN", "-1.01", "-1.01"),
    ("2023-03-12 01:50", "2023-03-12 03:10", "SUN", "MAR", "80.00", "80.00"),
    ("2023-07-02 00:01", "2023-07-01 23:59", "SUN", "JUL", "1438.00", "-2.00"),
]


@pytest.fixture(scope="module")
def cases(spark):
    rides = (
        ride(f"{i:02}", **overrides)
        for i, (overrides, _) in enumerate(DROP_REASON_CASES)
    )
    return make_trips_df(spark, *rides)


def test_assigns_expected_rejection_reasons(cases):
    actual = values(cases.select("ride_id", rejection_reason()))
    assert [reason for _, reason in actual] == [
        reason for _, reason in DROP_REASON_CASES
    ]


@pytest.mark.parametrize("options", [STANDARD, AS_INTENDED])
def test_keeps_exactly_the_rides_without_a_rejection_reason(cases, options):
    cleaned_df = clean(cases, options)
    assert cleaned_df.columns == [*TRIP_COLUMNS, *ADDED_COLUMNS]
    valid_df = cases.filter(rejection_reason(options).isNull())
    assert values(cleaned_df, *TRIP_COLUMNS) == values(valid_df)


@pytest.mark.parametrize(
    "switch, expected",
    [
        ("keep_out_of_station", [("loose", "Out Of Station"), ("suffix", "Oak -")]),
        ("longest_match", [("suffix", "Oak")]),
        ("elapsed_duration", [("night", "Oak St"), ("suffix", "Oak -")]),
        ("inclusive_minimum", [("minute", "Oak St"), ("suffix", "Oak -")]),
    ],
)
def test_each_cleaning_flag_applies_independently(spark, switch, expected):
    trips_df = make_trips_df(
        spark,
        ride("loose", start_station_name=None, start_station_id=None),
        ride("suffix", start_station_name="Oak - SW"),
        ride("night", "2023-01-03 23:50", 20),
        ride("minute", minutes=1),
    )
    assert (
        values(clean(trips_df, replace(STANDARD, **{switch: True})), "ride_id", ORIGIN)
        == expected
    )


def test_custom_rules_override_defaults(spark):
    options = CleaningOptions(
        service_patterns=(), name_rules=(NameRule("suffix", " - Test"),)
    )
    trips_df = make_trips_df(spark, ride(start_station_name="Oak N - Test"))
    assert values(clean(trips_df, options), ORIGIN) == ["Oak N"]


@pytest.mark.parametrize("anchor, affix", [("infix", "x"), ("suffix", "")])
def test_rejects_invalid_name_rules(anchor, affix):
    with pytest.raises(ValueError):
        NameRule(anchor, affix)


def test_cleans_station_names(spark):
    names_df = make_df(spark, "name string", [(raw,) for raw, _, _ in NAME_CASES])
    cleaned_df = names_df.select(
        "name", cleaned_name("name"), cleaned_name("name", AS_INTENDED)
    )
    assert values(cleaned_df) == sorted(NAME_CASES)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            NameRule,
            st.sampled_from(["prefix", "suffix"]),
            st.text("aé", min_size=1, max_size=3),
        ),
        max_size=8,
    )
)
def test_applies_first_matching_rule_in_any_rule_list(spark, rules):
    def get_expected_name(name):
        for rule in rules:
            remove_affix = (
                name.removesuffix if rule.anchor == "suffix" else name.removeprefix
            )
            if remove_affix(rule.affix) != name:
                return remove_affix(rule.affix)
        return name

    names = [f"{i:b}"[1:].replace("0", "a").replace("1", "é") for i in range(1, 64)]
    names_df = make_df(spark, "name string", [(name,) for name in names])
    stripped_df = names_df.select("name", strip_first_match(F.col("name"), rules))
    assert dict(values(stripped_df)) == {
        name: get_expected_name(name) for name in names
    }


def test_strips_multiple_affixes_without_an_iteration_limit(spark):
    names_df = make_df(
        spark, "station_name string", [("City Rack - Oak N*",), ("*" * 300,), ("",)]
    )
    assert values(clean_names_until_stable(names_df), "stable_name", "rounds") == [
        ("", 0),
        ("", 300),
        ("Oak", 3),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_time_fields_are_independent_of_session_time_zone(spark, zone):
    rides = (
        ride(start, started_at=at(start), ended_at=at(end))
        for start, end, *_ in TIME_CASES
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        time_fields_df = derive_ride_time_fields(make_trips_df(spark, *rides))
        actual = values(
            time_fields_df,
            "ride_id",
            "day_of_week",
            "month",
            MINUTES,
            "elapsed_minutes",
        )
    assert [tuple(map(str, row[1:])) for row in actual] == [
        case[2:] for case in TIME_CASES
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.datetimes(datetime(1600, 1, 1))] * 2), min_size=20, max_size=40
    )
)
def test_elapsed_minutes_are_exact_over_any_span(spark, spans):
    def get_expected_minutes(start, end):
        minutes = Decimal((end - start) // timedelta(microseconds=1)) / 60_000_000
        return minutes.quantize(Decimal("0.01"), ROUND_HALF_UP)

    trips_df = make_trips_df(
        spark, *(ride(started_at=start, ended_at=end) for start, end in spans)
    )
    assert values(derive_ride_time_fields(trips_df), "elapsed_minutes") == sorted(
        get_expected_minutes(*s) for s in spans
    )


def test_audit_counts_duplicates_and_does_not_flag_one_minute_rides_as_short(spark):
    trips_df = make_trips_df(
        spark,
        *[ride(end_lat=None, minutes=0.5)] * 2,
        ride(start_lat=None, minutes=1),
        ride(
            start_station_name=None,
            end_station_name="Elm*",
            rideable_type="docked_bike",
        ),
        ride(start_station_name="Public Rack - Oak - Test", minutes=0.5),
    )
    assert audit(trips_df).first().asDict() == {
        "total_rows": 5,
        "duplicate_groups": 1,
        "rows_with_nulls": 3,
        "docked_rows": 1,
        "decorated_rows": 1,
        "service_rows": 1,
        "short_rows": 2,
    }


def test_top_stations_breaks_tie_for_tenth_place_by_code_point(spark):
    names = [*"IHGFEDCBA", "\U0001f6b2", "～", "I"]
    cleaned_df = clean(
        make_trips_df(spark, *(ride(start_station_name=name) for name in names))
    )
    assert [row[0] for row in top_stations(cleaned_df, ORIGIN).collect()] == [
        *"IABCDEFGH",
        "～",
    ]
