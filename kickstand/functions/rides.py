"""Row-level predicates and metrics for rides.

Shared by the cleaning, audit and streaming jobs. Larger expressions are cached because
building one takes hundreds of calls into the JVM.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions.conditions import (
    all_of,
    any_like,
    any_null,
    exceeds,
    case_when,
    is_true,
    none_like,
)
from kickstand.functions.geo import distance_km
from kickstand.functions.names import any_match
from kickstand.functions.times import duration_minutes
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import (
    DESTINATION,
    END,
    ENDS,
    NAME_COLUMNS,
    ORIGIN,
    START,
    STATION_COLUMNS,
    TIME_COLUMNS,
    RideEnd,
)

# Columns the audit checks for nulls. A ride's start coordinates are always recorded.
OPTIONAL_COLUMNS = (*STATION_COLUMNS, END.lat, END.lng)


@cache
def is_located(ends: tuple[RideEnd, ...] = ENDS) -> Column:
    """Check whether every endpoint has a station name, a station id or both coordinates."""
    return all_of(
        F.isnotnull(endpoint.name)
        | F.isnotnull(endpoint.id)
        | ~any_null(endpoint.point)
        for endpoint in ends
    )


def is_out_of_station(endpoint: RideEnd) -> Column:
    """Check whether the endpoint's station name and station id are both null."""
    return F.isnull(endpoint.name) & F.isnull(endpoint.id)


@cache
def ride_minutes(options: CleaningOptions = STANDARD) -> Column:
    """Return the ride duration in minutes, using the duration mode set in `options`."""
    return duration_minutes(
        *TIME_COLUMNS, "elapsed" if options.elapsed_duration else "clock"
    )


@cache
def ride_km() -> Column:
    """Return the great-circle distance between the endpoints, or null if either is invalid."""
    return distance_km(START.point, END.point)


@cache
def cleaning_tests(
    options: CleaningOptions = STANDARD,
) -> tuple[Column, Column, Column, Column]:
    """Return the checks a raw ride must pass: endpoints, bike type, station names, duration."""
    return (
        is_located(),
        F.col("rideable_type") != options.excluded_bike_type,
        none_like(NAME_COLUMNS, options.service_patterns, options.keep_out_of_station),
        exceeds(
            ride_minutes(options), options.minimum_minutes, options.inclusive_minimum
        ),
    )


@cache
def is_regular(options: CleaningOptions = STANDARD) -> Column:
    """Check whether the raw ride has valid endpoints, bike type and station names."""
    has_location, valid_type, valid_names, _ = cleaning_tests(options)
    # Non-null names imply a location, so skipping that check avoids reading ids and coordinates.
    return (
        has_location & valid_type & valid_names
        if options.keep_out_of_station
        else valid_type & valid_names
    )


def passes_cleaning(options: CleaningOptions = STANDARD) -> Column:
    """Check whether the raw ride passes all cleaning checks. Never null."""
    return is_true(is_regular(options) & cleaning_tests(options)[-1])


@cache
def rejection_reason(options: CleaningOptions = STANDARD) -> Column:
    """Return the first matching rejection reason, or null if the raw ride passes cleaning."""

    def meets_min_duration(minutes: Column) -> Column:
        return exceeds(minutes, options.minimum_minutes, options.inclusive_minimum)

    names_required = F.lit(not options.keep_out_of_station)
    cases = [
        (~is_located(), "no_endpoint"),
        (F.isnull("rideable_type"), "null_bike_type"),
        (
            F.col("rideable_type") == options.excluded_bike_type,
            options.excluded_bike_type,
        ),
        (any_like(NAME_COLUMNS, options.service_patterns), "service_station"),
        (names_required & any_null(NAME_COLUMNS), "null_station_name"),
        (any_null(TIME_COLUMNS), "null_time"),
        (meets_min_duration(ride_minutes(options)), None),
        (
            meets_min_duration(duration_minutes(*TIME_COLUMNS, "elapsed")),
            "date_ignored",
        ),
    ]
    return case_when(cases, otherwise="too_short")


@cache
def audit_findings(
    options: CleaningOptions = STANDARD,
) -> tuple[tuple[str, Column], ...]:
    """Return the audit checks for raw rides as (counter name, condition) pairs."""
    return (
        ("rows_with_nulls", any_null(OPTIONAL_COLUMNS)),
        ("docked_rows", F.col("rideable_type") == options.excluded_bike_type),
        ("decorated_rows", any_match(NAME_COLUMNS, options.name_rules)),
        ("service_rows", any_like(NAME_COLUMNS, options.service_patterns)),
        (
            "short_rows",
            is_regular(options) & (ride_minutes(options) < options.minimum_minutes),
        ),
    )


def is_casual() -> Column:
    """Check whether the rider type is exactly "casual"."""
    return F.col("member_casual") == "casual"


def is_weekend() -> Column:
    """Check whether the cleaned ride starts on a Saturday or Sunday."""
    return F.col("day_of_week").isin("SAT", "SUN")


def is_round_trip() -> Column:
    """Check whether the cleaned ride starts and ends at the same station."""
    return F.col(ORIGIN) == F.col(DESTINATION)
