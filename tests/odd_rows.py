"""Synthetic edge-case rows for every input table, including deliberately malformed data.

Values are sampled from small pools so that ties, duplicates and boundary values are common.
"""

import math
import random
from datetime import timedelta

from kickstand.rules import NAME_SUFFIXES
from tests.building import HEADER, at, csv_line, station

COMMON_NAMES = ["Oak", "Oak N", "Elm", "Ash"]
EDGE_CASE_NAMES = [
    *(f"Oak{suffix}" for suffix in NAME_SUFFIXES),
    *(
        "",
        " ",
        "*",
        " N",
        "NULL",
        "Out Of Station",
        "S1",
        "oak",
        "Oak ",
        " Oak",
        "Oak N\n",
    ),
    *(
        "Oak N*",
        "Oak**",
        "Oak - Test",
        "Oak - Test*",
        "Oak - test",
        "Elm Vaccination Site",
    ),
    *(
        "City Rack - Oak N",
        "City Rack - Public Rack - Oak",
        "Public Rack - Oak - SW",
        "Elm*",
    ),
    *("Public Rack - ", "Café", "Café", "\U0001f6b2 Dock*", "～ Dock", "12:Oak"),
    *(
        '"',
        'a,"b"',
        "a\r\nb",
        "\r",
        "back\\slash\\",
        "#1",
        "Oak (note: " + "x y " * 800 + ")",
    ),
]
STATION_IDS = ["S1", "S1", "S2", "S3", "S1.0", "", "Oak"]
POINTS = [
    *[(41.5, -87.5), (41.5005, -87.5), (41.501, -87.501), (41.52, -87.48)] * 3,
    *((0.0, 0.0), (-0.0, 0.0), (0.0, 5.0), (90.0, 0.0), (89.9995, 170.0), (91.0, 0.0)),
    *(
        (10.0, 180.0),
        (10.0, -179.9995),
        (-41.5, 92.5),
        (math.nan, 1.0),
        (1.0, math.inf),
    ),
]
# The last two fall in the DST gap and overlap of the session time zone.
BASE_TIMESTAMPS = [
    *("2022-12-31 23:50", "2023-01-01 00:00", "2023-01-03 08:00", "2023-06-30 23:58"),
    *("2023-03-12 02:00", "2022-11-06 01:30"),
]
OFFSETS = [0, 0, 0.000001, 60, 120, 240.000001, 600, 1200, 1800.000001]
DURATIONS = [600] * 6 + [
    0,
    59,
    60,
    60.299999,
    60.3,
    61,
    900,
    3600,
    -120,
    -85800,
    86400,
    87000,
]
DELAYS = [700, 700, 3600, 86400, 86400.000001, 400000, -500]

EDGE_CASE_LINES = {
    "": "blank",
    "\r": "blank",
    "\r\r": "bad_shape",
    " ": "bad_shape",
    HEADER: "header",
    '"' + HEADER.replace(",", '","') + '"\r': "header",
    HEADER.upper(): "bad_time",
    csv_line(): "good",
    csv_line() + "\r": "good",
    csv_line() + ",": "bad_shape",
    csv_line()[:40]: "bad_shape",
    "," * 12: "good",
    ",".join(['""'] * 13): "good",
    csv_line(start_station_name='"Oak, ""Old"" Mill"'): "good",
    csv_line(start_station_name='"' + 'a,""' * 5000 + '"'): "good",
    csv_line(start_station_name="back\\", end_station_name="NULL"): "good",
    csv_line(start_station_name='Oak "Old" Mill'): "bad_shape",
    csv_line(start_station_name='"Oak" '): "bad_shape",
    csv_line(start_station_name='"Oak'): "bad_shape",
    csv_line(started_at="2023-03-12 02:30:00.5"): "good",
    csv_line(started_at="2023-02-29 10:00:00"): "bad_time",
    csv_line(started_at="2023-01-03 24:00:00"): "bad_time",
    csv_line(started_at="2023-01-03 10:00:60"): "bad_time",
    csv_line(started_at="2023-01-03T10:00:00"): "bad_time",
    csv_line(started_at="0000-01-03 10:00:00"): "bad_time",
    csv_line(ended_at="2023-01-03 10:20:00.1234567", end_lat="x"): "bad_time",
    csv_line(ended_at="2023-01-03 10:20:00 "): "bad_time",
    csv_line(start_lat='"-007"'): "good",
    **{
        csv_line(end_lng=text): "bad_number"
        for text in ("1e3", ".5", "5.", "+5", "NaN", "٥")
    },
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    trips = [_make_edge_case_ride(rng) for _ in range(1500)]
    feed_rides = [_make_edge_case_ride(rng) for _ in range(400)]
    return {
        "trips": trips + rng.sample(trips, 60) + [trips[0]] * 40,
        "trip_feed": [
            _make_edge_case_record(rng, n, ride)
            for n, ride in enumerate(feed_rides + feed_rides[:150])
        ],
        "trip_file_lines": [
            {"file_name": "odd lines+1.csv", "line_no": 2 * n + 5, "line_text": text}
            for n, text in enumerate(EDGE_CASE_LINES)
        ],
        "stations": [
            station("S1", "Oak N", 41.5, -87.5, "Mill"),
            station("S0", "Twin of Oak", 41.5, -87.5, ""),
            station("S2", "Elm", None, -87.5, None),
            station("", "Nameless id", 0.0, 0.0, "Mill"),
            station("P", "Pole", 89.9995, -10.0, "Ice"),
            station("D", "Date line", 10.0, 179.9998, "Sea"),
        ],
        "name_rules": [
            dict(zip(("rule_id", "pass_no", "anchor", "affix"), rule))
            for rule in (
                (1, 1, "suffix", ""),
                (2, 1, "infix", "Oak"),
                (3, -4, "prefix", "Ash"),
                (4, 9, "suffix", "ak"),
                (5, 9, "prefix", "O"),
                (6, 9, "prefix", "\U0001f6b2"),
            )
        ],
    }


def _make_edge_case_ride(rng: random.Random) -> dict:
    start = at(rng.choice(BASE_TIMESTAMPS)) + timedelta(seconds=rng.choice(OFFSETS))
    ride = {
        "ride_id": rng.choice(["", "HOT", *[f"R{rng.randrange(300)}"] * 8]),
        "rideable_type": rng.choice(
            ["classic_bike", "electric_bike"] * 5 + ["docked_bike", ""]
        ),
        "started_at": start,
        "ended_at": start + timedelta(seconds=rng.choice(DURATIONS)),
        "member_casual": rng.choice(["member", "casual"] * 5 + ["", "casual "]),
    }
    for endpoint in ("start", "end"):
        ride[f"{endpoint}_lat"], ride[f"{endpoint}_lng"] = rng.choice(POINTS)
        if rng.random() > 0.1:
            ride[f"{endpoint}_station_name"] = rng.choice(
                rng.choice([COMMON_NAMES, EDGE_CASE_NAMES])
            )
            ride[f"{endpoint}_station_id"] = rng.choice(STATION_IDS)
    return {column: value for column, value in ride.items() if rng.random() > 0.04}


def _make_edge_case_record(rng: random.Random, index: int, ride: dict) -> dict:
    received_at = ride.get("started_at", at(BASE_TIMESTAMPS[0])) + timedelta(
        seconds=rng.choice(DELAYS)
    )
    return {"record_id": -1 - index, "received_at": received_at, **ride}
