"""Rules and options for filtering rides and normalizing station names."""

import json
from dataclasses import dataclass
from typing import Literal

# Suffixes that mark a corner, a side or a temporary site of a station, in priority order.
NAME_SUFFIXES = (
    "*",
    " N",
    " S",
    " E",
    " W",
    " NW",
    " SW",
    " - W",
    " - SE",
    " - SW",
    " - NW",
    " - NE",
    " - East",
    " - West",
    " - South",
    " - North",
    " - midblock",
    " - midblock south",
    " - south corner",
    " - north corner",
    " (NU)",
    " (East)",
    " (east)",
    " (south)",
    " (Temp)",
    " (NEXT Apts)",
)

# Prefixes that mark a bike rack next to a station.
CITY_RACK_PREFIX = "City Rack - "
PUBLIC_RACK_PREFIX = "Public Rack - "

# LIKE patterns for the names of service stations, which are not used for regular rides.
SERVICE_PATTERNS = (
    "%Vaccination Site",
    "%REPAIR MOBILE STATION",
    "% - TESTING",
    "% - Test",
)

# The excluded bike type, and the placeholder for a missing station.
DOCKED_BIKE = "docked_bike"
OUT_OF_STATION = "Out Of Station"

# Calendar labels used in the cleaned table.
WEEKDAY_LABELS = ("SUN", "MON", "TUES", "WED", "THURS", "FRI", "SAT")
MONTH_LABELS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


@dataclass(frozen=True)
class NameRule:
    """A literal, case-sensitive prefix or suffix to strip from a station name."""

    anchor: Literal["prefix", "suffix"]
    affix: str

    def __post_init__(self) -> None:
        if self.anchor not in ("prefix", "suffix"):
            raise ValueError(
                f"anchor must be 'prefix' or 'suffix', not {self.anchor!r}"
            )
        if not self.affix:
            raise ValueError("affix must not be empty")

    def hides(self, other: "NameRule") -> bool:
        """Return whether this rule shadows `other` by matching every name that `other` matches."""
        has_affix = (
            other.affix.endswith if self.anchor == "suffix" else other.affix.startswith
        )
        return self.anchor == other.anchor and has_affix(self.affix)


NAME_RULES = (
    *(NameRule("suffix", suffix) for suffix in NAME_SUFFIXES),
    NameRule("prefix", CITY_RACK_PREFIX),
)


@dataclass(frozen=True)
class CleaningOptions:
    """Configuration for the cleaning job. The four flags are independent and off by default.

    Attributes:
        keep_out_of_station: keep rides without a station name, using the placeholder.
        longest_match: try longer suffixes first, so that "Oak - SW" becomes "Oak", not "Oak -".
        elapsed_duration: compute durations from full timestamps, so overnight rides are kept.
        inclusive_minimum: keep rides that last exactly `minimum_minutes`.
        minimum_minutes: the duration that a ride must exceed.
        excluded_bike_type: the `rideable_type` whose rides are dropped.
        service_patterns: LIKE patterns of raw station names whose rides are dropped.
        placeholder: the fill value for a missing station name or id.
        name_rules: rules for the first name-cleaning pass; only the first match is applied.
        rack_prefix: the prefix stripped in the second name-cleaning pass.
    """

    keep_out_of_station: bool = False
    longest_match: bool = False
    elapsed_duration: bool = False
    inclusive_minimum: bool = False
    minimum_minutes: int = 1
    excluded_bike_type: str = DOCKED_BIKE
    service_patterns: tuple[str, ...] = SERVICE_PATTERNS
    placeholder: str = OUT_OF_STATION
    name_rules: tuple[NameRule, ...] = NAME_RULES
    rack_prefix: str = PUBLIC_RACK_PREFIX

    @classmethod
    def from_json(cls, text: str) -> "CleaningOptions":
        """Options from a JSON object of attributes. A name rule is an [anchor, affix] pair."""
        overrides = json.loads(text)
        for name, value in overrides.items():
            if name not in vars(STANDARD):
                raise ValueError(f"{name} is no cleaning option")
            default = getattr(STANDARD, name)
            expected_type = list if isinstance(default, tuple) else type(default)
            if type(value) is not expected_type:
                raise ValueError(f"{name} must be of type {expected_type.__name__}")
        if "name_rules" in overrides:
            overrides["name_rules"] = tuple(
                NameRule(*rule) for rule in overrides["name_rules"]
            )
        if "service_patterns" in overrides:
            overrides["service_patterns"] = tuple(overrides["service_patterns"])
        return cls(**overrides)


CLEANING_FLAGS = (
    "keep_out_of_station",
    "longest_match",
    "elapsed_duration",
    "inclusive_minimum",
)

STANDARD = CleaningOptions()
AS_INTENDED = CleaningOptions(**dict.fromkeys(CLEANING_FLAGS, True))
