"""Audit, clean, store and analyse bike-share trip records with Apache Spark."""

from kickstand.operators.cleaning import clean
from kickstand.rules import AS_INTENDED, STANDARD, CleaningOptions, NameRule
from kickstand.schema import TRIP_SCHEMA, SchemaError
from kickstand.session import build_session
from kickstand.sources.cleaned import register_views
from kickstand.sources.inputs import read_trips
from kickstand.sources.tables import create_catalog_table, create_table

__all__ = [
    "AS_INTENDED",
    "STANDARD",
    "TRIP_SCHEMA",
    "CleaningOptions",
    "NameRule",
    "SchemaError",
    "build_session",
    "clean",
    "create_catalog_table",
    "create_table",
    "read_trips",
    "register_views",
]
