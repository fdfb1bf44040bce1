"""Discovery of named queries and their reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("kickstand.plans", "kickstand.streaming", "kickstand.models")


@cache
def named_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` functions, keyed by name and ordered by module."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def queries_with_sql() -> list[str]:
    """Return the names of the queries whose results are exact enough to have reference SQL."""
    return [name for name in named_queries() if name in _load_sql_files()]


def render_sql(name: str) -> str:
    """Render a query's reference SQL as a single DuckDB statement over the input tables.

    Each `${other}` placeholder is expanded recursively into a subquery from `other.sql`.
    """
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{render_sql(match[1])})",
        _load_sql_files()[name],
    )
