"""The command line: one subcommand per job, and `query` for any named query."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kickstand.catalog import named_queries
from kickstand.operators.cleaning import clean
from kickstand.plans import (
    audit,
    cleaning,
    dashboard,
    loading,
    maintenance,
    repair,
    study,
)
from kickstand.rules import STANDARD, CLEANING_FLAGS, CleaningOptions
from kickstand.schema import SchemaError
from kickstand.session import build_session
from kickstand.sources.cleaned import register_views
from kickstand.sources.exports import read_export_folder
from kickstand.sources.extracts import get_current_extract_path
from kickstand.sources.inputs import read_table, read_trips
from kickstand.sources.monthly import TARGET_FILE_BYTES, MonthlyTable
from kickstand.sources.tables import create_table
from kickstand.streaming.departures import BusySpells, HourlyDepartures
from kickstand.streaming.inputs import read_export_stream, read_table_stream
from kickstand.streaming.intake import CleanExports, CleanFeed, DropRepeats
from kickstand.streaming.leaderboard import DailyLeaderboard
from kickstand.streaming.monitoring import HourlyAudit

_ARGUMENTS = {
    "trips": "the raw trip table",
    "exports": "a folder of CSV exports",
    "feed": "a Parquet file or folder of feed records",
    "stations": "the station register, as a Parquet file or folder",
    "table": "a table that `clean --by-month` created",
    "target": "the folder to write to",
    "landing": "the folder in which new files appear",
    "data_dir": "a folder with trips.parquet and the other input tables",
    "statement": "a Spark SQL query",
}

_FEED_STREAMS = {
    "clean": CleanFeed,
    "audit": HourlyAudit,
    "departures": HourlyDepartures,
    "spells": BusySpells,
    "leaderboard": DailyLeaderboard,
    "distinct": lambda feed, target, options: DropRepeats(feed, target),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    try:
        args.run(args)
    except (SchemaError, FileExistsError, FileNotFoundError) as problem:
        raise SystemExit(f"kickstand: {problem}") from problem


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kickstand", description="Audit, clean and analyse bike trips."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *names: str, cleans: bool
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in names:
            added.add_argument(name, help=_ARGUMENTS[name])
        if "trips" in names:
            added.add_argument(
                "--format", default="parquet", help="parquet, orc, or table"
            )
        if cleans:
            added.add_argument(
                "--options",
                type=_options_file,
                default=STANDARD,
                help="a JSON file of options",
            )
            for switch in CLEANING_FLAGS:
                added.add_argument("--" + switch.replace("_", "-"), action="store_true")
        return added

    command(_list, cleans=False)
    query = command(_query, cleans=False)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="as shown by `list`"
    )
    query.add_argument("data_dir", help=_ARGUMENTS["data_dir"])
    for report in (query, command(_sql, "statement", "data_dir", cleans=True)):
        report.add_argument(
            "--output", help="store all rows here, as a new Parquet table"
        )
    command(_audit, "trips", cleans=True)
    command(_repair, "trips", "stations", "target", cleans=False)
    layout = command(
        _clean, "trips", "target", cleans=True
    ).add_mutually_exclusive_group()
    layout.add_argument(
        "--by-month", action="store_true", help="allow merge and rebuild"
    )
    layout.add_argument(
        "--catalog-name", help="enter the table in the catalog under this name"
    )
    command(_quarantine, "trips", "target", cleans=True)
    command(_load, "exports", "target", cleans=False)
    command(_study, "trips", "exports", "target", cleans=True)
    command(_append, "feed", "target", cleans=True)
    command(_merge, "feed", "table", cleans=True)
    rebuild = command(_rebuild, "trips", "table", cleans=True)
    rebuild.add_argument("months", nargs="+", metavar="yyyy-MM")
    compact = command(_compact, "table", cleans=False)
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim at"
    )
    compact.add_argument(
        "--keep-versions", type=int, default=1, help="versions to keep readable"
    )
    command(_export, "trips", "target", cleans=True)
    stream = command(_stream, "landing", "target", cleans=True)
    stream.add_argument("--job", choices=[*_FEED_STREAMS, "exports"], default="clean")
    stream.add_argument(
        "--every", help='keep running, with a batch at an interval like "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such portions"
    )
    return parser


def _options_file(path: str) -> CleaningOptions:
    try:
        return CleaningOptions.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as problem:
        raise ArgumentTypeError(problem) from problem


def _resolve_options(args: Namespace) -> CleaningOptions:
    return replace(
        args.options,
        **{switch: True for switch in CLEANING_FLAGS if getattr(args, switch)},
    )


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_input_trips(args: Namespace) -> DataFrame:
    return read_trips(_get_session(), args.trips, args.format)


def _read_input_feed(args: Namespace) -> DataFrame:
    return read_table(_get_session(), args.feed, "trip_feed")


def _output_result(rows: DataFrame, args: Namespace) -> None:
    (create_table(rows, args.output) if args.output else rows).show(truncate=40)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:<29}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a named query on a data folder, and show or store its rows."""
    _output_result(named_queries()[args.name](_get_session(), args.data_dir), args)


def _sql(args: Namespace) -> None:
    """Run SQL on `cleaned_data` and the tables of a data folder, and show or store its rows."""
    register_views(_get_session(), args.data_dir, _resolve_options(args))
    _output_result(_get_session().sql(args.statement), args)


def _audit(args: Namespace) -> None:
    """Show the audit counters of a raw trip table."""
    audit.audit(_read_input_trips(args), _resolve_options(args)).show(vertical=True)


def _repair(args: Namespace) -> None:
    """Fill gaps from the station register into a new raw table, and count the repairs."""
    register = read_table(_get_session(), args.stations, "stations")
    repaired = create_table(
        repair.repair(_read_input_trips(args), register), args.target
    )
    repaired.groupBy("start_repair", "end_repair").count().show()


def _clean(args: Namespace) -> None:
    """Clean a raw trip table into a new table."""
    if args.by_month:
        table = MonthlyTable(_get_session(), args.target)
        table.create(
            _read_input_trips(args), lambda trips: clean(trips, _resolve_options(args))
        )
    else:
        cleaning.store_cleaned(
            _read_input_trips(args),
            args.target,
            _resolve_options(args),
            args.catalog_name,
        )


def _quarantine(args: Namespace) -> None:
    """Store the rides that cleaning drops, and count them by reason."""
    rejected = cleaning.store_rejected(
        _read_input_trips(args), args.target, _resolve_options(args)
    )
    rejected.groupBy("reason").count().orderBy("reason").show()


def _load(args: Namespace) -> None:
    """Load the CSV exports that are not loaded yet, and count all bad lines by reason."""
    loading.load_exports(read_export_folder(_get_session(), args.exports), args.target)
    loading.read_bad_lines(_get_session(), args.target).groupBy("reason").count().show()


def _study(args: Namespace) -> None:
    """Load, audit, clean, store and rank; resumes a stopped run."""
    lines = read_export_folder(_get_session(), args.exports)
    ranking = study.run_study_pipeline(
        _read_input_trips(args), lines, args.target, _resolve_options(args)
    )
    ranking.orderBy("side", "station_rank").show(truncate=60)


def _append(args: Namespace) -> None:
    """Append the feed's new daily deliveries to a table, and show the latest log entries."""
    log = loading.append_deliveries(
        _read_input_feed(args), args.target, _resolve_options(args)
    )
    log.orderBy("delivery_date", ascending=False).show()


def _merge(args: Namespace) -> None:
    """Merge new and corrected rides into a cleaned table."""
    maintenance.upsert_feed(
        MonthlyTable(_get_session(), args.table),
        _read_input_feed(args),
        _resolve_options(args),
    )


def _rebuild(args: Namespace) -> None:
    """Clean some months of a table anew."""
    table = MonthlyTable(_get_session(), args.table)
    maintenance.reclean_months(
        table, _read_input_trips(args), args.months, _resolve_options(args)
    )


def _compact(args: Namespace) -> None:
    """Compact a table's months, and print the folders that can then be deleted."""
    table = MonthlyTable(_get_session(), args.table)
    table.compact(args.file_bytes)
    for folder in table.superseded_folders(args.keep_versions):
        print(folder)


def _export(args: Namespace) -> None:
    """Replace the dashboard's CSV extract, and print the folder of the new files."""
    dashboard.export_totals(
        clean(_read_input_trips(args), _resolve_options(args)), args.target
    )
    print(get_current_extract_path(_get_session(), args.target))


def _stream(args: Namespace) -> None:
    """Process the files that have landed since the last run, once or continuously."""
    spark = _get_session()
    if args.job == "exports":
        lines = read_export_stream(spark, args.landing, args.files_per_batch)
        job = CleanExports(lines, args.target, _resolve_options(args))
    else:
        feed = read_table_stream(spark, args.landing, "trip_feed", args.files_per_batch)
        job = _FEED_STREAMS[args.job](feed, args.target, _resolve_options(args))
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.run().show(truncate=40)
