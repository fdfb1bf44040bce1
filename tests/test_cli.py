"""End-to-end CLI tests that read and write files on disk."""

import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickstand.catalog import named_queries
from kickstand.cli import main
from kickstand.sources.monthly import MonthlyTable
from tests.building import (
    HEADER,
    make_arrow_table,
    csv_line,
    feed_record,
    ride,
    station,
    values,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to a sample data directory and returns stdout without spaces."""
    rides = [ride("day", end_lat=None), ride("night", "2023-02-03 23:55")]
    pq.write_table(make_arrow_table("trips", rides), tmp_path / "trips.parquet")
    feed_table = make_arrow_table("trip_feed", [feed_record(1, "2023-01-04", "fed")])
    pq.write_table(feed_table, tmp_path / "trip_feed.parquet")
    stations_table = make_arrow_table("stations", [station("S2", "Elm St")])
    pq.write_table(stations_table, tmp_path / "stations.parquet")
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/june.csv").write_text(
        f"{HEADER}\n{csv_line(ride_id='filed')}\ncut off\n"
    )

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_every_query_is_listed(run):
    assert len(run("list").splitlines()) == len(named_queries())


def test_every_query_is_in_the_readme(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"- `{name}`: " not in readme] == []


@pytest.mark.parametrize(
    "command, printed",
    [
        ("query top_start_stations ~ --output ~/out", "|OakSt|1|"),
        ("sql 'FROM cleaned_data SELECT max(ride_id)' ~ --elapsed-duration", "|night|"),
        ("repair ~/trips.parquet ~/stations.parquet ~/out", "|NULL|placed|1|"),
        ("audit ~/trips.parquet", "short_rows|1"),
        ("quarantine ~/trips.parquet ~/out", "|date_ignored|1|"),
        ("load ~/exports ~/out", "|bad_shape|1|"),
        ("study ~/trips.parquet ~/exports ~/out", "|start|1|OakSt|2|"),
        ("append ~/trip_feed.parquet ~/out", "|2023-01-04|1|1|1|1|"),
        ("export ~/trips.parquet ~/out", "/out/version=0"),
        ("stream ~/trip_feed.parquet ~/out --job distinct", "|fed|"),
        ("stream ~/exports ~/out --job exports", "|june.csv|filed|"),
    ],
)
def test_commands_print_expected_output(run, command, printed):
    assert printed in run(command)


def test_clean_command_applies_cleaning_flags(run, spark, tmp_path):
    run("clean ~/trips.parquet ~/out --elapsed-duration")
    assert values(spark.read.parquet(str(tmp_path / "out")), "ride_id") == [
        "day",
        "night",
    ]


def test_options_file_is_merged_with_cli_flags(run, spark, tmp_path):
    (tmp_path / "rules.json").write_text('{"name_rules": [["suffix", " St"]]}')
    run("clean ~/trips.parquet ~/out --options ~/rules.json --elapsed-duration")
    assert (
        values(spark.read.parquet(str(tmp_path / "out")), "start_station_name_3")
        == ["Oak"] * 2
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('{"longest": true}', "longest is no cleaning option"),
        ('{"service_patterns": "%Depot"}', "service_patterns must be of type list"),
    ],
)
def test_rejects_invalid_options(run, tmp_path, capsys, text, complaint):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(SystemExit):
        run("audit ~/trips.parquet --options ~/rules.json")
    assert complaint in capsys.readouterr().err


def test_exits_with_error_when_output_path_exists(run):
    with pytest.raises(SystemExit, match="exports already exists"):
        run("clean ~/trips.parquet ~/exports")


def test_monthly_table_create_merge_rebuild_and_compact(run, spark, tmp_path):
    run("clean ~/trips.parquet ~/table --by-month")
    run("merge ~/trip_feed.parquet ~/table")
    run("rebuild ~/trips.parquet ~/table 2023-02 --elapsed-duration")
    assert run("compact ~/table").count("start_month=2023-01") == 2
    table_df = MonthlyTable(spark, str(tmp_path / "table")).read()
    assert values(table_df, "ride_id") == ["day", "fed", "night"]


@pytest.mark.parametrize("name", ["month", "start_month", "Version"])
def test_monthly_table_rejects_reserved_input_columns(run, tmp_path, name):
    trips_table = make_arrow_table("trips", [ride()]).append_column(name, pa.array([7]))
    pq.write_table(trips_table, tmp_path / "trips.parquet")
    with pytest.raises(SystemExit, match=f"would overwrite the input columns {name}"):
        run("clean ~/trips.parquet ~/table --by-month")
    assert not (tmp_path / "table").exists()
