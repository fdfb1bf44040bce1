"""Tests for reading inputs and publishing outputs, including failed and concurrent writes."""

import bz2
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand import SchemaError, create_table, read_trips
from kickstand.plans.cleaning import store_cleaned
from kickstand.session import temporary_settings
from kickstand.sources.exports import parse_lines, read_export_folder
from kickstand.sources.extracts import read_extract, write_extract
from kickstand.sources.folders import Folder
from kickstand.sources.monthly import MonthlyTable
from kickstand.sources.scratch import materialize, get_shared_folder
from tests.building import make_df, ride, make_trips_df, values
from tests.odd_rows import EDGE_CASE_LINES, EDGE_CASE_NAMES


def test_reads_trips_from_orc_and_catalog(spark, tmp_path):
    trips = make_trips_df(spark, ride())
    trips.write.orc(str(tmp_path / "orc"))
    trips.createOrReplaceTempView("raw_trips")
    assert values(read_trips(spark, str(tmp_path / "orc"), "orc")) == values(trips)
    assert values(read_trips(spark, "raw_trips", "table")) == values(trips)


def test_schema_error_lists_all_mismatches(spark):
    invalid_df = (
        make_trips_df(spark, ride()).drop("end_lat").withColumn("ride_id", F.lit(1))
    )
    invalid_df.createOrReplaceTempView("broken")
    with pytest.raises(
        SchemaError, match="ride_id is int, expected string; end_lat is missing"
    ):
        read_trips(spark, "broken", "table")


def test_extra_columns_pass_through_unless_names_collide(spark, tmp_path):
    trips = make_trips_df(spark, ride()).withColumn("fare.net", F.lit(2.5))
    assert values(store_cleaned(trips, str(tmp_path / "a")), "`fare.net`") == [2.5]
    with pytest.raises(SchemaError, match="Month"):
        store_cleaned(trips.withColumn("Month", F.lit(1)), str(tmp_path / "b"))


def test_create_table_does_not_overwrite_existing_table(spark, tmp_path):
    create_table(spark.range(3), str(tmp_path / "table"))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        create_table(spark.range(9), str(tmp_path / "table"))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_catalog_table_is_registered_only_on_success_and_never_overwritten(
    spark, tmp_path
):
    trips = make_trips_df(spark, ride())
    failing_df = trips.repartition(1).withColumn(
        "fare", F.raise_error(F.col("ride_id")).cast("int")
    )
    with pytest.raises(Exception, match="R1"):
        store_cleaned(failing_df, str(tmp_path), catalog_name="rides_2023")
    assert not spark.catalog.tableExists("rides_2023")
    store_cleaned(trips, str(tmp_path), catalog_name="rides_2023")
    with pytest.raises(FileExistsError):
        store_cleaned(trips.union(trips), str(tmp_path), catalog_name="rides_2023")
    assert values(spark.sql("SELECT ride_id, day_of_week FROM rides_2023")) == [
        ("R1", "TUES")
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(0, 9, numPartitions=1).filter(
        F.assert_true(F.col("id") < 8).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        create_table(failing_df, str(tmp_path / "table"))
    assert list(tmp_path.iterdir()) == []
    assert create_table(spark.range(3), str(tmp_path / "table")).count() == 3


def test_uncommitted_write_does_not_block_or_overwrite_concurrent_write(
    spark, tmp_path
):
    target = str(tmp_path / "table")
    with pytest.raises(FileExistsError), Folder(spark, target).publish() as staging:
        spark.range(9).write.mode("append").parquet(staging.path)
        create_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3


def test_replace_rejects_stale_version(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.create(make_trips_df(spark, ride("old")))
    table.replace(["2023-01"], make_trips_df(spark, ride("first")), version=0)
    with pytest.raises(FileExistsError):
        table.replace(["2023-01"], make_trips_df(spark, ride("second")), version=0)
    assert values(table.read(), "ride_id", "start_month") == [("first", "2023-01")]
    assert values(table.read(version=0), "ride_id") == ["old"]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///work"


def test_local_shared_folder_uses_env_var_or_falls_back_to_warehouse(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/tables"}, sparkContext=context
    )
    monkeypatch.setenv("KICKSTAND_WORK_DIR", "/scratch")
    assert get_shared_folder(session) == "/scratch"
    monkeypatch.delenv("KICKSTAND_WORK_DIR")
    assert get_shared_folder(session) == "/tables/_work"


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text(' \t\n\r\0",\\#﻿x') | st.text(), min_size=25))
@example([None, *EDGE_CASE_NAMES])
def test_extract_round_trips_arbitrary_strings(spark, tmp_path_factory, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = make_df(spark, "first string, number int, last string", rows)
    path = str(tmp_path_factory.mktemp("extract"))
    write_extract(df, path)
    assert values(read_extract(spark, path, df.schema)) == values(df)


def test_new_extract_replaces_previous_extract(spark, tmp_path):
    write_extract(spark.range(5), str(tmp_path))
    folder = write_extract(spark.range(7, 8, numPartitions=1), str(tmp_path))
    assert [file.read_text() for file in Path(folder).glob("*.csv")] == ["id\n7\n"]
    assert values(read_extract(spark, str(tmp_path), spark.range(0).schema)) == [7]


def test_parse_lines_assigns_first_matching_status(spark):
    lines_df = make_df(spark, "line_text string", [(text,) for text in EDGE_CASE_LINES])
    assert dict(values(parse_lines(lines_df), "line_text", "status")) == EDGE_CASE_LINES


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a 1+1%.csv": [f"line\r{n}\r" if n % 7 else "" for n in range(3000)],
        "b.csv": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("not an export")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = values(read_export_folder(spark, str(tmp_path)))
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "a.csv.bz2").write_bytes(bz2.compress(b"first\n"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"second\n"))
    actual = values(read_export_folder(spark, str(tmp_path)))
    assert actual == [("a.csv.bz2", 1, "first"), ("b.csv.gz", 1, "second")]
