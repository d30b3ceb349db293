"""End-to-end tests of store jobs: table contents and safe reruns."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from airledger import cli
from airledger.layers.bronze import LANDING_TIME
from airledger.layers.names import field_to_column
from airledger.plans import sql
from airledger.plans.bronze import import_readings
from airledger.plans.gold import GEO_HOURLY, gold_tables, latest_table
from airledger.plans.silver import merge_current
from airledger.plans.update import rebuild_store, update_store
from airledger.sources import landing
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    query_expected_rows,
    make_reading,
    collect_sorted_rows,
    utc,
)

CLOCK = utc("2026-03-31 23:30")


def land_reading(store, row: dict) -> None:
    path = Path(store.landing, "2026/03/31/120000/readings.jsonl")
    path.parent.mkdir(parents=True)
    path.write_text(
        json.dumps({name: value for name, value in row.items() if name != "_ingest_ts"})
    )


def test_update_rewrites_only_affected_date_partitions_and_can_clear_them(spark, store):
    import_readings(
        store,
        make_bronze_df(
            spark, [make_reading(1), make_reading(2, at="2026-03-26T10:00:00Z")]
        ),
    )
    rebuild_store(store, CLOCK)
    first_day_files = {
        path
        for path in list_data_files(store.root)
        if "target_date=2026-03-25" in path.parts
    }

    land_reading(
        store,
        make_reading(
            3, at="2026-03-26T10:00:00Z", loaded="2026-03-26 00:00", latitude=None
        ),
    )
    update_store(store, CLOCK, "run")
    # Two silver tables, five date-partitioned gold tables, and the day's latest rows.
    assert len(first_day_files) == 8
    assert first_day_files < list_data_files(store.root)
    assert collect_sorted_rows(GEO_HOURLY.read(store), "value") == [(1.0,)]
    assert collect_sorted_rows(latest_table(store).read(), "value", "trend") == [
        (1.0, "No trend")
    ]

    files_before_rerun = list_data_files(store.root) - list_data_files(
        latest_table(store).path
    )
    update_store(store, CLOCK)
    assert (
        list_data_files(store.root) - list_data_files(latest_table(store).path)
        == files_before_rerun
    )


def test_update_tolerates_malformed_lines_and_column_name_collisions(store):
    # Synthetic input: field names that collide with the store's internal columns, and invalid UTF-8 bytes.
    field_names = [
        "target_date",
        "valid_from",
        "value_double",
        "record_hash",
        "time_from_ts",
        "hour_ts",
        "kind",
        "extras",
    ]
    field_names += [
        "_place",
        "_added",
        "_portion",
        "_snapshot",
        "_metadata",
        "failed_rules",
        "*",
        "a`b",
        "a b,{;}\n=",
        "",
    ]
    start_times = [
        "2026-03-25T10:00:00Z",
        "0000-01-01T00:00:00+01:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    rows = [
        make_reading(n, at=start, station_eoi=f"S{n}") | dict.fromkeys(field_names, "x")
        for n, start in enumerate(start_times)
    ]
    lines = [
        json.dumps(row | {"_ingest_ts": 1, "huge": 10**40}).encode() for row in rows
    ]
    lines += [
        b"\xff\xfe\x00",
        b'{"a": ' * 5000 + b"1" + b"}" * 5000,
        b'{"a": 1e999, "a": "\\ud800"}',
    ]
    for batch_number in (1, 2):
        path = Path(store.landing, f"2026/03/31/12000{batch_number}/readings.jsonl")
        path.parent.mkdir(parents=True)
        path.write_bytes(b"\n".join(lines))
        update_store(store, CLOCK)
    assert collect_sorted_rows(latest_table(store).read(), "station_eoi", "value") == [
        ("S0", 0.0),
        ("S1", 1.0),
        ("S2", 2.0),
    ]
    assert [store.current.read().count(), store.history.read().count()] == [4, 8]
    for table in (store.current, store.history):
        arrow_table = table.read().toArrow()
        assert {
            name: arrow_table[field_to_column(name)].unique().to_pylist()
            for name in field_names
        } == dict.fromkeys(field_names, ["x"])


def test_merge_prefixes_source_columns_that_collide_with_silver_columns(spark, store):
    colliding_exprs = (
        "'a' AS Target_Date",
        "'b' AS _place",
        "'c' AS valid_from",
        "'d' AS field_valid_from",
    )
    merge_current(
        store.current,
        make_bronze_df(spark, [make_reading(1)]).selectExpr("*", *colliding_exprs),
    )
    expected_columns = (
        "field_target_date",
        "field__place",
        "field_field_valid_from",
        "field_valid_from",
    )
    assert collect_sorted_rows(store.current.read(), *expected_columns) == [
        ("a", "b", "c", "d")
    ]


def test_update_on_empty_store_creates_empty_tables(store):
    update_store(store)
    assert all(
        table.read().isEmpty()
        for table in (store.bronze, store.current, store.history, *gold_tables(store))
    )


def test_cli_runs_all_jobs_idempotently(spark, store, awkward_dir, tmp_path):
    command = ["run-all", "--root", store.root, "--as-of", "2026-04-01T12:30"]
    command += ["--stations", f"{awkward_dir}/station_responses.parquet"]
    command += ["--forecasts", f"{awkward_dir}/forecast_responses.parquet"]
    cli.main(command)
    files_before_rerun = list_data_files(store.bronze.path) | list_data_files(
        store.history.path
    )
    cli.main(command)
    cli.main(
        ["dashboard", "map", "--root", store.root, "--output", str(tmp_path / "map")]
    )

    assert (
        list_data_files(store.bronze.path) | list_data_files(store.history.path)
        == files_before_rerun
    )
    expected_points = query_expected_rows(
        awkward_dir, sql.RESPONSES_TO_DASHBOARD
    ).drop_columns(["station_eoi", "delta"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "map")), expected_points)


def test_cli_prints_named_query_result(spark, awkward_dir, capsys):
    cli.main(["query", "request_manifest", "--data", awkward_dir])
    assert "filter_vars" in capsys.readouterr().out
