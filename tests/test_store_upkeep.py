"""Tests for store maintenance: multi-date rebuilds, historical months, catalog publishing and integrity checks."""

from __future__ import annotations

import os
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airledger import cli
from airledger.layers import gold, silver
from airledger.monitoring.integrity import find_inconsistent_keys
from airledger.plans.bronze import import_readings
from airledger.plans.catalog import publish_tables
from airledger.plans.gold import GEO_HOURLY, refresh_latest
from airledger.plans.silver import (
    merge_current,
    merge_history,
    merge_silver,
    rebuild_silver,
)
from airledger.sources.store import TARGET_DATE, Store
from airledger.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    make_reading,
    collect_sorted_rows,
    utc,
)

CLOCK = utc("2026-03-31 23:30")


def merge_and_refresh(store: Store, *rows: dict) -> None:
    GEO_HOURLY.refresh(
        store,
        store.current,
        merge_current(store.current, make_bronze_df(store.spark, rows)),
    )


def test_rebuild_writes_one_file_per_small_date_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    days = [
        f"{utc('2026-01-01 10:00') + timedelta(days=n):%Y-%m-%dT%H:%M:%SZ}"
        for n in range(20)
    ]
    bronze = make_bronze_df(
        session,
        [
            make_reading(n, at=day, station_eoi=f"S{n}")
            for day in days
            for n in range(20)
        ],
    )
    store = Store(session, str(tmp_path))
    rebuild_silver(store, bronze)
    GEO_HOURLY.refresh(store, store.current)
    assert [
        len(list_data_files(t.path))
        for t in (store.history, store.current, GEO_HOURLY.table(store))
    ] == [20] * 3
    assert_same_rows(
        store.current.read().drop(TARGET_DATE), silver.build_current_readings(bronze)
    )


def test_past_months_are_rescanned_only_when_changed(store):
    def get_latest():
        return GEO_HOURLY.newest_rows(store).latest(CLOCK)

    closed_station_rows = [
        make_reading(day, at=f"2025-12-0{day}T10:00:00Z", station_eoi="closed")
        for day in (1, 2, 4)
    ]
    reopened_station_rows = [
        make_reading(5, at="2026-01-15T10:00:00Z"),
        make_reading(3),
        make_reading(9, at="9999-12-31T23:30:00-01:00"),
    ]
    merge_and_refresh(
        store,
        *closed_station_rows,
        *reopened_station_rows,
        make_reading(9, at="9999-12-31T23:30:00-02:00"),
    )
    assert collect_sorted_rows(get_latest(), "station_eoi", "value", "delta") == [
        ("S1", 3.0, -2.0),
        ("closed", 4.0, 2.0),
    ]

    monthly_state_path = f"{store.root}/state/geo_hourly_newest_by_month"
    files_before = list_data_files(monthly_state_path)
    merge_and_refresh(store, make_reading(7, "2026-03-26 00:00"))
    assert collect_sorted_rows(get_latest(), "station_eoi", "value", "delta") == [
        ("S1", 7.0, 2.0),
        ("closed", 4.0, 2.0),
    ]
    assert list_data_files(monthly_state_path) == files_before != set()
    assert not any("target_date=2025" in path for path in get_latest().inputFiles())

    merge_and_refresh(
        store, closed_station_rows[-1] | {"latitude": None, "_ingest_ts": CLOCK}
    )
    assert collect_sorted_rows(get_latest(), "station_eoi", "value", "delta") == [
        ("S1", 7.0, 2.0),
        ("closed", 2.0, 1.0),
    ]


def test_late_row_reads_only_affected_and_as_of_date_partitions(store):
    days = [
        "2025-11-30",
        "2025-12-01",
        "2025-12-20",
        "2026-02-10",
        "2026-03-30",
        "2026-03-31",
        "2026-04-01",
    ]
    # Each station is named after the last day on which it reports.
    merge_and_refresh(
        store,
        *(
            make_reading(n, at=f"{day}T10:00:00Z", station_eoi=s)
            for n, day in enumerate(days)
            for s in days[n:]
        ),
    )
    refresh_latest(store, CLOCK)

    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        merge_and_refresh(
            store, make_reading(9, at="2025-12-05T10:00:00Z", station_eoi="2025-12-20")
        )
        latest = GEO_HOURLY.newest_rows(store).latest(CLOCK)
    scanned_dates = {
        date
        for (table, dates), _ in read_spy.call_args_list
        if table.name == GEO_HOURLY.name
        for date in dates
    }
    assert scanned_dates == {"2025-12-05", "2026-03-31"}
    assert ("2025-12-20", 2.0, -7.0) in collect_sorted_rows(
        latest, "station_eoi", "value", "delta"
    )
    for as_of in (CLOCK, utc("2025-12-05 10:00"), utc("2026-05-01")):
        expected = gold.get_latest_with_trend(
            gold.located_hourly_peaks(store.current.read()), as_of
        )
        assert_same_rows(GEO_HOURLY.newest_rows(store).latest(as_of), expected)


def test_published_tables_are_queryable_and_pick_up_new_partitions_and_columns(
    spark, store
):
    import_readings(store, make_bronze_df(spark, [make_reading(1)]), "first load: 25/3")
    merge_and_refresh(store, make_reading(1))
    refresh_latest(store, CLOCK)
    assert "qa_gold.geo_latest_with_trend" in publish_tables(store, "qa")
    assert collect_sorted_rows(
        spark.sql("SELECT value, trend FROM qa_gold.geo_latest_with_trend")
    ) == [(1.0, "No trend")]
    assert collect_sorted_rows(
        spark.sql("SELECT value, _portion FROM qa_bronze.bronze_readings")
    ) == [("1", "first load: 25/3")]

    new_readings = make_bronze_df(
        spark, [make_reading(2, at="2026-03-26T10:00:00Z"), make_reading(3, at="soon")]
    )
    merge_current(store.current, new_readings.withColumn("units", F.lit("ppb")))
    publish_tables(store, "qa")
    actual = collect_sorted_rows(
        spark.sql("SELECT value_double, units FROM qa_silver.silver_current")
    )
    assert actual == [(1.0, None), (2.0, "ppb"), (3.0, "ppb")]
    assert spark.catalog.getTable("qa_silver.silver_current").description.startswith(
        "The latest"
    )


def test_publish_supports_relative_path_with_special_characters(
    spark, tmp_path, capsys
):
    root = os.path.relpath(tmp_path / "Åse's store")
    import_readings(Store(spark, root), make_bronze_df(spark, [make_reading(1)]))
    cli.main(["publish", "--root", root, "--environment", "odd"])
    assert collect_sorted_rows(
        spark.table(capsys.readouterr().out.strip()), "value"
    ) == [("1",)]


def test_cli_reports_missing_table_name(spark, store):
    with pytest.raises(SystemExit, match="geo_latest_with_trend"):
        cli.main(["dashboard", "map", "--root", store.root])


def test_publish_rejects_invalid_environment_name(store):
    with pytest.raises(ValueError, match="letters"):
        publish_tables(store, "my store")


def test_import_with_same_name_overwrites_previous_import(spark, store):
    for rows in ([make_reading(1), make_reading(2)], [make_reading(3)], []):
        import_readings(store, make_bronze_df(spark, rows), "archive: 2026/03")
        assert store.bronze.read().count() == len(rows)


def test_integrity_check_reports_each_inconsistency_type(spark):
    station_codes = [None, "gap", "lost", "doubled", "stale"]
    bronze = make_bronze_df(
        spark,
        [
            make_reading(n, f"2026-03-25 0{n}:00", station_eoi=c)
            for c in station_codes
            for n in (1, 2, 3)
        ],
    )
    current = silver.build_current_readings(bronze)
    history = silver.build_reading_history(bronze)
    assert find_inconsistent_keys(current, history).isEmpty()

    history = history.filter("NOT (station_eoi <=> 'gap' AND value_double = 2)")
    current = current.filter("NOT station_eoi <=> 'lost'").union(
        current.filter("station_eoi = 'doubled'")
    )
    current = current.withColumn(
        "value_double", F.expr("if(station_eoi = 'stale', 2, value_double)")
    )
    assert collect_sorted_rows(
        find_inconsistent_keys(current, history), "station_eoi", "faults"
    ) == [
        ("doubled", ["not_one_current_row"]),
        ("gap", ["broken_chain"]),
        ("lost", ["not_one_current_row", "current_differs"]),
        ("stale", ["current_differs"]),
    ]


def test_cli_runs_check_backfill_and_stream_commands(spark, store):
    bronze = make_bronze_df(
        spark, [make_reading(4), make_reading(2, "2026-03-25 06:00")]
    )
    import_readings(store, bronze)
    merge_silver(store, bronze)
    for command in (["check"], ["backfill-history"], ["stream", "air-warnings"]):
        cli.main([*command, "--root", store.root])
    assert store.table("silver", "history_by_run").read().count() == 2
    assert collect_sorted_rows(
        store.table("gold", "air_warnings").read(), "peak_value", "notice_minutes"
    ) == [(4.0, 300)]

    merge_history(
        store.history, make_bronze_df(spark, [make_reading(1, "2026-03-25 07:00")])
    )
    with pytest.raises(SystemExit, match="current_differs"):
        cli.main(["check", "--root", store.root])
