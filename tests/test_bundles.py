"""Tests that readings stay colocated by station and day across shuffles, which reduces shuffle and file sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.selections import build_selection_history
from airledger.layers import gold, silver
from airledger.layers.bundles import measure_bundle_distribution, bundle_readings
from airledger.layers.names import BUNDLE
from airledger.plans import queries
from airledger.plans.bronze import load_landed_files
from airledger.plans.silver import (
    merge_current,
    merge_history,
    merge_silver,
    rebuild_silver,
)
from airledger.sources import inputs, landing
from airledger.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    make_reading,
    collect_sorted_rows,
)

ONE_DAY_READINGS = [
    make_reading(h, at=f"2026-03-25T{h:02d}:00:00Z", station_eoi=f"S{n}")
    for n in range(12)
    for h in range(24)
]


@pytest.fixture
def wide_store(spark, tmp_path) -> Store:
    """Return a store with AQE partition coalescing disabled, to simulate shuffles on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return Store(session, str(tmp_path / "store"))


def one_day_stream(store: Store):
    df = make_bronze_df(store.spark, ONE_DAY_READINGS * 2)
    df.write.parquet(f"{store.root}/arrivals")
    return (
        inputs.create_file_stream_reader(store.spark)
        .schema(df.schema)
        .parquet(f"{store.root}/arrivals")
    )


def assert_stations_colocated(df, location_fn=F.input_file_name) -> None:
    row_locations = collect_sorted_rows(df.select("station_eoi", location_fn()))
    assert len(row_locations) == len(ONE_DAY_READINGS)
    assert len(set(row_locations)) == 12
    assert len({location for _, location in row_locations}) > 1


def count_shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_bundling_preserves_rows(spark):
    values = [None, "", "soon", "2026-03-25T10:00:00Z"]
    rows = [
        make_reading(1, at=start, time_to=end, station_eoi=code)
        for start in values
        for end in values
        for code in values
    ]
    assert_same_rows(
        bundle_readings(make_bronze_df(spark, rows)).drop(BUNDLE),
        make_bronze_df(spark, rows),
    )


def test_high_frequency_station_is_spread_across_partitions(spark):
    start_expr = "format_string('2026-03-25T%02d:%02d:%02dZ', id div 3600, id div 60 % 60, id % 60)"
    key_exprs = (
        "'S1' AS station_eoi",
        f"{start_expr} AS time_from",
        f"{start_expr} AS time_to",
        "'AQI' AS variable",
    )
    assert measure_bundle_distribution(
        spark.range(86_400).selectExpr(*key_exprs), "variable"
    ) == (["AQI"], True)


def test_batch_is_merged_again_after_its_dates_are_rebuilt(spark, store):
    batch_df = make_bronze_df(spark, [make_reading(2, "2026-03-25 06:00")])
    merge_silver(store, batch_df, "first")
    rebuild_silver(store, make_bronze_df(spark, [make_reading(1)]))
    merge_silver(store, batch_df, "first")
    assert collect_sorted_rows(store.history.read(), "value_double") == [(1.0,), (2.0,)]


def test_merge_history_writes_each_station_day_to_one_file(wide_store):
    for rows in (ONE_DAY_READINGS[::2], ONE_DAY_READINGS):
        merge_history(wide_store.history, make_bronze_df(wide_store.spark, rows))
    assert_stations_colocated(wide_store.history.read())


def test_archive_restored_with_gzip_loads_all_rows(spark, store):
    lines = spark.range(3).select(
        F.lit("2026/03/25/050000/readings.jsonl").alias("file_path"),
        F.timestamp_seconds(F.lit(0)).alias("landed_at"),
        F.to_json(F.struct(F.concat(F.lit("Å"), "id").alias("station_eoi"))).alias(
            "line"
        ),
    )
    for delivery in landing.restore_deliveries(store, lines, "gzip"):
        delivery.land(store)
    load_landed_files(store)
    assert {path.suffix for path in list_data_files(store.landing)} == {".gz"}
    assert collect_sorted_rows(store.bronze.read(), "station_eoi") == [
        ("Å0",),
        ("Å1",),
        ("Å2",),
    ]


def test_late_merge_marks_current_versions_in_one_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        make_reading(day, f"2026-03-{day} 05:00", station_eoi=None)
        for day in (28, 29, 30)
    ]
    make_bronze_df(session, rows).write.parquet(f"{tmp_path}/bronze_readings.parquet")
    history = queries.silver_late_merge(session, str(tmp_path))
    assert count_shuffles(history) == 1
    assert collect_sorted_rows(history, "value_double", "is_current") == [
        (28.0, False),
        (29.0, False),
        (30.0, True),
    ]


def test_hourly_peaks_keep_each_series_day_in_one_partition(wide_store):
    current = silver.build_current_readings(
        make_bronze_df(wide_store.spark, ONE_DAY_READINGS)
    )
    assert_stations_colocated(gold.located_hourly_peaks(current), F.spark_partition_id)


def test_merge_current_writes_each_station_day_to_one_file(wide_store):
    for rows in (ONE_DAY_READINGS[::2], ONE_DAY_READINGS):
        merge_current(wide_store.current, make_bronze_df(wide_store.spark, rows))
    assert_stations_colocated(wide_store.current.read())


def test_selection_history_uses_one_shuffle(spark):
    history = build_selection_history(
        make_bronze_df(
            spark, [make_reading(n, f"2026-03-25 {n:02d}:30") for n in range(8, 12)]
        )
    )
    assert count_shuffles(history) == 1
    assert collect_sorted_rows(history, "value_double") == [(9.0,), (10.0,)]


def test_rebuild_writes_each_station_day_to_one_file(wide_store):
    rebuild_silver(wide_store, make_bronze_df(wide_store.spark, ONE_DAY_READINGS))
    assert_stations_colocated(wide_store.history.read())


def collect_shuffle_input(df) -> list:
    """Collect the input rows of the last repartition in the query plan of `df`."""
    session = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    input_jdf = session._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session._jsparkSession, plan.child()
    )
    return DataFrame(input_jdf, session).collect()


def test_varying_bundle_fields_are_adjacent_in_shuffle_input(spark):
    readings = [
        make_reading(
            h, at=f"2026-03-25T{h:02d}:00:00Z", time_to=f"2026-03-25T{h:02d}:59:59Z"
        )
        for h in range(24)
    ]
    rows = collect_shuffle_input(
        bundle_readings(silver.accepted_readings(make_bronze_df(spark, readings)))
    )
    assert sorted((row[-1], row[0][:4]) for row in rows) == [
        (h, f"{h:02d}" * 2) for h in range(24)
    ]
    assert len({(row[0][4:], *row[1:-1]) for row in rows}) == 1


def test_bundling_preserves_truncated_and_non_ascii_timestamps(spark):
    # The malformed timestamps are synthetic.
    timestamps = [
        text[:n]
        for text in ("2026-03-25T10:00Z", "ø語😀6年03月25日😀時ø分")
        for n in (3, 11, 12, 13, 14, 17)
    ]
    df = make_bronze_df(
        spark,
        [
            make_reading(1, at=start, time_to=end)
            for start in timestamps
            for end in timestamps
        ],
    )
    assert_same_rows(bundle_readings(df).drop(BUNDLE), df)
    assert bundle_readings(df).columns == [*df.columns, BUNDLE]
