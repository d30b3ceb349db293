"""Tests for ingestion from API responses to landing files to bronze. The malformed bodies and lines are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airledger.functions.numbers import parse_number
from airledger.layers import bronze
from airledger.layers.stations import flatten_stations
from airledger.plans.bronze import (
    corrupt_lines_table,
    import_readings,
    load_landed_files,
)
from airledger.plans.ingest import (
    ingest_forecasts,
    refresh_registry,
    rejected_responses_table,
)
from airledger.sources.landing import read_landed
from airledger.sources.registry import read_registry
from airledger.sources.store import Store
from tests.awkward_data import make_station_record
from tests.stops import stop_after_write
from tests.support import (
    make_bronze_df,
    list_data_files,
    read_sorted_lines,
    make_reading,
    collect_sorted_rows,
    utc,
)

STATION = make_station_record("S1", "Hansjordnesbukta", 69.66, 18.96, "Tromsø") | {
    "owner": {"names": ["Å", None]}
}
MORNING = "2026-04-01 04:05:17"
NOON = "2026-04-01 12:00:00"


def make_station_list_df(spark, *bodies):
    chunks = [(utc("2026-04-01 03:00"), 200, body) for body in bodies]
    return spark.createDataFrame(
        chunks, "fetched_at timestamp, http_status int, body string"
    )


def make_responses_df(spark, *responses):
    rows = [
        (n, utc(run), code, "AQI", status, body)
        for n, (run, code, status, body) in enumerate(responses)
    ]
    schema = "response_id long, run_ts timestamp, station_eoi string, variable string, http_status int, body string"
    return spark.createDataFrame(rows, schema)


def make_forecast_body(*values) -> str:
    return json.dumps(
        {
            "data": {
                "time": [
                    {"from": "soon", "variables": {"AQI": {"value": v}}} for v in values
                ]
            }
        }
    )


def land(store, relative_path: str, *lines) -> Path:
    path = Path(store.landing, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    return path


@pytest.fixture
def registered(spark, store):
    assert refresh_registry(
        store, make_station_list_df(spark, json.dumps([STATION], indent=1))
    )
    return store


def test_registry_jsonl_preserves_all_fields_and_unicode(registered):
    (line,) = read_sorted_lines(registered.registry)
    assert json.loads(line) == STATION
    assert "Tromsø" in line


def test_manually_added_registry_file_is_used_until_first_refresh(spark, store):
    Path(store.registry).mkdir(parents=True)
    Path(store.registry, "stations.jsonl").write_text(json.dumps(STATION))
    assert collect_sorted_rows(read_registry(spark, store.registry), "eoi") == [("S1",)]
    refresh_registry(store, make_station_list_df(spark, '[{"eoi": "S2"}]'))
    assert collect_sorted_rows(read_registry(spark, store.registry), "eoi") == [("S2",)]


def test_malformed_chunk_leaves_registry_unchanged(spark, registered):
    files_before = list_data_files(registered.registry)
    assert not refresh_registry(
        registered, make_station_list_df(spark, '[{"eoi": "S2"}]', '[{"eoi": "S3"')
    )
    assert list_data_files(registered.registry) == files_before


def test_valid_empty_station_list_clears_registry(spark, registered):
    assert refresh_registry(registered, make_station_list_df(spark, "[]"))
    assert (
        collect_sorted_rows(flatten_stations(read_registry(spark, registered.registry)))
        == []
    )


def test_landed_lines_preserve_raw_values_nulls_and_unicode(spark, registered):
    folders = ingest_forecasts(
        registered,
        make_responses_df(
            spark, (MORNING, "S1", 200, make_forecast_body(2.5, "12,5", None))
        ),
    )
    lines = read_sorted_lines(f"{registered.landing}/2026/04/01/040517")
    assert folders == ["2026/04/01/040517"]
    assert [json.loads(line)["value"] for line in lines] == ["12,5", 2.5, None]
    assert all('"time_to":null' in line and "Tromsø" in line for line in lines)
    assert set(
        collect_sorted_rows(read_landed(registered), "run_folder", "latitude")
    ) == {("2026/04/01/040517", 69.66)}


def test_invalid_and_unmatched_responses_are_quarantined_without_failing_run(
    spark, registered
):
    responses = [
        ("S1", 200, make_forecast_body(1)),
        ("S1", 503, "busy"),
        ("S1", 200, '{"data": null}'),
        ("S9", 200, make_forecast_body(1)),
    ]
    ingest_forecasts(
        registered,
        make_responses_df(spark, *((MORNING, *response) for response in responses)),
    )
    assert len(read_sorted_lines(registered.landing)) == 1
    assert collect_sorted_rows(
        rejected_responses_table(registered).read(), "response_id", "reason", "body"
    ) == [
        (1, "http_error", "busy"),
        (2, "bad_shape", '{"data": null}'),
        (3, "unregistered", make_forecast_body(1)),
    ]


def test_rerun_overwrites_only_its_own_folder(spark, registered):
    ingest_forecasts(
        registered,
        make_responses_df(
            spark,
            (MORNING, "S1", 200, make_forecast_body(1)),
            (NOON, "S1", 200, make_forecast_body(2, 3)),
        ),
    )
    morning_files = list_data_files(f"{registered.landing}/2026/04/01/040517")

    ingest_forecasts(
        registered, make_responses_df(spark, (NOON, "S1", 200, make_forecast_body(4)))
    )
    assert [
        json.loads(line)["value"] for line in read_sorted_lines(registered.landing)
    ] == [1, 4]

    ingest_forecasts(
        registered,
        make_responses_df(
            spark, (MORNING, "S1", 200, make_forecast_body(1)), (NOON, "S1", 503, None)
        ),
    )
    assert len(read_sorted_lines(registered.landing)) == 1
    assert list_data_files(f"{registered.landing}/2026/04/01/040517") == morning_files


def test_rerun_with_additional_responses_loads_only_new_rows(spark, store):
    refresh_registry(
        store, make_station_list_df(spark, '[{"eoi": "S1"}, {"eoi": "S2"}]')
    )
    for codes in (["S1"], ["S1", "S2"]):
        ingest_forecasts(
            store,
            make_responses_df(
                spark, *((MORNING, code, 200, make_forecast_body(1)) for code in codes)
            ),
        )
        load_landed_files(store)
    assert collect_sorted_rows(store.bronze.read(), "station_eoi") == [("S1",), ("S2",)]


def test_reingestion_job_count_does_not_grow_with_run_count(spark, registered):
    def count_reingestion_jobs(days: range) -> int:
        runs = [f"2026-04-{day:02} 12:00" for day in days]
        ingest_forecasts(
            registered,
            make_responses_df(
                spark, *((run, "S1", 200, make_forecast_body(1)) for run in runs)
            ),
        )
        spark.sparkContext.setJobGroup(str(days), "landing again")
        ingest_forecasts(
            registered,
            make_responses_df(
                spark, *((run, "S1", 200, make_forecast_body(1, 1)) for run in runs)
            ),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(days)))

    assert (
        0
        < count_reingestion_jobs(range(1, 13))
        <= count_reingestion_jobs(range(20, 22))
    )
    assert len(read_sorted_lines(registered.landing)) == 2 * 14


def test_duplicate_json_keys_use_last_value_in_new_session(spark, tmp_path):
    session = spark.newSession()
    store = Store(session, str(tmp_path))
    assert refresh_registry(
        store,
        make_station_list_df(session, '[{"eoi": "S1", "eoi": "S2", "x": 1, "x": 1}]'),
    )
    body = '{"meta": {"a": 1, "a": 1}, "data": null, ' + make_forecast_body(2.5)[1:]
    ingest_forecasts(
        store,
        make_responses_df(
            session, (MORNING, "S2", 200, body), (MORNING, "S2", 200, body + " junk")
        ),
    )
    assert collect_sorted_rows(read_landed(store), "station_eoi", "value") == [
        ("S2", 2.5)
    ]
    assert collect_sorted_rows(
        rejected_responses_table(store).read(), "response_id", "reason"
    ) == [(1, "invalid_json")]


def test_each_file_is_loaded_exactly_once_regardless_of_age(store):
    land(store, "2026/03/31/120000/a.jsonl", {"value": "1"}, {"value": "1"})
    load_landed_files(store)
    late_file = land(store, "2020/01/01/000000/a.jsonl", {"value": " 2,0"})
    os.utime(late_file, (1e9, 1e9))
    load_landed_files(store)
    bronze_files = list_data_files(store.bronze.path)
    load_landed_files(store)
    assert list_data_files(store.bronze.path) == bronze_files
    assert collect_sorted_rows(
        store.bronze.read().filter("_ingest_ts IS NOT NULL"), "value"
    ) == [(" 2,0",), ("1",), ("1",)]


def test_landing_time_uses_file_modification_time(store):
    modified_at = utc("2026-03-31 12:08:23")
    os.utime(
        land(store, "2026/03/31/120000/a.jsonl", {}), (modified_at.timestamp(),) * 2
    )
    load_landed_files(store, bronze.LANDING_TIME)
    assert collect_sorted_rows(store.bronze.read(), "_ingest_ts") == [(modified_at,)]


def test_retry_after_post_write_failure_does_not_duplicate_bronze_or_quarantine_rows(
    store,
):
    land(
        store,
        "2026/03/31/120000/a.jsonl",
        {"value": "1"},
        "",
        '{"value": ',
        "17",
        '{"value": "2"}\r',
    )
    with stop_after_write(store.bronze.name), pytest.raises(StreamingQueryException):
        load_landed_files(store)
    written_rows = collect_sorted_rows(store.bronze.read())
    written_files = list_data_files(store.bronze.path)
    load_landed_files(store)
    assert len(written_rows) == 2
    assert collect_sorted_rows(store.bronze.read()) == written_rows
    assert list_data_files(store.bronze.path) == written_files
    assert collect_sorted_rows(corrupt_lines_table(store).read(), "line") == [
        ("17",),
        ('{"value": ',),
    ]


def test_schema_evolution_adds_columns_and_rescues_mismatched_values(store):
    land(store, "2026/03/31/010000/a.jsonl", {"value": "1", "never": None})
    load_landed_files(store)
    land(
        store,
        "2026/03/31/020000/a.jsonl",
        {"value": "2", "Height": 5, "gain": 0.5, "ok": True, "zip": "0150"},
    )
    load_landed_files(store)
    land(
        store,
        "2026/03/31/030000/a.jsonl",
        {"value": "3", "HEIGHT": "tall", "VALUE": "4", "latitude": "north"},
    )
    load_landed_files(store)

    added_types = {
        field.name: field.dataType.simpleString()
        for field in bronze.get_added_fields(store.bronze.schema())
    }
    assert added_types == {
        "gain": "double",
        "height": "double",
        "ok": "boolean",
        "zip": "string",
    }
    first, second, (*third, rescued) = collect_sorted_rows(
        store.bronze.read(), "value", "height", "zip", "_rescued"
    )
    assert (first, second, third) == (
        ("1", None, None, None),
        ("2", 5, "0150", None),
        ["3", None, None],
    )
    assert {e["key"]: e["value"] for e in json.loads(rescued)} == {
        "HEIGHT": "tall",
        "VALUE": "4",
        "latitude": "north",
    }


def test_schema_evolution_handles_many_new_fields(store):
    land(store, "2026/03/31/010000/a.jsonl", {f"f{n:04}": n for n in range(1100)}, {})
    load_landed_files(store)
    report = collect_sorted_rows(
        bronze.describe_added_fields(store.bronze.read()),
        "field",
        "stored_type",
        "n_filled",
        "n_null",
    )
    assert report == [(f"f{n:04}", "double", 1, 1) for n in range(1100)]
    assert collect_sorted_rows(store.bronze.read(), "f1099", "_rescued") == [
        (None, None),
        (1099.0, None),
    ]


def test_inferred_types_of_new_fields_accommodate_later_values(store):
    first_record = {
        "value": "5",
        "level": 5,
        "gain": 1,
        "serial": 2**53 + 1,
        "huge": 10**30,
        "_portion": "mine",
    }
    for hour, record in enumerate(
        [
            first_record,
            {"gain": 1.5, "level": "high"},
            {"gain": 2.5, "level": 2**53 + 1},
        ]
    ):
        land(store, f"2026/03/31/0{hour}0000/a.jsonl", record)
        load_landed_files(store)
    assert collect_sorted_rows(
        bronze.describe_added_fields(store.bronze.read()),
        "field",
        "stored_type",
        "n_filled",
        "n_null",
    ) == [
        ("_portion", "string", 1, 2),
        ("gain", "double", 3, 0),
        ("huge", "string", 1, 2),
        ("level", "double", 2, 1),
        ("serial", "bigint", 1, 2),
    ]
    assert collect_sorted_rows(store.bronze.read(), "gain", "serial", "_rescued") == [
        (1.0, 2**53 + 1, None),
        (1.5, None, '[{"key":"level","value":"high"}]'),
        (2.5, None, '[{"key":"level","value":"9007199254740993"}]'),
    ]


def test_numeric_literals_are_stored_verbatim(store):
    lines = [
        '{"value": 1.50, "time_from":1774432800.5 }',
        '{"value":1e3,"time_from":true}',
        '{"value": 1e999}',
    ]
    lines.append(
        r'{"kommune": "a\": 1.0, \\", "value": -0, "time_from": {"b": [1.10, "2.20"]}}'
    )
    land(store, "2026/03/31/010000/a.jsonl", *lines, '{"value": 1}{"value": 2}')
    load_landed_files(store)
    assert collect_sorted_rows(
        store.bronze.read().select(
            "value", parse_number("value"), "time_from", "kommune"
        )
    ) == [
        ("-0", 0.0, '{"b":[1.10,"2.20"]}', 'a": 1.0, \\'),
        ("1.50", 1.5, "1774432800.5", None),
        ("1e3", 1000.0, "true", None),
        ("1e999", float("inf"), None, None),
    ]
    assert collect_sorted_rows(corrupt_lines_table(store).read(), "line") == [
        ('{"value": 1}{"value": 2}',)
    ]


def test_landed_field_matches_imported_column_case_insensitively(spark, store):
    import_readings(
        store,
        make_bronze_df(spark, [make_reading(1)]).selectExpr("*", "'ppb' AS Units"),
    )
    land(store, "2026/03/31/010000/a.jsonl", {"units": "µg/m3"})
    load_landed_files(store)
    assert collect_sorted_rows(store.bronze.read(), "Units", "_rescued") == [
        ("ppb", None),
        ("µg/m3", None),
    ]


def test_import_without_ingest_timestamp_is_rejected(spark, store):
    with pytest.raises(ValueError, match="_ingest_ts"):
        import_readings(
            store, make_bronze_df(spark, [make_reading(1)]).drop("_ingest_ts")
        )
