"""A small test dataset of edge cases. All content, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.domain import VARIABLES
from tests.support import BRONZE_SCHEMA, UTC_TIMESTAMP, utc

KOMMUNE_TYPE = pa.struct({"name": pa.string(), "areacode": pa.string()})
SCHEMAS = {
    "bronze_readings": BRONZE_SCHEMA,
    "stations": pa.schema(
        {
            "eoi": pa.string(),
            "name": pa.string(),
            "latitude": "f8",
            "longitude": "f8",
            "kommune": KOMMUNE_TYPE,
        }
    ),
    "station_responses": pa.schema(
        {
            "response_id": "i8",
            "fetched_at": UTC_TIMESTAMP,
            "http_status": "i4",
            "body": "str",
        }
    ),
    "forecast_responses": pa.schema(
        {
            "response_id": "i8",
            "run_ts": UTC_TIMESTAMP,
            "station_eoi": "str",
            "variable": "str",
        }
        | {"http_status": "i4", "body": "str"}
    ),
    "landing_lines": pa.schema(
        {"line_id": "i8", "file_path": "str", "landed_at": UTC_TIMESTAMP, "line": "str"}
    ),
    "dashboard_selections": pa.schema(
        {
            "selection_id": "i8",
            "selected_at": UTC_TIMESTAMP,
            "variable": "str",
            "kommune": "str",
        }
    ),
}

# Code, name, latitude, longitude and municipality.
STATIONS = [
    ("A", "Torget", 60.0, 5.0, "Vørnhavn"),
    ("A", "Torget øst", 60.01, 5.0, "Vørnhavn"),
    ("B", "Torget", 60.02, 5.03, "Ytre Vørnhavn"),
    ("B", "Torget", 60.02, 5.03, "Ytre Vørnhavn"),
    ("C", ' "Kai" \\ 😀 ', 60.02, 5.03, None),
    ("a", None, 60.11, 5.21, "vørnhavn"),
    ("", "", -0.01, 179.99, ""),
    ("W", "Vest", -0.02, -179.98, "Vørnhavn"),
    ("Z", "Null", 0.0, 0.0, "Åsen"),
    ("X", "Feil", 158.0, 5.0, "Åsen"),
    ("N", "Ukjent", None, 5.0, "Åsen"),
    (None, "Uten kode", 60.0, 5.0, "Vørnhavn"),
]

LOAD_TIMES = [
    utc(text)
    for text in (
        "2026-03-28 21:18:04.107",
        "2026-03-29 00:30",
        "2026-03-29 12:00",
        "2026-03-30 00:00",
        "2026-03-30 00:10:00.000001",
        "2026-03-31 05:00",
    )
]
HOURS = [
    utc(start) + timedelta(hours=offset)
    for start in ("2026-03-28 23:00", "2026-03-29 22:00", "2026-03-31 03:00")
    for offset in (0, 1, 2, 3, 10)
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026",
    "10:00:00",
    "2026-02-30T10:00:00Z",
    "29.03.2026 10:00",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "n/a",
    "12,5",
    "12f",
    "NaN",
    "Infinity",
    "-Infinity",
    " 3 ",
    "0",
    "-0.25",
    "2.5e1",
    "900",
]

CORRUPT_LINES = [
    "",
    " \t",
    "17",
    "null",
    "[]",
    '[{"variable": "AQI"}]',
    '{"variable": "AQ',
    "{'variable': 'AQI'}",
]
CORRUPT_LINES += [
    '{"variable": "AQI"} and more',
    '{"variable": "AQI"}{"variable": "AQI"}',
    '{"a": 1}, {"b": 2}',
]

EDGE_CASE_BODIES = [
    None,
    "",
    "busy",
    "null",
    "[]",
    '"{}"',
    "{}",
    "{} {}",
    '{"Data": 1}',
    '{"data": null}',
    '{"data": []}',
]
EDGE_CASE_BODIES += [
    f'{{"data": {data}}}'
    for data in ("{}", '"{}"', '{"time": null}', '{"time": {}}', '{"time": []}')
]
EDGE_CASE_BODIES += [
    f'{{"data": {{"time": {time}}}}}'
    for time in ("[{}]", "[{}, null]", '["{}"]', "[[]]", "[{")
]


def write_table(folder: Path, name: str, rows: list) -> None:
    """Write rows, given as dicts or as tuples in column order, to the input table `name`."""
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str | None:
    variants = [
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        f" {timestamp:%Y-%m-%dT%H:%M:%S}.000Z ",
        f"{timestamp + timedelta(hours=1):%Y-%m-%dT%H:%M:%S}+01:00",
        f"{timestamp:%Y-%m-%dT%H:%M}Z",
        f"{timestamp:%Y-%m-%d}",
        rng.choice(INVALID_TIMESTAMPS),
    ]
    return (
        f"{timestamp:%Y-%m-%dT%H:%M:%S}Z"
        if rng.random() < 0.85
        else rng.choice(variants)
    )


def _record(rng: random.Random, run_ts: datetime, hours: list[datetime]) -> dict:
    code, name, latitude, longitude, kommune = rng.choice(STATIONS)
    start = rng.choice(hours) + timedelta(minutes=rng.choice([0] * 9 + [20]))
    duration = timedelta(seconds=rng.choice([0] * 12 + [3599, 3600, 3601, 86400, -60]))
    return {
        "station_eoi": code,
        "time_from": _format_timestamp_randomly(rng, start),
        "time_to": _format_timestamp_randomly(rng, start + duration),
        "variable": rng.choice([*VARIABLES * 4, *["AQI"] * 12, "aqi", None]),
        "value": (
            str(rng.randrange(4, 18) / 4)
            if rng.random() < 0.85
            else rng.choice(EDGE_CASE_VALUES)
        ),
        "station_name": name,
        "latitude": latitude,
        "longitude": longitude,
        "kommune": kommune,
        "ingested_at_utc": _format_timestamp_randomly(rng, run_ts),
    }


def _generate_bronze_readings(rng: random.Random) -> list[dict]:
    rows = [
        _record(rng, rng.choice([load_ts] * 4 + LOAD_TIMES[: index + 1]), HOURS)
        | {"_ingest_ts": load_ts}
        for index, load_ts in enumerate(LOAD_TIMES)
        for _ in range(700)
    ]
    rows += rng.sample(rows, 200) + [rows[0]] * 300
    rows += [row | {"_ingest_ts": LOAD_TIMES[-1]} for row in rng.sample(rows, 100)]
    rows += [{"_ingest_ts": utc("2026-03-27 00:00")}] * 2
    return rng.sample(rows, len(rows))


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    def make_json_lines(run_ts: str, *extra_fields: dict) -> list[str]:
        overrides = [{}] * 12 + [
            {"value": 2.5},
            {"value": True},
            {"latitude": " 60.5 "},
            {"longitude": "east"},
        ]
        overrides += [{"station_eoi": 17, "station_name": 1.0, "kommune": False}]
        records = [
            _record(rng, utc(run_ts), HOURS[5:])
            | rng.choice(overrides)
            | rng.choice(extra_fields)
            for _ in range(80)
        ]
        return [
            json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
        ]

    first_run = make_json_lines("2026-03-31 12:04:22", {}, {"units": None})
    second_run = make_json_lines(
        "2026-03-31 20:09:40",
        {"units": "µg/m3", "height": 5},
        {"Units": "ppb", "a.b": {"c": [1]}},
    )
    late_run = make_json_lines(
        "2026-03-30 08:33:10",
        {"resent": True},
        {"height": "tall"},
        {"gain": 0.5},
        {"gain": 2},
    )
    landed_files = [
        (
            "2026/03/31/120422/readings-0.jsonl",
            "2026-03-31 12:08:23.375",
            [*first_run, first_run[0], "{}", *CORRUPT_LINES],
        ),
        (
            "2026/03/31/120422/readings-1.jsonl",
            "2026-03-31 12:08:23.375",
            first_run[:3],
        ),
        (
            "2026/03/31/200940/readings-0.jsonl",
            "2026-03-31 20:09:39.999999",
            second_run,
        ),
        ("2026/03/31/200940/readings-0.jsonl", "2026-03-31 20:30", second_run[:5]),
        (
            "2026/02/30/000000/readings-0.jsonl",
            "2026-03-31 21:00",
            first_run[:10] + CORRUPT_LINES,
        ),
        ("../_stray [1].jsonl", "2026-03-31 21:30", second_run[:2]),
        ("2026/03/30/083310/readings-0.jsonl", "2026-03-31 22:47:31.25", late_run),
    ]
    rows = [
        (path, utc(landed_at), line)
        for path, landed_at, lines in landed_files
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_station_record(
    code: str | None,
    name: str | None,
    latitude: object,
    longitude: object,
    kommune: str | None,
) -> dict:
    """Return a station record in the API response format."""
    municipality = None if kommune is None else {"name": kommune, "areacode": "01"}
    return {
        "eoi": code,
        "name": name,
        "latitude": latitude,
        "longitude": longitude,
        "kommune": municipality,
    }


def _generate_station_responses() -> list[tuple]:
    old_records = [make_station_record(*station) for station in STATIONS]
    updates = [
        ("A", "Torget vest", "60.01", 5, "Vørnhavn"),
        ("B", "Torget", "north", 5.03, "Åsen"),
    ]
    new_records = [make_station_record(*station) for station in updates] + [
        {"eoi": "Ny", "kommune": "flat", "extra": [1]},
        {},
    ]
    responses = [
        ("2026-03-31 19:00", 200, json.dumps(old_records[:2])),
        (
            "2026-04-01 03:00",
            200,
            json.dumps(new_records, indent=2, ensure_ascii=False),
        ),
        ("2026-04-01 03:00", 304, json.dumps(old_records[4:9] + old_records[4:5])),
        ("2026-04-01 03:00", 200, "[]"),
    ]
    for hour, (status, body) in enumerate(
        [(None, "[]"), (503, "[]"), (200, "[{}, 1]"), (200, "[] []"), (200, "{}")]
    ):
        responses += [
            (f"2026-04-01 1{hour}:00", 200, json.dumps(old_records)),
            (f"2026-04-01 1{hour}:00", status, body),
        ]
    return [
        (response_id, utc(fetched_at), status, body)
        for response_id, (fetched_at, status, body) in enumerate(responses)
    ]


def _generate_forecast_responses(rng: random.Random) -> list[tuple]:
    def make_entry(variable: str) -> dict:
        record = _record(
            rng,
            LOAD_TIMES[0],
            [utc("2026-04-01 10:00") + timedelta(hours=n) for n in range(4)],
        )
        valid_cases = [
            {variable: {"value": rng.randrange(4, 18) / 4, "units": "µg/m3"}}
        ] * 8
        edge_cases = [
            None,
            5,
            {variable: 5},
            {"other": 1, variable: {"value": record["value"]}},
            {variable: {"value": True}},
        ]
        return {
            "from": record["time_from"],
            "to": record["time_to"],
            "variables": rng.choice(valid_cases + edge_cases),
        }

    def make_request() -> tuple:
        run_ts = rng.choice(
            ["2026-04-01 04:05:17.6", "2026-04-01 04:05:17", "2026-04-01 12:01:00"]
        )
        return (
            utc(run_ts),
            rng.choice([*(station[0] for station in STATIONS), "Ny", "Q"]),
            rng.choice(VARIABLES[:2]),
        )

    requests = [make_request() for _ in range(90)]
    responses = [
        (*r, 200, json.dumps({"data": {"time": [make_entry(r[2]) for _ in range(6)]}}))
        for r in requests
    ]
    responses += [(*make_request(), 200, body) for body in EDGE_CASE_BODIES]
    responses += [
        (*make_request(), status, responses[0][-1]) for status in (None, 399, 400, 503)
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _generate_selections(rng: random.Random) -> list[tuple]:
    timestamps = [
        *LOAD_TIMES,
        *HOURS,
        *(hour + timedelta(minutes=20) for hour in HOURS),
        utc("2026-01-01 00:00"),
    ]
    variables = [None, None, *VARIABLES[:3], "aqi", ""]
    municipalities = [None, None, "Vørnhavn", "Åsen", "", "Nowhere"]
    return [
        (n, rng.choice(timestamps), rng.choice(variables), rng.choice(municipalities))
        for n in range(400)
    ]


def write_edge_case_data(folder: Path, seed: int = 7) -> None:
    """Write all six input tables into `folder`."""
    rng = random.Random(seed)
    write_table(
        folder, "stations", [make_station_record(*station) for station in STATIONS]
    )
    write_table(folder, "station_responses", _generate_station_responses())
    write_table(folder, "forecast_responses", _generate_forecast_responses(rng))
    write_table(folder, "landing_lines", _generate_landing_lines(rng))
    write_table(folder, "bronze_readings", _generate_bronze_readings(rng))
    write_table(folder, "dashboard_selections", _generate_selections(rng))
