"""Small synthetic inputs per query, covering ties, nulls and boundaries, with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from tests.awkward_data import make_station_record
from tests.support import BRONZE_SCHEMA, UTC_TIMESTAMP, make_reading, utc

L1 = "2026-03-25 05:00"
L2 = "2026-03-25 06:00"
L3 = "2026-03-25 07:00"
T1, T2, T3 = map(utc, (L1, L2, L3))
MAIN = "Vørnhavn"
OZONE = "o3_concentration"
DUST = "pm10_concentration"

_TEXT, _NUMBER = pa.string(), pa.float64()
_MUNICIPALITY_TYPE = pa.struct({"name": _TEXT, "areacode": _TEXT})
_RESPONSE_FIELDS = {"http_status": pa.int32(), "body": _TEXT}
_SCHEMAS = {
    "bronze_readings": BRONZE_SCHEMA,
    "stations": pa.schema(
        {
            "eoi": _TEXT,
            "name": _TEXT,
            "latitude": _NUMBER,
            "longitude": _NUMBER,
            "kommune": _MUNICIPALITY_TYPE,
        }
    ),
    "station_responses": pa.schema(
        {"response_id": pa.int64(), "fetched_at": UTC_TIMESTAMP, **_RESPONSE_FIELDS}
    ),
    "forecast_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "run_ts": UTC_TIMESTAMP,
            "station_eoi": _TEXT,
            "variable": _TEXT,
            **_RESPONSE_FIELDS,
        }
    ),
    "landing_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "file_path": _TEXT,
            "landed_at": UTC_TIMESTAMP,
            "line": _TEXT,
        }
    ),
    "dashboard_selections": pa.schema(
        {
            "selection_id": pa.int64(),
            "selected_at": UTC_TIMESTAMP,
            "variable": _TEXT,
            "kommune": _TEXT,
        }
    ),
}


class Example(NamedTuple):
    """Input tables, columns to compare, and sorted expected rows. Tuple input rows get sequential IDs from 0."""

    tables: dict[str, list]
    columns: str
    expected: list[tuple]

    def write(self, folder: Path) -> None:
        for name, rows in self.tables.items():
            schema = _SCHEMAS[name]
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, (n, *row)))
                for n, row in enumerate(rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
            )


def bronze(*rows: dict) -> dict[str, list]:
    return {"bronze_readings": list(rows)}


def stations(
    *codes: str | None, **coords_by_code: tuple[float, float]
) -> dict[str, list]:
    locations = [*((code, (60.0, 5.0)) for code in codes), *coords_by_code.items()]
    return {
        "stations": [
            make_station_record(code, "Torget", *coords, "Tromsø")
            for code, coords in locations
        ]
    }


def at(hour: int, minute: int = 0, day: int = 25) -> str:
    return f"2026-03-{day}T{hour:02}:{minute:02}:00Z"


def make_forecast_body(**values: object) -> str:
    entries = [
        {"from": start, "variables": {"AQI": {"value": value}}}
        for start, value in values.items()
    ]
    return json.dumps({"data": {"time": entries}})


def line(row: dict) -> str:
    return json.dumps(
        {name: value for name, value in row.items() if name != "_ingest_ts"}
    )


def make_forecast_revisions(station_code: str | None, *values: object) -> list[dict]:
    """Return forecasts from successive runs for the same target hour, with lead times of 5, 4 and 3 hours."""
    return [
        make_reading(value, ingest_ts, station_eoi=station_code)
        for value, ingest_ts in zip(values, (L1, L2, L3))
    ]


_RESPONSES = [
    (399, make_forecast_body(a=1, b=None)),
    (None, "{}"),
    (400, "{}"),
    (200, None),
    (200, "{} x"),
    (200, "[]"),
]
_RESPONSES += [
    (200, '{"data": null}'),
    (200, '{"data": {"time": [1]}}'),
    (200, '{"Data": 1}'),
    (200, make_forecast_body()),
]
_LATE_DAY_BOUNDARY_TIMES = [
    "2026-03-28 23:59:59",
    "2026-03-29 00:00",
    "2026-03-30 00:00",
]

_LATEST_READINGS = bronze(
    make_reading(1, at=at(9), kommune=MAIN),
    make_reading(4, kommune=MAIN, station_name="b"),
    make_reading(None, station_eoi="S2", kommune=MAIN),
    *(
        make_reading(2, station_eoi=code, kommune=None, station_name="B")
        for code in ("S3", "S4")
    ),
    make_reading(9, station_eoi="S5", variable="aqi", kommune="vørnhavn"),
)
_SELECTIONS = [(T1, None, None), (T1, "AQI", MAIN), (T1, "AQI", ""), (T1, "aqi", None)]
_AS_OF_TIMES = ["2026-03-25 10:29:59", "2026-03-25 10:30", "2026-03-25 11:00"]

DASHBOARD_EXAMPLES = {
    "dashboard_variable_facet": Example(
        _LATEST_READINGS, "variable n_matching", [("AQI", 2), ("aqi", 0)]
    ),
    "dashboard_municipality_facet": Example(
        _LATEST_READINGS, "kommune n_matching", [(None, 2), (MAIN, 2), ("vørnhavn", 0)]
    ),
    "dashboard_selection_answers": Example(
        _LATEST_READINGS | {"dashboard_selections": _SELECTIONS},
        "selection_id n_points n_increasing n_decreasing top_station_name top_total",
        [
            (0, 4, 1, 0, "B", 4),
            (1, 2, 1, 0, "b", 4),
            (2, 0, 0, 0, None, None),
            (3, 1, 0, 0, "Torget", 9),
        ],
    ),
    "selection_point_in_time": Example(
        bronze(
            make_reading(5),
            make_reading(2, _AS_OF_TIMES[1]),
            make_reading(1, station_eoi=None),
            make_reading("NaN", station_eoi="S2"),
        )
        | {
            "dashboard_selections": [
                (utc(selected_at), None, None) for selected_at in _AS_OF_TIMES
            ]
        },
        "selection_id n_readings n_stations max_value known_since",
        [(0, 2, 1, 5, T1), (1, 2, 1, 2, utc(_AS_OF_TIMES[1])), (2, 0, 0, None, None)],
    ),
}

_NEW_STATION_LIST = [
    make_station_record("kept", "Torget", 60, "5.0", "Tromsø"),
    make_station_record("kept", None, 70, 9, "Oslo"),
    make_station_record("moved", "Torget", 60, None, "Tromsø"),
    make_station_record("renamed", "torget", 60, 5, None),
    make_station_record("opened", "Kaia", 1, 1, None),
]
_OTHER_VARIABLES = [
    "no2_concentration",
    OZONE,
    DUST,
    "pm25_concentration",
    "so2_concentration",
]

MONITORING_EXAMPLES = {
    "request_retry_list": Example(
        stations("S1", "S1", None)
        | {
            "forecast_responses": [
                (T1, "S1", "AQI", 200, make_forecast_body(a=1)),
                (T1, "S1", "AQI", 500, None),
                (T1, "S1", OZONE, 500, None),
                (T1, "S1", OZONE, 200, "{}"),
                (T1, "S9", DUST, 500, None),
            ]
        },
        "variable n_attempts last_outcome",
        [
            (name, 2, "empty") if name == OZONE else (name, 0, "no_response")
            for name in _OTHER_VARIABLES
        ],
    ),
    "landing_file_audit": Example(
        {
            "landing_lines": [
                *(
                    ("2026/03/25/045958/a", T1, text)
                    for text in ("{}", "{}", " ", "[]")
                ),
                ("2026/02/30/000000/b", T1, "{}"),
                *(
                    ("c", landed_at, text)
                    for landed_at, text in [
                        (T3, "{}"),
                        (T2, "{}"),
                        (T2, "{ }"),
                        (T2, "[]"),
                    ]
                ),
            ]
        },
        "landed_at delay_seconds n_lines n_blank n_records n_corrupt n_resent",
        [(T1, None, 1, 0, 1, 0, 0), (T1, 2, 4, 1, 2, 1, 0), (T2, None, 4, 0, 3, 1, 2)],
    ),
    "silver_merge_metrics": Example(
        bronze(
            *make_forecast_revisions("S1", "NaN", "NaN", None),
            *make_forecast_revisions(None, None, "n/a", 1),
            make_reading(0),
            make_reading(0, variable=None),
        ),
        "_ingest_ts n_inserted n_changed n_unchanged n_erased n_discarded",
        [(T1, 2, 0, 0, 0, 1), (T2, 0, 0, 2, 0, 0), (T3, 0, 2, 0, 1, 0)],
    ),
    "parse_failure_report": Example(
        bronze(
            *make_forecast_revisions("S1", "", "NaN", " 1 "),
            make_reading("", L2, station_eoi=None, time_from=None, time_to="soon"),
        ),
        "column_name raw_text n_rows n_stations last_ingest_ts",
        [("time_to", "soon", 1, 0, T2), ("value", "", 2, 1, T2)],
    ),
    "interval_length_profile": Example(
        bronze(
            *(
                make_reading(1, time_to=end)
                for end in (None, "x", at(9), at(10), at(10, 59), at(11), at(11, 1))
            ),
            make_reading(None, time_to="2026-03-25T12:00:00+01:00"),
        ),
        "length_class n_rows n_values share",
        [
            *[
                ("longer", 1, 1, 0.125),
                ("negative", 1, 1, 0.125),
                ("one_hour", 2, 1, 0.25),
            ],
            *[
                ("under_hour", 1, 1, 0.125),
                ("unreadable", 2, 2, 0.25),
                ("zero", 1, 1, 0.125),
            ],
        ],
    ),
    "respelled_key_audit": Example(
        bronze(
            *make_forecast_revisions(None, 9, 1),
            make_reading(4, station_eoi=None, time_to="2026-03-25T11:00:00+01:00"),
            make_reading(None, station_eoi=None, time_from="2026-03-25T10:00:00.000Z"),
            *make_forecast_revisions("S1", 1, 2),
        ),
        "station_eoi n_spellings min_value max_value last_ingest_ts",
        [(None, 3, 1, 4, T2)],
    ),
    "registry_changes": Example(
        stations("kept", "moved", "renamed", "closed", None)
        | {
            "station_responses": [
                (T1, 200, json.dumps(_NEW_STATION_LIST)),
                (T2, 200, "[]"),
                (T2, None, None),
            ]
        },
        "station_eoi change old_name new_name renamed moved reassigned",
        [
            ("closed", "removed", "Torget", None, False, False, False),
            ("moved", "changed", "Torget", "Torget", False, True, False),
            ("opened", "added", None, "Kaia", False, False, False),
            ("renamed", "changed", "Torget", "torget", True, False, True),
        ],
    ),
    "registry_reconciliation": Example(
        stations("S1", "S1", "s2", None)
        | bronze(
            make_reading(1),
            make_reading(1, L2, variable=None),
            *make_forecast_revisions("S2", 1),
            *make_forecast_revisions(None, 1),
        ),
        "station_eoi n_listed n_readings last_ingest_ts status",
        [
            ("S1", 2, 2, T2, "both"),
            ("S2", 0, 1, T1, "readings_only"),
            ("s2", 1, 0, None, "registry_only"),
        ],
    ),
    "stale_series": Example(
        stations("S1", "S1", None)
        | bronze(
            make_reading(None, at=at(1, 59, 31)),
            make_reading(None, at=at(2, 0, 31), station_eoi=None),
            make_reading(1, at=at(2, 0, 31), station_eoi="S2"),
        ),
        "station_eoi age_hours reason is_registered",
        [(None, 3, "no_value", False), ("S1", 4, "old", True)],
    ),
}

_HOURLY_VALUES = {"AQI": (1, 2, 3, 9), OZONE: (1, 3, 2), DUST: (0.1, 0.1, 0.1, 0.1)}
