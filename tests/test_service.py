"""Tests for API polling with a stubbed HTTP client. The URL and all responses are synthetic."""

from __future__ import annotations

import io
import json
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from airledger.domain import VARIABLES
from airledger.plans.ingest import (
    poll_forecasts,
    poll_station_list,
    rejected_responses_table,
)
from airledger.sources import service as service_module
from airledger.sources.service import Service, fetch_forecasts, http_get
from tests.awkward_data import make_station_record
from tests.support import list_data_files, read_sorted_lines, collect_sorted_rows, utc

URL = "https://forecasts.invalid/v1"
RUN = utc("2026-04-01 04:05:17")


@pytest.fixture
def service() -> Service:
    """Return a stub service that responds with the station's latitude as its forecast, or HTTP 400 if it is missing."""
    stations = [
        make_station_record("S1", "Torget", 60.5, 5.0, "Tromsø"),
        make_station_record("S2", "Kaia", None, 5.0, "Åsen"),
    ]

    def fake_get(url, headers, timeout_seconds):
        if url == f"{URL}/stations":
            return 200, json.dumps(stations)
        params = dict(parse_qsl(urlsplit(url).query))
        if "lat" not in params:
            return 400, f"No latitude, {headers['User-Agent']}"
        entry = {
            "from": "2026-04-01T05:00:00Z",
            "variables": {params["filter_vars"]: {"value": float(params["lat"])}},
        }
        return 200, json.dumps({"data": {"time": [entry]}})

    return Service(URL, "tester", requests_per_second=1000, get=fake_get)


def test_poll_lands_every_variable_and_quarantines_http_errors(store, service):
    assert poll_station_list(store, service)
    assert poll_forecasts(store, service, run_ts=RUN) == ["2026/04/01/040517"]

    landed = [json.loads(line) for line in read_sorted_lines(store.landing)]
    assert [(row["station_eoi"], row["variable"], row["value"]) for row in landed] == [
        ("S1", variable, 60.5) for variable in sorted(VARIABLES)
    ]
    rejected = collect_sorted_rows(
        rejected_responses_table(store).read(), "station_eoi", "reason", "body"
    )
    assert rejected == [("S2", "http_error", "No latitude, tester")] * len(VARIABLES)
    assert not list_data_files(store.staging)


def test_poll_requests_only_selected_municipality(store, service):
    poll_station_list(store, service)
    poll_forecasts(store, service, "romsø")
    assert len(read_sorted_lines(store.landing)) == len(VARIABLES)
    assert rejected_responses_table(store).read().isEmpty()


def test_transient_failures_are_retried_and_recorded(store, service):
    original_get = service.get
    pending_failures = defaultdict(lambda: [(None, None), (503, "busy")])

    def flaky_get(url, *args):
        return (
            pending_failures[url].pop()
            if pending_failures[url]
            else original_get(url, *args)
        )

    assert not poll_station_list(store, replace(service, get=flaky_get, attempts=2))
    assert poll_station_list(store, replace(service, get=flaky_get))
    poll_forecasts(store, replace(service, get=flaky_get), "Tromsø")
    assert len(read_sorted_lines(store.landing)) == len(VARIABLES)
    assert rejected_responses_table(store).read().count() == 2 * len(VARIABLES)


def test_rate_limit_is_split_across_connections(spark):
    throttled_service = Service(
        URL,
        "tester",
        requests_per_second=20,
        connections=2,
        get=lambda url, *_: (200, url),
    )
    requests = spark.range(8).selectExpr(
        "'S' AS station_eoi", "id AS lat", "-0.5 AS lon", "'a&b' AS filter_vars"
    )
    responses = collect_sorted_rows(
        fetch_forecasts(requests, throttled_service, RUN), "response_id", "body"
    )
    assert {url for _, url in responses} == {
        f"{URL}/?lat={n}&lon=-0.5&filter_vars=a%26b" for n in range(8)
    }
    for connection in (0, 1):
        timestamps_us = [
            response_id // 1000
            for response_id, _ in responses
            if response_id % 1000 == connection
        ]
        assert all(
            later - earlier > 50_000 for earlier, later in pairwise(timestamps_us)
        )


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (addinfourl(io.BytesIO("µg".encode()), {}, URL, 203), (203, "µg")),
        (HTTPError(URL, 503, "Unavailable", {}, io.BytesIO(b"busy")), (503, "busy")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(monkeypatch, outcome, answer):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(service_module, "urlopen", fake_urlopen)
    assert http_get(URL, {}, 1.0) == answer


def test_service_config_rejects_zero_connections():
    with pytest.raises(ValueError, match="connections"):
        Service(URL, "tester", connections=0)
