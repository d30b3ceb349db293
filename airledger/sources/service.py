"""HTTP source for the forecast service. Spark tasks send the requests and emit a row per response, even on failure."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from airledger.functions.instants import timestamp_literal

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The columns of a planned request that are sent as query parameters.
_QUERY_PARAMS = ("lat", "lon", "filter_vars")

# A response ID is the request timestamp in microseconds followed by the three-digit connection ID.
_MAX_CONNECTIONS = 1000

# The HTTP status and body. Both are None if no response was received.
HttpResponse = tuple[int | None, str | None]


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float
) -> HttpResponse:
    """Send a GET request and return the status and body. HTTP error statuses are returned, not raised."""
    try:
        try:
            response = urlopen(
                Request(url, headers=dict(headers)), timeout=timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """Endpoint, rate limit and retry settings for the forecast service.

    The rate limit applies across all connections. A request that fails with a transient error is tried up to
    `attempts` times in total, and each attempt produces a row.
    """

    url: str
    user_agent: str
    requests_per_second: float = 5.0
    connections: int = 4
    timeout_seconds: float = 20.0
    attempts: int = 3
    get: Callable[[str, Mapping[str, str], float], HttpResponse] = http_get

    def __post_init__(self) -> None:
        if (
            not 1 <= self.connections <= _MAX_CONNECTIONS
            or self.requests_per_second <= 0
            or self.attempts < 1
        ):
            raise ValueError(
                f"A service needs a positive rate, an attempt, and 1 to {_MAX_CONNECTIONS} connections."
            )


def _is_retryable(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], service: Service
) -> Iterator[pa.RecordBatch]:
    headers = {"User-Agent": service.user_agent, "Accept": "application/json"}
    connection_id = TaskContext.get().partitionId()
    next_request_at = time.monotonic()
    micros = 0
    for request in (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(batch.num_rows)
    ):
        for attempt in range(service.attempts):
            time.sleep(max(next_request_at - time.monotonic(), 0))
            next_request_at = (
                time.monotonic()
                + 2**attempt * service.connections / service.requests_per_second
            )
            micros = max(time.time_ns() // 1000, micros + 1)
            status, body = service.get(
                request["url"][0].as_py(), headers, service.timeout_seconds
            )
            yield (
                request.append_column(
                    "response_id",
                    pa.array([micros * _MAX_CONNECTIONS + connection_id], pa.int64()),
                )
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )
            if not _is_retryable(status):
                break


def _fetch_responses(requests: DataFrame, service: Service) -> DataFrame:
    schema = StructType([*requests.schema])
    schema.add("response_id", LongType()).add("http_status", IntegerType()).add(
        "body", StringType()
    )
    partitioned_requests = requests.repartition(service.connections, *requests.columns)
    return partitioned_requests.mapInArrow(
        lambda batches: _fetch_batches(batches, service), schema
    )


def fetch_station_list(
    spark: SparkSession, service: Service, fetched_at: datetime
) -> DataFrame:
    """Fetch the station list as one response row. Materialize it before use: every action resends the request."""
    responses = _fetch_responses(
        spark.range(1).select(
            F.lit(f"{service.url.rstrip('/')}/stations").alias("url")
        ),
        service,
    )
    # A single failed response invalidates the whole refresh, so keep only the last attempt.
    last_attempt = responses.orderBy(F.desc("response_id")).limit(1)
    return last_attempt.select(
        "response_id",
        timestamp_literal(fetched_at).alias("fetched_at"),
        "http_status",
        "body",
    )


def fetch_forecasts(
    requests: DataFrame, service: Service, run_ts: datetime
) -> DataFrame:
    """Fetch responses for the planned requests. Materialize them before use: every action resends the requests."""
    query_params = (
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in _QUERY_PARAMS
    )
    url = F.concat(
        F.lit(f"{service.url.rstrip('/')}/?"), F.concat_ws("&", *query_params)
    )
    requests_with_url = requests.select(
        "station_eoi", F.col("filter_vars").alias("variable"), url.alias("url")
    )
    responses = _fetch_responses(requests_with_url, service).withColumn(
        "run_ts", timestamp_literal(run_ts)
    )
    return responses.select(
        "response_id", "run_ts", "station_eoi", "variable", "http_status", "body"
    )
