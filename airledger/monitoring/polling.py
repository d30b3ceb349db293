"""Completeness checks for polling and landing: requests to retry, file audits and per-run coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, VARIABLES
from airledger.functions.instants import elapsed_units
from airledger.functions.numbers import parse_number
from airledger.layers.bronze import BLANK, CORRUPT, RECORD, classify_lines
from airledger.layers.responses import OK, classify_responses
from airledger.layers.stations import get_registered_codes
from airledger.operators.ranking import number_rows
from airledger.operators.skew import skew_safe_lookup, with_sort_merge_hint
from airledger.sources.landing import parse_run_time, with_file_landing_time
from airledger.sources.scratch import materialize

NO_RESPONSE = "no_response"

_REQUEST = ["run_ts", "station_eoi", "variable"]
_RUN = "ingested_at_utc"


def planned_requests(
    runs: DataFrame, registry: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the expected requests for each `run_ts`: every variable for every registered station code.

    Stations are sharded and runs are replicated to every shard, so neither side has to fit in a single task.
    """
    n_shards = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stations = get_registered_codes(registry).withColumn(
        "shard", F.pmod(F.hash("station_eoi"), F.lit(n_shards))
    )
    run_shards = runs.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    station_runs = stations.join(with_sort_merge_hint(run_shards), "shard")
    return station_runs.withColumn(
        "variable", F.explode(F.lit(list(variables)))
    ).select(_REQUEST)


def requests_to_retry(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the planned requests that have no successful response, with their attempt count and last outcome."""
    outcomes = classify_responses(responses).select(*_REQUEST, "response_id", "outcome")
    attempts = outcomes.groupBy(*_REQUEST).agg(
        F.count("*").alias("n_attempts"),
        F.max_by("outcome", "response_id").alias("last_outcome"),
        F.bool_or(F.col("outcome") == OK).alias("is_answered"),
    )
    request_status = planned_requests(
        responses.select("run_ts").distinct(), registry
    ).join(attempts, _REQUEST, "left")
    with_defaults = request_status.fillna(
        {"n_attempts": 0, "last_outcome": NO_RESPONSE, "is_answered": False}
    )
    return with_defaults.filter("NOT is_answered").drop("is_answered")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each landed file's delay, line counts by kind, and number of records already seen in an earlier file.

    Records are compared by SHA-256 digest, which is a tenth of their size. Duplicates within a file are
    pre-aggregated before comparing across files.
    """
    digest = F.when(F.col("kind") == RECORD, F.unhex(F.sha2("line", 256))).alias(
        "digest"
    )
    classified = classify_lines(with_file_landing_time(lines))
    line_counts = materialize(
        classified.groupBy("file_path", "landed_at", "kind", digest).count()
    )
    records = line_counts.filter(F.col("kind") == RECORD)
    first_seen = records.groupBy("digest").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    non_records = line_counts.filter(F.col("kind") != RECORD)
    with_first_seen = skew_safe_lookup(records, first_seen, ["digest"]).unionByName(
        non_records, allowMissingColumns=True
    )
    count_conditions = {
        "n_lines": F.lit(True),
        "n_blank": F.col("kind") == BLANK,
        "n_records": F.col("kind") == RECORD,
        "n_corrupt": F.col("kind") == CORRUPT,
        "n_resent": F.col("first_landed_at") < F.col("landed_at"),
    }
    totals = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    )
    report = (
        with_first_seen.groupBy("file_path", "landed_at")
        .agg(*totals)
        .withColumn("run_ts", parse_run_time("file_path"))
    )
    delay = elapsed_units("run_ts", "landed_at", 1).alias("delay_seconds")
    return report.select("file_path", "run_ts", "landed_at", delay, *count_conditions)


def coverage_by_run(bronze: DataFrame) -> DataFrame:
    """Report each polling run's row counts, loads, and number of stations lost and gained since the previous run."""
    by_station_load = bronze.filter(F.col(_RUN).isNotNull()).groupBy(
        _RUN, "station_eoi", LOAD_TIME
    )
    row_counts = materialize(
        by_station_load.agg(
            F.count("*").alias("n"), F.count(parse_number("value")).alias("n_readable")
        )
    )
    totals = row_counts.groupBy(_RUN).agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_readable").alias("n_values"),
        F.count_distinct("station_eoi").alias("n_stations"),
        F.count_distinct(LOAD_TIME).alias("n_loads"),
        F.min(LOAD_TIME).alias("first_ingest_ts"),
        F.max(LOAD_TIME).alias("last_ingest_ts"),
    )
    runs = number_rows(totals, [_RUN])

    station_runs = (
        row_counts.select(_RUN, "station_eoi")
        .dropna()
        .distinct()
        .join(runs.select(_RUN, "place"), _RUN)
    )
    is_retained = (
        F.lag("place").over(Window.partitionBy("station_eoi").orderBy("place"))
        == F.col("place") - 1
    )
    retained_counts = (
        station_runs.withColumn("is_kept", is_retained)
        .groupBy("place")
        .agg(F.count_if("is_kept").alias("n_kept"))
    )
    previous_counts = runs.select(
        (F.col("place") + 1).alias("place"), F.col("n_stations").alias("n_before")
    )

    n_retained = F.zeroifnull("n_kept")
    n_gained = F.when(F.col("place") > 1, F.col("n_stations") - n_retained)
    joined = runs.join(retained_counts, "place", "left").join(
        previous_counts, "place", "left"
    )
    return joined.select(
        *totals.columns,
        (F.col("n_before") - n_retained).alias("n_lost"),
        n_gained.alias("n_gained"),
    )
