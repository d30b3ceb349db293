"""Streaming tests: a stream interrupted after writing its second micro-batch must produce correct output on restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from airledger.sources import files, inputs
from airledger.sources.store import Store
from airledger.streaming import sessions, sql, summaries
from airledger.streaming.drills import stop_between_silver_writes
from airledger.streaming.runner import drain
from tests.stops import stop_after_write
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    make_reading,
    collect_sorted_rows,
    utc,
)


def assert_recovers_after_restart(run_stream, table_path: str, expected) -> None:
    with stop_after_write(table_path, nth=2), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        run_stream()
    table = run_stream()
    files_after_recovery = list_data_files(table.path)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert list_data_files(run_stream().path) == files_after_recovery


def test_failure_between_silver_writes_leaves_only_history(spark, store, awkward_dir):
    assert stop_between_silver_writes(
        store, inputs.stream_input(spark, awkward_dir, inputs.BRONZE_READINGS)
    )
    assert store.history.exists()
    assert not store.current.exists()


def test_large_table_is_streamed_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_PORTION_BYTES", 100)
    spark.range(500, numPartitions=5).write.parquet(f"{tmp_path}/numbers.parquet")
    batch_sizes = []
    stream = inputs.stream_input(spark, str(tmp_path), "numbers")
    drain(
        stream,
        f"{tmp_path}/checkpoint",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [100] * 5


@pytest.mark.parametrize("n_files", [1, 7])
def test_all_input_rows_are_streamed_across_micro_batches(spark, tmp_path, n_files):
    spark.range(700).repartition(n_files).write.parquet(f"{tmp_path}/numbers.parquet")
    batch_sizes = []
    stream = inputs.stream_input(spark, str(tmp_path), "numbers")
    drain(
        stream,
        f"{tmp_path}/checkpoint",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 700)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends rows to the stream source, runs a job incrementally, and reads its output table."""

    def append_and_run(job, *rows):
        batch_df = make_bronze_df(spark, rows)
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/arrivals", mode="append")
        return job(
            store,
            inputs.create_file_stream_reader(spark)
            .schema(batch_df.schema)
            .parquet(f"{tmp_path}/arrivals"),
        ).read()

    return append_and_run


def test_revised_reading_lowers_hourly_peak(deliver):
    job = summaries.maintain_hourly_kpis
    assert collect_sorted_rows(
        deliver(job, make_reading(5), make_reading(2, station_eoi="S2")), "AQI"
    ) == [(5.0,)]
    assert collect_sorted_rows(
        deliver(job, make_reading(1, "2026-03-25 06:00")), "AQI"
    ) == [(2.0,)]


def test_late_run_merges_two_sessions(deliver):
    job = sessions.maintain_polling_sessions
    twelve_hours_apart = [
        make_reading(1, "2026-03-25 00:00"),
        make_reading(1, "2026-03-25 12:00"),
    ]
    assert collect_sorted_rows(deliver(job, *twelve_hours_apart), "n_runs") == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(
        deliver(job, make_reading(1, "2026-03-25 06:00"), twelve_hours_apart[0]),
        "n_runs",
        "n_rows",
    ) == [(3, 4)]


def test_session_extends_across_week_boundary_without_rewriting_old_sessions(
    deliver, store
):
    job = sessions.maintain_polling_sessions
    sessions_path = f"{store.root}/gold/polling_sessions"
    deliver(job, make_reading(1, "2026-01-05 00:00"))
    january_files = list_data_files(sessions_path)
    deliver(job, make_reading(1, "2026-03-25 20:00"))
    assert collect_sorted_rows(
        deliver(job, make_reading(1, "2026-03-26 07:59:59")), "first_run_ts", "n_runs"
    ) == [
        (utc("2026-01-05 00:00"), 1),
        (utc("2026-03-25 20:00"), 2),
    ]
    assert january_files < list_data_files(sessions_path)


def test_state_uses_requested_partition_count_without_changing_session_config(
    spark, tmp_path, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    store = Store(session, str(tmp_path))
    stream = inputs.stream_input(session, awkward_dir, inputs.BRONZE_READINGS)
    table = summaries.maintain_load_volume(store, stream, state_partitions=3)
    assert len(files.list_names(spark, f"{store.checkpoint(table.name)}/state/0")) == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"
