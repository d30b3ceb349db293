"""Tests that sketch-based reports match the exact results within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airledger.analytics.sql import STATION_SERIES
from airledger.domain import READING_KEY
from airledger.layers.sql import SILVER_CLEANED
from airledger.monitoring import queries, sketches
from tests.support import (
    make_bronze_df,
    query_expected_rows,
    make_reading,
    collect_sorted_rows,
    to_pandas,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    series = query_expected_rows(data_dir, STATION_SERIES).to_pandas()
    groups = dict(list(series.value.groupby([series.variable, series.hour_ts.dt.date])))
    groups |= {
        (variable, None): values
        for variable, values in series.value.groupby(series.variable)
    }
    for variable, date, n, *quantiles in collect_sorted_rows(
        queries.approx_value_quantiles(spark, data_dir)
    ):
        values = groups.pop((variable, date))
        assert n == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values.to_numpy()
            assert (values < quantile).sum() <= (probability + 0.001) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.001) * n - 1
    assert not groups


def test_approx_key_growth_is_within_three_percent(spark, data_dir):
    rows = query_expected_rows(data_dir, SILVER_CLEANED).to_pandas()
    load_date = rows["_ingest_ts"].dt.date
    estimates = to_pandas(queries.approx_key_growth(spark, data_dir))
    assert sorted(estimates.load_date) == sorted(set(load_date))
    for estimate in estimates.itertuples():
        daily_rows, cumulative_rows = (
            rows[load_date == estimate.load_date],
            rows[load_date <= estimate.load_date],
        )
        exact_key_counts = [
            len(df.drop_duplicates(list(READING_KEY)))
            for df in (daily_rows, cumulative_rows)
        ]
        assert estimate.n_rows == len(daily_rows)
        assert [estimate.approx_keys, estimate.approx_keys_to_date] == pytest.approx(
            exact_key_counts, rel=0.03
        )
        assert estimate.approx_stations == daily_rows.station_eoi.nunique()


def test_keys_with_nulls_in_different_columns_are_distinct(spark):
    rows = [
        make_reading(1, station_eoi=None, at="x"),
        make_reading(1, station_eoi="x", at="x", time_to=None),
    ]
    assert collect_sorted_rows(
        sketches.key_growth(sketches.daily_key_sketches(make_bronze_df(spark, rows))),
        "approx_keys",
    ) == [(2,)]


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    station_code = (
        F.when(bucket < 50, "heavy")
        .when(bucket < 89, "light")
        .when(bucket >= 300, F.col("id").cast("string"))
    )
    bronze = spark.range(100_000).select(
        F.lit(0).alias("_ingest_ts"), station_code.alias("station_eoi")
    )
    assert collect_sorted_rows(sketches.heavy_hitter_stations(bronze)) == [
        (0, "heavy", 100_000, pytest.approx(5000, abs=250))
    ]


def test_heavy_hitters_include_every_station_with_five_percent_of_load(spark, data_dir):
    share_sql = """
    SELECT epoch_us(_ingest_ts) AS load, station_eoi, count(*) / sum(count(*)) OVER (PARTITION BY load) AS share
    FROM bronze_readings GROUP BY 1, 2 QUALIFY station_eoi IS NOT NULL
    """
    share = (
        query_expected_rows(data_dir, share_sql)
        .to_pandas()
        .set_index(["load", "station_eoi"])
        .share
    )
    actual = collect_sorted_rows(
        queries.approx_heavy_stations(spark, data_dir).select(
            F.unix_micros("_ingest_ts"), "station_eoi"
        )
    )
    assert (
        set(share[share >= 0.05].index)
        <= set(actual)
        <= set(share[share >= 0.045].index)
    )
