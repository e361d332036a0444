"""Tests comparing approximate queries with exact results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from airledger.estimates import queries, sketches
from airledger.estimates.sampling import stratified_sample
from airledger.sources.tables import read_flights
from tests.compare import assert_same_rows, read_typed_flights


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    flights = read_typed_flights(
        data_dir, "year IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL"
    )
    delays = (
        pd.concat([flights, flights.assign(month=0)])
        .groupby(["dest", "year", "month"])
        .arr_delay.agg(sorted)
        .to_dict()
    )
    result = queries.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(delays)
    for row in result:
        values = delays[row[:3]]
        assert row.flights == len(values)
        assert row.p50_delay <= row.p90_delay <= row.p99_delay
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            low = math.floor((quantile - 0.01) * len(values))
            high = math.ceil((quantile + 0.01) * len(values)) + 1
            assert (
                values[max(low, 1) - 1]
                <= estimate
                <= values[min(high, len(values)) - 1]
            )


def test_distinct_counts_are_within_five_percent(foreign_spark, data_dir):
    key_columns = ["flight_date", "op_carrier", "fl_num", "origin", "dest"]
    flights = read_typed_flights(data_dir).dropna(subset=key_columns)
    rollup_rows = pd.concat(
        [
            flights.assign(landing=flights.landed_at.dt.strftime("%Y-%m")),
            flights.assign(landing="all"),
        ]
    )
    groups = dict(list(rollup_rows.groupby(["op_carrier", "landing"])))
    result = queries.approx_distinct_flights(foreign_spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        exact_count = len(groups[row[:2]].drop_duplicates(key_columns))
        assert row.rows_received == len(groups[row[:2]])
        assert abs(row.distinct_flights - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize(
    ("sketch", "estimate"),
    [
        (sketches.sketch_delays, sketches.delay_quantiles),
        (sketches.sketch_identities, sketches.distinct_flights),
    ],
)
def test_sketches_are_mergeable_across_batches(spark, small_dir, sketch, estimate):
    flights_df = read_flights(spark, small_dir)
    sketches_df = sketch(flights_df.where("day(landed_at) < 15")).union(
        sketch(flights_df.where("day(landed_at) >= 15"))
    )
    assert_same_rows(estimate(sketches_df), estimate(sketch(flights_df)))


def test_sample_has_exact_stratum_sizes_and_only_source_rows(
    spark, foreign_spark, data_dir
):
    sample_df = queries.stratified_flight_sample(spark, data_dir)
    flights_df = read_flights(spark, data_dir)
    sample_rows = sample_df.collect()
    sizes = {
        row[:3]: row[3]
        for row in flights_df.groupBy("year", "month", "op_carrier").count().collect()
    }
    assert Counter(row[:3] for row in sample_rows) == {
        stratum: math.ceil(size / 100) for stratum, size in sizes.items()
    }
    assert all(row.stratum_rows == sizes[row[:3]] for row in sample_rows)
    assert sum(row.weight for row in sample_rows) == pytest.approx(sum(sizes.values()))
    sampled_flights_df = sample_df.drop("stratum_rows", "weight")
    assert sampled_flights_df.exceptAll(
        flights_df.select(sampled_flights_df.columns)
    ).isEmpty()
    on_time_estimate = sum(
        row.weight
        for row in sample_rows
        if row.arr_delay is not None and row.arr_delay <= 15
    )
    error = abs(on_time_estimate - flights_df.where("on_time_arr = 1").count())
    assert error * math.sqrt(len(sample_rows)) <= 2 * sum(sizes.values())
    assert_same_rows(
        queries.stratified_flight_sample(foreign_spark, data_dir), sample_df
    )


@pytest.mark.parametrize("margin", [0.25, 8])
def test_sample_selects_lowest_hashes_regardless_of_margin(spark, margin):
    df = spark.range(30_001).selectExpr("id", "if(id < 10, NULL, id > 5000) AS stratum")
    ranked_df = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY stratum ORDER BY xxhash64(0, id)) AS place",
        "count(*) OVER (PARTITION BY stratum) AS size",
    )
    sample_df = stratified_sample(df, ["stratum"], "id", one_in=10, margin=margin)
    assert_same_rows(
        sample_df.select("id"), ranked_df.where("place <= ceil(size / 10)").select("id")
    )


def test_bootstrap_intervals_match_normal_approximation(spark, foreign_spark, data_dir):
    flights = read_typed_flights(
        data_dir, "year IS NOT NULL AND op_carrier IS NOT NULL"
    )
    flights["points"] = 60 * flights.on_time_arr + 40 * flights.on_time_dep
    groups = dict(list(flights.groupby(["year", "month", "op_carrier"]).points))
    intervals_df = queries.reliability_intervals(spark, data_dir)
    result = intervals_df.collect()
    assert sorted(row[:3] for row in result) == sorted(groups)
    for row in result:
        scores = groups[row[:3]]
        std_error = np.std(scores) / math.sqrt(len(scores))
        assert (row.flights, row.reliability) == (
            len(scores),
            pytest.approx(scores.mean()),
        )
        assert 0 <= row.ci_low <= row.ci_high <= 100
        expected_bounds = (
            scores.mean() - 1.96 * std_error,
            scores.mean() + 1.96 * std_error,
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected_bounds, abs=0.5 * std_error + 100 / len(scores)
        )
    assert_same_rows(
        queries.reliability_intervals(foreign_spark, data_dir),
        intervals_df,
        tolerance=0,
    )
