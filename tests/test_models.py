"""Tests that check the models against closed-form solutions and evaluate them on holdout flights."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from airledger.models import arrival_delay, queries
from airledger.models.additive import AdditiveModel
from tests.compare import assert_same_rows, read_typed_flights
from tests.tables import make_flight, typed_flights, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_effects_match_ridge_solution(spark, data_dir):
    flights = read_typed_flights(data_dir).dropna(
        subset=["fl_date", "op_carrier", "origin", "dest", "arr_delay"]
    )
    factors = flights[["origin", "dest"]].assign(
        carrier=flights.op_carrier, month=flights.fl_date.dt.strftime("%Y-%m")
    )
    design = pd.get_dummies(factors, prefix_sep="=", dtype=float)
    effects = np.linalg.solve(
        design.T @ design + 100 * np.eye(design.shape[1]),
        design.T @ (flights.arr_delay - flights.arr_delay.mean()),
    )
    result = queries.delay_attribution(spark, data_dir).collect()
    actual = {f"{row.factor}={row.factor_value}": row[2:] for row in result}
    assert sorted(actual) == sorted(design.columns)
    np.testing.assert_allclose(
        [actual[name] for name in design.columns],
        np.c_[design.sum(), effects],
        atol=1e-3,
    )


def test_weather_slopes_match_ridge_solution(spark, data_dir):
    flights = read_typed_flights(data_dir).dropna(
        subset=["origin", "dep_delay", "o_prcp", "o_wspd"]
    )
    groups = {
        origin: group for origin, group in flights.groupby("origin") if len(group) >= 30
    }
    result = queries.weather_sensitivity_models(spark, data_dir).collect()
    assert sorted(row.origin for row in result) == sorted(groups)
    for row in result:
        group = groups[row.origin]
        design = np.c_[np.ones(len(group)), group.o_prcp, group.o_wspd]
        coefficients = np.linalg.solve(
            design.T @ design + np.diag([0, 1, 1]), design.T @ group.dep_delay
        )
        rmse = np.sqrt(np.mean((design @ coefficients - group.dep_delay) ** 2))
        assert row[1:] == pytest.approx((len(group), *coefficients, rmse), abs=1e-8)


def test_constant_feature_has_zero_slope(spark, tmp_path):
    rows = [
        make_flight(o_prcp=0.1, o_wspd=wind, dep_delay=2 * wind + 3)
        for wind in range(40)
    ]
    fit = queries.weather_sensitivity_models(
        spark, write_tables(tmp_path, flights=rows)
    ).first()
    assert (fit.prcp_slope, fit.wspd_slope) == (
        pytest.approx(0, abs=1e-9),
        pytest.approx(2, abs=1e-3),
    )


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    route_keys = ["op_carrier", "origin", "dest"]
    routes = (
        queries.route_segments(spark, medium_dir)
        .toPandas()
        .set_index(route_keys)
        .sort_index()
    )
    means = read_typed_flights(medium_dir).groupby(route_keys).mean(numeric_only=True)
    means = means[means.air_time > 0].fillna(0)
    scores = np.c_[
        means.dep_delay + means.arr_delay + means.taxi_out + means.taxi_in,
        (means.taxi_out + means.taxi_in) / means.air_time,
        60 * means.on_time_arr + 40 * means.on_time_dep,
        means.o_prcp + means.o_wspd + means.d_prcp + means.d_wspd,
    ]
    assert routes.index.equals(means.index)
    np.testing.assert_allclose(
        routes[["friction", "bottleneck", "reliability", "weather"]], scores, atol=1e-9
    )
    z_scores = (scores - scores.mean(axis=0)) / scores.std(axis=0)
    labels = routes.segment.to_numpy()
    centroids = np.array([z_scores[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(z_scores)), labels].sum()
        <= 0.55 * (z_scores**2).sum()
    )


def test_segments_recover_synthetic_clusters(spark, tmp_path):
    profiles = [
        {},
        {"dep_delay": 300},
        {"air_time": 2},
        {"o_wspd": 90},
        {"arr_delay": 16, "dep_delay": 16},
    ]
    profiles.append({"air_time": 2, "o_wspd": 90})
    rows = [
        make_flight(
            op_carrier=f"C{profile_id}",
            dest=f"D{index}",
            taxi_in=5 + index / 100,
            **profile,
        )
        for profile_id, profile in enumerate(profiles)
        for index in range(20)
    ]
    rows += [
        make_flight(op_carrier=None),
        make_flight(op_carrier="C9", air_time=0),
        make_flight(op_carrier="C8", air_time="NA"),
    ]
    segments_df = queries.route_segments(
        spark, write_tables(tmp_path, flights=rows)
    ).select("op_carrier", "segment")
    assert sorted(segment for _, segment in segments_df.distinct().collect()) == list(
        range(6)
    )


def test_saved_model_recovers_known_effects(spark, tmp_path):
    carrier_effects = {"C1": -6, "C2": 6, None: 0}
    prcp_effects = {0: 0, 20: 12, None: 3}
    rows = [
        make_flight(
            op_carrier=carrier,
            d_prcp=prcp,
            dep_delay=20,
            arr_delay=20 + carrier_effect + prcp_effect,
        )
        for carrier, carrier_effect in carrier_effects.items()
        for prcp, prcp_effect in prcp_effects.items()
    ]
    arrival_delay.train(
        typed_flights(spark, rows * 2000 + [make_flight(arr_delay="1e9")]),
        str(tmp_path),
    )
    unseen_flight = make_flight(
        op_carrier="C3", origin="NEW", taxi_out="NA", dep_delay=100, arr_delay=100
    )
    scored_df = arrival_delay.score(
        AdditiveModel.load(spark, str(tmp_path)),
        typed_flights(spark, [*rows, unseen_flight]),
    )
    assert [
        row.predicted_delay - row.arr_delay for row in scored_df.collect()
    ] == pytest.approx([0] * 10, abs=0.25)


def test_on_time_probabilities_meet_auc_threshold_on_holdout(spark, medium_dir):
    scored = queries.on_time_arrival_model(spark, medium_dir).toPandas()
    assert len(scored) == len(
        read_typed_flights(medium_dir, "flight_date >= '2024-07-01'")
    )
    assert scored.on_time_chance.between(0, 1).all()
    is_on_time = scored.on_time_arr == 1
    auc = (
        scored.on_time_chance.rank()[is_on_time].mean() - (is_on_time.sum() + 1) / 2
    ) / (~is_on_time).sum()
    assert auc >= 0.64
    assert scored.on_time_chance.mean() == pytest.approx(is_on_time.mean(), abs=0.02)


def test_predicted_delays_beat_mean_delay_change_baseline(spark, medium_dir):
    scored = queries.arrival_delay_model(spark, medium_dir).toPandas()
    assert len(scored) == len(
        read_typed_flights(
            medium_dir, "flight_date >= '2024-07-01' AND dep_delay IS NOT NULL"
        )
    )
    assert scored.predicted_delay.notna().all()
    train = read_typed_flights(medium_dir, "flight_date < '2024-07-01'")
    baseline = scored.dep_delay + (train.arr_delay - train.dep_delay).mean()
    assert (scored.predicted_delay - scored.arr_delay).abs().mean() <= 0.95 * (
        baseline - scored.arr_delay
    ).abs().mean()


def test_forecast_beats_last_month_and_global_mean_baselines(spark, medium_dir):
    keys = ["op_carrier", "origin"]
    flights = (
        read_typed_flights(medium_dir)
        .dropna(subset=["fl_date", *keys])
        .eval("points = 60 * on_time_arr + 40 * on_time_dep")
    )
    train = flights[flights.fl_date < "2024-10-01"]
    holdout = flights[(flights.year == 2024) & (flights.month >= 10)]
    last_month = (
        train.groupby([*keys, "year", "month"]).points.mean().groupby(keys).last()
    )
    actual = holdout.groupby([*keys, "month"]).points.agg(["size", "mean"])
    result = queries.reliability_forecast(spark, medium_dir).toPandas()
    result = result.join(last_month, keys).join(actual, [*keys, "month"])
    assert len(result) == 3 * len(last_month)
    assert (result.actual_flights == result["size"].fillna(0)).all()
    np.testing.assert_allclose(result.actual_reliability, result["mean"])
    assert result.forecast_reliability.between(0, 100).all()

    def weighted_sse(forecast):
        return (
            result.actual_flights * (forecast - result.actual_reliability) ** 2
        ).sum()

    assert weighted_sse(result.forecast_reliability) < min(
        weighted_sse(result.points), weighted_sse(train.points.mean())
    )


@pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (queries.on_time_arrival_model, ["on_time_arr"]),
        (queries.arrival_delay_model, ["arr_delay"]),
        (queries.reliability_forecast, ["actual_reliability"]),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, awkward_dir, query, outcomes
):
    rows = pq.read_table(f"{awkward_dir}/flights.parquet").to_pylist()
    outcome_overrides = {"arr_delay": "500", "air_time": "7", "taxi_in": "70"}
    modified_rows = [
        row | outcome_overrides if (row["fl_date"] or "") >= "2024-10" else row
        for row in rows
    ]
    predictions = query(spark, awkward_dir).drop(*outcomes).toArrow()
    assert predictions.num_rows and not predictions.columns[-1].null_count
    assert_same_rows(
        query(spark, write_tables(tmp_path, flights=modified_rows)).drop(*outcomes),
        predictions,
        1e-6,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_flight(fl_date="2024-11-01")],
        [
            make_flight(),
            make_flight(),
            make_flight(fl_date="2024-11-01", origin="NEW", o_prcp=None),
        ],
    ],
    ids=["no flights", "nothing earlier", "all alike"],
)
@pytest.mark.parametrize(
    "query",
    [
        queries.on_time_arrival_model,
        queries.arrival_delay_model,
        queries.delay_attribution,
        queries.route_segments,
        queries.reliability_forecast,
    ],
)
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, query, rows):
    estimates = (
        query(spark, write_tables(tmp_path, flights=rows)).toPandas().iloc[:, -1]
    )
    assert np.isfinite(estimates.astype(float)).all()
