import math
from functools import partial

import numpy as np
import pytest

from runframe.fitting.fin import fit_fin, fit_shared_loss
from runframe.fitting.general import fit_model
from runframe.fitting.line import fit_line
from runframe.fitting.rod import fit_rod, two_zone_fin
from runframe.fitting.search import Interval
from runframe.jobs import JOBS
from runframe.plans.fits import (
    FIT_CASES,
    fin_fit,
    fit_any_parameters,
    fit_errors,
    linear_fit,
)
from runframe.schemas import RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Free, Settings
from tests import rod
from tests.support import make_trial_entry, make_df, collect_sorted, make_upload

RNG = np.random.default_rng(4)
NOISY_RUNS = [
    rod.temperatures(*RNG.uniform([100, -5, 10], [130, 50, 150]))
    + RNG.normal(0, 0.05, 5)
    for _ in range(12)
]
STANDARD_FIT = {
    "t_s": Free(95),
    "q_s": Free(0),
    "h_a": Free(0, 0, 200),
    "k": "k_mean",
    "h_w": 0,
}


def run_fit(spark, fit_func, runs, *args):
    profiles_df = make_df(
        spark, [rod.make_profile(*run) for run in enumerate(runs)], rod.PROFILE_SCHEMA
    )
    return fit_func(profiles_df, *args).orderBy("id").collect()


def test_search_finds_interior_minima_and_returns_exact_endpoints():
    interval = Interval(0.0, 10.0, 24)
    x = interval.nodes
    curves = np.stack(
        [np.cosh(x / 3 - 1), x, -x, x**2, 0 * x, np.cos(x) - x / 100], axis=1
    )
    interior_min, *endpoint_minima, global_min = interval.minimum(curves)
    assert interior_min == pytest.approx(3, abs=1e-9)
    assert endpoint_minima == [0.0, 10.0, 0.0, 0.0]
    assert global_min == pytest.approx(3 * math.pi + math.asin(0.01), abs=1e-9)


def test_fin_fit_matches_grid_search(spark):
    for row, means in zip(run_fit(spark, fit_fin, NOISY_RUNS), NOISY_RUNS, strict=True):
        h_a = rod.grid_search_shared_loss([means])
        expected = (*rod.fit_at_fixed_loss(h_a, means)[1:], h_a)
        assert (row.t_s, row.q_s, row.h_a) == pytest.approx(expected, abs=1e-4)


def test_fin_errors_match_finite_difference_estimates(spark):
    for row in run_fit(spark, fit_fin, NOISY_RUNS):
        params = np.array([row.t_s, row.q_s, row.h_a])
        jacobian = [
            (rod.temperatures(*(params + step)) - rod.temperatures(*(params - step)))
            / 2e-3
            for step in 1e-3 * np.eye(3)
        ]
        scaled = np.array(jacobian) / rod.SIGMA
        variances = np.diag(np.linalg.inv(rod.VALUES_PER_SENSOR * scaled @ scaled.T))
        expected = DEFAULT_SETTINGS.coverage_factor * np.sqrt(variances)
        assert [row.t_s_err, row.q_s_err, row.h_a_err] == pytest.approx(
            expected, rel=1e-6
        )


def test_fin_fit_handles_loss_bounds_and_missing_sensors(spark):
    exact = rod.temperatures(105, 20, 30)
    runs = [
        rod.temperatures(105, 20, 0) - 200 * rod.X**2,
        rod.temperatures(105, 20, 0),
        rod.temperatures(105, 20, 250),
        [exact[0], None, exact[2], None, exact[4]],
        [exact[0], None, None, None, exact[4]],
        [None] * 5,
    ]
    heat_gain, lossless, excess_loss, three_sensors, two_sensors, no_sensors = run_fit(
        spark, fit_fin, runs
    )
    assert heat_gain.h_a == lossless.h_a == 0.0 and heat_gain.h_a_err > 0
    assert (three_sensors.t_s, three_sensors.q_s, three_sensors.h_a) == pytest.approx(
        (105, 20, 30)
    )
    for failed in (excess_loss, two_sensors, no_sensors):
        assert {
            failed.t_s,
            failed.q_s,
            failed.h_a,
            failed.t_s_err,
            failed.ts_qs_corr,
        } == {None}


@pytest.mark.parametrize("runs", [NOISY_RUNS, [rod.temperatures(105, 20, 250)]])
def test_shared_loss_matches_grid_search(spark, runs):
    h_a = rod.grid_search_shared_loss(runs)
    for row, means in zip(
        run_fit(spark, fit_shared_loss, runs, "trial_id"), runs, strict=True
    ):
        expected = (len(runs), *rod.fit_at_fixed_loss(h_a, means)[1:], h_a)
        assert (row.n_runs, row.t_s, row.q_s, row.h_a) == pytest.approx(
            expected, abs=1e-4
        )


def test_linear_fit_matches_numpy_and_requires_two_sensors(spark):
    all_sensors, one_sensor = run_fit(
        spark, fit_line, [NOISY_RUNS[0], [100.0, None, None, None, None]]
    )
    expected = np.polyfit(rod.X, NOISY_RUNS[0], 1, w=1 / rod.SIGMA)
    assert [all_sensors.slope, all_sensors.intercept] == pytest.approx(expected)
    assert one_sensor.slope is None and one_sensor.intercept_se is None


def test_general_fit_matches_standard_fit_and_errors(spark):
    general_fits = run_fit(spark, fit_model, NOISY_RUNS, two_zone_fin(), STANDARD_FIT)
    for row, expected in zip(
        general_fits, run_fit(spark, fit_fin, NOISY_RUNS), strict=True
    ):
        for name in ("t_s", "q_s", "h_a", "t_s_err", "q_s_err", "h_a_err"):
            assert row[name] == pytest.approx(expected[name], abs=1e-3)
        assert (row.k, row.k_err, row.h_w, row.h_w_err) == (rod.K, 0, 0, 0)


def test_general_fit_recovers_wetted_zone_loss_and_negative_air_loss(spark):
    model = two_zone_fin()
    means = model(rod.X, t_s=130.0, q_s=20.0, k=rod.K, h_a=-8.0, h_w=900.0)
    params = STANDARD_FIT | {"h_a": Free(0), "h_w": Free(0)}
    (row,) = run_fit(spark, fit_model, [means], model, params)
    assert (row.t_s, row.q_s, row.h_a, row.h_w) == pytest.approx(
        (130, 20, -8, 900), rel=1e-3
    )


def test_general_fit_accepts_custom_model_and_respects_bounds(spark):
    runs = [100 + 50 * rod.X, 100 + 500 * rod.X, [100.0, None, None, None, None]]
    params = {"level": Free(0), "slope": Free(0, high=80)}
    within_bounds, at_bound, one_sensor = run_fit(
        spark, fit_model, runs, lambda x, level, slope: level + slope * x, params
    )
    assert (within_bounds.level, within_bounds.slope) == pytest.approx((100, 50))
    assert at_bound.slope == 80
    assert at_bound.level == pytest.approx(
        np.average(runs[1] - 80 * rod.X, weights=rod.SIGMA**-2)
    )
    assert one_sensor.level is None and one_sensor.chi_squared is None


def test_non_identifiable_parameters_have_infinite_errors(spark):
    params = STANDARD_FIT | {"k": Free(400, 350, 450)}
    (row,) = run_fit(spark, fit_model, NOISY_RUNS[:1], two_zone_fin(), params)
    assert row.k_err == row.q_s_err == math.inf and math.isfinite(row.t_s_err)


def test_fit_without_free_parameters_raises(spark):
    with pytest.raises(ValueError, match="free parameter"):
        run_fit(spark, fit_model, NOISY_RUNS, two_zone_fin(), {"t_s": 100})


def test_both_solvers_fail_on_the_same_runs(spark, sample_dir):
    standard_df = fin_fit(spark, sample_dir)
    assert collect_sorted(
        fin_fit(spark, sample_dir, Settings(fit={"h_w": 0.0}))
    ) == collect_sorted(standard_df)
    general_df = fit_any_parameters(spark, sample_dir, Settings(fit={"h_w": 1e-9}))
    failed_keys = collect_sorted(
        standard_df.where("t_s is null and n_sensors >= 3"), *RUN_KEY_COLUMNS
    )
    assert (
        failed_keys
        == collect_sorted(
            general_df.where("t_s is null and at_bound and h_w > 0"), *RUN_KEY_COLUMNS
        )
        != []
    )
    assert (
        general_df.where("t_s is null").count()
        == standard_df.where("t_s is null").count()
    )


def test_fit_with_wetted_zone_loss_matches_numerical_integration(spark):
    settings = Settings(fit=FIT_CASES["wet_loss"])
    model = partial(rod.stepped_temperatures, h_w=settings.fit["h_w"])
    runs = NOISY_RUNS[:4]
    for row, means in zip(run_fit(spark, fit_rod, runs, settings), runs, strict=True):
        h_a = rod.grid_search_shared_loss([means], model)
        expected = (*rod.fit_at_fixed_loss(h_a, means, model)[1:], h_a)
        assert (row.t_s, row.q_s, row.h_a) == pytest.approx(expected, abs=1e-3)
        assert abs(row.t_s - rod.fit_at_fixed_loss(h_a, means)[1]) > 1


def test_free_conductivity_increases_flux_error_and_preserves_surface_temperature(
    spark, sample_dir
):
    standard_df = fin_fit(spark, sample_dir).join(
        fit_errors(spark, sample_dir), list(RUN_KEY_COLUMNS)
    )
    fixed_k = standard_df.toPandas().set_index(list(RUN_KEY_COLUMNS)).dropna()
    free_k_df = fit_any_parameters(spark, sample_dir).where("fit_case = 'free_k'")
    free_k = free_k_df.toPandas().set_index(list(RUN_KEY_COLUMNS)).loc[fixed_k.index]
    np.testing.assert_allclose(free_k.t_s, fixed_k.t_s, atol=0.01)
    expected_error = np.hypot(fixed_k.q_s_err, fixed_k.q_s * free_k.k_err / free_k.k)
    np.testing.assert_allclose(free_k.q_s_err, expected_error, rtol=1e-3)


@pytest.mark.parametrize(
    "name", ["fin_fit", "tail_length_sweep", "sensor_dropout_fits", "compare_row_fits"]
)
def test_fit_parameter_overrides_are_applied(spark, data_folder, name):
    log_row = {"session_id": 1, **make_upload(1)}
    data_dir = data_folder(
        trials=[make_trial_entry(1)],
        run_records=[make_upload(1)],
        control_log=[log_row],
    )
    df = JOBS[name](spark, data_dir, Settings(fit={"t_s": 105.0, "h_a": 0.0}))
    assert set(collect_sorted(df, "t_s" if "t_s" in df.columns else "t_s_fitted")) == {
        (105.0,)
    }


@pytest.mark.parametrize(
    "name", ["fit_errors", "linear_fit", "trial_shared_loss_fit", "sensor_bias"]
)
def test_fit_parameter_overrides_are_rejected_when_unsupported(spark, sample_dir, name):
    with pytest.raises(ValueError, match="has its own parameters"):
        JOBS[name](spark, sample_dir, Settings(fit={"h_w": 500.0}))


def test_custom_rod_model_is_applied_to_every_run(spark, sample_dir):
    def linear_model(x, t_s, q_s, k, **_):
        return t_s + 1e4 * q_s / k * x

    lossless_settings = Settings(fit={"h_a": 0.0})
    custom_fits = fit_any_parameters(
        spark, sample_dir, lossless_settings, linear_model
    ).toPandas()
    merged = custom_fits.merge(
        linear_fit(spark, sample_dir).toPandas(), on=["trial_id", "run_start"]
    )
    for name in ("t_s", "q_s", "t_s_err", "q_s_err"):
        np.testing.assert_allclose(merged[f"{name}_x"], merged[f"{name}_y"], atol=1e-5)
