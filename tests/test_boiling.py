from datetime import timedelta

import numpy as np
import pytest

from runframe.functions.physics import nucleate_superheat
from runframe.plans.boiling import compute_hysteresis, decompose_superheat
from runframe.schemas import RESULT_SCHEMA
from tests.support import START, make_df, collect_sorted


def make_curve_results(trial_id: int, *points: tuple[float, float]) -> list[dict]:
    """Build a good, fitted result row for each (flux, superheat) point, one hour apart."""
    base_row = {"trial_id": trial_id, "good": True, "t_s": 110.0}
    return [
        {
            **base_row,
            "run_start": START + timedelta(hours=hour),
            "q_s": flux,
            "dt": superheat,
        }
        for hour, (flux, superheat) in enumerate(points)
    ]


def test_nucleate_superheat_matches_textbook_value_for_polished_copper(spark):
    (superheat,) = spark.sql(f"select {nucleate_superheat('83.6d', '0.0128d')}").first()
    assert superheat == pytest.approx(18, abs=0.05)


def test_hysteresis_is_computed_only_within_rising_branch_range(spark):
    loop_rows = make_curve_results(
        1, (10, 5), (20, 9), (40, 13), (30, 10), (20, 7), (5, 2)
    )
    hysteresis_df = compute_hysteresis(
        make_df(spark, loop_rows + make_curve_results(2, (1, 1), (2, 2)), RESULT_SCHEMA)
    )
    assert collect_sorted(hysteresis_df, "q_s", "rising_dt", "hysteresis") == [
        (5, None, None),
        (20, 9, -2),
        (30, 11, -1),
    ]


def test_decompose_superheat_recovers_surface_and_joint_terms(spark):
    rows = (
        make_curve_results(1, (2, 0), (9, 0), (40, 0), (-1, 0))
        + make_curve_results(2, *[(5, 0)] * 3)
        + make_curve_results(3, (5, 0))
    )
    superheat_expr = f"{nucleate_superheat('q_s', '0.013d')} + 0.25d * q_s as dt"
    results_df = (
        make_df(spark, rows, RESULT_SCHEMA).drop("dt").selectExpr("*", superheat_expr)
    )
    varying_flux, constant_flux, single_run = collect_sorted(
        decompose_superheat(results_df)
    )
    assert (
        varying_flux[:4] == pytest.approx((1, 3, 0.013, 0.25))
        and varying_flux[4] < 1e-5
    )
    assert (constant_flux, single_run) == (
        (2, 3, None, None, None),
        (3, 1, None, None, None),
    )


def test_decompose_superheat_finds_best_non_negative_fit_for_noisy_curves(spark):
    rng = np.random.default_rng(5)
    flux = np.array([2.0, 5, 11, 23, 40])
    noisy_curves = [
        scale * flux**0.5 + rng.normal(0, 3, 5) for scale in np.linspace(-1, 3, 40)
    ]
    rows = [
        row
        for n, dt in enumerate(noisy_curves)
        for row in make_curve_results(n, *zip(flux, dt, strict=True))
    ]
    boiling_basis = spark.sql(f"select {nucleate_superheat('1d')}").first()[
        0
    ] * np.cbrt(flux)
    steps = np.linspace(0, 1, 201)[:, None]
    grid = 0.03 * steps[:, None] * boiling_basis + steps * flux
    fits = collect_sorted(decompose_superheat(make_df(spark, rows, RESULT_SCHEMA)))
    for (*_, surface, joint, rms), dt in zip(fits, noisy_curves, strict=True):
        assert min(surface, joint) >= 0
        assert rms**2 == pytest.approx(
            np.mean((dt - surface * boiling_basis - joint * flux) ** 2)
        )
        assert rms**2 <= ((grid - dt) ** 2).mean(axis=2).min() + 1e-9
    assert len({(surface > 0, joint > 0) for *_, surface, joint, _ in fits}) == 4
