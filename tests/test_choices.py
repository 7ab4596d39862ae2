"""Jobs that follow a caller's catalogue, free parameters, aggregates and published results."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import max_by
from runframe.operators.checks import ValidationError
from runframe.plans.archive import Archive
from runframe.plans.cases import free_parameter_metrics
from runframe.plans.control import fit_checkpoints
from runframe.plans.fits import linear_fit
from runframe.plans.overview import summarise_trials
from runframe.plans.results import REJECTION_SCHEMA, run_results
from runframe.schemas import RESULT_SCHEMA, ROD_SENSORS
from runframe.settings import Rod, Settings
from runframe.sources.trials import Apparatus
from tests import rod
from tests.support import START, make_trial_entry, make_df, collect_sorted, make_upload

HOURS = [START + timedelta(hours=hour) for hour in range(5)]


def test_checkpoint_errors_are_estimated_from_row_residuals(spark, sample_dir):
    apparatus = Apparatus.read(spark, sample_dir)
    x = np.array([apparatus.bare_rod_positions("R")[sensor] for sensor in ROD_SENSORS])
    measured = rod.temperatures(105, 20, 30, x) + [0.1, -0.2, 0.1, 0.05, -0.1]
    values = dict(zip(ROD_SENSORS, measured, strict=True), session_id=1)
    log_df = make_df(
        spark,
        [{"logged_at": timestamp, **values} for timestamp in HOURS],
        "control_log",
    )
    settings = Settings(rod=Rod(default_conductivity=rod.K))

    for start_idx, quantile in [(0, 4.3026527297), (1, 12.7062047362), (2, None)]:
        sensor_range = (ROD_SENSORS[start_idx], "t_5")
        rows = fit_checkpoints(
            log_df.union(log_df), apparatus, settings, None, (1, -2), sensor_range
        ).collect()
        assert sorted((r.row_no, r.n_points) for r in rows) == [
            (1, 5 - start_idx),
            (3, 5 - start_idx),
        ]
        params = np.array([rows[0].t_s, rows[0].q_s, rows[0].h_a])
        errors = [rows[0].t_s_err, rows[0].q_s_err, rows[0].h_a_err]
        if quantile is None:
            assert errors == [None] * 3 and np.isfinite(params).all()
            continue
        predicted = rod.temperatures(*params, x)
        jacobian = np.array(
            [
                rod.temperatures(*params + step, x) - predicted
                for step in 1e-4 * np.eye(3)
            ]
        )
        jacobian = jacobian[:, start_idx:] / 1e-4
        residuals = (measured - predicted)[start_idx:]
        covariance = (
            np.linalg.inv(jacobian @ jacobian.T)
            * (residuals @ residuals)
            / (2 - start_idx)
        )
        assert errors == pytest.approx(
            quantile * np.sqrt(np.diag(covariance)), rel=1e-4
        )


def test_trial_summary_defaults_to_first_values_and_accepts_custom_aggregations(spark):
    def make_result(hour: int, q_s: float | None, **values) -> dict:
        fit = {"t_s": q_s and 110.0, "q_s": q_s, "dt": q_s and float(hour)}
        return {
            "trial_id": 1,
            "run_start": HOURS[hour],
            "t_w": 96.0 + hour,
            **fit,
            **values,
        }

    rows = [
        make_result(0, None),
        make_result(1, 9.0, specimen="B3"),
        make_result(2, 9.0),
        make_result(3, 4.0),
    ]
    rejected = [(1, HOURS[4], "water_mismatch"), (2, HOURS[0], "unknown_trial")]
    results_df = make_df(spark, rows, RESULT_SCHEMA)
    rejections_df = make_df(
        spark,
        [dict(zip(REJECTION_SCHEMA, r, strict=False)) for r in rejected],
        REJECTION_SCHEMA,
    )
    summary_df = summarise_trials(results_df, rejections_df).drop(
        "surface", "rod", "coupon", "joint"
    )
    assert collect_sorted(summary_df) == [
        (1, None, 4, 1, 1, HOURS[0], HOURS[4], None, 97.5, HOURS[1], 9, 1),
        (2, None, 0, 1, 0, HOURS[0], HOURS[0], "unknown_trial", None, None, None, None),
    ]
    aggregations = {"t_w": max_by, "q_s": "sum"}
    custom_df = summarise_trials(
        results_df, rejections_df, aggregations, peak=lambda trial: trial.tail(1)
    )
    assert collect_sorted(
        custom_df.where("trial_id = 1"), "t_w", "q_s", "peak_q_s"
    ) == [(99, 22, 4)]


def test_publish_manifest_fails_when_archive_is_missing_a_record(spark, tmp_path):
    uploads_df = make_df(
        spark, [make_upload(1), make_upload(1), make_upload(2)], "run_records"
    )
    archive = Archive(spark, str(tmp_path))
    archive.replace(uploads_df.where("line_no = 1"))
    with pytest.raises(ValidationError, match="accounted_for"):
        archive.publish_manifest(uploads_df)
