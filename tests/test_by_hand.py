"""Test jobs against hand-computed values: ties, inclusive bounds, single rows, missing values.

All rows, files and publications here are synthetic.
"""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from runframe.jobs import JOBS
from runframe.plans.boiling import compute_energy_balance, build_setup_history
from runframe.schemas import RESULT_SCHEMA, ROD_SENSORS
from runframe.sources.trials import valid_trials
from tests import rod
from tests.support import START, make_trial_entry, make_df, collect_sorted, make_upload

NAN = float("nan")
RUN_FILE = "2024-03-01T09-00-00.csv"
# Sensor positions match `tests.rod`, and the material has constant conductivity.
SIMPLE_APPARATUS = {
    "rod_sensors": [
        {"rod": "R", "sensor": sensor, "pos_in": x / 0.0254}
        for sensor, x in zip(ROD_SENSORS, rod.X, strict=True)
    ],
    "conductivity": [
        {"material": "copper", "kelvin": kelvin, "k": rod.K} for kelvin in (0, 999)
    ],
    "trials": [make_trial_entry(1, plot=True), make_trial_entry(2, plot=True)],
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_rod_readings(temperatures: np.ndarray) -> dict:
    return dict(zip(ROD_SENSORS, temperatures, strict=True))


def make_log_row(seconds: float, session_id: int = 1, **values) -> dict:
    return {"session_id": session_id, "logged_at": timestamp_at(seconds), **values}


def result(trial_id: int, seconds: float = 0, **values) -> dict:
    return {
        "trial_id": trial_id,
        "run_start": timestamp_at(seconds),
        "good": True,
        "t_s": 110.0,
        **values,
    }


def make_paper_files(paper_name: str, **curves: list[tuple]) -> list[dict]:
    datasets = [
        {"name": name, "data": [{"value": xy} for xy in curves[name]]}
        for name in curves
    ]
    project = json.dumps({"datasetColl": datasets})
    files = {"paper.toml": "", "f/fig.toml": "", "f/wpd_project.json": project}
    return [
        {"file_path": f"{paper_name}/{path}", "file_content": files[path]}
        for path in files
    ]


def assert_rows(df, columns: str, expected: list[tuple]) -> None:
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-4) if type(value) in (int, float) else value

    assert collect_sorted(df, *columns.split()) == [
        tuple(map(approx_if_numeric, row)) for row in expected
    ]


@pytest.fixture
def job(spark, data_folder):
    return lambda name, **tables: JOBS[name](
        spark, data_folder(**SIMPLE_APPARATUS | tables)
    )


def test_compare_row_fits(job):
    linear_readings = make_rod_readings(105 + 250 * rod.X)
    log = [
        make_log_row(2, **linear_readings),
        make_log_row(2, **linear_readings),
        make_log_row(1, t_1=120.0, t_2=NAN, t_5=110.0),
    ]
    expected = [(0, None, None), (1, 105, 250 * 400 / 10_000)]
    assert_rows(
        job("compare_row_fits", control_log=log),
        "row_no t_s_fitted q_s_fitted",
        expected,
    )


def test_control_checkpoints(job):
    log = [
        *(make_log_row(n, t_1=float(n)) for n in range(2002)),
        make_log_row(0, 2, t_1=NAN),
    ]
    df = job("control_checkpoints", control_log=log).where("sensor = 't_1'")
    expected_ramp = [(1, 0, 0, 1000.5), (1, 2000, 2000, 2000.5), (1, 2001, 2001, 2001)]
    assert_rows(
        df,
        "session_id row_no temperature mean_onward",
        [*expected_ramp, (2, 0, None, None)],
    )


def test_setpoint_tracking(job):
    pairs = [
        (100, 100),
        (100, 102),
        (NAN, 50),
        (100, 100.5),
        (100, 99.5),
        (110, 113),
        (100, 100),
    ]
    log = [
        make_log_row(1.5 * n, setpoint=setpoint, t_s_logged=actual)
        for n, (setpoint, actual) in enumerate(pairs)
    ]
    assert_rows(
        job("setpoint_tracking", control_log=log),
        "hold_no n_rows rms_error lowest highest settle_seconds",
        [
            (1, 4, math.sqrt(4.5 / 4), 99.5, 102, 4.5),
            (2, 1, 3, 113, 113, None),
            (3, 1, 0, 100, 100, 0),
        ],
    )


def test_despike_runs(job):
    values = [99, 10, 10, 15, 10, 10, 15.5, 10, 10, 99, NAN, 10, 10]
    df = job(
        "despike_runs",
        run_records=[make_upload(3 * n, t_0=t) for n, t in enumerate(values)],
    )
    cleaned = [99, 10, 10, 15, 10, 10, 10, 10, 10, 99, None, 10, 10]
    expected = [(3 * n, t, int(n == 6)) for n, t in enumerate(cleaned)]
    assert_rows(df, "line_no t_0 n_replaced", expected)


def test_sensor_outages(job):
    pressures = {1: None, 2: 12, 5: 15.01, 20_000: NAN, 20_001: 15, 20_002: -999}
    assert_rows(
        job(
            "sensor_outages",
            run_records=[make_upload(n, pressure=p) for n, p in pressures.items()],
        ),
        "first_line last_line n_records n_missing held_value recovered",
        [
            (1, 1, 1, 1, None, True),
            (5, 20_000, 2, 1, 12, True),
            (20_002, 20_002, 1, 0, 15, False),
        ],
    )


def test_logging_health(job):
    times = enumerate([0, 2.5, 2.5, 1.5, 11.5])
    records = [
        make_upload(n, logged_at=timestamp_at(time), received_at=timestamp_at(3601.5))
        for n, time in times
    ]
    uploads = [
        *records,
        records[0],
        make_upload(1, 2),
        make_upload(1, 3, logged_at=None),
    ]
    assert_rows(
        job("logging_health", run_records=uploads),
        "trial_id n_raw n_repeats n_records n_late n_stuck n_backward median_step max_step",
        [
            (1, 6, 1, 5, 1, 1, 1, 1.25, 10),
            (2, 1, 0, 1, 0, 0, 0, None, None),
            (3, 1, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_steady_state_check(job):
    records = [
        make_upload(
            60 * n, t_0=100 + n / 8, t_1=100 - n / 4, t_2=None, t_3=NAN if n else 5.0
        )
        for n in range(3)
    ]
    assert_rows(
        job("steady_state_check", run_records=records).where("sensor <= 't_3'"),
        "sensor n_values drift swing steady",
        [
            ("t_0", 3, 0.125, 0.25, True),
            ("t_1", 3, -0.25, 0.5, False),
            ("t_2", 0, None, None, None),
            ("t_3", 1, None, 0, None),
        ],
    )


def test_tail_confidence(job):
    records = [
        make_upload(1, volts=1, amps=None, t_1=7),
        make_upload(2, volts=3, amps=NAN, t_1=None),
    ]
    df = job("tail_confidence", run_records=records)
    assert_rows(
        df.where("quantity in ('amps', 't_1', 't_5', 'volts')"),
        "quantity n_values mean_value sem half_width instrument_half_width",
        [
            ("amps", 0, None, None, None, None),
            ("t_1", 1, 7, None, None, 1.658915),
            ("t_5", 2, 117, 0, 0, 0.754052),
            ("volts", 2, 2, 1, 2.262157, None),
        ],
    )


def test_plot_downsample(job):
    records = [
        make_upload(n, t_5=t) for n, t in enumerate([NAN, 7, 3, 7, *[5] * 30])
    ] + [make_upload(4, 2)]
    df = job("plot_downsample", run_records=records)
    assert df.count() == 17
    assert_rows(
        df.where("slice_no < 2"),
        "trial_id slice_no n_values first_line last_line low_line high_line",
        [(1, 0, 3, 1, 3, 2, 1), (1, 1, 2, 4, 5, 4, 4), (2, 0, 1, 4, 4, 4, 4)],
    )


def test_tail_length_sweep(job):
    records = [
        make_upload(n, **make_rod_readings(rod.temperatures(100 + n, 20, 0)))
        for n in range(11)
    ]
    assert_rows(
        job("tail_length_sweep", run_records=records),
        "tail_length n_records t_s q_s t_5_err",
        [
            (5, 5, 108, 20, 1.149599),
            (9, 9, 106, 20, 0.754052),
            (20, 11, 105, 20, 0.466436),
        ],
    )


def test_sensor_dropout_fits(job):
    biased_readings = make_rod_readings(rod.temperatures(105, 20, 30) + [0, 0, 4, 0, 0])
    records = [
        make_upload(1, **biased_readings),
        make_upload(2, **biased_readings | {"t_1": None}),
        make_upload(1, 2, t_2=NAN),
    ]
    df = job("sensor_dropout_fits", run_records=records)
    assert_rows(df, "n_points", [(7,)] * 4 + [(8,)])
    assert_rows(
        df.where("abs(t_s - 105) < 0.01"), "left_out t_s q_s", [("t_3", 105, 20)]
    )


def test_sensor_bias(job):
    # A concave profile is fitted with zero lateral heat loss, which reduces to a linear fit.
    means = rod.temperatures(105, 20, 0) + [0, 0, 6, 0, 0]
    residuals = means - np.polyval(np.polyfit(rod.X, means, 1, w=1 / rod.SIGMA), rod.X)
    records = [
        make_upload(2 + offset, **make_rod_readings(means + offset))
        for offset in (-1, 1)
    ]
    df = job(
        "sensor_bias", run_records=[*records, make_upload(1, 2, t_2=None, t_3=None)]
    )
    expected = [
        (sensor, 1, 2, float(bias), math.hypot(bias, 1), sensor == "t_3")
        for sensor, bias in make_rod_readings(residuals).items()
    ]
    assert_rows(df, "sensor n_runs n_points bias rms suspect", expected)


def test_setup_repeatability(spark):
    points = {
        1: [(10, 7), (20, 9)],
        2: [(5, 2), (5, 99), (15, 4)],
        3: [(4, 1), (10, 2)],
    }
    rows = [
        result(t, n, q_s=q, dt=dt)
        for t in points
        for n, (q, dt) in enumerate(points[t])
    ]
    entries_df = make_df(
        spark,
        [
            make_trial_entry(1, trial_date=date(2024, 3, 4)),
            make_trial_entry(2),
            make_trial_entry(3),
        ],
        "trials",
    )
    assert_rows(
        build_setup_history(
            make_df(spark, rows, RESULT_SCHEMA), valid_trials(entries_df)
        ),
        "trial_id use_no dt_at_10 previous_dt days_since setup_median",
        [(1, 2, 7, 3, 3, 5), (2, 1, 3, None, None, 5)],
    )


def test_energy_balance(spark):
    flux_per_watt = 1 / (math.pi * 0.47625**2)
    rows = [
        result(1, volts=5, amps=2, q_s=6 * flux_per_watt, t_0=125),
        result(1, volts=5, amps=4, q_s=21 * flux_per_watt, t_0=225),
        result(1, volts=0, amps=4, q_s=flux_per_watt, t_0=50),
        result(2, volts=1, amps=1, q_s=-flux_per_watt, t_0=25),
    ]
    assert_rows(
        compute_energy_balance(make_df(spark, rows, RESULT_SCHEMA)),
        "trial_id n_runs input_w output_w efficiency leak n_impossible",
        [(1, 2, 15, 13.5, 0.9, (400 - 200) / 50_000, 1), (2, 1, 1, -1, -1, None, 1)],
    )


def test_trial_coverage(job):
    entries = [
        make_trial_entry(1),
        make_trial_entry(1, entry_id=9, trial_date=date(2024, 3, 2)),
        make_trial_entry(2),
    ]
    records = [
        make_upload(1),
        make_upload(1, 1, timestamp_at(86_400)),
        make_upload(1, 2, logged_at=None),
    ]
    file_names = [(1, RUN_FILE), (2, RUN_FILE + ".bak"), (3, RUN_FILE)]
    files = [
        {"trial_id": trial_id, "file_name": name, "file_content": ""}
        for trial_id, name in file_names
    ]
    assert_rows(
        job("trial_coverage", trials=entries, run_records=records, run_files=files),
        "trial_id status n_entries n_logged_runs n_filed_runs n_off_date",
        [
            (1, "ok", 2, 2, 1, 1),
            (2, "no_runs", 1, 0, 0, 0),
            (3, "unknown", 0, 0, 1, None),
        ],
    )


def test_run_file_audit(job):
    content = f"time,V (V),V (V),x\n{START},1,OVER,y\n\nno time,OVER\n{START},NaN\n"
    file_specs = [(RUN_FILE, content), (RUN_FILE, ""), ("notes.txt", content)]
    files = [
        {"trial_id": n, "file_name": f[0], "file_content": f[1]}
        for n, f in enumerate(file_specs)
    ]
    missing_columns = "amps,t_0,t_1,t_2,t_3,t_4,t_5,t_w1,t_w2,t_w3,pressure"
    assert_rows(
        job("run_file_audit", run_files=files),
        "trial_id status n_lines n_records n_junk absent n_ignored",
        [
            (0, "ok", 4, 1, 1, missing_columns, 2),
            (1, "no_records", 0, 0, 0, f"volts,{missing_columns}", 0),
            (2, "stray", None, None, None, None, None),
        ],
    )


def test_header_unit_audit(job):
    headers = ["\ufeffV (V),V (V),v (V),,a (b) (c)\r\n1", "V (V),V (mV)"]
    files = [
        {"trial_id": n, "file_name": RUN_FILE, "file_content": headers[n]}
        for n in (0, 1)
    ]
    assert_rows(
        job("header_unit_audit", run_files=files),
        "header source_name unit quantity verdict n_files",
        [
            ("V (V)", "V", "V", "volts", "known", 2),
            ("V (mV)", "V", "mV", "volts", "wrong_unit", 1),
            ("a (b) (c)", "a (b)", "c", None, "unknown", 1),
            ("v (V)", "v", "V", "volts", "wrong_case", 1),
        ],
    )


def test_water_sensor_offsets(job):
    # Steam tables give a saturation temperature of 372.755919 K at 0.1 MPa (14.503774 psi).
    pairs = enumerate([(100, 101), (101, 101.01)])
    records = [
        make_upload(n, pressure=14.503774, t_w1=a, t_w2=b, t_w3=NAN)
        for n, (a, b) in pairs
    ]
    assert_rows(
        job(
            "water_sensor_offsets",
            run_records=[*records, make_upload(9, pressure=-999)],
        ),
        "sensor n_values mean_offset sd_offset",
        [
            ("t_w1", 2, 0.894081, math.sqrt(0.5)),
            ("t_w2", 1, 1.394081, None),
            ("t_w3", 0, None, None),
        ],
    )


def test_stream_window_health(job):
    valid = make_upload(299, t_w1=95, t_w2=101, t_w3=98, pressure=15, t_0=150)
    invalid = make_upload(300, t_w1=100, t_w2=-999, t_w3=NAN, pressure=None, t_0=None)
    assert_rows(
        job("stream_window_health", run_records=[valid, invalid, invalid]),
        "window_start n_records n_bad mean_water mean_pressure max_t_0",
        [
            (timestamp_at(-300), 1, 0, 98, 15, 150),
            (timestamp_at(0), 2, 1, 98.5, 15, 150),
            (timestamp_at(300), 1, 1, 100, None, None),
        ],
    )


def test_stream_surface_estimates(job):
    two_sensors = dict.fromkeys(ROD_SENSORS) | {"t_1": 104, "t_5": 104}
    records = [
        make_upload(1, **make_rod_readings(120 + 90 * rod.X)),
        make_upload(9000, **two_sensors),
        make_upload(9000, **two_sensors),
    ]
    records += [
        make_upload(9001, **two_sensors | {"t_5": NAN}),
        make_upload(1, trial_id=3),
    ]
    assert_rows(
        job("stream_surface_estimates", run_records=records),
        "trial_id n_estimates latest_line latest_t_s peak_t_s",
        [(1, 2, 9000, 104, 120)],
    )
