"""Data quality diagnostics for loggers and sensors: outages, clock faults, drift and spikes."""

from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from runframe.functions.missing import nullify_out_of_range
from runframe.functions.times import is_late_arrival, seconds_between
from runframe.operators.grouped import apply_per_run
from runframe.operators.quantiles import exact_quantiles
from runframe.operators.reshape import unpivot_columns
from runframe.operators.series import (
    RUN_LINES,
    last_before,
    group_aggregate,
    with_window_aggregates,
)
from runframe.schemas import (
    BATH_SENSORS,
    METAL_SENSORS,
    RUN_KEY_COLUMNS,
    RUN_KEY_SCHEMA,
    double_fields,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.records import read_uploads, records, load_tails

STEADY_KELVIN_PER_MINUTE = 0.2
SPIKE_REACH, SPIKE_KELVIN = 2, 5.0
DESPIKED_SCHEMA = {
    **RUN_KEY_SCHEMA,
    "line_no": "bigint",
    **double_fields(*METAL_SENSORS),
    "n_replaced": "int",
}


def find_outages(
    uploads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per sequence of consecutive missing or out-of-range values of a bath sensor.

    Invalid records are grouped into outages by the last valid record that precedes them.
    """
    valid_columns = {}
    window_aggs = {"end_line": group_aggregate("max", col("line_no"))}
    for name, bounds in settings.allowed_ranges.items():
        valid_columns[f"good_{name}"] = nullify_out_of_range(name, *bounds)
        window_aggs[f"held_{name}"] = last_before(col(f"good_{name}"))
        window_aggs[f"after_{name}"] = last_before(
            expr(f"if(good_{name} is null, null, line_no)")
        )
    rows = records(uploads, ("logged_at", *BATH_SENSORS)).withColumns(valid_columns)
    unpivot_expr = unpivot_columns(
        BATH_SENSORS,
        "sensor",
        value="{0}",
        good="good_{0}",
        held="held_{0}",
        after="after_{0}",
    )
    return (
        with_window_aggregates(rows, RUN_LINES, **window_aggs)
        .select(*RUN_KEY_COLUMNS, "line_no", "logged_at", "end_line", unpivot_expr)
        .where("good is null")
        .groupBy(*RUN_KEY_COLUMNS, "sensor", "after")
        .agg(
            expr("min(line_no) as first_line"),
            expr("max(line_no) as last_line"),
            expr("min_by(logged_at, line_no) as began_at"),
            expr("max_by(logged_at, line_no) as ended_at"),
            expr("count(*) as n_records"),
            expr("count_if(value is null) as n_missing"),
            expr("max(held) as held_value"),
            expr("max(line_no) < max(end_line) as recovered"),
        )
        .drop("after")
    )


def summarise_upload_health(uploads: DataFrame) -> DataFrame:
    """Return duplicate, record and late-arrival counts and time step statistics per uploaded run."""
    block_counts = (
        RUN_LINES.cut(uploads)
        .groupBy(*RUN_LINES.block)
        .agg(expr("count(*) as n_raw"), expr("size(collect_set(line_no)) as n_lines"))
    )
    raw_counts = block_counts.groupBy(*RUN_KEY_COLUMNS).agg(
        expr("sum(n_raw) as n_raw"), expr("sum(n_raw - n_lines) as n_repeats")
    )
    rows = records(uploads.withColumn("late", is_late_arrival()), ("logged_at", "late"))
    time_steps = with_window_aggregates(
        rows, RUN_LINES, previous_at=last_before(col("logged_at"))
    ).select(
        *RUN_KEY_COLUMNS,
        "late",
        seconds_between("previous_at", "logged_at").alias("step"),
    )
    count_exprs = {
        "n_records": "count(*)",
        "n_late": "count_if(late)",
        "n_stuck": "count_if(step = 0)",
        "n_backward": "count_if(step < 0)",
    }
    clock_stats = exact_quantiles(
        materialise(time_steps, "clock-steps"),
        RUN_KEY_COLUMNS,
        {"middle": "step"},
        [0.5],
        F.max("step").alias("max_step"),
        *(expr(f"{sql} as {name}") for name, sql in count_exprs.items()),
    )
    runs = raw_counts.join(clock_stats, list(RUN_KEY_COLUMNS), "left").fillna(
        0, list(count_exprs)
    )
    return runs.selectExpr(
        *raw_counts.columns, *count_exprs, "middle[0] as median_step", "max_step"
    )


def compute_tail_drift(
    tail_records: DataFrame, max_drift: float = STEADY_KELVIN_PER_MINUTE
) -> DataFrame:
    """Return the drift (K/min), value range and steady-state flag per run and metal sensor."""
    with_start = tail_records.withColumn(
        "began_at", F.min("logged_at").over(Window.partitionBy(*RUN_KEY_COLUMNS))
    )
    readings = with_start.select(
        *RUN_KEY_COLUMNS,
        (seconds_between("began_at", "logged_at") / 60).alias("minutes"),
        unpivot_columns(METAL_SENSORS, "sensor", value="{0}"),
    )
    n_timestamps = "count(distinct if(value is null, null, minutes))"
    drifts = readings.groupBy(*RUN_KEY_COLUMNS, "sensor").agg(
        expr("count(value) as n_values"),
        expr(f"if({n_timestamps} >= 3, regr_slope(value, minutes), null) as drift"),
        expr("max(value) - min(value) as swing"),
    )
    return drifts.withColumn("steady", F.abs("drift") <= max_drift)


def remove_spikes(run: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Replace outliers with the centred five-point rolling median."""
    values = np.array([run[sensor] for sensor in METAL_SENSORS])
    padding = np.full((len(values), SPIKE_REACH), np.nan)
    padded = np.hstack([padding, values, padding])
    windows = np.sort(sliding_window_view(padded, 2 * SPIKE_REACH + 1, axis=1))
    # NaN sorts last, so a sorted window ends in NaN if it has a missing value or extends past the run.
    medians = windows[..., SPIKE_REACH]
    is_complete = ~np.isnan(windows[..., -1])
    is_spike = is_complete & (np.abs(values - medians) > SPIKE_KELVIN)
    cleaned = dict(zip(METAL_SENSORS, np.where(is_spike, medians, values), strict=True))
    return {**run, **cleaned, "n_replaced": is_spike.sum(axis=0)}


def sensor_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the gaps that need forward-filling in each water and pressure channel.

    Returns one row per run, sensor and outage. `held_value` is the forward-fill value, and
    `recovered` indicates whether the sensor recovered before the run ended.
    """
    return find_outages(read_uploads(spark, data_dir), settings)


def logging_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, empty and late-arriving lines and logger clock faults for each run.

    A step is the number of seconds between consecutive records in line order. A line is late if it
    arrived more than an hour after it was logged.
    """
    return summarise_upload_health(read_uploads(spark, data_dir))


def steady_state_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Use sensor drift to check whether the rod was at steady state during each run's tail.

    Returns one row per run and metal sensor. `drift` is in kelvin per minute and requires at least
    three distinct timestamps; otherwise both `drift` and `steady` are null.
    """
    return compute_tail_drift(load_tails(spark, data_dir, settings))


def despike_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spikes from the metal temperatures by applying a NumPy function to each run.

    Returns one row per record, with the number of replaced values in `n_replaced`. The first two
    and last two records of a run are never modified.
    """
    rows = records(read_uploads(spark, data_dir), METAL_SENSORS)
    return apply_per_run(
        rows, remove_spikes, DESPIKED_SCHEMA, reach=SPIKE_REACH, as_arrays=True
    )
