"""Analyses of controller sessions, in which the boiling surface is held at a setpoint."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from runframe.fitting.fin import PARAMETERS
from runframe.fitting.profiles import with_point_counts
from runframe.fitting.rod import fit_rod
from runframe.functions.student import two_sided_quantile
from runframe.functions.times import seconds_between
from runframe.operators.reshape import columns_between, look_up, unpivot_columns
from runframe.operators.segmentation import constant_segments
from runframe.operators.series import (
    BLOCKS_PER_SECTION,
    SESSION_ROWS,
    SeriesSpec,
    group_size,
    last_before,
    row_index,
    with_window_aggregates,
    sum_after,
    sum_before,
)
from runframe.schemas import FIT_ERROR_COLUMNS, ROD_SENSORS
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.records import deduplicate_control_log, nan_to_null
from runframe.sources.tables import read_table
from runframe.sources.trials import Apparatus

CONTROLLED_ROD = "R"
CHECKPOINT_SPACING = 2000
SEGMENT_PENALTY = 2.0
SETTLING_BAND_KELVIN = 0.5


def fit_each_row(
    log: DataFrame, apparatus: Apparatus, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each log row independently, using equal weights and the default conductivity."""
    rows = deduplicate_control_log(log, (*ROD_SENSORS, "t_s_logged", "setpoint"))
    fitted = _fit_rows(
        with_window_aggregates(rows, SESSION_ROWS, row_no=row_index()),
        apparatus,
        settings,
    )
    passthrough_columns = (
        "session_id",
        "logged_at",
        "row_no",
        "t_5",
        "t_s_logged",
        "setpoint",
    )
    return fitted.selectExpr(
        *passthrough_columns, "t_s as t_s_fitted", "q_s as q_s_fitted"
    )


def fit_checkpoints(
    log: DataFrame,
    apparatus: Apparatus,
    settings: Settings = DEFAULT_SETTINGS,
    spacing: int | None = CHECKPOINT_SPACING,
    row_indices: Sequence[int] = (-1,),
    sensor_range: tuple[str, str] = (ROD_SENSORS[0], ROD_SENSORS[-1]),
) -> DataFrame:
    """Return fitted parameters and errors for every `spacing`-th row and the rows at `row_indices`.

    Negative indices count from the end of the session. `sensor_range` names the first and last log
    columns to use. Errors are estimated from each row's residuals, so they are null unless the row
    has more points than free parameters.
    """
    sensor_columns = columns_between(log, *sensor_range)
    if not sensor_columns or set(sensor_columns) - set(ROD_SENSORS):
        raise ValueError(
            f"the columns from {sensor_range[0]} to {sensor_range[1]} are not all rod sensors"
        )
    rows = deduplicate_control_log(log, (*sensor_columns, "t_s_logged"))
    row_no = col("row_no")
    numbered = with_window_aggregates(
        rows, SESSION_ROWS, row_no=row_index(), n=group_size()
    )
    is_requested = row_no.isin(*row_indices) | (row_no - col("n")).isin(*row_indices)
    checkpoints = numbered.where(
        is_requested | (row_no % spacing == 0) if spacing else is_requested
    )
    fitted = with_point_counts(_fit_rows(checkpoints, apparatus, settings))

    degrees_of_freedom = col("n_points") - len(settings.fit_errors)
    fitted = fitted.withColumn("freedom", degrees_of_freedom)
    scale_by_dof = {
        dof: two_sided_quantile(settings.confidence, dof)
        / math.sqrt(dof)
        / settings.coverage_factor
        for dof in range(1, len(ROD_SENSORS))
    }
    scale = look_up("freedom", scale_by_dof) * sqrt("chi_squared")
    scaled = fitted.withColumns(
        {error: col(error) * scale for error in FIT_ERROR_COLUMNS}
    )
    fit_columns = (column for name in PARAMETERS for column in (name, f"{name}_err"))
    return scaled.select(
        "session_id", "row_no", "logged_at", "n_points", "t_s_logged", *fit_columns
    )


def _fit_rows(rows: DataFrame, apparatus: Apparatus, settings: Settings) -> DataFrame:
    positions = apparatus.bare_rod_positions(CONTROLLED_ROD)
    profiles = rows.withColumns(
        {
            **{
                name: lit(None).cast("double")
                for name in ROD_SENSORS
                if name not in rows.columns
            },
            **{
                f"x_{sensor}": lit(positions.get(sensor)).cast("double")
                for sensor in ROD_SENSORS
            },
            **{f"n_{sensor}": lit(1) for sensor in ROD_SENSORS},
            **dict.fromkeys(
                ("k_mean", "k_first"), lit(settings.rod.default_conductivity)
            ),
        }
    )
    return fit_rod(
        profiles, replace(settings, sensor_sigma=dict.fromkeys(ROD_SENSORS, 1.0))
    )


def build_checkpoint_profiles(
    log: DataFrame, apparatus: Apparatus, spacing: int = CHECKPOINT_SPACING
) -> DataFrame:
    """Return temperatures at every `spacing`-th row and the last, with means from there to the session's end."""
    sensors = (*ROD_SENSORS, "t_s_logged")
    numbered = with_window_aggregates(
        deduplicate_control_log(log, sensors),
        SESSION_ROWS,
        place=row_index(),
        n=group_size(),
    )
    checkpoint = expr(
        f"if(place = n - 1, place, place div {spacing} * {spacing}) as row_no"
    )
    intervals = numbered.groupBy("session_id", checkpoint).agg(
        F.min("logged_at").alias("logged_at"),
        *(expr(f"min_by({name}, place) as {name}") for name in sensors),
        *(expr(f"coalesce(sum({name}), 0) as total_{name}") for name in sensors),
        *(expr(f"count({name}) as n_{name}") for name in sensors),
    )
    unpivot_expr = unpivot_columns(
        sensors, "sensor", temperature="{0}", total="total_{0}", n="n_{0}"
    )
    rows = materialise(
        intervals.select("session_id", "row_no", "logged_at", unpivot_expr), "stretches"
    )
    series_spec = SeriesSpec(
        keys=("session_id", "sensor"),
        order=("row_no",),
        cuts={"_stretch_block": f"row_no div {spacing * BLOCKS_PER_SECTION}"},
    )
    suffix_sums = {
        "later_total": sum_after(col("total")),
        "later_n": sum_after(col("n")),
    }
    positions = apparatus.bare_rod_positions(CONTROLLED_ROD) | {"t_s_logged": 0.0}
    return with_window_aggregates(rows, series_spec, **suffix_sums).select(
        "session_id",
        "row_no",
        "sensor",
        "logged_at",
        look_up("sensor", positions).alias("x"),
        "temperature",
        expr("try_divide(total + later_total, n + later_n) as mean_onward"),
    )


def find_surface_plateaus(
    log: DataFrame, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Find segments of nearly constant surface temperature. A higher penalty yields fewer segments."""
    rows = deduplicate_control_log(
        nan_to_null(log).where("t_s_logged is not null"), ["t_s_logged"]
    )
    segments = constant_segments(rows, SESSION_ROWS, "t_s_logged", penalty)
    return with_window_aggregates(segments, SESSION_ROWS, place=row_index()).selectExpr(
        "session_id",
        "int(place + 1) as segment_no",
        "logged_at as began_at",
        "last as ended_at",
        "n_rows",
        "mean as mean_value",
    )


def summarise_setpoint_holds(
    log: DataFrame, settling_band: float = SETTLING_BAND_KELVIN
) -> DataFrame:
    """Return the tracking error, min/max temperature and settling time per constant-setpoint interval."""
    valid_rows = nan_to_null(log).where(
        "setpoint is not null and t_s_logged is not null"
    )
    rows = deduplicate_control_log(valid_rows, ("setpoint", "t_s_logged")).selectExpr(
        "*", f"abs(t_s_logged - setpoint) <= {settling_band}d as close"
    )
    flagged = with_window_aggregates(
        rows,
        SESSION_ROWS,
        old_setpoint=last_before(col("setpoint")),
        was_close=last_before(col("close")),
    ).selectExpr("*", "setpoint is distinct from old_setpoint as opens")
    numbered = with_window_aggregates(
        flagged, SESSION_ROWS, opened=sum_before(expr("int(opens)"))
    )
    last_entry_into_band = (
        "max(if(close and (opens or not was_close), logged_at, null))"
    )
    holds = numbered.groupBy("session_id", expr("opened + int(opens) as hold_no")).agg(
        expr("min(setpoint) as setpoint"),
        expr("min(logged_at) as began_at"),
        expr("count(*) as n_rows"),
        expr("sqrt(avg(pow(t_s_logged - setpoint, 2))) as rms_error"),
        expr("min(t_s_logged) as lowest"),
        expr("max(t_s_logged) as highest"),
        expr(
            f"if(max_by(close, logged_at), {last_entry_into_band}, null) as settled_at"
        ),
    )
    settling_time = seconds_between("began_at", "settled_at")
    return holds.withColumn("settle_seconds", settling_time).drop("settled_at")


def compare_row_fits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the fitted and logged surface temperatures for each control log row.

    This shows the accuracy of the controller's real-time estimate. `row_no` is the zero-based row
    index within a session. The fitted columns are null if the fit fails.
    """
    log = read_table(spark, data_dir, "control_log")
    return fit_each_row(log, Apparatus.read(spark, data_dir), settings)


def control_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the rod's temperature profile at regular row intervals in each controller session.

    Returns one row per checkpoint and sensor, treating the logged surface temperature as a sensor
    at `x` = 0. `mean_onward` is the mean from the checkpoint to the end of the session.
    """
    log = read_table(spark, data_dir, "control_log")
    return build_checkpoint_profiles(log, Apparatus.read(spark, data_dir))


def control_checkpoint_fits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the rod model at each controller session's checkpoints, with 95% margins of error.

    Returns one row per checkpoint in `control_checkpoints`. If `t_s_logged` is outside the
    confidence interval of `t_s`, the controller's estimate is off by more than the sensor scatter.
    """
    log = read_table(spark, data_dir, "control_log")
    return fit_checkpoints(log, Apparatus.read(spark, data_dir), settings)


def level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each controller session into plateaus that can be averaged like runs.

    Returns one row per plateau of the logged surface temperature, numbered from 1. The setpoint is
    ignored, so unintended plateaus are detected too.
    """
    return find_surface_plateaus(read_table(spark, data_dir, "control_log"))


def setpoint_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the controller's tracking error and settling time for each setpoint.

    Returns one row per constant-setpoint interval. `settle_seconds` is the time until the
    temperature stays within 0.5 K of the setpoint, or null if it never settles.
    """
    return summarise_setpoint_holds(read_table(spark, data_dir, "control_log"))
