"""Water temperature and rod conductivity, derived from the readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, stddev_samp

from runframe.functions.missing import mean_non_null, nullify_out_of_range
from runframe.functions.physics import (
    celsius_to_kelvin,
    piecewise_linear,
    saturation_temperature,
)
from runframe.operators.reshape import unpivot_columns
from runframe.schemas import (
    BATH_SENSORS,
    LINE_KEY_COLUMNS,
    RUN_KEY_COLUMNS,
    WATER_SENSORS,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sources.records import (
    deduplicate_lines,
    read_uploads,
    filter_records,
    records,
    load_tails,
)
from runframe.sources.trials import Apparatus


def with_water_temperature(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add two bath temperature estimates, their mean `t_w` and their absolute difference `t_w_diff`.

    `t_w_mean` is the mean of the water sensors, and `t_sat` is the saturation temperature at the
    measured pressure, if in range. A large difference indicates an unsaturated bath or a faulty sensor.
    """
    with_valid_pressure = rows.withColumn(
        "_psi", nullify_out_of_range("pressure", *settings.pressure_range)
    )
    estimates = with_valid_pressure.withColumns(
        {
            "t_w_mean": mean_non_null(WATER_SENSORS),
            "t_sat": expr(saturation_temperature("_psi")),
        }
    ).drop("_psi")
    return estimates.withColumns(
        {
            "t_w": expr("(t_w_mean + t_sat) / 2"),
            "t_w_diff": expr("abs(t_w_mean - t_sat)"),
        }
    )


def compute_saturation_offsets(
    uploads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean and standard deviation of the offset from `t_sat` per trial and water sensor.

    A boiling bath is at saturation temperature, so the pressure provides a calibration reference
    for the water sensors. Out-of-range values are excluded.
    """
    rows = with_water_temperature(records(uploads, BATH_SENSORS), settings)
    offsets = {
        s: nullify_out_of_range(s, *settings.water_range) - col("t_sat")
        for s in WATER_SENSORS
    }
    unpivot_expr = unpivot_columns(WATER_SENSORS, "sensor", excess="{0}")
    return (
        rows.withColumns(offsets)
        .select("trial_id", unpivot_expr)
        .groupBy("trial_id", "sensor")
        .agg(
            count("excess").alias("n_values"),
            avg("excess").alias("mean_offset"),
            stddev_samp("excess").alias("sd_offset"),
        )
    )


def with_conductivity(
    rows: DataFrame, apparatus: Apparatus, settings: Settings
) -> DataFrame:
    """Add `k`, the rod's conductivity at the mean temperature of its two outermost sensors."""
    knots = apparatus.conductivity_knots(settings.rod.material)
    mean_kelvin = celsius_to_kelvin("(t_1 + t_5) / 2")
    return rows.withColumn("k", expr(piecewise_linear(mean_kelvin, knots)))


def conductivity_aggregates(settings: Settings) -> list[Column]:
    """Return the `k_first` and `k_mean` aggregates, falling back to the default if every `k` is null."""
    default = f"{settings.rod.default_conductivity}d"
    return [
        expr(
            f"coalesce(min_by(k, if(k is null, null, line_no)), {default}) as k_first"
        ),
        expr(f"coalesce(avg(k), {default}) as k_mean"),
    ]


def water_temperature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each record's bath temperature from the water sensors and from the pressure.

    `t_w` is the mean of the two estimates and `t_w_diff` is their absolute difference. Values are
    not forward-filled, so both are null if the pressure is out of range.
    """
    rows = deduplicate_lines(
        filter_records(read_uploads(spark, data_dir)).select(
            *LINE_KEY_COLUMNS, *BATH_SENSORS
        )
    )
    estimates = with_water_temperature(rows, settings)
    return estimates.select(*LINE_KEY_COLUMNS, "t_w_mean", "t_sat", "t_w", "t_w_diff")


def water_sensor_offsets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calibrate each trial's water sensors against the boiling point at the measured pressure.

    Returns one row per trial and sensor, with offsets in kelvin. If all three sensors read low by
    the same amount, the bath was subcooled or the pressure gauge is miscalibrated.
    """
    return compute_saturation_offsets(read_uploads(spark, data_dir), settings)


def rod_conductivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the rod's conductivity over each run's tail.

    Returns one row per run. The fit uses `k_mean` and the results report `k_first`. Both fall back
    to the default if no record has readings from both outermost sensors.
    """
    apparatus = Apparatus.read(spark, data_dir)
    rows = with_conductivity(load_tails(spark, data_dir, settings), apparatus, settings)
    return rows.groupBy(*RUN_KEY_COLUMNS).agg(
        count("k").alias("n_values"), *conductivity_aggregates(settings)
    )
