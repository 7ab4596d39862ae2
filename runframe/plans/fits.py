"""Rod model fits and sensitivity analyses for all runs, regardless of validation status."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, row_number

from runframe.fitting.fin import PARAMETERS, fin_temperature, fit_fin, fit_shared_loss
from runframe.fitting.general import Model
from runframe.fitting.line import fit_line
from runframe.fitting.profiles import sensor_counts, usable_count_sql, with_point_counts
from runframe.fitting.rod import ROD_FIT_COLUMNS, fit_rod, fit_rod_iteratively
from runframe.functions.physics import CM2_PER_M2
from runframe.operators.joins import join_details
from runframe.operators.reshape import look_up, unpivot_columns
from runframe.plans.properties import conductivity_aggregates, with_conductivity
from runframe.plans.results import IS_FITTED
from runframe.schemas import FIT_ERROR_COLUMNS, ROD_SENSORS, RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Free, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.records import read_uploads, get_run_tails, load_tails
from runframe.sources.trials import Apparatus

SWEPT_TAIL_LENGTHS = (5, 9, 20)

# Alternatives to the default parameter configuration.
FIT_CASES = {
    # The seal around the wetted length leaks about as much heat as poor insulation does.
    "wet_loss": {"h_w": 100.0},
    "no_loss": {"h_a": 0.0, "h_w": 0.0},
    # Temperatures constrain only the ratios of flux and loss to conductivity, so `k` stays at its prior
    # (the tabulated value, known to about 2%). This case propagates that uncertainty to the other errors.
    "free_k": {"k": Free("k_mean", low=350.0, high=450.0, prior_sd=8.0)},
}


def build_tail_profiles(
    tail_records: DataFrame,
    apparatus: Apparatus,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = RUN_KEY_COLUMNS,
) -> DataFrame:
    """Aggregate tail records into profiles, including each sensor's variance as `scatter_<sensor>`."""
    aggregated = (
        with_conductivity(tail_records, apparatus, settings)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_records"),
            *(expr(f"avg({sensor}) as {sensor}") for sensor in ROD_SENSORS),
            *(expr(f"var_pop({sensor}) as scatter_{sensor}") for sensor in ROD_SENSORS),
            *sensor_counts(),
            *conductivity_aggregates(settings),
        )
    )
    return with_point_counts(
        join_details(aggregated, apparatus.positions(), ["trial_id"], "left")
    )


def load_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    apparatus = Apparatus.read(spark, data_dir)
    return build_tail_profiles(
        load_tails(spark, data_dir, settings), apparatus, settings
    )


def sweep_tail_lengths(
    uploads: DataFrame,
    apparatus: Apparatus,
    lengths: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit each run once per tail length, using a single pass over the uploads."""
    rank_from_end = row_number().over(
        Window.partitionBy(*RUN_KEY_COLUMNS).orderBy(desc("line_no"))
    )
    exploded_tails = (
        get_run_tails(uploads, max(lengths))
        .withColumn("from_end", rank_from_end)
        .withColumn("tail_length", explode(lit(list(lengths))))
        .where("from_end <= tail_length")
    )
    profiles = build_tail_profiles(
        exploded_tails, apparatus, settings, (*RUN_KEY_COLUMNS, "tail_length")
    )
    error_by_length = {
        n: replace(settings, tail_length=n).instrument_half_width("t_5")
        for n in lengths
    }
    t_5_err = look_up("tail_length", error_by_length).alias("t_5_err")
    fitted = fit_rod(profiles, settings)
    return fitted.select(
        *RUN_KEY_COLUMNS, "tail_length", "n_records", "t_s", "q_s", t_5_err
    )


def fit_leave_one_sensor_out(
    profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each complete profile once per sensor, excluding the sensor named in `left_out`."""
    masked_profiles = (
        profiles.where(f"n_sensors = {len(ROD_SENSORS)}")
        .withColumn("left_out", explode(lit(list(ROD_SENSORS))))
        .withColumns({s: expr(f"if(left_out = '{s}', null, {s})") for s in ROD_SENSORS})
    )
    return fit_rod(with_point_counts(masked_profiles), settings)


def compute_sensor_residuals(
    fitted: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the value count `n`, mean fit `residual` and variance (`scatter`) per run and sensor.

    Only fits with at least four sensors are included, because a three-sensor fit is always exact.
    """
    unpivot_expr = unpivot_columns(
        ROD_SENSORS,
        "sensor",
        n=usable_count_sql("{0}"),
        x="x_{0}",
        mean="{0}",
        scatter="scatter_{0}",
    )
    rows = fitted.where(f"{IS_FITTED} and n_sensors >= 4").select(
        *RUN_KEY_COLUMNS, *PARAMETERS, "k_mean", unpivot_expr
    )
    residual = col("mean") - fin_temperature("x", settings.rod)
    return rows.where("n > 0").select(
        *RUN_KEY_COLUMNS, "sensor", "n", residual.alias("residual"), "scatter"
    )


def fin_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the surface temperature, heat flux and side-loss coefficient of each run.

    Unlike the main job, this performs no validation. `t_s` is in Celsius, `q_s` in W/cm^2 and `h_a`
    in W/(m^2 K); all are null for a failed fit.
    """
    fitted = fit_rod(load_profiles(spark, data_dir, settings), settings)
    return fitted.select(*RUN_KEY_COLUMNS, "n_points", "n_sensors", *PARAMETERS)


def fit_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 95% margins of error for each run's three fitted parameters.

    Errors are propagated from the specified sensor uncertainties, not estimated from residuals.
    `ts_qs_corr` is the correlation between the errors in `t_s` and `q_s`.
    """
    fitted = fit_fin(load_profiles(spark, data_dir, settings), settings)
    return fitted.select(*RUN_KEY_COLUMNS, *FIT_ERROR_COLUMNS, "ts_qs_corr")


def linear_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Linearly extrapolate each run's rod temperatures to the surface.

    This requires only two sensors. The difference from `fin_fit` shows the effect of side loss.
    """
    flux_per_slope = f"k_mean / {CM2_PER_M2}d"
    coverage_factor = f"{settings.coverage_factor}d"
    return fit_line(load_profiles(spark, data_dir, settings), settings).selectExpr(
        *RUN_KEY_COLUMNS,
        "n_points",
        "intercept as t_s",
        f"slope * {flux_per_slope} as q_s",
        f"{coverage_factor} * intercept_se as t_s_err",
        f"{coverage_factor} * slope_se * {flux_per_slope} as q_s_err",
    )


def tail_length_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how surface temperature and heat flux depend on the number of records averaged.

    Returns one row per run and tail length. Longer tails reduce the instrument error but include
    more of the transient.
    """
    uploads = read_uploads(spark, data_dir)
    apparatus = Apparatus.read(spark, data_dir)
    return sweep_tail_lengths(uploads, apparatus, SWEPT_TAIL_LENGTHS, settings)


def trial_shared_loss_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each trial's runs with a shared side-loss coefficient, since they use the same insulation.

    Returns one row per run whose individual fit succeeds. Low-power runs constrain the loss poorly,
    so they benefit most from the joint fit.
    """
    profiles = load_profiles(spark, data_dir, settings)
    valid_profiles = (
        fit_fin(profiles, settings).where(IS_FITTED).select(*profiles.columns)
    )
    fitted = fit_shared_loss(
        materialise(valid_profiles, "profiles"), "trial_id", settings
    )
    return fitted.select(*RUN_KEY_COLUMNS, "n_runs", *PARAMETERS)


def sensor_dropout_fits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute leave-one-out fits to measure each run's sensitivity to individual sensors.

    Returns five rows per run that has all five sensors. `left_out` identifies the excluded sensor.
    """
    fitted = fit_leave_one_sensor_out(
        load_profiles(spark, data_dir, settings), settings
    )
    return fitted.select(*RUN_KEY_COLUMNS, "left_out", "n_points", "t_s", "q_s")


def sensor_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect poorly seated sensors from their residuals across a trial.

    Returns one row per trial and sensor. A sensor is flagged as `suspect` if the magnitude of its
    mean residual exceeds its specified uncertainty.
    """
    fitted = fit_fin(load_profiles(spark, data_dir, settings), settings)
    sensor_stats = (
        compute_sensor_residuals(fitted, settings)
        .groupBy("trial_id", "sensor")
        .agg(
            expr("count(*) as n_runs"),
            expr("sum(n) as n_points"),
            expr("sum(n * residual) / sum(n) as bias"),
            expr("sqrt(sum(n * (residual * residual + scatter)) / sum(n)) as rms"),
        )
    )
    return sensor_stats.withColumns(
        {
            "rms": expr("greatest(rms, abs(bias))"),
            "suspect": F.abs("bias") > look_up("sensor", settings.sensor_sigma),
        }
    )


def fit_any_parameters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    model: Model | None = None,
) -> DataFrame:
    """Fit each run with the free, bounded and fixed parameters configured in `settings.fit`.

    These rows have `fit_case` 'own'. If `settings.fit` is unset, each run gets one row per preset
    instead: 'wet_loss' (heat loss through the seal), 'no_loss' (no heat loss) and 'free_k' (errors
    include the conductivity uncertainty). `model` overrides the two-zone fin model. Failed fits
    produce nulls, and `at_bound` indicates that a free parameter ended at one of its bounds.
    """
    cases = {"own": settings.fit} if settings.fit else FIT_CASES
    profiles = materialise(load_profiles(spark, data_dir, settings), "profiles")
    columns = ("n_points", "n_sensors", *ROD_FIT_COLUMNS, "chi_squared", "at_bound")

    def fit_case(case: str) -> DataFrame:
        rows = fit_rod_iteratively(profiles, replace(settings, fit=cases[case]), model)
        return rows.select(*RUN_KEY_COLUMNS, lit(case).alias("fit_case"), *columns)

    return reduce(DataFrame.union, map(fit_case, cases))
