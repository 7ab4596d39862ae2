"""Boiling analyses of the results: curves, surface comparison, repeatability and energy balance."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, expr, try_divide

from runframe.functions.physics import CM2_PER_M2, nucleate_superheat
from runframe.operators.quantiles import exact_quantiles
from runframe.operators.series import (
    TRIAL_RUNS,
    SeriesSpec,
    first_after,
    last_before,
    group_aggregate,
    row_index,
    with_window_aggregates,
    with_window_aggregates_by_range,
)
from runframe.plans.results import IS_FITTED, IS_GOOD_AND_FITTED, load_results
from runframe.schemas import HARDWARE_COLUMNS, RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Rod, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.tables import read_table
from runframe.sources.trials import valid_trials

FLUX_BAND_WIDTH = 10
STANDARD_FLUX = 10.0
MIN_RUNS_PER_CURVE = 3

# Below this, a trial's fluxes vary too little to separate the surface and joint contributions.
_COLLINEARITY_TOLERANCE = 1e-6

SETUP_TRIALS = SeriesSpec(
    keys=HARDWARE_COLUMNS,
    order=("trial_date", "trial_id"),
    cuts={"_trial_day": "unix_date(trial_date)", "_trial_block": "trial_id div 65536"},
    sections=1,
)


def build_curve_points(results: DataFrame) -> DataFrame:
    """Number each trial's fitted runs and add heat transfer coefficient, branch and reversal flag."""
    points = with_window_aggregates(
        results.where(IS_FITTED).select(*RUN_KEY_COLUMNS, "good", "q_s", "dt"),
        TRIAL_RUNS,
        place=row_index(),
        previous_q_s=last_before(col("q_s")),
        previous_dt=last_before(col("dt")),
        peak=group_aggregate("min", expr("struct(-q_s, run_start)")),
    )
    return points.selectExpr(
        *RUN_KEY_COLUMNS,
        "good",
        "place + 1 as point_no",
        "q_s",
        "dt",
        f"if(q_s > 0 and dt > 0, {CM2_PER_M2}d * q_s / dt, null) as htc",
        "if(run_start <= peak.run_start, 'rising', 'falling') as branch",
        "(sign(q_s - previous_q_s) * sign(dt - previous_dt) < 0) is true as reversal",
    )


def compute_hysteresis(results: DataFrame) -> DataFrame:
    """Compare each falling-branch run with `rising_dt`, the rising-branch superheat at its flux.

    `rising_dt` is interpolated between the rising runs with the next lower and next higher flux,
    and is null if either is missing. Nucleation sites activated by boiling stay active, so
    `hysteresis` is usually negative.
    """
    points = build_curve_points(results).select(*RUN_KEY_COLUMNS, "q_s", "dt", "branch")
    rising_point = expr("if(branch = 'rising', struct(q_s, dt), null)")
    neighbours = {
        "below": last_before(rising_point),
        "above": first_after(rising_point),
    }
    return (
        with_window_aggregates_by_range(
            points, ["trial_id"], ["q_s", "run_start"], **neighbours
        )
        .where("branch = 'falling'")
        .selectExpr(
            *RUN_KEY_COLUMNS,
            "q_s",
            "dt",
            f"{_interpolate_superheat_sql('q_s')} as rising_dt",
        )
        .selectExpr("*", "dt - rising_dt as hysteresis")
    )


def _interpolate_superheat_sql(flux: str) -> str:
    return f"below.dt + ({flux} - below.q_s) / (above.q_s - below.q_s) * (above.dt - below.dt)"


def decompose_superheat(results: DataFrame) -> DataFrame:
    """Fit surface and joint terms to each good trial's superheat by non-negative least squares.

    The surface term follows Rohsenow's correlation, scaled by `surface_constant`. The joint term is
    proportional to the flux, with coefficient `joint_resistance` in K cm^2/W. If a coefficient
    would be negative, it is set to 0 and the other is fitted alone. Both coefficients and
    `rms_residual` (in kelvin) are null for trials with too few runs or nearly constant flux.
    """
    runs = results.where(f"{IS_GOOD_AND_FITTED} and q_s > 0").selectExpr(
        "trial_id", f"{nucleate_superheat('q_s')} as s", "q_s as q", "dt as t"
    )
    pairs = combinations_with_replacement("sqt", 2)
    products = (expr(f"sum({a} * {b}) as {a}{b}") for a, b in pairs)
    sums = runs.groupBy("trial_id").agg(count("*").alias("n_runs"), *products)
    is_identifiable = f"n_runs >= {MIN_RUNS_PER_CURVE} and sq * sq < {1 - _COLLINEARITY_TOLERANCE}d * ss * qq"
    surface_numerator = "(st * qq - qt * sq)"
    joint_numerator = "(qt * ss - st * sq)"
    determinant = "(ss * qq - sq * sq)"
    coefficients_sql = f"""
        case when not ({is_identifiable}) then null
             when {surface_numerator} >= 0 and {joint_numerator} >= 0
                 then array({surface_numerator} / {determinant}, {joint_numerator} / {determinant})
             when st / sqrt(ss) >= qt / sqrt(qq) then array(greatest(st / ss, 0), 0)
             else array(0, greatest(qt / qq, 0)) end
    """
    return sums.withColumn("terms", expr(coefficients_sql)).selectExpr(
        "trial_id",
        "n_runs",
        "terms[0] as surface_constant",
        "terms[1] as joint_resistance",
        "sqrt(abs(tt - terms[0] * st - terms[1] * qt) / n_runs) as rms_residual",
    )


def compare_surfaces(
    results: DataFrame, band_width: int = FLUX_BAND_WIDTH
) -> DataFrame:
    """Compare superheat with the control per flux band, surface and joint (plus 'all' joints)."""
    valid_runs = results.where(f"{IS_GOOD_AND_FITTED} and q_s >= 0").withColumns(
        {
            "flux_band": expr(
                f"try_cast({band_width}d * floor(q_s / {band_width}) as int)"
            ),
            "weight": expr("pow(dt_err, -2)"),
        }
    )
    group_stats = (
        valid_runs.withColumn("joint", expr("explode(array(joint, 'all'))"))
        .groupBy("flux_band", "surface", "joint")
        .agg(
            expr("count(*) as n_runs"),
            expr("count(distinct trial_id) as n_trials"),
            expr("avg(dt) as mean_dt"),
            expr("stddev_samp(dt) as sd_dt"),
            expr("try_divide(sum(weight * dt), sum(weight)) as weighted_dt"),
        )
    )
    comparison_window = Window.partitionBy("flux_band", "joint")
    control_mean = expr("max(if(surface = 'control', mean_dt, null))").over(
        comparison_window
    )
    return group_stats.withColumn(
        "ratio_to_control", try_divide("mean_dt", control_mean)
    )


def interpolate_superheat(results: DataFrame, flux: float) -> DataFrame:
    """Interpolate `superheat` at the given heat flux for each good trial whose runs bracket it."""
    neighbours = (
        results.where(IS_GOOD_AND_FITTED)
        .groupBy("trial_id")
        .agg(
            expr(
                f"min(if(q_s <= {flux}d, struct(-q_s, run_start, q_s, dt), null)) as below"
            ),
            expr(f"min(if(q_s > {flux}d, struct(q_s, run_start, dt), null)) as above"),
        )
    )
    bracketed = neighbours.where("below is not null and above is not null")
    superheat_sql = _interpolate_superheat_sql(f"{flux}d")
    return bracketed.selectExpr("trial_id", f"{superheat_sql} as superheat")


def build_setup_history(results: DataFrame, trials: DataFrame) -> DataFrame:
    """Compare each trial's superheat at the standard flux with other trials on the same set-up."""
    setups = trials.select("trial_id", *HARDWARE_COLUMNS, "trial_date")
    trial_superheats = materialise(
        interpolate_superheat(results, STANDARD_FLUX).join(setups, "trial_id"),
        "setup-uses",
    )
    medians = exact_quantiles(
        trial_superheats, HARDWARE_COLUMNS, {"middle": "superheat"}, [0.5]
    )
    history = with_window_aggregates(
        trial_superheats,
        SETUP_TRIALS,
        place=row_index(),
        previous_dt=last_before(col("superheat")),
        previous_date=last_before(col("trial_date")),
    )
    # Safe to broadcast: the allowed hardware codes yield at most a few hundred set-ups.
    return history.join(broadcast(medians), list(HARDWARE_COLUMNS)).selectExpr(
        *setups.columns,
        "place + 1 as use_no",
        "superheat as dt_at_10",
        "previous_dt",
        "datediff(trial_date, previous_date) as days_since",
        "middle[0] as setup_median",
    )


def compute_energy_balance(
    results: DataFrame, rod: Rod = DEFAULT_SETTINGS.rod
) -> DataFrame:
    """Compute each trial's electrical input, heat into the water and block heat loss per kelvin."""
    area_cm2 = math.pi * rod.radius**2 * CM2_PER_M2
    runs = results.where(f"{IS_FITTED} and volts > 0 and amps > 0").selectExpr(
        "trial_id",
        "volts * amps as supplied",
        f"q_s * {area_cm2}d as boiled",
        f"t_0 - {rod.air_temperature}d as excess",
    )
    return runs.groupBy("trial_id").agg(
        expr("count(*) as n_runs"),
        expr("avg(supplied) as input_w"),
        expr("avg(boiled) as output_w"),
        expr("try_divide(avg(boiled), avg(supplied)) as efficiency"),
        expr(
            "try_divide(sum((supplied - boiled) * excess), sum(excess * excess)) as leak"
        ),
        expr("count_if(boiled < 0 or boiled > supplied) as n_impossible"),
    )


def boiling_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each trial's boiling curve, with its rising and falling branches.

    Returns one row per fitted result. `htc` is in W/(m^2 K), and `reversal` flags a step in which
    flux and superheat moved in opposite directions.
    """
    return build_curve_points(load_results(spark, data_dir, settings))


def boiling_hysteresis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much the superheat differs between falling and rising power at equal flux.

    Returns one row per run after its trial's peak flux, with `hysteresis` in kelvin.
    """
    return compute_hysteresis(load_results(spark, data_dir, settings))


def surface_constants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a Rohsenow surface constant and a joint resistance to each good trial's curve.

    A lower constant means a surface that boils more readily; polished copper has about 0.013.
    """
    return decompose_superheat(load_results(spark, data_dir, settings))


def surface_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the superheat of control, porous and hybrid surfaces at similar heat flux.

    Aggregates good results to one row per flux band, surface and joint, with the joint 'all' for
    totals. A `ratio_to_control` below 1 is an improvement.
    """
    return compare_surfaces(load_results(spark, data_dir, settings))


def setup_repeatability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track superheat across trials on the same hardware to show variability and ageing.

    Returns one row per good trial that spans 10 W/cm^2, with its superheat at that flux, the
    previous trial's value on the same set-up, and the set-up's median.
    """
    trials = valid_trials(read_table(spark, data_dir, "trials"))
    return build_setup_history(load_results(spark, data_dir, settings), trials)


def energy_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each trial's electrical power with the heat transferred to the water.

    Returns one row per trial with powered, fitted results. `leak` is the heat loss in watts per
    kelvin of heater block temperature above ambient. `n_impossible` counts runs whose output is
    negative or exceeds their input.
    """
    return compute_energy_balance(load_results(spark, data_dir, settings), settings.rod)
