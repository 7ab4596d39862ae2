"""Supervised models, each evaluated on held-out trials."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, expr, lit

from runframe.fitting.fin import fit_fin
from runframe.functions.missing import all_not_null, nullify_out_of_range
from runframe.learning.regression import (
    PREDICTION_DECIMALS,
    fit_hardware_regression,
    weighted_sum_sql,
)
from runframe.operators.joins import join_details_by_block
from runframe.operators.series import RUN_LINES
from runframe.plans.fits import compute_sensor_residuals, build_tail_profiles
from runframe.plans.properties import with_water_temperature
from runframe.plans.results import IS_GOOD_AND_FITTED, load_results
from runframe.schemas import (
    BATH_SENSORS,
    HARDWARE_COLUMNS,
    METAL_SENSORS,
    RUN_KEY_COLUMNS,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.records import read_uploads, records, get_run_tails
from runframe.sources.tables import read_table
from runframe.sources.trials import ALLOWED_VALUES, Apparatus, valid_trials

# Split by trial to avoid leakage: runs from the same trial share the same faults.
HOLDOUT_CONDITION = "trial_id % 5 = 0"

# Total superheat is the boiling surface's superheat, which scales with a root of the flux, plus the
# temperature drop across the joint and coupon, which is linear in the flux.
FLUX_TERMS = ("sqrt(greatest(q_s, 0))", "q_s")

# The last temperature difference along the rod depends on the preceding differences and the heat
# loss at that temperature.
PROFILE_TERMS = ("t_4 - 100", "t_0 - t_4", "t_1 - t_4", "t_2 - t_4", "t_3 - t_4")

# Indicators of a loose sensor, an unstable bath, wet insulation, failed fits, and a joint that
# conducts poorly for its type. Log transforms keep an outlier trial from dominating the scale.
QUALITY_FEATURES = [
    "log1p(coalesce(worst_bias, 0))",
    "bad_bath_share",
    "log1p(coalesce(bath_mismatch, 0))",
    "coalesce(side_loss, 0)",
    "log1p(coalesce(side_loss, 0))",
    "failed_share",
    "log1p(greatest(peak_t_s - bath_temperature, 0) / greatest(peak_flux, 1))",
    *(f"int(joint = '{joint}')" for joint in ALLOWED_VALUES["joint"]),
]


def predict_superheat(results: DataFrame) -> DataFrame:
    """Predict superheat from flux and hardware for the good, fitted results of held-out trials."""
    good_results = results.where(IS_GOOD_AND_FITTED)
    train_df = good_results.where(f"not {HOLDOUT_CONDITION}")
    prediction = fit_hardware_regression(
        train_df, "dt", FLUX_TERMS, HARDWARE_COLUMNS, usual_error=2.0, ridge=0.01
    )
    return good_results.where(HOLDOUT_CONDITION).select(
        *RUN_KEY_COLUMNS, "q_s", "dt", prediction.alias("predicted_dt")
    )


def predict_surface_sensor(uploads: DataFrame, trials: DataFrame) -> DataFrame:
    """Predict `t_5` from the other sensors for records that are held out or have a null `t_5`."""
    complete_records = records(uploads, METAL_SENSORS).where(
        all_not_null(METAL_SENSORS[:-1])
    )
    with_rod = join_details_by_block(
        complete_records, RUN_LINES, trials.select("trial_id", "rod"), ["trial_id"]
    )
    profiles = materialise(
        with_rod.withColumn("held_out", expr(HOLDOUT_CONDITION)), "profiles"
    )
    train_df = profiles.where("not held_out and t_5 is not null")
    predicted_delta = fit_hardware_regression(
        train_df, "t_5 - t_4", PROFILE_TERMS, ["rod"], usual_error=0.5, ridge=1e-4
    )
    return profiles.where("held_out or t_5 is null").select(
        *RUN_KEY_COLUMNS,
        "line_no",
        "held_out",
        "t_5",
        (col("t_4") + predicted_delta).alias("predicted_t_5"),
    )


def build_trial_features(
    uploads: DataFrame, apparatus: Apparatus, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the metrics used by `QUALITY_FEATURES` for each trial that has records."""
    cleaned_columns = {
        name: nullify_out_of_range(name, *bounds)
        for name, bounds in settings.allowed_ranges.items()
    }
    bath_records = with_water_temperature(
        records(uploads, BATH_SENSORS).withColumns(cleaned_columns), settings
    )
    bath_stats = bath_records.groupBy("trial_id").agg(
        avg((~all_not_null(BATH_SENSORS)).cast("int")).alias("bad_bath_share"),
        avg("t_w_diff").alias("bath_mismatch"),
        coalesce(avg("t_w"), lit(settings.rod.water_temperature)).alias(
            "bath_temperature"
        ),
    )
    profiles = build_tail_profiles(
        get_run_tails(uploads, settings.tail_length), apparatus, settings
    )
    fitted_runs = materialise(fit_fin(profiles, settings), "fitted-runs")
    fit_stats = fitted_runs.groupBy("trial_id").agg(
        expr("avg(h_a) as side_loss"),
        expr("avg(int(t_s is null)) as failed_share"),
        expr("max(t_s) as peak_t_s"),
        expr("max(q_s) as peak_flux"),
    )
    bias_stats = (
        compute_sensor_residuals(fitted_runs, settings)
        .groupBy("trial_id", "sensor")
        .agg(expr("abs(avg(residual)) as bias"))
        .groupBy("trial_id")
        .agg(F.max("bias").alias("worst_bias"))
    )
    return bath_stats.join(fit_stats, "trial_id").join(bias_stats, "trial_id", "left")


def score_trials(trial_features: DataFrame, trials: DataFrame) -> DataFrame:
    """Predict the probability that each held-out trial was labelled bad by its operator."""
    labels = trials.select("trial_id", "joint", "good")
    dataset = materialise(trial_features.join(labels, "trial_id"), "symptoms")
    train_df = dataset.where(f"not {HOLDOUT_CONDITION}")
    n_bad, n_good = train_df.selectExpr("count_if(not good)", "count_if(good)").first()
    if n_bad and n_good:
        feature_vector = array_to_vector(array(*map(expr, QUALITY_FEATURES))).alias(
            "features"
        )
        labelled = train_df.select(feature_vector, expr("double(not good) as label"))
        model = LogisticRegression(regParam=0.01).fit(labelled)
        weights = [model.intercept, *model.coefficients.toArray()]
        log_odds = expr(weighted_sum_sql(["1", *QUALITY_FEATURES], weights))
        score = F.round(1 / (1 + exp(-log_odds)), PREDICTION_DECIMALS)
    else:
        score = lit((n_bad + 1) / (n_bad + n_good + 2))
    return dataset.where(HOLDOUT_CONDITION).select(
        "trial_id", "good", score.alias("bad_score")
    )


def superheat_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a superheat model on heat flux and hardware, and apply it to every fifth trial.

    Those trials are held out from training, so the difference between `dt` and `predicted_dt` is
    the out-of-sample error.
    """
    return predict_superheat(load_results(spark, data_dir, settings))


def virtual_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings of the sensor nearest the surface from the other sensors.

    Returns the records with a null `t_5`, plus the records of every fifth trial, which are marked
    `held_out` for model evaluation.
    """
    trials = valid_trials(read_table(spark, data_dir, "trials"))
    return predict_surface_sensor(read_uploads(spark, data_dir), trials)


def trial_quality_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a classifier on sensor readings and operator labels to flag low-quality trials.

    Returns one row per held-out trial (every fifth trial). `bad_score` is the predicted probability
    that the trial is bad.
    """
    apparatus = Apparatus.read(spark, data_dir)
    trial_features = build_trial_features(
        read_uploads(spark, data_dir), apparatus, settings
    )
    return score_trials(trial_features, valid_trials(apparatus.table("trials")))
