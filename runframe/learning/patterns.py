"""Unsupervised models of the runs' temperature profiles."""

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    expr,
    lit,
    when,
)

from runframe.operators.aggregates import summarise
from runframe.operators.joins import join_details
from runframe.operators.reshape import look_up
from runframe.schemas import METAL_SENSORS, RUN_KEY_COLUMNS
from runframe.session import run_concurrently
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.records import load_tails
from runframe.sources.tables import collect_configuration_rows, read_table
from runframe.sources.trials import valid_trials

NUM_REGIMES = 4
REGIME_FEATURES = {
    "near_temp": "t_5",
    "rod_drop": "t_1 - t_5",
    "block_drop": "t_0 - t_1",
}
CLUSTERING_SEEDS = (1, 2, 3)
RUNS_PER_PARTITION = 50_000
MAX_PARTITIONS = 10_000

MIN_PROFILES_PER_ROD = 20
# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.458
_SINGULAR_TOLERANCE = 1e-12


def cluster_runs(tail_records: DataFrame, n_regimes: int = NUM_REGIMES) -> DataFrame:
    """Run k-means on standardised features and number the regimes by ascending mean `near_temp`."""
    means = summarise(
        tail_records, RUN_KEY_COLUMNS, dict.fromkeys(("t_0", "t_1", "t_5"), "mean")
    ).dropna()
    features = (f"{sql} as {name}" for name, sql in REGIME_FEATURES.items())
    runs = materialise(means.selectExpr(*RUN_KEY_COLUMNS, *features), "run-features")
    stddev_exprs = (
        f"if(min({name}) < max({name}), stddev({name}), null)"
        for name in REGIME_FEATURES
    )
    n_runs, *stddevs = runs.selectExpr("count(*)", *stddev_exprs).first()
    scaled_exprs = [
        f"{name} / {sd}d"
        for name, sd in zip(REGIME_FEATURES, stddevs, strict=True)
        if sd
    ]
    if not scaled_exprs:
        return runs.withColumn("regime", lit(0))
    # K-means initialisation samples rows by position, so partition and sort by key for determinism.
    n_partitions = min(n_runs // RUNS_PER_PARTITION + 1, MAX_PARTITIONS)
    partitioned = runs.repartition(n_partitions, *RUN_KEY_COLUMNS).sortWithinPartitions(
        *RUN_KEY_COLUMNS
    )
    feature_vector = array_to_vector(array(*map(expr, scaled_exprs))).alias("features")
    model = _fit_best_kmeans(partitioned.select(feature_vector), n_regimes)
    clustered = model.transform(runs.select("*", feature_vector))
    cluster_temps = (
        clustered.groupBy("prediction").agg(avg("near_temp").alias("mean")).collect()
    )
    sorted_clusters = sorted(cluster_temps, key=lambda row: (row.mean, row.prediction))
    regime_by_cluster = {
        row.prediction: regime for regime, row in enumerate(sorted_clusters)
    }
    return clustered.select(
        *runs.columns, look_up("prediction", regime_by_cluster).alias("regime")
    )


def _fit_best_kmeans(features: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the lowest-cost fit across seeds, since one fit can waste a centroid on outliers."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
            features
        )

    features.cache()
    try:
        models = run_concurrently(
            features.sparkSession, *(partial(fit, s) for s in CLUSTERING_SEEDS)
        )
        return min(models, key=lambda model: model.summary.trainingCost)
    finally:
        features.unpersist()


def score_profiles(tail_records: DataFrame, trials: DataFrame) -> DataFrame:
    """Score each complete profile by squared Mahalanobis distance from its rod's mean profile."""
    means = summarise(
        tail_records, RUN_KEY_COLUMNS, dict.fromkeys(METAL_SENSORS, "mean")
    ).dropna()
    rods = trials.select("trial_id", "rod")
    profiles = materialise(join_details(means, rods, ["trial_id"]), "profiles")
    sensor_pairs = combinations_with_replacement(METAL_SENSORS, 2)
    moments = profiles.groupBy("rod").agg(
        count("*").alias("n"),
        array(*map(avg, METAL_SENSORS)).alias("mean"),
        array(*(covar_samp(*pair) for pair in sensor_pairs)).alias("covariance"),
    )
    rod_stats = collect_configuration_rows(
        moments.where(f"n >= {MIN_PROFILES_PER_ROD}"), "the list of rods"
    )
    rod_scores = (
        when(col("rod") == row.rod, _squared_mahalanobis_distance(row))
        for row in rod_stats
    )
    score = coalesce(*rod_scores, lit(None).cast("double"))
    scored = profiles.select(*RUN_KEY_COLUMNS, "rod", score.alias("score"))
    return scored.withColumn("unusual", col("score") > ANOMALY_THRESHOLD)


def _squared_mahalanobis_distance(moments: Row) -> Column:
    """Return the sum of squared whitened deviations, or null if the covariance is singular."""
    covariance = np.zeros((len(METAL_SENSORS),) * 2)
    covariance[np.triu_indices_from(covariance)] = moments.covariance
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    if eigenvalues[0] <= _SINGULAR_TOLERANCE * max(eigenvalues[-1], 1.0):
        return lit(None)
    deviations = [
        f"({s} - {mean}d)" for s, mean in zip(METAL_SENSORS, moments.mean, strict=True)
    ]
    whitened = (
        " + ".join(
            f"{weight}d * {term}"
            for weight, term in zip(weights, deviations, strict=True)
        )
        for weights in (eigenvectors / np.sqrt(eigenvalues)).T
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def operating_regimes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all runs into four operating regimes by their temperature profile.

    Returns one row per run that has all three required temperatures. Regime 0 is the coolest.
    """
    return cluster_runs(load_tails(spark, data_dir, settings))


def run_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each run's anomaly score against its rod's baseline temperature profile.

    The expected false positive rate of `unusual` is 0.1%. Scores are null for rods with too few
    profiles or a singular covariance matrix.
    """
    trials = valid_trials(read_table(spark, data_dir, "trials"))
    return score_profiles(load_tails(spark, data_dir, settings), trials)
