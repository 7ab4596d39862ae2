"""Study summary with one row per trial."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by

from runframe.operators.aggregates import Aggregate, summarise
from runframe.operators.grouped import ROWS_PER_CHUNK, GroupFunction, apply_per_trial
from runframe.operators.reshape import conform_to_schema
from runframe.plans.results import ACCEPTED, IS_FITTED, get_or_publish_results
from runframe.schemas import RUN_KEY_SCHEMA, double_fields, string_fields
from runframe.settings import DEFAULT_SETTINGS, Settings

SETUP_COLUMNS = ("surface", "rod", "coupon", "specimen", "joint")
PEAK_SCHEMA = {**RUN_KEY_SCHEMA, **double_fields("q_s", "dt")}
TRIAL_SUMMARY_SCHEMA = {
    "trial_id": "bigint",
    **string_fields(*SETUP_COLUMNS),
    **dict.fromkeys(("n_results", "n_rejected", "n_failed"), "bigint"),
    **dict.fromkeys(("first_run", "last_run"), "timestamp_ntz"),
    "first_reason": "string",
    "t_w": "double",
    "peak_run": "timestamp_ntz",
    **double_fields("peak_q_s", "peak_dt"),
}


def highest_flux(results: pd.DataFrame) -> pd.DataFrame:
    """Return the result with the highest heat flux, breaking ties by the earliest row."""
    return results.iloc[[results.q_s.argmax()]]


def summarise_trials(
    results: DataFrame,
    rejections: DataFrame,
    aggregates: Mapping[str, Aggregate] | None = None,
    peak: GroupFunction = highest_flux,
) -> DataFrame:
    """Return one `TRIAL_SUMMARY_SCHEMA` row per trial that has a result or a rejected run.

    `aggregates` overrides or adds aggregations of result columns. `peak` receives a trial's fitted
    results in order and selects the peak row. Large trials are processed in chunks, and the
    candidate with the highest flux across chunks is kept.
    """
    result_aggs = {
        **dict.fromkeys(SETUP_COLUMNS, min_by),
        "t_w": "mean",
        **(aggregates or {}),
    }
    result_summary = summarise(results, ["trial_id"], result_aggs, order="run_start")

    run_metrics = {
        "n_results": (f"int({ACCEPTED})", "sum"),
        "n_rejected": ("reason", "count"),
        "n_failed": (f"int({ACCEPTED} and not {IS_FITTED})", "sum"),
        "first_run": ("run_start", "min"),
        "last_run": ("run_start", "max"),
        "first_reason": ("reason", min_by),
    }
    runs = results.unionByName(rejections, allowMissingColumns=True).withColumns(
        {name: expr(sql) for name, (sql, _) in run_metrics.items()}
    )
    run_aggs = {name: agg for name, (_, agg) in run_metrics.items()}
    run_summary = summarise(runs, ["trial_id"], run_aggs, order="run_start")

    peak_candidates = apply_per_trial(
        results.where(IS_FITTED), peak, PEAK_SCHEMA, rows_per_piece=ROWS_PER_CHUNK
    )
    peak_struct = "struct(run_start as peak_run, q_s as peak_q_s, dt as peak_dt)"
    peaks = peak_candidates.groupBy("trial_id").agg(
        expr(f"min_by({peak_struct}, (-q_s, run_start)) as peak")
    )

    joined = run_summary.join(result_summary, "trial_id", "left").join(
        peaks, "trial_id", "left"
    )
    extra_fields = {
        name: dtype
        for name, dtype in result_summary.dtypes
        if name not in TRIAL_SUMMARY_SCHEMA
    }
    return conform_to_schema(
        joined.select("*", "peak.*"), TRIAL_SUMMARY_SCHEMA | extra_fields
    )


def trial_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Return one row per trial with its setup, run outcomes and peak heat flux.

    `first_reason` is the rejection reason of the trial's first run, or null if it was accepted.
    Setup and bath temperature are null if the trial has no results, and the peak columns are null
    if it has no successful fit.
    """
    tables = get_or_publish_results(spark, data_dir, settings, out)
    return summarise_trials(tables.results.read(), tables.quarantine.read())
