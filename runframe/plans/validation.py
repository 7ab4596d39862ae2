"""Validate readings, repair them where possible, and reject runs that remain invalid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, expr

from runframe.functions.missing import all_not_null
from runframe.operators import checks
from runframe.operators.joins import join_details
from runframe.operators.repair import fill_forward
from runframe.operators.series import RUN_LINES, series_by_range
from runframe.plans.properties import with_water_temperature
from runframe.schemas import (
    BATH_SENSORS,
    RECORD_SCHEMA,
    REQUIRED_READINGS,
    RUN_KEY_COLUMNS,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sources.records import read_uploads, records, load_tails
from runframe.sources.tables import read_as_stored, read_table
from runframe.sources.trials import listed_trials

# Treat all staged records as one ordered series, range-partitioned without splitting any run.
# Only four values per block are ever shuffled to a single task.
WHOLE_TABLE = series_by_range([], RUN_KEY_COLUMNS, within=["line_no"])


def reading_checks(settings: Settings = DEFAULT_SETTINGS) -> list[checks.Check]:
    """Return the data quality checks for a record's readings and for their means in a result."""
    return [
        *map(checks.present, REQUIRED_READINGS),
        *(
            checks.in_range(name, *bounds)
            for name, bounds in settings.allowed_ranges.items()
        ),
        checks.below_limit("t_w_diff", settings.water_mismatch),
    ]


def repair_staged(
    staged_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill invalid water and pressure readings across run and trial boundaries."""
    range_columns = [name for name in WHOLE_TABLE.cuts if name in staged_df.columns]
    return fill_forward(
        staged_df.select(*RECORD_SCHEMA, *range_columns),
        WHOLE_TABLE,
        settings.allowed_ranges,
    )


def validate_runs(
    repaired_df: DataFrame,
    trials_df: DataFrame,
    settings: Settings,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per run with its trial columns and rejection `reason` (null if accepted).

    `trials_df` is the output of `listed_trials`, optionally with extra columns. Additional
    `aggregates` are computed in the same pass and can use the derived water temperature columns.
    """
    runs_df = (
        with_water_temperature(repaired_df, settings)
        .groupBy(*WHOLE_TABLE.block, *RUN_KEY_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            count_if(~all_not_null(REQUIRED_READINGS)).alias("n_incomplete"),
            avg("t_w_diff").alias("t_w_diff"),
            *aggregates,
        )
        .drop(*WHOLE_TABLE.block)
    )
    reason = expr(f"""
        case when valid is null then 'unknown_trial'
             when not valid then 'invalid_trial'
             when n_incomplete > 0 then 'missing_reading'
             when t_w_diff >= double('{settings.water_mismatch}') then 'water_mismatch' end
    """)
    return join_details(runs_df, trials_df, ["trial_id"], "left").withColumn(
        "reason", reason
    )


def check_records(
    uploads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the upload schema, then count the unrepaired records that fail each check."""
    records_df = records(
        checks.validate_schema(uploads, RECORD_SCHEMA), REQUIRED_READINGS
    )
    records_df = with_water_temperature(records_df, settings)
    report_df = checks.count_failures(
        records_df, reading_checks(settings), RUN_KEY_COLUMNS
    )
    return report_df.withColumnRenamed("n_groups_failed", "n_runs_failed")


def record_check_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the raw records and runs that fail each data quality check.

    Returns one row per quantity and check, before any repair. A missing value fails 'present' and
    is skipped by the other checks.
    """
    return check_records(read_as_stored(spark, data_dir, "run_records"), settings)


def repair_tails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill invalid water and pressure readings in all tails, across runs if needed.

    The tails form one series ordered by trial, run and line, as in the main pipeline. `n_filled`
    counts the forward-filled values in each record.
    """
    staged_df = load_tails(spark, data_dir, settings)
    return repair_staged(staged_df, settings).select(*RECORD_SCHEMA, "n_filled")


def repair_within_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill invalid water and pressure readings within each run's full log.

    Returns one row per record. `n_filled` counts its forward-filled values, and `n_unfilled` counts
    invalid values with no preceding valid value.
    """
    records_df = records(read_uploads(spark, data_dir), BATH_SENSORS)
    repaired_df = fill_forward(records_df, RUN_LINES, settings.allowed_ranges)
    return repaired_df.select(
        *RUN_KEY_COLUMNS, "line_no", *BATH_SENSORS, "n_filled", "n_unfilled"
    )


def rejected_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the runs that still fail validation after repair, with the rejection reason.

    `reason` is the first of 'unknown_trial', 'invalid_trial', 'missing_reading' and
    'water_mismatch' that applies. All other runs produce a result row.
    """
    staged_df = load_tails(spark, data_dir, settings)
    trials_df = listed_trials(read_table(spark, data_dir, "trials")).select(
        "trial_id", "valid"
    )
    runs_df = validate_runs(repair_staged(staged_df, settings), trials_df, settings)
    return runs_df.where("reason is not null").select(
        *RUN_KEY_COLUMNS, "reason", "n_records", "n_incomplete"
    )
