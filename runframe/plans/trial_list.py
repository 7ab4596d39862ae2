"""Build the validated trial dimension and derive sensor positions from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from runframe.operators.joins import join_details_by_block, join_details
from runframe.operators.reshape import look_up, unpivot_columns
from runframe.operators.series import RUN_LINES
from runframe.schemas import ROD_SENSORS, RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import output_folder
from runframe.sinks.tables import Table
from runframe.sources.records import read_uploads, records
from runframe.sources.tables import INPUT_SCHEMAS, read_table
from runframe.sources.trials import (
    ALLOWED_VALUES,
    TRIAL_SCHEMA,
    Apparatus,
    field_problem,
    is_valid_entry,
    valid_trials,
)


def _flag_duplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Add a `repeated` flag that is true when an earlier entry exists for the same trial."""
    first_entries_df = entries_df.groupBy("trial_id").agg(
        F.min("entry_id").alias("first_entry")
    )
    joined_df = join_details(entries_df, first_entries_df, ["trial_id"])
    return joined_df.withColumn("repeated", expr("entry_id > first_entry"))


def publish_trials(entries_df: DataFrame, folder: str) -> tuple[Table, Table]:
    """Write the trial dimension and a quarantine table of invalid and superseded entries."""
    spark = entries_df.sparkSession
    reason = when(col("repeated"), "superseded").when(~is_valid_entry(), "invalid")
    rejected_df = (
        _flag_duplicate_entries(entries_df)
        .withColumn("reason", reason)
        .where("reason is not null")
    )
    schema = {**INPUT_SCHEMAS["trials"], "reason": "string"}
    quarantine = Table(spark, f"{folder}/quarantine", schema).replace(rejected_df)
    return (
        Table(spark, f"{folder}/trials", TRIAL_SCHEMA).replace(
            valid_trials(entries_df)
        ),
        quarantine,
    )


def find_entry_violations(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry and field that fails validation."""
    violation_exprs = {
        f"{name}_problem": field_problem(name) for name in ALLOWED_VALUES
    }
    violation_exprs["trial_id_problem"] = when(col("repeated"), "repeated")
    unpivot_expr = unpivot_columns(
        (*ALLOWED_VALUES, "trial_id"),
        "field_name",
        problem="{0}_problem",
        bad_value="if({0}_problem = 'not_allowed', string({0}), null)",
    )
    return (
        _flag_duplicate_entries(entries_df)
        .withColumns(violation_exprs)
        .select("entry_id", "trial_id", unpivot_expr)
        .where("problem is not null")
        .select("entry_id", "field_name", "trial_id", "problem", "bad_value")
    )


def unpivot_sensor_readings(
    uploads: DataFrame, apparatus: Apparatus, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot to one row per record and rod sensor, dropping null temperatures and positions."""
    records_df = records(uploads, ("logged_at", *ROD_SENSORS))
    unpivot_expr = unpivot_columns(ROD_SENSORS, "sensor", x="x_{0}", temperature="{0}")
    sigma = look_up("sensor", settings.sensor_sigma).alias("sigma")
    return (
        join_details_by_block(
            records_df, RUN_LINES, apparatus.positions(), ["trial_id"]
        )
        .select(*RUN_KEY_COLUMNS, "line_no", "logged_at", unpivot_expr)
        .where("x is not null and temperature is not null")
        .select(
            *RUN_KEY_COLUMNS,
            "line_no",
            "sensor",
            "logged_at",
            "x",
            "temperature",
            sigma,
        )
    )


def load_trials(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one validated row per trial, with defaults applied.

    Deduplication keeps each trial's first entry. If that entry is invalid, the trial is excluded
    even if a later entry is valid.
    """
    entries_df = read_table(spark, data_dir, "trials")
    dimension, _ = publish_trials(entries_df, f"{output_folder(spark, out)}/trial_list")
    return dimension.read()


def trial_entry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, disallowed values and duplicate trial IDs in the trial list.

    Returns one row per entry and field so the list's maintainer can correct it. Codes must match
    exactly.
    """
    return find_entry_violations(read_table(spark, data_dir, "trials"))


def sensor_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the position and measurement error of each trial's rod sensors.

    Positions are in metres from the surface and include the coupon length. Trials with an unknown
    rod or coupon are excluded.
    """
    return (
        Apparatus.read(spark, data_dir)
        .positions()
        .select("trial_id", unpivot_columns(ROD_SENSORS, "sensor", x="x_{0}"))
        .where("x is not null")
        .withColumn("sigma", look_up("sensor", settings.sensor_sigma))
    )


def sensor_readings_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot all rod temperatures to one row per reading, with its position and error.

    Includes all records, not just run tails, as input for models outside this library.
    """
    uploads = read_uploads(spark, data_dir)
    apparatus = Apparatus.read(spark, data_dir)
    return unpivot_sensor_readings(uploads, apparatus, settings)
