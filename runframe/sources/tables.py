"""The laboratory's input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, Row, SparkSession

from runframe.operators.reshape import conform_to_schema
from runframe.schemas import (
    READINGS,
    ROD_SENSORS,
    RUN_KEY_SCHEMA,
    TRIAL_DETAILS_SCHEMA,
    to_ddl,
    double_fields,
    string_fields,
)

INPUT_SCHEMAS = {
    "run_records": {
        **RUN_KEY_SCHEMA,
        "line_no": "bigint",
        "logged_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **double_fields(*READINGS),
    },
    "run_files": {"trial_id": "bigint", **string_fields("file_name", "file_content")},
    "run_file_changes": {
        "change_id": "bigint",
        "trial_id": "bigint",
        "file_name": "string",
        "changed_at": "timestamp_ntz",
        **string_fields("change_kind", "file_content"),
    },
    "heatup_files": string_fields("file_name", "file_content"),
    "literature_files": string_fields("file_path", "file_content"),
    "control_log": {
        "session_id": "bigint",
        "logged_at": "timestamp_ntz",
        **double_fields(*ROD_SENSORS, "t_s_logged", "setpoint"),
    },
    "trials": {
        "entry_id": "bigint",
        "trial_id": "bigint",
        "trial_date": "date",
        **TRIAL_DETAILS_SCHEMA,
        "remark": "string",
    },
    "rod_sensors": {**string_fields("rod", "sensor"), "pos_in": "double"},
    "coupons": {"coupon": "string", "length_in": "double"},
    "conductivity": {"material": "string", **double_fields("kelvin", "k")},
    "column_catalogue": {
        "quantity": "string",
        "place": "int",
        **string_fields("dtype", "units", "agg", "source_name", "pretty_name"),
    },
}

MAX_CONFIGURATION_ROWS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a manually maintained table from `<name>.csv` and cast it to its declared schema.

    Columns are matched by header name and may be omitted. A cell of the wrong type fails the job.
    """
    raw_df = spark.read.csv(
        f"{folder}/{name}.csv", header=True, escape='"', multiLine=True
    )
    if unknown := [
        column for column in raw_df.columns if column not in INPUT_SCHEMAS[name]
    ]:
        raise ValueError(f"{name}.csv has the unknown columns {unknown}")
    return conform_to_schema(raw_df, INPUT_SCHEMAS[name])


def collect_configuration_rows(df: DataFrame, name: str) -> list[Row]:
    """Collect a configuration table used to build query plans, raising if it has too many rows."""
    rows = df.limit(MAX_CONFIGURATION_ROWS + 1).collect()
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"{name} is configuration and may have {MAX_CONFIGURATION_ROWS} rows"
        )
    return rows
