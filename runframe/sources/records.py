"""Clean and deduplicate the lines uploaded by networked rigs and controllers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from runframe.functions.missing import any_not_null
from runframe.operators.series import (
    RUN_LINES,
    SESSION_ROWS,
    deduplicate_rows,
    last_distinct_rows,
)
from runframe.schemas import LINE_KEY_COLUMNS, READINGS, RECORD_SCHEMA, quote_identifier
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sources.tables import read_table


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since loggers use both for missing values."""
    columns = ((quote_identifier(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            f"nanvl({name}, null) as {name}" if dtype == "double" else name
            for name, dtype in columns
        )
    )


def invalid_record_reason() -> Column:
    """Return 'no_time' or 'no_reading' for an invalid line, or null for a valid record."""
    return when(isnull("logged_at"), "no_time").when(
        ~any_not_null(READINGS), "no_reading"
    )


def filter_records(uploads: DataFrame) -> DataFrame:
    """Keep the lines with a timestamp and at least one reading. Duplicates are not removed."""
    # Filtering after `nan_to_null` would make the optimiser derive the condition once for every
    # subset of the twelve rewritten columns, which takes seconds.
    timestamped = uploads.where("logged_at is not null")
    return nan_to_null(timestamped.dropna(how="all", subset=list(READINGS)))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines for row-level processing.

    On a stream, state is kept for all lines because any of them may arrive late.
    """
    return lines.dropDuplicates(list(LINE_KEY_COLUMNS))


def records(
    uploads: DataFrame, columns: Sequence[str] = ("logged_at", *READINGS)
) -> DataFrame:
    """Return deduplicated records with `columns`, partitioned by block for run-level processing."""
    return deduplicate_rows(
        filter_records(uploads).select(*LINE_KEY_COLUMNS, *columns), RUN_LINES
    )


def get_run_tails(
    uploads: DataFrame, length: int = DEFAULT_SETTINGS.tail_length
) -> DataFrame:
    """Return the last `length` records of each run by line number, partitioned by run."""
    return last_distinct_rows(
        filter_records(uploads).select(*RECORD_SCHEMA), RUN_LINES, length
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_records")


def load_tails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return get_run_tails(read_uploads(spark, data_dir), settings.tail_length)


def deduplicate_control_log(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a controller log and split its sessions into evenly sized blocks."""
    return SESSION_ROWS.cut(
        nan_to_null(log.select("session_id", "logged_at", *columns)).distinct()
    )
