"""Streaming per-run tail averages, computed from uploaded lines or run file change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)

from runframe.operators.aggregates import summarise
from runframe.operators.reshape import conform_to_schema
from runframe.schemas import (
    CHANGE_VERSION_SCHEMA,
    METAL_SENSORS,
    READINGS,
    RUN_KEY_COLUMNS,
    RUN_KEY_SCHEMA,
    double_fields,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import output_folder, temporary
from runframe.sinks.tables import KeyedTable
from runframe.sources.deliveries import delivery_number
from runframe.sources.logger_files import (
    get_latest_changes,
    last_records,
    filter_run_files,
    with_record_count,
)
from runframe.sources.records import get_run_tails
from runframe.sources.tables import read_table
from runframe.streaming.job import REPLAY_DELIVERIES, StreamJob, replay, replay_uploads
from runframe.streaming.state import state_table

_LINE_FIELDS = ",".join(f"{name}:double" for name in READINGS)
RUN_TAIL_SCHEMA = {
    **RUN_KEY_SCHEMA,
    **dict.fromkeys(("n_records", "first_line", "last_line"), "bigint"),
    **double_fields(*READINGS),
    "tail": f"array<struct<line_no:bigint,{_LINE_FIELDS}>>",
}
FILE_AVERAGES_SCHEMA = {
    **RUN_KEY_SCHEMA,
    **CHANGE_VERSION_SCHEMA,
    "n_records": "bigint",
    **double_fields(*METAL_SENSORS),
}


class TailMeans(StreamJob):
    """Maintain each run's tail and its means as the only state. Duplicate lines have no effect."""

    @property
    def table(self) -> KeyedTable:
        return state_table(
            self.spark, f"{self.folder}/tail_means", RUN_TAIL_SCHEMA, RUN_KEY_COLUMNS
        )

    def absorb(self, batch_df: DataFrame) -> None:
        incoming_df = (
            get_run_tails(batch_df, self.settings.tail_length)
            .groupBy(*RUN_KEY_COLUMNS)
            .agg(collect_list(struct("line_no", *READINGS)).alias("arrived"))
        )
        with temporary(incoming_df, "arrived-tails") as staged_df:
            self.table.merge(self._changed_tails(staged_df))

    def result(self) -> DataFrame:
        return self.table.read().select(*RUN_TAIL_SCHEMA).drop("tail")

    def _changed_tails(self, incoming_df: DataFrame) -> DataFrame:
        tail_length = self.settings.tail_length
        existing_df = self.table.look_up(incoming_df).selectExpr(
            *RUN_KEY_COLUMNS, "tail as known"
        )
        merged_lines_sql = "array_union(arrived, coalesce(known, array()))"
        changed_df = (
            incoming_df.join(existing_df, list(RUN_KEY_COLUMNS), "left")
            .selectExpr(
                *RUN_KEY_COLUMNS,
                "known",
                f"slice(sort_array({merged_lines_sql}, false), 1, {tail_length}) as tail",
            )
            .where("tail.line_no is distinct from known.line_no")
        )
        return (
            changed_df.select(*RUN_KEY_COLUMNS, inline("tail"))
            .groupBy(*RUN_KEY_COLUMNS)
            .agg(
                count("*").alias("n_records"),
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
                *(expr(f"avg({name}) as {name}") for name in READINGS),
                sort_array(collect_list(struct("line_no", *READINGS)), False).alias(
                    "tail"
                ),
            )
        )


class FileAverages(StreamJob):
    """Maintain per-file averages. Upserts and deletes are versioned, so batches may arrive out of order."""

    source = "run_file_changes"

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/file_averages"
        return KeyedTable(
            self.spark,
            path,
            FILE_AVERAGES_SCHEMA,
            keys=RUN_KEY_COLUMNS,
            version=tuple(CHANGE_VERSION_SCHEMA),
        )

    def load(self, files_df: DataFrame) -> None:
        """Initialise the table from a snapshot of the files taken before any change events."""
        snapshot_schema = {
            **RUN_KEY_SCHEMA,
            **CHANGE_VERSION_SCHEMA,
            "file_content": "string",
        }
        self.table.replace(
            self._averages(
                conform_to_schema(filter_run_files(files_df), snapshot_schema)
            )
        )

    def absorb(self, batch_df: DataFrame) -> None:
        latest_changes_df = get_latest_changes(filter_run_files(batch_df))
        self.table.merge(
            self._averages(latest_changes_df.where("file_content is not null")),
            deletes=latest_changes_df,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("changed_at")

    def _averages(self, files_df: DataFrame) -> DataFrame:
        group_columns = (*RUN_KEY_COLUMNS, *CHANGE_VERSION_SCHEMA, "n_records")
        tail_df = last_records(
            with_record_count(files_df), group_columns, self.settings.tail_length
        )
        return summarise(tail_df, group_columns, dict.fromkeys(METAL_SENSORS, "mean"))


def stream_tail_means(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Incrementally update each run's tail averages as its lines arrive.

    Returns one row per run, equivalent to averaging `get_run_tails` regardless of arrival order.
    """
    job = TailMeans(spark, f"{output_folder(spark, out)}/tail_means", settings)
    return replay_uploads(job, data_dir)


def stream_file_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Incrementally update per-run averages as run files are uploaded, replaced and deleted.

    Returns one row per file that has records. `n_records` is the file's total record count, and
    the temperatures are means over its tail.
    """
    job = FileAverages(spark, f"{output_folder(spark, out)}/file_changes", settings)
    job.load(read_table(spark, data_dir, "run_files"))
    changes_df = read_table(spark, data_dir, job.source)
    delivery_col = delivery_number(changes_df, col("change_id"), REPLAY_DELIVERIES)
    return replay(job, changes_df, delivery_col, REPLAY_DELIVERIES)
