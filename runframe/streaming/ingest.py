"""Streaming ingestion that deduplicates uploaded lines and quarantines invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from runframe.functions.missing import all_not_null
from runframe.operators.checks import in_range
from runframe.schemas import LINE_KEY_COLUMNS, REQUIRED_READINGS, string_fields
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import output_folder, temporary
from runframe.sinks.tables import KeyedTable
from runframe.sources.records import (
    deduplicate_lines,
    invalid_record_reason,
    nan_to_null,
)
from runframe.sources.tables import INPUT_SCHEMAS
from runframe.streaming.job import StreamJob, replay_uploads
from runframe.streaming.state import state_table

STORED_LINE_SCHEMA = {
    **INPUT_SCHEMAS["run_records"],
    **string_fields("outcome", "store"),
}


class Ingest(StreamJob):
    """Write accepted and quarantined lines to partitions of one table, so a batch commits atomically.

    The stored lines are the only state: each batch is deduplicated against them by key.
    """

    @property
    def table(self) -> KeyedTable:
        return state_table(
            self.spark,
            f"{self.folder}/lines",
            STORED_LINE_SCHEMA,
            LINE_KEY_COLUMNS,
            store="store",
        )

    def absorb(self, batch_df: DataFrame) -> None:
        lines_df = deduplicate_lines(nan_to_null(batch_df)).withColumn(
            "outcome", self._outcome()
        )
        routed_df = lines_df.selectExpr(
            "*", "if(outcome = 'accepted', 'accepted', 'quarantine') store"
        )
        with temporary(routed_df, "arrived-lines") as staged_df:
            self.table.merge(
                staged_df.join(
                    self.table.look_up(staged_df), list(LINE_KEY_COLUMNS), "anti"
                )
            )

    def accepted(self) -> DataFrame:
        return self._stored().where("store = 'accepted'").drop("store", "outcome")

    def quarantine(self) -> DataFrame:
        return self._stored().where("store = 'quarantine'").drop("store")

    def result(self) -> DataFrame:
        return (
            self._stored()
            .groupBy("trial_id", "outcome")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("run_start").alias("n_runs"),
                F.max("received_at").alias("last_received"),
            )
        )

    def _stored(self) -> DataFrame:
        return self.table.read().select(*STORED_LINE_SCHEMA)

    def _outcome(self) -> Column:
        range_checks = (
            in_range(name, *bounds)
            for name, bounds in self.settings.allowed_ranges.items()
        )
        return (
            invalid_record_reason()
            .when(~all_not_null(REQUIRED_READINGS), "incomplete")
            .when(expr(" and ".join(check.holds for check in range_checks)), "accepted")
            .otherwise("out_of_range")
        )


def stream_ingest_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Ingest uploads as a stream and return counts per trial and validation outcome.

    Each line is stored once with its `outcome`: 'no_time', 'no_reading', 'incomplete',
    'out_of_range' or 'accepted'.
    """
    job = Ingest(spark, f"{output_folder(spark, out)}/ingest_records", settings)
    return replay_uploads(job, data_dir)
