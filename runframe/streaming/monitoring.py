"""Streaming rig monitoring: bath health, logging sessions, and surface temperature.

Each stream maintains running aggregates for small blocks of a run's lines. Blocks accept late data
indefinitely, and each result is a roll-up of the block-level state table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, max_by, window

from runframe.fitting.line import fit_line
from runframe.functions.missing import (
    all_not_null,
    count_non_null,
    nullify_out_of_range,
    sum_non_null,
)
from runframe.operators.joins import join_details
from runframe.operators.series import (
    series_by_range,
    max_before,
    with_window_aggregates,
    sum_before,
)
from runframe.schemas import (
    BATH_SENSORS,
    LINE_KEY_COLUMNS,
    ROD_SENSORS,
    RUN_KEY_COLUMNS,
    RUN_KEY_SCHEMA,
    WATER_SENSORS,
    double_fields,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise, output_folder
from runframe.sinks.tables import KeyedTable
from runframe.sources.records import filter_records
from runframe.sources.trials import Apparatus
from runframe.streaming.job import StreamJob, replay_uploads
from runframe.streaming.state import (
    SEEN_LINES_SCHEMA,
    update_running_totals,
    line_block,
    state_table,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
MAX_LOGGING_GAP = "10 minutes"

BLOCK_KEY_SCHEMA = {**RUN_KEY_SCHEMA, "block": "bigint"}
SLOT_KEY_SCHEMA = {**BLOCK_KEY_SCHEMA, "slot_start": "timestamp_ntz"}
BATH_SLOT_SCHEMA = {
    **SLOT_KEY_SCHEMA,
    **dict.fromkeys(("n_records", "n_bad", "n_water", "n_pressure"), "bigint"),
    **double_fields("sum_water", "sum_pressure", "max_t_0"),
}
LOGGING_SLOT_SCHEMA = {
    **SLOT_KEY_SCHEMA,
    **dict.fromkeys(("began_at", "ended_at"), "timestamp_ntz"),
    "n_records": "bigint",
}
SURFACE_BLOCK_SCHEMA = {
    **BLOCK_KEY_SCHEMA,
    **dict.fromkeys(("n_estimates", "latest_line"), "bigint"),
    **double_fields("latest_t_s", "peak_t_s"),
}

TRIAL_SLOTS = series_by_range(["trial_id"], ["began_at", "run_start", "block"])


def _slot_start(duration: str) -> Column:
    return window("logged_at", duration)["start"].alias("slot_start")


class BathHealth(StreamJob):
    """Compute sliding-window bath metrics from tumbling windows (slots) of one slide interval."""

    @property
    def table(self) -> KeyedTable:
        return state_table(
            self.spark,
            f"{self.folder}/bath_slots",
            BATH_SLOT_SCHEMA | SEEN_LINES_SCHEMA,
            list(SLOT_KEY_SCHEMA),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        ranges = self.settings.allowed_ranges
        row_metrics = {
            "n_records": lit(1),
            "n_bad": (~all_not_null(BATH_SENSORS)).cast("int"),
            "n_water": count_non_null(WATER_SENSORS),
            "n_pressure": count_non_null(["pressure"]),
            "sum_water": sum_non_null(WATER_SENSORS),
            "sum_pressure": sum_non_null(["pressure"]),
        }
        valid_readings = {
            name: nullify_out_of_range(name, *ranges[name]) for name in BATH_SENSORS
        }
        lines_df = (
            filter_records(batch_df)
            .withColumns(valid_readings)
            .select(
                *LINE_KEY_COLUMNS,
                line_block(),
                _slot_start(WINDOW_SLIDE),
                col("t_0").alias("max_t_0"),
                *(metric.alias(name) for name, metric in row_metrics.items()),
            )
        )
        sum_exprs = {name: f"sum({name})" for name in row_metrics}
        update_running_totals(
            self.table, lines_df, sum_exprs | {"max_t_0": "max(max_t_0)"}
        )

    def result(self) -> DataFrame:
        window_start = window("slot_start", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
            "window_start"
        )
        return (
            self.table.read()
            .select("*", window_start)
            .groupBy("trial_id", "window_start")
            .agg(
                expr("sum(n_records) as n_records"),
                expr("sum(n_bad) as n_bad"),
                expr("try_divide(sum(sum_water), sum(n_water)) as mean_water"),
                expr("try_divide(sum(sum_pressure), sum(n_pressure)) as mean_pressure"),
                expr("max(max_t_0) as max_t_0"),
            )
        )


class LoggingPeriods(StreamJob):
    """Sessionise records by merging tumbling windows (slots) as long as the maximum session gap.

    A session cannot split within a slot, so each slot only needs its first and last timestamps and
    record count. A late record updates one slot, regardless of the length of the sessions it merges.
    """

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/logging_slots"
        return state_table(
            self.spark,
            path,
            LOGGING_SLOT_SCHEMA | SEEN_LINES_SCHEMA,
            list(SLOT_KEY_SCHEMA),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        time_bounds = (
            col("logged_at").alias(name) for name in ("began_at", "ended_at")
        )
        slot_keys = line_block(), _slot_start(MAX_LOGGING_GAP)
        lines_df = filter_records(batch_df).select(
            *LINE_KEY_COLUMNS, *slot_keys, *time_bounds, lit(1).alias("n_records")
        )
        agg_funcs = {"began_at": "min", "ended_at": "max", "n_records": "sum"}
        update_running_totals(
            self.table,
            lines_df,
            {name: f"{func}({name})" for name, func in agg_funcs.items()},
        )

    def result(self) -> DataFrame:
        slots_df = self.table.read().select(*LOGGING_SLOT_SCHEMA)
        flagged_df = with_window_aggregates(
            slots_df, TRIAL_SLOTS, last_heard=max_before(col("ended_at"))
        ).selectExpr(
            "*",
            f"int((began_at > last_heard + interval {MAX_LOGGING_GAP}) is not false) as opens",
        )
        sessions_df = (
            with_window_aggregates(
                flagged_df, TRIAL_SLOTS, opened=sum_before(col("opens"))
            )
            .groupBy("trial_id", expr("opened + opens as period_no"))
            .agg(
                F.min("began_at").alias("began_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_records").alias("n_records"),
                count_distinct("run_start").alias("n_runs"),
            )
        )
        return sessions_df.drop("period_no")


@dataclass(frozen=True, kw_only=True)
class SurfaceEstimates(StreamJob):
    """Estimate the surface temperature from each incoming record using a linear fit."""

    positions: DataFrame

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/estimates"
        return state_table(
            self.spark,
            path,
            SURFACE_BLOCK_SCHEMA | SEEN_LINES_SCHEMA,
            list(BLOCK_KEY_SCHEMA),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        records_df = filter_records(batch_df).select(*LINE_KEY_COLUMNS, *ROD_SENSORS)
        profiles_df = join_details(
            records_df, self.positions, ["trial_id"]
        ).withColumns({f"n_{sensor}": lit(1) for sensor in ROD_SENSORS})
        estimates_df = (
            fit_line(profiles_df, self.settings)
            .where("n_sensors >= 2")
            .select(
                *LINE_KEY_COLUMNS,
                line_block(),
                lit(1).alias("n_estimates"),
                col("line_no").alias("latest_line"),
                *(col("intercept").alias(name) for name in ("latest_t_s", "peak_t_s")),
            )
        )
        agg_exprs = {
            "n_estimates": "sum(n_estimates)",
            "latest_line": "max(latest_line)",
            "latest_t_s": "max_by(latest_t_s, latest_line)",
            "peak_t_s": "max(peak_t_s)",
        }
        update_running_totals(self.table, estimates_df, agg_exprs)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(*RUN_KEY_COLUMNS)
            .agg(
                F.sum("n_estimates").alias("n_estimates"),
                F.max("latest_line").alias("latest_line"),
                max_by("latest_t_s", "latest_line").alias("latest_t_s"),
                F.max("peak_t_s").alias("peak_t_s"),
            )
        )


def stream_window_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Monitor each trial's bath over ten-minute sliding windows as its records arrive.

    Returns one row per trial and non-empty window. Bath means use in-range values only, and `n_bad`
    counts records with a missing or out-of-range bath reading.
    """
    job = BathHealth(spark, f"{output_folder(spark, out)}/window_health", settings)
    return replay_uploads(job, data_dir)


def stream_logging_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Group each trial's incoming records into logging sessions.

    Returns one row per session. A gap of over ten minutes ends a session, unless late data fills it.
    """
    job = LoggingPeriods(
        spark, f"{output_folder(spark, out)}/logging_sessions", settings
    )
    return replay_uploads(job, data_dir)


def stream_surface_estimates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Track each run's latest and peak surface temperature estimates.

    Every record with readings from at least two rod sensors at known positions yields an estimate,
    so operators need not wait for the run to end.
    """
    positions_df = materialise(Apparatus.read(spark, data_dir).positions(), "positions")
    job_dir = f"{output_folder(spark, out)}/surface_estimates"
    return replay_uploads(
        SurfaceEstimates(spark, job_dir, settings, positions=positions_df), data_dir
    )
