"""Streaming alerts for surface dryout, detected as an accelerating temperature rise.

A late record can add or retract an alarm anywhere in a run, so the points of each block of lines
are kept in a state table, and a micro-batch looks up only the affected blocks. The table also holds
each block's alarms and its first and last few points, used to detect alarms across block boundaries.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    min_by,
    struct,
)

from runframe.schemas import RUN_KEY_COLUMNS, RUN_KEY_SCHEMA
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import output_folder, temporary
from runframe.sinks.tables import KeyedTable
from runframe.sources.records import filter_records
from runframe.streaming.job import StreamJob, replay_uploads
from runframe.streaming.state import line_block, state_table

CONSECUTIVE_RISES = 3
MIN_RISE_KELVIN = 1.0

_POINTS_TYPE = "array<struct<line_no:bigint,logged_at:timestamp_ntz,t_5:double>>"
BLOCK_KEY_SCHEMA = {**RUN_KEY_SCHEMA, "block": "bigint"}
BLOCK_POINTS_SCHEMA = {
    **BLOCK_KEY_SCHEMA,
    **dict.fromkeys(("points", "head", "tail", "alarms"), _POINTS_TYPE),
}
ALERT_SCHEMA = {
    **RUN_KEY_SCHEMA,
    "first_line": "bigint",
    "first_at": "timestamp_ntz",
    "n_alarms": "bigint",
    "peak_t_5": "double",
}


def _alarm_points_sql(points: str) -> str:
    """Build SQL that filters a sorted array to the points ending a streak of increasing rises."""
    rises = [
        f"get({points}, i - {lag}).t_5 - get({points}, i - {lag + 1}).t_5"
        for lag in reversed(range(CONSECUTIVE_RISES))
    ]
    is_accelerating = " and ".join(
        f"{a} < {b}" for a, b in pairwise([f"{MIN_RISE_KELVIN}d", *rises])
    )
    return f"filter({points}, (point, i) -> {is_accelerating})"


class OverheatAlerts(StreamJob):
    @property
    def blocks(self) -> KeyedTable:
        return state_table(
            self.spark,
            f"{self.folder}/blocks",
            BLOCK_POINTS_SCHEMA,
            list(BLOCK_KEY_SCHEMA),
        )

    @property
    def alerts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/alerts", ALERT_SCHEMA, keys=RUN_KEY_COLUMNS
        )

    def absorb(self, batch: DataFrame) -> None:
        new_points = (
            filter_records(batch)
            .where("t_5 is not null")
            .withColumn("point", struct("line_no", "logged_at", "t_5"))
            .groupBy(*RUN_KEY_COLUMNS, line_block())
            .agg(collect_set("point").alias("arrived"))
        )
        with temporary(new_points, "arrived-points") as materialised:
            self._update_blocks(materialised)
            self._update_alerts(materialised.select(*RUN_KEY_COLUMNS))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update_blocks(self, new_points: DataFrame) -> None:
        existing = self.blocks.look_up(new_points).select(
            *BLOCK_KEY_SCHEMA, col("points").alias("known")
        )
        all_points = expr("sort_array(concat(arrived, coalesce(known, array())))")
        distinct_points = expr(
            "filter(lines, (point, i) -> not point <=> get(lines, i - 1))"
        )
        merged = new_points.join(existing, list(BLOCK_KEY_SCHEMA), "left").withColumn(
            "lines", all_points
        )
        blocks = merged.withColumn("points", distinct_points).selectExpr(
            "*",
            f"slice(points, 1, {CONSECUTIVE_RISES}) as head",
            f"{_trailing_points_sql('points')} as tail",
            f"{_alarm_points_sql('points')} as alarms",
        )
        self.blocks.merge(blocks)

    def _update_alerts(self, affected_runs: DataFrame) -> None:
        # Blocks are never empty, so N preceding blocks contain at least N preceding points.
        lookback_window = (
            Window.partitionBy(*RUN_KEY_COLUMNS)
            .orderBy("block")
            .rowsBetween(-CONSECUTIVE_RISES, -1)
        )
        alarms = (
            self.blocks.look_up(affected_runs)
            .withColumn("before", flatten(collect_list("tail").over(lookback_window)))
            .withColumn(
                "border", expr(f"concat({_trailing_points_sql('before')}, head)")
            )
            .selectExpr(
                *RUN_KEY_COLUMNS,
                f"inline(concat({_alarm_points_sql('border')}, alarms))",
            )
        )
        alerts = alarms.groupBy(*RUN_KEY_COLUMNS).agg(
            F.min("line_no").alias("first_line"),
            min_by("logged_at", "line_no").alias("first_at"),
            count("*").alias("n_alarms"),
            F.max("t_5").alias("peak_t_5"),
        )
        self.alerts.merge(alerts, deletes=affected_runs)


def _trailing_points_sql(points: str) -> str:
    return f"reverse(slice(reverse({points}), 1, {CONSECUTIVE_RISES}))"


def stream_overheat_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Emit an alert for each run whose near-surface temperature shows thermal runaway.

    A record triggers an alarm if it ends three consecutive rises, each above one kelvin and larger
    than the previous one. Returns one row per run with at least one alarm.
    """
    job = OverheatAlerts(
        spark, f"{output_folder(spark, out)}/overheat_alerts", settings
    )
    return replay_uploads(job, data_dir)
