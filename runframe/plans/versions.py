"""Save and compare named versions of a study's results and metrics."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from runframe.plans.metrics import metrics_document
from runframe.plans.study import Study
from runframe.schemas import (
    RESULT_SCHEMA,
    RUN_KEY_COLUMNS,
    RUN_KEY_SCHEMA,
    double_fields,
)
from runframe.settings import ROD_PARAMETERS
from runframe.sinks.tables import CsvTable, Table
from runframe.sources.logger_files import filter_run_files

COMPARED_COLUMNS = ("t_s", "q_s", "dt")
TOLERANCE = 0.01

RUN_CHANGE_SCHEMA = {
    **RUN_KEY_SCHEMA,
    "status": "string",
    "file_touched": "boolean",
    **double_fields(
        *(f"{name}_{side}" for name in COMPARED_COLUMNS for side in ("old", "new"))
    ),
}
METRIC_CHANGE_SCHEMA = {"metric": "string", **double_fields("old", "new", "difference")}

# Versions may have different free parameters, so include an error column for every parameter.
_ERROR_COLUMNS = tuple(f"{name}_err" for name in ROD_PARAMETERS)


class Comparison(NamedTuple):
    runs: Table
    metrics: Table


@dataclass(frozen=True)
class VersionStore:
    """Immutable, named snapshots stored alongside a study's outputs."""

    spark: SparkSession
    folder: str

    def keep(self, name: str, study: Study) -> None:
        """Refresh the study's results and metrics, then save them as a new named version."""
        if self.results(name).folders():
            raise FileExistsError(f"there already is a version named {name}")
        study.run(target="fit_metrics")
        # Write the results last, so their presence marks the version as complete.
        self.metrics(name).replace(study.stages["fit_metrics"].output.read())
        self.results(name).replace(study.stages["run_results"].output.read())

    def results(self, name: str) -> Table:
        return Table(self.spark, f"{self._folder(name)}/results", RESULT_SCHEMA)

    def metrics(self, name: str) -> Table:
        return metrics_document(
            self.spark, f"{self._folder(name)}/metrics", _ERROR_COLUMNS
        )

    def compare(
        self, old: str, new: str, file_changes_df: DataFrame | None = None
    ) -> Comparison:
        """Publish the diff between two saved versions without recomputing either."""
        run_diff_df = compare_runs(
            self.results(old).read(), self.results(new).read(), file_changes_df
        )
        metric_diff_df = compare_metrics(
            self.metrics(old).read(), self.metrics(new).read()
        )
        folder = f"{self.folder}/comparisons/{old}/{new}"
        return Comparison(
            Table(self.spark, f"{folder}/runs", RUN_CHANGE_SCHEMA).replace(run_diff_df),
            CsvTable(self.spark, f"{folder}/metrics", METRIC_CHANGE_SCHEMA).replace(
                metric_diff_df
            ),
        )

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"{name!r} is no name for a version; use letters, digits, . and -"
            )
        return f"{self.folder}/versions/{name}"


def compare_runs(
    old_df: DataFrame, new_df: DataFrame, file_changes_df: DataFrame | None = None
) -> DataFrame:
    """Classify each run in either version as 'added', 'removed', 'changed' or 'same'.

    If `file_changes_df` is given, `file_touched` flags runs whose file appears in it. A run with an
    unmodified file can still change through a repair or its trial's bath temperature.
    """

    def select_with_suffix(results_df: DataFrame, suffix: str) -> DataFrame:
        aliased_columns = (
            col(column).alias(f"{column}_{suffix}") for column in COMPARED_COLUMNS
        )
        return results_df.select(
            *RUN_KEY_COLUMNS, lit(True).alias(f"in_{suffix}"), *aliased_columns
        )

    changed_condition = " or ".join(
        f"coalesce(abs({name}_new - {name}_old) > {TOLERANCE}d, not {name}_new <=> {name}_old)"
        for name in COMPARED_COLUMNS
    )
    status_expr = f"""
        case when in_old is null then 'added' when in_new is null then 'removed'
             when {changed_condition} then 'changed' else 'same' end as status
    """
    diff_df = (
        select_with_suffix(old_df, "old")
        .join(select_with_suffix(new_df, "new"), list(RUN_KEY_COLUMNS), "full")
        .selectExpr("*", status_expr)
    )
    if file_changes_df is None:
        return diff_df.withColumn("file_touched", lit(None).cast("boolean")).select(
            *RUN_CHANGE_SCHEMA
        )
    touched_runs_df = (
        filter_run_files(file_changes_df)
        .selectExpr(*RUN_KEY_COLUMNS, "true as file_touched")
        .distinct()
    )
    return (
        diff_df.join(touched_runs_df, list(RUN_KEY_COLUMNS), "left")
        .fillna({"file_touched": False})
        .select(*RUN_CHANGE_SCHEMA)
    )


def compare_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old value, new value and difference for each metric in either version."""
    error_metrics = [
        f"{column}.{stat}" for column in _ERROR_COLUMNS for stat in ("med", "max")
    ]
    map_entries = ", ".join(
        f"'{n}', double({n})" for n in (*error_metrics, "n_runs", "fit_failure_rate")
    )

    def unpivot_metrics(metrics_df: DataFrame, value_column: str) -> DataFrame:
        return metrics_df.selectExpr(
            f"explode(map({map_entries})) as (metric, {value_column})"
        ).dropna()

    joined_df = unpivot_metrics(old_df, "old").join(
        unpivot_metrics(new_df, "new"), "metric", "full"
    )
    return joined_df.withColumn("difference", col("new") - col("old")).orderBy("metric")
