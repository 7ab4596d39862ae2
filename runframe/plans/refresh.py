"""Incremental refresh of published results for late-arriving logger lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, when

from runframe.fitting.rod import ROD_FIT_COLUMNS, fit_rod
from runframe.functions.missing import all_not_null, nullify_out_of_range
from runframe.functions.times import is_late_arrival
from runframe.operators.aggregates import aggregate
from runframe.operators.joins import join_details
from runframe.operators.series import (
    last_before,
    last_rows,
    with_window_aggregates_by_range,
)
from runframe.plans.results import (
    ACCEPTED,
    ResultTables,
    average_runs,
    check_results,
    check_staged,
    finalise_results,
    publish_results,
    staged_tails_table,
)
from runframe.schemas import LINE_KEY_COLUMNS, RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise, output_folder
from runframe.sinks.tables import KeyedTable
from runframe.sources.records import read_uploads, filter_records, get_run_tails
from runframe.sources.trials import Apparatus


def find_changed_tails(
    staged: DataFrame, uploads: DataFrame, tail_length: int
) -> DataFrame:
    """Return the full updated tail, flagged `changed`, of each run whose staged tail the uploads modify."""
    new_lines = materialise(get_run_tails(uploads, tail_length), "new-lines").join(
        staged, list(LINE_KEY_COLUMNS), "anti"
    )
    existing_lines = staged.join(new_lines, list(RUN_KEY_COLUMNS), "semi").withColumn(
        "new", lit(False)
    )
    candidates = existing_lines.unionByName(new_lines.withColumn("new", lit(True)))
    merged = last_rows(candidates, RUN_KEY_COLUMNS, ["line_no"], tail_length)
    flagged = merged.selectExpr(
        "*", "max(new) over (partition by trial_id, run_start) as changed"
    )
    return flagged.where("changed").drop("new")


def find_affected_trials(
    tail_records: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs and records of the trials whose results may be affected by `changed` records.

    Superheat makes the runs of a trial interdependent, and forward-filling propagates a change to
    later trials until one has its own valid value in every channel. Each trial's first record is
    forward-filled from earlier trials, so the rest of the table is not needed.
    """
    ranges = settings.allowed_ranges
    sort_key = "struct(run_start, line_no)"
    rows = tail_records.withColumns(
        {name: nullify_out_of_range(name, *ranges[name]) for name in ranges}
    )
    trials = rows.groupBy("trial_id").agg(
        expr("max(changed) as changed"),
        expr(f"min({sort_key}) as first_place"),
        *(aggregate("last", name, sort_key).alias(name) for name in ranges),
    )
    propagates_change = when(col("changed"), True).when(
        all_not_null(list(ranges)), False
    )
    fill_values = {f"carried_{name}": last_before(col(name)) for name in ranges}
    flagged = with_window_aggregates_by_range(
        trials, [], ["trial_id"], reached=last_before(propagates_change), **fill_values
    )
    affected_trials = flagged.where("changed or reached").select(
        "trial_id", "first_place", *fill_values
    )
    affected_trials = materialise(affected_trials, "reached-trials")
    filled_columns = {
        name: expr(
            f"if({sort_key} = first_place, coalesce({name}, carried_{name}), {name})"
        )
        for name in ranges
    }
    records = join_details(rows, affected_trials, ["trial_id"]).withColumns(
        filled_columns
    )
    return affected_trials.select("trial_id"), records


def merge_uploads(
    uploads: DataFrame,
    staged: KeyedTable,
    apparatus: Apparatus,
    output: ResultTables,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Incrementally merge new uploads into the staged tails, results and quarantine tables.

    Earlier uploads are not reread, only affected trials are recomputed, and a run's existing fit is
    reused unless its tail changed. The staging table is written last to keep retries idempotent: a
    rerun before that write detects the same changes and completes the merge, and a later one is a no-op.
    """
    old_tails = check_staged(staged)
    new_tails = materialise(
        find_changed_tails(old_tails, uploads, settings.tail_length), "new-tails"
    )
    if new_tails.isEmpty():
        return

    def exclude_changed_runs(rows: DataFrame) -> DataFrame:
        return rows.join(new_tails, list(RUN_KEY_COLUMNS), "anti")

    current_tails = (
        exclude_changed_runs(old_tails)
        .withColumn("changed", lit(False))
        .unionByName(new_tails)
    )
    affected_trials, records = find_affected_trials(current_tails, settings)
    old_results = output.results.read().join(affected_trials, "trial_id", "semi")
    old_rejections = output.quarantine.read().join(affected_trials, "trial_id", "semi")

    reusable_fits = exclude_changed_runs(old_results).select(
        *RUN_KEY_COLUMNS, struct(*ROD_FIT_COLUMNS).alias("kept_fit")
    )
    averaged = average_runs(records, apparatus, settings).join(
        reusable_fits, list(RUN_KEY_COLUMNS), "left"
    )
    runs = materialise(averaged, "averaged-runs")
    results = finalise_results(
        _fill_missing_fits(runs.where(ACCEPTED), settings), settings
    )

    output.results.merge_differences(
        old_results, results, lambda df: check_results(df, settings)
    )
    output.quarantine.merge_differences(old_rejections, runs.where(f"not ({ACCEPTED})"))
    staged.merge(new_tails)


def _fill_missing_fits(runs: DataFrame, settings: Settings) -> DataFrame:
    """Reuse `kept_fit` where it is present and fit the remaining runs."""
    reused = runs.where("kept_fit is not null").select("*", "kept_fit.*")
    refitted = fit_rod(runs.where("kept_fit is null"), settings).select(*reused.columns)
    return reused.unionByName(materialise(refitted, "refitted-runs"))


def refresh_results(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Publish results from on-time lines, then merge in the late-arriving lines.

    `n_late` counts the late records in a run's final tail, and `is_new` flags runs that had no
    result before the merge.
    """
    uploads = read_uploads(spark, data_dir)
    apparatus = Apparatus.read(spark, data_dir)
    folder = output_folder(spark, out)
    on_time_uploads = uploads.where(~is_late_arrival())
    staged = staged_tails_table(spark, folder).replace(
        get_run_tails(on_time_uploads, settings.tail_length)
    )
    output = ResultTables.in_folder(spark, folder)
    publish_results(staged, apparatus, output, settings)
    previously_published = output.results.read().select(
        *RUN_KEY_COLUMNS, lit(False).alias("is_new")
    )

    late_uploads = uploads.where(is_late_arrival())
    merge_uploads(late_uploads, staged, apparatus, output, settings)

    late_keys = filter_records(late_uploads).select(*LINE_KEY_COLUMNS).distinct()
    late_lines = staged.read().join(late_keys, list(LINE_KEY_COLUMNS), "semi")
    return (
        output.results.read()
        .select(*RUN_KEY_COLUMNS, "t_5", "pressure", "t_w", "t_s", "q_s", "dt")
        .join(
            late_lines.groupBy(*RUN_KEY_COLUMNS).agg(count("*").alias("n_late")),
            list(RUN_KEY_COLUMNS),
            "left",
        )
        .join(previously_published, list(RUN_KEY_COLUMNS), "left")
        .fillna({"n_late": 0, "is_new": True})
    )
