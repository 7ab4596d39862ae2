"""Audit raw files for data that staging would drop, and reconcile them with the trial list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
    when,
)

from runframe.functions.labels import ascii_lower, extract_quantity, extract_unit
from runframe.operators.sizing import ensure_parallelism
from runframe.schemas import READINGS, RUN_KEY_COLUMNS
from runframe.sources.logger_files import (
    HEADERS,
    header_cells,
    inspect_lines,
    filter_run_files,
    parse_run_start,
)
from runframe.sources.records import read_uploads, filter_records
from runframe.sources.tables import read_table

FILE_KEY_COLUMNS = ["trial_id", "file_name"]


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's lines, records, invalid cells, missing readings and ignored headers."""
    line_stats = (
        inspect_lines(filter_run_files(ensure_parallelism(files)), FILE_KEY_COLUMNS)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            count_if("is_record").alias("n_records"),
            F.sum("n_junk").alias("n_junk"),
        )
    )
    missing_readings = (
        when(~array_contains("header", HEADERS[name]), name) for name in READINGS
    )
    matched_headers = array_intersect("header", lit(list(HEADERS.values())))
    header_stats = files.withColumn("header", header_cells()).select(
        *FILE_KEY_COLUMNS,
        parse_run_start().isNull().alias("stray"),
        concat_ws(",", *missing_readings).alias("absent"),
        (size("header") - size(matched_headers)).cast("bigint").alias("n_ignored"),
    )
    audit_columns = ("n_lines", "n_records", "n_junk", "absent", "n_ignored")
    return (
        header_stats.join(line_stats, FILE_KEY_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "case when stray then 'stray' when n_records = 0 then 'no_records' else 'ok' end status",
            *(f"if(stray, null, {name}) as {name}" for name in audit_columns),
        )
    )


def audit_headers(files: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Validate each distinct header against the catalogue and report its quantity and usage."""
    file_headers = filter_run_files(files).select(
        *RUN_KEY_COLUMNS, explode(array_distinct(header_cells())).alias("header")
    )
    usage = (
        file_headers.where("header != ''")
        .groupBy("header")
        .agg(
            count("*").alias("n_files"),
            count_distinct("trial_id").alias("n_trials"),
            F.min("run_start").alias("first_run"),
            F.max("run_start").alias("last_run"),
        )
    )
    header = col("header")
    parsed = usage.withColumns(
        {"source_name": extract_quantity(header), "unit": extract_unit(header)}
    )
    expected = catalogue.selectExpr(
        "quantity", "source_name as known_name", "units as known_unit"
    )
    verdict_sql = """
        case when quantity is null then 'unknown'
             when source_name != known_name then 'wrong_case'
             when unit != known_unit then 'wrong_unit'
             else 'known' end as verdict
    """
    joined = parsed.join(
        expected, ascii_lower("source_name") == ascii_lower("known_name"), "left"
    )
    return joined.selectExpr(
        "header", "source_name", "unit", "quantity", verdict_sql, *usage.columns[1:]
    )


def reconcile_trials(
    trial_entries: DataFrame, uploads: DataFrame, files: DataFrame
) -> DataFrame:
    """Count entries, runs and run date mismatches for each trial that is listed or has runs."""
    logged_runs = (
        filter_records(uploads)
        .select(*RUN_KEY_COLUMNS)
        .distinct()
        .withColumn("is_logged", lit(True))
    )
    file_runs = (
        filter_run_files(files)
        .select(*RUN_KEY_COLUMNS)
        .withColumn("is_logged", lit(False))
    )
    daily_counts = (
        logged_runs.union(file_runs)
        .groupBy("trial_id", expr("date(run_start) as run_date"))
        .agg(
            expr("count_if(is_logged) as n_logged"),
            expr("count_if(not is_logged) as n_filed"),
        )
    )
    listed_trials = trial_entries.groupBy("trial_id").agg(
        expr("min_by(trial_date, entry_id) as trial_date"),
        expr("count(*) as n_entries"),
    )
    totals = (
        daily_counts.join(listed_trials, "trial_id", "full")
        .groupBy(*listed_trials.columns)
        .agg(
            expr("sum(n_logged) as n_logged_runs"),
            expr("sum(n_filed) as n_filed_runs"),
            expr(
                "sum(if(run_date != trial_date, n_logged + n_filed, 0)) as n_off_date"
            ),
        )
    )
    return totals.fillna(0).selectExpr(
        "trial_id",
        """case when n_entries = 0 then 'unknown'
                when n_logged_runs + n_filed_runs = 0 then 'no_runs'
                else 'ok' end as status""",
        "trial_date",
        "n_entries",
        "n_logged_runs",
        "n_filed_runs",
        "if(n_entries = 0, null, n_off_date) as n_off_date",
    )


def run_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines, cells and columns that staging would drop from each raw file.

    `status` is 'stray' for an invalid run file name, 'no_records' or 'ok'. `absent` lists the
    readings without a header, and `n_ignored` counts unknown or duplicate headers.
    """
    return audit_files(read_table(spark, data_dir, "run_files"))


def header_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run file channels with an incorrect unit or spelling, and when each first appeared.

    Returns one row per distinct header, with its catalogue validation result in `verdict`. Staging
    reads only 'known' headers.
    """
    catalogue = read_table(spark, data_dir, "column_catalogue")
    return audit_headers(read_table(spark, data_dir, "run_files"), catalogue)


def trial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted trials, listed trials without runs, and runs not started on the trial date.

    Returns one row per trial found in the trial list, the uploads or the run file folders.
    """
    trial_entries, files = (
        read_table(spark, data_dir, name) for name in ("trials", "run_files")
    )
    return reconcile_trials(trial_entries, read_uploads(spark, data_dir), files)
