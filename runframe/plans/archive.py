"""Long-term storage of uploads: a cleaned monthly archive and HyperLogLog activity sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from runframe.functions.missing import count_non_null
from runframe.operators.checks import Check, enforce_checks
from runframe.schemas import LINE_KEY_COLUMNS, READINGS, RUN_KEY_COLUMNS
from runframe.sinks.scratch import output_folder
from runframe.sinks.tables import SlicedTable, Table
from runframe.sources.records import (
    read_uploads,
    filter_records,
    invalid_record_reason,
    nan_to_null,
)
from runframe.sources.tables import INPUT_SCHEMAS

ARRIVAL_MONTH_EXPR = "trunc(date(received_at), 'month') as month_start"
ROW_COUNT_CHECK = Check(
    "n_raw", "accounted_for", "n_raw = n_repeats + n_quarantined + n_records"
)

# 2**14 registers keep a sketch within 16 KB and its standard error below 1%.
SKETCH_BITS = 14
MONTHLY_ACTIVITY_SCHEMA = {
    "month": "string",
    "n_rows": "bigint",
    "runs": "binary",
    "trials": "binary",
}


class Archive:
    """Deduplicated records partitioned by arrival month, plus a quarantine table of invalid lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = {**INPUT_SCHEMAS["run_records"], "month_start": "date"}
        layout = {
            "partition_by": {"month_start": "month_start"},
            "sort_by": LINE_KEY_COLUMNS,
        }
        self.records = SlicedTable(spark, f"{folder}/records", schema, **layout)
        self.quarantine = SlicedTable(
            spark, f"{folder}/quarantine", {**schema, "reason": "string"}
        )

    def replace(self, uploads: DataFrame) -> None:
        for table, df in self._sorted_out(uploads):
            table.replace(df)

    def replace_month(self, uploads: DataFrame, year: int, month: int) -> None:
        """Overwrite one month of the archive, leaving the files of other months untouched."""
        for table, df in self._sorted_out(uploads):
            table.replace_where(f"month_start = make_date({year:d}, {month:d}, 1)", df)

    def manifest(self, uploads: DataFrame) -> DataFrame:
        """Return monthly row counts for reconciling the uploads against the stored tables.

        Duplicates are counted from the uploads, so the totals match only if no line was lost.
        """
        line_counts = uploads.groupBy(
            expr(ARRIVAL_MONTH_EXPR), *LINE_KEY_COLUMNS
        ).count()
        raw_counts = line_counts.groupBy("month_start").agg(
            expr("sum(count) as n_raw"), expr("sum(count - 1) as n_repeats")
        )
        quarantine_counts = (
            self.quarantine.read()
            .groupBy("month_start")
            .agg(count("*").alias("n_quarantined"))
        )
        record_stats = (
            self.records.read()
            .groupBy("month_start")
            .agg(
                count("*").alias("n_records"),
                count_distinct(*RUN_KEY_COLUMNS).alias("n_runs"),
                F.sum(count_non_null(READINGS)).alias("n_values"),
                F.min("logged_at").alias("first_logged"),
                F.max("logged_at").alias("last_logged"),
            )
        )
        monthly_stats = raw_counts.join(quarantine_counts, "month_start", "full").join(
            record_stats, "month_start", "full"
        )
        return monthly_stats.fillna(0)

    def publish_manifest(self, uploads: DataFrame) -> DataFrame:
        """Publish the manifest if it passes the row count reconciliation check."""
        manifest = self.manifest(uploads)
        table = Table(
            uploads.sparkSession, f"{self.folder}/manifest", dict(manifest.dtypes)
        )
        return table.replace(
            manifest, verify=lambda df: enforce_checks(df, [ROW_COUNT_CHECK])
        ).read()

    def _sorted_out(self, uploads: DataFrame) -> list[tuple[SlicedTable, DataFrame]]:
        with_month = uploads.selectExpr("*", ARRIVAL_MONTH_EXPR)
        with_reason = nan_to_null(with_month).withColumn(
            "reason", invalid_record_reason()
        )
        # Including the month in the deduplication keys lets Spark push month filters below the shuffle.
        dedup_keys = ["month_start", *LINE_KEY_COLUMNS]
        return [
            (
                self.quarantine,
                with_reason.where("reason is not null").dropDuplicates(dedup_keys),
            ),
            (self.records, filter_records(with_month).dropDuplicates(dedup_keys)),
        ]


def summarise_monthly_activity(uploads: DataFrame) -> DataFrame:
    """Return the row count and mergeable HLL sketches of runs and trials per `logged_at` month."""
    month = expr("trunc(date(logged_at), 'month') as month")
    sketches = (
        filter_records(uploads)
        .groupBy(month)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(*RUN_KEY_COLUMNS), SKETCH_BITS).alias("runs"),
            hll_sketch_agg("trial_id", SKETCH_BITS).alias("trials"),
        )
    )
    return sketches.withColumn("month", expr("substring_index(string(month), '-', 2)"))


def roll_up_activity(monthly_activity: DataFrame) -> DataFrame:
    """Roll monthly summaries up to months, years and 'all'."""
    periods = expr(
        "explode(array(month, substring_index(month, '-', 1), 'all')) as span"
    )
    return (
        monthly_activity.select("*", periods)
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("runs")).alias("est_runs"),
            hll_sketch_estimate(hll_union_agg("trials")).alias("est_trials"),
        )
    )


def archive_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the uploads into a monthly archive and reconcile the row counts in a manifest.

    The manifest has one row per arrival month. The job fails unless duplicates, quarantined lines
    and records sum to `n_raw`.
    """
    uploads = read_uploads(spark, data_dir)
    folder = f"{output_folder(spark, out)}/archive"
    archive = Archive(spark, folder)
    archive.replace(uploads)
    return archive.publish_manifest(uploads)


def approx_activity_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct runs and trials per month, year and overall from stored sketches.

    A run spanning several months is counted once per year. `n_rows` is exact and includes duplicates.
    """
    summary_table = Table(
        spark, f"{output_folder(spark, out)}/monthly_activity", MONTHLY_ACTIVITY_SCHEMA
    )
    summary_table.replace(summarise_monthly_activity(read_uploads(spark, data_dir)))
    return roll_up_activity(summary_table.read())
