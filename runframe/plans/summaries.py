"""Summary statistics of the raw readings per run, per trial and per rod."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from runframe.operators.aggregates import aggregate, describe, nth_row, summarise
from runframe.operators.joins import join_details_by_block
from runframe.operators.quantiles import (
    SMALL_GROUP_ROWS,
    quantiles_by_counting,
    quantiles_by_sorting,
    split_by_size,
)
from runframe.operators.reshape import look_up, unpivot_columns
from runframe.operators.series import (
    RUN_LINES,
    group_size,
    row_index,
    with_window_aggregates,
)
from runframe.schemas import LINE_KEY_COLUMNS, READINGS, ROD_SENSORS, RUN_KEY_COLUMNS
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise
from runframe.sources.catalogue import Catalogue, read_catalogue
from runframe.sources.records import read_uploads, filter_records, records, load_tails
from runframe.sources.tables import read_table
from runframe.sources.trials import valid_trials

# The relative rank error of an approximate quantile is at most 1 / accuracy.
CHANNEL_SKETCH_ACCURACY = 1000


def compute_tail_half_widths(
    tails_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean and its statistical and instrument half-widths per run and reading."""
    run_stats_df = tails_df.groupBy(*RUN_KEY_COLUMNS).agg(
        *(
            aggregate(agg_name, name).alias(f"{agg_name}_{name}")
            for name in READINGS
            for agg_name in ("count", "mean", "sem")
        )
    )
    instrument_half_widths = {
        sensor: settings.instrument_half_width(sensor) for sensor in ROD_SENSORS
    }
    unpivot_expr = unpivot_columns(
        READINGS, "quantity", n_values="count_{0}", mean_value="mean_{0}", sem="sem_{0}"
    )
    return run_stats_df.select(*RUN_KEY_COLUMNS, unpivot_expr).withColumns(
        {
            "half_width": col("sem") * settings.coverage_factor,
            "instrument_half_width": look_up("quantity", instrument_half_widths),
        }
    )


def summarise_by_catalogue(uploads: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Aggregate each reading per run with the function specified in the catalogue."""
    agg_by_column = {name: catalogue[name].agg for name in READINGS}
    run_stats_df = summarise(records(uploads, READINGS), RUN_KEY_COLUMNS, agg_by_column)
    unpivoted_df = run_stats_df.select(
        *RUN_KEY_COLUMNS, unpivot_columns(READINGS, "quantity", amount="double({0})")
    )
    return unpivoted_df.select(
        *RUN_KEY_COLUMNS,
        "quantity",
        look_up("quantity", agg_by_column).alias("agg"),
        "amount",
    )


def describe_trials(
    uploads: DataFrame, small_trial_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return summary statistics and the tenth record's value per trial and reading.

    Trials are split by uploaded row count, and only the records of large trials are materialised.
    """

    def compute_stats(
        df: DataFrame, quantile_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        tenth_record_df = nth_row(
            df, ["trial_id"], ["run_start", "line_no"], 10
        ).select("trial_id", unpivot_columns(READINGS, "quantity", tenth_value="{0}"))
        stats_df = describe(df, ["trial_id"], READINGS, quantile_fn)
        return stats_df.join(tenth_record_df, ["trial_id", "quantity"], "left")

    small_trials_df, large_trials_df = split_by_size(
        uploads, ["trial_id"], small_trial_rows
    )
    partitioned_df = (
        filter_records(small_trials_df)
        .select(*LINE_KEY_COLUMNS, *READINGS)
        .repartition("trial_id")
    )
    small_stats_df = compute_stats(partitioned_df.distinct(), quantiles_by_sorting)
    if large_trials_df is None:
        return small_stats_df
    large_records_df = materialise(records(large_trials_df, READINGS), "large-trials")
    return small_stats_df.unionByName(
        compute_stats(large_records_df, quantiles_by_counting)
    )


def downsample_trace(
    uploads: DataFrame, reading: str = "t_5", n_buckets: int = 16
) -> DataFrame:
    """Downsample a reading to the minimum and maximum of each equal-sized bucket within a run."""
    records_df = records(
        uploads.where(f"not isnan({reading}) and {reading} is not null"), [reading]
    )
    indexed_df = with_window_aggregates(
        records_df, RUN_LINES, place=row_index(), n=group_size()
    )
    return indexed_df.groupBy(
        *RUN_KEY_COLUMNS, expr(f"int({n_buckets} * place div n) as slice_no")
    ).agg(
        expr("count(*) as n_values"),
        expr("min(line_no) as first_line"),
        expr("max(line_no) as last_line"),
        expr(f"min_by(line_no, struct({reading}, line_no)) as low_line"),
        expr(f"min({reading}) as low_value"),
        expr(f"min_by(line_no, struct(-{reading}, line_no)) as high_line"),
        expr(f"max({reading}) as high_value"),
    )


def run_tails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each uploaded run's tail: the last records, used for averaging and fitting.

    Records are selected by line number after dropping duplicates and empty lines. They are not
    repaired.
    """
    return load_tails(spark, data_dir, settings)


def tail_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each reading's mean and confidence interval half-widths over each run's tail.

    Returns one row per run and reading. `half_width` is based on the standard error of the mean,
    and `instrument_half_width` on the rod sensor's specified measurement error.
    """
    return compute_tail_half_widths(load_tails(spark, data_dir, settings), settings)


def catalogue_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all records of each run with the functions specified in the column catalogue.

    Returns one row per run and reading, computed from unrepaired values. An unsupported aggregate
    function fails the job.
    """
    return summarise_by_catalogue(
        read_uploads(spark, data_dir), read_catalogue(spark, data_dir)
    )


def channel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles and the tenth record's value.

    Returns one row per trial and reading. Readings are not repaired, so invalid values show up in
    the minimum and maximum.
    """
    return describe_trials(read_uploads(spark, data_dir))


def plot_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the trace of the sensor nearest the surface for plotting, preserving peaks.

    Returns up to sixteen rows per run, each with the minimum and maximum `t_5` of one bucket and
    the line numbers where they first occur.
    """
    return downsample_trace(read_uploads(spark, data_dir))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reading's 1st, 50th and 99th percentiles per rod, to review allowed ranges.

    Estimates are observed values with a rank error of at most 0.1%. Records from unlisted or
    invalid trials are grouped under the rod 'unknown'.
    """
    trial_rods_df = valid_trials(read_table(spark, data_dir, "trials")).select(
        "trial_id", "rod"
    )
    records_df = records(read_uploads(spark, data_dir), READINGS)
    percentile_template = f"percentile_approx({{0}}, array(0.01d, 0.5d, 0.99d), {CHANNEL_SKETCH_ACCURACY})"
    unpivot_expr = unpivot_columns(
        READINGS, "quantity", n_values="n_{0}", p01="{0}[0]", p50="{0}[1]", p99="{0}[2]"
    )
    return (
        join_details_by_block(
            records_df, RUN_LINES, trial_rods_df, ["trial_id"], "left"
        )
        .groupBy(expr("coalesce(rod, 'unknown') as rod"))
        .agg(
            *(count(name).alias(f"n_{name}") for name in READINGS),
            *(expr(percentile_template.format(name)).alias(name) for name in READINGS),
        )
        .select("rod", unpivot_expr)
        .where("n_values > 0")
    )
