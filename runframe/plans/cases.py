"""The main job under several choices of free parameters, each with its own metrics and plots."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, lit

from runframe.operators.reshape import look_up, unpivot_columns
from runframe.plans import feeds
from runframe.plans.fits import FIT_CASES
from runframe.plans.metrics import metrics_document, summarise_fits
from runframe.plans.results import ResultTables, publish_results, staged_tails_table
from runframe.session import run_concurrently
from runframe.settings import DEFAULT_SETTINGS, Free, Settings
from runframe.sinks.scratch import output_folder
from runframe.sinks.tables import Table
from runframe.sources.catalogue import Catalogue, read_catalogue
from runframe.sources.records import load_tails
from runframe.sources.trials import Apparatus

COMPARED_CASES = {name: FIT_CASES[name] for name in ("free_k", "no_loss")}


def publish_case(
    staged: Table,
    apparatus: Apparatus,
    catalogue: Catalogue,
    folder: str,
    settings: Settings,
) -> DataFrame:
    """Publish results, metrics, scatter feed and histograms, and return a row per error column.

    Each output in `folder` is fully overwritten, so no stale data remains for a parameter that is
    no longer free.
    """
    spark = staged.spark
    error_columns = settings.fit_errors
    tables = ResultTables.in_folder(spark, folder)
    publish_results(staged, apparatus, tables, settings)
    results = tables.results.read()
    scatter = feeds.scatter_table(spark, folder)
    metrics = metrics_document(spark, f"{folder}/metrics", error_columns)
    histograms = Table(spark, f"{folder}/error_histograms", feeds.HISTOGRAM_BIN)
    run_concurrently(
        spark,
        lambda: metrics.replace(summarise_fits(results, error_columns)),
        lambda: scatter.replace(feeds.error_scatter(results, catalogue, error_columns)),
        lambda: histograms.replace(feeds.histogram_of_errors(results, error_columns)),
    )
    unpivoted_errors = unpivot_columns(
        error_columns, "error_name", error_med="{0}.med", error_max="{0}.max"
    )
    axis_label = look_up(
        "error_name", {name: catalogue[name].axis_label for name in error_columns}
    )
    axis_limit = look_up(
        "error_name", {name: feeds.PLOT_LIMITS[name][1] for name in error_columns}
    )
    return (
        metrics.read()
        .select("n_runs", "fit_failure_rate", unpivoted_errors)
        .select(
            "error_name",
            axis_label.alias("label"),
            "n_runs",
            look_up("error_name", _count_non_null(results, error_columns))
            .cast("bigint")
            .alias("n_values"),
            *("error_med", "error_max", "fit_failure_rate"),
            greatest("error_max", axis_limit).alias("axis_high"),
        )
    )


def _count_non_null(results: DataFrame, columns: tuple[str, ...]) -> dict[str, int]:
    return results.agg(*(count(name).alias(name) for name in columns)).first().asDict()


def free_parameter_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
    cases: Mapping[str, Mapping[str, Free | float]] | None = None,
) -> DataFrame:
    """Run the main job under other choices of free parameters, and compare their errors.

    One row per `fit_case` and free parameter, with what an error plot needs. The cases are the
    caller's, else the settings' 'own', else 'free_k' and 'no_loss' of `fit_any_parameters`.
    """
    cases = cases or ({"own": settings.fit} if settings.fit else COMPARED_CASES)
    folder = output_folder(spark, out)
    apparatus = Apparatus.read(spark, data_dir)
    staged = staged_tails_table(spark, folder).replace(
        load_tails(spark, data_dir, settings)
    )
    publish = partial(publish_case, staged, apparatus, read_catalogue(spark, data_dir))

    def run_case(case: str) -> DataFrame:
        error_metrics = publish(
            f"{folder}/cases/{case}", replace(settings, fit=cases[case])
        )
        return error_metrics.select(lit(case).alias("fit_case"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_case, case) for case in cases)),
    )
