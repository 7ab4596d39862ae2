"""Main pipeline: transform staged run tails into one validated, fitted row per run."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from runframe.fitting.profiles import sensor_counts
from runframe.fitting.rod import fit_rod
from runframe.operators import checks
from runframe.operators.joins import join_details
from runframe.plans.properties import conductivity_aggregates, with_conductivity
from runframe.plans.validation import (
    WHOLE_TABLE,
    validate_runs,
    reading_checks,
    repair_staged,
)
from runframe.schemas import (
    HARDWARE_COLUMNS,
    READINGS,
    RECORD_SCHEMA,
    RESULT_SCHEMA,
    ROD_SENSORS,
    RUN_KEY_COLUMNS,
    RUN_KEY_SCHEMA,
)
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import materialise, output_folder
from runframe.sinks.tables import KeyedTable, Table
from runframe.sources.records import read_uploads, get_run_tails, load_tails
from runframe.sources.trials import Apparatus

REJECTION_SCHEMA = {
    **RUN_KEY_SCHEMA,
    "reason": "string",
    "n_records": "bigint",
    "n_incomplete": "bigint",
}

ACCEPTED = "reason is null"
IS_FITTED = "t_s is not null"
IS_GOOD_AND_FITTED = f"good and {IS_FITTED}"


@dataclass(frozen=True)
class ResultTables:
    """A study's results table and its quarantine table of rejected runs."""

    results: KeyedTable
    quarantine: KeyedTable

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ResultTables":
        return cls(
            KeyedTable(spark, f"{folder}/results", RESULT_SCHEMA, keys=RUN_KEY_COLUMNS),
            KeyedTable(
                spark, f"{folder}/quarantine", REJECTION_SCHEMA, keys=RUN_KEY_COLUMNS
            ),
        )


class StagedTails(KeyedTable):
    """Run tails stored with range IDs, so the repair step can skip range partitioning."""

    def read_in_ranges(self) -> DataFrame:
        """Read the records, with range IDs unless merges have mixed IDs from different writes."""
        snapshot, *merges = self._published_folders()
        range_fields = dict.fromkeys(WHOLE_TABLE.cuts, "int")
        return self.read() if merges else self._read(snapshot, **range_fields)

    def _write(self, rows: DataFrame, folder: str) -> None:
        super()._write(WHOLE_TABLE.numbered(rows), folder)


def staged_tails_table(spark: SparkSession, folder: str) -> StagedTails:
    return StagedTails(
        spark,
        f"{folder}/staged_tails",
        RECORD_SCHEMA,
        sort_by=RUN_KEY_COLUMNS,
        keys=RUN_KEY_COLUMNS,
    )


def average_runs(
    staged_df: DataFrame, apparatus: Apparatus, settings: Settings
) -> DataFrame:
    """Repair, average and validate staged records, returning one fit-ready profile per run."""
    repaired_df = with_conductivity(
        repair_staged(staged_df, settings), apparatus, settings
    )
    means = [expr(f"avg({name}) as {name}") for name in (*READINGS, "t_w")]
    aggregates = [*means, *sensor_counts(), *conductivity_aggregates(settings)]
    return validate_runs(repaired_df, apparatus.setups(), settings, *aggregates)


def finalise_results(fitted_df: DataFrame, settings: Settings) -> DataFrame:
    """Build result rows from accepted, fitted runs.

    `fitted_df` must contain complete trials and is scanned twice. Superheat is relative to the
    trial's mean bath temperature.
    """
    bath_means_df = fitted_df.groupBy("trial_id").agg(avg("t_w").alias("trial_t_w"))
    half_widths = {
        sensor: settings.instrument_half_width(sensor) for sensor in ROD_SENSORS
    }
    derived_exprs = {
        **{
            f"{s}_err": f"if(x_{s} is null, null, {width}d)"
            for s, width in half_widths.items()
        },
        "dt": "t_s - trial_t_w",
        "dt_err": "t_s_err",
    }
    joined_df = join_details(fitted_df, bath_means_df, ["trial_id"])
    return joined_df.selectExpr(
        *(f"{derived_exprs.get(name, name)} as {name}" for name in RESULT_SCHEMA)
    )


def check_staged(staged_table: Table) -> DataFrame:
    """Validate the stored table's required columns and types, then return its records."""
    checks.validate_schema(staged_table.read_as_stored(), RECORD_SCHEMA)
    return staged_table.read()


def check_results(results_df: DataFrame, settings: Settings) -> DataFrame:
    """Enforce the exact result schema and the data quality checks, then return the results."""
    lookup_columns = () if "k" in settings.fit else ("k",)
    presence_checks = map(
        checks.present,
        (
            *RUN_KEY_COLUMNS,
            *HARDWARE_COLUMNS,
            "good",
            "plot",
            "t_w",
            "t_w_diff",
            *lookup_columns,
        ),
    )
    checks.validate_schema(results_df, RESULT_SCHEMA, exact=True)
    return checks.enforce_checks(
        results_df, [*presence_checks, *reading_checks(settings)]
    )


def publish_results(
    staged_table: Table,
    apparatus: Apparatus,
    output: ResultTables,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Overwrite the results and quarantine tables. A failed check leaves both unchanged."""
    validated_df = check_staged(staged_table)
    records_df = (
        staged_table.read_in_ranges()
        if isinstance(staged_table, StagedTails)
        else validated_df
    )
    averaged_df = average_runs(records_df, apparatus, settings)
    # Zero the sensor counts of rejected runs so they pass through the fit unchanged.
    count_exprs = {
        f"n_{sensor}": expr(f"if({ACCEPTED}, n_{sensor}, 0)") for sensor in ROD_SENSORS
    }
    runs_df = materialise(
        fit_rod(averaged_df.withColumns(count_exprs), settings), "fitted-runs"
    )
    results_df = finalise_results(runs_df.where(ACCEPTED), settings)
    checks.validate_schema(results_df, RESULT_SCHEMA, exact=True)
    output.results.replace(
        results_df, verify=lambda written_df: check_results(written_df, settings)
    )
    output.quarantine.replace(runs_df.where(f"not ({ACCEPTED})"))


def compute_results(
    uploads: DataFrame, apparatus: Apparatus, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the same result rows as `publish_results` without publishing a table."""
    staged_df = get_run_tails(uploads, settings.tail_length)
    accepted_df = average_runs(staged_df, apparatus, settings).where(ACCEPTED)
    return finalise_results(
        materialise(fit_rod(accepted_df, settings), "fitted-runs"), settings
    )


def load_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read published results from `settings.results_from` if set, otherwise compute them."""
    if settings.results_from:
        return get_or_publish_results(spark, data_dir, settings).results.read()
    return compute_results(
        read_uploads(spark, data_dir), Apparatus.read(spark, data_dir), settings
    )


def get_or_publish_results(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> ResultTables:
    """Return the tables at `settings.results_from` if set, or publish new ones from all uploads."""
    if settings.results_from:
        existing_tables = ResultTables.in_folder(spark, settings.results_from)
        checks.validate_schema(existing_tables.results.read_as_stored(), RESULT_SCHEMA)
        return existing_tables
    folder = output_folder(spark, out)
    staged_table = staged_tails_table(spark, folder).replace(
        load_tails(spark, data_dir, settings)
    )
    output = ResultTables.in_folder(spark, folder)
    publish_results(staged_table, Apparatus.read(spark, data_dir), output, settings)
    return output


def run_results(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Stage, repair, validate and fit all uploaded runs, and publish one row per valid run.

    Each row contains the trial details, the tail's mean readings, the bath temperature `t_w`, the
    fitted parameters with their errors, and the superheat `dt`. A failed fit produces nulls. Runs
    that fail validation are written to the quarantine table instead.
    """
    recompute_settings = replace(settings, results_from=None)
    return get_or_publish_results(
        spark, data_dir, recompute_settings, out
    ).results.read()
