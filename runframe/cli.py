"""Run batch and streaming jobs, refresh a study, and merge late uploads into results."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from functools import cache, partial
from pathlib import Path

from runframe.jobs import JOBS, STREAMS
from runframe.plans.refresh import merge_uploads
from runframe.plans.results import ResultTables, staged_tails_table
from runframe.plans.study import Study, StudyInputs
from runframe.plans.versions import VersionStore
from runframe.schemas import to_ddl
from runframe.session import build_session
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks.scratch import freeing_intermediates
from runframe.sinks.tables import CsvTable, Table
from runframe.sources.tables import INPUT_SCHEMAS, read_sheet, read_table
from runframe.sources.trials import Apparatus
from runframe.streaming.job import read_inbox
from runframe.streaming.monitoring import SurfaceEstimates


def list_jobs(options: argparse.Namespace) -> None:
    """List all jobs, or describe a single job."""
    summaries = (
        f"{name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    print(inspect.getdoc(JOBS[options.job]) if options.job else "\n".join(summaries))


def run_job(options: argparse.Namespace) -> None:
    """Run one job over a folder of input tables."""
    spark, job = build_session(), JOBS[options.job]
    supported_options = inspect.signature(job).parameters.keys() & {"settings", "out"}
    df = job(
        spark,
        options.data,
        **{name: getattr(options, name) for name in supported_options},
    )
    if options.out is None or "out" in supported_options:
        df.show(truncate=False)
        return
    table_cls = CsvTable if options.csv else Table
    print(
        table_cls(spark, f"{options.out}/{options.job}", dict(df.dtypes))
        .replace(df)
        .location()
    )


def run_study(options: argparse.Namespace) -> None:
    """Run the study stages whose inputs or settings changed."""
    spark = build_session()
    reader = partial(read_sheet if options.csv else read_table, spark, options.tables)
    input_dirs = (options.runs, options.benchmarks, options.literature)
    inputs = StudyInputs(*input_dirs, Apparatus(cache(reader)))
    study = Study(spark, inputs, options.out, options.settings, options.plots)
    for name, computed in study.run(options.target).items():
        status = "computed" if computed else "up to date"
        print(f"{name:22}{status:12}{study.stages[name].output.location()}")
    if options.keep_as:
        VersionStore(spark, options.out).keep(options.keep_as, study)


def compare(options: argparse.Namespace) -> None:
    """Compare the results and metrics of two saved versions of a study."""
    comparison = VersionStore(build_session(), options.out).compare(
        options.old, options.new
    )
    comparison.runs.read().groupBy("status").count().show()
    comparison.metrics.read().show(truncate=False)
    print("\n".join(table.location() for table in comparison))


def absorb(options: argparse.Namespace) -> None:
    """Merge new uploads into the tables published by run_results."""
    spark = build_session()
    uploads = spark.read.schema(to_ddl(INPUT_SCHEMAS["run_records"])).parquet(
        options.uploads
    )
    staging = staged_tails_table(spark, options.out)
    output = ResultTables.in_folder(spark, options.out)
    merge_uploads(
        uploads, staging, Apparatus.read(spark, options.data), output, options.settings
    )
    print("\n".join(output.results.folders()))


def follow(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in the inbox folder."""
    spark = build_session()
    job_factory = STREAMS[options.stream]
    if job_factory is SurfaceEstimates:
        if options.data is None:
            raise SystemExit(
                f"{options.stream} needs --data for the positions of the sensors"
            )
        job_factory = partial(
            job_factory, positions=Apparatus.read(spark, options.data).positions()
        )
    job = job_factory(spark, f"{options.out}/{options.stream}", options.settings)
    stream_df = read_inbox(spark, options.inbox, job.source)
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df)
        job.result().show(truncate=False)


def read_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    list_parser = subparsers.add_parser("list", help=list_jobs.__doc__)
    list_parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    list_parser.set_defaults(command=list_jobs)

    def add_command(name: str, command: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, settings=DEFAULT_SETTINGS)
        subparser.add_argument(
            "--settings", type=read_settings, help="TOML file of settings that differ"
        )
        return subparser.add_argument

    add_arg = add_command("run", run_job)
    add_arg("job", choices=JOBS, metavar="JOB")
    add_arg("--data", required=True, help="folder of the Parquet input tables")
    add_arg("--out", help="folder to publish in; without it the first rows are shown")
    add_arg(
        "--csv",
        action="store_true",
        help="publish CSV, unless the job has its own formats",
    )

    add_arg = add_command("study", run_study)
    add_arg("--runs", required=True, help="folder with a subfolder of files per trial")
    add_arg("--benchmarks", required=True, help="folder of heat-up benchmark files")
    add_arg("--literature", required=True, help="folder with a subfolder per paper")
    add_arg("--tables", required=True, help="folder of trial list and hardware tables")
    add_arg("--csv", action="store_true", help="those tables are CSV, not Parquet")
    add_arg("--out", required=True, help="folder for the outputs of all stages")
    add_arg("--plots", action="store_true", help="also write the data behind the plots")
    add_arg("--target", help="run only this stage and those it builds on")
    add_arg(
        "--keep-as",
        metavar="NAME",
        help="keep the results and metrics as a named version",
    )

    compare_parser = subparsers.add_parser(
        "compare", help=compare.__doc__, description=compare.__doc__
    )
    compare_parser.add_argument("old")
    compare_parser.add_argument("new")
    compare_parser.add_argument(
        "--out", required=True, help="folder that the study published in"
    )
    compare_parser.set_defaults(command=compare)

    add_arg = add_command("absorb", absorb)
    add_arg(
        "--uploads",
        required=True,
        help="Parquet file or folder of the new logger lines",
    )
    add_arg("--data", required=True, help="folder of trial list and hardware tables")
    add_arg("--out", required=True, help="folder that run_results published in")

    add_arg = add_command("follow", follow)
    add_arg("stream", choices=STREAMS)
    add_arg(
        "--inbox",
        required=True,
        help="folder in which Parquet files of new rows appear",
    )
    add_arg(
        "--out", required=True, help="folder for the stream's tables and saved progress"
    )
    add_arg("--data", help="folder of trial list and hardware tables")
    add_arg(
        "--every",
        help='keep running at an interval such as "1 minute"; else catch up and stop',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    with freeing_intermediates():
        options.command(options)
