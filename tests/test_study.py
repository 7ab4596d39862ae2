import os
from pathlib import Path

import pytest

from runframe import cli
from runframe.plans.versions import VersionStore
from runframe.sources.logger_files import HEADERS
from tests.awkward import LITERATURE_FILES
from tests.support import (
    CONFIGURATION_TABLES,
    PLAUSIBLE_READINGS,
    connect_duckdb,
    make_df,
    collect_sorted,
)

LINE = ",".join(["2024-03-01T09:00:00", *map(str, PLAUSIBLE_READINGS.values())]) + "\n"
LOG = ",".join(HEADERS.values()) + "\n" + LINE * 12


@pytest.fixture
def project(spark, tmp_path, sample_dir) -> Path:
    """Create a small synthetic study using a laboratory's directory layout."""
    files = {
        "runs/1/2024-03-01T09-00-00.csv": LOG,
        "benchmarks/warm up.csv": LOG,
        "literature/p/paper.toml": 'year = "2001"',
        "literature/p/f/fig.toml": 'fig = "1"',
        "literature/p/f/wpd_project.json": LITERATURE_FILES["bare/f/wpd_project.json"],
        "tables/trials.csv": "entry_id,trial_id,surface,rod,coupon,joint\n1,1,control,R,A0,none\n",
        "settings.toml": "",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    for name in CONFIGURATION_TABLES:
        connect_duckdb(sample_dir).sql(f"copy {name} to '{tmp_path}/tables/{name}.csv'")
    return tmp_path


@pytest.fixture
def computed_stages(project, capsys):
    """Provide a function that runs the study via the CLI and returns the computed stage names."""

    def run_study(*options: str) -> set[str]:
        folder_names = ("runs", "benchmarks", "literature", "tables", "out")
        folder_args = (f"--{name}={project / name}" for name in folder_names)
        cli.main(
            [
                "study",
                *folder_args,
                "--csv",
                f"--settings={project}/settings.toml",
                *options,
            ]
        )
        report = [line.split() for line in capsys.readouterr().out.splitlines()]
        return {fields[0] for fields in report if fields[1] == "computed"}

    return run_study


def test_unknown_target_is_rejected(computed_stages):
    with pytest.raises(ValueError, match="unknown stage 'plots'"):
        computed_stages("--target=plots")


def test_every_directory_entry_is_loaded_or_reported_as_skipped(
    spark, project, computed_stages
):
    points_json = (project / "literature/p/f/wpd_project.json").read_text()
    files = {
        "benchmarks/_b.csv": LOG,
        "literature/_under/paper.toml": "",
        "literature/_under/a%3Ab/fig.toml": "",
        "literature/_under/a%3Ab/wpd_project.json": points_json,
        "literature/p/image only/fig.jpg": "",
    }
    for name, content in files.items():
        (project / name).parent.mkdir(exist_ok=True)
        (project / name).write_text(content)
    (project / "literature/p/empty").mkdir()
    computed_stages()

    def read_distinct_rows(table: str, *columns: str) -> set[tuple]:
        df = spark.read.csv(f"{project}/out/{table}/*", header=True)
        return set(map(tuple, df.select(*columns).collect()))

    assert read_distinct_rows("benchmark_rows", "file_name") == {
        ("_b.csv",),
        ("warm up.csv",),
    }
    assert read_distinct_rows(
        "literature", "paper_dir", "fig_dir", "pub_year", "fig"
    ) == {
        ("p", "f", "2001", "1"),
        ("_under", "a%3Ab", None, None),
    }
    assert read_distinct_rows("skipped_figures", "fig_dir") == {
        ("image only",),
        ("empty",),
    }


def test_saved_versions_are_immutable_and_compare_reports_changes(
    spark, project, computed_stages
):
    def get_run_path(hour: int) -> Path:
        return project / f"runs/1/2024-03-01T{hour}-00-00.csv"

    get_run_path(10).write_text(LOG)
    get_run_path(11).write_text(LOG)
    computed_stages("--target=stage_runs", "--keep-as=before")
    get_run_path(10).write_text(LOG.replace(",117.0,", ",117.5,"))
    get_run_path(11).write_text("")
    get_run_path(12).write_text(LOG)
    get_run_path(13).write_text(LOG)
    computed_stages("--target=stage_runs", "--keep-as=after")
    with pytest.raises(FileExistsError):
        computed_stages("--target=stage_runs", "--keep-as=before")

    file_changes = [{"trial_id": 1, "file_name": get_run_path(10).name}] * 2
    versions = VersionStore(spark, f"{project}/out")
    runs, metrics = versions.compare(
        "before", "after", make_df(spark, file_changes, "run_file_changes")
    )
    statuses = [
        row[1:]
        for row in collect_sorted(runs.read(), "run_start", "status", "file_touched")
    ]
    assert statuses[:3] == [("same", False), ("changed", True), ("removed", False)]
    assert statuses[3:] == [("added", False)] * 2
    assert ("n_runs", 3, 4, 1) in collect_sorted(
        metrics.read()
    ) and metrics.read().count() == 8
    cli.main(["compare", "after", "after", f"--out={project}/out"])
