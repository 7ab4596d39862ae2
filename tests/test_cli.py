from pathlib import Path

import pyarrow.parquet as pq
import pytest

from runframe import cli
from runframe.plans.results import ResultTables
from runframe.streaming.averages import TailMeans
from tests.support import (
    make_arrow_table,
    make_trial_entry,
    collect_sorted,
    make_upload,
)


@pytest.fixture
def options(data_folder, tmp_path) -> list[str]:
    """Return CLI options for a run with two stored records, one in the inbox and tail_length=2."""
    data_dir = data_folder(
        trials=[make_trial_entry(1)],
        run_records=[make_upload(n, volts=n) for n in (1, 2)],
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([make_upload(3, volts=6)], "run_records"),
        tmp_path / "inbox/a.parquet",
    )
    (tmp_path / "settings.toml").write_text("tail_length = 2")
    return [
        f"--data={data_dir}",
        f"--out={tmp_path}/out",
        f"--settings={tmp_path}/settings.toml",
    ]


def test_lists_jobs_and_publishes_single_job_as_csv(
    spark, sample_dir, tmp_path, capsys
):
    cli.main(["list"])
    assert "sensor_positions" in capsys.readouterr().out
    cli.main(["list", "sensor_positions"])
    assert "coupon" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "sensor_positions",
            f"--data={sample_dir}",
            f"--out={tmp_path}",
            "--csv",
        ]
    )
    csv_path, *_ = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert csv_path.read_text().startswith("trial_id,sensor,x,sigma\n")


def test_absorb_merges_late_uploads_into_published_results(spark, tmp_path, options):
    results_table = ResultTables.in_folder(spark, f"{tmp_path}/out").results
    cli.main(["run", "run_results", *options])
    assert collect_sorted(results_table.read(), "volts") == [(1.5,)]
    cli.main(["absorb", f"--uploads={tmp_path}/inbox", *options])
    assert collect_sorted(results_table.read(), "volts") == [(4.0,)]


def test_follow_resumes_backfilled_stream_from_inbox(spark, tmp_path, options):
    cli.main(["run", "stream_tail_means", *options])
    cli.main(["follow", "tail_means", f"--inbox={tmp_path}/inbox", *options])
    assert collect_sorted(
        TailMeans(spark, f"{tmp_path}/out/tail_means").result(), "volts"
    ) == [(4.0,)]


def test_reports_unknown_settings_key(tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("tail_size = 2")
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "run_tails", "--data=none", f"--settings={tmp_path}/settings.toml"]
        )
    assert "tail_size" in capsys.readouterr().err
