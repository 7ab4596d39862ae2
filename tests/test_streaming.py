"""Test streaming jobs with out-of-order records, duplicates and batch replay."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, size, xxhash64

from runframe.definitions import sql_definitions
from runframe.jobs import STREAMS
from runframe.operators.series import LINES_PER_BLOCK
from runframe.sinks.tables import KeyedTable
from runframe.sources.tables import read_table
from runframe.sources.trials import Apparatus
from runframe.streaming.alerts import OverheatAlerts
from runframe.streaming.averages import FileAverages, TailMeans
from runframe.streaming.ingest import Ingest
from runframe.streaming.job import StreamJob, read_inbox
from runframe.streaming.monitoring import BathHealth, LoggingPeriods, SurfaceEstimates
from runframe.streaming.state import TRIALS_PER_BUCKET
from tests.support import (
    START,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted,
    make_upload,
)


def deliver_batch(job: StreamJob, batch) -> None:
    inbox = str(Path(job.folder) / "inbox")
    batch = make_df(job.spark, batch, job.source) if isinstance(batch, list) else batch
    batch.write.mode("append").parquet(inbox)
    job.catch_up(read_inbox(job.spark, inbox, job.source))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_reordering_duplicates_and_crash(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    job_class, job_kwargs = STREAMS[name], {}
    if job_class is SurfaceEstimates:
        job_kwargs["positions"] = Apparatus.read(spark, awkward_dir).positions()
    job = job_class(spark, str(tmp_path), **job_kwargs)
    if job_class is FileAverages:
        job.load(read_table(spark, awkward_dir, "run_files"))
    source_df = read_table(spark, awkward_dir, job.source)
    original_merge = KeyedTable.merge
    hash_bucket = pmod(xxhash64(*source_df.columns), 5)

    def crash_after_writing(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError("lost before the progress was saved")

    deliver_batch(job, source_df.where(hash_bucket < 3))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "merge", crash_after_writing)
        with pytest.raises(StreamingQueryException, match="lost before"):
            deliver_batch(job, source_df.where(hash_bucket.isin(2, 3)))
    deliver_batch(job, source_df.where(hash_bucket.isin(0, 4)))
    expected = (
        connect_duckdb(awkward_dir)
        .sql(sql_definitions()[f"stream_{name}"])
        .to_arrow_table()
    )
    assert_same_rows(job.result(), expected)


def test_ingest_deduplicates_across_restarts(spark, tmp_path):
    job = Ingest(spark, str(tmp_path))
    uploads = [
        make_upload(1),
        make_upload(2, logged_at=None),
        make_upload(3, t_0=float("nan"), pressure=99.0),
    ]
    deliver_batch(job, uploads * 2)
    deliver_batch(
        job,
        [*uploads, make_upload(4, t_w1=101.5), make_upload(5, t_w1=101.0, volts=None)],
    )
    assert collect_sorted(job.accepted(), "line_no") == [(1,), (5,)]
    outcomes = collect_sorted(job.quarantine(), "line_no", "outcome")
    assert outcomes == [(2, "no_time"), (3, "incomplete"), (4, "out_of_range")]


def test_late_record_merges_two_logging_periods(spark, tmp_path):
    job = LoggingPeriods(spark, str(tmp_path))
    gap = timedelta(minutes=10)
    first, middle, last = (make_upload(n, logged_at=START + n * gap) for n in (1, 2, 3))
    deliver_batch(job, [first, last])
    assert job.result().count() == 2
    deliver_batch(job, [middle])
    assert collect_sorted(job.result()) == [
        (1, first["logged_at"], last["logged_at"], 3, 1)
    ]


def test_late_record_retracts_alert_spanning_blocks(spark, tmp_path):
    job = OverheatAlerts(spark, str(tmp_path))
    rising_readings = [
        make_upload(2 * n * LINES_PER_BLOCK + 1, t_5=100.0 + n * (n + 1))
        for n in range(4)
    ]
    deliver_batch(job, rising_readings)
    assert collect_sorted(job.result(), "first_line", "peak_t_5") == [
        (rising_readings[-1]["line_no"], 112.0)
    ]
    deliver_batch(job, [make_upload(3 * LINES_PER_BLOCK, t_5=103.0)])
    assert job.result().isEmpty()


def test_state_size_scales_with_blocks_not_records(spark, tmp_path):
    job = BathHealth(spark, str(tmp_path))
    for first_line in (0, 6000):
        deliver_batch(
            job,
            [
                make_upload(line, logged_at=START)
                for line in range(first_line, first_line + 10_000)
            ],
        )
    state_df = job.table.read().select("block", "n_records", size("seen"))
    assert collect_sorted(state_df) == [
        (0, LINES_PER_BLOCK, 128),
        (1, 16_000 - LINES_PER_BLOCK, 122),
    ]


@pytest.mark.parametrize("kind", [TailMeans, BathHealth, Ingest, OverheatAlerts])
def test_batch_prunes_unrelated_trial_partitions(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    trial_ids = [n * TRIALS_PER_BUCKET for n in range(3)]
    deliver_batch(job, [make_upload(1, trial_id) for trial_id in trial_ids])
    (unrelated_file,) = tmp_path.rglob("trial_bucket=1/*.parquet")
    # Corrupted on purpose: opening this file would fail the batch.
    unrelated_file.write_bytes(b"x" * unrelated_file.stat().st_size)
    deliver_batch(
        job,
        [make_upload(line, trial_id) for trial_id in trial_ids[::2] for line in (1, 2)],
    )
    assert len(list(tmp_path.rglob("trial_bucket=*/*.parquet"))) == 5
