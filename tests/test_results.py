import json
import math
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from runframe.operators.checks import ValidationError
from runframe.plans import results
from runframe.plans.refresh import merge_uploads, find_affected_trials
from runframe.plans.validation import check_records
from runframe.schemas import RECORD_SCHEMA
from runframe.settings import DEFAULT_SETTINGS
from runframe.sinks.tables import KeyedTable, Table
from runframe.sources.records import get_run_tails
from runframe.sources.trials import Apparatus
from tests.support import (
    START,
    assert_same_rows,
    make_trial_entry,
    make_df,
    collect_sorted,
    make_upload,
)

LATER = START + timedelta(hours=1)
ON_TIME_UPLOADS = [
    make_upload(1, 1),
    make_upload(1, 1, LATER),
    make_upload(1, 2, pressure=None),
    make_upload(1, 3),
    make_upload(1, 4, t_0=None),
    make_upload(1, 5),
    make_upload(1, 99),
]
# These shift a run's tail, change the next trial's forward fill, invalidate one run,
# make another valid and add a new one.
LATE_UPLOADS = [
    make_upload(2, 1, LATER, t_5=118.0, pressure=14.2),
    make_upload(2, 3, t_0=None),
    *(make_upload(line, 4) for line in range(2, 11)),
    make_upload(1, 6),
]


@pytest.fixture
def apparatus(spark, data_folder):
    return Apparatus.read(
        spark,
        data_folder(trials=[make_trial_entry(trial_id) for trial_id in range(1, 7)]),
    )


@pytest.fixture
def published(spark, tmp_path, apparatus):
    staged = results.staged_tails_table(spark, str(tmp_path))
    staged.replace(get_run_tails(make_df(spark, ON_TIME_UPLOADS, "run_records")))
    output = results.ResultTables.in_folder(spark, str(tmp_path))
    results.publish_results(staged, apparatus, output)
    return staged, apparatus, output


def test_rerun_overwrites_results_and_quarantine(published):
    results.publish_results(*published)
    output = published[-1]
    assert collect_sorted(output.results.read(), "trial_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    rejected = collect_sorted(output.quarantine.read(), "trial_id", "reason")
    assert rejected == [(4, "missing_reading"), (99, "unknown_trial")]


def test_input_or_output_validation_failure_blocks_publish(
    spark, tmp_path, published, monkeypatch
):
    staged, apparatus, output = published
    folders_before = output.results.folders(), output.quarantine.folders()
    mistyped_table = Table(
        spark, f"{tmp_path}/other", {**RECORD_SCHEMA, "t_1": "string"}
    ).replace(staged.read())
    with pytest.raises(ValidationError, match="t_1 is string instead of double"):
        results.publish_results(mistyped_table, apparatus, output)
    monkeypatch.setattr(results, "ACCEPTED", "true")
    with pytest.raises(ValidationError, match="t_0 fails present in 1 rows"):
        results.publish_results(*published)
    assert (output.results.folders(), output.quarantine.folders()) == folders_before


def test_invalid_upload_schema_is_rejected_before_value_checks(spark):
    uploads_df = make_df(spark, [], "run_records").drop("t_2").selectExpr("*", "t_1")
    with pytest.raises(ValidationError, match="t_1 is repeated; t_2 is absent"):
        check_records(uploads_df)


def test_interrupted_refresh_completes_on_retry_and_is_idempotent(
    spark, published, monkeypatch
):
    staged, apparatus, output = published
    late_df = make_df(spark, LATE_UPLOADS, "run_records")
    original_merge = KeyedTable.merge

    def fail_before_last_write(table, *args, **kwargs):
        if table is staged:
            raise InterruptedError
        return original_merge(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_before_last_write)
        merge_uploads(late_df, *published)
    merge_uploads(late_df, *published)

    expected_df = results.compute_results(
        make_df(spark, ON_TIME_UPLOADS + LATE_UPLOADS, "run_records"), apparatus
    )
    assert_same_rows(output.results.read(), expected_df)
    assert collect_sorted(output.quarantine.read(), "trial_id") == [(3,), (99,)]
    folders = output.results.folders()
    assert spark.read.parquet(*folders[1:]).where("trial_id = 5").isEmpty()
    merge_uploads(late_df, *published)
    assert output.results.folders() == folders


def test_refresh_refits_only_runs_with_changed_tails(spark, published):
    output = published[-1]
    output.results.replace(output.results.read().withColumn("q_s", lit(-1.0)))
    merge_uploads(make_df(spark, LATE_UPLOADS, "run_records"), *published)
    unchanged_runs = collect_sorted(
        output.results.read().where("q_s = -1"), "trial_id", "run_start"
    )
    assert unchanged_runs == [(1, START), (2, START), (5, START)]


def test_refresh_requires_staged_tails(spark, tmp_path, published):
    _, apparatus, output = published
    missing_table = results.staged_tails_table(spark, f"{tmp_path}/elsewhere")
    with pytest.raises(FileNotFoundError):
        merge_uploads(
            make_df(spark, LATE_UPLOADS, "run_records"),
            missing_table,
            apparatus,
            output,
        )


def test_affected_trials_are_limited_to_forward_fill_range(spark):
    uploads = [
        make_upload(1, 1, pressure=13.1),
        *(
            make_upload(line, trial, pressure=None)
            for trial in (2, 3)
            for line in (1, 2)
        ),
        make_upload(1, 4, pressure=-999.0),
        make_upload(2, 4),
        make_upload(1, 5, pressure=None),
    ]
    flagged_df = make_df(spark, uploads, "run_records").selectExpr(
        "*", "trial_id = 2 as changed"
    )
    trials_df, records_df = find_affected_trials(flagged_df, DEFAULT_SETTINGS)
    assert collect_sorted(trials_df) == [(2,), (3,), (4,)]
    assert collect_sorted(records_df.where("line_no = 1"), "pressure") == [(13.1,)] * 3
