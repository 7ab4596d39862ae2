from datetime import date, timedelta
from pathlib import Path
from runframe.plans.archive import Archive
from runframe.plans.trial_list import publish_trials
from runframe.sources.tables import read_table
from tests.support import (
    START,
    make_trial_entry,
    make_df,
    collect_sorted,
    make_upload,
)


def test_replace_month_overwrites_only_target_partition(spark, tmp_path):
    april = START + timedelta(days=31)
    initial_uploads = [make_upload(1), make_upload(1), make_upload(1, run_start=april)]
    new_uploads = [
        make_upload(2),
        make_upload(2, run_start=april),
        make_upload(3, run_start=april, logged_at=None),
    ]
    archive = Archive(spark, str(tmp_path))
    archive.replace(make_df(spark, initial_uploads, "run_records"))
    for _ in range(2):
        archive.replace_month(
            make_df(spark, initial_uploads + new_uploads, "run_records"), 2024, 4
        )
    assert collect_sorted(archive.records.read(), "month_start", "line_no") == [
        (date(2024, 3, 1), 1),
        (date(2024, 4, 1), 1),
        (date(2024, 4, 1), 2),
    ]
    assert collect_sorted(archive.quarantine.read(), "line_no", "reason") == [
        (3, "no_time")
    ]


def test_invalid_and_superseded_entries_are_quarantined(spark, tmp_path):
    entries = [
        make_trial_entry(1),
        make_trial_entry(2, rod="r"),
        make_trial_entry(2, entry_id=3),
        make_trial_entry(1, entry_id=4),
    ]
    dimension, quarantine = publish_trials(
        make_df(spark, entries, "trials"), str(tmp_path)
    )
    assert collect_sorted(dimension.read(), "trial_id", "good", "plot", "remark") == [
        (1, True, False, "")
    ]
    rejected = collect_sorted(quarantine.read(), "entry_id", "reason")
    assert rejected == [(2, "invalid"), (3, "superseded"), (4, "superseded")]
