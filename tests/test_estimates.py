"""Test approximate aggregation jobs against exact results."""

import numpy as np
import pytest

from runframe.definitions import sql_definitions
from runframe.plans.archive import approx_activity_counts
from runframe.plans.summaries import approx_channel_quantiles
from runframe.schemas import READINGS
from tests.support import connect_duckdb


def assert_near_rank(estimate: float, values: np.ndarray, probability: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1


@pytest.fixture
def record_lines(awkward_dir):
    records = (
        connect_duckdb(awkward_dir)
        .sql("from run_records where logged_at is not null")
        .df()
    )
    return records.dropna(how="all", subset=READINGS)


def test_channel_quantiles(spark, awkward_dir, record_lines):
    trials = connect_duckdb(awkward_dir).sql(sql_definitions()["load_trials"]).df()
    records = (
        record_lines.drop_duplicates()
        .merge(trials, how="left")
        .fillna({"rod": "unknown"})
    )
    actual = approx_channel_quantiles(spark, awkward_dir).collect()
    assert (
        len(actual)
        == (records.groupby("rod")[list(READINGS)].count() > 0).to_numpy().sum()
    )
    for row in actual:
        values = records[records.rod == row.rod][row.quantity].dropna().to_numpy()
        assert row.n_values == len(values)
        for estimate, probability in [(row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)]:
            assert_near_rank(estimate, values, probability)


def test_activity_counts(spark, awkward_dir, record_lines):
    months = record_lines.logged_at.dt.strftime("%Y-%m")
    actual = approx_activity_counts(spark, awkward_dir).collect()
    assert {row.span for row in actual} == {*months, *months.str[:4], "all"}
    for row in actual:
        records = record_lines[months.str.startswith(row.span) | (row.span == "all")]
        n_runs = len(records.drop_duplicates(["trial_id", "run_start"]))
        assert row.n_rows == len(records)
        assert row.est_runs == pytest.approx(n_runs, rel=0.03, abs=1)
        assert row.est_trials == pytest.approx(
            records.trial_id.nunique(), rel=0.03, abs=1
        )
