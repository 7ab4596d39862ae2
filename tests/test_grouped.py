from datetime import timedelta

import pandas as pd
import pytest

from runframe.operators.grouped import (
    GroupAggregates,
    apply_in_order,
    apply_per_run,
    apply_per_trial,
)
from runframe.operators.series import RUN_LINES
from tests.support import START, configured, make_df, collect_sorted, make_upload


@pytest.fixture
def lines(spark):
    rows = [
        make_upload(
            5000 * line, trial_id, START + timedelta(hours=hours), t_0=float(line**2)
        )
        for trial_id, hours, length in [(1, 0, 23), (1, 1, 8), (1, 30, 1), (2, 0, 4)]
        for line in range(1, length + 1)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield make_df(spark, rows, "run_records").repartition(3)


@pytest.mark.parametrize("rows_per_piece", [1, 4, 1000])
def test_overlapping_chunks_match_unchunked_results(lines, rows_per_piece):
    def compute_rolling_sum(run):
        return run.assign(t_0=run.t_0.rolling(5, center=True).sum())

    schema = {"trial_id": "bigint", "line_no": "bigint", "t_0": "double"}
    chunked_df = apply_in_order(
        lines, RUN_LINES, compute_rolling_sum, schema, 2, rows_per_piece
    )
    expected = collect_sorted(apply_per_run(lines, compute_rolling_sum, schema))
    assert collect_sorted(chunked_df) == expected
    assert (1, 15_000, 55.0) in expected and (2, 15_000, None) in expected


def test_apply_per_trial_sorts_input_and_casts_output_to_schema(lines):
    def summarise(trial):
        keys = list(zip(trial.run_start, trial.line_no, strict=True))
        return pd.DataFrame(
            {"n": [float(len(trial))], "ordered": [keys == sorted(keys)], "x": 0}
        )

    summary_df = apply_per_trial(lines, summarise, {"n": "int", "ordered": "string"})
    assert summary_df.dtypes == [("n", "int"), ("ordered", "string")]
    assert collect_sorted(summary_df) == [(4, "true"), (32, "true")]


@pytest.fixture
def long_run(spark):
    key_exprs = "1L as trial_id", "timestamp_ntz'2024-03-01' as run_start"
    return spark.range(1_000_000).selectExpr(
        *key_exprs, "id as line_no", "double(id) as t_0"
    )


def test_million_row_run_is_passed_as_single_group(long_run):
    def summarise(run):
        return {"n": [len(run)], "ordered": [run.line_no.is_monotonic_increasing]}

    summary_df = apply_per_run(long_run, summarise, {"n": "int", "ordered": "boolean"})
    assert collect_sorted(summary_df) == [(1_000_000, True)]


def test_group_aggregates_are_available_in_bounded_chunks(long_run):
    mean_agg = GroupAggregates(
        lambda chunk: {"total": chunk.t_0.sum(), "n": len(chunk)},
        {"total": "double", "n": "bigint"},
        {"level": "sum(total) / sum(n)"},
    )

    def subtract_mean(chunk):
        return chunk.assign(t_0=chunk.t_0 - chunk.level, piece_rows=len(chunk))

    schema = {"line_no": "bigint", "t_0": "double", "piece_rows": "int"}
    centred_df = apply_per_run(
        long_run, subtract_mean, schema, totals=mean_agg, rows_per_piece=50_000
    )
    stats_df = centred_df.selectExpr(
        "count_if(t_0 = line_no - 499999.5)", "max(piece_rows)"
    )
    assert collect_sorted(stats_df) == [(1_000_000, 50_000)]
