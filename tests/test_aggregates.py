import numpy as np
import pytest
from pyspark.sql.functions import min_by

from runframe.operators.aggregates import AGGREGATES, aggregate, nth_row, summarise
from runframe.plans.summaries import describe_trials
from tests.support import make_df, collect_sorted, make_upload

ROW_SCHEMA = {"key": "bigint", "line_no": "bigint", "value": "double"}
GROUPS = {1: [None, 4.0, 1.0, 7.0, None], 2: [3.0], 3: [None, None]}


def make_groups_df(spark, groups):
    rows = (
        {"key": key, "line_no": line_no, "value": value}
        for key, values in groups.items()
        for line_no, value in enumerate(values)
    )
    return make_df(spark, rows, ROW_SCHEMA).repartition(4)


@pytest.mark.parametrize("name", AGGREGATES)
def test_named_aggregates_match_pandas_null_handling(spark, name):
    df = make_groups_df(spark, GROUPS)
    expected = df.toPandas().sort_values("line_no").groupby("key").value.agg(name)
    actual = summarise(df, ["key"], {"value": name}).toPandas().sort_values("key").value
    np.testing.assert_allclose(actual.astype(float), expected)


def test_custom_aggregate_can_preserve_null_first_value(spark):
    first_values_df = summarise(
        make_groups_df(spark, GROUPS), ["key"], {"value": min_by}
    )
    assert collect_sorted(first_values_df) == [(1, None), (2, 3.0), (3, None)]


def test_unknown_aggregate_raises():
    with pytest.raises(ValueError, match="unknown aggregate 'mode'"):
        aggregate("mode", "value")


def test_nth_row_skips_groups_with_too_few_rows(spark):
    assert collect_sorted(
        nth_row(make_groups_df(spark, GROUPS), ["key"], ["line_no"], 2)
    ) == [
        (1, 1, 4.0),
        (3, 1, None),
    ]


def test_describe_trials_ignores_duplicates_in_large_and_small_trials(spark):
    def make_trial_uploads(trial_id: int, count: int) -> list[dict]:
        return [
            make_upload(line_no, trial_id, t_1=float(line_no))
            for line_no in range(1, count + 1)
        ]

    uploads_df = make_df(
        spark,
        [
            *make_trial_uploads(1, 41),
            *make_trial_uploads(2, 5) * 9,
            *make_trial_uploads(3, 11) * 2,
        ],
        "run_records",
    )
    summary_df = describe_trials(uploads_df, small_trial_rows=30).where(
        "quantity = 't_1'"
    )
    assert collect_sorted(
        summary_df, "trial_id", "n_values", "q25", "q50", "q75", "tenth_value"
    ) == [
        (1, 41, 11.0, 21.0, 31.0, 10.0),
        (2, 5, 2.0, 3.0, 4.0, None),
        (3, 11, 3.5, 6.0, 8.5, 10.0),
    ]
