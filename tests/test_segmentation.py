import numpy as np
import pytest

from runframe.operators.segmentation import COST_RATIO, constant_segments
from runframe.operators.series import series_by_line
from runframe.plans.control import (
    SEGMENT_PENALTY,
    level_segments,
    find_surface_plateaus,
)
from tests.support import connect_duckdb, make_df, collect_sorted


def least_cost(values: np.ndarray) -> float:
    """Return the optimal segmentation cost by dynamic programming over all start/end pairs."""
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum((values - values.mean()) ** p)) for p in (1, 2)
    )
    min_costs = np.zeros(len(values) + 1)
    for end in range(1, len(min_costs)):
        lengths = np.arange(end, 0, -1)
        sse = (
            prefix_squares[end]
            - prefix_squares[:end]
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / lengths
        )
        min_costs[end] = (min_costs[:end] + sse).min() + SEGMENT_PENALTY
    return min_costs[-1]


def assert_good_split(values: np.ndarray, sizes, means) -> None:
    assert sum(sizes) == len(values)
    segments = np.split(values, np.cumsum(sizes)[:-1])
    assert list(means) == pytest.approx([segment.mean() for segment in segments])
    cost = sum(segment.var() * len(segment) + SEGMENT_PENALTY for segment in segments)
    assert cost <= COST_RATIO * least_cost(values)


def test_multi_chunk_segmentation_is_near_optimal(spark):
    rng = np.random.default_rng(2)
    groups = {
        "flat": np.full(2000, 105.0),
        "faint step": np.repeat([105.0, 105.2], [1016, 1500]),
        "slow ramp": np.linspace(100, 101, 2500),
        "quiet": 105 + rng.normal(0, 0.02, 2500),
        "noisy steps": np.repeat([100.0, 110, 104], 300) + rng.normal(0, 0.6, 900),
        "single": np.array([1.0]),
    }
    rows = (
        {"name": name, "line_no": line, "value": value}
        for name, values in groups.items()
        for line, value in enumerate(values)
    )
    df = make_df(
        spark, rows, {"name": "string", "line_no": "bigint", "value": "double"}
    )
    segments = constant_segments(
        df, series_by_line("name"), "value", SEGMENT_PENALTY, 256
    ).toPandas()
    for name, values in groups.items():
        group_segments = segments[segments.name == name].sort_values("line_no")
        assert list(group_segments["last"] + 1) == list(group_segments.n_rows.cumsum())
        assert_good_split(values, list(group_segments.n_rows), group_segments["mean"])


def test_numbered_segments_cover_each_session_deterministically(spark, awkward_dir):
    control_log = connect_duckdb(awkward_dir).sql("""
        select distinct session_id, logged_at, t_s_logged from control_log
        where isfinite(t_s_logged) order by all
    """).df()
    segments_df = level_segments(spark, awkward_dir)
    segments = segments_df.toPandas().sort_values("segment_no")
    for session_id, rows in control_log.groupby("session_id"):
        session_segments = segments[segments.session_id == session_id]
        ends = session_segments.n_rows.cumsum()
        assert list(session_segments.segment_no) == list(
            range(1, len(session_segments) + 1)
        )
        assert list(session_segments.began_at) == list(
            rows.logged_at.iloc[ends - session_segments.n_rows]
        )
        assert list(session_segments.ended_at) == list(rows.logged_at.iloc[ends - 1])
        assert_good_split(
            rows.t_s_logged.to_numpy(),
            list(session_segments.n_rows),
            session_segments.mean_value,
        )
    assert collect_sorted(level_segments(spark, awkward_dir)) == collect_sorted(
        segments_df
    )


def test_single_chunk_segmentation_is_optimal(spark):
    rng = np.random.default_rng(3)
    groups = [
        rng.normal(0, drift, length).cumsum() + rng.normal(0, noise, length)
        for length in (1, 2, 50, 700)
        for drift in (0, 0.03, 1)
        for noise in (0, 0.2, 1)
    ]
    rows = (
        {"name": name, "line_no": line, "value": value}
        for name, values in enumerate(groups)
        for line, value in enumerate(values)
    )
    df = make_df(spark, rows, {"name": "int", "line_no": "bigint", "value": "double"})
    segments_df = constant_segments(
        df, series_by_line("name"), "value", SEGMENT_PENALTY
    )
    grouped_costs = segments_df.selectExpr(
        "name", f"scatter + {SEGMENT_PENALTY} as cost"
    ).groupBy("name")
    actual_costs = [cost for _, cost in collect_sorted(grouped_costs.sum("cost"))]
    assert actual_costs == pytest.approx(list(map(least_cost, groups)))


def test_steady_session_forms_one_plateau_across_chunks(spark):
    log_df = spark.range(10_000).selectExpr(
        "1L as session_id",
        "timestampadd(second, id, timestamp_ntz'2024-03-01') as logged_at",
        "105 + sin(id) / 5 as t_s_logged",
    )
    assert collect_sorted(find_surface_plateaus(log_df), "segment_no", "n_rows") == [
        (1, 10_000)
    ]


def test_constant_group_exceeding_chunk_size_after_two_passes_forms_one_segment(spark):
    constant_df = spark.range(700).selectExpr(
        "0 as name", "id as line_no", "105d as value"
    )
    segments_df = constant_segments(
        constant_df, series_by_line("name"), "value", SEGMENT_PENALTY, 8
    )
    assert collect_sorted(segments_df, "n_rows") == [(700,)]
