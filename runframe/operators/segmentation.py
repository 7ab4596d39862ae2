"""Piecewise-constant segmentation (change point detection) of ordered measurements.

The cost of a segmentation is the sum of squared deviations from each segment's mean, plus a penalty
per segment. Groups are split into chunks, and each chunk is segmented optimally by pruned dynamic
programming (Killick, Fearnhead and Eckley, 2012). Each chunk boundary adds at most one penalty, so
most groups are provably close enough to the optimum after one pass. The remaining groups are long
and vary little. Their chunks are compressed into a few runs of near-equal values, which are then
segmented in the same way. Finally, segments are merged across chunk boundaries wherever that lowers
the cost, which removes change points caused only by chunking.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from runframe.operators.series import SeriesSpec, row_index, with_window_aggregates
from runframe.sinks.scratch import materialise

ROWS_PER_CHUNK = 4096
COST_RATIO = 1.25

# Compressing with this fraction of the penalty raises the optimal cost by at most this factor.
# COST_RATIO allows two such passes; groups that need more use larger chunks instead.
_CONDENSING_PENALTY = 0.005
_CONDENSING_LOSS = 1.076
_MOST_CONDENSINGS = 2


def constant_segments(
    df: DataFrame,
    series: SeriesSpec,
    column: str,
    penalty: float,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return one row per segment, with a total cost of at most `COST_RATIO` times the optimum.

    The series' single order column holds the segment's first position, and `last` its last. The
    other columns are `n_rows`, `mean` and `scatter`, the sum of squared deviations from the mean.
    """
    keys, (order_column,) = list(series.keys), series.order
    parts = df.selectExpr(
        "*",
        f"{order_column} as last",
        "1L as n_rows",
        f"{column} as mean",
        "0d as scatter",
    )
    completed = []
    n_compressions = 0
    chunk_size = rows_per_chunk
    while True:
        chunks = _split_into_chunks(parts, series, chunk_size)
        segments = materialise(
            _merge_within_chunks(chunks, keys, order_column, penalty), "segments"
        )
        max_ratio = COST_RATIO / _CONDENSING_LOSS**n_compressions
        pending_groups = _find_groups_over_cost_bound(
            segments, keys, penalty, max_ratio
        )
        if pending_groups.isEmpty():
            all_segments = reduce(DataFrame.unionByName, completed, segments)
            return _merge_across_chunks(all_segments, series, penalty, rows_per_chunk)
        completed.append(segments.join(pending_groups, keys, "anti"))
        if n_compressions == _MOST_CONDENSINGS:
            parts = parts.join(pending_groups, keys)
            chunk_size = 2 * chunk_size
        else:
            compressed = _merge_within_chunks(
                chunks.join(pending_groups, keys),
                keys,
                order_column,
                penalty * _CONDENSING_PENALTY,
            )
            parts = compressed.drop("_chunk")
            n_compressions += 1


def _split_into_chunks(
    parts: DataFrame, series: SeriesSpec, chunk_size: int, offset: int = 0
) -> DataFrame:
    part_struct = f"({series.order[0]}, last, n_rows, mean, scatter)"
    return (
        with_window_aggregates(parts, series, _position=row_index())
        .groupBy(
            *series.keys, expr(f"(_position + {offset}) div {chunk_size} as _chunk")
        )
        .agg(expr(f"sort_array(collect_list({part_struct})) as _parts"))
    )


def _merge_across_chunks(
    segments: DataFrame, series: SeriesSpec, penalty: float, chunk_size: int
) -> DataFrame:
    """Merge the segments of multi-chunk groups, alternating the chunk offset until convergence."""
    keys, (order_column,) = list(series.keys), series.order
    completed, counts = [], []
    for offset in cycle((0, chunk_size // 2)):
        multi_chunk_groups = segments.where("_chunk > 0").select(*keys).distinct()
        pending = segments.join(multi_chunk_groups, keys, "semi")
        counts.append(pending.count())
        if counts[-1] == 0 or counts[-3:] == [counts[-1]] * 3:
            return reduce(DataFrame.unionByName, completed, segments).drop("_chunk")
        completed.append(segments.join(multi_chunk_groups, keys, "anti"))
        merged = _merge_within_chunks(
            _split_into_chunks(pending.drop("_chunk"), series, chunk_size, offset),
            keys,
            order_column,
            penalty,
        )
        segments = materialise(merged, "segments")


def _find_groups_over_cost_bound(
    segments: DataFrame, keys: Sequence[str], penalty: float, max_ratio: float
) -> DataFrame:
    """Return the groups where chunking may raise the cost above `max_ratio` times the optimum."""
    costs = segments.groupBy(*keys).agg(
        F.sum(col("scatter") + penalty).alias("cost"),
        (F.max("_chunk") * penalty).alias("waste"),
    )
    return costs.where(f"cost > {max_ratio}d * (cost - waste) and waste > 0").select(
        *keys
    )


def _merge_within_chunks(
    chunks: DataFrame, keys: Sequence[str], order_column: str, penalty: float
) -> DataFrame:
    """Merge the parts of each chunk into its optimal segments."""

    @arrow_udf("array<bigint>")
    def label_segments(sizes: pa.Array, means: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes.value_lengths())])
        weights = sizes.flatten().to_numpy()
        values = means.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            offsets, _assign_optimal_segments(offsets, weights, values, penalty)
        )

    labelled = chunks.withColumn(
        "_label", label_segments("_parts.n_rows", "_parts.mean")
    )
    parts = labelled.selectExpr(*keys, "_chunk", "inline(arrays_zip(_parts, _label))")
    between_scatter_sql = (
        "sum(n_rows * mean * mean) - pow(sum(n_rows * mean), 2) / sum(n_rows)"
    )
    merged = (
        parts.select("*", "_parts.*")
        .groupBy(*keys, "_chunk", "_label")
        .agg(
            F.min(order_column).alias(order_column),
            expr("max(last) as last"),
            expr("sum(n_rows) as n_rows"),
            expr("sum(n_rows * mean) / sum(n_rows) as mean"),
            expr(f"sum(scatter) + greatest({between_scatter_sql}, 0) as scatter"),
        )
    )
    return merged.drop("_label")


def _assign_optimal_segments(
    offsets: np.ndarray, weights: np.ndarray, values: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each weighted value's segment label in the optimal segmentation of its chunk."""
    starts = _find_optimal_starts(offsets, weights, values, penalty)
    is_segment_start = np.zeros(len(values), bool)
    chunk_starts, ends = offsets[:-1], offsets[1:]
    while len(ends):
        ends = starts[ends - 1]
        is_segment_start[ends] = True
        chunk_starts, ends = (
            chunk_starts[ends > chunk_starts],
            ends[ends > chunk_starts],
        )
    return np.cumsum(is_segment_start)


def _find_optimal_starts(
    offsets: np.ndarray, weights: np.ndarray, values: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start index of the last segment in the optimal segmentation ending at each value.

    The computation is vectorised across chunks. Functional pruning (Maidstone et al., 2017) drops
    a candidate start once it cannot be optimal for any segment mean: later starts dominate it
    outside `low` to `high`, and an earlier one dominates it within `prev_radius` of `prev_mean`.
    """

    def init_candidates(start, end, cost, prev_mean, prev_radius) -> np.ndarray:
        return np.array(
            np.broadcast_arrays(
                start, end, cost, prev_mean, prev_radius, 0, 0, -np.inf, np.inf
            )
        )

    best_start = np.empty(len(values), np.int64)
    pos = offsets[:-1]
    state = init_candidates(offsets[:-1], offsets[1:], 0, 0, 0)
    while len(pos):
        start, end, cost, prev_mean, prev_radius, size, mean, low, high = state
        delta = values[pos] - mean
        weight_fraction = weights[pos] / (size + weights[pos])
        cost += delta**2 * size * weight_fraction
        mean += delta * weight_fraction
        size += weights[pos]

        cost_order = np.lexsort((cost, pos))
        best = cost_order[np.diff(pos[cost_order], prepend=-1) > 0]
        best_start[pos[best]] = start[best]
        slack = cost[best][np.searchsorted(pos[best], pos)] - cost + penalty
        radius = np.sqrt(np.maximum(slack, 0) / size)
        low[:], high[:] = np.maximum(low, mean - radius), np.minimum(
            high, mean + radius
        )
        dominated = (
            (slack < 0)
            | (low > high)
            | ((low > prev_mean - prev_radius) & (high < prev_mean + prev_radius))
        )

        pos = pos + 1
        active = ~dominated & (pos < end)
        best = best[pos[best] < end[best]]
        new_candidates = (
            pos[best],
            end[best],
            cost[best] + penalty,
            mean[best],
            radius[best],
        )
        pos = np.append(pos[active], pos[best])
        state = np.hstack([state[:, active], init_candidates(*new_candidates)])
    return best_start
