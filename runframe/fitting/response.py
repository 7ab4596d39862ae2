"""Fit the first-order response value = final + (initial - final) * exp(-seconds / tau).

For a given tau the model is linear in x = 1 - exp(-seconds / tau), so a few sums determine the fit.
Each batch is reduced to partial sums for all tau values at once and Spark aggregates them, so there
is no limit on group size. The first pass is a grid search over the full range of tau; the second
samples around the best value densely enough to interpolate the optimum.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from runframe.fitting.profiles import to_numpy, to_struct
from runframe.fitting.search import Interval
from runframe.operators.joins import join_details
from runframe.operators.reshape import with_struct_fields

_SCAN_STEPS = 64
_REFINEMENT_INTERVAL = Interval(-1.0, 1.0, n_nodes=12)

# Centre the regressor x and value y on (x0, y0) before summing to avoid catastrophic cancellation.
_STEP_COLUMNS = ("step", "x0", "y0")
_SUM_COLUMNS = ("n", "x", "y", "xx", "xy")


def fit_response(
    points: DataFrame,
    keys: Sequence[str],
    min_tau: float = 1.0,
    max_tau: float = 100_000.0,
) -> DataFrame:
    """Fit `initial`, `final` and `tau` for each group of (`seconds`, `value`) points.

    Each row must include its group's `last_second` and `mean_value`, and keys must be non-null. All
    three results are null if the best tau is at either bound of its range.
    """
    log_step = math.log(max_tau / min_tau) / _SCAN_STEPS

    def steps_to_tau(steps: np.ndarray) -> np.ndarray:
        return min_tau * np.exp(steps * log_step)

    centres_df = (
        _fit_lines(
            points.withColumn("centre", lit(0)),
            keys,
            np.arange(_SCAN_STEPS + 1),
            steps_to_tau,
        )
        .groupBy(*keys)
        .agg(
            expr(f"least(greatest({_best_step_sql()}, 1), {_SCAN_STEPS - 1}) as centre")
        )
    )
    sampled_df = (
        _fit_lines(
            join_details(points, centres_df, keys),
            keys,
            _REFINEMENT_INTERVAL.nodes,
            steps_to_tau,
        )
        .groupBy(*keys, "centre")
        .agg(
            expr(
                "sort_array(collect_list(struct(step, cost, initial, change))) as lines"
            )
        )
    )
    refine_udf = arrow_udf(_refine, "offset double, initial double, final double")
    refined_df = with_struct_fields(
        sampled_df, refine_udf("lines.cost", "lines.initial", "lines.change")
    )
    in_range = f"centre + offset > 0 and centre + offset < {_SCAN_STEPS}"
    return refined_df.selectExpr(
        *keys,
        f"if({in_range}, initial, null) as initial",
        f"if({in_range}, final, null) as final",
        f"if({in_range}, {min_tau}d * exp((centre + offset) * {log_step}d), null) as tau",
    )


def _fit_lines(
    points: DataFrame,
    keys: Sequence[str],
    offsets: np.ndarray,
    steps_to_tau: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Fit a line per group and `step` around `centre`, returning `initial`, `change` and `cost`."""
    group_cols = [*keys, "centre"]
    input_cols = ("seconds", "value", "last_second", "mean_value", "centre")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, starts = _sort_and_group_batch(batch, keys)
            seconds, value, last_second, mean, centre = (
                to_numpy(batch[name])[:, None] for name in input_cols
            )
            n = np.diff(starts, append=len(batch))
            step = centre[starts] + offsets
            tau = steps_to_tau(step)
            x0 = -np.expm1(-last_second[starts] / 2 / tau)
            x, y = (
                -np.expm1(-seconds / tau.repeat(n, 0)) - x0.repeat(n, 0),
                value - mean,
            )
            sums = (np.add.reduceat(terms, starts) for terms in (x, y, x * x, x * y))
            columns = np.broadcast_arrays(step, x0, mean[starts], n[:, None], *sums)
            key_arrays = (
                batch.select(group_cols).take(starts.repeat(len(offsets))).columns
            )
            value_arrays = (column.astype(float).ravel() for column in columns)
            yield pa.record_batch(
                [*key_arrays, *value_arrays],
                [*group_cols, *_STEP_COLUMNS, *_SUM_COLUMNS],
            )

    fields = [points.schema[name] for name in group_cols]
    fields += [
        StructField(name, DoubleType()) for name in (*_STEP_COLUMNS, *_SUM_COLUMNS)
    ]
    totals_df = (
        points.select(*keys, *input_cols)
        .mapInArrow(compute_partial_sums, StructType(fields))
        .groupBy(*group_cols, "step")
        .agg(
            *(F.min(name).alias(name) for name in ("x0", "y0")),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    slope = expr("try_divide(xy - x * y / n, xx - x * x / n)")
    return totals_df.withColumn("change", slope).selectExpr(
        *group_cols,
        "step",
        "change",
        "-change * (xy - x * y / n) as cost",
        "y0 + y / n - change * (x0 + x / n) as initial",
    )


def _sort_and_group_batch(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the batch sorted by `keys`, and the start index of each group."""
    batch = batch.sort_by([(key, "ascending") for key in keys])
    codes = [batch[key].dictionary_encode().indices for key in keys]
    return batch, np.flatnonzero(np.diff(np.stack(codes), prepend=-1).any(axis=0))


def _best_step_sql() -> str:
    # Any tau far below the sampling interval fits a step change equally well, up to rounding error.
    ties_with_min_tau = "min(if(step = 0, cost, null)) <= min(cost) * (1 - 1e-13)"
    return f"if({ties_with_min_tau}, 0, min_by(step, cost))"


def _refine(*sampled: pa.Array) -> pa.Array:
    cost, initial, change = (
        to_numpy(s.flatten()).reshape(len(s), -1).T for s in sampled
    )
    offset = _REFINEMENT_INTERVAL.minimum(cost)
    fields = {
        "offset": offset,
        "initial": _REFINEMENT_INTERVAL.interpolate(initial, offset),
        "final": _REFINEMENT_INTERVAL.interpolate(initial + change, offset),
    }
    return to_struct(fields, np.isnan(cost).any(axis=0))
