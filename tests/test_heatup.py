from datetime import timedelta

import numpy as np
import pytest

from runframe.fitting.response import fit_response
from tests.support import START, collect_sorted


def make_benchmark_file(name: str, seconds, values) -> dict:
    lines = (
        f"{(START + timedelta(seconds=float(second))).isoformat()},{value},1\n"
        for second, value in zip(seconds, values, strict=True)
    )
    return {
        "file_name": name,
        "file_content": "time,T0cal (C),T1cal (C)\n" + "".join(lines),
    }


def grid_search_response(
    seconds: np.ndarray, values: np.ndarray
) -> tuple[float, float, float]:
    def fit_at_fixed_tau(tau: float):
        decay = np.exp(-seconds / tau)
        return np.linalg.lstsq(np.stack([decay, 1 - decay], axis=1), values)[:2]

    low, high = 1.0, 100_000.0
    for _ in range(5):
        grid = np.geomspace(low, high, 101)
        best_idx = np.argmin([fit_at_fixed_tau(tau)[1] for tau in grid])
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, 100)]
    return (*fit_at_fixed_tau(grid[best_idx])[0], grid[best_idx])


def test_long_series_fit_preserves_precision_across_partitions_and_batches(spark):
    points_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'jump', 'rise') as name",
        "id div 2 * 50d as seconds",
        "1e6 + if(name = 'jump', sign(seconds), -40 * exp(-seconds / 7000)) as value",
        "44999 * 50d as last_second",
        "1e6 + if(name = 'jump', 1, 0) as mean_value",
    )
    actual = {
        name: tuple(fit) for name, *fit in fit_response(points_df, ["name"]).collect()
    }
    assert actual == {
        "jump": (None, None, None),
        "rise": pytest.approx((1e6 - 40, 1e6, 7000), abs=1e-4),
    }
