import numpy as np
import pytest
from runframe.operators.nearest import join_nearest
from tests.support import make_df

RNG = np.random.default_rng(3)
ANGLES = RNG.uniform(0, 2 * np.pi, 500)
CANDIDATES = {
    "dense cloud": RNG.normal(0, 0.05, (4000, 2)),
    "all scales": RNG.standard_cauchy((800, 2)).clip(-700, 700),
    "ring": np.stack([np.cos(ANGLES), np.sin(ANGLES)], axis=1),
    "one far point, repeated": np.full((300, 2), -650.0),
}
QUERIES = RNG.normal(0, 1, (600, 2)) * 10 ** RNG.uniform(-3, 2, (600, 1))


def make_points_df(spark, coordinates):
    rows = (
        {"id": point_id, "x": x, "y": y} for point_id, (x, y) in enumerate(coordinates)
    )
    return make_df(spark, rows, {"id": "bigint", "x": "double", "y": "double"})


@pytest.mark.parametrize("layout", CANDIDATES)
def test_finds_approximate_nearest_neighbour_for_every_query(spark, layout):
    matches = join_nearest(
        make_points_df(spark, QUERIES), make_points_df(spark, CANDIDATES[layout])
    ).collect()
    assert sorted(row.id for row in matches) == list(range(len(QUERIES)))
    for row in matches:
        distances = np.linalg.norm(CANDIDATES[layout] - QUERIES[row.id], axis=1)
        assert row.distance == pytest.approx(distances[row.nearest.id])
        assert row.distance <= 1.1 * distances.min() + 0.002


def test_returns_no_rows_without_candidates(spark):
    assert join_nearest(
        make_points_df(spark, QUERIES), make_points_df(spark, [])
    ).isEmpty()
