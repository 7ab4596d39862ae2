"""Find the minimum of a smooth univariate function from its values at fixed nodes.

A low-degree polynomial approximates a function sampled at Chebyshev nodes to machine precision.
Since the nodes do not depend on the data, a problem's partial costs can be summed with a regular
aggregation before the search, which avoids repeated passes over the data.
"""

from dataclasses import dataclass

import numpy as np
from numpy.polynomial import chebyshev

_SCAN_POINTS = 129
_BISECTIONS = 44
_TIE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Interval:
    """A search range. Sampled values are arrays indexed by (node, problem)."""

    low: float
    high: float
    n_nodes: int

    @property
    def nodes(self) -> np.ndarray:
        """Chebyshev nodes to sample at, in ascending order and including both endpoints."""
        return self._stretch(chebyshev.chebpts2(self.n_nodes))

    def minimum(self, samples: np.ndarray) -> np.ndarray:
        """Return each function's argmin. Endpoints are returned exactly and preferred on ties."""
        coeffs = self._series(samples)
        derivative = chebyshev.chebder(coeffs)
        grid = np.linspace(-1.0, 1.0, _SCAN_POINTS)
        min_idx = (chebyshev.chebvander(grid, self.n_nodes - 1) @ coeffs).argmin(axis=0)
        left = grid[np.maximum(min_idx - 1, 0)]
        right = grid[np.minimum(min_idx + 1, len(grid) - 1)]
        for _ in range(_BISECTIONS):
            mid = (left + right) / 2
            is_decreasing = chebyshev.chebval(mid, derivative, tensor=False) < 0
            left = np.where(is_decreasing, mid, left)
            right = np.where(is_decreasing, right, mid)
        tie_threshold = chebyshev.chebval(
            left, coeffs, tensor=False
        ) + _TIE_TOLERANCE * np.abs(samples).max(axis=0)
        at_endpoints = [samples[0] <= tie_threshold, samples[-1] <= tie_threshold]
        return np.select(at_endpoints, [self.low, self.high], self._stretch(left))

    def interpolate(self, samples: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate each sampled function at its corresponding point in `x`."""
        scaled_x = 2 * (x - self.low) / (self.high - self.low) - 1
        return chebyshev.chebval(scaled_x, self._series(samples), tensor=False)

    def _series(self, samples: np.ndarray) -> np.ndarray:
        basis = chebyshev.chebvander(chebyshev.chebpts2(self.n_nodes), self.n_nodes - 1)
        return np.linalg.inv(basis) @ samples

    def _stretch(self, scaled_x: np.ndarray) -> np.ndarray:
        return self.low + (scaled_x + 1) / 2 * (self.high - self.low)
