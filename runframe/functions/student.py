"""Student's t distribution, for confidence interval half-widths."""

import math
from functools import cache


def _central_probability(angle: float, freedom: int) -> float:
    """Return P(|T| <= sqrt(freedom) * tan(angle)) (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    is_odd = freedom % 2
    term, series = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, freedom - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series *= math.sin(angle)
    return (angle + series) * 2 / math.pi if is_odd else series


@cache
def two_sided_quantile(confidence: float, freedom: int) -> float:
    """Find the critical value t such that P(|T| <= t) equals `confidence`, using bisection."""
    low, high = 0.0, math.pi / 2
    while low < (middle := (low + high) / 2) < high:
        if _central_probability(middle, freedom) < confidence:
            low = middle
        else:
            high = middle
    return math.sqrt(freedom) * math.tan(middle)
