"""Unit conversions and material properties.

Each function takes and returns SQL expression strings, for use in `F.expr` or `spark.sql`.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

METRES_PER_INCH = 0.0254
MEGAPASCALS_PER_PSI = 0.006894757293168361
CM2_PER_M2 = 10_000.0
ZERO_CELSIUS = 273.15

# Coefficients n1 to n10 of the saturation line of water (IAPWS-IF97, region 4).
SATURATION_COEFFICIENTS = (
    1167.0521452767,
    -724213.16703206,
    -17.073846940092,
    12020.824702470,
    -3232555.0322333,
    14.915108613530,
    -4823.2657361591,
    405113.40542057,
    -0.23855557567849,
    650.17534844798,
)

GRAVITY = 9.80665

# Saturated water at one atmosphere, in SI units.
LATENT_HEAT = 2.257e6
HEAT_CAPACITY = 4217.0
VISCOSITY = 2.79e-4
PRANDTL_NUMBER = 1.76
SURFACE_TENSION = 0.0589
LIQUID_DENSITY, VAPOUR_DENSITY = 957.9, 0.596


def celsius_to_kelvin(celsius: str) -> str:
    return f"(({celsius}) + {ZERO_CELSIUS}d)"


def fahrenheit_to_celsius(fahrenheit: str) -> str:
    return f"((({fahrenheit}) - 32) / 1.8d)"


def saturation_temperature(psi: str) -> str:
    """Return the boiling point of water in Celsius at an absolute pressure in psi."""
    n1, n2, n3, n4, n5, n6, n7, n8, n9, n10 = (
        f"({n}d)" for n in SATURATION_COEFFICIENTS
    )
    beta = f"sqrt(sqrt(({psi}) * {MEGAPASCALS_PER_PSI}d))"

    def quadratic_sql(a: str, b: str, c: str) -> str:
        """Build a quadratic in `beta` in vertex form, so the pressure appears only once."""
        vertex = f"{c} - {b} * {b} / (4 * {a})"
        return f"({a} * pow({beta} + {b} / (2 * {a}), 2) + ({vertex}))"

    e = quadratic_sql("1d", n3, n6)
    f = quadratic_sql(n1, n4, n7)
    g = quadratic_sql(n2, n5, n8)
    d = f"(2 * {g} / (-{f} - sqrt(pow({f}, 2) - 4 * {e} * {g})))"
    return (
        f"(({n10} + {d} - sqrt(pow({n10} - {d}, 2) - 4 * {n9})) / 2 - {ZERO_CELSIUS}d)"
    )


def nucleate_superheat(flux: str, surface_constant: str = "1") -> str:
    """Return water's nucleate boiling superheat in kelvin at a flux in W/cm^2 (Rohsenow, 1952)."""
    capillary_length = math.sqrt(
        SURFACE_TENSION / (GRAVITY * (LIQUID_DENSITY - VAPOUR_DENSITY))
    )
    reynolds_per_flux = CM2_PER_M2 * capillary_length / (VISCOSITY * LATENT_HEAT)
    scale_kelvin = LATENT_HEAT * PRANDTL_NUMBER / HEAT_CAPACITY
    return f"(({surface_constant}) * {scale_kelvin}d * cbrt(({flux}) * {reynolds_per_flux}d))"


def piecewise_linear(x: str, knots: Sequence[tuple[float, float]]) -> str:
    """Interpolate between (x, y) knots, clamping out-of-range inputs and propagating nulls."""
    knots = sorted(knots)
    segment_cases = " ".join(
        f"when ({x}) < {x1}d then {y0}d + (({x}) - {x0}d) * {(y1 - y0) / (x1 - x0)}d"
        for (x0, y0), (x1, y1) in pairwise(knots)
    )
    (first_x, first_y), (last_x, last_y) = knots[0], knots[-1]
    return (
        f"(case when ({x}) <= {first_x}d then {first_y}d {segment_cases}"
        f" when ({x}) >= {last_x}d then {last_y}d end)"
    )
