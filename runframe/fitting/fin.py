"""Fit the fin model of the rod for surface temperature, heat flux and side loss.

The wetted length next to the surface has no lateral heat loss, so its temperature is linear, with
intercept `t_s` and a slope set by the flux `q_s`. The rest of the rod loses heat to the air with
coefficient `h_a` and follows the fin equation T'' = 2 h_a (T - T_air) / (k r).

For a given `h_a` the model is linear in the other two parameters, which have a closed form. The fit
therefore reduces to a 1-D search over the full range of `h_a` and needs no initial guess.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from runframe.fitting.profiles import Points, point_columns, to_numpy, to_struct
from runframe.fitting.search import Interval
from runframe.functions.physics import CM2_PER_M2
from runframe.operators.joins import join_details
from runframe.operators.reshape import with_struct_fields
from runframe.schemas import to_ddl, double_fields
from runframe.settings import DEFAULT_SETTINGS, Rod, Settings

PARAMETERS = ("t_s", "q_s", "h_a")
FIT_SCHEMA = double_fields(
    *PARAMETERS, "t_s_err", "q_s_err", "h_a_err", "ts_qs_corr", "chi_squared"
)

_LOSS_NODES = 24
# Replaces a zero angle so that sinh(angle) / angle evaluates to its limit of 1.
_MIN_ANGLE = 1e-100


class _ModelBasis:
    """Model terms at given positions and side loss: T = air + (t_s - air) * held + q_s * driven."""

    def __init__(self, x: np.ndarray, k: np.ndarray, h_a: np.ndarray, rod: Rod) -> None:
        self.air = rod.air_temperature
        self.wet = np.minimum(x, rod.wetted_length)
        self.dry = np.maximum(x - rod.wetted_length, 0)
        self.slope_per_flux = CM2_PER_M2 / k
        self.decay_per_loss = 2 / (rod.radius * k)
        self.angle = np.maximum(
            np.sqrt(h_a * self.decay_per_loss) * self.dry, _MIN_ANGLE
        )
        self.sinh_ratio = np.sinh(self.angle) / self.angle
        self.held = np.cosh(self.angle)
        self.driven = self.slope_per_flux * (
            self.wet * self.held + self.dry * self.sinh_ratio
        )

    def temperature(self, t_s: np.ndarray, q_s: np.ndarray) -> np.ndarray:
        return self.air + (t_s - self.air) * self.held + q_s * self.driven

    def derivatives(self, t_s: np.ndarray, q_s: np.ndarray) -> np.ndarray:
        """Return partial derivatives w.r.t. `t_s`, `q_s` and `h_a` (right-sided at `h_a` = 0)."""
        angle_sq = self.angle**2
        taylor_approx = 1 / 3 + angle_sq / 30 + angle_sq**2 / 840
        dry_coeff = np.where(
            angle_sq < 1e-3, taylor_approx, (self.held - self.sinh_ratio) / angle_sq
        )
        slope = q_s * self.slope_per_flux
        excess = (
            t_s - self.air + slope * self.wet
        ) * self.sinh_ratio + slope * self.dry * dry_coeff
        return np.stack(
            [self.held, self.driven, self.decay_per_loss * self.dry**2 / 2 * excess]
        )


class _Solution(NamedTuple):
    shape: _ModelBasis
    t_s: np.ndarray
    q_s: np.ndarray
    cost: np.ndarray


def _solve_linear_parameters(
    points: Points, k: np.ndarray, h_a: np.ndarray, rod: Rod
) -> _Solution:
    """Solve for the least-squares surface temperature and flux at a given side loss."""

    def weighted_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("sp,sp,sp->p", points.weight, left, right)

    basis = _ModelBasis(points.x, k, h_a, rod)
    excess = points.temperature - basis.air
    norm_sq = weighted_dot(basis.held, basis.held)
    excess_proj = weighted_dot(basis.held, excess) / norm_sq
    flux_proj = weighted_dot(basis.held, basis.driven) / norm_sq
    flux_orth = basis.driven - flux_proj * basis.held
    excess_orth = excess - excess_proj * basis.held
    q_s = weighted_dot(flux_orth, excess_orth) / weighted_dot(flux_orth, flux_orth)
    residual = excess_orth - q_s * flux_orth
    return _Solution(
        basis,
        basis.air + excess_proj - flux_proj * q_s,
        q_s,
        weighted_dot(residual, residual),
    )


def _loss_search_interval(rod: Rod) -> Interval:
    return Interval(0.0, rod.max_side_loss, _LOSS_NODES)


def _costs_at_nodes(points: Points, k: np.ndarray, rod: Rod) -> np.ndarray:
    return np.array(
        [
            _solve_linear_parameters(points, k, h_a, rod).cost
            for h_a in _loss_search_interval(rod).nodes
        ]
    )


def _covariance(points: Points, solution: _Solution) -> np.ndarray:
    """Invert each 3x3 normal matrix, using cofactors so that a singular matrix does not raise."""
    jacobian = solution.shape.derivatives(solution.t_s, solution.q_s)
    normal = np.einsum("isp,jsp,sp->pij", jacobian, jacobian, points.weight)
    cofactors = np.cross(np.roll(normal, -1, axis=1), np.roll(normal, -2, axis=1))
    return (
        cofactors / np.einsum("pj,pj->p", normal[:, 0], cofactors[:, 0])[:, None, None]
    )


def fit_fin(profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the fitted parameters, their errors, the `t_s`/`q_s` correlation and `chi_squared`.

    Errors are half-widths derived from the sensors' stated errors, not from the residuals. A fit
    fails and yields nulls with fewer than three sensors or if the side loss hits its upper bound.
    """
    settings.require_usual_fit("the fin fit")
    rod = settings.rod
    coverage_factor = settings.coverage_factor

    @arrow_udf(to_ddl(FIT_SCHEMA))
    def fit(conductivity: pa.Array, *columns: pa.Array) -> pa.Array:
        points = Points.from_arrow(columns)
        can_fit = points.n_sensors >= len(PARAMETERS)
        points, k = (
            Points(*(array[:, can_fit] for array in points)),
            to_numpy(conductivity)[can_fit],
        )
        with np.errstate(all="ignore"):
            h_a = _loss_search_interval(rod).minimum(_costs_at_nodes(points, k, rod))
            solution = _solve_linear_parameters(points, k, h_a, rod)
            covariance = _covariance(points, solution)
            std_errors = np.sqrt(np.einsum("pii->ip", covariance))
            correlation = covariance[:, 0, 1] / (std_errors[0] * std_errors[1])
        failed = (h_a == rod.max_side_loss) | ~np.isfinite(solution.cost)
        values = np.full((len(FIT_SCHEMA), len(can_fit)), np.nan)
        results = (
            solution.t_s,
            solution.q_s,
            h_a,
            *(coverage_factor * std_errors),
            correlation,
            solution.cost,
        )
        values[:, can_fit] = np.where(failed, np.nan, results)
        return to_struct(dict(zip(FIT_SCHEMA, values, strict=True)), ~can_fit)

    return with_struct_fields(profiles, fit("k_mean", *point_columns(settings)))


def fit_shared_loss(
    profiles: DataFrame, key: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `t_s` and `q_s` per profile, with one `h_a` shared by the `n_runs` profiles of each key.

    Every profile needs at least two sensors. Group costs are computed with a regular sum
    aggregation, so a group's profiles never have to be collected in one task.
    """
    settings.require_usual_fit("the fit with a shared loss")
    rod = settings.rod

    @arrow_udf("array<double>")
    def compute_costs(conductivity: pa.Array, *columns: pa.Array) -> pa.Array:
        samples = _costs_at_nodes(
            Points.from_arrow(columns), to_numpy(conductivity), rod
        ).T
        return pa.ListArray.from_arrays(
            np.arange(len(samples) + 1) * _LOSS_NODES, samples.ravel()
        )

    @arrow_udf("double")
    def fit_side_loss(*cost_sums: pa.Array) -> pa.Array:
        return pa.array(
            _loss_search_interval(rod).minimum(
                np.array([to_numpy(total) for total in cost_sums])
            )
        )

    @arrow_udf("t_s double, q_s double")
    def fit_surface(
        h_a: pa.Array, conductivity: pa.Array, *columns: pa.Array
    ) -> pa.Array:
        solution = _solve_linear_parameters(
            Points.from_arrow(columns), to_numpy(conductivity), to_numpy(h_a), rod
        )
        return to_struct(
            {"t_s": solution.t_s, "q_s": solution.q_s}, ~np.isfinite(solution.cost)
        )

    input_cols = ["k_mean", *point_columns(settings)]
    sum_exprs = {f"cost_{node}": f"sum(costs[{node}])" for node in range(_LOSS_NODES)}
    losses_df = (
        profiles.select(key, compute_costs(*input_cols).alias("costs"))
        .groupBy(key)
        .agg(
            expr("count(*) as n_runs"),
            *(expr(f"{sql} {name}") for name, sql in sum_exprs.items()),
        )
        .select(key, "n_runs", fit_side_loss(*sum_exprs).alias("h_a"))
    )
    return with_struct_fields(
        join_details(profiles, losses_df, [key]), fit_surface("h_a", *input_cols)
    )


def fin_temperature(x: str, rod: Rod = DEFAULT_SETTINGS.rod) -> Column:
    """Evaluate the model at column `x` for a profile fitted by `fit_fin`; null for a failed fit."""
    slope = f"(q_s * {CM2_PER_M2}d / k_mean)"
    air = f"{rod.air_temperature}d"
    wet = f"least({x}, {rod.wetted_length}d)"
    dry = f"greatest({x} - {rod.wetted_length}d, 0d)"
    angle = f"greatest(sqrt(2 * h_a / ({rod.radius}d * k_mean)) * {dry}, {_MIN_ANGLE}d)"
    return expr(
        f"{air} + (t_s + {slope} * {wet} - {air}) * cosh({angle})"
        f" + {slope} * {dry} * sinh({angle}) / {angle}"
    )
