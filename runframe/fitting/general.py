"""Fit a user-defined model with any combination of free, bounded and fixed parameters."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from runframe.fitting.profiles import Points, point_columns, to_numpy, to_struct
from runframe.operators.reshape import with_struct_fields
from runframe.schemas import to_ddl, double_fields
from runframe.settings import DEFAULT_SETTINGS, Free, Settings

Model = Callable[..., np.ndarray]
Residuals = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-12
_SINGULAR_TOLERANCE = 1e-12


def fit_model(
    profiles: DataFrame,
    model: Model,
    parameters: Mapping[str, Free | float | str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add each parameter, its half-width `<name>_err`, the fit's `chi_squared`, and `at_bound`.

    `model(x, **parameters)` must work elementwise on numpy arrays. A parameter given as a number or
    a column name is fixed and has zero error. Errors are infinite for unidentifiable parameters,
    and all outputs are null if there are too few sensors or the fit does not converge. `at_bound`
    flags fits where a free parameter ended on a bound, which makes its error unreliable.
    """
    names = list(parameters)
    free_params = {
        name: value for name, value in parameters.items() if isinstance(value, Free)
    }
    if not free_params:
        raise ValueError("a fit needs a free parameter")
    fields = double_fields(*names, *(f"{name}_err" for name in names), "chi_squared")
    coverage_factor = settings.coverage_factor

    @arrow_udf(to_ddl(fields))
    def fit(*columns: pa.Array) -> pa.Array:
        initial_params = dict(
            zip(names, map(to_numpy, columns[: len(names)]), strict=True)
        )
        points = Points.from_arrow(columns[len(names) :])
        with np.errstate(all="ignore"):
            values, errors, cost = _fit_batch(
                model, points, initial_params, free_params
            )
        results = initial_params | dict(zip(free_params, values, strict=True))
        half_widths = dict(zip(free_params, coverage_factor * errors, strict=True))
        results |= {
            f"{name}_err": half_widths.get(name, np.zeros(len(cost))) for name in names
        }
        return to_struct(results | {"chi_squared": cost}, np.isnan(cost))

    starts = (
        value.start if isinstance(value, Free) else value
        for value in parameters.values()
    )
    param_cols = (
        col(start) if isinstance(start, str) else lit(float(start)) for start in starts
    )
    at_bounds = (
        col(name).isin(value.low, value.high) for name, value in free_params.items()
    )
    fitted_df = with_struct_fields(profiles, fit(*param_cols, *point_columns(settings)))
    return fitted_df.withColumn("at_bound", reduce(or_, at_bounds))


def model_curve(model: Model, x: str, parameters: Sequence[str]) -> Column:
    """Evaluate a fitted model at column `x`, as a struct of `temperature` and its error `band`.

    Requires a column for each parameter and its `<name>_err`. Error propagation assumes the errors
    are independent. Both fields are null for a failed fit.
    """

    @arrow_udf("temperature double, band double")
    def evaluate_curve(position: pa.Array, *columns: pa.Array) -> pa.Array:
        values, errors = np.split(np.array([to_numpy(column) for column in columns]), 2)

        def predict(param_values: np.ndarray) -> np.ndarray:
            return model(
                to_numpy(position), **dict(zip(parameters, param_values, strict=True))
            )

        with np.errstate(all="ignore"):
            step_sizes = 1e-4 * np.maximum(np.abs(values), 1.0)
            perturbations = np.eye(len(values))[..., None] * step_sizes
            gradient = [
                predict(values + step) - predict(values - step)
                for step in perturbations
            ] / (2 * step_sizes)
            fields = {
                "temperature": predict(values),
                "band": np.linalg.norm(gradient * errors, axis=0),
            }
        return to_struct(fields, np.isnan(values).any(axis=0))

    return evaluate_curve(x, *parameters, *(f"{name}_err" for name in parameters))


def _fit_batch(
    model: Model,
    points: Points,
    initial_params: Mapping[str, np.ndarray],
    free_params: Mapping[str, Free],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fitted free parameters, their standard errors and the cost (NaN on failure)."""
    start = np.array([initial_params[name] for name in free_params])
    constraints = np.array(
        [(value.low, value.high, value.prior_sd) for value in free_params.values()]
    )
    low, high, prior_sd = constraints.T[..., None]

    def compute_residuals(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        model_kwargs = {
            name: column[indices] for name, column in initial_params.items()
        }
        predicted = model(
            points.x[:, indices],
            **model_kwargs | dict(zip(free_params, values, strict=True)),
        )
        scale = np.sqrt(points.weight[:, indices])
        residuals = np.where(
            scale > 0, scale * (predicted - points.temperature[:, indices]), 0.0
        )
        return np.concatenate([residuals, (values - start[:, indices]) / prior_sd])

    solvable = np.flatnonzero(points.n_sensors >= max(np.isinf(prior_sd).sum(), 1))
    values, cost = _minimise(
        compute_residuals, np.clip(start, low, high), low, high, solvable
    )
    errors = np.full_like(values, np.nan)
    converged = np.flatnonzero(np.isfinite(cost))
    errors[:, converged] = _standard_errors(
        _jacobian(compute_residuals, values[:, converged], low, high, converged)
    )
    return values, errors, cost


def _minimise(
    residual_fn: Residuals,
    values: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    active: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run bounded, damped Gauss-Newton iterations, vectorized over all unconverged problems."""
    final_cost = np.full(values.shape[1], np.nan)
    damping = np.full(values.shape[1], 1e-4)
    for _ in range(_MAX_STEPS):
        if not len(active):
            break
        current = values[:, active]
        residuals = residual_fn(current, active)
        jacobian = _jacobian(residual_fn, current, low, high, active)
        neg_gradient = -np.einsum("prf,rp->fp", jacobian, residuals)
        free_mask = ~(
            (current <= low) & (neg_gradient < 0)
            | (current >= high) & (neg_gradient > 0)
        )
        normal, scale = _scaled_normal_matrices(jacobian * free_mask.T[:, None, :])
        damped = normal + damping[active, None, None] * np.eye(len(values))
        step = (
            np.linalg.solve(damped, (neg_gradient * free_mask / scale).T[..., None])[
                ..., 0
            ].T
            / scale
        )
        candidate = np.clip(current + step, low, high)
        cost = (residuals**2).sum(axis=0)
        new_cost = (residual_fn(candidate, active) ** 2).sum(axis=0)
        improved = new_cost < cost
        values[:, active] = np.where(improved, candidate, current)
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.1, 10.0), _SINGULAR_TOLERANCE
        )
        converged = (step * neg_gradient).sum(axis=0) <= _CONVERGENCE_TOLERANCE * (
            1 + cost
        )
        final_cost[active[converged]] = np.fmin(cost, new_cost)[converged]
        active = active[~converged & np.isfinite(cost)]
    return values, final_cost


def _jacobian(
    residual_fn: Residuals,
    values: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    indices: np.ndarray,
) -> np.ndarray:
    """Differences within the bounds, indexed by problem, residual and free parameter."""
    columns = []
    for i, unit_vector in enumerate(np.eye(len(values))[..., None]):
        step = unit_vector * 1e-5 * np.maximum(np.abs(values), 1.0)
        upper = np.minimum(values + step, high)
        lower = np.maximum(values - step, low)
        columns.append(
            (residual_fn(upper, indices) - residual_fn(lower, indices))
            / (upper - lower)[i]
        )
    return np.nan_to_num(np.array(columns).T, posinf=0.0, neginf=0.0)


def _scaled_normal_matrices(jacobian: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normal matrices scaled to a unit diagonal, and each parameter's scale factor."""
    column_norms = np.linalg.norm(jacobian, axis=1, keepdims=True)
    scale = np.where(column_norms > 0, column_norms, 1.0)
    return np.einsum("prf,prg->pfg", jacobian / scale, jacobian / scale), scale[:, 0].T


def _standard_errors(jacobian: np.ndarray) -> np.ndarray:
    normal, scale = _scaled_normal_matrices(jacobian)
    eigenvalues, eigenvectors = np.linalg.eigh(normal)
    is_nonzero = eigenvalues[:, None, :] > _SINGULAR_TOLERANCE
    variance = np.where(
        is_nonzero, eigenvectors**2 / eigenvalues[:, None, :], 0.0
    ).sum(axis=2)
    unidentifiable = (~is_nonzero & (eigenvectors**2 > _SINGULAR_TOLERANCE)).any(axis=2)
    return np.where(unidentifiable, np.inf, np.sqrt(variance)).T / scale
