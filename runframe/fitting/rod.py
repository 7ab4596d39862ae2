"""Fit the full five-parameter rod model, with each parameter free or fixed per the settings."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from runframe.fitting.fin import PARAMETERS, fit_fin
from runframe.fitting.general import Model, fit_model, model_curve
from runframe.functions.physics import CM2_PER_M2
from runframe.settings import DEFAULT_SETTINGS, ROD_PARAMETERS, Free, Rod, Settings

ROD_FIT_COLUMNS = tuple(
    column for name in ROD_PARAMETERS for column in (name, f"{name}_err")
)


def two_zone_fin(rod: Rod = DEFAULT_SETTINGS.rod) -> Model:
    """Model the rod as two fins in series, losing heat to water (`h_w`) and then to air (`h_a`)."""

    def model(x, t_s, q_s, k, h_a, h_w):
        temperature, slope = t_s, q_s * CM2_PER_M2 / k
        wet = np.minimum(x, rod.wetted_length)
        zones = (wet, h_w, rod.water_temperature), (x - wet, h_a, rod.air_temperature)
        for length, loss, ambient in zones:
            # The complex square root extends the solution smoothly through zero to negative losses.
            decay = 2 * loss / (rod.radius * k)
            angle = np.sqrt(-decay + 0j) * length
            cosh_term = np.cos(angle).real
            sinh_term = length * np.sinc(angle / np.pi).real
            excess = temperature - ambient
            temperature = ambient + excess * cosh_term + slope * sinh_term
            slope = excess * decay * sinh_term + slope * cosh_term
        return temperature

    return model


def fit_rod(profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `ROD_FIT_COLUMNS` and `chi_squared`. Fixed parameters have zero error.

    A fit fails and yields nulls with too few sensors or if the loss to the air hits its upper
    bound. With tabulated conductivity, the fit uses the profile's `k_mean` and reports `k_first`.
    """
    if not settings.has_usual_fit:
        return fit_rod_iteratively(profiles, settings)
    fixed_exprs = "k_first as k", "0d as k_err", "0d as h_w", "0d as h_w_err"
    return fit_fin(profiles, settings).selectExpr("*", *fixed_exprs)


def fit_rod_iteratively(
    profiles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    model: Model | None = None,
) -> DataFrame:
    """Like `fit_rod`, but uses the general solver, accepts a custom model and adds `at_bound`."""
    parameters = settings.parameters
    fitted_df = fit_model(
        profiles, model or two_zone_fin(settings.rod), parameters, settings
    )
    side_loss = parameters["h_a"]
    is_valid = col("h_a") < (
        side_loss.high if isinstance(side_loss, Free) else math.inf
    )
    columns = {"chi_squared": when(is_valid, col("chi_squared"))}
    for name, spec in parameters.items():
        if isinstance(spec, Free) or name in PARAMETERS:
            columns |= {
                column: when(is_valid, col(column)) for column in (name, f"{name}_err")
            }
        else:
            value = col("k_first") if spec == "k_mean" else lit(float(spec))
            columns |= {name: value, f"{name}_err": lit(0.0)}
    return fitted_df.withColumns(columns)


def rod_curve(x: str, rod: Rod = DEFAULT_SETTINGS.rod) -> Column:
    """Evaluate `temperature` and its error `band` at column `x` for rows fitted by `fit_rod`."""
    return model_curve(two_zone_fin(rod), x, ROD_PARAMETERS)
