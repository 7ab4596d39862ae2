"""Study configuration."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from runframe.functions.student import two_sided_quantile
from runframe.schemas import WATER_SENSORS

# Measurement error in kelvin: type K thermocouples along the rod, type T next to the surface.
SENSOR_SIGMA = {"t_1": 2.2, "t_2": 2.2, "t_3": 2.2, "t_4": 2.2, "t_5": 1.0}

# Surface temperature, heat flux, conductivity, and lateral heat loss coefficients (air, water).
ROD_PARAMETERS = ("t_s", "q_s", "k", "h_a", "h_w")


@dataclass(frozen=True)
class Free:
    """A free parameter to fit. `start` is the initial guess, as a number or a column name.

    `prior_sd` treats the initial guess as an independent measurement with that standard deviation.
    This makes the parameter identifiable when the temperatures alone cannot separate it from the
    other parameters.
    """

    start: float | str
    low: float = -math.inf
    high: float = math.inf
    prior_sd: float = math.inf

    def __post_init__(self) -> None:
        if not (self.low < self.high and self.prior_sd > 0):
            raise ValueError(
                f"{self} leaves the parameter no room; give a number to fix it"
            )


@dataclass(frozen=True)
class Rod:
    """Heated rod properties and ambient conditions, in metres, Celsius, W/(m K) and W/(m^2 K)."""

    radius: float = 0.0047625
    wetted_length: float = 0.0381
    air_temperature: float = 25.0
    water_temperature: float = 100.0
    max_side_loss: float = 200.0
    material: str = "copper"
    default_conductivity: float = 400.0


@dataclass(frozen=True)
class Settings:
    """Settings for averaging, validation and model fitting.

    By default, `t_s`, `q_s` and `h_a` are free, `k` comes from the material's lookup table and
    `h_w` is 0. Use `fit` to free or fix any of them. `results_from` points to a `run_results` output
    folder; when set, analyses and exports read those results instead of recomputing them.
    """

    tail_length: int = 9
    confidence: float = 0.95
    water_range: tuple[float, float] = (95.0, 101.0)
    pressure_range: tuple[float, float] = (12.0, 15.0)
    water_mismatch: float = 1.6
    sensor_sigma: Mapping[str, float] = field(default_factory=SENSOR_SIGMA.copy)
    rod: Rod = Rod()
    fit: Mapping[str, Free | float] = field(default_factory=dict)
    results_from: str | None = None

    def __post_init__(self) -> None:
        if self.tail_length < 1:
            raise ValueError(f"tail_length must be at least 1, not {self.tail_length}")
        if not 0 < self.confidence < 1:
            raise ValueError(
                f"confidence must lie between 0 and 1, not {self.confidence}"
            )
        if unknown := [name for name in self.fit if name not in ROD_PARAMETERS]:
            raise ValueError(
                f"the rod has no parameters {unknown}; use {list(ROD_PARAMETERS)}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a parsed config, using defaults for missing keys."""
        nested = {
            "rod": Rod(**config.get("rod", {})),
            "sensor_sigma": SENSOR_SIGMA | config.get("sensor_sigma", {}),
            "fit": {
                name: Free(**spec) if isinstance(spec, Mapping) else spec
                for name, spec in config.get("fit", {}).items()
            },
        }
        return cls(**{**config, **nested})

    @property
    def parameters(self) -> dict[str, Free | float | str]:
        """The spec for each rod parameter: free, or fixed to a constant or a profile column."""
        return {
            "t_s": Free(self.rod.water_temperature),
            "q_s": Free(0.0),
            "k": "k_mean",
            "h_a": Free(0.0, low=0.0, high=self.rod.max_side_loss),
            "h_w": 0.0,
            **self.fit,
        }

    @property
    def fit_errors(self) -> tuple[str, ...]:
        """The error columns of the free parameters."""
        free_params = (
            name for name, spec in self.parameters.items() if isinstance(spec, Free)
        )
        return tuple(f"{name}_err" for name in free_params)

    @property
    def has_usual_fit(self) -> bool:
        return self.parameters == replace(self, fit={}).parameters

    def require_usual_fit(self, operation: str) -> None:
        """Raise ValueError for non-default fit parameters, which `operation` would ignore."""
        if not self.has_usual_fit:
            raise ValueError(
                f"{operation} has its own parameters and cannot take {dict(self.fit)}"
            )

    @property
    def allowed_ranges(self) -> dict[str, tuple[float, float]]:
        return {
            **dict.fromkeys(WATER_SENSORS, self.water_range),
            "pressure": self.pressure_range,
        }

    @property
    def coverage_factor(self) -> float:
        """The t multiplier from standard error to half-width (`tail_length` degrees of freedom)."""
        return two_sided_quantile(self.confidence, self.tail_length)

    def instrument_half_width(self, sensor: str) -> float:
        """Return the confidence interval half-width of a full tail's mean due to sensor error."""
        return (
            self.sensor_sigma[sensor]
            * self.coverage_factor
            / math.sqrt(self.tail_length)
        )


DEFAULT_SETTINGS = Settings()
