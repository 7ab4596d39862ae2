"""Convert temperature profiles between Spark rows and numpy arrays."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from runframe.schemas import ROD_SENSORS
from runframe.settings import Settings


def sensor_counts() -> list[Column]:
    """Return the aggregate expressions for a profile's `n_<sensor>` columns."""
    return [expr(f"count({sensor}) as n_{sensor}") for sensor in ROD_SENSORS]


def usable_count_sql(sensor: str) -> str:
    """Return a SQL expression for the number of a sensor's values used in a fit."""
    return f"if(x_{sensor} is null or {sensor} is null, 0L, n_{sensor})"


def weight(sensor: str, settings: Settings) -> str:
    return f"({usable_count_sql(sensor)} / {settings.sensor_sigma[sensor] ** 2}d)"


def with_point_counts(profiles: DataFrame) -> DataFrame:
    """Add `n_points` and `n_sensors`, the number of values and sensors used in a fit."""
    counts = [usable_count_sql(sensor) for sensor in ROD_SENSORS]
    return profiles.withColumns(
        {
            "n_points": expr(" + ".join(counts)),
            "n_sensors": expr(" + ".join(f"least({count}, 1L)" for count in counts)),
        }
    )


def point_columns(settings: Settings) -> list[Column]:
    """Return the input columns that a vectorized UDF needs to build `Points`."""
    return [
        *(col(f"x_{sensor}") for sensor in ROD_SENSORS),
        *(col(sensor) for sensor in ROD_SENSORS),
        *(expr(weight(sensor, settings)) for sensor in ROD_SENSORS),
    ]


class Points(NamedTuple):
    """A batch of profiles as arrays indexed by (sensor, profile), with zeros for unused sensors."""

    x: np.ndarray
    temperature: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_arrow(cls, columns: Sequence[pa.Array]) -> "Points":
        values = np.array([to_numpy(column) for column in columns]).reshape(
            3, len(ROD_SENSORS), -1
        )
        return cls(*np.where(values[2] > 0, values, 0.0))

    @property
    def n_sensors(self) -> np.ndarray:
        return np.count_nonzero(self.weight, axis=0)


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a float64 numpy array, mapping null to NaN."""
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def to_struct(fields: Mapping[str, np.ndarray], failed: np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array, setting NaN values and all fields of failed fits to null."""
    arrays = [
        pa.array(values, mask=failed | np.isnan(values)) for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, names=list(fields))
