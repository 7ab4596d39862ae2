"""The manually maintained trial list and the hardware tables that define sensor positions."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from runframe.functions.physics import METRES_PER_INCH
from runframe.operators.reshape import look_up
from runframe.operators.series import first_rows
from runframe.schemas import ROD_SENSORS, TRIAL_DETAILS_SCHEMA
from runframe.sources.tables import collect_configuration_rows, read_table

# The codes that the trial list may use.
ALLOWED_VALUES = {
    "surface": ("control", "porous", "hybrid"),
    "rod": ("W", "X", "Y", "R"),
    "coupon": tuple(f"A{number}" for number in range(10)),
    "specimen": ("B3",),
    "joint": ("paste", "epoxy", "solder", "none"),
}
OPTIONAL_FIELDS = ("specimen",)
DEFAULT_VALUES = {"good": True, "plot": False, "remark": ""}

TRIAL_SCHEMA = {
    "trial_id": "bigint",
    "trial_date": "date",
    **TRIAL_DETAILS_SCHEMA,
    "remark": "string",
}
POSITION_COLUMNS = tuple(f"x_{sensor}" for sensor in ROD_SENSORS)


def field_problem(name: str) -> Column:
    """Return 'missing' or 'not_allowed' if a trial field fails validation, otherwise null."""
    allowed = ", ".join(f"'{value}'" for value in ALLOWED_VALUES[name])
    null_check = (
        "" if name in OPTIONAL_FIELDS else f"when {name} is null then 'missing'"
    )
    return expr(
        f"case when {name} not in ({allowed}) then 'not_allowed' {null_check} end"
    )


def is_valid_entry() -> Column:
    return coalesce(*map(field_problem, ALLOWED_VALUES)).isNull()


def get_first_entries(entries: DataFrame) -> DataFrame:
    """Return the first entry for each trial, even if it is invalid."""
    return first_rows(entries, ["trial_id"], ["entry_id"], 1)


def listed_trials(entries: DataFrame) -> DataFrame:
    """Return one row per listed trial, with defaults filled in and a `valid` flag."""
    first_entries = get_first_entries(entries).fillna(DEFAULT_VALUES)
    return first_entries.select(*TRIAL_SCHEMA, is_valid_entry().alias("valid"))


def valid_trials(entries: DataFrame) -> DataFrame:
    return listed_trials(entries).where("valid").drop("valid")


@dataclass(frozen=True)
class Apparatus:
    """Reference tables that describe the experimental setup rather than the measurements.

    `table` loads `trials`, `rod_sensors`, `coupons` or `conductivity` by name, and is called only
    for those that a job needs. The trial list grows with the study; the others are configuration.
    """

    table: Callable[[str], DataFrame]
    _fetched: dict[str, list[Row]] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Apparatus":
        return cls(cache(partial(read_table, spark, data_dir)))

    def setups(self) -> DataFrame:
        """Return `listed_trials` with `x_<sensor>` positions, in metres from the boiling surface.

        A position is null if the rod or coupon is unknown, or the rod lacks the sensor.
        """
        coupon_lengths = dict(self._configuration("coupons", "coupon", "length_in"))
        coupon_inches = look_up("coupon", coupon_lengths)
        rod_sensors = self._configuration("rod_sensors", "rod", "sensor", "pos_in")

        def get_position_metres(sensor: str) -> Column:
            inches = look_up(
                "rod",
                {rod: pos_in for rod, name, pos_in in rod_sensors if name == sensor},
            )
            return (inches.cast("double") + coupon_inches) * METRES_PER_INCH

        trials = listed_trials(self.table("trials")).drop("remark")
        return trials.withColumns(
            {f"x_{sensor}": get_position_metres(sensor) for sensor in ROD_SENSORS}
        )

    def positions(self) -> DataFrame:
        return self.setups().select("trial_id", *POSITION_COLUMNS)

    def bare_rod_positions(self, rod: str) -> dict[str, float]:
        """Return sensor positions in metres from the boiling surface for a rod without a coupon."""
        rod_sensors = self._configuration("rod_sensors", "rod", "sensor", "pos_in")
        return {
            sensor: pos_in * METRES_PER_INCH
            for name, sensor, pos_in in rod_sensors
            if name == rod
        }

    def conductivity_knots(self, material: str) -> list[tuple[float, float]]:
        """Return a material's conductivity table as (kelvin, k) pairs."""
        if (key := f"conductivity of {material}") not in self._fetched:
            material_df = self.table("conductivity").where(col("material") == material)
            self._fetched[key] = collect_configuration_rows(material_df, f"the {key}")
        if knots := [(row.kelvin, row.k) for row in self._fetched[key]]:
            return knots
        raise ValueError(f"the conductivity table has no rows for {material}")

    def _configuration(self, name: str, *columns: str) -> list[tuple]:
        if name not in self._fetched:
            self._fetched[name] = collect_configuration_rows(self.table(name), name)
        return [tuple(row[column] for column in columns) for row in self._fetched[name]]
