"""Weighted linear regression on a temperature profile, ignoring side losses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runframe.fitting.profiles import weight, with_point_counts
from runframe.schemas import ROD_SENSORS
from runframe.settings import DEFAULT_SETTINGS, Settings


def fit_line(profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `intercept` and `slope` of temperature against position, and their standard errors.

    All four are null with fewer than two sensors. No conductivity column is required.
    """
    settings.require_usual_fit("the straight line")

    def weighted_sum(term: str) -> str:
        terms = (
            f"coalesce({weight(s, settings)} * {term.format(s)}, 0d)"
            for s in ROD_SENSORS
        )
        return f"({' + '.join(terms)})"

    means_df = (
        with_point_counts(profiles)
        .withColumn("_weight", expr(f"if(n_sensors < 2, null, {weighted_sum('1')})"))
        .withColumns(
            {
                "_x": expr(f"{weighted_sum('x_{0}')} / _weight"),
                "_y": expr(f"{weighted_sum('{0}')} / _weight"),
            }
        )
    )
    moments_df = means_df.withColumns(
        {
            "_xx": expr(f"nullif({weighted_sum('(x_{0} - _x) * (x_{0} - _x)')}, 0d)"),
            "_xy": expr(weighted_sum("(x_{0} - _x) * ({0} - _y)")),
        }
    )
    return moments_df.withColumns(
        {
            "intercept": expr("_y - _x * _xy / _xx"),
            "slope": expr("_xy / _xx"),
            "intercept_se": expr("sqrt(1 / _weight + _x * _x / _xx)"),
            "slope_se": expr("sqrt(1 / _xx)"),
        }
    ).drop("_weight", "_x", "_y", "_xx", "_xy")
