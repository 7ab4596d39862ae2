"""Repair invalid readings by forward-filling the last valid value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from runframe.functions.missing import count_non_null, nullify_out_of_range
from runframe.operators.series import SeriesSpec, last_before, with_window_aggregates


def fill_forward(
    df: DataFrame, series: SeriesSpec, valid_ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Replace each missing or out-of-range value with the previous valid value in its series.

    Columns are filled independently, and an invalid value with no earlier valid one becomes null.
    The added columns `n_filled` and `n_unfilled` count the values filled and left null in each row.
    """
    columns = list(valid_ranges)
    previous_cols = {column: f"_earlier_{column}" for column in columns}
    cleaned = df.withColumns(
        {
            column: nullify_out_of_range(column, *valid_ranges[column])
            for column in columns
        }
    )
    with_previous = with_window_aggregates(
        cleaned,
        series,
        **{previous_cols[name]: last_before(col(name)) for name in columns},
    )
    filled = with_previous.withColumn("_n_good", count_non_null(columns)).withColumns(
        {column: coalesce(column, previous_cols[column]) for column in columns}
    )
    return filled.withColumns(
        {
            "n_filled": count_non_null(columns) - col("_n_good"),
            "n_unfilled": len(columns) - count_non_null(columns),
        }
    ).drop("_n_good", *previous_cols.values())
