"""Aggregate functions that a column catalogue can reference by name."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from runframe.operators.quantiles import exact_quantiles
from runframe.operators.reshape import unpivot_columns

# All except `size` ignore nulls. Each supports partial aggregation before the shuffle.
AGGREGATES = {
    "mean": "avg({value})",
    "sum": "coalesce(sum({value}), 0)",
    "size": "count(*)",
    "count": "count({value})",
    "std": "stddev_samp({value})",
    "var": "var_samp({value})",
    "sem": "try_divide(stddev_samp({value}), sqrt(count({value})))",
    "first": "min_by({value}, if({value} is null, null, {order}))",
    "last": "max_by({value}, if({value} is null, null, {order}))",
    "min": "min({value})",
    "max": "max({value})",
}

Aggregate = str | Callable[[Column, Column], Column]


def aggregate(agg_func: Aggregate, column: str, order: str = "line_no") -> Column:
    """Build an aggregate expression from a name or a callable taking the value and order columns.

    For example, `F.min_by` returns the value of the first row even if it is null.
    """
    if callable(agg_func):
        return agg_func(col(column), col(order))
    if agg_func not in AGGREGATES:
        raise ValueError(
            f"unknown aggregate {agg_func!r} for {column}; use one of {list(AGGREGATES)}"
        )
    return expr(AGGREGATES[agg_func].format(value=column, order=order))


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Aggregate],
    order: str = "line_no",
) -> DataFrame:
    """Group by `keys` and aggregate each column with its function in `agg_funcs`."""
    return df.groupBy(*keys).agg(
        *(aggregate(agg_funcs[name], name, order).alias(name) for name in agg_funcs)
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantile_func: Callable[..., DataFrame] = exact_quantiles,
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per group and `quantity`.

    Callers that know the group sizes can choose a suitable implementation with `quantile_func`.
    """
    moments = (
        expr(
            f"struct(count({name}) as n, avg({name}) as mean, stddev_samp({name}) as sd,"
            f" min({name}) as low, max({name}) as high) as {name}_moments"
        )
        for name in columns
    )
    quartiles = {f"{name}_quartiles": name for name in columns}
    return quantile_func(df, keys, quartiles, (0.25, 0.5, 0.75), *moments).select(
        *keys,
        unpivot_columns(
            columns,
            "quantity",
            n_values="{0}_moments.n",
            mean_value="{0}_moments.mean",
            sd="{0}_moments.sd",
            min_value="{0}_moments.low",
            q25="{0}_quartiles[0]",
            q50="{0}_quartiles[1]",
            q75="{0}_quartiles[2]",
            max_value="{0}_moments.high",
        ),
    )


def nth_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return each group's n-th row (1-based). Spark limits each window partition to n rows first."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(f"_place = {n}").drop("_place")
