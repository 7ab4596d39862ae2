"""Null-aware expressions for readings. Sources convert NaN to null, so only null is handled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def any_not_null(columns: Sequence[str]) -> Column:
    return expr(f"coalesce({', '.join(columns)}) is not null")


def all_not_null(columns: Sequence[str]) -> Column:
    return expr(" and ".join(f"{column} is not null" for column in columns))


def count_non_null(columns: Sequence[str]) -> Column:
    return expr(" + ".join(f"int({column} is not null)" for column in columns))


def sum_non_null(columns: Sequence[str]) -> Column:
    return expr(" + ".join(f"coalesce({column}, 0d)" for column in columns))


def mean_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    return try_divide(sum_non_null(columns), count_non_null(columns))


def nullify_out_of_range(column: str, low: float, high: float) -> Column:
    """Return the value if it is between `low` and `high` inclusive, otherwise null."""
    return expr(
        f"if({column} between double('{low}') and double('{high}'), {column}, null)"
    )
