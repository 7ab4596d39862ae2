"""Reshape DataFrames: add missing columns, cast, rename and unpivot."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    inline,
    lit,
    try_element_at,
)

from runframe.schemas import Schema, quote_identifier


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order, casting as needed and filling missing ones with null."""
    actual_types = dict(df.dtypes)

    def build_column_expr(name: str, dtype: str) -> str:
        if actual_types.get(name) == dtype:
            return quote_identifier(name)
        return f"cast({quote_identifier(name) if name in actual_types else 'null'} as {dtype}) as {quote_identifier(name)}"

    return df.selectExpr(
        *(build_column_expr(name, dtype) for name, dtype in schema.items())
    )


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so one column's new name may be another's old name."""
    return df.toDF(*(mapping.get(column, column) for column in df.columns))


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from `first` to `last`, inclusive."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Using a generator prevents the optimiser from duplicating the expression in downstream filters.
    """
    return df.select("*", inline(array(struct)))


def unpivot_columns(names: Iterable[str], label_col: str, **value_exprs: str) -> Column:
    """Build a generator expression for `select` that unpivots a wide row into one row per name.

    The name is stored in `label_col`. Each keyword defines another column as a SQL template with `{0}`
    as the name placeholder, so unlike `unpivot` this supports multiple value columns:

        unpivot_columns(["t_1", "t_2"], "sensor", temperature="{0}", x="x_{0}")
    """

    def build_row_struct(name: str) -> str:
        fields = (
            f", '{column}', {sql.format(name)}" for column, sql in value_exprs.items()
        )
        return f"named_struct('{label_col}', '{name}'{''.join(fields)})"

    return expr(f"inline(array({', '.join(map(build_row_struct, names))}))")


def look_up(key_col: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a column's value in a small literal map, returning null if the key is missing."""
    if not mapping:
        return lit(None)
    map_expr = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_expr, col(key_col))
