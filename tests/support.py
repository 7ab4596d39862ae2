"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runframe.schemas import Schema, to_ddl
from runframe.sources.tables import INPUT_SCHEMAS

START = datetime(2024, 3, 1, 9)
CONFIGURATION_TABLES = ("rod_sensors", "coupons", "conductivity", "column_catalogue")
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

PLAUSIBLE_READINGS = {
    "volts": 40.0,
    "amps": 0.5,
    "t_0": 190.0,
    "t_1": 160.0,
    "t_2": 151.0,
    "t_3": 143.0,
    "t_4": 135.0,
    "t_5": 117.0,
    "t_w1": 98.4,
    "t_w2": 98.5,
    "t_w3": 98.6,
    "pressure": 14.0,
}


def make_upload(
    line_no: int, trial_id: int = 1, run_start: datetime = START, **values
) -> dict:
    """Build a realistic upload record, timestamped at one second per line after the run start."""
    timestamp = run_start + timedelta(seconds=line_no % 86_400)
    key = {"trial_id": trial_id, "run_start": run_start, "line_no": line_no}
    return {
        **key,
        "logged_at": timestamp,
        "received_at": timestamp,
        **PLAUSIBLE_READINGS,
        **values,
    }


def make_trial_entry(trial_id: int, **values) -> dict:
    """Build a valid trial list entry."""
    hardware = {"surface": "control", "rod": "R", "coupon": "A0", "joint": "none"}
    key = {"entry_id": trial_id, "trial_id": trial_id}
    return {**key, "trial_date": START.date(), **hardware, **values}


def make_arrow_table(rows: Iterable[Mapping], schema: Schema | str) -> pa.Table:
    """Build an Arrow table using a schema or an input table name; missing values become null."""
    resolved_schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(resolved_schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema | str
) -> DataFrame:
    resolved_schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(rows, resolved_schema),
        StructType.fromDDL(to_ddl(resolved_schema)),
    )


def write_tables(data_dir: Path, config_dir: str, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the data directory.

    Configuration tables not given in `tables` are copied from `config_dir`; any other omitted
    table is written empty.
    """
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        if name in CONFIGURATION_TABLES and name not in tables:
            table = pq.read_table(f"{config_dir}/{name}.parquet")
        else:
            table = make_arrow_table(tables.get(name, ()), name)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(
            f"create view {name} as select * from '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect sorted rows, comparing float columns last to limit the effect of rounding errors."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    is_float = [
        pa.types.is_floating(table[name].type) for name in columns or table.column_names
    ]

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(is_float, range(len(row)), row, strict=True))
        return [(value is not None, value) for _, _, value in floats_last]

    return sorted(values, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative and absolute tolerance of 1e-7.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        for name, left, right in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_close = both_floats and math.isclose(
                left, right, rel_tol=1e-7, abs_tol=1e-7
            )
            assert (
                is_close or left == right
            ), f"{name} is {left!r}, not {right!r}, in {actual_row}"


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
