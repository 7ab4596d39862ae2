"""A caller's own pandas or numpy function, applied per run or per trial."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runframe.operators.joins import join_details
from runframe.operators.series import (
    RUN_LINES,
    SeriesSpec,
    series_by_range,
    row_index,
    with_window_aggregates,
)
from runframe.schemas import Schema, to_ddl

ROWS_PER_CHUNK = 16_384

Group = pd.DataFrame | Mapping[str, ArrayLike]
GroupFunction = Callable[[Group], Group]


@dataclass(frozen=True)
class GroupAggregates:
    """What a function needs to know of its whole group, found without gathering the group.

    `partial` reduces one piece to a value for each column of `schema`. `combined` maps the names of
    the totals to SQL aggregates over these columns.
    """

    partial: Callable[[Group], Mapping[str, Any]]
    schema: Schema
    combined: Mapping[str, str]


def apply_per_run(
    records: DataFrame, function: GroupFunction, schema: Schema, **options
) -> DataFrame:
    """Apply a function to each run's records in line order; see `apply_in_order`."""
    return apply_in_order(records, RUN_LINES, function, schema, **options)


def apply_per_trial(
    rows: DataFrame, function: GroupFunction, schema: Schema, **options
) -> DataFrame:
    """Apply a function to each trial's runs, or their records, in order; see `apply_in_order`."""
    order = [column for column in ("run_start", "line_no") if column in rows.columns]
    return apply_in_order(
        rows, series_by_range(["trial_id"], order), function, schema, **options
    )


def apply_in_order(
    rows: DataFrame,
    series: SeriesSpec,
    function: GroupFunction,
    schema: Schema,
    reach: int | None = None,
    rows_per_piece: int | None = None,
    as_arrays: bool = False,
    totals: GroupAggregates | None = None,
) -> DataFrame:
    """Hand each group to `function` as an ordered pandas frame and cast the output to `schema`.

    The function returns a frame or a mapping of columns. By default it sees whole groups of any
    length, each in one task, and may return any rows. Three options keep long groups spread out:

    - `reach`, if it returns one row per input row, each depending only on rows at most that many
      places away. It gets overlapping pieces, with the same result as from whole groups.
    - `totals`, if it needs figures of the whole group. It gets pieces with those as columns.
    - `rows_per_piece` alone, if consecutive pieces will do.

    With `as_arrays` it gets a mapping of numpy arrays, which is several times cheaper than a frame
    when most groups are short.
    """
    keys = list(series.keys)
    if reach is None and rows_per_piece is None and totals is None:
        place = row_number().over(Window.partitionBy(*keys).orderBy(*series.order))
        whole = rows.drop(*series.cuts).withColumn("_first", place == 1)
        return _apply_to_chunks(
            whole.sortWithinPartitions(*keys, *series.order),
            function,
            schema,
            as_arrays,
        )

    size = rows_per_piece or ROWS_PER_CHUNK
    placed = with_window_aggregates(rows, series, _position=row_index()).drop(
        *series.cuts
    )
    if totals:

        def partial(piece: Group) -> Group:
            sums = {name: [value] for name, value in totals.partial(piece).items()}
            return {key: np.asarray(piece[key])[:1] for key in keys} | sums

        keyed = {**dict(rows.select(*keys).dtypes), **totals.schema}
        partials = _apply_to_chunks(
            _pieces(placed, keys, size, None), partial, keyed, as_arrays
        )
        combined = (expr(sql).alias(name) for name, sql in totals.combined.items())
        placed = join_details(placed, partials.groupBy(*keys).agg(*combined), keys)
    return _apply_to_chunks(
        _pieces(placed, keys, size, reach), function, schema, as_arrays
    )


def _pieces(
    placed: DataFrame, keys: Sequence[str], size: int, reach: int | None
) -> DataFrame:
    """Rows in the order of their pieces, marked `_first` and, where pieces overlap, `_own`."""
    margin = reach or 0
    lowest = f"greatest(_position - {margin}, 0) div {size}"
    highest = f"(_position + {margin}) div {size}"
    marks = [f"_position = greatest(_piece * {size} - {margin}, 0) as _first"]
    marks += [] if reach is None else [f"_position div {size} = _piece as _own"]
    return (
        placed.selectExpr("*", f"explode(sequence({lowest}, {highest})) as _piece")
        .repartition(*keys, "_piece")
        .sortWithinPartitions(*keys, "_piece", "_position")
        .selectExpr("*", *marks)
        .drop("_piece", "_position")
    )


def _apply_to_chunks(
    pieces: DataFrame, function: GroupFunction, schema: Schema, as_arrays: bool
) -> DataFrame:
    columns = [column for column in pieces.columns if column not in ("_first", "_own")]
    overlap = "_own" in pieces.columns
    declared = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(declared)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _align_batches_to_chunks(batches):
            groups = _iter_groups(table.select(columns), starts, as_arrays)
            output = _concat_outputs(
                [function(group) for group in groups], arrow_schema
            )
            yield from (
                output.filter(table["_own"]) if overlap else output
            ).to_batches()

    return pieces.mapInArrow(apply, declared)


def _align_batches_to_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, Sequence[int]]]:
    """Recut batches to end where a piece ends, and tell where their pieces start.

    Most runs have a few dozen rows, and sending each to Python alone would cost far more than the
    function itself.
    """
    unfinished = []
    for batch in batches:
        if not batch["_first"].true_count:
            unfinished.append(batch)
            continue
        table = pa.Table.from_batches([*unfinished, batch])
        *starts, last = np.flatnonzero(table["_first"].to_numpy())
        if starts:
            yield table.slice(0, last), starts
        unfinished = table.slice(last).to_batches()
    if unfinished:
        yield pa.Table.from_batches(unfinished), [0]


def _iter_groups(
    table: pa.Table, starts: Sequence[int], as_arrays: bool
) -> Iterator[Group]:
    spans = pairwise([*starts, len(table)])
    if as_arrays:
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        return ({name: array[a:b] for name, array in arrays.items()} for a, b in spans)
    frame = table.to_pandas(use_threads=False)
    return (frame.iloc[a:b] for a, b in spans)


def _concat_outputs(outputs: Sequence[Group], schema: pa.Schema) -> pa.Table:
    """The outputs as one table of the declared types, with NaN as null."""
    columns = (
        np.concatenate([output[name] for output in outputs]) for name in schema.names
    )
    return pa.table(
        [pa.array(c, from_pandas=True) for c in columns], schema.names
    ).cast(schema)
