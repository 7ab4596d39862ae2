"""Skew-tolerant window operations on ordered groups of any size.

A standard window sorts a whole group in one task, and a single endurance run can hold a third of
all records. This module instead splits each group into ordered blocks. Windows run within each
block, and cross-block state (a row count, the last valid value) is computed on a summary table with
one row per block and joined back. The summary table can be split recursively in the same way.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from runframe.schemas import RUN_KEY_COLUMNS
from runframe.sinks.scratch import materialise

LINES_PER_BLOCK = 8192
SECONDS_PER_BLOCK = 1024
BLOCKS_PER_SECTION = 65536


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are grouped, ordered and partitioned into blocks.

    `keys` identify the group and `order` is unique within it; neither may be null. `cuts` maps
    helper column names to integer SQL expressions. Compared as a tuple, coarsest first, they must
    be non-decreasing in sort order. The first `sections` of them define the level above the blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Mapping[str, str]
    sections: int = 0

    @property
    def block(self) -> tuple[str, ...]:
        """The block key columns. Grouping by them reuses the existing partitioning."""
        return (*self.keys, *self.cuts)

    @property
    def levels(self) -> list[tuple[str, ...]]:
        """The key columns of each aggregation level: block, section (if any) and group."""
        section = (
            [self.block[: len(self.keys) + self.sections]] if self.sections else []
        )
        return [self.block, *section, self.keys]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add any block helper columns that are not already present."""
        missing = {
            name: sql for name, sql in self.cuts.items() if name not in rows.columns
        }
        if not missing:
            return rows
        # Spark pushes null filters on join keys into only some branches of a plan, which prevents
        # shuffle reuse between the branches. Excluding nulls here leaves nothing to push down.
        not_null_sql = " and ".join(
            f"{name} is not null" for name in (*self.keys, *self.order)
        )
        block_exprs = (f"coalesce({sql}, 0) as {name}" for name, sql in missing.items())
        return rows.where(not_null_sql).selectExpr("*", *block_exprs)


def series_by_line(*keys: str) -> SeriesSpec:
    """Build a spec ordered by `line_no`, with at most `LINES_PER_BLOCK` distinct rows per block."""
    block_exprs = {
        "_line_section": f"line_no div {LINES_PER_BLOCK * BLOCKS_PER_SECTION}",
        "_line_block": f"line_no div {LINES_PER_BLOCK}",
    }
    return SeriesSpec(keys, ("line_no",), block_exprs, sections=1)


RUN_LINES = series_by_line(*RUN_KEY_COLUMNS)


@dataclass(frozen=True)
class RangeSeriesSpec(SeriesSpec):
    cut_by: tuple[str, ...] = ()

    def cut(self, rows: DataFrame) -> DataFrame:
        if self.cuts.keys() <= set(rows.columns):
            return rows
        return materialise(self.numbered(rows), "ranges")

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and add partition IDs, which are stable only once materialised."""
        partition_ids = {name: expr(sql) for name, sql in self.cuts.items()}
        return rows.repartitionByRange(*self.cut_by).withColumns(partition_ids)


def series_by_range(
    keys: Sequence[str], order: Sequence[str], within: Sequence[str] = ()
) -> RangeSeriesSpec:
    """Build a range-partitioned spec for sort keys that have no buckets of bounded size.

    Examples are time and measured values. Spark samples the rows to balance block sizes regardless
    of skew. The blocks are materialised so that a task retry cannot move a row to another block.
    `within` adds secondary sort columns for small sets of rows that must stay in one block.
    """
    block_exprs = {"_".join(("_range", *keys, *order)): "spark_partition_id()"}
    return RangeSeriesSpec(
        tuple(keys), (*order, *within), block_exprs, cut_by=(*keys, *order)
    )


TRIAL_RUNS = series_by_range(["trial_id"], ["run_start"])
SESSION_ROWS = series_by_range(["session_id"], ["logged_at"])


def deduplicate_rows(rows: DataFrame, series: SeriesSpec) -> DataFrame:
    """Drop duplicate rows and partition the result by block, in a single shuffle.

    Any number of duplicates are combined map-side, and downstream windows and per-block aggregates
    need no further shuffle. Select the required columns first. Each block is collected into one
    array, so the series must bound the distinct rows per block, as `series_by_line` does.
    """
    value_columns = [column for column in rows.columns if column not in series.block]
    # Building the struct in a separate step adds rows to the set as bytes, not field by field.
    packed = series.cut(rows).select(
        *series.block, struct(*value_columns).alias("_row")
    )
    blocks = packed.groupBy(*series.block).agg(collect_set("_row").alias("_rows"))
    return blocks.select(*series.block, inline("_rows"))


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate computed for each row over the preceding, following or all rows of its group.

    The SQL templates define the window function, the per-block aggregate, and how to combine the
    partial results from `outside` and `inside` a block.
    """

    value: Column
    reach: Literal["before", "after", "all"]
    in_window: str
    per_block: str
    combined: str = "coalesce({inside}, {outside})"

    def over(
        self, column: str, partition_keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Spark recomputes a forward-looking frame for every row, so reverse the sort order instead.
        order_sql = ", ".join(
            f"{name} desc" if self.reach == "after" else name for name in order
        )
        partition_sql = (
            f"partition by {', '.join(partition_keys)}" if partition_keys else ""
        )
        frame_end = "unbounded following" if self.reach == "all" else "1 preceding"
        window_sql = f"{partition_sql} order by {order_sql} rows between unbounded preceding and {frame_end}"
        return expr(f"{self.in_window.format(column)} over ({window_sql})")

    def summary(self, column: str, order: Sequence[str]) -> Column:
        sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
        return expr(f"{self.per_block.format(column, place=sort_key)} as {column}")

    def merge(self, outside: str, inside: str) -> Column:
        return expr(self.combined.format(outside=outside, inside=inside))


def sum_before(value: Column) -> WindowAggregate:
    """Sum the preceding rows, returning 0 if there are none."""
    return WindowAggregate(
        value, "before", "sum({})", "sum({})", "nvl({outside}, 0) + nvl({inside}, 0)"
    )


def sum_after(value: Column) -> WindowAggregate:
    return replace(sum_before(value), reach="after")


def max_before(value: Column) -> WindowAggregate:
    return WindowAggregate(
        value, "before", "max({})", "max({})", "greatest({outside}, {inside})"
    )


def last_before(value: Column) -> WindowAggregate:
    """Select the last non-null value before the current row."""
    return WindowAggregate(
        value, "before", "last({}, true)", "max_by({0}, if({0} is null, null, {place}))"
    )


def first_after(value: Column) -> WindowAggregate:
    """Select the first non-null value after the current row."""
    return WindowAggregate(
        value, "after", "last({}, true)", "min_by({0}, if({0} is null, null, {place}))"
    )


def group_aggregate(
    function: Literal["sum", "min", "max"], value: Column
) -> WindowAggregate:
    return WindowAggregate(
        value,
        "all",
        function + "({})",
        function + "({})",
        "coalesce({outside}, {inside})",
    )


def row_index() -> WindowAggregate:
    """Compute the row's zero-based index within its group."""
    return sum_before(lit(1))


def group_size() -> WindowAggregate:
    return group_aggregate("sum", lit(1))


def with_window_aggregates(
    rows: DataFrame, series: SeriesSpec, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate, equivalent to a window partitioned by the group keys."""
    values = series.cut(rows).withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    return _aggregate_levels(values, series.levels, series.order, aggregates)


def with_window_aggregates_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Apply `with_window_aggregates` over a `series_by_range` spec and drop the helper column."""
    series = series_by_range(keys, order)
    return with_window_aggregates(rows, series, **aggregates).drop(*series.cuts)


def _aggregate_levels(
    rows: DataFrame,
    levels: Sequence[tuple[str, ...]],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    level, *parent_levels = levels
    # Whole-group aggregates need a window only at the top level.
    windowed = {
        name: agg
        for name, agg in aggregates.items()
        if agg.reach != "all" or not parent_levels
    }
    within_block = rows.withColumns(
        {name: agg.over(name, level, order) for name, agg in windowed.items()}
    )
    if not parent_levels:
        return within_block
    summaries = rows.groupBy(*level).agg(
        *(agg.summary(name, order) for name, agg in aggregates.items())
    )
    if len(parent_levels) > 1:
        # Both branches of the next level reuse this shuffle instead of recomputing the summaries.
        summaries = summaries.repartition(*parent_levels[0])
    cross_block = _aggregate_levels(
        summaries, parent_levels, level[len(parent_levels[0]) :], aggregates
    )
    aliases = {name: f"_outside_{name}" for name in aggregates}
    merged = {name: agg.merge(aliases[name], name) for name, agg in aggregates.items()}
    joined = within_block.join(
        cross_block.withColumnsRenamed(aliases), list(level), "left"
    )
    return joined.withColumns(merged).drop(*aliases.values())


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per group. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(f"_place <= {count}").drop("_place")
    )


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    return first_rows(rows, keys, [desc(column) for column in order], count)


def last_distinct_rows(rows: DataFrame, series: SeriesSpec, count: int) -> DataFrame:
    """Return the last `count` distinct rows per group, shuffling only candidate rows.

    The first pass deduplicates per input partition to avoid skew: a heavily duplicated row stays
    distributed until each partition holds one copy.
    """

    def keep_last_distinct(candidates: DataFrame, *keys: str) -> DataFrame:
        desc_window = Window.partitionBy(*keys).orderBy(*map(desc, series.order))
        ranked = candidates.withColumns(
            {
                "_place": dense_rank().over(desc_window),
                "_copy_no": F.row_number().over(desc_window) - rank().over(desc_window),
            }
        )
        return ranked.where(f"_place <= {count} and _copy_no = 0").drop(
            "_place", "_copy_no"
        )

    with_partition_id = rows.withColumn("_partition", spark_partition_id())
    return keep_last_distinct(
        keep_last_distinct(with_partition_id, *series.keys, "_partition").drop(
            "_partition"
        ),
        *series.keys,
    )


def compute_baselines(
    rows: DataFrame, series: SeriesSpec, columns: Sequence[str], count: int
) -> DataFrame:
    """Average each group's first and last `count` rows as `start_<column>` and `end_<column>`."""

    def compute_means(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*series.keys).agg(
            *(avg(column).alias(f"{prefix}_{column}") for column in columns)
        )

    start = compute_means(first_rows(rows, series.keys, series.order, count), "start")
    end = compute_means(last_rows(rows, series.keys, series.order, count), "end")
    return start.join(end, list(series.keys))
