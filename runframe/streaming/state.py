"""Streaming state, stored in dedicated tables instead of Spark's state store.

Lines can arrive arbitrarily late, so state must never expire. Table-backed state has no processing
cost until a batch touches its trials, can be queried like any other table, and is not tied to a
partition count. Each row holds running aggregates and a bitmap of the lines they include, so updates
are idempotent: duplicate lines and batches retried after a crash have no effect.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from runframe.operators.series import LINES_PER_BLOCK
from runframe.schemas import Schema
from runframe.sinks.scratch import temporary
from runframe.sinks.tables import KeyedTable
from runframe.sources.records import deduplicate_lines

TRIALS_PER_BUCKET, BUCKETS = 256, 1024

# Sparse bitmap of a block's processed lines: maps a word index to a 64-bit word, one bit per line.
SEEN_LINES_SCHEMA = {"seen": "map<bigint,bigint>"}


def state_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    keys: Sequence[str],
    **extra_partitions: str,
) -> KeyedTable:
    """Return a state table partitioned by trial bucket, so a batch reads only its trials' buckets."""
    bucket_sql = f"pmod(trial_id div {TRIALS_PER_BUCKET}, {BUCKETS})"
    partitions = {**extra_partitions, "trial_bucket": bucket_sql}
    return KeyedTable(
        spark, path, schema, partitions, sort_by=tuple(keys), keys=tuple(keys)
    )


def line_block() -> Column:
    """Return the `block` column, which groups a run's lines into fixed-size line number ranges."""
    return expr(f"line_no div {LINES_PER_BLOCK} as block")


def update_running_totals(
    table: KeyedTable, lines_df: DataFrame, agg_exprs: Mapping[str, str]
) -> None:
    """Merge previously unseen lines into a table's running aggregates.

    Each row of `lines_df` has `line_no`, the table's keys, and each aggregate's value for that line
    alone. `agg_exprs` maps each aggregate column to the SQL expression that combines those values.
    """
    with temporary(deduplicate_lines(lines_df), "arrived-lines") as staged_df:
        table.merge(
            _changed_blocks(
                staged_df, table.look_up(staged_df), list(table.keys), agg_exprs
            )
        )


def _changed_blocks(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: list[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    agg_columns = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
    word_index = "shiftright(line_no, 6)"
    bit_mask = "shiftleft(1L, int(line_no & 63))"
    new_df = (
        incoming_df.join(existing_df.select(*keys, "seen"), keys, "left")
        .where(f"coalesce(try_element_at(seen, {word_index}), 0) & {bit_mask} = 0")
        .groupBy(*keys, expr(f"{word_index} as stretch"))
        .agg(expr(f"bit_or({bit_mask}) as bits"), *agg_columns)
        .selectExpr(*keys, *agg_exprs, "map(stretch, bits) as seen", "true as is_new")
    )
    bitmap_or_sql = "(known, more) -> map_zip_with(known, more, (stretch, a, b) -> nvl(a, 0) | nvl(b, 0))"
    merged_bitmap_sql = f"aggregate(collect_list(seen), cast(map() as {SEEN_LINES_SCHEMA['seen']}), {bitmap_or_sql}) as seen"
    partials_df = new_df.unionByName(
        existing_df.selectExpr(*keys, *agg_exprs, "seen", "false as is_new")
    )
    blocks_df = partials_df.groupBy(*keys).agg(
        *agg_columns, expr(merged_bitmap_sql), expr("max(is_new) as changed")
    )
    return blocks_df.where("changed")
