"""Lookup joins that tolerate heavily skewed keys.

In both functions, `lookup_df` has one row per key and `how` is "inner" or "left". The lookup table
is broadcast only if it is known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from runframe.operators.series import SeriesSpec
from runframe.operators.sizing import fits_in_broadcast


def join_details(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to `df` in a single pass over `df`."""
    if fits_in_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    # AQE splits a skewed partition only if the join shares no shuffle with the operators before
    # and after it. An extra join key used only by this join guarantees that.
    dtypes = dict(df.dtypes)
    key_hash = F.hash(*(col(key).try_cast(dtypes[key]) for key in on))
    left = df.withColumn("_own_key", key_hash)
    right = lookup_df.withColumn("_own_key", key_hash)
    return left.join(right, [*on, "_own_key"], how).drop("_own_key")


def join_details_by_block(
    df: DataFrame,
    series: SeriesSpec,
    lookup_df: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a group-level lookup table to a block-partitioned `df` without reshuffling `df`.

    `on` may be a subset of the group keys. A large lookup table is replicated to the blocks of the
    series and joined per block, so the rows of a hot key are never concentrated in one task.
    """
    on = list(on or series.keys)
    df = series.cut(df)
    if fits_in_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    block_lookup = join_details(df.select(*series.block).distinct(), lookup_df, on)
    return df.join(block_lookup.repartition(*series.block), list(series.block), how)
