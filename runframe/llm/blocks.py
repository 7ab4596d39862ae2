"""Corpus-wide key lookups for every text position, without shuffling one row per position.

Texts are hash-partitioned into *blocks* of a few megabytes. Each block requests its distinct keys
once, batched into one array per *shard* of the key space. A shard receives all requests for its
keys and responds in the same order, so neither positions nor ids are shuffled. The block then
recomputes its keys and aligns the responses with them. Even a hot key is sent only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

BLOCK_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32
_COPIES_PER_BUNDLE = 1024


@dataclass(frozen=True)
class Blocks:
    """Rows assigned a `block` id in [0, `count`). The key space also has `count` shards."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Partition rows with a `text` column by content hash, so task retries are deterministic."""
        row_hash = xxhash64(*df.columns)
        row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
        bytes_by_hash = df.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = bytes_by_hash.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))
        salted = (
            _with_copy_number(df) if (max_duplicate_bytes or 0) > block_bytes else df
        )
        block_id = pmod(xxhash64(*salted.columns), lit(n_blocks))
        return cls(salted.select(block_id.alias("block"), *df.columns), n_blocks)

    def ask(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        key_type: str,
    ) -> DataFrame:
        """Build lookup requests (`block`, `shard`, `keys`) by grouping each block's keys by shard."""

        def build_requests(block: pa.Table) -> pa.Table:
            keys, shards = extract_keys(block)
            order = np.argsort(shards, kind="stable")
            unique_shards, key_counts = np.unique(shards, return_counts=True)
            offsets = np.append(0, np.cumsum(key_counts))
            return pa.table(
                {
                    "block": np.full(
                        len(unique_shards), block["block"][0].as_py(), np.int64
                    ),
                    "shard": unique_shards.astype(np.int64),
                    "keys": pa.ListArray.from_arrays(offsets, keys[order]),
                }
            )

        schema = f"block bigint, shard bigint, keys array<{key_type}>"
        return self.rows.groupBy("block").applyInArrow(build_requests, schema)

    def finish(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its responses. The texts are not shuffled again."""
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)


def get_requested_keys(requests: pa.Table) -> np.ndarray:
    return requests["keys"].combine_chunks().flatten().to_numpy()


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build responses (`block`, `shard`, `answers`) from values in `get_requested_keys` order."""
    key_counts = requests["keys"].combine_chunks().value_lengths().to_numpy()
    value_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(key_counts)), values)
    return requests.select(["block", "shard"]).append_column("answers", value_lists)


def response_schema(value_type: str) -> str:
    return f"block bigint, shard bigint, answers array<{value_type}>"


def align_responses(responses: pa.Table, shards: np.ndarray) -> np.ndarray:
    """Return a block's response values in its original key order, given the shard of each key."""
    value_lists = responses.sort_by("shard")["answers"].combine_chunks()
    values_by_shard = value_lists.flatten().to_numpy(zero_copy_only=False)
    aligned = np.empty_like(values_by_shard)
    aligned[np.argsort(shards, kind="stable")] = values_by_shard
    return aligned


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Add a `copy` index that distinguishes duplicate rows, for use as a salt."""
    last_index = col("count") - 1
    batch_starts = sequence(lit(0), last_index, lit(_COPIES_PER_BUNDLE))
    batches = (
        df.groupBy(*df.columns).count().withColumn("first_copy", explode(batch_starts))
    )
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + _COPIES_PER_BUNDLE - 1, last_index)
    )
    repartitioned = batches.repartition(*df.columns, "first_copy")
    return repartitioned.select(*df.columns, explode(copy_indices).alias("copy"))
