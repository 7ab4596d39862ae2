"""Shared helpers for corpus operators: tokenization, row keys, folds and materialization."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from runframe.sinks.scratch import materialise

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"
FOLDS = 5

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def utf8_text(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def row_key() -> Column:
    """Build a key from the ID and text hash to distinguish documents with null or duplicate IDs."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64(text_or_empty()).cast("string")
    )


def null_safe_key(column: str | Column) -> Column:
    """Build a null-safe join key, so that null values match each other."""
    return array(column).cast("array<string>")


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `FOLDS` is `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(fold)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already set.

    Spark's default suits narrow rows. With text, each task would hold three copies of a batch of
    tens of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def materialize_and_clean_up(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to shared storage using small Arrow batches, and clean up shuffle files."""
    spark = df.sparkSession
    use_small_batches(spark)
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialise(df, purpose)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, purpose)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert an Arrow column to Python values to avoid holding two copies of a batch."""
    return (value.as_py() for value in column)


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
