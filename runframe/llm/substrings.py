"""Remove duplicate passages from a corpus by doubling the window size at each level.

A window of words can only be duplicated if every shorter window inside it is, so only the first
level scans the whole corpus. It outputs *passages*, the spans in which every window is duplicated.
Each later level scans only those passages, with windows twice as long, until none remain.

Windows are compared by hash. Candidate filtering levels use 32 bits within a shard, where a
collision only keeps an extra candidate. Reported levels use 64 bits, and the shard comes from an
independent hash, so the false positive rate is about 1 in 10^13 windows regardless of corpus size.
"""

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from runframe.llm import blocks
from runframe.llm.blocks import BLOCK_BYTES, Blocks
from runframe.llm.corpus import (
    row_key,
    materialize_and_clean_up,
    utf8_text,
    values,
    word_hashes,
)
from runframe.operators.joins import join_details

FIRST_WINDOW = 9

_PASSAGE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "start": pa.int64(),
        "n_words": pa.int64(),
        "text": pa.binary(),
    }
)
_PASSAGE_DDL = "key string, start bigint, n_words bigint, text binary"
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.binary(), "n_removed": pa.int64()})

# Odd multipliers: one for each of the two independent window hashes, and a shared mixing constant.
_NAME_FACTOR = 0x9E3779B97F4A7C15
_SHARD_FACTOR = 0x94D049BB133111EB
_STIR = 0xBF58476D1CE4E5B9


def repeat_levels(
    docs: DataFrame,
    min_words: int = 50,
    first_window: int = FIRST_WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the window length and duplicate passages at each level, doubling from `min_words`.

    Each passage has its document's `key`, a `start` word offset, `n_words` and `text`. Levels are
    computed lazily, and the last one is empty.
    """
    if min(min_words, first_window) < 1:
        raise ValueError("a window has at least one word")
    start = lit(0).cast("bigint")
    passages = docs.select(
        row_key().alias("key"), start.alias("start"), utf8_text().alias("text")
    )
    length = min(first_window, min_words)
    while True:
        repeated_df = _find_repeated_passages(
            Blocks.of(passages, block_bytes), length, min_words
        )
        passages = materialize_and_clean_up(repeated_df, "passages")
        if passages.isEmpty():
            yield max(length, min_words), passages
            return
        if length < min_words:
            length = min(2 * length, min_words)
        else:
            yield length, passages
            length *= 2


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    first_window: int = FIRST_WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that occurs more than once.

    Returns each document's `doc_id`, remaining `text` with its original whitespace, `n_removed`
    word count and removed `spans` (`start`, `n_words`), which may overlap. All occurrences are
    removed, including those within one document, and duplicate rows count as separate occurrences.
    Texts shorter than a window are unchanged. Longer windows cannot cover any additional words, so
    doubling stops at `min_words`.
    """
    _, passages = next(repeat_levels(docs, min_words, first_window, block_bytes))
    spans = sort_array(collect_set(struct("start", "n_words")))
    doc_spans = materialize_and_clean_up(
        passages.groupBy("key").agg(spans.alias("spans")), "repeated-spans"
    )

    @arrow_udf("text binary, n_removed bigint")
    def remove_spans_udf(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, values(texts), values(all_spans)),
            _REMOVAL_RESULT_TYPE,
            size=len(texts),
        )

    texts = docs.select("doc_id", row_key().alias("key"), utf8_text().alias("text"))
    texts_with_spans = join_details(texts, doc_spans, ["key"], "left")
    # Only send a text to the Python UDF if it has spans to remove.
    cleaned = remove_spans_udf(when(col("spans").isNotNull(), col("text")), "spans")
    return texts_with_spans.withColumn("left", cleaned).select(
        "doc_id",
        coalesce("left.text", "text").cast("string").alias("text"),
        "left.n_removed",
        coalesce("spans", array()).alias("spans"),
    )


def longest_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return each `doc_id` with its longest duplicate `window` across the doubling levels, or 0."""
    level_dfs = (
        passages.select("key", lit(length).cast("bigint").alias("window"))
        for length, passages in repeat_levels(docs, min_words)
    )
    levels = reduce(lambda acc, df: acc.union(df), level_dfs)
    longest = levels.groupBy("key").agg(F.max("window").alias("window"))
    joined = join_details(
        docs.select("doc_id", row_key().alias("key")), longest, ["key"], "left"
    )
    return joined.select("doc_id", coalesce("window", lit(0)).alias("window"))


class _Windows(NamedTuple):
    """The sliding word windows of a block.

    `row`, `start` and `name` have one entry per window. `name` is an index into `hashes`, `shards`
    and `counts`, which have one entry per distinct hash.
    """

    row: np.ndarray
    start: np.ndarray
    name: np.ndarray
    hashes: np.ndarray
    shards: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, length: int, n_shards: int) -> "_Windows":
        hashes_by_text = [word_hashes(text) for text in values(block["text"])]
        sizes = np.array([len(arr) for arr in hashes_by_text])
        words = np.concatenate(hashes_by_text)
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        offsets = np.flatnonzero(np.arange(len(words)) + length <= ends[row])
        all_hashes = _window_hashes(words, length, _NAME_FACTOR)[offsets]
        hashes, inverse, counts = np.unique(
            all_hashes, return_inverse=True, return_counts=True
        )
        shards = np.zeros(len(hashes), np.min_scalar_type(n_shards))
        window_shards = _window_hashes(words, length, _SHARD_FACTOR)[offsets] % n_shards
        np.maximum.at(shards, inverse, window_shards.astype(shards.dtype))
        return cls(
            row[offsets],
            offsets - (ends - sizes)[row[offsets]],
            inverse,
            hashes,
            shards,
            counts,
        )


def _window_hashes(hashes: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """Hash every window by combining the hashes of its two halves, which may overlap."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        hashes ^= hashes >> 31
        hashes *= np.uint64(_STIR)
        hashes ^= hashes >> 29
        current_length += step
    return hashes


def _find_repeated_passages(
    text_blocks: Blocks, length: int, min_words: int
) -> DataFrame:
    """Return the maximal spans of at least `min_words` words whose windows are all duplicated."""
    n_shards = text_blocks.count
    key_type, spark_type = (
        (np.int32, "int") if length < min_words else (np.int64, "bigint")
    )

    def build_requests(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows.of(block, length, n_shards)
        return windows.hashes.astype(key_type), windows.shards

    def flag_duplicate_keys(requests: pa.Table) -> pa.Table:
        keys = blocks.get_requested_keys(requests).astype(np.int64)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return blocks.build_responses(requests, (counts > 1)[inverse])

    def build_passages(block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Windows.of(block, length, n_shards)
        in_other_block = blocks.align_responses(responses, windows.shards)
        is_duplicate = (in_other_block | (windows.counts > 1))[windows.name]
        row = windows.row[is_duplicate]
        start = windows.start[is_duplicate]
        run_starts = np.flatnonzero(
            (np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=0) != 1)
        )
        n_words = np.diff(run_starts, append=len(row)) + length - 1
        spans = np.column_stack([row[run_starts], start[run_starts], n_words])[
            n_words >= min_words
        ]
        return pa.Table.from_pylist(
            list(_extract_passages(block, spans.tolist())), _PASSAGE_SCHEMA
        )

    by_shard = text_blocks.ask(build_requests, spark_type).groupBy("shard")
    responses = by_shard.applyInArrow(
        flag_duplicate_keys, blocks.response_schema("boolean")
    )
    return text_blocks.finish(responses, build_passages, _PASSAGE_DDL)


def _extract_passages(block: pa.Table, spans: list[list[int]]) -> Iterator[dict]:
    current_row, words = None, []
    for row, start, n_words in spans:
        if row != current_row:
            current_row = row
            words = block["text"][row].as_py().split()
        yield {
            "key": block["key"][row].as_py(),
            "start": block["start"][row].as_py() + start,
            "n_words": n_words,
            "text": b" ".join(words[start : start + n_words]),
        }


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, int]:
    """Return the remaining text and the number of words removed, or `(None, 0)` without spans.

    Each word is removed together with its leading whitespace.
    """
    if not spans:
        return None, 0
    words = re.findall(rb"\s*\S+", text.rstrip())
    remaining, cursor = [], 0
    for span in spans:
        remaining += words[cursor : span["start"]]
        cursor = max(cursor, span["start"] + span["n_words"])
    remaining += words[cursor:]
    return b"".join(remaining).lstrip(), len(words) - len(remaining)
