"""Score texts with context-tree weighting (CTW; Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the previous
byte, the previous two bytes, and so on. Every node mixes its Krichevsky-Trofimov (KT) estimate with
that of its children, weighted by how well each compresses the training text. The tree is built from
counts over all training text and then frozen, so scores are independent of row order.

An *n-gram key* packs a context and its next byte into one integer, with the most recent byte least
significant. A *node key* replaces that byte with a 1 followed by the bits encoded so far. Contexts
ending in the same three bytes form a subtree, which is processed by a single task. Only the shared
upper levels (the *trunk*, at most 65,793 contexts) are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from runframe.llm import blocks
from runframe.llm.blocks import BLOCK_BYTES, Blocks
from runframe.llm.corpus import materialize_and_clean_up, utf8_text, values, word_hashes
from runframe.operators.sizing import ensure_parallelism

MAX_DEPTH = 6

# This byte never occurs in UTF-8. It marks the end of a text and pads its initial context.
END_MARKER = b"\xff"

_TRUNK_DEPTH = 2
_GRAMS_PER_TASK = 50_000
_BYTES_PER_BATCH = 2**20
_KEYS_PER_PARTIAL_COUNT = 2**21
_PARTITION_PRIME = 2**31 - 1
_SCORE_COLUMN_TYPES = {
    "n_bytes": "bigint",
    "score": "double",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
}


def score_texts(
    docs: DataFrame, learn: Column, depth: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score all documents with a model trained on the rows where `learn` is true.

    Before encoding, A-Z is lowercased, words are joined by single spaces and an end marker is
    appended. Null or empty text is encoded as just the end marker. Returns one row per document:
    `doc_id`, `learnt` (whether it was used for training), `n_bytes` encoded, their log10
    probability `score`, and the code length in `bits_per_byte`.

    `base_score` is a unigram baseline: the log10 probability of the document's `n_tokens` (words
    and end marker) under their smoothed frequencies among the `train_tokens`. `n_known` counts the
    tokens seen in training. Words are identified by a 63-bit hash. Duplicate rows each count
    towards training. With no training data, every byte costs eight bits.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"a context has 1 to {MAX_DEPTH} bytes")
    is_training = coalesce(learn, lit(False))
    texts = docs.select(
        "doc_id", is_training.alias("learnt"), utf8_text().alias("text")
    )
    counts = materialize_and_clean_up(_count_keys(texts, depth), "corpus-counts")
    is_token, n = col("key") < 0, col("n")
    ngram_count, train_tokens, vocab_size = counts.agg(
        count_if(~is_token),
        coalesce(F.sum(when(is_token, n)), lit(0)),
        count_if(is_token & (n > 0)),
    ).first()
    lookup = _score_ngrams(counts.where(~is_token), ngram_count, depth).union(
        counts.where(is_token).select("key", n.cast("double"))
    )
    smoothed_total = train_tokens + 0.5 * (vocab_size + 1)
    scores = _sum_scores(Blocks.of(texts, block_bytes), lookup, depth, smoothed_total)
    return scores.withColumns(
        {
            "bits_per_byte": -col("score") * math.log2(10) / col("n_bytes"),
            "train_tokens": lit(train_tokens).cast("bigint"),
        }
    )


def _pieces(texts: Iterable[bytes], depth: int) -> Iterator[tuple[int, bytes]]:
    """Normalize each text and yield it in bounded-size chunks, each prefixed with its context."""
    for row_idx, text in enumerate(texts):
        normalized = END_MARKER * depth + b" ".join(text.lower().split()) + END_MARKER
        for start in range(0, len(normalized) - depth, _BYTES_PER_BATCH):
            yield row_idx, normalized[start : start + depth + _BYTES_PER_BATCH]


def _batch_sequences(
    sequences: Iterable[tuple], size: int
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Batch (row index, sequence) pairs, flushing once their total length reaches `size`."""
    rows, batch, total_length = [], [], 0
    for row_idx, sequence in sequences:
        rows.append(row_idx)
        batch.append(sequence)
        total_length += len(sequence)
        if total_length >= size:
            yield np.array(rows), batch
            rows, batch, total_length = [], [], 0
    if rows:
        yield np.array(rows), batch


class _KeyBatch(NamedTuple):
    """Concatenated keys of several texts, where `sizes[i]` consecutive keys belong to `rows[i]`."""

    rows: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def add_to(self, totals: np.ndarray, amounts: np.ndarray) -> None:
        starts = np.cumsum(self.sizes) - self.sizes
        np.add.at(
            totals, self.rows, np.add.reduceat(amounts, starts, dtype=totals.dtype)
        )


def _iter_ngram_keys(texts: pa.Array, depth: int) -> Iterator[_KeyBatch]:
    for rows, chunks in _batch_sequences(
        _pieces(values(texts), depth), _BYTES_PER_BATCH
    ):
        sizes = np.array([len(chunk) - depth for chunk in chunks])
        buffer = b"".join([*chunks, bytes(7)])
        windows = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=1)
        run_lengths = np.column_stack([sizes, np.full(len(sizes), depth)]).ravel()
        within_chunk = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        yield _KeyBatch(
            rows, sizes, (windows >> 8 * (7 - depth))[within_chunk].view(np.int64)
        )


def _iter_token_keys(texts: pa.Array) -> Iterator[_KeyBatch]:
    """Yield batches of token keys, which are negative so they can share a table with n-grams."""
    hashed = (word_hashes(text.lower() + b" " + END_MARKER) for text in values(texts))
    for rows, hashes in _batch_sequences(enumerate(hashed), _BYTES_PER_BATCH):
        keys = (np.concatenate(hashes) | np.uint64(2**63)).view(np.int64)
        yield _KeyBatch(
            rows, np.array([len(row_hashes) for row_hashes in hashes]), keys
        )


def _iter_partial_counts(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for key_batches in (_iter_ngram_keys(texts, depth), _iter_token_keys(texts)):
        for batch in key_batches:
            yield np.unique(batch.keys, return_counts=True)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Return every distinct `key` across all texts, with its count `n` in the training texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for weight in (0, 1):
                mask = batch["learnt"].to_numpy(zero_copy_only=False) == weight
                for keys, counts in _iter_partial_counts(
                    batch["text"].filter(mask), depth
                ):
                    buffer.append((keys, weight * counts))
                    if sum(len(keys) for keys, _ in buffer) > _KEYS_PER_PARTIAL_COUNT:
                        buffer = [_merge_counts(buffer)]
                        if len(buffer[0][0]) > _KEYS_PER_PARTIAL_COUNT * 3 // 4:
                            yield pa.record_batch(list(buffer.pop()), ["key", "n"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["key", "n"])

    partials = ensure_parallelism(texts.drop("doc_id")).mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    return partials.groupBy("key").agg(F.sum("n").alias("n"))


class _Level(NamedTuple):
    """Sorted nodes at one tree depth, with their bit counts and children's log probability."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def parents(self) -> "_Level":
        nodes, parent_idx = np.unique(self.nodes % 256**self.depth, return_inverse=True)
        weighted = np.logaddexp(
            _log_kt(self.zeros, self.ones), self.log_children
        ) - math.log(2)
        sums = (
            np.bincount(parent_idx, stat) for stat in (self.zeros, self.ones, weighted)
        )
        return _Level(self.depth - 1, nodes, *sums)

    def up_to(self, depth: int) -> list["_Level"]:
        return [self, *self.parents().up_to(depth)] if self.depth > depth else [self]

    def predict(
        self, leaves: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability, mixing the KT estimate with `child_probs` if provided."""
        node_idx = pd.Index(self.nodes).get_indexer(leaves % 256 ** (self.depth + 1))
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        kt_probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if child_probs is None:
            return kt_probs
        log_kt = _log_kt(self.zeros, self.ones)
        kt_weight = np.exp(log_kt - np.logaddexp(log_kt, self.log_children))[node_idx]
        return kt_weight * kt_probs + (1 - kt_weight) * child_probs


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""

    def log_gamma(x: np.ndarray) -> np.ndarray:
        codes, uniques = pd.factorize(x)
        return np.fromiter(map(math.lgamma, uniques), float, len(uniques))[codes]

    log_numerator = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5)
    return log_numerator - log_gamma(zeros + ones + 1) - math.log(math.pi)


def _build_subtree(
    counts: pa.Table, depth: int, min_depth: int
) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """Return the leaf and bit of each n-gram's eight decisions, and the levels to `min_depth`."""
    ngrams = counts["key"].to_numpy()[:, None]
    shifts = np.arange(8)
    leaves = (ngrams & ~255 | (ngrams & 255 | 256) >> (shifts + 1)).ravel()
    bits = (ngrams >> shifts & 1).ravel()
    n = np.repeat(counts["n"].to_numpy(), 8)
    nodes, node_idx = np.unique(leaves, return_inverse=True)
    zeros = np.bincount(node_idx, n * (1 - bits))
    ones = np.bincount(node_idx, n * bits)
    return (
        leaves,
        bits,
        _Level(depth, nodes, zeros, ones, _log_kt(zeros, ones)).up_to(min_depth),
    )


def _score_ngrams(counts: DataFrame, ngram_count: int, depth: int) -> DataFrame:
    """Map each n-gram `key` to a `value`: the log10 probability of its byte given its context."""
    sc = counts.sparkSession.sparkContext
    trunk_depth = min(_TRUNK_DEPTH, depth - 1)
    n_tasks = max(sc.defaultParallelism, ngram_count // _GRAMS_PER_TASK)
    subtree_key = shiftright("key", 8) % 256 ** (trunk_depth + 1)
    subtrees = counts.withColumn(
        "task", pmod(xxhash64(subtree_key), lit(n_tasks))
    ).groupBy("task")
    columns = _Level._fields[1:]

    def compute_trunk_stats(subtree: pa.Table) -> pa.Table:
        *_, levels = _build_subtree(subtree, depth, trunk_depth)
        return pa.table(list(levels[-1][1:]), list(columns))

    schema = "nodes bigint, zeros double, ones double, log_children double"
    partial_stats = subtrees.applyInArrow(compute_trunk_stats, schema)
    sums = partial_stats.groupBy("nodes").agg(
        *(F.sum(name).alias(name) for name in columns[1:])
    )
    level_arrays = (
        column.to_numpy() for column in sums.toArrow().sort_by("nodes").columns
    )
    trunk = sc.broadcast(
        [tuple(level) for level in _Level(trunk_depth, *level_arrays).up_to(0)]
    )

    def score_subtree(subtree: pa.Table) -> pa.Table:
        leaves, bits, levels = _build_subtree(subtree, depth, trunk_depth + 1)
        probs = None
        for level in [*levels, *map(_Level._make, trunk.value)]:
            probs = level.predict(leaves, bits, probs)
        return pa.table(
            {"key": subtree["key"], "value": np.log10(probs).reshape(-1, 8).sum(1)}
        )

    return subtrees.applyInArrow(score_subtree, "key bigint, value double")


def _sum_scores(
    texts: Blocks, lookup: DataFrame, depth: int, smoothed_total: float
) -> DataFrame:
    """Fetch the values for each block's keys from the lookup table and sum scores per document."""
    n_shards = texts.count

    def get_keys_and_shards(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = _merge_counts(list(_iter_partial_counts(block["text"], depth)))
        return keys, (keys % _PARTITION_PRIME % n_shards).astype(
            np.min_scalar_type(n_shards)
        )

    def look_up_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
        idx = pd.Index(entries["key"].to_numpy()).get_indexer(
            blocks.get_requested_keys(requests)
        )
        return blocks.build_responses(requests, entries["value"].to_numpy()[idx])

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, shards = get_keys_and_shards(block)
        index = pd.Index(keys)
        lookup_values = blocks.align_responses(responses, shards)
        dtypes = {"bigint": np.int64, "double": np.float64}
        sums = {
            name: np.zeros(len(block), dtypes[sql_type])
            for name, sql_type in _SCORE_COLUMN_TYPES.items()
        }
        for ngrams in _iter_ngram_keys(block["text"], depth):
            np.add.at(sums["n_bytes"], ngrams.rows, ngrams.sizes)
            ngrams.add_to(sums["score"], lookup_values[index.get_indexer(ngrams.keys)])
        for tokens in _iter_token_keys(block["text"]):
            counts = lookup_values[index.get_indexer(tokens.keys)]
            np.add.at(sums["n_tokens"], tokens.rows, tokens.sizes)
            tokens.add_to(sums["n_known"], counts > 0)
            tokens.add_to(sums["base_score"], np.log10((counts + 0.5) / smoothed_total))
        return pa.table({"doc_id": block["doc_id"], "learnt": block["learnt"], **sums})

    shard = pmod("key", lit(_PARTITION_PRIME)) % n_shards
    requests = texts.ask(get_keys_and_shards, "bigint")
    entries = lookup.withColumn("shard", shard)
    cogrouped = requests.groupBy("shard").cogroup(entries.groupBy("shard"))
    responses = cogrouped.applyInArrow(look_up_values, blocks.response_schema("double"))
    columns = {
        "doc_id": dict(texts.rows.dtypes)["doc_id"],
        "learnt": "boolean",
        **_SCORE_COLUMN_TYPES,
    }
    return texts.finish(
        responses, score_block, ", ".join(map(" ".join, columns.items()))
    )
