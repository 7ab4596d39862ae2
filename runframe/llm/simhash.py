"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance only if some *variant* lies within half that
distance of both. Each distinct fingerprint therefore emits all of its variants, and fingerprints
that share a variant become candidate pairs, which are deduplicated and verified.

A Hamming ball of radius 2 has 2,081 variants. They are bucketed by bit prefix, and a fingerprint's
variants in one bucket are shuffled as a single row, which the receiving task expands. Oversized
buckets, such as those around a large near-duplicate group, are split on additional bits.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from runframe.llm.components import connected_components
from runframe.llm.corpus import row_key, materialize_and_clean_up, utf8_text, values
from runframe.operators.joins import join_details
from runframe.operators.sizing import ensure_parallelism

BITS = 64
HASH_SEED = 42
MAX_BUCKET_VARIANTS = 2**20

_SPLIT_BITS = 8
_ROWS_PER_TASK = 2**22
_SHINGLES_PER_BATCH = 2**16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `key`, `fingerprint`, `component_id` and `is_first` for each document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Each group
    is a connected component, and `component_id` is its minimum id, null only if all ids are null.
    `is_first` marks the document with that id, breaking ties between different texts by minimum
    key. Texts without words have fingerprint 0 and are matched like any other.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in values(texts)], pa.int64()
        )

    fingerprinted = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id",
        row_key().alias("key"),
        fingerprint_udf(utf8_text()).alias("fingerprint"),
    )
    fingerprinted = materialize_and_clean_up(fingerprinted, "fingerprints")
    distinct_fingerprints = materialize_and_clean_up(
        fingerprinted.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    grouped = join_details(fingerprinted, roots, ["fingerprint"], "left")
    grouped = grouped.withColumn("root", coalesce("root", "fingerprint"))
    rank_key = struct(col("doc_id").isNull(), "doc_id", "key")
    representatives = grouped.groupBy("root").agg(F.min(rank_key).alias("first"))
    return join_details(grouped, representatives, ["root"]).select(
        "doc_id",
        "key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first.key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one row, with all columns, for the first document of each group.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON, so
    the result is deterministic regardless of input order or task retries.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keyed_rows = docs.select(struct("*").alias("row"), row_key().alias("key"))
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = keyed_rows.groupBy("key").agg(min_by("row", tiebreaker).alias("row"))
    representative_keys = groups.where("is_first").select("key").distinct()
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash as the bitwise majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return verified edges (`left`, `right`) connecting distinct fingerprints within the distance.

    An edge is omitted if other edges in the same bucket already connect its endpoints, so the
    edge count of a dense group is linear in its size.
    """
    radius = math.ceil(max_distance / 2)
    n_rows = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_buckets = 2 * n_rows * _hamming_ball_size(BITS, radius) // max_bucket_variants
    bits = range(max(0, BITS - max(_SPLIT_BITS, n_buckets.bit_length())), BITS)
    # Each row represents the variants with bucket prefix `cell` and up to `flips` lower bits flipped.
    rows = fingerprints.select(
        "fingerprint", _bigint_literal(0).alias("cell"), lit(radius).alias("flips")
    )
    edge_dfs = []
    while True:
        oversized = materialize_and_clean_up(
            _find_oversized_buckets(rows, bits, radius, max_bucket_variants),
            "crowded-cells",
        )
        n_partitions = max(
            parallelism,
            n_rows * _hamming_ball_size(len(bits), radius) // _ROWS_PER_TASK,
        )
        bucketed = _split_by_bits(
            rows.repartition(n_partitions, "fingerprint"), bits, radius
        )
        flagged = join_details(bucketed, oversized, ["cell"], "left")
        is_oversized = isnotnull("load")
        edges = _find_bucket_edges(
            flagged.where(~is_oversized).drop("load"), bits.start, radius, max_distance
        )
        edge_dfs.append(materialize_and_clean_up(edges, "colliding-pairs"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct()
        rows = materialize_and_clean_up(
            flagged.where(is_oversized).drop("load"), "crowded-variants"
        )
        n_rows = rows.count()
        bits = range(max(0, bits.start - _SPLIT_BITS), bits.start)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(bits: range, radius: int) -> np.ndarray:
    """Return all masks with up to `radius` of the given bits set, in ascending popcount order."""
    bit_combinations = (
        positions
        for flips in range(radius + 1)
        for positions in combinations(bits, flips)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    ).view(np.int64)


def _split_by_bits(rows: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each row into sub-buckets by extending its prefix with `bits`, the next highest bits."""
    updated_cols = {
        "cell": col("cell").bitwiseOR(
            _masked_fingerprint(bits).bitwiseXOR(col("mask"))
        ),
        "flips": col("flips") - bit_count("mask"),
    }
    exploded = rows.withColumn("mask", explode(lit(_hamming_ball_masks(bits, radius))))
    return exploded.withColumns(updated_cols).where(col("flips") >= 0).drop("mask")


def _find_oversized_buckets(
    rows: DataFrame, bits: range, radius: int, limit: int
) -> DataFrame:
    """Return buckets over `limit` after splitting on `bits`, unless no bits remain to split on."""
    prefix_counts = rows.groupBy(
        _masked_fingerprint(bits).alias("fingerprint"), "cell", "flips"
    ).count()
    n_variants = lit(
        [_hamming_ball_size(bits.start, flips) for flips in range(radius + 1)]
    )[col("flips")]
    buckets = _split_by_bits(prefix_counts, bits, radius).groupBy("cell")
    bucket_sizes = buckets.agg(F.sum(n_variants * col("count")).alias("load"))
    return bucket_sizes.where((col("load") > limit) & lit(bits.start > 0))


def _masked_fingerprint(bits: range) -> Column:
    return col("fingerprint").bitwiseAND(
        _bigint_literal(np.bitwise_or.reduce(_hamming_ball_masks(bits, 1)))
    )


def _bigint_literal(value: int | np.int64) -> Column:
    return lit(int(value)).cast("bigint")


def _find_bucket_edges(
    rows: DataFrame, n_suffix_bits: int, radius: int, max_distance: int
) -> DataFrame:
    masks_by_radius = [
        _hamming_ball_masks(range(n_suffix_bits), flips) for flips in range(radius + 1)
    ]

    def find_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy()
        flips = bucket["flips"].to_numpy()
        by_flips = [
            (fingerprints[flips == n], masks) for n, masks in enumerate(masks_by_radius)
        ]
        source_fingerprints = np.concatenate(
            [np.repeat(group, len(masks)) for group, masks in by_flips]
        )
        flipped = np.concatenate(
            [(group[:, None] ^ masks).ravel() for group, masks in by_flips]
        )
        variants = flipped & (2**n_suffix_bits - 1) | bucket["cell"][0].as_py()
        candidate_pairs = np.unique(
            _colliding_pairs(variants, source_fingerprints), axis=0
        )
        verified = candidate_pairs[
            _hamming_distance(candidate_pairs[:, 0], candidate_pairs[:, 1])
            <= max_distance
        ]
        forest = np.array(list(_spanning_forest(verified.tolist())), np.int64).reshape(
            -1, 2
        )
        return pa.table({"left": forest.min(axis=1), "right": forest.max(axis=1)})

    return rows.groupBy("cell").applyInArrow(find_edges, "left bigint, right bigint")


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _colliding_pairs(variants: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    Every matching pair has a variant on a shortest path between its endpoints, and the fingerprint
    nearest to that variant is within the maximum distance of both. These pairs therefore yield the
    same connected components as an all-pairs comparison.
    """
    order = np.argsort(variants)
    duplicate_idx = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_idx = order[np.union1d(duplicate_idx, duplicate_idx + 1)]
    variants = variants[collision_idx]
    fingerprints = fingerprints[collision_idx]
    order = np.lexsort(
        (fingerprints, _hamming_distance(variants, fingerprints), variants)
    )
    _, first_idx, group_idx = np.unique(
        variants[order], return_index=True, return_inverse=True
    )
    pairs = np.column_stack(
        [fingerprints[order][first_idx[group_idx]], fingerprints[order]]
    )
    return pairs[pairs[:, 0] != pairs[:, 1]]


def _spanning_forest(edges: list[list[int]]) -> Iterator[list[int]]:
    """Yield the edges of a spanning forest, using union-find to skip those that form a cycle."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
            yield edge
