"""Detect benchmark contamination in training documents using spaced seeds and only Spark built-ins.

Texts are tokenized into lowercase runs of letters and digits. A document is contaminated if a
window of its words matches a window of a benchmark item, allowing a few substitutions. A *seed* is
the hash of the words selected by a mask, so it tolerates substitutions at the positions the mask
ignores. Candidate hits are found by joining on the seed, then verified word by word.

A seed shared by many items, such as one from "which of the following", would fan out the join by
pairing them all with every document containing the phrase. Such seeds are *refined* by hashing in
one more nearby word. Items use the rarest words of each window, one more than the number of allowed
substitutions, so refinement introduces no false negatives.

An item too short for a window matches only where it occurs in full. Items shorter than every mask,
including those with null text, never match, as a hit would be indistinguishable from chance. Items
with the same ID count as one.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    getbit,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from runframe.llm.corpus import row_key, materialize_and_clean_up, text_or_empty
from runframe.operators.joins import join_details
from runframe.operators.sizing import ensure_parallelism

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Benchmark seeds populate a bitmap of 2^26 bits, so at most 2^20 rows are broadcast.
_PREFILTER_BITS = 26

# Pad documents and items with different values so that out-of-range positions never match.
_DOCUMENT_PADDING, _ITEM_PADDING = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks that guarantee a hit on any `window` words with up to `substitutions` mismatches.

    Seeds occurring more than `max_places` times in the benchmark are refined. This does not affect
    the results.
    """

    masks: tuple[str, ...] = ("101111", "1110011", "110100011")
    window: int = 13
    substitutions: int = 3
    max_places: int = 16

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 words, and more than are substituted"
            )
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend on either side of a word it contains."""
        return self.window - 1


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (`item_id`, `text`).

    `first_word` and `last_word` are zero-based word positions in the document. `n_matched` is the
    number of matching words and `item_words` is the item's word count. `key` identifies the
    document even if its `doc_id` is null or duplicated.
    """
    hits = find_seed_hits(docs, benchmark, seeds)
    alignment = ["key", "doc_id", "item_id", "item_words", col("at") - col("item_at")]
    matched = (
        _verify_hits(hits, seeds)
        .groupBy(*alignment)
        .agg(collect_set("word").alias("words"))
    )
    return matched.select(
        "key",
        "doc_id",
        "item_id",
        array_min("words").cast("bigint").alias("first_word"),
        array_max("words").cast("bigint").alias("last_word"),
        size("words").cast("bigint").alias("n_matched"),
        col("item_words").cast("bigint").alias("item_words"),
    )


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Join on seed to find candidate positions `at` and `item_at`, with their context windows."""
    items = _generate_seeds(
        benchmark.select("item_id", "text").distinct(), seeds, _ITEM_PADDING
    )
    item_seeds = materialize_and_clean_up(
        items.select(
            "item_id",
            "seed",
            col("at").alias("item_at"),
            col("n_words").alias("item_words"),
            _context_window(seeds).alias("item_around"),
        ),
        "benchmark-seeds",
    )
    texts = ensure_parallelism(docs.select("doc_id", "text")).withColumn(
        "key", row_key()
    )
    doc_seeds = _prefilter_seeds(
        _generate_seeds(texts, seeds, _DOCUMENT_PADDING), item_seeds
    ).select("key", "doc_id", "seed", "at", _context_window(seeds).alias("around"))
    hot_seeds = (
        item_seeds.groupBy("seed").count().where(col("count") > seeds.max_places)
    )
    if not hot_seeds.isEmpty():
        hot_seeds = materialize_and_clean_up(hot_seeds, "common-seeds")
        doc_seeds = _refine_seeds_by_all_words(doc_seeds, hot_seeds)
        item_seeds = materialize_and_clean_up(
            _refine_seeds_by_rare_words(item_seeds, hot_seeds, seeds), "narrowed-seeds"
        )
    return doc_seeds.join(item_seeds, "seed")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched and the max `item_share` per document."""
    joined = _join_contamination_stats(
        docs.select("doc_id", row_key().alias("key")), docs, benchmark, seeds
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("item_share", lit(0.0)).alias("item_share"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    joined = _join_contamination_stats(keyed_docs, docs, benchmark, seeds)
    return joined.where(col("n_items").isNull()).select("row.*")


def _join_contamination_stats(
    keyed_docs: DataFrame, docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps = find_benchmark_overlaps(docs, benchmark, seeds)
    stats = overlaps.groupBy("key").agg(
        size(collect_set(struct("item_id"))).cast("bigint").alias("n_items"),
        F.max(col("n_matched") / col("item_words")).alias("item_share"),
    )
    return join_details(
        keyed_docs, materialize_and_clean_up(stats, "contaminated"), ["key"], "left"
    )


def _generate_seeds(texts: DataFrame, seeds: SpacedSeeds, pad_value: int) -> DataFrame:
    """Generate one seed row per word position `at` and mask, with the text's padded `hashes`."""
    tokens = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0)
    padding = array_repeat(lit(pad_value).cast("bigint"), seeds.margin)
    padded = concat(padding, transform(tokens, lambda token: xxhash64(token)), padding)
    hashes, pos = col("hashes"), col("at")
    mask_seeds = [
        xxhash64(
            lit(mask_idx),
            *(hashes[pos + (seeds.margin + offset)] for offset in offsets),
        )
        for mask_idx, offsets in enumerate(seeds.offsets)
    ]
    last_start = greatest(col("n_words") - min(map(len, seeds.masks)), lit(0))
    return (
        texts.withColumn("hashes", padded)
        .drop("text")
        .withColumn("n_words", size(hashes) - 2 * seeds.margin)
        .withColumn("at", explode(sequence(lit(0), last_start)))
        .withColumn("seed", explode(array(*mask_seeds)))
    )


def _context_window(seeds: SpacedSeeds) -> Column:
    return F.slice("hashes", col("at") + 1, 2 * seeds.margin + 1)


def _prefilter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop most non-benchmark seeds before the shuffle, using a bitmap with no false negatives."""
    bucket = shiftrightunsigned("seed", 64 - (_PREFILTER_BITS - 6))
    bit = expr("shiftleft(1L, int(seed & 63))")
    bitmap = item_seeds.groupBy(bucket.alias("cell")).agg(bit_or(bit).alias("bits"))
    joined = doc_seeds.withColumn("cell", bucket).join(broadcast(bitmap), "cell")
    return joined.where(col("bits").bitwiseAND(bit) != 0)


def _refine_seeds_by_all_words(doc_seeds: DataFrame, hot_seeds: DataFrame) -> DataFrame:
    refined = transform("around", lambda word, offset: xxhash64("seed", offset, word))
    join_keys = when(isnull("count"), array("seed")).otherwise(refined)
    with_counts = join_details(doc_seeds, hot_seeds, ["seed"], "left")
    return with_counts.withColumn("seed", explode(join_keys)).drop("count")


def _refine_seeds_by_rare_words(
    item_seeds: DataFrame, hot_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Refine frequent benchmark seeds with the rarest words of each window.

    Word frequency is counted among occurrences of the same seed. Padding never matches, so its
    frequency counts as zero.
    """
    with_counts = join_details(item_seeds, hot_seeds, ["seed"], "left")
    context_words = (
        with_counts.where(isnotnull("count"))
        .select("*", posexplode("item_around").alias("offset", "word"))
        .withColumn("narrowed", xxhash64("seed", "offset", "word"))
    )
    frequencies = context_words.groupBy("narrowed").agg(
        count_if(col("word") != _ITEM_PADDING).alias("uses")
    )
    by_frequency = sort_array(collect_set(struct("uses", "offset", "narrowed")))

    def select_rarest(start: Column) -> Column:
        window = F.filter(
            "nearby", lambda x: x["offset"].between(start, start + seeds.margin)
        )
        return F.slice(
            window["narrowed"], 1, seeds.window - _min_matching_words(seeds) + 1
        )

    refined = array_distinct(
        flatten(transform(lit(list(range(seeds.window))), select_rarest))
    )
    return (
        join_details(context_words, frequencies, ["narrowed"])
        .groupBy(*item_seeds.columns)
        .agg(by_frequency.alias("nearby"))
        .withColumn("seed", explode(refined))
        .drop("nearby")
        .unionByName(with_counts.where(isnull("count")).drop("count"))
    )


def _min_matching_words(seeds: SpacedSeeds) -> Column:
    """Return the minimum number of words that must match within a window."""
    return least(lit(seeds.window - seeds.substitutions), "item_words")


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per matching `word` in each hit's windows that meet the match threshold."""
    width = 2 * seeds.margin + 1
    matches = zip_with(
        "around", "item_around", lambda left, right: (left == right).cast("int")
    )
    bitmask = aggregate(
        reverse(matches), lit(0).cast("bigint"), lambda acc, x: acc * 2 + x
    )
    threshold = _min_matching_words(seeds)
    windows = (
        col("agreeing").bitwiseAND(lit((2**seeds.window - 1) << start))
        for start in range(seeds.window)
    )
    verified = (
        when(bit_count(window) >= threshold, window).otherwise(0) for window in windows
    )
    return (
        # The explode stops the optimizer from inlining the comparison into every window's check.
        hits.withColumn("agreeing", explode(array(bitmask)))
        .withColumn(
            "verified", reduce(lambda left, right: left.bitwiseOR(right), verified)
        )
        .withColumn("offset", explode(lit(list(range(width)))))
        .where(getbit("verified", "offset") == 1)
        .withColumn("word", col("at") + col("offset") - seeds.margin)
    )
