"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. Each source is capped at
`max_epochs` repetitions, and any shortfall is redistributed to the others. A source contributes all
its documents for each whole epoch, and the first documents of a seeded shuffle for the remaining
fractional epoch. Its word count deviates from the target by at most half a document.

Null is treated as a regular source. Sources with no weight or no words contribute nothing. Rows
with the same ID and text are sampled together, so they count as one document in the bound above.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from runframe.llm.corpus import (
    null_safe_key,
    row_key,
    materialize_and_clean_up,
    text_or_empty,
    words,
)
from runframe.operators.joins import join_details

# Split each source's sampling hashes into 2^12 range buckets, so only one bucket needs sorting.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document.

    `sources` holds each source's `source_size` and `target` in words, its `whole_epochs`, and
    `last_draw`, the inclusive sampling hash cutoff for an extra copy. `sizes` holds one narrow row
    per document.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, `n_copies` per document."""
        return join_details(self.sizes, self.sources, ["source"]).select(
            "doc_id",
            col("source")[0].alias("source"),
            "size",
            "source_size",
            "target",
            _n_copies().alias("n_copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated as planned and all columns preserved."""
        keyed_docs = self.docs.select(
            struct("*").alias("row"), *_sampling_columns(self.seed)
        )
        copies = array_repeat(lit(True), _n_copies().cast("int"))
        joined = join_details(keyed_docs, self.sources, ["source"])
        return joined.select("row", explode(copies)).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix of documents by `source`, targeting `budget` times their total word count.

    `weights` has `source` and `weight` columns. Weights need not be normalized and are summed per
    source. If the caps make the budget unreachable, every weighted source is repeated `max_epochs`
    times.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    n_words = size(words(text_or_empty())).cast("bigint")
    sizes = materialize_and_clean_up(
        docs.select("doc_id", n_words.alias("size"), *_sampling_columns(seed)), "sizes"
    )
    source_weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.sum("weight").alias("given")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = greatest(nanvl(col("given").cast("double"), lit(0.0)), lit(0.0))
    sources = (
        totals.join(source_weights, "source", "left")
        .withColumn("weight", weight)
        .drop("given")
    )
    targets = _allocate_budget(
        materialize_and_clean_up(sources, "sources"), budget, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("whole_epochs", epochs)
    plan = targets.join(_find_sampling_cutoffs(sizes, targets), "source", "left")
    return Mix(docs, sizes, materialize_and_clean_up(plan, "mix"), seed)


def _sampling_columns(seed: int) -> list[Column]:
    """Return the null-safe `source` key and `draw`, the sampling hash that orders its documents."""
    return [
        null_safe_key("source").alias("source"),
        xxhash64(lit(seed), row_key()).alias("draw"),
    ]


def _n_copies() -> Column:
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return col("whole_epochs") + extra_copy


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each `target` by raising words per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= weight * words_per_weight
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (budget * F.sum("source_size") - F.sum(cap * is_clamped.cast("int"))).alias(
                "words"
            ),
            F.sum(when(~is_clamped, weight)).alias("weight"),
        ).first()
        if stats.n_clamped == n_clamped or not stats.weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        n_clamped = stats.n_clamped


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling hash cutoff at which each source fills its fractional epoch."""
    word_quota = col("target") - col("whole_epochs") * col("source_size")
    bucketed = sizes.withColumn("stretch", shiftright("draw", 64 - _BUCKET_BITS))

    def remaining_quota(order_col: str) -> Column:
        preceding = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")
        return col("wanted") - preceding

    cutoff_buckets = (
        bucketed.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .join(targets.select("source", word_quota.alias("wanted")), "source")
        .withColumn("wanted", remaining_quota("stretch"))
        .where((col("wanted") > 0) & (col("wanted") <= col("size")))
        .drop("size")
    )
    candidates = (
        join_details(
            bucketed,
            materialize_and_clean_up(cutoff_buckets, "stretches"),
            ["source", "stretch"],
        )
        .groupBy("source", "draw", "wanted")
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", remaining_quota("draw"))
    )
    cutoff = F.max(when(col("wanted") > col("size") / 2, col("draw")))
    return candidates.groupBy("source").agg(
        coalesce(cutoff, F.min("draw") - 1).alias("last_draw")
    )
