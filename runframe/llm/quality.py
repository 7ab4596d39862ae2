"""Quality filters with a bounded false rejection rate, using only built-in Spark functions.

Each rule has a metric and a nominal limit. The appropriate strictness varies across *strata*, such
as languages, so each stratum multiplies the limits by its own scale factor. Every candidate scale
is checked on a labelled holdout set with an exact binomial test of its false rejection rate.
Rejections increase monotonically as the scale decreases, so a stratum's candidates form a
fixed-sequence test, and a Bonferroni correction is applied across strata. At the given confidence
level, all passing scales meet the bound simultaneously, and the one that best separates good from
bad documents is selected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from runframe.llm.corpus import (
    WORD,
    null_safe_key,
    materialize_and_clean_up,
    text_or_empty,
    words,
)
from runframe.operators.joins import join_details
from runframe.operators.sizing import ensure_parallelism

REPEAT_WINDOW = 5

# Each rule limits a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "echoes": ("n_echoes", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
NOMINAL_LIMITS = {
    "symbols": 0.1,
    "capitals": 0.25,
    "non_letters": 0.3,
    "echoes": 0.15,
    "dup_lines": 0.3,
}


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the fixed base rules and a false rejection bound for the calibrated rules.

    With probability `confidence` over the holdout sample, the cutoffs reject at most
    `max_false_rejection` of the good documents that pass the base rules, in every stratum.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)
    scales: tuple[float, ...] = tuple(2 ** (step / 4) for step in range(-8, 13))

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "the risk must lie between 0 and 1, the confidence between 0.5 and 1"
            )
        if (
            self.limits.keys() - RULES.keys()
            or min([*self.limits.values(), *self.scales]) <= 0
        ):
            raise ValueError(
                f"limits and scales must be positive, and rules among {list(RULES)}"
            )


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum` and text metrics per document, all zero for null or empty text.

    `word_chars` counts code points in words, and `n_echoes` counts words equal to the previous
    word. `n_lines` counts lines containing a word, of which `n_dup_lines` duplicate an earlier
    line. `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text.
    """
    text = col("text")
    all_words = col("words")
    lines = col("lines")
    texts = docs.select(
        "doc_id", col(stratum_col).alias("stratum"), text_or_empty().alias("text")
    )
    tokenized = ensure_parallelism(texts).withColumns(
        {
            "words": words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_echoes": size(
            F.filter(all_words, lambda word, i: word == get(all_words, i - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _n_repeat_words(all_words),
    }
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    # Materialize to block predicate pushdown, which would re-split the text for every word.
    return materialize_and_clean_up(
        tokenized.select("doc_id", "stratum", *metric_cols), "measures"
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the selected `scale`, per-rule `cutoffs` and holdout statistics for each stratum.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored, duplicate
    rows count once, and conflicting labels resolve to good. Ties go to the most lenient scale.
    Strata with too few labels to validate any scale are omitted.
    """
    valid_labels = labels.where(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    candidates = metrics.where(~_fails_base_rules(policy)).select(
        "doc_id", "stratum", _severity(policy).alias("severity")
    )
    is_good = col("good")
    is_rejected = col("severity") > col("scale")
    holdout_counts = materialize_and_clean_up(
        candidates.distinct()
        .join(doc_labels, "doc_id")
        .withColumn(
            "scale", explode(lit([float(scale) for scale in set(policy.scales)]))
        )
        .groupBy("stratum", "scale")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("n_good_rejected"),
            count_if(~is_good).alias("n_bad"),
            count_if(~is_good & is_rejected).alias("n_bad_rejected"),
        ),
        "cutoff-tests",
    )
    n_strata = max(1, holdout_counts.count() // len(set(policy.scales)))
    max_rate = policy.max_false_rejection
    n = col("n_good")
    k = col("n_good_rejected")
    # Above the mean, the CDF exceeds 0.5 and cannot be significant, so skip computing it.
    p_value = when(k <= n * max_rate, binomial_cdf(k, n, max_rate)).otherwise(1.0)
    test_results = holdout_counts.withColumn("p_value", p_value)
    valid_scales = test_results.where(
        col("p_value") <= (1 - policy.confidence) / n_strata
    )
    rank_key = struct(col("n_bad_rejected") - k, "scale")
    best_scales = valid_scales.groupBy("stratum").agg(
        max_by(struct(*valid_scales.columns), rank_key).alias("best")
    )
    cutoffs = (
        (col("scale") * limit).alias(rule) for rule, limit in policy.limits.items()
    )
    return best_scales.select("best.*").withColumn("cutoffs", struct(*cutoffs))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return each document's metrics with `base_failed`, the calibrated `failed_rules` and `kept`.

    A metric equal to its cutoff passes. Null is treated as its own stratum, and strata without
    validated cutoffs are checked against the base rules only.
    """
    metrics = compute_text_metrics(docs, stratum_col)
    join_key = null_safe_key("stratum").alias("key")
    scales = materialize_and_clean_up(
        calibrate_cutoffs(metrics, labels, policy).select(join_key, "scale"), "cutoffs"
    )
    violations = (
        when(metric > col("scale"), rule)
        for rule, metric in _normalised_metrics(policy).items()
    )
    evaluated = join_details(
        metrics.select("*", join_key), scales, ["key"], "left"
    ).select(
        *metrics.columns,
        _fails_base_rules(policy).alias("base_failed"),
        array_compact(array(*violations)).alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most `k` successes in `n` trials, summed in log space."""
    log_p_zero = n * log1p(lit(-p))

    def add_term(acc: Column, successes: Column) -> Column:
        term = acc["term"] + log((n - successes + 1) / successes * (p / (1 - p)))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), k), initial, add_term)["total"]
    return exp(when(k > 0, log_cdf).otherwise(log_p_zero))


def _fails_base_rules(policy: QualityPolicy) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < policy.min_words) | is_repetitive


def _normalised_metrics(policy: QualityPolicy) -> dict[str, Column]:
    """Return each rule's metric divided by its nominal limit, or null for text without words."""
    return {
        rule: try_divide(*RULES[rule]) / limit for rule, limit in policy.limits.items()
    }


def _severity(policy: QualityPolicy) -> Column:
    return greatest(lit(0.0), *_normalised_metrics(policy).values())


def _n_repeat_words(all_words: Column) -> Column:
    """Count words in repeated n-grams, sorting a row's n-grams only if it has duplicate hashes."""
    n_ngrams = size(all_words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        n = acc["n"] + end - greatest(start, acc["end"])
        return struct(n.alias("n"), end.alias("end"))

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    # A single-element array binds the sorted n-grams to a lambda variable, so they are computed once.
    duplicate_starts = transform(
        array(sort_array(transform(starts, build_ngram_struct))), find_duplicate_starts
    )[0]
    initial = struct(lit(0).alias("n"), lit(0).alias("end"))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(aggregate(duplicate_starts, initial, add_coverage)["n"])
    )
