import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, explode

from runframe.llm.quality import (
    QualityPolicy,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    table,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS_ONLY_POLICY = QualityPolicy(
    limits={"symbols": 0.01}, scales=tuple(n + 0.5 for n in range(60))
)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="bigint", quality="int")


def make_text_with_symbols(count: int) -> str:
    return " ".join(f"w{n}" for n in range(100)) + "#" * count


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed, not failed


def exact_binomial_cdf(k: int, n: int, p: Fraction = Fraction(1, 20)) -> float:
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_base_metrics_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "a\n", "<b>\t", "\n", "a\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(150)
    ]
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (200, boundary_text),
        (201, "x " * 6),
        (202, "x " * 60_000),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, rows), make_labels_df(spark, [(None, 1), (1, None)])
    )
    expected = Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(evaluated_df, *BASE_COLUMNS, "base_failed", "kept") == expected
    )


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (1, 93), (7, 300), (900, 20_000)]
    df = table(spark, cases, k="bigint", n="bigint")
    for k, n, actual in df.select(
        "k", "n", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-8)


def test_false_rejection_bound_rules_out_stricter_cutoff(spark):
    # Good documents have 0 to 49 symbols, 20 per count. Bad documents dominate the 40 to 49 range.
    samples = [(n % 50, 1) for n in range(1000)] + [
        (40 + n % 10, 0) for n in range(500)
    ]
    docs = documents(
        spark,
        [
            (doc_id, make_text_with_symbols(n), "en")
            for doc_id, (n, _) in enumerate(samples)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, is_good) for doc_id, (_, is_good) in enumerate(samples)]
    )
    (calibration,) = calibrate_cutoffs(
        compute_text_metrics(docs), labels_df, SYMBOLS_ONLY_POLICY
    ).collect()
    assert exact_binomial_cdf(20, 1000) <= 0.05 < exact_binomial_cdf(40, 1000)
    assert (calibration.n_good_rejected, calibration.n_bad_rejected) == (20, 50)
    assert calibration.cutoffs.symbols == pytest.approx(0.485)


def test_each_stratum_must_be_significant_after_bonferroni_correction(spark):
    # With zero rejections, a single stratum needs 59 good documents, but three strata need 80 each.
    assert exact_binomial_cdf(0, 79) > 0.05 / 3 >= exact_binomial_cdf(0, 80)
    strata = {"plain": (80, 0), None: (80, 30), "scarce": (79, 0)}
    rows = [
        (lang, n_symbols + 20 * (not is_good), is_good)
        for lang, (n_good, n_symbols) in strata.items()
        for is_good in [1] * n_good + [0] * 3
    ]
    docs = documents(
        spark,
        [
            (doc_id, make_text_with_symbols(n), lang)
            for doc_id, (lang, n, _) in enumerate(rows)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)] * 2
    )
    rejected_df = evaluate_quality(
        docs.union(docs), labels_df, policy=SYMBOLS_ONLY_POLICY
    ).where("not kept")
    reasons_df = rejected_df.select("stratum", "n_symbols", explode("failed_rules"))
    assert collect_multiset(reasons_df) == {
        ("plain", 20, "symbols"): 6,
        (None, 50, "symbols"): 6,
    }


def test_quality_filter_generalizes_to_unseen_documents(spark, large_sample_dir):
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    evaluated_df = evaluate_quality(docs, labels_df.where("doc_id % 3 > 0")).where(
        "not base_failed"
    )
    held_out_df = evaluated_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_empty_input_returns_no_rows_and_empty_labels_apply_no_cutoffs(spark):
    assert (
        evaluate_quality(documents(spark, []), make_labels_df(spark, [])).count() == 0
    )
    uppercase_docs = documents(spark, [(1, generate_text(1, 30).upper())])
    assert collect_multiset(
        evaluate_quality(uppercase_docs, make_labels_df(spark, [])), "kept"
    ) == {(True,): 1}
