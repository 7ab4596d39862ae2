import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from runframe.llm.blocks import Blocks
from runframe.llm.substrings import longest_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCASTS, configured


def reference_substring_removal(rows: list[tuple], length: int) -> Counter:
    words_per_doc = [split_words(text) for _, text, *_ in rows]
    windows = [
        [" ".join(w[start : start + length]) for start in range(len(w) - length + 1)]
        for w in words_per_doc
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = Counter()
    for (doc_id, *_), words, doc_windows in zip(
        rows, words_per_doc, windows, strict=True
    ):
        removed_positions = {
            start + n
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for n in range(length)
        }
        result[
            doc_id,
            len(removed_positions),
            " ".join(w for i, w in enumerate(words) if i not in removed_positions),
        ] += 1
    return result


def run_substring_removal(spark, rows, *args) -> Counter:
    result_rows = remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, row.n_removed, " ".join(split_words(row.text)))
        for row in result_rows
    )


@pytest.mark.parametrize(("length", "first_window"), [(11, 3), (12, 40), (1, 1)])
def test_window_doubling_matches_brute_force_with_many_near_repeats(
    spark, length, first_window
):
    rng = random.Random(length)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(50)]
    with configured(spark, NO_BROADCASTS):
        assert run_substring_removal(
            spark, rows, length, first_window, 300
        ) == reference_substring_removal(rows, length)


def test_handles_edge_cases_and_passages_at_length_threshold(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"x {generate_text('long enough', 35)} y"),
        (2, generate_text("long enough", 35).replace(" ", "\n\t")),
        (3, f"p {generate_text('too short', 34)} q {generate_text('too short', 34)} r"),
        (4, f"s {generate_text('own', 40)} t {generate_text('own', 40)}"),
        (5, generate_text("own", 40).upper()),
        (6, "z " * 35),
        (7, "y " * 36),
        (8, " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-500:])),
    ]
    assert run_substring_removal(spark, rows, 35) == reference_substring_removal(
        rows, 35
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, [(1, "Kept  line\na b c\nlast\tline"), (2, "a b c"), (3, " as  is ")]
    )
    result_df = remove_repeats(docs, 3).selectExpr("text", "string(spans)")
    assert collect_multiset(result_df) == {
        ("Kept  line\nlast\tline", "[{2, 3}]"): 1,
        ("", "[{0, 3}]"): 1,
        (" as  is ", "[]"): 1,
    }


def test_window_doubling_continues_until_no_candidates_remain(spark):
    repeat_lengths = {1: 9, 2: 10, 3: 39, 4: 45}
    rows = [
        (n, f"{prefix}{n} {generate_text(n, size)}")
        for n, size in repeat_lengths.items()
        for prefix in "pq"
    ]
    repeats_df = longest_repeats(documents(spark, rows), 10)
    assert collect_multiset(repeats_df) == {
        (1, 0): 2,
        (2, 10): 2,
        (3, 20): 2,
        (4, 40): 2,
    }


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    text = expr("if(id % 3 = 0, 'the same row again', string(id))").alias("text")
    blocks = Blocks.of(spark.range(30_000).select(text), block_bytes=30_000)
    sizes = collect_multiset(blocks.rows, "block")
    assert sizes.total() == 30_000 and max(sizes.values()) < 1.5 * 30_000 / blocks.count


def test_handles_empty_input_and_corpus_without_repeats(spark):
    assert run_substring_removal(spark, [], 35) == {}
    assert run_substring_removal(spark, [(1, generate_text(1, 99))], 35) == {
        (1, 0, generate_text(1, 99)): 1
    }
