from collections import Counter

import pytest

from runframe.llm.mixing import mix_sources
from runframe.llm.queries import build_standard_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    table,
    split_words,
)
from tests.support import NO_BROADCASTS, configured


def sources(spark, **n_docs: int):
    source_names = [name for name, count in n_docs.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, "w " * 10, "en", name) for doc_id, name in enumerate(source_names)],
    )


def weights(spark, **source_weights: float):
    return table(spark, list(source_weights.items()), source="string", weight="double")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 4,000 words, `a` is allocated 2,000 but capped at 200; then `b` gets 1,900, capped at 1,200.
    docs_df = sources(spark, a=10, b=60, c=200, d=100, unweighted=30)
    mix = mix_sources(
        docs_df, weights(spark, a=8, b=4, c=3, d=1), budget=1.0, max_epochs=2
    )
    targets = {"a": 200, "b": 1200, "c": 1950, "d": 650, "unweighted": 0}
    rows = mix.report().collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.size * row.n_copies
    assert {row.source: row.target for row in rows} == targets
    assert dict(sampled_words) == targets
    assert {row.n_copies for row in rows if row.source in "cd"} == {0, 1}
    assert collect_multiset(mix.documents(), "doc_id") == Counter(
        {(r.doc_id,): r.n_copies for r in rows}
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = sources(spark, a=9000)
    weights_df = weights(spark, a=1)

    def collect_sample(df, seed):
        return collect_multiset(
            mix_sources(df, weights_df, 1.25, seed=seed).documents(), "doc_id"
        )

    baseline = collect_sample(docs_df, 1)
    assert baseline.total() == 11_250 and set(baseline.values()) == {1, 2}
    assert baseline != collect_sample(docs_df, 2)
    with configured(spark, NO_BROADCASTS):
        assert baseline == collect_sample(docs_df.repartition(5), 1)


def test_oversized_budget_samples_every_source_to_its_cap(spark):
    mix = mix_sources(
        sources(spark, a=3, b=5), weights(spark, a=1, b=9), budget=9, max_epochs=3
    )
    assert collect_multiset(mix.report(), "n_copies") == {(3,): 8}


def test_reports_every_edge_case_row_and_preserves_schema(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = build_standard_mix(docs_df)
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert collect_multiset(mix.report(), "doc_id", "size") == expected_sizes
    rows = mix.report().collect()
    total_words = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * total_words
    )
    assert all(row.n_copies == 2 for row in rows if row.source in ("a", "b", "é"))
    assert mix.documents().dtypes == docs_df.dtypes
    assert mix.documents().count() == sum(row.n_copies for row in rows)


def test_standard_weights_follow_code_point_order_with_nulls_last(spark):
    source_names = ["b", None, "B", "é", "a"]
    docs_df = documents(
        spark,
        [(doc_id, "w " * 10, "en", name) for doc_id, name in enumerate(source_names)],
    )
    targets = dict(
        build_standard_mix(docs_df).report().select("source", "target").collect()
    )
    assert targets == {"B": 20, "a": 8.75, "b": 17.5, "é": 20, None: 8.75}


def test_empty_input_returns_empty_mix(spark):
    mix = build_standard_mix(documents(spark, []))
    assert mix.report().count() == mix.documents().count() == 0
