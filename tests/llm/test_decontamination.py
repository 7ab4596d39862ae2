import random
import re

import pytest

from runframe.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    find_seed_hits,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, configured

parametrize_seeds = pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(max_places=0)]
)


def make_benchmark_df(spark, items):
    return with_colliding_columns(table(spark, items, item_id="bigint", text="string"))


def has_fuzzy_overlap(doc_text: str, item_text: str) -> bool:
    """Return whether any alignment has at least 10 matching words in a 13-word window."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    for offset in range(-len(item_words), len(doc_words)):
        aligned_words = enumerate(item_words, offset)
        matches = [
            0 <= pos < len(doc_words) and doc_words[pos] == word
            for pos, word in aligned_words
        ]
        if any(sum(matches[start : start + 13]) >= 10 for start in range(len(matches))):
            return True
    return False


@parametrize_seeds
def test_spaced_seeds_match_brute_force_search(spark, seeds):
    rng = random.Random(6)
    items = [generate_text(f"item {n}", 13 + n) for n in range(5)]
    docs = []
    for doc_id in range(150):
        perturbed_words = [
            word if rng.random() > 0.3 else "other"
            for word in rng.choice(items).split()
        ]
        padding = [
            generate_text((doc_id, side), rng.choice([0, 1, 15])) for side in "ab"
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [padding[0], *perturbed_words[rng.randint(0, 2) :], padding[1]]
                ),
            )
        )
    expected = {
        (doc_id, any(has_fuzzy_overlap(text, item) for item in items)): 1
        for doc_id, text in docs
    }
    assert 30 < sum(is_contaminated for _, is_contaminated in expected) < 120
    with configured(spark, NO_BROADCASTS):
        benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
        flags_df = flag_contaminated(documents(spark, docs), benchmark_df, seeds)
        assert collect_multiset(flags_df, "doc_id", "contaminated") == expected


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    item_words = [f"w{n}" for n in range(21)]
    perturbed_words = [
        "changed" if pos % 4 == 3 else word.upper()
        for pos, word in enumerate(item_words)
    ]
    docs_df = documents(
        spark, [(1, "Two words: " + ",\n".join(perturbed_words) + " after")]
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, make_benchmark_df(spark, [(7, " ".join(item_words))])
    ).drop("key")
    assert collect_multiset(overlaps_df) == {(1, 7, 2, 22, 16, 21): 1}


def test_common_phrase_does_not_cause_join_explosion(spark):
    def make_question(name: str) -> str:
        return "which of the following is true of " + " ".join(
            f"{name}x{n}" for n in range(12)
        )

    benchmark_df = make_benchmark_df(
        spark, [(n, make_question(f"item{n}")) for n in range(200)]
    )
    docs_df = documents(
        spark, [(n, make_question(f"doc{n}" if n else "item7")) for n in range(200)]
    )
    assert (
        find_seed_hits(docs_df, benchmark_df, SpacedSeeds(max_places=200)).count()
        > 200 * 200
    )
    assert find_seed_hits(docs_df, benchmark_df).count() < 200
    assert collect_multiset(
        find_benchmark_overlaps(docs_df, benchmark_df).drop("key")
    ) == {(0, 7, 0, 18, 19, 19): 1}


@parametrize_seeds
def test_short_items_require_full_match_and_very_short_items_are_ignored(spark, seeds):
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f"), (2, "p q r")])
    docs_df = documents(spark, [(1, "A b c d e f"), (2, "a b c x e f"), (3, "p q r")])
    assert collect_multiset(
        flag_contaminated(docs_df, benchmark_df, seeds).where("contaminated"), "doc_id"
    ) == {(1,): 1}


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    suffix = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-20:])
    excerpts = [
        generate_text("no id", 20),
        generate_text("one id", 20),
        generate_text("twice", 20),
        suffix,
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, None), (2, ""), *((None, text) for text in excerpts * 2)]
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    assert flags_df.count() == len(EDGE_CASE_DOCUMENTS)
    expected = {(None, 1.0): 1, (9006, 1.0): 2, (9007, 1.0): 1, (-(2**63), 1.0): 1}
    assert (
        collect_multiset(flags_df.where("contaminated"), "doc_id", "item_share")
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.dtypes == docs_df.dtypes
        and clean_df.count() == len(EDGE_CASE_DOCUMENTS) - 5
    )
    assert clean_df.where("doc_id = 9007").first().text == generate_text(
        "two texts", 45
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark, rows)).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("11111",))
