import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from runframe.llm.components import connected_components
from runframe.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    ascii_lower,
    generate_text,
    table,
    split_words,
)
from tests.support import NO_BROADCASTS, configured


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force_groups(fingerprints: set[int], radius: int) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if distance(left, right) <= radius and groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


@pytest.mark.parametrize(
    ("radius", "cell_limit"), [(4, 2**20), (4, 60_000), (3, 2**20), (0, 64)]
)
def test_ball_hashing_components_match_brute_force(spark, radius, cell_limit):
    rng, fingerprints = random.Random(radius), set()
    for centre, size in [
        (0, 120),
        (2**64 - 1, 8),
        *((rng.getrandbits(64), 4) for _ in range(50)),
    ]:
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            fingerprints.add(signed(centre ^ sum(1 << bit for bit in flipped_bits)))
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], fingerprint="bigint")
    edges = find_spanning_edges(fingerprints_df, radius, cell_limit).collect()
    assert all(distance(*edge) <= radius for edge in edges)
    components_df = connected_components(
        table(spark, edges, left="bigint", right="bigint")
    )
    expected_roots = {
        fp: min(group) for fp, group in brute_force_groups(fingerprints, radius).items()
    }
    assert collect_multiset(components_df) == {
        (fp, root): 1 for fp, root in expected_roots.items() if fp != root
    }


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    with configured(spark, NO_BROADCASTS):
        components_df = connected_components(
            table(spark, edges, left="bigint", right="bigint")
        )
    assert collect_multiset(components_df, "root") == {(0,): 199, (1000,): 2000}


def test_grouping_and_deduplication_match_brute_force_on_edge_cases_and_near_duplicates(
    spark,
):
    near_duplicates = [
        (n, f"{generate_text(n % 4, 400)} {generate_text(n, n)}") for n in range(40)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (50, "a b c d e"),
        (51, "A  B\nC d e"),
        (None, "one"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    groups = brute_force_groups(set(fingerprints), 4)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(fp: int) -> int | None:
        ids = (
            row[0]
            for row, other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in groups[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = documents(spark, rows)
    expected = Counter(
        (row[0], fp, get_min_doc_id(fp))
        for row, fp in zip(rows, fingerprints, strict=True)
    )
    assert (
        collect_multiset(
            near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (get_min_doc_id(fp),) for fp in {*map(min, groups.values())}
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_deduplication_tie_break_is_independent_of_row_order(spark, sources):
    docs = documents(
        spark, [(1, generate_text("same", 30), "en", source) for source in sources]
    )
    unorderable_df = docs.selectExpr("*", "map('crawl', source) as notes").coalesce(1)
    assert collect_multiset(
        drop_near_duplicates(unorderable_df), "doc_id", "source"
    ) == {(1, "a"): 1}
