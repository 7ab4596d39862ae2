import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, median

from runframe.llm.context_tree import score_texts
from runframe.llm.queries import code_lengths
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    generate_text,
    split_words,
)


class ReferenceContextTree:
    """The published sequential context-tree weighting algorithm, updating one node path per bit."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def code(self, text: str | None, learn: bool) -> float:
        encoded = (
            b"\xff" * self.depth
            + " ".join(split_words(ascii_lower(text))).encode()
            + b"\xff"
        )
        log_prob = 0.0
        for pos in range(self.depth, len(encoded)):
            bits = f"{encoded[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (encoded[pos - n : pos], bits[:bit_index])
                    for n in range(self.depth, -1, -1)
                ]
                log_prob += self._bit(path, int(bits[bit_index]), learn)
        return log_prob / math.log(10)

    def _bit(self, path: list[tuple], bit: int, learn: bool) -> float:
        log_delta = None
        for node in path:
            counts = self.counts[node]
            log_kt = self.own[node] + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children = (
                log_kt if log_delta is None else self.children[node] + log_delta
            )
            log_weighted = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_delta = log_weighted - self.weighted[node]
            if learn:
                counts[bit] += 1
                self.own[node], self.children[node], self.weighted[node] = (
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return log_delta


def collect_scores(spark, rows, *args):
    return score_texts(documents(spark, rows), col("lang") == "en", *args).collect()


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_scores_match_sequential_reference(spark, depth):
    rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        *((n, generate_text(n, 60), "en" if n % 4 else "de") for n in range(12)),
    ]
    tree = ReferenceContextTree(depth)
    for _, text, lang, *_ in rows:
        tree.code(text, learn=lang == "en")
    expected = sorted(
        (tree.code(text, learn=False), str(doc_id)) for doc_id, text, *_ in rows
    )
    actual = sorted(
        (row.score, str(row.doc_id)) for row in collect_scores(spark, rows, depth, 400)
    )
    assert [doc_id for _, doc_id in actual] == [doc_id for _, doc_id in expected]
    assert [score for score, _ in actual] == pytest.approx(
        [score for score, _ in expected]
    )


def test_unigram_baseline_handles_edge_case_rows(spark):
    tokenised_docs = [
        [*split_words(ascii_lower(text)), None] for _, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    train_docs = (
        tokens
        for tokens, row in zip(tokenised_docs, EDGE_CASE_DOCUMENTS, strict=True)
        if row[2] == "en"
    )
    counts = Counter(token for tokens in train_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_baseline(tokens: list) -> tuple:
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            counts.total(),
            round(score, 4),
        )

    rows = collect_scores(spark, EDGE_CASE_DOCUMENTS)
    actual = (
        (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows
    )
    assert Counter(actual) == Counter(map(compute_baseline, tokenised_docs))


def test_scores_each_byte_of_large_text_once(spark):
    repeats = {1: 10, 2: 11, 3: 400_000}
    rows = [
        (0, generate_text(0, 300), "en"),
        *((n, "kalo mi " * count) for n, count in repeats.items()),
    ]
    by_id = {row.doc_id: row for row in collect_scores(spark, rows)}
    score_per_repeat = by_id[2].score - by_id[1].score
    assert by_id[3].n_bytes == 8 * 400_000
    assert by_id[3].score == pytest.approx(
        by_id[1].score + 399_990 * score_per_repeat, rel=1e-9
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    assert collect_scores(spark, []) == []
    (row,) = collect_scores(spark, [(1, "some text", "de")])
    assert (row.bits_per_byte, row.train_tokens, row.n_known) == (
        pytest.approx(8),
        0,
        0,
    )


def test_held_out_compression_rate_is_close_to_training_rate(spark, sample_dir):
    rates_df = (
        code_lengths(spark, sample_dir).groupBy("held_out").agg(median("bits_per_byte"))
    )
    by_fold = dict(rates_df.collect())
    assert by_fold[False] < by_fold[True] < 1.1 * by_fold[False] < 3
