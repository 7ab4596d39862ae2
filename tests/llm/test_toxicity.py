"""The toxic words used in these tests are synthetic."""

import math

import pytest
from pyspark.sql.functions import avg

from runframe.llm.queries import toxicity_scores
from runframe.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    table,
)

TOXIC_WORDS = ["blorgface", "blorghead", "zibwit"]
EXAMPLES = [
    (
        n,
        f"{generate_text(n, 40)}. You {TOXIC_WORDS[n % 3] if n % 5 == 0 else 'neighbour'}! {generate_text(-n, 40)}",
    )
    for n in range(300)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, 1),
        (9004, None),
        (9006, 0),
        (9006, 0),
        (5, 0),
    ]
    docs = documents(spark, [*EXAMPLES, *EDGE_CASE_DOCUMENTS])
    return train_toxicity(docs, make_labels_df(spark, [*LABELS, *edge_case_labels]))


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = "Kalo 😀 mine. Suta ZIBWIT re! Vodi pa\nSuch blorgery? Gufe."
    flagged_df = model.offending_sentences(
        documents(spark, [(1, text), (2, None)]), threshold=0.2
    )
    sentences = ("Suta ZIBWIT re!", "Such blorgery?")
    assert collect_multiset(flagged_df.drop("score")) == {
        (1, text.index(sentence), sentence): 1 for sentence in sentences
    }


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = documents(spark, [(1, "A blorbing. Kalo mi. One zibwab. And blors.")])
    sentence_scores = [
        row.score for row in model.offending_sentences(docs, threshold=0).collect()
    ]
    non_toxic_prob = (1 - model.leak) * math.prod(
        1 - score for score in sentence_scores
    )
    assert len(sentence_scores) == 4 and 0 < max(sentence_scores) < 0.9
    assert score_toxicity(docs, model).first().score == pytest.approx(
        1 - non_toxic_prob
    )


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_one_toxic_word(
    spark, model
):
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, EDGE_CASE_DOCUMENTS[-1][1] + " zibwit")]
    )
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert (
        len(scores) == len(EDGE_CASE_DOCUMENTS) + 1
        and 0 < min(scores) < max(scores) <= 1
    )


def test_scores_are_constant_for_empty_or_single_class_training_data(spark):
    docs = documents(spark, EXAMPLES)
    empty_docs = documents(spark, [])
    untrained_model = train_toxicity(empty_docs, make_labels_df(spark, []))
    assert score_toxicity(empty_docs, untrained_model).count() == 0
    assert collect_multiset(score_toxicity(docs, untrained_model), "score") == {
        (0.0,): 300
    }
    all_toxic_labels_df = make_labels_df(spark, [(n, 1) for n in range(300)])
    assert (
        train_toxicity(docs, all_toxic_labels_df, TrainingConfig(max_documents=9)).leak
        == 0.9
    )
    assert (
        train_toxicity(docs, all_toxic_labels_df, TrainingConfig(max_bytes=1)).leak
        == 0.5
    )


def test_held_out_accuracy(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    # Recall across all folds is 0.95, with a standard error of 0.02 for a single fold.
    assert positive_rates[1] > 0.91 and positive_rates[0] < 0.005
