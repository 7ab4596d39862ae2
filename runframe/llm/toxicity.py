"""Toxicity by multiple-instance learning: labels are per document, the model is per sentence.

A sentence's toxicity probability increases with the weights of its features (*cues*), which are
words and word prefixes. The document model is a noisy-OR over its sentences plus a small leak
probability. Fitting it to document labels yields sentence scores that locate the toxic content.
A sentence without features scores 0, so length alone never makes a text toxic.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    octet_length,
    when,
    xxhash64,
)

from runframe.llm.corpus import (
    row_key,
    materialize_and_clean_up,
    use_small_batches,
    values,
    text_or_empty,
)
from runframe.operators.sizing import ensure_parallelism

_SENTENCE = re.compile(r"\w[^.!?\n]*[.!?]*")
_TERM = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 10)
_WORD_CACHE_SIZE = 2**18

# Minimum likelihood-ratio statistic for a feature to be selected (p = 0.005).
_MIN_ASSOCIATION_SCORE = 7.88
_LEARNING_RATE, _STEPS = 0.2, 400
# A document's prior odds are divided by its sentence count. The count is capped so that a long
# text cannot dilute a toxic sentence.
_MAX_BIAS_SENTENCES = 100
_TOXIC_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "sentence": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters.

    Documents are sampled in text-hash order until `max_documents` or `max_bytes` is reached.
    `ridge` is the L2 regularisation strength. `toxic_weight` is the class weight of toxic examples,
    since false negatives cost more than false positives.
    """

    max_documents: int = 20_000
    max_bytes: int = 64 * 2**20
    max_cues: int = 20_000
    ridge: float = 1.0
    toxic_weight: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with feature `weights` and a `leak`, the baseline score of any document."""

    weights: Mapping[str, float]
    leak: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores `leak`."""

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_hazards = self._sentence_hazards()
            for texts in batches:
                total_hazards = [
                    compute_hazards(_SENTENCE.findall(text or "")).sum()
                    for text in values(texts)
                ]
                yield pa.array(
                    1 - (1 - self.leak) * np.exp(-np.array(total_hazards, float))
                )

        return score_batches(text)

    def offending_sentences(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the sentences that score at least `threshold`.

        The columns are `doc_id`, `start` (offset in code points), `sentence` and `score`.
        """

        @arrow_udf("array<struct<start: bigint, sentence: string, score: double>>")
        def toxic_sentences_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_hazards = self._sentence_hazards()

            def find_toxic_sentences(text: str) -> list[tuple]:
                matches = list(_SENTENCE.finditer(text))
                scored = zip(
                    matches,
                    -np.expm1(-compute_hazards([m[0] for m in matches])),
                    strict=True,
                )
                return [
                    (m.start(), m[0], score)
                    for m, score in scored
                    if score >= threshold
                ]

            for texts in batches:
                yield pa.array(
                    [find_toxic_sentences(text) for text in values(texts)],
                    pa.list_(_TOXIC_SENTENCE_TYPE),
                )

        return docs.select("doc_id", inline(toxic_sentences_udf(text_or_empty())))

    def _sentence_hazards(self) -> Callable[[list[str]], np.ndarray]:
        weights = self.weights
        known_prefixes = {feature.rstrip()[: _STEM_LENGTHS[0]] for feature in weights}

        @lru_cache(_WORD_CACHE_SIZE)
        def get_word_weight(word: str) -> float:
            if word[: _STEM_LENGTHS[0]] not in known_prefixes:
                return 0.0
            return sum(
                [
                    weights[feature]
                    for feature in _prefix_features(word)
                    if feature in weights
                ]
            )

        def compute_hazards(sentences: list[str]) -> np.ndarray:
            weight_sums = [
                sum(map(get_word_weight, _tokenize(sentence))) for sentence in sentences
            ]
            return _hazard(_bias(len(sentences)), np.array(weight_sums))

        return compute_hazards


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null labels and ids are ignored. Duplicate texts count once, as toxic if any copy is toxic.
    Unless both classes are present, the model gives every text the same score: the smoothed
    fraction of toxic examples, or 0 if there are none.
    """
    examples = materialize_and_clean_up(
        ensure_parallelism(_sample_training_data(docs, labels, config)),
        "toxicity-examples",
    )
    n_toxic, n_examples = examples.agg(count_if("toxic"), count("*")).first()
    has_both_classes = 0 < n_toxic < n_examples
    features = (
        _select_features(examples, n_toxic, n_examples, config.max_cues)
        if has_both_classes
        else []
    )
    if not features:
        return ToxicityModel({}, n_toxic / (n_examples + 1))
    *weights, leak_logit = _fit_noisy_or(
        _build_feature_bags(examples, features), len(features), config
    ).tolist()
    positive_weights = {
        feature: weight
        for feature, weight in zip(features, weights, strict=True)
        if weight > 0
    }
    return ToxicityModel(positive_weights, float(_sigmoid(leak_logit)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id` and `score` in [0, 1], which depends only on its text."""
    use_small_batches(docs.sparkSession)
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with all their columns."""
    use_small_batches(docs.sparkSession)
    return docs.where(model.score(text_or_empty()) < threshold)


def _tokenize(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def _prefix_features(word: str) -> list[str]:
    """Return the word and its prefixes, to match inflections. A trailing space marks a full word."""
    return [
        word + " ",
        *[word[:length] for length in _STEM_LENGTHS if length <= len(word)],
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample on metadata and broadcast the bounded set of keys to avoid shuffling the corpus text."""
    valid_labels = labels.where(col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    texts = docs.select("doc_id", row_key().alias("key"), text_or_empty().alias("text"))
    metadata = texts.select(
        "doc_id",
        "key",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("size"),
    )
    candidates = (
        metadata.join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("key").alias("key"), F.max("toxic").alias("toxic"))
        .orderBy("draw")
        .limit(config.max_documents)
    )
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - col("size")
    sampled = candidates.withColumn("before", preceding_bytes).where(
        col("before") < config.max_bytes
    )
    examples = texts.join(broadcast(sampled.select("key", "toxic")), "key")
    return examples.select("text", "toxic").distinct()


def _select_features(
    examples: DataFrame, n_toxic: int, n_examples: int, limit: int
) -> list[str]:
    """Return the top features by likelihood ratio that are at least twice as common in toxic text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                counts = Counter()
                mask = batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
                for text in values(batch["text"].filter(mask)):
                    counts.update(
                        {
                            feature
                            for word in set(_tokenize(text))
                            for feature in _prefix_features(word)
                        }
                    )
                doc_freqs = np.fromiter(counts.values(), np.int64)
                columns = [
                    pa.array(list(counts), pa.string()),
                    doc_freqs * is_toxic,
                    doc_freqs * (not is_toxic),
                ]
                yield pa.record_batch(columns, ["cue", "toxic", "clean"])

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / (toxic + clean))).otherwise(0)
            for n in (toxic, clean)
        )
        return sum(terms)

    toxic = col("toxic")
    clean = col("clean")
    n_clean = n_examples - n_toxic
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    association_score = 2 * (
        split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    top_features = (
        examples.mapInArrow(count_features, "cue string, toxic bigint, clean bigint")
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(
            (toxic / n_toxic >= 2 * clean / n_clean)
            & (association_score >= _MIN_ASSOCIATION_SCORE)
        )
        .orderBy(association_score.desc(), "cue")
        .limit(limit)
    )
    return [row.cue for row in top_features.collect()]


def _build_feature_bags(examples: DataFrame, features: list[str]) -> pa.Table:
    """Collect each example's label and the feature indices of each of its sentences."""
    vocabulary = {feature: index for index, feature in enumerate(features)}

    @arrow_udf("array<array<int>>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> list[int]:
            return [
                vocabulary[feature]
                for feature in _prefix_features(word)
                if feature in vocabulary
            ]

        def encode_text(text: str) -> list[list[int]]:
            sentences = (
                map(encode_word, _tokenize(sentence))
                for sentence in _SENTENCE.findall(text)
            )
            return [[index for word in words for index in word] for words in sentences]

        return pa.array(
            [encode_text(text) for text in values(texts)],
            pa.list_(pa.list_(pa.int32())),
        )

    text_hash = xxhash64("text").alias("draw")
    return (
        examples.select(text_hash, "toxic", encode_batch("text").alias("bag"))
        .toArrow()
        .sort_by("draw")
    )


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _bias(n_sentences: np.ndarray | int) -> np.ndarray:
    return -np.log(np.minimum(np.maximum(n_sentences, 1), _MAX_BIAS_SENTENCES))


def _hazard(bias: np.ndarray, weight_sums: np.ndarray) -> np.ndarray:
    """Return -log P(sentence is not toxic), which is additive over the sentences of a text."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


def _fit_noisy_or(
    bags: pa.Table, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit the noisy-OR with projected Adam. Return the non-negative weights, then the leak logit."""
    documents = bags["bag"].combine_chunks()
    is_toxic = bags["toxic"].to_numpy()
    sentences = documents.flatten()
    feature_idx = sentences.flatten().to_numpy()
    nonempty_sentences, sentence_idx = np.unique(
        sentences.value_parent_indices(), return_inverse=True
    )
    doc_idx = documents.value_parent_indices().to_numpy()[nonempty_sentences]
    bias = _bias(documents.value_lengths().to_numpy())[doc_idx]

    def compute_gradient(weights: np.ndarray, leak_logit: float) -> np.ndarray:
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        doc_hazard = np.bincount(doc_idx, _hazard(bias, weight_sums), len(is_toxic))
        doc_hazard += np.logaddexp(0, leak_logit)
        doc_grad = np.where(
            is_toxic,
            config.toxic_weight * np.exp(-doc_hazard) / np.expm1(-doc_hazard),
            1,
        )
        sentence_grad = doc_grad[doc_idx] * _sigmoid(bias + weight_sums)
        weight_grad = (
            np.bincount(feature_idx, sentence_grad[sentence_idx], n_features)
            + config.ridge * weights
        )
        return np.append(weight_grad, doc_grad.sum() * _sigmoid(leak_logit) - 0.5)

    # Start with a low leak and positive weights so the leak does not absorb the features' signal.
    parameters = np.append(np.full(n_features, 0.5), -6.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = compute_gradient(parameters[:-1], parameters[-1])
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS))
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters
