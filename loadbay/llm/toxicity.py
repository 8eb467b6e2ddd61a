"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., 2013).

Features are hashed words, word stems, bigrams and skip-grams. The first few occurrences of each
are encoded as separate features, since a single occurrence may be noise. FTRL uses per-coordinate
learning rates, and L1 regularisation keeps uninformative weights at exactly zero, which leaves a
sparse model of a few thousand weights. Shards of the examples are trained in parallel, and their
weights are averaged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, expand_struct
from loadbay.llm.sampling import bounded_sample
from loadbay.llm.tokens import (
    SYMBOL,
    find_sorted_indices,
    mix64,
    batch_by_characters,
    tokenise,
)

# Wide enough that even a book-length text rarely has a hash collision with a weighted feature.
HASH_BITS = 40
# Distance between the words of a pair: 1 for bigrams, more for skip-grams.
PAIR_DISTANCES = (1, 2)
# Prefix lengths used as stems, so that a word shares features with its inflections and compounds.
STEM_LENGTHS = (3, 4, 5, 6)
# Number of occurrences of a feature per text that get their own weight. The rest are ignored.
MAX_COUNTED_OCCURRENCES = 3
# Pseudo-count of texts that smooths a feature's toxic rate towards the overall rate.
PRIOR_TEXTS = 16
INTERCEPT_FEATURE = 1 << HASH_BITS

_PREFILTER_SIZE = 1 << 20
# The low bits of a feature store its occurrence index.
_OCCURRENCE_BITS = (MAX_COUNTED_OCCURRENCES - 1).bit_length()


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    passes: int = 6

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as feature indices. Each feature has a fixed value."""
        z = np.zeros_like(values)
        sum_sq = np.zeros_like(values)
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for i in rng.permutation(len(examples)):
                active = examples[i]
                active_z = z[active]
                active_sum_sq = sum_sq[active]
                active_values = values[active]
                weights = self._weights(active_z, active_sum_sq)
                gradient = (
                    float(_sigmoid(weights @ active_values) - labels[i]) * active_values
                )
                new_sum_sq = active_sum_sq + gradient**2
                sigma = (np.sqrt(new_sum_sq) - np.sqrt(active_sum_sq)) / self.alpha
                z[active], sum_sq[active] = (
                    active_z + gradient - sigma * weights,
                    new_sum_sq,
                )
        return self._weights(z, sum_sq)

    def _weights(self, z: np.ndarray, sum_sq: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(sum_sq)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: feature hashes in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[_prefilter_indices(self.features)] = True
        logits = [np.empty(0)]
        for batch in batch_by_characters(texts):
            text_no, features = extract_hashed_features(batch)
            is_candidate = prefilter[_prefilter_indices(features)]
            text_no, features = _encode_occurrences(
                text_no[is_candidate], features[is_candidate]
            )
            indices = find_sorted_indices(self.features, features)
            found = indices >= 0
            logits.append(
                np.bincount(text_no[found], self.weights[indices[found]], len(batch))
            )
        return _sigmoid(np.concatenate(logits))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    max_examples: int = 40_000,
    shard_chars: int = 8_000_000,
    max_weights: int = 1_000_000,
) -> ToxicityModel:
    """Train on the full ``text`` of the documents whose ``toxic`` label is 0 or 1.

    At most ``max_examples`` labels are sampled. Each task trains on about ``shard_chars`` of text.
    Only the ``max_weights`` largest weights by magnitude are kept, which bounds the broadcast size.
    Duplicate ids are deduplicated to their maximum label and text. With no examples the model has
    no weights, and every score is 0.5.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = F.broadcast(bounded_sample(doc_labels, max_examples))
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    lengths = labelled.groupBy("doc_id").agg(F.max(F.length("text")).alias("length"))
    num_examples, total_chars = lengths.agg(F.count("*"), F.sum("length")).first()
    if not num_examples:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0))

    def fit_shard(shard: pa.Table) -> pa.Table:
        model = fit_examples(shard.sort_by("doc_id"), optimiser)
        return pa.table(
            {
                "feature": model.features,
                "weight": model.weights * len(shard) / num_examples,
            }
        )

    num_shards = max(math.ceil(total_chars / shard_chars), 1)
    # Sum as decimals so that the result does not depend on aggregation order.
    mean_weight = F.sum(F.col("weight").cast("decimal(18,12)")).cast("double")
    averaged = (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(mean_weight.alias("weight"))
    )
    top_weights = averaged.orderBy(F.desc(F.abs("weight")), "feature").limit(
        max_weights
    )
    model = top_weights.toArrow().sort_by("feature")
    return ToxicityModel(model["feature"].to_numpy(), model["weight"].to_numpy())


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a 0-1 ``score`` for the full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts get the intercept-only score. All rows are preserved, and existing columns
    with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(*broadcast_model.value).scores(texts))

    scored = expand_struct(docs, F.struct(score(text_or_empty()).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_examples(examples: pa.Table, optimiser: Ftrl) -> ToxicityModel:
    """Train on one shard with ``text`` and ``toxic`` columns. Only observed hashes use memory."""
    feature_sets = list(_iter_feature_sets(examples["text"]))
    vocabulary = _sorted_distinct(np.concatenate(feature_sets))
    for i, features in enumerate(feature_sets):
        feature_sets[i] = np.searchsorted(vocabulary, features).astype(np.int32)
    labels = examples["toxic"].to_numpy()
    values = _log_count_ratios(feature_sets, labels, len(vocabulary))
    values[vocabulary == INTERCEPT_FEATURE] = 1
    weights = values * optimiser.fit(
        [ids[values[ids] > 0] for ids in feature_sets], labels, values
    )
    return ToxicityModel(
        vocabulary[weights != 0], weights[weights != 0].astype(np.float64)
    )


def extract_hashed_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    tokens = tokenise(texts, STEM_LENGTHS)
    is_word = tokens.first_class != SYMBOL
    text_no = tokens.text_no[is_word]
    words = tokens.word[is_word]
    hashes = [words, *(mix64(stems[is_word]) for stems in tokens.stems)]
    text_indices = [text_no] * len(hashes)
    for distance in PAIR_DISTANCES:
        in_same_text = text_no[:-distance] == text_no[distance:]
        pairs = mix64(words[:-distance] + np.uint64(distance)) ^ words[distance:]
        text_indices.append(text_no[distance:][in_same_text])
        hashes.append(pairs[in_same_text])
    high_bits = np.concatenate(hashes) >> np.uint64(64 - HASH_BITS + _OCCURRENCE_BITS)
    features = high_bits.astype(np.int64) << _OCCURRENCE_BITS
    return (
        np.concatenate([*text_indices, np.arange(len(texts))]),
        np.append(features, np.full(len(texts), INTERCEPT_FEATURE)),
    )


def _log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's naive Bayes log-count ratio (based on Wang and Manning, 2012).

    Negative ratios are clipped to 0, so that padding with benign words cannot mask toxic content.
    """
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    counts = np.full((2, num_features), PRIOR_TEXTS, np.float32)
    for active, label in zip(examples, labels):
        counts[label, active] += 1 / (toxic_rate if label else 1 - toxic_rate)
    return np.maximum(np.log(counts[1] / counts[0]), 0)


def _iter_feature_sets(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for batch in batch_by_characters(texts):
        text_no, features = _encode_occurrences(*extract_hashed_features(batch))
        yield from np.split(
            features, np.searchsorted(text_no, np.arange(1, len(batch)))
        )


def _encode_occurrences(
    text_no: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each counted occurrence as a separate feature, sorted by text and feature."""
    keys = np.sort(text_no * (2 * INTERCEPT_FEATURE) + features)
    ranks = np.zeros(len(keys), np.int8)
    for lag in range(1, MAX_COUNTED_OCCURRENCES + 1):
        ranks[lag:] += keys[lag:] == keys[:-lag]
    return np.divmod(
        (keys + ranks)[ranks < MAX_COUNTED_OCCURRENCES], 2 * INTERCEPT_FEATURE
    )


def _prefilter_indices(features: np.ndarray) -> np.ndarray:
    return (features >> _OCCURRENCE_BITS) & (_PREFILTER_SIZE - 1)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
