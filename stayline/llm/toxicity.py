"""A toxicity classifier: logistic regression trained by FTRL-proximal (McMahan et al., KDD 2013).

The features are hashed words, word stems, bigrams and skip-grams. Learning rates are per
coordinate, and L1 regularization drives nearly all weights to exactly zero. Shards of the labelled
sample are trained in parallel and their weights averaged. Scoring is one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from stayline.llm.arrays import combine_hashes, hash_spans, find_run_boundaries
from stayline.llm.frames import map_batches, repartition_small_input, make_text_udf
from stayline.llm.words import (
    WordSpans,
    to_utf8_bytes,
    iter_chunk_slices,
    tokenize_words,
)
from stayline.sources.scratch import workspace

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
# Approximate text size per training task. Its features take about five times as much memory.
SHARD_BYTES = 8 * 1024 * 1024

# Size of the hash space in bits, which also bounds the size of the broadcast model.
FEATURE_BITS = 22
# Word distances for pair features: 1 gives bigrams, and 2 gives skip-grams over one word.
PAIR_DISTANCES = (1, 2)
# Prefix lengths in bytes used as stems, so that weights generalize to a word's other forms.
STEM_BYTES = (4, 5, 6, 7)
# Added to each text's word count to smooth the term frequencies of very short texts.
PRIOR_WORDS = 30
# Cap feature values so that a heavily repeated word does not dominate the score.
MAX_FEATURE_VALUE = 1.25

_BIAS_INDEX = 1 << FEATURE_BITS


class Ftrl(NamedTuple):
    """FTRL optimizer with per-coordinate rate alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve for the weights given adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded = np.maximum(np.abs(z) - self.l1, 0)
        return (
            -np.sign(z)
            * thresholded
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]]
    ) -> "ToxicityModel":
        """Train online on examples of (distinct feature indices, feature values, label)."""
        z, n = np.zeros((2, _BIAS_INDEX + 1), np.float32)
        for features, values, label in examples * self.epochs:
            old_z = z[features]
            old_n = n[features]
            values = values.astype(np.float32)
            weights = self.weights(old_z, old_n)
            gradients = (_sigmoid((weights * values).sum()) - label) * values
            n[features] = new_n = old_n + gradients**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
            z[features] = old_z + gradients - sigma * weights
        nonzero = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return ToxicityModel(nonzero, self.weights(z[nonzero], n[nonzero]))


class ToxicityModel(NamedTuple):
    """A sparse linear model: feature indices in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        feature_mask = np.zeros(_BIAS_INDEX + 1, bool)
        feature_mask[self.features] = True
        rows, features, values = extract_sparse_features(
            tokenize_words(texts), only=feature_mask
        )
        terms = values * self.weights[np.searchsorted(self.features, features)]
        return _sigmoid(np.bincount(rows, terms, len(texts)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the full texts of a uniform sample of at most `max_examples` labelled ids.

    `labels` has `doc_id` and `toxic`. Rows with a null in either are ignored, an id with several
    labels is toxic if any of them is, and documents are deduplicated. If the labels carry no
    signal, for example when there are none, the model flags no text as toxic.
    """
    labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    bucket = pmod(xxhash64("doc_id"), lit(max(labels_df.count(), 1)))
    sampled_labels = (
        labels_df.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        model = optimizer.fit(
            [example for batch in batches for example in _iter_examples(batch)]
        )
        yield {"feature": model.features, "weight": model.weights}

    with workspace(documents.sparkSession) as checkpoint:
        sample_df = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        sample_df = checkpoint(sample_df.distinct())
        total_bytes = sample_df.agg(F.sum(octet_length("text"))).first()[0] or 1
        num_shards = math.ceil(total_bytes / SHARD_BYTES)
        sort_key = xxhash64("doc_id", "text")
        shuffled_df = sample_df.repartition(num_shards).sortWithinPartitions(sort_key)
        avg_weights = (
            map_batches(shuffled_df, fit_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
            .sort_by("feature")
        )
    features, weights = (column.to_numpy() for column in avg_weights.columns)
    if _BIAS_INDEX not in features:
        features = np.append(features, _BIAS_INDEX)
        weights = np.append(weights, -1.0)
    return ToxicityModel(features, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, based only on its full text.

    Null, empty and wordless texts all get the bias-only score.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return repartition_small_input(documents).withColumn("score", score_udf("text"))


def extract_sparse_features(
    words: WordSpans, only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text indices, feature indices, values), limited to the feature mask `only` if given.

    Each value is the square root of the feature's count per 100 words, to normalize for length.
    """
    keys = (
        [np.arange(len(words.counts)) << 32 | _BIAS_INDEX]
        if only is None or only[_BIAS_INDEX]
        else []
    )
    for rows, hashes in _iter_ngram_hashes(words):
        features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        selected = slice(None) if only is None else np.flatnonzero(only[features])
        keys.append(rows[selected] << 32 | features[selected])
    keys = np.sort(np.concatenate(keys))
    bounds = find_run_boundaries(keys)
    rows, features = np.divmod(keys[bounds[:-1]], 1 << 32)
    values = np.sqrt(100 * np.diff(bounds) / (words.counts[rows] + PRIOR_WORDS))
    return (
        rows,
        features,
        np.where(features == _BIAS_INDEX, 1.0, np.minimum(values, MAX_FEATURE_VALUE)),
    )


def _iter_ngram_hashes(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows, hashes = words.text_numbers, words.hashes
    yield rows, hashes
    for distance in PAIR_DISTANCES:
        same_text = rows[:-distance] == rows[distance:]
        pair_hashes = combine_hashes(hashes[:-distance] + distance, hashes[distance:])
        yield rows[distance:][same_text], pair_hashes[same_text]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        # Include the leading space so a stem hashes differently from an identical whole word.
        spans = words.starts[word_indices] - 1, np.full(
            len(word_indices), stem_length + 1
        )
        yield rows[word_indices], hash_spans(words.data, *spans)


def _iter_examples(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for chunk in iter_chunk_slices(batch["text"]):
        rows, features, values = extract_sparse_features(
            tokenize_words(to_utf8_bytes(batch["text"][chunk]))
        )
        split_indices = find_run_boundaries(rows)[1:-1]
        yield from zip(
            np.split(features.astype(np.int32), split_indices),
            np.split(values.astype(np.float16), split_indices),
            batch["toxic"][chunk].to_pylist(),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
