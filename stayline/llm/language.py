"""Word-level language identification that also handles code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, byte trigrams and
lexicon entry, and learns transition weights between languages. The corpus has only document-level
labels, so training chains are built by concatenating fragments of documents in all languages.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from stayline.llm.arrays import (
    counts_to_offsets,
    hash_spans,
    counts_to_run_ids,
    concat_ranges,
    find_run_boundaries,
)
from stayline.llm.crf import forward_backward
from stayline.llm.frames import (
    sample_within_budget,
    repartition_small_input,
    make_text_udf,
    with_struct_fields,
)
from stayline.llm.words import WordSpans, to_utf8_bytes, tokenize_words

UNDETERMINED_LANG = "und"
MAX_TRAINING_BYTES = 1_500_000

# Longer texts are split into chains of at most this many words.
MAX_CHAIN_WORDS = 128
AFFIX_BYTES = (1, 3, 4)
# The feature hash space shrinks when there are many languages, to keep the broadcast within 32 MB.
MAX_FEATURES = 1 << 17
MAX_WEIGHTS = 1 << 23
# Minimum count and share of occurrences in a single language for a word to enter the lexicon.
LEXICON_COUNT, LEXICON_SHARE = 3, 0.9

EPOCHS = 2
LEARNING_RATE = 0.1
CHAINS_PER_STEP = 32
MEAN_FRAGMENT_WORDS = 20

_LETTER_PATTERN = r"\p{L}"
_RESULT_DDL = (
    "struct<lang_pred string, score double, "
    "segments array<struct<lang string, start bigint, end bigint>>>"
)


class WordFeatures(NamedTuple):
    """Feature ids in CSR layout: those of word i are `features[bounds[i]:bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray

    def of(self, word_ids: np.ndarray) -> "WordFeatures":
        counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return WordFeatures(
            self.features[concat_ranges(self.bounds[word_ids], counts)],
            counts_to_offsets(counts),
        )


class LanguageModel:
    """CRF language identification model. `lexicon` maps a word hash to its language index."""

    def __init__(self, languages: list[str], lexicon: pd.Series) -> None:
        n_languages = len(languages)
        self.languages, self.lexicon = languages, lexicon
        self._hashed = min(MAX_FEATURES, MAX_WEIGHTS // max(n_languages, 1))
        self.weights = np.zeros(
            (n_languages, self._hashed + n_languages + 1), np.float32
        )
        self.transitions = np.zeros((n_languages, n_languages))

    def describe(self, words: WordSpans) -> tuple[np.ndarray, WordFeatures]:
        """Return each word's index into the distinct words, and those distinct words' features."""
        word_ids, hashes = pd.factorize(words.hashes)
        occurrences = np.empty(len(hashes), np.intp)
        occurrences[word_ids] = np.arange(len(word_ids))
        # Include the space on either side of each word as a boundary marker.
        starts = words.starts[occurrences] - 1
        sizes = words.lengths[occurrences] + 2
        fixed_features = [hashes]
        for affix_len in (np.minimum(size + 1, sizes) for size in AFFIX_BYTES):
            fixed_features += [
                hash_spans(words.data, pos, affix_len)
                for pos in (starts, starts + sizes - affix_len)
            ]
        fixed_features = [self._hashed_feature(values) for values in fixed_features]
        lexicon_labels = np.append(self.lexicon.to_numpy() + 1, 0)[
            self.lexicon.index.get_indexer(hashes)
        ]
        fixed_features.append(self._hashed + lexicon_labels)

        bounds = counts_to_offsets(len(fixed_features) + sizes - 2)
        features = np.empty(bounds[-1], np.intp)
        for offset, values in enumerate(fixed_features):
            features[bounds[:-1] + offset] = values
        trigram_starts = concat_ranges(starts, sizes - 2)
        trigrams = self._hashed_feature(
            hash_spans(words.data, trigram_starts, np.full(len(trigram_starts), 3))
        )
        features[concat_ranges(bounds[:-1] + len(fixed_features), sizes - 2)] = trigrams
        return word_ids, WordFeatures(features, bounds)

    def emissions(self, words: WordFeatures) -> np.ndarray:
        features = words.features
        starts = words.bounds[:-1]
        return np.array(
            [np.add.reduceat(row.take(features), starts) for row in self.weights]
        )

    def train(self, words: WordSpans, labels: np.ndarray, seed: int) -> None:
        """Maximize the conditional likelihood of the labels with AdaGrad on shuffled fragments."""
        rng = np.random.default_rng(seed)
        word_ids, vocabulary = self.describe(words)
        parameters = self.weights, self.transitions
        accumulators = [np.full_like(values, 1e-2) for values in parameters]
        # Run more epochs on small samples so that every model gets enough gradient steps.
        words_per_step = CHAINS_PER_STEP * MAX_CHAIN_WORDS
        for _ in range(min(max(EPOCHS, 30 * words_per_step // len(labels)), 30)):
            order = _shuffle_fragments(len(labels), rng)
            for batch in np.split(
                order, range(words_per_step, len(order), words_per_step)
            ):
                gradients = self.gradients(
                    vocabulary.of(word_ids[batch]), labels[batch]
                )
                for values, accumulator, gradient in zip(
                    parameters, accumulators, gradients
                ):
                    accumulator += gradient**2
                    values += LEARNING_RATE * gradient / np.sqrt(accumulator)

    def gradients(
        self, words: WordFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature weight and transition gradients, as observed minus expected counts."""
        lengths = _chain_lengths(np.array([len(labels)]))
        marginals, expected = forward_backward(
            self.emissions(words), self.transitions, lengths
        )
        errors = (np.arange(len(self.languages))[:, None] == labels) - marginals
        counts = np.diff(words.bounds)
        n_features = self.weights.shape[1]
        weight_gradients = [
            np.bincount(words.features, row.repeat(counts), n_features)
            for row in errors
        ]
        next_positions = np.flatnonzero(np.arange(len(labels)) % MAX_CHAIN_WORDS)
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[next_positions - 1], labels[next_positions]), 1)
        return np.array(weight_gradients, np.float32), observed - expected

    def label(self, texts: list[bytes]) -> pa.StructArray:
        """Predict each text's main language, its expected word share, and the language segments."""
        words = tokenize_words(texts if self.languages else [b""] * len(texts))
        lang_codes = pa.array([*self.languages, UNDETERMINED_LANG])
        text_ids = words.text_numbers
        shares = np.zeros((len(lang_codes), len(texts)))
        labels = np.empty(0, np.intp)
        if len(text_ids):
            word_ids, vocabulary = self.describe(words)
            emissions = self.emissions(vocabulary).take(word_ids, axis=1)
            lengths = _chain_lengths(words.counts)
            marginals, _ = forward_backward(emissions, self.transitions, lengths)
            shares[:-1] = [
                np.bincount(text_ids, probs, len(texts)) for probs in marginals
            ]
            shares /= np.maximum(words.counts, 1)
            labels = marginals.argmax(axis=0)
        predictions = np.where(
            words.counts > 0, shares.argmax(axis=0), len(self.languages)
        )
        run_bounds = find_run_boundaries(text_ids, labels)
        starts = run_bounds[:-1]
        text_offsets = words.bounds[text_ids[run_bounds[:-1]]]
        segments = pa.StructArray.from_arrays(
            [
                lang_codes.take(labels[starts]),
                starts - text_offsets,
                run_bounds[1:] - text_offsets,
            ],
            ["lang", "start", "end"],
        )
        segments_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), segments
        )
        return pa.StructArray.from_arrays(
            [
                lang_codes.take(predictions),
                shares.max(axis=0).clip(0, 1),
                segments_per_text,
            ],
            ["lang_pred", "score", "segments"],
        )

    def _hashed_feature(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).view(np.int64) * self._hashed >> 32


def fit_language_model(
    documents: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES, seed: int = 0
) -> LanguageModel:
    """Train a model on `text` and `lang`, using a sample stratified equally by language.

    The sample contains complete, distinct texts totalling `max_training_bytes`, plus at most one
    extra text per language. Rows with a null `lang` or with no letters are ignored.
    """
    labelled = documents.select(col("lang").cast("string"), "text").dropna()
    labelled = labelled.filter(col("text").rlike(_LETTER_PATTERN))
    sample = sample_within_budget(
        labelled, octet_length("text"), max_training_bytes, ["lang"]
    )
    sample = sample.toArrow().sort_by("draw")
    lang_ids, languages = pd.factorize(sample["lang"].to_numpy(), sort=True)
    words = tokenize_words(to_utf8_bytes(sample["text"]))
    labels = lang_ids[words.text_numbers]
    model = LanguageModel(list(languages), _build_lexicon(words.hashes, labels))
    if len(labels):
        model.train(words, labels, seed)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments`, using the full `text` as the only input.

    Words are runs of letters. `segments` holds the `lang`, `start` and exclusive `end` of each run
    of words in one language. `lang_pred` is the language with the largest expected share of the
    words, with ties broken alphabetically, and `score` is that share. Texts that are null or have
    no letters get `und` and 0, as do all texts if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    label_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.label(texts),
        _RESULT_DDL,
    )
    text_with_letters = when(col("text").rlike(_LETTER_PATTERN), col("text"))
    return with_struct_fields(
        repartition_small_input(documents), label_udf(text_with_letters)
    )


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> pd.Series:
    counts = pd.DataFrame({"word": hashes, "label": labels}).value_counts()
    share = counts / counts.groupby("word").transform("sum")
    entries = counts[(counts >= LEXICON_COUNT) & (share >= LEXICON_SHARE)]
    return entries.reset_index("label")["label"]


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    n_chains = -(-word_counts // MAX_CHAIN_WORDS)
    return np.minimum(
        word_counts[counts_to_run_ids(n_chains)]
        - MAX_CHAIN_WORDS * concat_ranges(0, n_chains),
        MAX_CHAIN_WORDS,
    )


def _shuffle_fragments(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Split `range(n_words)` into contiguous fragments and concatenate them in random order."""
    bounds = find_run_boundaries(
        np.cumsum(rng.random(n_words) < 1 / MEAN_FRAGMENT_WORDS)
    )
    order = rng.permutation(len(bounds) - 1)
    return concat_ranges(bounds[order], np.diff(bounds)[order])
