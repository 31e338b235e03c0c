"""Tests for language identification, using brute-force CRF inference and held-out documents."""

from itertools import product
from zlib import crc32

import numpy as np
import pytest

from stayline.llm.crf import forward_backward
from stayline.llm.language import fit_language_model, identify_languages
from stayline.llm.queries import document_languages
from tests.llm.corpora import make_documents_df, random_text, read_rows
from tests.support import sort_rows, to_sorted_tuples

TRAINING_DDL = "lang string, text string"


def synthetic_text(language, seed, n_words):
    """Generate text in one of two synthetic languages that share the word "so"."""
    letters = {"latin": "ghijklmnéü", "greek": "αβγδεζηθικ"}[language]
    words = (
        random_text(seed, n_words)
        .translate(str.maketrans("ghijklmnéü", letters))
        .split()
    )
    return " ".join("so" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, synthetic_text(lang, seed, 80))
        for lang in ("latin", "greek")
        for seed in range(60)
    ]
    rows += [(None, "no label"), ("digits", "123"), ("latin", None), *[rows[0]] * 50]
    return fit_language_model(
        spark.createDataFrame(rows, TRAINING_DDL), max_training_bytes=40_000
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 3])
    emissions = 3 * rng.standard_normal((3, 11))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((3, 11))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        scores = emissions[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    segments = (
        synthetic_text("latin", 100, 10),
        synthetic_text("greek", 101, 30),
        synthetic_text("latin", 102, 10),
    )
    (row,) = identify_languages(
        make_documents_df(spark, [(1, " — ".join(segments))]), model
    ).collect()
    assert row.segments == [("latin", 0, 10), ("greek", 10, 40), ("latin", 40, 50)]
    assert (row.lang_pred, row.score) == ("greek", pytest.approx(0.6, abs=0.03))


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = (
        f"{synthetic_text('latin', 1, 40_000)} {synthetic_text('greek', 2, 60_000)}"
    )
    rows = [(1, long_text), (2, "ΑΒΓ"), (2, "ΑΒΓ"), (None, "g" * 100_000)]
    expected = [(1, "greek"), (2, "greek"), (2, "greek"), (None, "latin")]
    non_alpha_rows = list(enumerate([None, "", "12 + 3 😀 — ́"], 10))
    result = identify_languages(
        make_documents_df(spark, rows + non_alpha_rows), model
    ).collect()
    assert model.languages == ["greek", "latin"]
    assert sort_rows((row.doc_id, row.lang_pred) for row in result) == sort_rows(
        expected + [(doc_id, "und") for doc_id, _ in non_alpha_rows]
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in result
    )


def test_handles_empty_documents_or_training_set(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(spark.createDataFrame([], TRAINING_DDL))
    result = identify_languages(
        make_documents_df(spark, [(1, "words")]), untrained_model
    )
    assert to_sorted_tuples(result, "lang_pred", "score") == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, sample):
    ground_truth = dict(read_rows(sample, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
