"""Tests for the toxicity classifier, evaluated on held-out labels. The insults are synthetic."""

from zlib import crc32

import numpy as np

from stayline.llm import toxicity
from stayline.llm.queries import toxicity_scores
from stayline.llm.toxicity import Ftrl, fit_toxicity, score_toxicity
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text, read_rows
from tests.support import pairwise_auc, to_sorted_tuples

LABEL_DDL = "doc_id bigint, toxic int"


def test_ftrl_step_matches_closed_form_and_drops_small_gradient_features():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=1.0, epochs=1)
    model = learner.fit([(np.array([7, 8]), np.array([2.0, 0.2]), 1)])
    assert model.features.tolist() == [7]
    assert np.allclose(model.weights, (1 - 0.2) / ((1 + 1) / 0.5 + 1))


def test_sharded_training_learns_word_order_with_sparse_weights(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 40_000)

    def make_text(seed):
        first, last = ("rotten", "turnip") if seed % 2 else ("turnip", "rotten")
        return f"{random_text(seed, 15)} {first} {random_text(10_000 + seed, 1)} {last}"

    train_rows = [(seed, make_text(seed)) for seed in range(900)] + edge_case_rows(
        make_text(1)
    )
    labels = [(seed, seed % 2) for seed in range(900)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9001, 0),
    ]
    labels = spark.createDataFrame(labels, LABEL_DDL)
    model = fit_toxicity(make_documents_df(spark, train_rows), labels, max_examples=800)
    assert len(model.features) < 100

    test_rows = [(seed, make_text(seed).upper()) for seed in range(1_000, 1_100)]
    test_rows.append(
        (
            2_001,
            random_text(0, 5_000) + " " + " ".join(map(make_text, range(1, 20_000, 2))),
        )
    )
    scores = to_sorted_tuples(
        score_toxicity(make_documents_df(spark, test_rows), model), "doc_id", "score"
    )
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in scores)


def test_untrained_model_scores_all_rows_as_non_toxic(spark):
    rows = edge_case_rows("some words")
    model = fit_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_DDL)
    )
    scores = to_sorted_tuples(
        score_toxicity(make_documents_df(spark, rows), model), "score"
    )
    assert len(scores) == len(rows) and all(0 < score < 0.5 for (score,) in scores)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    ground_truth = dict(read_rows(large_sample, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    labels = [ground_truth[row.doc_id] for row in test_rows]
    # About 5% of the sample's toxic documents contain no toxic words and cannot be detected.
    assert pairwise_auc([row.score for row in test_rows], labels) > 0.96
    assert np.mean(np.equal([row.predicted for row in test_rows], labels)) > 0.98
