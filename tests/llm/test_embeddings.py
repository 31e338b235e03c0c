"""Tests for near-duplicate embedding detection, checked against a brute-force pairwise search."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from stayline.llm import embeddings
from stayline.llm.embeddings import (
    COSINE_THRESHOLD,
    measure_recall,
    find_near_duplicate_vectors,
)
from stayline.llm.multi_index import MultiIndex, l2_normalize
from stayline.llm.queries import embedding_duplicates
from tests.llm.corpora import brute_force_clusters, read_rows, with_colliding_columns
from tests.support import sort_rows, to_sorted_tuples

EMBEDDING_DDL = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(rows):
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= COSINE_THRESHOLD)
        & np.equal.outer(labels, labels),
        1,
    )
    return brute_force_clusters(ids, zip(*np.nonzero(adjacency)))


def test_cells_are_visited_in_order_of_distance():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((200, 9)))
    index = MultiIndex(vectors, codes=5, threshold=0.9, target_recall=0.9, seed=0)
    row_codebook, column_codebook = index.codebooks
    centroids = np.array(
        [
            np.concatenate([row, column])
            for row in row_codebook
            for column in column_codebook
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.traverse(vectors))) == distances.argsort(axis=1)
    ).all()
    assert 1 < index.visits < 25


@pytest.mark.usefixtures("as_if_large")
def test_meets_target_recall_near_threshold_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1_000, 64))
    borderline = [
        originals + 0.27 * rng.standard_normal(originals.shape) for _ in range(3)
    ]
    dense_cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((1_500, 64))
    vectors = np.vstack([*borderline, dense_cluster]).tolist()
    rows = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(spark.createDataFrame(rows, EMBEDDING_DDL))
    _, link_counts, components = np.array(
        to_sorted_tuples(result, "vec_id", "n_links", "component_id")
    ).T
    true_link_counts, true_components = np.array(brute_force_duplicates(rows)).T

    assert (link_counts <= true_link_counts).all()
    assert (true_components[components] == true_components).all()
    for subset in (slice(0, 3_000), slice(3_000, None)):
        assert link_counts[subset].sum() >= 0.95 * true_link_counts[subset].sum() > 0
    assert measure_recall(result) == pytest.approx(
        link_counts[::50].sum() / true_link_counts[::50].sum()
    )


def test_links_duplicates_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0], 1),
        (4, [1.0, 2.0], 1),
        (5, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
        (6, [1.0, 2.0, 0.0], 1),
        (7, [2.0, 4.0, 0.0], 1),
    ]
    singletons += [(vec_id, 0, vec_id, True) for vec_id in (1, 2, 3)]
    duplicates = [
        (4, 3, 4, True),
        (4, 3, 4, True),
        (5, 3, 4, False),
        (None, 3, 4, False),
    ]
    duplicates += [(6, 1, 6, True), (7, 1, 6, False)]
    result = find_near_duplicate_vectors(
        with_colliding_columns(spark.createDataFrame(rows, EMBEDDING_DDL))
    )
    assert to_sorted_tuples(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == sort_rows(singletons + duplicates)
    assert result.filter(col("node") != "theirs").isEmpty()


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_DDL)).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample):
    rows = read_rows(sample, "embeddings", "vec_id", "embedding", "label")
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for (vec_id, _, _), (n_links, component_id) in zip(
            rows, brute_force_duplicates(rows)
        )
    ]
    assert to_sorted_tuples(embedding_duplicates(spark, sample)) == sort_rows(expected)
