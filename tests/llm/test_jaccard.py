"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import pytest

from stayline.llm import frames, jaccard
from stayline.llm.jaccard import drop_near_duplicates, jaccard_classes
from stayline.llm.queries import near_duplicate_texts
from stayline.llm.shingles import ShinglePartitioner
from stayline.sources.scratch import materialize
from tests.llm.corpora import (
    all_pairs,
    make_documents_df,
    brute_force_clusters,
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_rows,
)
from tests.support import sort_rows, to_sorted_tuples


def brute_force_duplicates(rows, width, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + width]) for start in starts}
        )

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        return 100 * len(left & right) >= threshold_pct * len(left | right)

    edges = [
        (a, b)
        for a, b in all_pairs(len(rows))
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    clusters = brute_force_clusters([doc_id for doc_id, _ in rows], edges)
    return [
        (row[0], len(s), component_id, n_links)
        for row, s, (n_links, component_id) in zip(rows, shingle_sets, clusters)
    ]


def make_corpus():
    """Build near-threshold variants of many lengths, chains across size bands and a dense cluster."""
    sizes = (1, 2, 3, 5, 9, 12, 20, 35, 60, 100, 170, 300)
    texts = [
        apply_random_edits(random_text(n, n), seed, seed % 4)
        for n in sizes
        for seed in range(10)
    ]
    texts += [random_text(1, n_words) for n_words in range(1, 120, 2)]
    texts += [
        apply_random_edits(random_text(2, 150), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [random_text(seed, 25, vocabulary=2) for seed in range(60)]
    texts += [
        random_text(3, 50_000),
        apply_random_edits(random_text(3, 50_000), 0, 400),
        "ONE\ttwo",
        "one two",
        "onetwo",
    ]
    return [*enumerate(texts), *edge_case_rows(random_text(4, 80))]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_join_has_no_false_negatives_or_false_positives(spark, width, percent):
    result = jaccard_classes(make_documents_df(spark, make_corpus()), width, percent)
    actual = to_sorted_tuples(result, "doc_id", "n_shingles", "component_id", "n_links")
    assert actual == sort_rows(brute_force_duplicates(make_corpus(), width, percent))


@pytest.mark.usefixtures("small_blocks", "as_if_large")
def test_keeps_one_row_per_cluster(spark):
    documents_df = make_documents_df(spark, make_corpus())
    clusters = brute_force_duplicates(make_corpus(), 5, 80)
    singletons = [
        (doc_id, "theirs") for doc_id, _, _, n_links in clusters if not n_links
    ]
    representatives = {
        (component_id, "theirs") for _, _, component_id, n_links in clusters if n_links
    }
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "kept") == sort_rows(
        [*singletons, *representatives]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("cells", "most_moved"), [(1 << 20, 100), (1, 2_000)])
def test_shuffles_only_candidate_texts(
    spark, monkeypatch, row_counts, cells, most_moved
):
    monkeypatch.setattr(frames, "MAX_CELLS", cells, raising=False)
    documents_df = make_documents_df(
        spark, [(n or None, random_text(n, 10)) for n in range(2_000)]
    )
    texts_df = materialize(
        documents_df.select(frames.row_key().alias("key"), "text"), "texts"
    )
    candidates_df = texts_df.selectExpr("key", "ifnull(key.doc_id, 0) AS node").filter(
        "node % 40 = 0"
    )
    join = jaccard._JaccardJoin(ShinglePartitioner(90), width=3, count_links=True)
    shingles_df = join._with_shingles(materialize(candidates_df, "suspects"), texts_df)
    assert to_sorted_tuples(shingles_df, "node") == [(n,) for n in range(0, 2_000, 40)]
    shuffles = row_counts("Exchange", "shuffle records written")
    assert (
        max(
            n_rows
            for description, n_rows in shuffles
            if "hashpartitioning(key" in description
        )
        <= most_moved
    )


def test_handles_empty_input(spark):
    assert (
        jaccard_classes(make_documents_df(spark, []), count_links=False).collect() == []
    )


def test_query_matches_reference_on_sample_data(spark, sample):
    expected = brute_force_duplicates(
        read_rows(sample, "documents", "doc_id", "text"), 3, 90
    )
    assert to_sorted_tuples(near_duplicate_texts(spark, sample)) == sort_rows(expected)
