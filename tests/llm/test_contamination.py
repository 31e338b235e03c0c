"""Tests for benchmark decontamination, checked against a brute-force n-gram index."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.automaton import SuffixAutomaton
from stayline.llm.contamination import find_contamination
from stayline.llm.queries import benchmark_contamination
from stayline.llm.sieve import build_bloom_filter
from stayline.llm.words import alphabet
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text, read_rows
from tests.support import sort_rows, to_sorted_tuples

ITEM_DDL = "item_id bigint, text string"
SHORT_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    return dict(ngram_index)


def occurrences(words, ngram_index):
    for ngram_size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - ngram_size + 1):
            for item_id in ngram_index.get(
                tuple(words[start : start + ngram_size]), ()
            ):
                yield start, start + ngram_size, item_id


def reference_contamination(rows, items):
    ngram_index = build_ngram_index(
        [(item_id, split_words(text)) for item_id, text in items], 13
    )
    for doc_id, text in rows:
        words = split_words(text)
        matches = list(occurrences(words, ngram_index))
        n_hit = len({pos for start, end, _ in matches for pos in range(start, end)})
        item_ids = sorted(
            {str(item_id) for _, _, item_id in matches if item_id is not None}
        )
        yield doc_id, len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(
            words
        )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(SHORT_WORD_LISTS, max_size=5), SHORT_WORD_LISTS, st.integers(1, 5))
def test_automaton_finds_all_ngram_matches_and_item_ids(texts, words, ngram_size):
    items = list(enumerate(texts))
    automaton = SuffixAutomaton(items, ngram_size)
    matches = automaton.occurrences(words)
    actual = {
        (match.start, match.end, item_id)
        for match in matches
        for item_id in automaton.owners[match.state]
    }
    assert actual == set(occurrences(words, build_ngram_index(items, ngram_size)))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(SHORT_WORD_LISTS, max_size=5), SHORT_WORD_LISTS, st.integers(1, 5))
def test_longest_match_equals_largest_matching_ngram(texts, words, ngram_size):
    items = list(enumerate(texts))
    matches = SuffixAutomaton(items, ngram_size).occurrences(words)
    spans_by_size = (
        occurrences(words, build_ngram_index(items, n)) for n in range(ngram_size, 15)
    )
    lengths = [end - start for spans in spans_by_size for start, end, _ in spans]
    assert max((match.matched for match in matches), default=0) == max(
        lengths, default=0
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300}, {"shard_bytes": 300, "sieve_bytes": 8}]
)
def test_matches_are_independent_of_shard_count(spark, sizes):
    long_item = random_text(1, 40)
    single_ngram_item = random_text(2, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (9, single_ngram_item),
        (3, "Two, Words"),
        (None, "nameless"),
        (4, "?"),
    ]
    items += [(5, None), (10, long_item)]
    texts = [
        " ".join(long_item.split()[5:17]),
        "-".join(long_item.split()[5:18]),
        f"{random_text(3, 247)} {single_ngram_item}",
        f"{random_text(3, 248)} {single_ngram_item}",
        f"{random_text(4, 200_000)} {long_item} TWO words nameless",
        "two",
        "words",
    ]
    rows = [*enumerate(texts), *edge_case_rows(single_ngram_item)]
    benchmark_df = spark.createDataFrame(items, ITEM_DDL)
    result = find_contamination(make_documents_df(spark, rows), benchmark_df, **sizes)
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert to_sorted_tuples(result, *columns) == sort_rows(
        reference_contamination(rows, items)
    )
    longest_matches = dict(to_sorted_tuples(result, "doc_id", "longest_match"))
    assert [longest_matches[doc_id] for doc_id in range(len(texts))] == [
        0,
        13,
        13,
        13,
        40,
        0,
        0,
    ]


def test_scans_corpus_only_twice_with_multiple_shards(spark):
    items = [(item_id, random_text(item_id, 20)) for item_id in range(5)]
    rows = [(doc_id, random_text(doc_id, 60)) for doc_id in range(3, 30)]
    documents_df = make_documents_df(spark, rows)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    corpus_df = documents_df.mapInArrow(count_rows, documents_df.schema)
    benchmark_df = spark.createDataFrame(items, ITEM_DDL)
    min_item_bytes = min(len(text.encode()) for _, text in items)
    result = find_contamination(corpus_df, benchmark_df, shard_bytes=min_item_bytes)
    assert to_sorted_tuples(result.filter("contaminated"), "doc_id", "item_ids") == [
        (3, ["3"]),
        (4, ["4"]),
    ]
    assert rows_scanned.value == 2 * len(rows)


def test_shards_are_built_on_executors_and_matched_against_all_blocks(
    spark, monkeypatch
):
    items = [(item_id, random_text(item_id, 20)) for item_id in range(12)]
    rows = [
        (n, f"{random_text(n % 15, 30)} {random_text((n + 5) % 15, 16)}")
        for n in range(40)
    ]
    rows += edge_case_rows(items[0][1])
    documents_df = make_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEM_DDL)
    single_shard_df = find_contamination(documents_df, benchmark_df)
    items_indexed_on_driver = []

    def automaton_spy(shard, window):
        items_indexed_on_driver.extend(shard)
        return SuffixAutomaton(shard, window)

    monkeypatch.setattr("stayline.llm.contamination.SuffixAutomaton", automaton_spy)
    result = find_contamination(documents_df, benchmark_df, shard_bytes=200)
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert to_sorted_tuples(result, *columns) == sort_rows(
        reference_contamination(rows, items)
    )
    assert single_shard_df.select(result.columns).exceptAll(result).collect() == []
    assert items_indexed_on_driver == []


def test_bloom_filter_passes_only_texts_with_a_benchmark_ngram(spark):
    items = [(item_id, random_text(item_id, 30)) for item_id in range(200)] + [
        (200, "two words"),
        (201, ""),
    ]
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(items, ITEM_DDL), 13, alphabet(b" ")
    )
    matching_texts = [
        f"before {' '.join(text.split()[7:20])} after" for _, text in items[:200]
    ]
    assert bloom_filter.passes(
        [text.encode() for text in [*matching_texts, "just TWO words"]]
    ).all()
    clean_texts = [random_text(seed, 500) for seed in range(1_000, 1_200)]
    clean_texts += [" ".join(text.split()[:12]) for _, text in items[:200]] + [
        "two",
        "words",
        "",
    ]
    assert not bloom_filter.passes([text.encode() for text in clean_texts]).any()


def test_removes_matched_spans_from_text(spark):
    rows = [
        (1, "É: Two words! And two\nWORDS two words"),
        (2, "Two, then words."),
        (3, None),
    ]
    benchmark_df = spark.createDataFrame([(1, "two words")], ITEM_DDL)
    result = (
        find_contamination(make_documents_df(spark, rows), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in result] == ["É: ! And ", "Two, then words.", None]
    assert [row.hit_spans for row in result] == [[(1, 3), (4, 8)], [], []]


def test_handles_empty_documents_or_benchmark(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEM_DDL)
    assert (
        find_contamination(make_documents_df(spark, []), empty_benchmark_df).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "some words")]), empty_benchmark_df
    )
    assert to_sorted_tuples(result, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_query_matches_reference_on_sample_data(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_contamination(
            rows, read_rows(sample, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(benchmark_contamination(spark, sample)) == sort_rows(
        expected
    )
