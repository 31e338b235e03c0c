"""Tests for suffix-array deduplication, checked against brute-force sliding-window counts."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.queries import repeated_passages
from stayline.llm.repeats import PIECES_PER_BUCKET, remove_repeated_substrings
from stayline.llm.suffixes import build_suffix_array
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_rows,
)
from tests.support import sort_rows, to_sorted_tuples


def reference_substring_dedup(rows, window):
    """Yield each row with its removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_per_doc = [
        [hash(t[pos : pos + window]) for pos in range(len(t) - window + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_per_doc for window_hash in doc_hashes
    )
    for row, text, doc_hashes in zip(rows, texts, hashes_per_doc):
        is_repeated = np.zeros(len(text), bool)
        for pos, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                is_repeated[pos : pos + window] = True
        runs = re.finditer(b"\x01+", is_repeated.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        yield *row, spans, np.frombuffer(text, np.uint8)[~is_repeated].tobytes()


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize(
    ("window", "bucket_pieces"), [(400, PIECES_PER_BUCKET), (400, 3), (21, 5)]
)
def test_removes_exactly_the_repeated_bytes(spark, configure, window, bucket_pieces):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    passage = random_text(1, 90)
    ascii_text = random_text(2, 300).encode("ascii", "ignore").decode()
    texts = [
        f"{random_text(n, n)} {passage} {random_text(1000 + n, 50)}"
        for n in range(10, 40)
    ]
    texts += [apply_random_edits(random_text(3, 600), n, edits=n) for n in range(1, 9)]
    texts += [
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"<{ascii_text[500:899]}>",
        f"[{ascii_text[500:899]}]",
    ]
    texts += ["x" * 400, "y" * 401, "ab" * 201, "\x00" * 70_000]
    texts += ["é" + ascii_text[900:], "è" + ascii_text[900:]]
    texts += [f"{random_text(4, 100)} {random_text(5, 30_000)} {random_text(4, 100)}"]
    rows = [*enumerate(texts), *edge_case_rows(random_text(6, 100))]
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), window, bucket_pieces
    )
    actual = to_sorted_tuples(result, "doc_id", "text", "repeated_spans", "kept_bytes")
    assert actual == sort_rows(reference_substring_dedup(rows, window))


def test_split_multibyte_character_is_replaced_in_clean_text(spark):
    result = remove_repeated_substrings(
        make_documents_df(spark, [(1, "12345678é"), (2, "12345678è!")]), window=8
    )
    assert to_sorted_tuples(result, "clean_text", "data") == [
        ("�", "theirs"),
        ("�!", "theirs"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes := len(text.encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_substring_dedup(rows, 400)
    ]
    assert to_sorted_tuples(repeated_passages(spark, sample)) == sort_rows(expected)
