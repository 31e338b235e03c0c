"""Tests for sequence packing, checked by reassembling chunks. Prompts and answers are synthetic."""

import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

from stayline.llm import tokens
from stayline.llm.packing import (
    EOS_TOKEN_ID,
    SequenceLimits,
    pack_by_dot_product,
    pack_sequences,
)
from stayline.llm.queries import packed_sequences
from stayline.llm.tokens import Vocabulary
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text, read_rows

EDGE_CASE_TEXTS = [
    "It's\tΟΔΟΣ  İstanbul é ́x J̌ 'll 12,5%\x1f!",
    "a b  c   \x00 😀 <|endoftext|>x <|ENDOFTEXT|>",
    "",
    " \n",
    "x" * 3_000,
    " ".join(
        f"{chr(n)} a{chr(n)}B, {chr(n)}{chr(n + 1)}. {chr(n)}.,"
        for n in range(33, 0x320)
    ),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Vocabulary().tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks, limits):
    """Return the length of each sequence, asserting that it is contiguous and within all limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens
    lengths = [
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    ]
    assert max(lengths) <= limits.tokens
    return lengths


def test_cached_encoding_matches_tokenizer(encode, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 64)
    monkeypatch.setattr(tokens, "CACHED_TOKENS", 4_000)
    encoder = Vocabulary().encoder
    for seed in range(12):
        texts = [random_text(seed, 200 * seed, vocabulary=2_000), *EDGE_CASE_TEXTS]
        encoded = encoder.encode([text.encode() for text in texts])
        assert [token_ids.tolist() for token_ids in encoded] == [
            encode(text) for text in texts
        ]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    vocabulary = Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    (token_ids,) = vocabulary.encoder.encode([EDGE_CASE_TEXTS[0].encode()])
    assert vocabulary.tokenizer().decode(token_ids.tolist()) == EDGE_CASE_TEXTS[0]


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([(8, 1, 1), (8, 1, 1), (2, 1, 2), (2, 1, 2)])
    bins = pack_by_dot_product(
        demands, SequenceLimits(tokens=10, segments=2, loss_tokens=3)
    )
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3]]


def test_instruction_packing_respects_limits_and_preserves_tokens(spark, encode):
    rows = [
        (n, random_text(n, n % 7), random_text(5_000 + n, n % 5) or None)
        for n in range(4_500)
    ]
    rows.append((4_500, random_text(1, 400), random_text(2, 400)))
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, question string"
    )
    limits = SequenceLimits(tokens=84, segments=6, loss_tokens=53)
    chunks = pack_sequences(
        examples_df.coalesce(1), limits, prompt="question"
    ).collect()
    utilization = (
        np.array([(chunk.length, 1, chunk.loss_tokens) for chunk in chunks]) / limits
    )
    # A chunk that reaches any limit cannot share its sequence with a complete example.
    is_full = (utilization == 1).any(axis=1)
    lower_bound = is_full.sum() + utilization[~is_full].sum(axis=0).max()
    assert len(sequence_lengths(chunks, limits)) < 1.05 * lower_bound
    token_ids = defaultdict(list)
    loss_token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(token_ids[chunk.doc_id])
        token_ids[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
        loss_token_counts[chunk.doc_id] += chunk.loss_tokens
    for doc_id, text, question in rows:
        assert token_ids[doc_id] == [*encode(question), *encode(text), EOS_TOKEN_ID]
        assert loss_token_counts[doc_id] == len(encode(text)) + 1
    assert {chunk.doc_id for chunk in chunks if chunk.start} == {4_500}


def test_every_row_is_packed(spark, encode):
    rows = [(1, random_text(1, 50_000)), *edge_case_rows("some words")]
    chunks = pack_sequences(make_documents_df(spark, rows)).collect()
    sequence_lengths(chunks, SequenceLimits())
    doc_token_counts = [
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if not chunk.start
    ]
    expected = [(doc_id, len(encode(text)) + 1) for doc_id, text in rows]
    assert sorted(doc_token_counts, key=str) == sorted(expected, key=str)
    assert sum(chunk.length for chunk in chunks) == sum(count for _, count in expected)
    assert pack_sequences(make_documents_df(spark, [])).collect() == []


def test_query_packs_with_minimal_padding(spark, sample, encode):
    rows = read_rows(sample, "documents", "doc_id", "text")
    token_ids = {
        doc_id: np.array([*encode(text), EOS_TOKEN_ID], "<u4") for doc_id, text in rows
    }
    chunks = packed_sequences(spark, sample).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert np.mean(sequence_lengths(chunks, SequenceLimits())) > 0.99 * 4096
