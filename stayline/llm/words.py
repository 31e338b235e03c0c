"""Vectorized tokenization of UTF-8 text batches, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.arrays import (
    counts_to_offsets,
    hash_spans,
    counts_to_run_ids,
    slices_by_size,
)

# Approximate text size processed at a time, which bounds task memory and fits the CPU cache.
CHUNK_BYTES = 256 * 1024

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def alphabet(separators: Iterable[int], lower: bool = True) -> bytes:
    """Build a byte translation table that maps separators to spaces and, by default, A-Z to a-z."""
    separators = set(separators)
    table = bytes(ord(" ") if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `CHUNK_BYTES` each across the given text or binary columns."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    return slices_by_size(row_sizes, CHUNK_BYTES)


class WordSpans:
    """The words of a batch of texts, stored in order as spans of a single buffer, `data`.

    Text i starts at byte offset `origins[i]` and contains words `bounds[i]` up to `bounds[i + 1]`.
    Every word has a space on both sides.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.lengths = self.ends - self.starts
        self.origins = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_run_ids(self.counts)

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]


def tokenize_words(texts: list[bytes]) -> WordSpans:
    """Tokenize texts into lowercase runs of Unicode letters and combining marks."""
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in texts], pa.large_string()
    )
    normalized = pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\x00-\x7f]+", " ")
    return WordSpans(
        to_utf8_bytes(normalized),
        alphabet(set(range(128)) - set(ascii_letters.encode())),
    )
