"""Shingle sets, segment signatures and exact intersection sizes for batches of texts."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    combine_hashes,
    mix64,
    counts_to_run_ids,
    concat_ranges,
    find_run_boundaries,
)
from stayline.llm.words import WHITE_SPACE, WordSpans, alphabet

# Ratio between the upper bounds of consecutive size bands.
BAND_GROWTH_FACTOR = 1.5
# Over-provision each band's segments by this factor so that skewed segments can be skipped.
SEGMENT_HEADROOM_FACTOR = 1.25

_ALPHABET = alphabet(WHITE_SPACE)
_MAX_MATRIX_CELLS = 1 << 22


class Sets(NamedTuple):
    """A batch of sets of 64-bit shingle hashes, stored as a flat array and per-set sizes."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes], shingle_words: int) -> "Sets":
        words = WordSpans(texts, _ALPHABET)
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.zeros(
            len(words.hashes) + (len(texts) + 1) * shingle_words, np.uint64
        )
        starts = words.bounds[:-1] + np.arange(len(texts)) * shingle_words
        padded[concat_ranges(starts, words.counts)] = words.hashes
        hashes = padded
        for shift in range(1, shingle_words):
            hashes = combine_hashes(hashes[:-1], padded[shift:])
        hashes = hashes[concat_ranges(starts, counts)]
        text_indices = counts_to_run_ids(counts)
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        unique_indices = find_run_boundaries(text_indices, hashes)[:-1]
        return cls(
            hashes[unique_indices],
            np.bincount(text_indices[unique_indices], minlength=len(texts)),
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Sets":
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy().view(np.uint64), sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes), self.shingles.view(np.int64)
        )

    def digests(self) -> list[np.ndarray]:
        """Return a 128-bit hash of each set as two arrays of 64-bit halves."""
        halves = self.shingles, mix64(self.shingles + GOLDEN_RATIO_64)
        prefix_sums = (
            np.concatenate([np.zeros(1, np.uint64), half.cumsum()]) for half in halves
        )
        return [
            np.diff(sums[counts_to_offsets(self.sizes)]).view(np.int64)
            for sums in prefix_sums
        ]

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Return the matrix of pairwise intersection sizes with the sets in `other`."""
        unique_shingles, shingle_ids = np.unique(
            np.concatenate([self.shingles, other.shingles]), return_inverse=True
        )
        ids_by_side = np.split(shingle_ids, [len(self.shingles)])
        is_shared = np.logical_and(
            *(np.bincount(side, minlength=len(unique_shingles)) for side in ids_by_side)
        )
        columns = np.cumsum(is_shared) - 1
        n_shared = int(is_shared.sum())
        sparse_matrices = [
            (
                counts_to_run_ids(sets.sizes)[is_shared[side]],
                columns[side[is_shared[side]]],
                len(sets.sizes),
            )
            for sets, side in zip((self, other), ids_by_side)
        ]
        intersections = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        step = _MAX_MATRIX_CELLS // max(intersections.shape)
        for start in range(0, n_shared, step):
            left, right = (
                _incidence_matrix(*side, start, min(step, n_shared - start))
                for side in sparse_matrices
            )
            intersections += (left @ right.T).astype(np.int64)
        return intersections


class SegmentSignatures(NamedTuple):
    """Subset signatures, each with its set, band and segment index."""

    sets: np.ndarray
    bands: np.ndarray
    segments: np.ndarray
    signatures: np.ndarray


class ShinglePartitioner:
    """Partitions the shingle hash space into segments for each band of set sizes.

    Two sets are compared in the band of the smaller one, so a set is assigned to every band that
    could contain a smaller match. The lowest bit of a signature flags an empty subset.
    """

    def __init__(self, similarity_pct: int) -> None:
        if not 1 <= similarity_pct <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")
        self.similarity_pct = similarity_pct
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * BAND_GROWTH_FACTOR))
        self.tops = np.array(upper_bounds)
        self.counts = (
            np.ceil(SEGMENT_HEADROOM_FACTOR * self.distance(self.tops)).astype(np.int64)
            + 1
        )

    def distance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between matching sets, given the smaller's size."""
        return sizes * (100 - self.similarity_pct) // self.similarity_pct

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each set size, the lowest band that could contain a match and its own band."""
        min_match_sizes = -(-sizes * self.similarity_pct // 100)
        return np.searchsorted(self.tops, min_match_sizes), np.searchsorted(
            self.tops, sizes
        )

    def subsets(self, sets: Sets) -> Iterator[SegmentSignatures]:
        """Yield each set's segment signatures in all its bands, then the one-deletion variants."""
        min_bands, own_bands = self.bands(sets.sizes)
        band_counts = np.where(sets.sizes > 0, own_bands - min_bands + 1, 0)
        set_indices = counts_to_run_ids(band_counts)
        bands = concat_ranges(min_bands, band_counts)
        segment_counts = self.counts[bands]
        sizes = sets.sizes[set_indices]
        shingles = sets.shingles[
            concat_ranges(counts_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        slots = (shingles >> 33).view(np.int64) * segment_counts.repeat(sizes) >> 31
        slots += counts_to_offsets(segment_counts)[:-1].repeat(sizes)
        hash_sums = np.zeros(segment_counts.sum(), np.uint64)
        np.add.at(hash_sums, slots, shingles)

        coords = (
            set_indices.repeat(segment_counts),
            bands.repeat(segment_counts),
            concat_ranges(0, segment_counts),
        )
        segment_keys = coords[1] << 40 | coords[2]
        yield SegmentSignatures(*coords, _hash_signatures(hash_sums, segment_keys))
        deletion_signatures = _hash_signatures(
            hash_sums[slots] - shingles, segment_keys[slots]
        )
        yield SegmentSignatures(
            *(values[slots] for values in coords), deletion_signatures
        )


def _hash_signatures(hash_sums: np.ndarray, segment_keys: np.ndarray) -> np.ndarray:
    return combine_hashes(hash_sums, segment_keys).view(np.int64) & -2 | (
        hash_sums == 0
    )


def _incidence_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    n_rows: int,
    start_column: int,
    n_columns: int,
) -> np.ndarray:
    matrix = np.zeros((n_rows, n_columns), np.float32)
    in_range = (columns >= start_column) & (columns < start_column + n_columns)
    matrix[rows[in_range], columns[in_range] - start_column] = 1
    return matrix
