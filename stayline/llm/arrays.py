"""Vectorized NumPy helpers shared by operators that process batches of rows."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine existing `hashes` with `values` into new order-dependent hashes."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. `data` needs eight bytes of padding after the last one."""
    blocks = sliding_uint64_view(data)
    heads = blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    long_ids = np.flatnonzero(lengths > 8)
    if len(long_ids):
        tail_counts = (lengths[long_ids] - 1) >> 3
        span_ids = np.repeat(long_ids, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        block_sizes = np.minimum(lengths[span_ids] - offsets, 8)
        tails = combine_hashes(
            mix64(blocks[starts[span_ids] + offsets] & _BYTE_PREFIX_MASKS[block_sizes]),
            offsets,
        )
        hashes[long_ids] = combine_hashes(
            hashes[long_ids],
            np.add.reduceat(tails, counts_to_offsets(tail_counts)[:-1]),
        )
    return hashes


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray | list[int]) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of `starts` and `counts`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(row_sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each under `target_size` excluding its last row."""
    bounds = find_run_boundaries(
        counts_to_offsets(row_sizes)[:-1] // target_size
    ).tolist()
    return map(slice, bounds, bounds[1:])
