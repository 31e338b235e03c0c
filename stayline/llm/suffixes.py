"""Suffix array construction by grouping (GSACA; Baier, CPM 2016) and repeated substring search."""

from collections import Counter, defaultdict

import numpy as np

from stayline.llm.arrays import counts_to_offsets, counts_to_run_ids

# Suffixes are sampled at this byte interval, and each block of this size is treated as one symbol.
BLOCK_BYTES = 32


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using two linear, non-recursive phases.

    The first phase groups the suffixes by their longest Lyndon prefix. The second scans the array
    while filling it: suffixes whose prefix ends at the current suffix come next in their groups.
    """
    group, prev_smaller = _lyndon_groups(symbols)
    n_suffixes = len(group)
    suffix_array = [0] * n_suffixes
    next_slot = list(range(n_suffixes))
    is_placed = [False] * n_suffixes
    for rank in range(-1, n_suffixes):
        start = (suffix_array[rank] if rank >= 0 else n_suffixes) - 1
        while start >= 0 and not is_placed[start]:
            is_placed[start] = True
            suffix_array[next_slot[group[start]]] = start
            next_slot[group[start]] += 1
            start = prev_smaller[start]
    return np.array(suffix_array, np.intp)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and its previous smaller suffix.

    A group's id is its first index in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. Each member's prefix is appended to that
    of its previous smaller suffix, which moves into a new group just above its old one. The more
    members append to a suffix, the higher its new group ranks.
    """
    group = np.searchsorted(np.sort(symbols), symbols).tolist()
    group_sizes = [0] * len(group)
    prev_smaller = [-1] * len(group)
    members = defaultdict(list)
    for start, group_id in enumerate(group):
        members[group_id].append(start)
        group_sizes[group_id] += 1
    for group_id in reversed(range(len(group))):
        extended_suffixes = []
        for start in members.pop(group_id, ()):
            if group[start] == group_id:
                candidate = start - 1
                while candidate >= 0 and group[candidate] >= group_id:
                    candidate = prev_smaller[candidate]
                prev_smaller[start] = candidate
                if candidate >= 0:
                    extended_suffixes.append(candidate)
        for bucket in _bucket_suffixes(extended_suffixes, group):
            old_group = group[bucket[0]]
            group_sizes[old_group] -= len(bucket)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group], members[new_group] = len(bucket), bucket
            for start in bucket:
                group[start] = new_group
    return group, prev_smaller


def _bucket_suffixes(suffixes: list[int], group: list[int]) -> list[list[int]]:
    """Bucket the distinct suffixes by occurrence count and group, most frequent first."""
    if len(suffixes) < 2:
        return [suffixes] if suffixes else []
    buckets = defaultdict(list)
    for start, count in Counter(suffixes).items():
        buckets[count, group[start]].append(start)
    return [buckets[key] for key in sorted(buckets, reverse=True)]


def find_repeated_windows(
    pieces: list[bytes], pivots: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and start offset of each repeated `window`-byte substring, sorted.

    Identical windows must have the same offset from their pieces' pivots. Each piece is padded so
    that its pivot falls on a block boundary, so identical windows reach their first boundary after
    the same number of bytes. They are then adjacent among the sorted block-aligned suffixes, and
    have the same bytes before the boundary.
    """
    block_size = min(BLOCK_BYTES, window)
    lengths = np.array([len(piece) for piece in pieces])
    left_pads = -pivots % block_size
    block_counts = -(-(left_pads + lengths) // block_size)
    padded_pieces = (
        (bytes(left_pad) + piece).ljust(count * block_size, b"\0")
        for piece, left_pad, count in zip(
            pieces, left_pads.tolist(), block_counts.tolist()
        )
    )
    window_blocks = -(-window // block_size)
    blocks = np.frombuffer(
        b"".join([*padded_pieces, bytes(window_blocks * block_size)]), np.uint8
    ).reshape(-1, block_size)
    symbols = _lexicographic_ranks(blocks)

    piece_ids = counts_to_run_ids(block_counts)
    bytes_before = (
        np.arange(len(piece_ids)) - counts_to_offsets(block_counts)[piece_ids]
    ) * block_size - left_pads[piece_ids]
    bytes_after = lengths[piece_ids] - bytes_before
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[suffixes < len(piece_ids)]
    suffixes = suffixes[
        (bytes_before[suffixes] >= 0) & (bytes_after[suffixes] > window - block_size)
    ]
    lcp = _compute_lcp_array(blocks, symbols, suffixes, window_blocks)
    matches_previous = lcp > window - block_size
    matches_neighbour = matches_previous | np.roll(matches_previous, -1)
    suffixes = suffixes[matches_neighbour]
    lcp = lcp[matches_neighbour]

    left_contexts = blocks[suffixes - 1, ::-1]
    context_order = np.argsort(_lexicographic_ranks(left_contexts))
    context_lcp = _count_leading_matches(
        left_contexts[context_order], left_contexts[np.roll(context_order, 1)]
    )
    is_repeated = np.zeros(len(piece_ids) * block_size, bool)
    for shift in range(block_size):
        window_keys = np.cumsum(lcp < window - shift) << 32
        window_keys[context_order] += np.cumsum(context_lcp < shift)
        in_bounds = np.flatnonzero(
            (bytes_before[suffixes] >= shift)
            & (bytes_after[suffixes] >= window - shift)
        )
        _, key_indices, key_counts = np.unique(
            window_keys[in_bounds], return_inverse=True, return_counts=True
        )
        is_repeated[
            suffixes[in_bounds[key_counts[key_indices] > 1]] * block_size - shift
        ] = True
    block_indices, byte_offsets = np.divmod(np.flatnonzero(is_repeated), block_size)
    return piece_ids[block_indices], bytes_before[block_indices] + byte_offsets


def _lexicographic_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of bytes."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_inverse=True)[1]


def _count_leading_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])


def _compute_lcp_array(
    blocks: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, max_blocks: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the preceding suffix.

    Lengths are in bytes, and at most `max_blocks` blocks are compared.
    """
    prefixes = symbols[suffixes[:, None] + np.arange(max_blocks)]
    matched_blocks = np.minimum(
        _count_leading_matches(prefixes[1:], prefixes[:-1]), max_blocks - 1
    )
    lcp = np.zeros(len(suffixes), np.intp)
    extra_bytes = _count_leading_matches(
        blocks[suffixes[1:] + matched_blocks], blocks[suffixes[:-1] + matched_blocks]
    )
    lcp[1:] = matched_blocks * blocks.shape[1] + extra_bytes
    return lcp
