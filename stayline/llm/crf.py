"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np

from stayline.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    `emissions` has one row of scores per label and one column per position in the concatenated
    sequences, whose sizes are given by `lengths`. `transitions[a, b]` is the score of b following
    a. All sequences are processed as one batch, sorted longest first, so the number of loop
    iterations is bounded by the longest sequence.
    """
    starts = counts_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
    packed_order = starts[concat_ranges(0, batch_sizes)] + counts_to_run_ids(
        batch_sizes
    )
    # Each time step holds the previous and current column slices of the sequences still active.
    offsets = counts_to_offsets(batch_sizes).tolist()
    widths = batch_sizes.tolist()
    steps = [
        (slice(prev, prev + width), slice(curr, curr + width))
        for prev, curr, width in zip(offsets, offsets[1:], widths[1:])
    ]
    potentials = np.exp(
        (emissions - emissions.max(axis=0)).take(packed_order, axis=1), dtype=float
    )
    exp_transitions = np.exp(transitions)

    forward = potentials.copy()
    for prev, curr in steps:
        forward_message = exp_transitions.T @ forward[:, prev]
        forward[:, curr] *= forward_message / forward_message.sum(axis=0)

    backward = np.ones_like(potentials)
    pair_weights = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = potentials[:, curr] * backward[:, curr]
        backward_message = exp_transitions @ weighted_backward
        normalizer = (forward[:, prev] * backward_message).sum(axis=0)
        pair_weights += (forward[:, prev] / normalizer) @ weighted_backward.T
        backward[:, prev] = backward_message / normalizer

    joint = forward * backward
    marginals = np.empty_like(joint)
    marginals[:, packed_order] = joint / joint.sum(axis=0)
    return marginals, pair_weights * exp_transitions
