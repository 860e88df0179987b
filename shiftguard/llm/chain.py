"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

``factors`` holds the concatenated items of chains with the given ``lengths``, and ``transitions[a, b]`` is the score
of label b following label a. The message at an item includes that item's own factor. Backward messages are computed
as the forward messages of the reversed chains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from shiftguard.llm.arrays import lengths_to_offsets, concat_ranges

_MIN_FACTOR = 1e-10
_SEGMENT_ITEMS = 1024
_ROUNDING_TOLERANCE = 8 * np.finfo(np.float32).eps


def scores_to_factors(scores: np.ndarray) -> np.ndarray:
    """Convert per-item label scores to factors in (0, 1]."""
    return np.maximum(
        np.exp(scores - scores.max(axis=1, keepdims=True)), _MIN_FACTOR
    ).astype(np.float32)


def _transition_factors(transitions: np.ndarray) -> np.ndarray:
    return np.exp(transitions - transitions.max()).astype(np.float32)


def _sweep(
    factors: np.ndarray, lengths: np.ndarray, edge_factors: np.ndarray
) -> np.ndarray:
    """Compute forward messages in time-major order, longest chain first, so each step is vectorized across chains."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths))
    packed_idx = step_offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
    item_idx = np.empty_like(packed_idx)
    item_idx[packed_idx] = np.arange(len(packed_idx))
    messages = factors.take(item_idx, axis=0)
    ones = np.ones_like(edge_factors)
    for prev_offset, offset, batch_size in zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
    ):
        message = messages[offset : offset + batch_size]
        message *= messages[prev_offset : prev_offset + batch_size].dot(edge_factors)
        message /= message.dot(ones)
    return messages.take(packed_idx, axis=0)


def _forward_messages(
    factors: np.ndarray, lengths: np.ndarray, edge_factors: np.ndarray
) -> np.ndarray:
    """Compute forward messages in a number of steps that doesn't grow with the longest chain.

    Chains are split into segments, which are processed as one batch. A segment is recomputed until its incoming
    message converges to within rounding error. The influence of earlier items decays quickly, so one recomputation
    is usually enough.
    """
    positions = concat_ranges(0, lengths)
    starts = np.flatnonzero(positions % _SEGMENT_ITEMS == 0)
    sizes = np.diff(starts, append=len(positions))
    has_predecessor = np.append(positions[starts] > 0, False)
    messages = _sweep(factors, sizes, edge_factors)
    stale = np.flatnonzero(has_predecessor)
    while len(stale):
        item_idx = concat_ranges(starts[stale], sizes[stale])
        last_idx = starts[stale] + sizes[stale] - 1
        segment_factors = factors[item_idx]
        prev_outgoing = messages[last_idx]
        segment_factors[lengths_to_offsets(sizes[stale])[:-1]] *= messages[
            starts[stale] - 1
        ].dot(edge_factors)
        messages[item_idx] = _sweep(segment_factors, sizes[stale], edge_factors)
        successors = (
            stale[
                ~np.isclose(
                    messages[last_idx], prev_outgoing, _ROUNDING_TOLERANCE, 0
                ).all(axis=1)
            ]
            + 1
        )
        stale = successors[has_predecessor[successors]]
    return messages


def _forward_backward(
    factors: np.ndarray, lengths: np.ndarray, edge_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward_messages(factors[::-1], lengths[::-1], edge_factors.T)[::-1]
    return _forward_messages(factors, lengths, edge_factors), np.ascontiguousarray(
        backward
    )


def _combine_messages(
    factors: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    joint = forward / factors * backward
    return joint / joint.dot(np.ones(joint.shape[1], np.float32))[:, None]


def compute_beliefs(
    factors: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each item's marginal label probabilities."""
    return _combine_messages(
        factors, *_forward_backward(factors, lengths, _transition_factors(transitions))
    )


def compute_marginals(
    factors: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the result of :func:`compute_beliefs` and the expected transition counts summed over all chains."""
    edge_factors = _transition_factors(transitions)
    ones = np.ones(len(transitions), np.float32)
    forward, backward = _forward_backward(factors, lengths, edge_factors)
    weights = 1 / (forward[:-1].dot(edge_factors) * backward[1:]).dot(ones)
    weights[concat_ranges(0, lengths)[1:] == 0] = 0
    return _combine_messages(factors, forward, backward), edge_factors * (
        forward[:-1] * weights[:, None]
    ).T.dot(backward[1:])


def _forward_chunk(
    factors: np.ndarray, incoming: np.ndarray, edge_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward messages for one chunk of a chain, and the incoming message for the next chunk."""
    if not len(factors):
        return factors, incoming
    messages = _forward_messages(
        np.vstack((factors[0] * incoming, factors[1:])),
        np.array([len(factors)]),
        edge_factors,
    )
    return messages, messages[-1].dot(edge_factors) / messages[-1].sum()


def iter_chunked_beliefs(
    get_factors: Callable[[int], np.ndarray], n_chunks: int, transitions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the result of :func:`compute_beliefs` chunk by chunk, for a chain too long to fit in memory.

    An initial pass reads the chunks from last to second, keeping only the backward message at each boundary.
    """
    edge_factors = _transition_factors(transitions)
    forward_incoming = np.ones(len(transitions), np.float32)
    backward_checkpoints = [forward_incoming]
    for chunk_idx in range(n_chunks - 1, 0, -1):
        backward_checkpoints.append(
            _forward_chunk(
                get_factors(chunk_idx)[::-1], backward_checkpoints[-1], edge_factors.T
            )[1]
        )
    for factors in map(get_factors, range(n_chunks)):
        forward, forward_incoming = _forward_chunk(
            factors, forward_incoming, edge_factors
        )
        backward, _ = _forward_chunk(
            factors[::-1], backward_checkpoints.pop(), edge_factors.T
        )
        yield _combine_messages(factors, forward, backward[::-1])
