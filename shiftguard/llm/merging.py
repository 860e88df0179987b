"""Apply byte-pair encoding (BPE) merges using a priority queue backed by a hierarchical bitmap.

The tokens of all pre-tokens form one linked list. Each merge rank has a bucket with the positions of its pairs, and
the lowest non-empty bucket is merged in one step. The running time is therefore near-linear in the number of bytes,
whether the input is many short pre-tokens or a single very long one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shiftguard.llm.arrays import find_equal_runs, lengths_to_segment_ids

NO_RANK = np.iinfo(np.int32).max

_BOUNDARY, _ABSORBED = -1, -2


class RankQueue:
    """A bucket queue of positions, keyed by merge rank.

    Each bit in a 256-bit leaf marks a non-empty bucket, and each bit in the root marks a non-zero leaf, so two
    find-first-set operations give the next rank.
    """

    def __init__(self, n_ranks: int) -> None:
        self.root = 0
        self.leaves = [0] * (n_ranks // 256 + 1)
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with :data:`NO_RANK`."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts, lengths = find_equal_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start : start + length])
            elif rank != NO_RANK:
                self.buckets[rank] = [positions[start : start + length]]
                self.leaves[rank >> 8] |= 1 << (rank & 255)
                self.root |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        root_bit = self.root & -self.root
        leaf_idx = root_bit.bit_length() - 1
        leaf_bit = self.leaves[leaf_idx] & -self.leaves[leaf_idx]
        self.leaves[leaf_idx] ^= leaf_bit
        if not self.leaves[leaf_idx]:
            self.root ^= root_bit
        rank = (leaf_idx << 8) + leaf_bit.bit_length() - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class BytePairMerger:
    """Applies ``merges`` (left id, right id, rank, merged id) to bytes, using ``byte_ids`` as their initial token ids."""

    def __init__(
        self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int, int]]
    ) -> None:
        left_ids, right_ids, ranks, merged_ids = (
            np.array(sorted(merges), np.int64).reshape(-1, 4).T
        )
        self._byte_ids = np.array(byte_ids, np.int64)
        self._pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, NO_RANK).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged_ids

    def _rank_of(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray | int
    ) -> np.ndarray:
        pair_keys = left_ids << 32 | right_ids
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], NO_RANK
        )

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens concatenated in ``data``, and return the token ids and the token count per pre-token.

        This is equivalent to repeatedly merging each pre-token's lowest-ranked pair, taking the leftmost on ties.
        """
        tokens = np.full(len(data) + len(lengths) + 1, _BOUNDARY)
        tokens[np.arange(len(data)) + lengths_to_segment_ids(lengths) + 1] = (
            self._byte_ids[data]
        )
        prev_pos = np.arange(-1, len(tokens) - 1)
        next_pos = np.arange(1, len(tokens) + 1)
        pair_ranks = self._rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(len(self._merged))
        queue.push(pair_ranks, prev_pos + 1)
        while queue.root:
            rank, queued = queue.pop()
            # Drop stale entries whose pair has changed since it was queued.
            starts = queued = np.sort(queued[pair_ranks[queued] == rank])
            if not len(starts):
                continue
            if (overlapping := next_pos[starts[:-1]] == starts[1:]).any():
                indices = np.arange(len(starts))
                starts = starts[
                    (
                        indices
                        - np.maximum.accumulate(indices * np.append(True, ~overlapping))
                    )
                    % 2
                    == 0
                ]

            merged_id = self._merged[rank]
            left_pos = prev_pos[starts]
            ends = next_pos[next_pos[starts]]
            left_tokens = tokens[left_pos]
            after_merge = np.flatnonzero(ends[:-1] == starts[1:]) + 1
            left_pos[after_merge], left_tokens[after_merge] = (
                starts[after_merge - 1],
                merged_id,
            )
            new_ranks = np.array(
                (
                    self._rank_of(left_tokens, merged_id),
                    self._rank_of(merged_id, tokens[ends]),
                )
            )
            if new_ranks.min() < rank:
                # A merge created a lower-ranked pair that must be merged first, so requeue the rest of the bucket.
                n_merges = int(np.argmax(new_ranks.min(axis=0) < rank)) + 1
                starts = starts[:n_merges]
                left_pos = left_pos[:n_merges]
                ends = ends[:n_merges]
                new_ranks = new_ranks[:, :n_merges]
                queue.push(pair_ranks[queued], queued)

            removed_pos = next_pos[starts]
            tokens[starts], tokens[removed_pos], pair_ranks[removed_pos] = (
                merged_id,
                _ABSORBED,
                NO_RANK,
            )
            next_pos[starts], prev_pos[ends] = ends, starts
            pair_ranks[starts], pair_ranks[left_pos] = new_ranks[1], new_ranks[0]
            queue.push(new_ranks.ravel(), np.concatenate((left_pos, starts)))
        remaining = tokens[tokens != _ABSORBED]
        return (
            remaining[remaining != _BOUNDARY],
            np.diff(np.flatnonzero(remaining == _BOUNDARY)) - 1,
        )
