"""Build a suffix array and its longest common prefix (LCP) array in external memory.

This is induced sorting (Nong, Zhang and Chan, 2009) driven by priority queues (Bingmann, Fischer and Osipov,
2013). A suffix is *S-type* if it is smaller than the suffix after it, and *L-type* otherwise; an *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Given the order of the LMS suffixes, one ascending sweep
over a queue sorts all L-type suffixes, because each popped suffix pushes its predecessor in the text. A descending
sweep then does the same for the S-type suffixes. The LMS suffixes are sorted recursively, on a text at most half as
long.

Each queued tuple packs a position and the LCP of its suffix with the previous suffix in the sweep. LCP values are
induced along with the order, and each recursion level returns its values to the level above. Queues spill to disk,
large arrays are memory-mapped, and every step works on blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, pairwise

import numpy as np

from shiftguard.llm.arrays import find_equal_runs
from shiftguard.llm.spill import BucketQueue, Workspace

MAX_LCP = 255
_SHIFT = 8
_PADDING = 8
_BANDS_PER_LEVEL = 48


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive ranges using a sparse table."""
    levels = np.frexp(highs - lows + 1.0)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + lows),
        table.take(row_offsets + highs + 1 - (1 << levels)),
    )


class _LcpInducer:
    """Induces LCP values, capped at ``max_lcp`` symbols, during one sweep.

    Two suffixes pushed consecutively to a bucket share their first symbol, so their LCP is one more than that of the
    suffixes that induced them, which is the minimum LCP of the tuples swept in between.
    """

    def __init__(self, n_codes: int, max_lcp: int, workspace: Workspace) -> None:
        self._limit, self._clock = max_lcp, 0
        self._last_push = workspace.zeros(n_codes, np.int64)
        # For each length starting at 1, the most recent sweep position at which a tuple had a smaller LCP.
        self._last_shorter = np.zeros(max_lcp, np.int64)

    def induce(
        self, lcp: np.ndarray, source_idx: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by a block's tuples at ``source_idx``, which is sorted by target ``codes``."""
        starts, lengths = find_equal_runs(codes)
        range_starts = np.append(0, source_idx + 1)[:-1]
        range_starts[starts] = 0
        min_lcp = _range_minima(lcp, range_starts, source_idx)
        carried_min = np.searchsorted(
            self._last_shorter, self._last_push[codes[starts]], "right"
        )
        min_lcp[starts] = np.minimum(min_lcp[starts], carried_min)

        self._last_push[codes[starts]] = (
            self._clock + source_idx[starts + lengths - 1] + 1
        )
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        last_shorter = np.searchsorted(
            suffix_min, np.arange(self._limit, dtype="u1"), "right"
        )
        self._last_shorter = np.where(
            last_shorter > 0, self._clock + last_shorter, self._last_shorter
        )
        self._clock += len(lcp)
        return np.minimum(min_lcp, self._limit - 1) + 1


class _RecursionLevel:
    """The text at one recursion level: ``symbols`` followed by padding.

    A position's *code* is 2 (symbol + 1), plus 1 if its suffix is S-type, so codes follow the suffix bucket order.
    The empty suffix has code 1. Queues partition codes into ranges called *bands*, which start at the ascending
    ``bounds``. A band is either a single code, or small enough to be sorted in memory.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, workspace: Workspace
    ) -> None:
        self.symbols = symbols
        self.bounds = bounds.tolist()
        self.workspace = workspace
        self.size = len(symbols) - _PADDING
        self.band_of = workspace.zeros(self.bounds[-1], np.min_scalar_type(len(bounds)))
        for band, (low, high) in enumerate(pairwise(self.bounds)):
            self.band_of[low:high] = band
        self.codes = workspace.zeros(self.size + 1, np.min_scalar_type(self.bounds[-1]))
        self.codes[self.size] = 1
        for part in reversed(workspace.slices(self.size)):
            next_code = self.codes[part.stop]
            base_codes = np.append(
                2 * symbols[part].astype(self.codes.dtype) + 2,
                next_code - next_code % 2,
            )
            run_ends = np.flatnonzero(base_codes[:-1] != base_codes[1:])
            is_s_type = np.append(
                base_codes[run_ends] < base_codes[run_ends + 1], bool(next_code % 2)
            )
            self.codes[part] = base_codes[:-1] + np.repeat(
                is_s_type, np.diff(run_ends, prepend=-1, append=len(base_codes) - 2)
            )

    def common(
        self, first: np.ndarray, second: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of the suffixes at ``first`` and ``second``, capped at ``max_lcp`` symbols."""
        itemsize = self.symbols.itemsize
        words = np.ndarray(self.size + 1, "<u8", self.symbols, strides=(itemsize,))
        lcp = np.minimum(max_lcp, self.size - np.maximum(first, second))
        active, offset = np.flatnonzero(lcp), 0
        while len(active):
            xor = words[first[active] + offset] ^ words[second[active] + offset]
            mismatches = np.flatnonzero(xor)
            bits = xor[mismatches]
            finished = active[mismatches]
            n_matching = np.bitwise_count((bits & -bits) - np.uint64(1)).astype(
                np.int64
            ) // (8 * itemsize)
            lcp[finished] = np.minimum(lcp[finished], offset + n_matching)
            offset += 8 // itemsize
            active = active.compress(lcp[active] > offset)
        return lcp

    def _order_band(
        self, queued: np.ndarray, band: int, descending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a band's queued tuples, and all suffixes they induce within it, into one :meth:`_pop_band` block.

        An induced suffix is ranked by its code and then by the rank of the suffix that induced it. Prefix doubling
        resolves long chains.
        """
        low, high = self.bounds[band : band + 2]
        frontiers = [queued >> _SHIFT]
        frontier_parents = [np.arange(len(queued))]
        n_visited = 0
        while len(frontier := frontiers[-1]):
            prev_codes = self.codes[frontier - 1]
            in_band = np.flatnonzero(
                (prev_codes >= low)
                & (prev_codes < high)
                & (prev_codes & 1 == descending)
                & (frontier > 0)
            )
            frontiers.append(frontier[in_band] - 1)
            frontier_parents.append(n_visited + in_band)
            n_visited += len(frontier)
        positions = np.concatenate(frontiers)
        parents = np.concatenate(frontier_parents)
        induced = slice(len(queued), None)
        codes = self.codes[positions].astype(np.int64)
        buckets = (high - codes if descending else codes - low) << 32
        keys = buckets + np.minimum(np.arange(n_visited), len(queued))
        n_distinct = 0
        while n_distinct < n_visited - len(queued):
            induced_keys = keys[induced]
            parent_keys = keys[parents[induced]]
            order = np.lexsort((parent_keys, induced_keys))
            starts, lengths = find_equal_runs(induced_keys[order], parent_keys[order])
            keys[len(queued) + order] = (
                buckets[induced][order] + len(queued) + np.repeat(starts, lengths)
            )
            parents[induced], n_distinct = parents[parents[induced]], len(starts)
        order = np.argsort(keys)
        missing_lcp = (order >= len(queued)) | (np.diff(codes[order], prepend=-1) != 0)
        return np.append(queued, positions[induced] << _SHIFT)[order], np.flatnonzero(
            missing_lcp
        )

    def _pop_band(
        self, queue: BucketQueue, band: int, descending: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a band's blocks in sweep order, each with the indices of the tuples whose LCP is still missing.

        The LCP is missing for the first tuple of each bucket and for tuples that never passed through the queue.
        """
        if self.bounds[band + 1] - self.bounds[band] == 1:
            yield from (
                (tuples, np.arange(int(i == 0)))
                for i, tuples in enumerate(queue.drain(band))
            )
        elif queued := list(queue.drain(band)):
            yield self._order_band(np.concatenate(queued), band, descending)

    def _sweep(
        self, seeds: Iterable[np.ndarray], descending: bool, max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Yield the tuples of ``seeds`` and of all suffixes they induce, in sorted order."""
        bands = range(len(self.bounds) - 1)
        last_position = self.size
        lcp_inducer = (
            _LcpInducer(self.bounds[-1], max_lcp, self.workspace) if max_lcp else None
        )
        with closing(BucketQueue(self.workspace)) as queue:
            for tuples in seeds:
                target_bands = self.band_of.take(self.codes[tuples >> _SHIFT])
                order = np.argsort(target_bands, kind="stable")
                queue.push(target_bands[order], tuples[order])
            for band in reversed(bands) if descending else bands:
                low, high = self.bounds[band : band + 2]
                for tuples, missing_lcp in self._pop_band(queue, band, descending):
                    prev_positions = (tuples >> _SHIFT) - 1
                    prev_codes = self.codes[prev_positions]
                    should_push = (prev_codes & 1 == descending) & (prev_positions >= 0)
                    if high - low > 1:
                        should_push &= (prev_codes < low) | (prev_codes >= high)
                    source_idx = np.flatnonzero(should_push)
                    target_bands = self.band_of.take(prev_codes[source_idx])
                    order = np.argsort(
                        prev_codes[source_idx] if lcp_inducer else target_bands,
                        kind="stable",
                    )
                    source_idx, target_bands = source_idx[order], target_bands[order]
                    induced = prev_positions[source_idx] << _SHIFT
                    if lcp_inducer:
                        neighbours = np.where(
                            missing_lcp > 0,
                            prev_positions[missing_lcp - 1] + 1,
                            last_position,
                        )
                        positions, last_position = (
                            prev_positions[missing_lcp] + 1,
                            prev_positions[-1] + 1,
                        )
                        tuples[missing_lcp] = positions << _SHIFT | self.common(
                            neighbours, positions, max_lcp
                        )
                        induced |= lcp_inducer.induce(
                            tuples.astype(np.uint8), source_idx, prev_codes[source_idx]
                        )
                    queue.push(target_bands, induced)
                    yield tuples

    def _induce(
        self, lms_tuples: Iterable[np.ndarray], max_lcp: int = 0
    ) -> Iterator[np.ndarray]:
        """Induce the tuples of all non-empty suffixes in descending order from the LMS tuples in ascending order."""
        ascending_blocks = self._sweep(lms_tuples, False, max_lcp)
        l_tuples = self.workspace.collect(
            (
                part.compress(self.codes[part >> _SHIFT] & 1 == 0)
                for part in ascending_blocks
            ),
            np.int64,
        )
        # The next sweep reads the tuples in reverse, so each one needs the LCP with its successor instead.
        for part in self.workspace.slices(len(l_tuples) - 1) if max_lcp else ():
            l_tuples[part] = (l_tuples[part] & ~MAX_LCP) | (
                l_tuples[1:][part] & MAX_LCP
            )
        return self._sweep(self.workspace.blocks(l_tuples[::-1]), True, max_lcp)

    def _valleys_by_stretch(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return tuples of the indices of all LMS positions except the last, in ascending order of LMS substring."""
        lms_idx = self.workspace.zeros(
            self.size // 2 + 1, np.min_scalar_type(-self.size)
        )
        for part in self.workspace.slices(len(lms_positions)):
            lms_idx[lms_positions[part] >> 1] = np.arange(part.start, part.stop)
        position_blocks = (
            tuples >> _SHIFT
            for tuples in self._induce(
                part << _SHIFT for part in self.workspace.blocks(lms_positions)
            )
        )
        lms_blocks = (
            part.compress(self.codes[part] & 1 > self.codes[part - 1] & 1)
            for part in position_blocks
        )
        tuples = (lms_idx[part >> 1].astype(np.int64) << _SHIFT for part in lms_blocks)
        return self.workspace.collect(tuples, np.int64)[::-1]

    def _sort_valleys(self, lms_positions: np.ndarray, max_lcp: int) -> np.ndarray:
        """Return LMS index tuples in ascending suffix order, each with its LCP with the next, counted in LMS substrings."""
        workspace = self.workspace
        order = self._valleys_by_stretch(lms_positions)
        ranks = workspace.zeros(len(order) + _PADDING, np.min_scalar_type(len(order)))
        max_rank = 0
        for part in workspace.slices(len(order) - 1):
            lms_idx = order[part.start : part.stop + 1] >> _SHIFT
            starts = lms_positions[lms_idx]
            lengths = lms_positions[lms_idx + 1] - starts + 1
            lcp = self.common(
                starts[:-1],
                starts[1:],
                np.where(lengths[:-1] == lengths[1:], lengths[1:], 0),
            )
            ranks[lms_idx[1:]] = block_ranks = max_rank + np.cumsum(lcp < lengths[1:])
            max_rank = int(block_ranks[-1])
        if max_rank + 1 >= len(order):
            return order
        step = min(workspace.block, max(len(order) // _BANDS_PER_LEVEL, 2048))
        sampled_codes = 2 * ranks[order[::step] >> _SHIFT].astype(np.int64) + 2
        frequent_codes = sampled_codes[1:][sampled_codes[1:] == sampled_codes[:-1]]
        bounds = np.unique(
            np.concatenate(
                (
                    [0, 2 * max_rank + 4],
                    sampled_codes,
                    frequent_codes + 1,
                    frequent_codes + 2,
                )
            )
        )
        # LMS positions are at least two symbols apart, so the reduced text needs only half the LCP cap.
        return workspace.collect(
            _RecursionLevel(ranks, bounds, workspace).sorted_tuples((max_lcp + 1) // 2),
            np.int64,
        )[::-1]

    def sorted_tuples(self, max_lcp: int) -> Iterator[np.ndarray]:
        """Yield the tuples of all non-empty suffixes in descending order, with LCPs capped at ``max_lcp``."""
        parts = self.workspace.slices(self.size)
        codes = self.codes
        lms_blocks = (
            np.flatnonzero(codes[1:][part] & 1 > codes[part] & 1) + part.start + 1
            for part in parts
        )
        lms_positions = self.workspace.collect(lms_blocks, np.int64)
        order = self._sort_valleys(lms_positions, max_lcp)

        def iter_seeds() -> Iterator[np.ndarray]:
            tuples = np.array([(len(lms_positions) - 1) << _SHIFT])
            yield lms_positions[-1:] << _SHIFT
            for block in self.workspace.blocks(order):
                tuples = np.append(tuples[-1], block)
                lms_idx = tuples >> _SHIFT
                reduced_lcp = tuples[:-1] & MAX_LCP
                previous = lms_positions[lms_idx[:-1]]
                current = lms_positions[lms_idx[1:]]
                known_lcp = np.minimum(
                    lms_positions[lms_idx[:-1] + reduced_lcp] - previous, max_lcp
                )
                yield current << _SHIFT | (
                    known_lcp
                    + self.common(
                        previous + known_lcp, current + known_lcp, max_lcp - known_lcp
                    )
                )

        return self._induce(iter_seeds(), max_lcp)


def store_text(chunks: Iterable[np.ndarray], workspace: Workspace) -> np.ndarray:
    """Concatenate byte arrays and append the padding that :func:`iter_suffix_array` expects."""
    return workspace.collect(chain(chunks, [np.zeros(_PADDING, np.uint8)]), np.uint8)


def iter_suffix_array(
    text: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a :func:`store_text` result in blocks, in descending suffix order.

    Each position is paired with the LCP of its suffix and the previously yielded one, capped at ``max_lcp`` bytes.
    """
    if not 1 <= max_lcp <= MAX_LCP:
        raise ValueError(f"Common prefixes can be followed for 1 to {MAX_LCP} bytes")
    if len(text) > _PADDING:
        for tuples in _RecursionLevel(
            text, np.arange(2 * 257 + 1), workspace
        ).sorted_tuples(max_lcp):
            yield tuples >> _SHIFT, tuples.astype(np.uint8)
