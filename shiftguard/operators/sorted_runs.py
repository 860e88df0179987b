"""Compute exact ranks within a few large groups without creating a Spark row per value.

Each task sorts a chunk of a group into a *run* and range-partitions it on shared bounds. Each segment is shuffled as
one row, along with the number of values below and above it in its run. The task that merges a range's segments can
therefore rank every value in it exactly. The bounds don't affect the ranks; well-chosen bounds avoid partition skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np

RUN_SCHEMA = "gaps binary, counts binary, n_below bigint, n_above bigint"


def _pack_int64(values: np.ndarray) -> bytes:
    """Serialize 64-bit integers byte-transposed, so that Spark can compress away their leading zeros."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_int64(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.flatten().view(np.int64)


class SortedRun(NamedTuple):
    """Distinct ascending ``values``, their ``counts``, and the number of observations below and above the run."""

    values: np.ndarray
    counts: np.ndarray
    n_below: int = 0
    n_above: int = 0

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> SortedRun:
        """Build a run from the doubles in ``values`` and their frequencies in ``counts``."""
        # Adding zero normalizes -0.0 to 0.0.
        values = values[counts > 0] + 0.0
        counts = counts[counts > 0]
        if (counts == 1).all():
            return cls(*np.unique(values, return_counts=True))
        unique_values, inverse_indices = np.unique(values, return_inverse=True)
        total_counts = np.zeros(len(unique_values), np.int64)
        np.add.at(total_counts, inverse_indices, counts)
        return cls(unique_values, total_counts)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> SortedRun:
        """Deserialize a run from the output of :meth:`record`."""
        values = _unpack_int64(record["gaps"]).cumsum().view(float)
        return cls(
            values,
            _unpack_int64(record["counts"]),
            record["n_below"],
            record["n_above"],
        )

    @classmethod
    def merged(cls, records: Sequence[Mapping[str, Any]]) -> SortedRun:
        """Merge all of a group's serialized segments for one range into a single run."""
        values, counts, below, above = zip(*map(cls.from_record, records))
        return cls.of(np.concatenate(values), np.concatenate(counts))._replace(
            n_below=sum(below), n_above=sum(above)
        )

    def record(self) -> dict[str, Any]:
        """Serialize to :data:`RUN_SCHEMA`. Values are delta-encoded, as adjacent doubles differ only in low bits."""
        deltas = _pack_int64(np.diff(self.values.view(np.int64), prepend=0))
        return {
            "gaps": deltas,
            "counts": _pack_int64(self.counts),
            "n_below": self.n_below,
            "n_above": self.n_above,
        }

    def ranks(self) -> np.ndarray:
        """Return the number of observations below each value, followed by the cumulative count at the run's end."""
        return self.n_below + np.cumulative_sum(self.counts, include_initial=True)

    def count_from(self, thresholds: np.ndarray, inclusive: bool = True) -> np.ndarray:
        """Count observations >= each threshold (> if not ``inclusive``). Thresholds must be in the run's range."""
        ranks = self.ranks()
        return (
            self.n_above
            + ranks[-1]
            - ranks[
                np.searchsorted(
                    self.values, thresholds, "left" if inclusive else "right"
                )
            ]
        )

    def pieces(self, bounds: Sequence[float]) -> list[SortedRun]:
        """Split the run at the ascending ``bounds``. Empty segments still carry ``n_below`` and ``n_above``."""
        ranks = self.ranks()
        offsets = [0, *np.searchsorted(self.values, bounds), len(self.values)]
        total_count = ranks[-1] + self.n_above
        return [
            SortedRun(
                self.values[start:end],
                self.counts[start:end],
                int(ranks[start]),
                int(total_count - ranks[end]),
            )
            for start, end in pairwise(offsets)
        ]
