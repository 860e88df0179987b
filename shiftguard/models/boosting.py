"""Second-order gradient boosting with logistic loss, using one pass over the data per round.

A tree needs one histogram aggregation per level, which usually means one Spark job per level. Here consecutive trees
are pipelined instead: every pass starts a new tree, adds a level to each in-progress tree, and so completes the oldest.
A tree's last splits and its leaf values come from the residuals of all earlier trees, as in standard boosting. Only its
upper splits use residuals that are a few rounds stale, which makes little difference at small learning rates.

Split gains and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System", 2016.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from shiftguard.models.boosted import Trees
from shiftguard.models.histograms import (
    FIXED_POINT_UNIT,
    HistogramResult,
    BoostingDataset,
    HistogramAggregator,
    HistogramRequest,
)
from shiftguard.models.split_grid import NO_SPLIT

MAX_DEPTH = 10

_MIN_GAIN = 1e-6
_PASSES_PER_CHECKPOINT = 16
# Leaf values are rounded to multiples of this, so the log-odds don't depend on summation order.
_VALUE_UNIT = 2.0**-30


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters.

    ``leaf_weight`` is the minimum Hessian sum in each child of a split; initially, a node's Hessian sum is a quarter of
    its total row weight. ``row_share`` and ``term_share`` are the row and feature subsampling rates per tree. ``l2`` is
    the L2 penalty on leaf values.
    """

    trees: int = 100
    rate: float = 0.1
    depth: int = 4
    leaf_weight: float = 3.0
    row_share: float = 0.9
    term_share: float = 0.9
    l2: float = 1.0

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= MAX_DEPTH or self.l2 <= 0:
            raise ValueError(
                f"Boosting needs at least one tree, a depth from 1 to {MAX_DEPTH} and a positive l2"
            )


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest loss, stopping early after ``patience`` rounds without improvement."""
    best = 0
    for index, loss in enumerate(losses):
        if loss < losses[best]:
            best = index
        elif index - best >= patience:
            break
    return best + 1


class BoostingTrainer:
    """Training state of one boosted model. Pass p adds level l to tree p - l.

    Training can resume from the trees of an earlier fit in ``start``: given the same data, settings and seed, the
    result is identical to an uninterrupted fit. If ``patience`` is set, training stops early once that many consecutive
    new trees fail to improve the validation loss. ``losses`` records that loss after each new tree.
    """

    def __init__(
        self,
        examples: BoostingDataset,
        settings: TreeSettings,
        seed: int,
        start: Trees | None = None,
        patience: int | None = None,
    ) -> None:
        start = (
            Trees.blank(0, settings.depth) if start is None else start[: settings.trees]
        )
        if start.depth != settings.depth:
            raise ValueError(
                f"Trees of depth {start.depth} can't be continued with depth {settings.depth}"
            )
        self.examples = examples
        self.settings = settings
        self.seed = seed
        self.patience = patience
        self.losses: list[float] = []
        self._all = start + Trees.blank(settings.trees - len(start), settings.depth)
        self._n_given = self._pass = len(start)
        self._n_stored = 0
        self._stopped = False

    @property
    def _n_applied(self) -> int:
        """The number of trees applied when computing this pass's residuals."""
        return max(self._pass - self.settings.depth + 1, 0)

    @property
    def _open(self) -> range:
        return range(
            max(self._n_applied, self._n_given),
            min(self._pass + 1, self.settings.trees),
        )

    @property
    def trees(self) -> Trees:
        """The completed trees."""
        return self._all[: self._open.start]

    @property
    def best_round(self) -> int:
        """The tree count with the lowest validation loss, or the completed count if early stopping is disabled."""
        return (
            self._n_given + best_round(self.losses, self.patience)
            if self.losses
            else len(self.trees)
        )

    @property
    def is_done(self) -> bool:
        """Whether training has finished."""
        if self._stopped:
            return True
        if self.patience is None:
            return len(self.trees) == self.settings.trees
        n_evaluated = self._n_given + len(self.losses)
        return (
            n_evaluated == self.settings.trees
            or n_evaluated - self.best_round >= self.patience
        )

    def stop(self) -> None:
        """Stop training and keep the completed trees."""
        self._stopped = True

    def _draws(self, tree: int) -> tuple[np.uint64, np.ndarray]:
        """Return the odd multiplier used to sample a tree's rows, and the tree's feature subset."""
        rng = np.random.default_rng([self.seed % 2**64, tree])
        n_features = self.examples.grid.n_terms
        multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        return (
            multiplier,
            rng.permutation(n_features)[
                : max(int(self.settings.term_share * n_features), 1)
            ],
        )

    def request(self) -> HistogramRequest:
        """Build the histogram request for the next pass."""
        active = [
            (
                self._all.splits[tree, : 2 ** (self._pass - tree) - 1],
                self._draws(tree)[0],
            )
            for tree in self._open
        ]
        return HistogramRequest(
            self._all[self._n_stored : self._n_applied], active, self.settings.row_share
        )

    def mark_stored(self) -> None:
        """Record that the checkpointed log-odds now include the new trees of the current :meth:`request`."""
        self._n_stored = self._n_applied

    def advance(self, result: HistogramResult) -> None:
        """Add a level to each in-progress tree using the result of the current :meth:`request`."""
        if self.patience is not None and self._n_applied > self._n_given:
            self.losses.append(result.watched_loss)
            if self.is_done:
                return
        for tree, histogram in zip(self._open, result.histograms, strict=True):
            self._add_level(tree, histogram)
        self._pass += 1

    def _add_level(self, tree: int, histogram: np.ndarray) -> None:
        grid = self.examples.grid
        settings = self.settings
        n_nodes = histogram.shape[1]
        cumulative = np.cumulative_sum(histogram, axis=2, include_initial=True)
        right = cumulative[..., grid.last_to_the_right + 1] - cumulative[..., :-1]
        gradients, hessians = (
            np.stack((right[..., [NO_SPLIT]] - right, right), axis=3) * FIXED_POINT_UNIT
        )
        split_scores = (gradients**2 / (hessians + settings.l2)).sum(axis=2) / 2
        gains = split_scores - split_scores[:, [NO_SPLIT]]
        meets_min_weight = hessians.min(axis=2) >= max(
            settings.leaf_weight, FIXED_POINT_UNIT
        )
        gains = np.where(
            np.isin(grid.terms, self._draws(tree)[1])
            & meets_min_weight
            & (gains > _MIN_GAIN),
            gains,
            0.0,
        )

        best_splits = (np.arange(n_nodes), gains.argmax(axis=1))
        level = slice(n_nodes - 1, 2 * n_nodes - 1)
        self._all.splits[tree, level], self._all.gains[tree, level] = (
            best_splits[1],
            gains[best_splits],
        )
        if 2 * n_nodes == 2**settings.depth:
            leaf_values = (
                -settings.rate
                * gradients[best_splits]
                / (hessians[best_splits] + settings.l2)
            )
            self._all.values[tree] = (
                np.rint(leaf_values.ravel() / _VALUE_UNIT) * _VALUE_UNIT
            )
            self._all.weights[tree] = hessians[best_splits].ravel()


def train_models(
    trainers: Sequence[BoostingTrainer], after_pass: Callable[[], None] = lambda: None
) -> None:
    """Train models on the same or different datasets, using only as many passes as the longest-running one needs.

    The ``after_pass`` callback may stop individual trainers, which are then excluded from later passes.
    """
    active = dict(enumerate(trainer for trainer in trainers if not trainer.is_done))
    if not active:
        return
    aggregator = HistogramAggregator([trainer.examples for trainer in active.values()])
    for pass_number in count(1):
        for model, result in aggregator.ask(
            {model: trainer.request() for model, trainer in active.items()}
        ).items():
            active[model].advance(result)
        after_pass()
        active = {
            model: trainer for model, trainer in active.items() if not trainer.is_done
        }
        if not active:
            return
        if pass_number % _PASSES_PER_CHECKPOINT == 0:
            aggregator.store(
                {model: trainer.request() for model, trainer in active.items()}
            )
            for trainer in active.values():
                trainer.mark_stored()
