"""Sums of the logistic loss's gradient and curvature per tree node and cell, for many models in one pass.

The rows of all training sets are binned once and stored as compact blocks. A pass takes one *request* per model to the
blocks of that model's rows and adds up the answers, so neither more settings nor more folds mean more jobs. Tasks keep
nothing between passes: a block holds each model's log-odds as of its last checkpoint, and a request brings the few
trees that were added since.

All sums are integers in a fixed unit. They don't depend on how the rows are partitioned, and so neither do the models.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shiftguard.models.boosted import Trees, sigmoid, term_matrix
from shiftguard.models.split_grid import (
    CELL_DTYPE,
    NUMERIC_CELLS,
    FeatureBundle,
    SplitGrid,
)
from shiftguard.runtime import materialize

FIXED_POINT_UNIT = 2.0**-20

_BLOCKS_SCHEMA = "examples long, watched boolean, lowest binary, cells binary, labels binary, draws binary, log_odds binary"
_HISTOGRAM_SCHEMA = "model long, sums binary"
_MIN_ROW_TREE_PAIRS_PER_TASK = 12_000
_MAX_VISITS_PER_TASK = 8_000_000
_SUMS_MERGED_AT_ONCE = 32
_ROWS_PER_SHUFFLE_CHUNK = 250_000
_BLOCK_ROWS = 50_000
# Summing by combinations of nodes and cells pays while a block has several rows for each combination.
_MIN_ROWS_PER_COMBINATION = 4


@dataclass(frozen=True, eq=False)
class BoostingDataset:
    """``size`` rows with ``terms``, ``label``, 64 random bits in ``draw`` and ``watched``.

    Watched rows only measure the loss. A negative weighs 1, and a positive ``positive_weight``, or
    ``watched_positive_weight`` if it is watched.
    """

    rows: DataFrame
    size: int
    grid: SplitGrid
    positive_weight: float
    watched_positive_weight: float = 1.0

    @property
    def weights(self) -> tuple[float, float]:
        """What a positive weighs if it is fitted, and if it is watched."""
        return self.positive_weight, self.watched_positive_weight


class HistogramRequest(NamedTuple):
    """What one model wants to know. Each open tree is its splits so far, and the odd number that draws its rows."""

    new_trees: Trees
    open_trees: Sequence[tuple[np.ndarray, np.uint64]]
    row_share: float


class HistogramResult(NamedTuple):
    """Per open tree, gradient and curvature as (2, nodes, cells) multiples of :data:`UNIT`; the watched rows' loss."""

    histograms: list[np.ndarray]
    watched_loss: float


class _RowBlock(NamedTuple):
    examples: int
    watched: bool
    cells: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    log_odds: np.ndarray

    def part(self, rows: np.ndarray | slice) -> _RowBlock:
        return _RowBlock(
            self.examples, self.watched, *(array[..., rows] for array in self[2:])
        )

    def as_batch(self, **more: int) -> pa.RecordBatch:
        """One row. Cells are counted from each input's ``lowest``, so a byte usually holds them."""
        steps = self.cells - (lowest := self.cells.min(axis=1))[:, None]
        arrays = lowest, steps.astype(np.min_scalar_type(steps.max())), *self[3:]
        values = {
            name: array.tobytes()
            for name, array in zip(("lowest", *self._fields[2:]), arrays)
        }
        return pa.RecordBatch.from_pylist(
            [{"examples": self.examples, "watched": self.watched, **values, **more}]
        )


def _concat_blocks(blocks: Sequence[_RowBlock]) -> _RowBlock:
    return _RowBlock(
        *blocks[0][:2],
        *(
            np.concatenate(arrays, axis=-1)
            for arrays in zip(*(own[2:] for own in blocks))
        ),
    )


def _rebatch_blocks(blocks: Iterable[_RowBlock], n_rows: int) -> Iterator[_RowBlock]:
    """The same rows in blocks of ``n_rows``; only the last block of each kind is shorter."""
    waiting: dict[tuple[int, bool], list[_RowBlock]] = defaultdict(list)
    for block in blocks:
        held = waiting[block[:2]]
        held.append(block)
        if (size := sum(len(own.labels) for own in held)) >= n_rows:
            whole, end = _concat_blocks(held), size - size % n_rows
            yield from (
                whole.part(slice(start, start + n_rows))
                for start in range(0, end, n_rows)
            )
            held[:] = [whole.part(slice(end, size))] if end < size else []
    yield from (_concat_blocks(held) for held in waiting.values() if held)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RowBlock]:
    for examples, watched, *arrays in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        types = (CELL_DTYPE, np.uint8, bool, np.uint64, float)
        lowest, steps, labels, draws, log_odds = map(
            np.frombuffer, (own.as_buffer() for own in arrays), types
        )
        shape = (-1, len(labels))
        width = len(steps) // (len(lowest) * len(labels))
        cells = steps.view(f"u{width}").reshape(shape) + lowest[:, None]
        yield _RowBlock(
            examples.as_py(),
            watched.as_py(),
            cells,
            labels,
            draws,
            log_odds.reshape(shape),
        )


@cache
def _sampling_threshold(row_share: float) -> np.uint64:
    """The largest 64-bit number that, as a double, is within ``row_share`` of them all."""
    last = 0
    for bit in reversed(range(64)):
        if float(last | 1 << bit) <= row_share * 2.0**64:
            last |= 1 << bit
    return np.uint64(last)


def _group_trees(n_places: Sequence[int], limit: int) -> list[list[int]]:
    """The numbers of all trees, joined as long as the combinations of their places stay within ``limit``."""
    groups: list[list[int]] = []
    for tree in sorted(range(len(n_places)), key=lambda own: -n_places[own]):
        roomy = (
            group
            for group in groups
            if math.prod(n_places[own] for own in (*group, tree)) <= limit
        )
        if (group := next(roomy, None)) is None:
            groups.append(group := [])
        group.append(tree)
    return groups


class _ModelBlockReader(NamedTuple):
    """How one model reads blocks: which are its own, where they hold its log-odds, and what their rows weigh."""

    examples: int
    place: int
    grid: SplitGrid
    positive_weights: tuple[float, float]

    def log_odds(self, block: _RowBlock, request: HistogramRequest) -> np.ndarray:
        return block.log_odds[self.place] + request.new_trees.log_odds(
            self.grid, block.cells
        )

    def histogram_sizes(self, request: HistogramRequest) -> list[int]:
        return [
            2 * (len(splits) + 1) * self.grid.n_cells
            for splits, _ in request.open_trees
        ]

    def histograms(
        self,
        block: _RowBlock,
        bundles: Callable[[int], Sequence[FeatureBundle]],
        request: HistogramRequest,
        slopes: np.ndarray,
    ) -> list[np.ndarray]:
        """Per open tree, the (nodes, cells) sums of ``slopes``.

        Adding rows up by the combination of their nodes in several trees serves all of these trees in one step.
        """
        limit = len(slopes) // _MIN_ROWS_PER_COMBINATION
        n_places = [len(splits) + 2 for splits, _ in request.open_trees]
        found = {}
        for group in _group_trees(n_places, limit // NUMERIC_CELLS):
            places = np.zeros(len(slopes), CELL_DTYPE)
            size = math.prod(n_places[tree] for tree in group)
            for tree in group:
                splits, multiplier = request.open_trees[tree]
                # The rows that a tree doesn't draw are added to a spare node ahead of the others.
                drawn = block.draws * multiplier <= _sampling_threshold(
                    request.row_share
                )
                places = (
                    places * n_places[tree]
                    + (self.grid.route(splits[None], block.cells)[0] + 1) * drawn
                )
            joint = np.empty((size, self.grid.n_cells), complex)
            for bundle in bundles(limit // size):
                sums = np.zeros(size * bundle.size, complex)
                stride = np.min_scalar_type(len(sums)).type(bundle.size)
                np.add.at(
                    sums, (places * stride + bundle.codes).astype(np.intp), slopes
                )
                bundle.spread(sums.reshape(size, -1), joint)
            for tree in group:
                joint = joint.reshape(n_places[tree], -1, self.grid.n_cells)
                found[tree], joint = joint[1:].sum(axis=1), joint.sum(axis=0)
        return [found[tree] for tree in range(len(found))]

    def sums(
        self,
        block: _RowBlock,
        bundles: Callable[[int], Sequence[FeatureBundle]],
        request: HistogramRequest,
    ) -> np.ndarray:
        """A block's part of all histograms of an answer, followed by its part of the loss."""
        log_odds = self.log_odds(block, request)
        weights = np.take(
            [
                1 / FIXED_POINT_UNIT,
                self.positive_weights[block.watched] / FIXED_POINT_UNIT,
            ],
            block.labels,
        )
        if block.watched:
            loss = np.rint(
                weights * np.logaddexp(0, np.where(block.labels, -log_odds, log_odds))
            ).sum()
            return np.append(np.zeros(sum(self.histogram_sizes(request))), loss).astype(
                np.int64
            )
        chances = sigmoid(log_odds)
        # As the two parts of a complex number, gradient and curvature reach their cell in one step.
        slopes = np.empty(len(chances), complex)
        slopes.real = np.rint(weights * (chances - block.labels))
        slopes.imag = np.ceil(weights * chances * (1 - chances))
        histograms = self.histograms(block, bundles, request, slopes)
        parts = [part.ravel() for own in histograms for part in (own.real, own.imag)]
        return np.concatenate([*parts, [0]]).astype(np.int64)

    def answer(self, request: HistogramRequest, sums: np.ndarray) -> HistogramResult:
        *histograms, loss = np.split(
            sums, np.cumsum(self.histogram_sizes(request), dtype=int)
        )
        return HistogramResult(
            [own.reshape(2, -1, self.grid.n_cells) for own in histograms],
            loss[0] * FIXED_POINT_UNIT,
        )


def _build_binned_blocks(
    examples: BoostingDataset, number: int, n_models: int, share: tuple[float, float]
) -> DataFrame:
    """Blocks with the ``task`` that each is for. Draws spread the rows over a ``share`` of the line of all tasks."""
    grid, (first, last) = examples.grid, share

    def cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RowBlock]:
        for batch in batches:
            cells = grid.cells(term_matrix(batch["terms"], grid))
            labels, draws, is_watched = (
                np.asarray(batch[name]) for name in ("label", "draw", "watched")
            )
            for watched in np.unique(is_watched).tolist():
                own = is_watched == watched
                start = np.zeros((n_models, own.sum()))
                yield _RowBlock(
                    number, watched, cells[:, own], labels[own] == 1, draws[own], start
                )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_blocks(cut_into_blocks(batches), _ROWS_PER_SHUFFLE_CHUNK):
            tasks = (first + (last - first) * (block.draws % 2**32 / 2**32)).astype(int)
            rows = np.argsort(tasks, kind="stable")
            for own in np.split(rows, np.flatnonzero(np.diff(tasks[rows])) + 1):
                yield block.part(own).as_batch(task=tasks[own[0]])

    return examples.rows.mapInArrow(deal, f"{_BLOCKS_SCHEMA}, task long")


def _coalesce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_blocks(_read_blocks(batches), _BLOCK_ROWS):
        yield block.as_batch()


def _add_up(partial: pa.Table) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = defaultdict(int)
    for model, sums in zip(partial["model"].to_pylist(), partial["sums"]):
        totals[model] += np.frombuffer(sums.as_buffer(), np.int64)
    return totals


def _histograms_to_table(totals: Mapping[int, np.ndarray]) -> pa.Table:
    sums = pa.array([own.tobytes() for own in totals.values()], pa.binary())
    return pa.table({"model": pa.array(totals.keys(), pa.int64()), "sums": sums})


class HistogramAggregator:
    """Answers the requests of several models, which are numbered like the examples that they learn from."""

    def __init__(self, examples_per_model: Sequence[BoostingDataset]) -> None:
        n_models = Counter(examples_per_model)
        self._readers = [
            _ModelBlockReader(
                [*n_models].index(own),
                examples_per_model[:model].count(own),
                own.grid,
                own.weights,
            )
            for model, own in enumerate(examples_per_model)
        ]
        # There are hundreds of passes, so small tables get few tasks, and tasks multiply only once all cores are busy.
        visits = sum(own.size for own in examples_per_model)
        cores = examples_per_model[0].rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(visits / (cores * _MAX_VISITS_PER_TASK))
        n_tasks = max(
            min(waves * cores, visits // _MIN_ROW_TREE_PAIRS_PER_TASK),
            visits // _MAX_VISITS_PER_TASK,
            1,
        )
        ends = accumulate(
            (own.size * count for own, count in n_models.items()), initial=0
        )
        shares = list(pairwise(n_tasks * end / visits for end in ends))
        parts = (
            _build_binned_blocks(own, number, n_models[own], shares[number])
            for number, own in enumerate(n_models)
        )
        dealt = (
            reduce(DataFrame.union, parts)
            .repartitionById(n_tasks, col("task").cast("int"))
            .drop("task")
        )
        self._n_tasks = n_tasks
        self._blocks = materialize(dealt.mapInArrow(_coalesce_blocks, _BLOCKS_SCHEMA))

    def ask(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, HistogramResult]:
        """One pass over all rows. Sums are merged on the executors until few enough are left to collect."""
        readers = self._readers
        grids = {reader.examples: reader.grid for reader in self._readers}

        def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = defaultdict(int)
            for block in _read_blocks(batches):
                bundles = cache(partial(grids[block.examples].bundles, block.cells))
                for model, request in requests.items():
                    if readers[model].examples == block.examples:
                        totals[model] += readers[model].sums(block, bundles, request)
            yield from _histograms_to_table(totals).to_batches()

        parts = self._blocks.mapInArrow(add_blocks, _HISTOGRAM_SCHEMA)
        n_parts = self._n_tasks
        while n_parts > _SUMS_MERGED_AT_ONCE:
            n_parts = math.ceil(n_parts / _SUMS_MERGED_AT_ONCE)
            groups = parts.withColumn(
                "group", pmod(xxhash64("sums"), lit(n_parts))
            ).groupBy("model", "group")
            parts = groups.applyInArrow(
                lambda group: _histograms_to_table(_add_up(group)), _HISTOGRAM_SCHEMA
            )
        totals = _add_up(parts.toArrow())
        return {
            model: readers[model].answer(request, totals[model])
            for model, request in requests.items()
        }

    def store(self, requests: Mapping[int, HistogramRequest]) -> None:
        """Add the requests' new trees to the log-odds in a reliable checkpoint, so that later ones can omit them."""
        readers = self._readers

        def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _read_blocks(batches):
                log_odds = block.log_odds.copy()
                for model, request in requests.items():
                    if readers[model].examples == block.examples:
                        log_odds[readers[model].place] = readers[model].log_odds(
                            block, request
                        )
                yield block._replace(log_odds=log_odds).as_batch()

        self._blocks = materialize(self._blocks.mapInArrow(advance, _BLOCKS_SCHEMA))
