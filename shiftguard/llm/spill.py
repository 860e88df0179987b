"""Task-local arrays and priority queues that spill to disk when they exceed a memory limit.

Spill files are anonymous temporary files in the executor's local directory. They are removed with the task, so
nothing depends on them after it finishes or is lost.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import IO

import numpy as np

from shiftguard.llm.arrays import find_equal_runs

_MAX_BLOCK = 1 << 16


class Workspace:
    """Keeps each array or queue in memory up to ``memory_bytes``. Data is processed ``block`` elements at a time."""

    def __init__(self, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.block = min(max(memory_bytes // 64, 16), _MAX_BLOCK)
        self.files_opened = 0

    def open_file(self) -> IO[bytes]:
        """Open a new anonymous temporary file."""
        self.files_opened += 1
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory limit."""
        n_bytes = length * np.dtype(dtype).itemsize
        if n_bytes <= self.memory_bytes:
            return np.zeros(length, dtype)
        with self.open_file() as file:
            file.truncate(n_bytes)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def collect(
        self, blocks: Iterable[np.ndarray], dtype: np.dtype | type
    ) -> np.ndarray:
        """Concatenate ``blocks`` into one array, memory-mapped if it exceeds the memory limit."""
        remaining = (np.ascontiguousarray(block, dtype) for block in blocks)
        buffered, n_bytes = [np.empty(0, dtype)], 0
        for block in remaining:
            buffered.append(block)
            n_bytes += block.nbytes
            if n_bytes > self.memory_bytes:
                with self.open_file() as file:
                    file.writelines(chain(buffered, remaining))
                    file.flush()
                    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)
        return np.concatenate(buffered)

    def slices(self, length: int) -> list[slice]:
        """Return the slices that split an array of ``length`` elements into blocks."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def blocks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over ``values`` in blocks."""
        return (values[span] for span in self.slices(len(values)))


class BucketQueue:
    """A priority queue of 64-bit tuples for a small number of distinct priorities; FIFO within each priority."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._held_bytes = 0
        self._extents: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._file: IO[bytes] | None = None

    def push(self, priorities: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue ``tuples``, which should already be grouped by priority."""
        starts, lengths = find_equal_runs(priorities)
        for priority, start, length in zip(
            priorities[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            self._held[priority].append(tuples[start : start + length].copy())
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._workspace.memory_bytes:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or self._workspace.open_file()
        for priority, chunks in self._held.items():
            self._extents[priority].append(
                (
                    self._file.seek(0, os.SEEK_END),
                    self._file.write(np.concatenate(chunks)),
                )
            )
        self._held.clear()
        self._held_bytes = 0

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue all tuples with this priority in blocks, including any pushed during iteration."""
        while self._extents[priority] or priority in self._held:
            if self._extents[priority]:
                offset, n_bytes = self._extents[priority].popleft()
                self._file.seek(offset)
                tuples = np.frombuffer(bytearray(self._file.read(n_bytes)), np.int64)
            else:
                tuples = np.concatenate(self._held.pop(priority))
                self._held_bytes -= tuples.nbytes
            yield from self._workspace.blocks(tuples)

    def close(self) -> None:
        """Close the spill file to free its disk space."""
        if self._file:
            self._file.close()
