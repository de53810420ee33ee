"""Arrays, stacks and priority queues that spill to disk when they exceed their share of a task's memory.

Spill files are anonymous temporary files, so they are removed when the task ends, even if it fails.
"""

import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from worthcast.llm.arrays import stable_argsort

_REMAINDER_BYTES = 1 << 12


@dataclass(frozen=True)
class SpillConfig:
    """A mounted directory for a task's spill files, and the memory the task may use before spilling."""

    folder: str
    memory_bytes: int

    @property
    def batch(self) -> int:
        """The number of records processed per batch."""
        return max(self.memory_bytes >> 10, 4)

    @property
    def share(self) -> int:
        """The spill threshold, in bytes, for a single array, stack or queue."""
        return self.memory_bytes >> 3

    def blocks(self, length: int) -> list[slice]:
        """Return batch-sized slices that cover an array of the given length."""
        return [
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        ]

    def file(self) -> tempfile.SpooledTemporaryFile:
        """Create a temporary file that stays in memory until it exceeds the spill threshold."""
        return tempfile.SpooledTemporaryFile(self.share, dir=self.folder)

    def zeros(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if length * np.dtype(dtype).itemsize <= self.share:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def joined(self, chunks: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate the chunks into one array, memory-mapped if it exceeds the spill threshold."""
        with self.file() as file:
            size = sum(file.write(chunk.astype(dtype).data) for chunk in chunks)
            file.seek(0)
            return (
                np.frombuffer(file.read(), dtype)
                if size <= self.share
                else np.asarray(np.memmap(file, dtype, "r"))
            )

    def backwards(self, batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the batches in reverse order."""
        with self.file() as file:
            stack = [
                (file.tell(), file.write(batch.view(np.uint8).data), batch.dtype)
                for batch in batches
            ]
            for offset, size, dtype in reversed(stack):
                file.seek(offset)
                yield np.frombuffer(file.read(size), dtype)


class PriorityQueue:
    """A disk-backed priority queue of records with a `key` field. Equal keys are dequeued in FIFO order.

    Pushed keys are never below the last dequeued key, so this is a monotone bucket queue: bucket `b` holds the keys
    in `[bounds[b], bounds[b + 1])`. A bucket with multiple keys must fit in memory. A single-key bucket
    is already sorted, so it can be any size.
    """

    def __init__(self, bounds: np.ndarray, dtype: np.dtype, spill: SpillConfig):
        self._bounds = bounds
        self._dtype = dtype
        self._spill = spill
        self._buffers = [bytearray() for _ in bounds[1:]]
        self._runs = [deque() for _ in bounds[1:]]
        self._buffered = 0
        self._file = spill.file()

    def push(self, records: np.ndarray) -> None:
        """Enqueue records, which must be sorted by key."""
        offsets = np.searchsorted(records["key"], self._bounds) * self._dtype.itemsize
        nonempty = np.flatnonzero(np.diff(offsets))
        raw_bytes = records.view(np.uint8).data
        for bucket, start, stop in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            self._buffers[bucket] += raw_bytes[start:stop]
        self._buffered += records.nbytes
        if self._buffered > self._spill.share:
            self._write_runs()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Dequeue all records in key order, yielding each batch with the smallest key that may still be pushed."""
        with self._file:
            for bucket, (low, high) in enumerate(pairwise(self._bounds.tolist())):
                while high - low == 1 and (
                    self._runs[bucket] or len(self._buffers[bucket]) > _REMAINDER_BYTES
                ):
                    records = np.frombuffer(next(self._take(bucket)), self._dtype)
                    yield from (
                        (records[block], low)
                        for block in self._spill.blocks(len(records))
                    )
                if remainder := b"".join(self._take(bucket)):
                    records = np.frombuffer(remainder, self._dtype)
                    yield records.take(stable_argsort(records["key"] - low)), high

    def _write_runs(self) -> None:
        for bucket, buffer in enumerate(self._buffers):
            if buffer:
                self._runs[bucket].append(
                    (self._file.seek(0, 2), self._file.write(buffer))
                )
                buffer.clear()
        self._buffered = 0

    def _take(self, bucket: int) -> Iterator[bytearray]:
        while self._runs[bucket] or self._buffers[bucket]:
            if self._runs[bucket]:
                offset, size = self._runs[bucket].popleft()
                self._file.seek(offset)
                yield bytearray(self._file.read(size))
            else:
                buffer, self._buffers[bucket] = self._buffers[bucket], bytearray()
                self._buffered -= len(buffer)
                yield buffer
