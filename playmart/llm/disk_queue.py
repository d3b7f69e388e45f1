"""Disk-backed buffers and priority queues for Arrow rows that exceed task memory.

Spill files are stored in a temporary directory that each task creates and deletes on exit. Nothing
outside the task references them, so a retried task simply starts from scratch.
"""

import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from playmart.llm import arrays

Batches = Iterator[pa.RecordBatch]

# Merge fan-in for sorted runs. Each run is read in chunks of 1 / _FAN_IN of a batch.
_FAN_IN = 32
# A queue spills to disk once it buffers more than this many batches.
BATCHES_IN_MEMORY = 8


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Disk:
    """A temporary spill directory under ``parent_uri``, for batches of about ``batch_bytes``."""

    def __init__(self, parent_uri: str, batch_bytes: int):
        self.batch_bytes = batch_bytes
        self._uri = f"{parent_uri}/{uuid.uuid4().hex}"
        self._files = self._folder = None

    def __enter__(self) -> "Disk":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._files is not None:
            self._files.delete_dir(self._folder)

    def write(self, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> str:
        """Write a new file and return its name."""
        if self._files is None:
            self._files, self._folder = locate(self._uri)
            self._files.create_dir(self._folder)
        name = uuid.uuid4().hex
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with (
            self._files.open_output_stream(f"{self._folder}/{name}") as file,
            pa.ipc.new_stream(file, schema, options=options) as writer,
        ):
            for batch in batches:
                writer.write_batch(batch)
        return name

    def read(self, name: str, last_time: bool = False) -> Batches:
        """Yield the batches in a file, then delete it if ``last_time`` is true."""
        with self._files.open_input_stream(f"{self._folder}/{name}") as file:
            yield from pa.ipc.open_stream(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
        if last_time:
            self._files.delete_file(f"{self._folder}/{name}")


class SpillBuffer:
    """A write-once buffer of batches that can be read in order any number of times.

    Spills to disk whenever the buffered data exceeds ``max_batches * disk.batch_bytes``.
    """

    def __init__(
        self, disk: Disk, batches: Iterable[pa.RecordBatch], max_batches: int = 1
    ):
        self._disk = disk
        self._names = []
        self._rest = []
        buffered_bytes = 0
        for batch in batches:
            self._rest.append(batch)
            if (
                buffered_bytes := buffered_bytes + batch.nbytes
            ) > max_batches * disk.batch_bytes:
                self._names.append(disk.write(batch.schema, self._rest))
                self._rest, buffered_bytes = [], 0

    def __iter__(self) -> Batches:
        for name in self._names:
            yield from self._disk.read(name)
        yield from self._rest

    def unwind(self) -> Batches:
        """Drain the batches in reverse order, freeing their memory and spill files."""
        while self._rest or self._names:
            if not self._rest:
                self._rest = list(self._disk.read(self._names.pop(), last_time=True))
            yield self._rest.pop()


class BucketQueue:
    """A priority queue for low-cardinality keys, with FIFO order within each key."""

    def __init__(self, disk: Disk):
        self._disk = disk
        self._names = defaultdict(list)
        self._held = defaultdict(list)
        # Slices keep their parent batch in memory, so popping does not decrease this counter.
        self._pushed_bytes = 0

    def __contains__(self, key: int) -> bool:
        return key in self._held or key in self._names

    def push(self, keys: np.ndarray, **columns: np.ndarray | pa.Array) -> None:
        """Add rows. This is most efficient when rows with equal ``keys`` are contiguous."""
        rows = pa.record_batch(columns)
        for start, end in pairwise(arrays.run_offsets(keys).tolist()):
            self._held[int(keys[start])].append(rows.slice(start, end - start))
        self._pushed_bytes += rows.nbytes
        if self._pushed_bytes > BATCHES_IN_MEMORY * self._disk.batch_bytes:
            for key, parts in self._held.items():
                self._names[key].append(
                    self._disk.write(rows.schema, self._gathered(parts))
                )
            self._held, self._pushed_bytes = defaultdict(list), 0

    def pop(self, key: int) -> Batches:
        """Pop the rows currently queued for ``key`` as batches. Later pushes need another pop."""
        spilled = (
            self._disk.read(name, last_time=True) for name in self._names.pop(key, [])
        )
        return chain(*spilled, self._gathered(self._held.pop(key, [])))

    def _gathered(self, parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not parts:
            return []
        rows = pa.concat_batches(parts)
        rows_per_batch = max(len(rows) * self._disk.batch_bytes // rows.nbytes, 1)
        return [
            rows.slice(start, rows_per_batch)
            for start in range(0, len(rows), rows_per_batch)
        ]


class _SortedRun:
    """A sorted run, read incrementally into ``loaded``. ``ended`` marks its input as exhausted."""

    def __init__(self, batches: Iterable[pa.RecordBatch], merge_level: int = 0):
        self._batches = iter(batches)
        self.merges = merge_level
        self.loaded = []
        self.last_key = None
        self.ended = False
        self.held_bytes = self.load()

    def load(self) -> int:
        """Load the next batch and return its size in bytes."""
        if (batch := next(self._batches, None)) is None:
            self.ended = True
            return 0
        self.loaded.append(batch)
        self.last_key = batch["key"][-1].as_py()
        return batch.nbytes

    def remove(self, max_key: int | bytes | None) -> list[pa.RecordBatch]:
        """Remove and return loaded rows with ``key <= max_key``, or all if ``max_key`` is None."""
        removed = []
        while self.loaded and (
            max_key is None or self.loaded[0]["key"][-1].as_py() <= max_key
        ):
            removed.append(self.loaded.pop(0))
        if self.loaded:
            count = bisect_right(
                self.loaded[0]["key"], max_key, key=lambda key: key.as_py()
            )
            removed.append(self.loaded[0].slice(0, count))
            self.loaded[0] = self.loaded[0].slice(count)
        return removed


class DiskQueue:
    """A disk-backed priority queue with bulk push and pop, ordered by ascending ``key``.

    Keys are integers or byte strings. Pushed rows are buffered into sorted runs. Each pop advances
    the run with the smallest last-loaded key and returns the rows that no unread row can precede.
    """

    def __init__(self, disk: Disk):
        self._disk, self._runs = disk, []
        self._fresh = []
        self._fresh_bytes = 0
        self._spare = []

    def __bool__(self) -> bool:
        return bool(self._fresh or self._runs)

    def __iter__(self) -> Batches:
        """Pop sorted batches until the queue is empty. Rows may be pushed during iteration."""
        while self:
            self._seal()
            if (batch := self._lowest(self._runs)) is not None:
                yield batch

    def push(self, **columns: np.ndarray | pa.Array) -> None:
        """Add rows, given as a ``key`` column and any other columns."""
        if len(batch := pa.record_batch(columns)):
            self._fresh.append(batch)
            self._fresh_bytes += batch.nbytes
            if self._fresh_bytes >= self._disk.batch_bytes:
                self._seal()

    def take(self, count: int) -> pa.RecordBatch:
        """Pop the next ``count`` rows. Requires ``count >= 1`` and no further pushes."""
        while sum(map(len, self._spare)) < count:
            self._spare.append(next(iter(self)))
        rows = (
            pa.concat_batches(self._spare) if len(self._spare) > 1 else self._spare[0]
        )
        self._spare = [rows.slice(count)]
        return rows.slice(0, count)

    def _seal(self) -> None:
        if not self._fresh:
            return
        rows, self._fresh, self._fresh_bytes = _sorted(self._fresh), [], 0
        buffered_bytes = rows.nbytes + sum(run.held_bytes for run in self._runs)
        if buffered_bytes <= BATCHES_IN_MEMORY * self._disk.batch_bytes:
            run = _SortedRun(self._parts(rows))
            run.held_bytes = rows.nbytes
        else:
            run = self._written(rows.schema, self._parts(rows), 0)
        self._runs.append(run)
        while (
            len(
                level_runs := [
                    other for other in self._runs if other.merges == run.merges
                ]
            )
            > _FAN_IN
        ):
            self._runs = [other for other in self._runs if other.merges != run.merges]
            run = self._written(rows.schema, self._merged(level_runs), run.merges + 1)
            self._runs.append(run)

    def _written(
        self, schema: pa.Schema, parts: Batches, merge_level: int
    ) -> _SortedRun:
        return _SortedRun(
            self._disk.read(self._disk.write(schema, parts), last_time=True),
            merge_level,
        )

    def _parts(self, rows: pa.RecordBatch) -> Batches:
        rows_per_chunk = max(
            len(rows) * self._disk.batch_bytes // (_FAN_IN * rows.nbytes), 1
        )
        return (
            rows.slice(start, rows_per_chunk)
            for start in range(0, len(rows), rows_per_chunk)
        )

    def _merged(self, runs: list[_SortedRun]) -> Batches:
        while runs:
            if (batch := self._lowest(runs)) is not None:
                yield from self._parts(batch)

    def _lowest(self, runs: list[_SortedRun]) -> pa.RecordBatch | None:
        """Pop about one batch of the lowest-keyed rows and drop exhausted runs from ``runs``."""
        bytes_read, max_key = 0, None
        while max_key is None and (
            active_runs := [run for run in runs if not run.ended]
        ):
            next_run = min(active_runs, key=lambda run: run.last_key)
            if bytes_read < self._disk.batch_bytes:
                bytes_read += next_run.load()
            else:
                max_key = next_run.last_key
        batches = [batch for run in runs for batch in run.remove(max_key) if len(batch)]
        runs[:] = [run for run in runs if run.loaded or not run.ended]
        return _sorted(batches) if batches else None


def _sorted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    if pa.types.is_integer(rows["key"].type):
        keys = rows["key"].to_numpy()
        index_bits = len(rows).bit_length()
        if int(np.ptp(keys)).bit_length() + index_bits < 64:
            # Pack row indices into the keys to avoid an argsort. Stable sort merges presorted runs.
            packed_keys = np.sort(
                (keys - keys.min()) << index_bits | np.arange(len(rows)), kind="stable"
            )
            return rows.take(packed_keys & (1 << index_bits) - 1)
    return rows.sort_by("key")
