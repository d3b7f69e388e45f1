"""The two scans of external induced suffix sorting over bytes, with longest common prefixes (LCP).

A scan induces the suffixes that share a first byte in their final order. The alphabet is small
enough for each byte to have its own bucket in a ``BucketQueue``, so tuples need no rank and are
never sorted. As in ``InductionScan``, each tuple stores its preceding bytes in ``behind``, so the
text itself is never read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from playmart.llm import arrays
from playmart.llm.disk_queue import (
    BATCHES_IN_MEMORY,
    Batches,
    BucketQueue,
    Disk,
    SpillBuffer,
)
from playmart.llm.induction import range_minima

# Sentinel first byte for the empty suffix at the end of a text.
_END = -1
# Approximate size of one tuple in a batch.
_TUPLE_BYTES = 24


@dataclass
class _Suffixes:
    """Suffixes in scan order, each preceded in its text by ``behind[start:end]``."""

    positions: np.ndarray
    common: np.ndarray
    behind: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Suffixes":
        preceding, offsets = arrays.get_binary_buffers(batch["behind"])
        positions = batch["position"].to_numpy()
        lcp = batch["common"].to_numpy()
        return cls(positions, lcp, preceding, offsets[:-1], offsets[1:])

    def turned(self, first_lcp: int) -> "_Suffixes":
        """Return the suffixes in reverse order, with ``first_lcp`` as the first LCP value."""
        lcp = np.append(np.uint16(first_lcp), self.common[:0:-1])
        bounds = self.starts[::-1], self.ends[::-1]
        return _Suffixes(self.positions[::-1], lcp, self.behind, *bounds)


class _ByteScan:
    """Tracks the suffixes that a scan has induced but not yet processed."""

    def __init__(self, disk: Disk, max_lcp: int):
        self._disk = disk
        self._queue = BucketQueue(disk)
        self._depth = max_lcp
        # Per-bucket upper bound on the LCP between the last induced suffix and the next one.
        self._most = np.zeros(256, np.uint16)

    def bucket(self, byte: int) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield ``(run_length, batch)`` for the suffixes starting with ``byte``, in scan order.

        ``run_length`` is the length of the leading run of ``byte`` in the batch's last suffix.
        """
        run_length = 0
        while byte in self._queue:
            run_length = run_length + 1
            remaining = self._queue.pop(byte)
            batches = list(islice(remaining, 2))
            if run_length > 2 and len(batches) == 1:
                run_length, batches[0] = self._unrolled(batches[0], byte, run_length)
            for batch in chain(batches, remaining):
                yield min(run_length, self._depth), batch

    def _unrolled(
        self, batch: pa.RecordBatch, byte: int, run_length: int
    ) -> tuple[int, pa.RecordBatch]:
        """Extend ``batch`` with up to one batch of suffixes that start with longer runs of ``byte``.

        ``batch`` must contain every suffix whose leading run has length ``run_length``. Unrolling
        avoids passing a long run through the queue once per byte.
        """
        suffixes = _Suffixes.of(batch)
        bounds = np.append(0, np.flatnonzero(suffixes.behind != byte) + 1)
        run_starts = np.maximum(
            bounds[np.searchsorted(bounds, suffixes.ends, "right") - 1], suffixes.starts
        )
        max_steps = (suffixes.ends - run_starts).clip(
            max=self._disk.batch_bytes // (_TUPLE_BYTES * len(batch))
        )
        steps = arrays.concat_ranges(np.zeros_like(max_steps), max_steps + 1)
        order = np.argsort(steps, kind="stable")
        steps = steps[order]
        chain_ids = np.repeat(np.arange(len(batch)), max_steps + 1)[order]
        lcp = steps + range_minima(
            suffixes.common, np.roll(chain_ids, 1) + 1, chain_ids + 1
        )
        lcp[arrays.run_offsets(steps)[:-1]] = np.arange(
            run_length - 1, run_length + steps[-1]
        )
        # Only the longest suffix of each chain can induce further suffixes.
        remaining = np.where(
            steps == max_steps[chain_ids],
            (suffixes.ends - suffixes.starts - max_steps)[chain_ids],
            0,
        )
        columns = {
            "position": suffixes.positions[chain_ids] - steps,
            "common": lcp.clip(max=self._depth).astype(np.uint16),
            "behind": arrays.substrings(
                suffixes.behind, suffixes.starts[chain_ids], remaining
            ),
        }
        return run_length + int(steps[-1]), pa.record_batch(columns)

    def induce(self, suffixes: _Suffixes, byte_range: range) -> None:
        """Enqueue each suffix extended by its preceding byte, if that byte is in ``byte_range``."""
        extended_lcp = np.minimum(suffixes.common, self._depth - 1) + 1
        lcp_bounds = self._most
        self._most = np.minimum(lcp_bounds, extended_lcp.min())
        sources = np.flatnonzero(suffixes.starts < suffixes.ends)
        first_bytes = suffixes.behind[suffixes.ends[sources] - 1]
        selected = np.flatnonzero(
            (first_bytes >= byte_range.start) & (first_bytes < byte_range.stop)
        )
        if not len(selected):
            return
        selected = selected[np.argsort(first_bytes[selected], kind="stable")]
        sources = sources[selected]
        first_bytes = first_bytes[selected]
        bucket_offsets = arrays.run_offsets(first_bytes)
        heads = bucket_offsets[:-1]
        buckets = first_bytes[bucket_offsets[:-1]]

        extended_lcp = np.append(extended_lcp, np.uint16(self._depth))
        lcp = np.minimum.reduceat(extended_lcp, np.append(0, sources + 1))[:-1]
        lcp[heads] = np.minimum(
            lcp_bounds[buckets], np.minimum.accumulate(extended_lcp)[sources[heads]]
        )
        self._most[buckets] = np.minimum.accumulate(extended_lcp[::-1])[::-1][
            sources[bucket_offsets[1:] - 1] + 1
        ]

        starts = suffixes.starts[sources]
        preceding = arrays.substrings(
            suffixes.behind, starts, suffixes.ends[sources] - 1 - starts
        )
        positions = suffixes.positions[sources] - 1
        self._queue.push(first_bytes, position=positions, common=lcp, behind=preceding)


def induce_byte_suffixes(
    disk: Disk, seeds: Iterable[pa.RecordBatch], max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions in descending suffix order, with each suffix's LCP with the previous one.

    ``seeds`` contains the end-of-text suffixes followed by the LMS (leftmost S-type) suffixes in
    ascending order. Each has a ``position``, its first ``byte``, that byte's ``run`` length, the
    bytes since the previous LMS position (``behind``) and its LCP with the previous seed
    (``common``).
    """
    seed_queue = BucketQueue(disk)
    max_run_lengths = [0] * 256
    batch_counts = [0] * 256
    for batch in seeds:
        columns = {
            name: batch[name] for name in ("position", "common", "behind", "run")
        }
        seed_queue.push(batch["byte"].to_numpy(), **columns)

    def induce_l_suffixes() -> Batches:
        scan = _ByteScan(disk, max_lcp)
        for batch in seed_queue.pop(_END):
            scan.induce(_Suffixes.of(batch), range(256))
        for byte in range(256):
            for run_length, batch in scan.bucket(byte):
                scan.induce(_Suffixes.of(batch), range(byte, 256))
                max_run_lengths[byte], batch_counts[byte] = (
                    run_length,
                    batch_counts[byte] + 1,
                )
                yield batch
            for batch_index, batch in enumerate(seed_queue.pop(byte)):
                lms_suffixes = _Suffixes.of(batch)
                if batch_index == 0:
                    # The LCP of an L-type and an S-type suffix in a bucket is the shorter run length.
                    boundary_lcp = min(max_run_lengths[byte], batch["run"][0].as_py())
                    lms_suffixes.common = np.append(
                        np.uint16(boundary_lcp), lms_suffixes.common[1:]
                    )
                scan.induce(lms_suffixes, range(byte, 256))

    l_batches = SpillBuffer(disk, induce_l_suffixes(), BATCHES_IN_MEMORY).unwind()
    scan = _ByteScan(disk, max_lcp)
    for byte in reversed(range(256)):
        boundary_lcp = 0
        for run_length, batch in scan.bucket(byte):
            suffixes, boundary_lcp = _Suffixes.of(batch), min(
                run_length, max_run_lengths[byte]
            )
            scan.induce(suffixes, range(byte + 1))
            yield suffixes.positions, suffixes.common
        for batch in islice(l_batches, batch_counts[byte]):
            suffixes, boundary_lcp = (
                _Suffixes.of(batch).turned(boundary_lcp),
                batch["common"][0].as_py(),
            )
            scan.induce(suffixes, range(byte))
            yield suffixes.positions, suffixes.common
