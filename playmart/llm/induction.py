"""A single pass of external-memory induced suffix sorting with LCP (longest common prefix) induction.

Suffixes are queued in a ``DiskQueue``, keyed by their first symbol and then by the rank of their
successor, the suffix one symbol shorter. Popping a suffix assigns its rank, which determines the
key of its predecessor. Each tuple stores its preceding symbols, so the text is never accessed.

The LCP of two suffixes with the same first symbol is that symbol's length plus the minimum LCP
between their successors. Each tuple stores the minima ``before`` and ``after`` its successor within
the batch where the successor was popped, so only one minimum per earlier batch is kept in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playmart.llm import arrays
from playmart.llm.disk_queue import Disk, DiskQueue

# A symbol, the byte distance to the next symbol, and that distance plus the two suffixes' LCP.
CELL = np.dtype([("symbol", "<u4"), ("advance", "<u2"), ("reach", "<u2")])
LONGEST = np.iinfo(np.uint16).max


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each half-open range, or ``LONGEST`` if it is empty."""
    lengths = (ends - starts).clip(0)
    levels = np.frexp(lengths)[1].astype(np.int64)
    table = np.full((levels.max(initial=0) + 2, len(values) + 2), LONGEST, np.uint16)
    table[1, :-2] = values
    for level in range(2, len(table) - 1):
        half = 1 << level - 2
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    left_idx = levels * table.shape[1] + starts
    return np.minimum(
        table.take(left_idx), table.take(left_idx + lengths - (1 << levels >> 1))
    )


def _induce_order(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sort order of chained suffixes, given that the chain heads are already sorted.

    Each remaining suffix takes its bucket's next free slot once the previous suffix in its chain
    has been scanned.
    """
    is_induced = np.ones(len(buckets) + 1, bool)
    is_induced[offsets] = False
    induced_buckets = np.sort(buckets[is_induced[:-1]])
    indices = np.arange(len(induced_buckets))
    slots = np.searchsorted(buckets[offsets[:-1]], induced_buckets, "right") + indices
    order = np.empty(len(buckets), np.int64)
    next_free = indices.copy()
    empty_flags = bytearray(len(buckets))
    is_empty = np.frombuffer(empty_flags, bool)
    is_empty[slots] = True
    order[~is_empty] = offsets[:-1]
    cursor = 0
    while (first_empty := empty_flags.find(1, cursor)) >= 0:
        suffixes = order[cursor:first_empty] + 1
        suffixes = suffixes[is_induced[suffixes]]
        target_buckets, sort_idx = np.divmod(
            np.sort(buckets[suffixes] * len(suffixes) + indices[: len(suffixes)]),
            len(suffixes),
        )
        heads = np.searchsorted(induced_buckets, target_buckets)
        assigned = slots[
            next_free[heads] + indices[: len(heads)] - np.searchsorted(heads, heads)
        ]
        np.add.at(next_free, heads, 1)
        order[assigned], is_empty[assigned], cursor = (
            suffixes[sort_idx],
            False,
            first_empty,
        )
    return order


class InductionScan:
    """Induces suffixes from sorted seeds, extending left while the symbols are non-decreasing.

    ``size`` must exceed every rank. The ``common`` column of ``gaps`` holds each symbol's LCP with
    the previous symbol, in symbol order. LCPs are measured in bytes and capped at ``max_lcp``.
    """

    def __init__(self, disk: Disk, size: int, gaps: DiskQueue, max_lcp: int):
        self._queue = DiskQueue(disk)
        self._size = size
        self._gaps = gaps
        self._depth = max_lcp
        self._batch_starts, self._batch_minima = [0], []
        self._last = {"bucket": -1, "batch": 0, "after": 0, "reach": 0}

    def push(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        ranks: np.ndarray,
        seeds: bool,
        **columns: np.ndarray,
    ) -> None:
        """Enqueue suffixes with their ``position``, ``before`` and ``after`` columns.

        Each suffix has a run of ``cells``: its own, followed by those to its left. Seeds sort after
        induced suffixes with the same symbol, and their ranks and LCPs are relative to other seeds.
        """
        buckets = 2 * cells.view(CELL)["symbol"][offsets[:-1]].astype(np.int64) + seeds
        packed = arrays.binary_array(cells.view(np.uint8), offsets * CELL.itemsize)
        self._queue.push(
            key=buckets * self._size + ranks,
            cells=packed,
            position=columns["position"],
            **{
                side: columns.get(side, np.full(len(ranks), LONGEST, np.uint16))
                for side in ("before", "after")
            },
        )

    def __iter__(self) -> Iterator["Batch"]:
        """Yield batches of all seeds and induced suffixes in sorted order."""
        for rows in self._queue:
            buckets, ranks = np.divmod(rows["key"].to_numpy(), self._size)
            batch = Batch(
                rows, buckets, buckets[-1] if self._queue else np.iinfo(np.int64).max
            )
            self._find_common(batch, rows, ranks)
            self._push_longer(batch)
            self._batch_starts.append(self._batch_starts[-1] + len(batch.order))
            self._batch_minima.append(batch.common.min())
            yield batch

    def _find_common(
        self, batch: "Batch", rows: pa.RecordBatch, ranks: np.ndarray
    ) -> None:
        head_slots = batch.slots[batch.offsets[:-1]]
        count = len(batch.order)

        def scatter(values: np.ndarray, fill_value: int) -> np.ndarray:
            column = np.full(count, fill_value, values.dtype)
            column[head_slots] = values
            return column

        cells = batch.own_cells[batch.order].view(CELL)
        batch_idx = len(self._batch_minima)
        curr = {
            "bucket": batch.buckets[batch.order],
            "batch": scatter(
                np.searchsorted(self._batch_starts, ranks, "right") - 1, batch_idx
            ),
            "after": scatter(rows["after"].to_numpy(), LONGEST),
            "reach": cells["reach"],
        }
        prev = {name: np.insert(curr[name][:-1], 0, self._last[name]) for name in curr}
        self._last = {name: values[-1] for name, values in curr.items()}

        min_lcp = scatter(rows["before"].to_numpy(), LONGEST)
        same_bucket = curr["bucket"] == prev["bucket"]
        is_seed = (curr["bucket"] & 1).astype(bool)
        cross_batch = np.flatnonzero(
            same_bucket & ~is_seed & (curr["batch"] != prev["batch"])
        )
        skipped = prev["batch"][cross_batch] + 1, curr["batch"][cross_batch]
        outer_min = np.minimum(
            prev["after"][cross_batch], range_minima(self._batch_minima, *skipped)
        )
        min_lcp[cross_batch] = np.minimum(min_lcp[cross_batch], outer_min)
        advance = cells["advance"].astype(np.int32)
        lcp = np.where(is_seed, np.minimum(min_lcp, prev["after"]), advance + min_lcp)

        boundaries = np.flatnonzero(~same_bucket)
        lcp[boundaries] = np.minimum(
            curr["reach"][boundaries], prev["reach"][boundaries]
        )
        boundaries = boundaries[
            curr["bucket"][boundaries] >> 1 != prev["bucket"][boundaries] >> 1
        ]
        if len(boundaries):
            prev_symbols = prev["bucket"][boundaries] >> 1
            gaps = self._gaps.take((curr["bucket"][-1] >> 1) - prev_symbols[0])[
                "common"
            ].to_numpy()
            lcp[boundaries] = np.minimum.reduceat(gaps, prev_symbols - prev_symbols[0])
        batch.common = lcp = lcp.clip(max=self._depth).astype(np.uint16)

        # LCPs of pairs with successors in this batch are interdependent; iterate to a fixed point.
        steps = batch.steps[batch.order]
        pairs = np.flatnonzero(same_bucket & (steps > 0))
        starts = np.where(
            steps[pairs - 1] > 0, batch.slots[batch.order[pairs - 1] - 1] + 1, 0
        )
        ends = batch.slots[batch.order[pairs] - 1] + 1
        pending = np.ones(len(pairs), bool)
        while pending.any():
            new_lcp = advance[pairs[pending]] + range_minima(
                lcp, starts[pending], ends[pending]
            )
            is_lower = new_lcp < lcp[pairs[pending]]
            updated = pairs[pending][is_lower]
            lcp[updated] = new_lcp[is_lower]
            pending = np.searchsorted(updated, starts) < np.searchsorted(updated, ends)

    def _push_longer(self, batch: "Batch") -> None:
        """Enqueue the next suffix of each chain that continues beyond this batch."""
        chains = np.flatnonzero(batch.rises_on)
        count = len(batch.order)
        successors = batch.slots[batch.offsets[chains + 1] - 1]
        chain_by_slot = np.empty(count, np.int64)
        chain_by_slot[successors] = chains
        symbols = batch.cells.view(CELL)["symbol"][batch.stops[chains]].astype(np.int64)
        symbols, successors = np.divmod(np.sort(symbols * count + successors), count)
        chains = chain_by_slot[successors]
        starts = np.where(
            np.diff(symbols, prepend=-1) == 0, np.roll(successors, 1) + 1, 0
        )
        tail_minima = np.append(
            np.minimum.accumulate(batch.common[::-1])[::-1], np.uint16(LONGEST)
        )
        stops = batch.stops[chains]
        lengths = (batch.ends - batch.stops)[chains]
        advance = batch.cells.view(CELL)["advance"][stops]
        self.push(
            batch.cells[arrays.concat_ranges(stops, lengths)],
            arrays.lengths_to_offsets(lengths),
            self._batch_starts[-1] + successors,
            seeds=False,
            position=batch.positions[batch.order[successors]] - advance,
            before=range_minima(batch.common, starts, successors + 1),
            after=tail_minima[successors + 1],
        )


class Batch:
    """Popped tuples, each with its chain of induced suffixes that sort below ``bucket_limit``.

    Chain ``i`` spans suffixes ``offsets[i]:offsets[i + 1]``; its tuple's ``cells`` from ``stops[i]``
    to ``ends[i]`` are unconsumed. ``order`` sorts the suffixes, ``slots`` is the inverse
    permutation, and ``common`` holds each suffix's LCP with the previous one in sorted order.
    """

    common: np.ndarray

    def __init__(self, rows: pa.RecordBatch, buckets: np.ndarray, bucket_limit: int):
        data, bounds = arrays.get_binary_buffers(rows["cells"])
        self.cells = data.view(np.uint64)
        bounds = bounds // CELL.itemsize
        starts, self.ends = bounds[:-1], bounds[1:]
        symbols = self.cells.view(CELL)["symbol"].astype(np.int64)
        is_nondecreasing = np.append(np.diff(symbols, prepend=0) >= 0, False)
        is_nondecreasing[bounds] = False
        is_stop = ~is_nondecreasing
        is_stop[:-1] |= 2 * symbols >= bucket_limit
        self.stops = np.flatnonzero(is_stop)[np.cumsum(is_stop)[starts]]
        self.rises_on = is_nondecreasing[self.stops]

        lengths = self.stops - starts
        self.offsets = arrays.lengths_to_offsets(lengths)
        chains = arrays.offsets_to_parent_indices(self.offsets)
        self.steps = np.arange(len(chains)) - self.offsets[chains]
        cell_idx = starts[chains] + self.steps
        self.own_cells = self.cells[cell_idx]
        self.buckets = 2 * symbols[cell_idx]
        self.buckets[self.offsets[:-1]] = buckets
        cum_bytes = np.cumsum(self.own_cells.view(CELL)["advance"], dtype=np.int64)
        self.positions = (rows["position"].to_numpy() + cum_bytes[self.offsets[:-1]])[
            chains
        ] - cum_bytes
        self._used = cell_idx

        self.order = _induce_order(self.buckets, self.offsets)
        self.slots = np.empty_like(self.order)
        self.slots[self.order] = np.arange(len(self.order))

    def with_falling_cells(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cell runs and offsets: each suffix's cell, plus the rest at a local maximum."""
        lengths = np.ones(len(self.order), np.int64)
        lengths[self.offsets[1:] - 1] += np.where(
            self.rises_on, 0, self.ends - self.stops
        )
        lengths = lengths[suffixes]
        return self.cells[
            arrays.concat_ranges(self._used[suffixes], lengths)
        ], arrays.lengths_to_offsets(lengths)
