"""External-memory construction of the suffix array and longest common prefix (LCP) array.

Uses external induced sorting (Bingmann, Fischer and Osipov, 2013), so a shard need not fit in
memory. A leftmost S-type (LMS) position, or *valley*, holds a symbol smaller than both the previous
symbol and the next different one. Given the order of the LMS suffixes, one ascending and one
descending scan induce the order of all other suffixes. To sort the LMS suffixes, each LMS substring
is replaced by its lexicographic rank (its *name*) and the reduced text is sorted recursively. The
recursion ends once the names fit in memory, or LMS positions are so sparse that comparing their
bytes directly is cheaper.

Suffixes stop at the end of their text and are compared up to ``depth`` bytes. Apart from in-memory
names, only one block of texts and a few batches of tuples are held in memory; everything else is in
spill buffers and disk queues.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays
from playmart.llm.byte_induction import induce_byte_suffixes
from playmart.llm.disk_queue import Batches, BucketQueue, Disk, DiskQueue, SpillBuffer
from playmart.llm.induction import CELL, LONGEST, InductionScan

# Sort LMS suffixes directly once their prefixes total at most this multiple of the shard size.
_DIRECT_SORT_FACTOR = 8


def common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, others: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at ``starts`` and ``others``, capped at ``limits``."""
    words = arrays.sliding_uint64(data)
    lcp = np.zeros(len(starts), np.int64)
    active, offset = np.flatnonzero(limits > 0), 0
    while len(active):
        diff_bits = words[starts[active] + offset] ^ words[others[active] + offset]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        offset += 8
        active = active[diff_bits == 0]
        active = active[limits[active] > offset]
    return np.minimum(lcp, limits).astype(np.uint16)


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted keys. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits < 64:
        packed = keys << index_bits | np.arange(len(keys))
        packed.sort()
        return packed & (1 << index_bits) - 1, packed >> index_bits
    order = np.argsort(keys, kind="stable")
    return order, keys[order]


def _build_name_suffix_array(
    names: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Build the suffix array of ``names``, located at byte ``positions``. Name 0 ends each text.

    Ties are broken by prefix doubling until the compared names cover ``depth`` bytes.
    """
    suffix_array = np.empty_like(names)
    ranks = np.empty_like(names)
    tied = slots = np.arange(len(names))
    # Give each sentinel a unique key so that no comparison crosses a text boundary.
    keys = np.where(names > 0, names + len(names), tied)
    prefix_len = 1
    while len(tied):
        order, keys = _stable_argsort(keys)
        suffix_array[slots] = tied = tied[order]
        runs = arrays.run_offsets(keys)
        sizes = np.diff(runs)
        ranks[tied] = group_ranks = np.repeat(slots[runs[:-1]], sizes)
        unresolved = sizes > 1
        heads = tied[runs[:-1][unresolved]]
        unresolved[unresolved] = (
            positions[heads + prefix_len] - positions[heads] < depth
        )
        mask = np.repeat(unresolved, sizes)
        tied, slots = tied[mask], slots[mask]
        keys = group_ranks[mask] * len(names) + ranks[tied + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


def _build_name_lcp_array(
    data: np.ndarray,
    names: np.ndarray,
    positions: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Build the LCP array, in bytes, for the output of ``_build_name_suffix_array``."""
    prev = np.empty_like(suffix_array)
    ends = np.flatnonzero(names == 0)
    prev[suffix_array] = np.roll(suffix_array, 1)
    suffix_lengths = np.repeat(positions[ends], np.diff(ends, prepend=-1)) - positions
    # Adjacent suffixes that remain adjacent after dropping an equal first name mismatch at the same
    # byte as their successors, so their LCP can be derived without a comparison.
    is_reducible = (
        (names > 0) & (names == names[prev]) & (np.roll(prev, -1) == prev + 1)
    )
    indices = np.flatnonzero(~is_reducible)
    limits = np.minimum(suffix_lengths[indices], suffix_lengths[prev[indices]]).clip(
        max=depth
    )
    irreducible_lcp = common_prefix_lengths(
        data, positions[indices], positions[prev[indices]], limits
    )
    lcp = (
        np.repeat(positions[indices] + irreducible_lcp, np.diff(indices, prepend=-1))
        - positions
    )
    return lcp.clip(max=depth).astype(np.uint16)[suffix_array]


@dataclass
class _Block:
    """Complete texts encoded as ``symbols``, each representing ``data[start:end]``.

    Symbol 0 is the end-of-text sentinel and occupies one extra byte. ``base`` is the block's byte
    offset in the shard.
    """

    base: int
    data: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS and sentinel indices, and the last index needed to classify each."""
        runs = arrays.run_offsets(self.symbols)
        values = self.symbols[runs[:-1]]
        minima = 1 + np.flatnonzero(
            (values[1:-1] < values[:-2]) & (values[1:-1] < values[2:])
        )
        lookaheads = np.full(len(self.symbols), -1)
        text_ends = np.flatnonzero(self.symbols == 0)
        lookaheads[runs[minima]] = runs[minima + 1]
        lookaheads[text_ends] = text_ends
        indices = np.flatnonzero(lookaheads >= 0)
        return indices, lookaheads[indices]

    def stretches(
        self, indices: np.ndarray, lookaheads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range of each LMS substring, through the next position's lookahead."""
        starts = self.starts[indices]
        return starts, np.where(
            self.symbols[indices] > 0, self.ends[np.roll(lookaheads, -1)], starts
        )

    def seeds(
        self, indices: np.ndarray, lookaheads: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build seed columns for ``induce_byte_suffixes`` from a byte-level block's ``valleys``."""
        symbols = self.symbols[indices]
        starts = np.insert((indices + (symbols == 0))[:-1], 0, 0)
        return {
            "position": self.base + indices,
            "byte": symbols.astype(np.int16) - 1,
            "run": (lookaheads - indices).astype(np.uint16),
            "behind": arrays.substrings(self.data, starts, indices - starts),
        }

    def bytes_left(self) -> np.ndarray:
        """Return the byte length of the suffix starting at each symbol."""
        text_ends = np.flatnonzero(self.symbols == 0)
        return (
            np.repeat(self.starts[text_ends], np.diff(text_ends, prepend=-1))
            - self.starts
        )

    def cells(self, depth: int) -> np.ndarray:
        """Pack each symbol into a ``CELL``."""
        suffix_lengths = self.bytes_left()
        advance = np.minimum(
            np.diff(self.starts, append=self.starts[-1]), suffix_lengths
        )
        limits = (np.minimum(suffix_lengths, depth) - advance).clip(0)
        cells = np.empty(len(suffix_lengths), CELL)
        cells["symbol"], cells["advance"] = self.symbols, advance
        lcp = common_prefix_lengths(
            self.data, self.starts, self.starts + advance, limits
        )
        cells["reach"] = advance + lcp
        return cells.view(np.uint64)


@dataclass
class _Level:
    """One recursion level: a text of ``size`` symbols ranging from 0 to ``top``.

    Reduced levels also have ``gaps``: the LCPs of adjacent names, one queue per ``InductionScan``.
    """

    blocks: Callable[[], Iterator[_Block]]
    size: int
    top: int
    gaps: tuple[DiskQueue, ...] = ()


class SuffixSorter:
    """Sorts the suffixes of the ``text`` column across batches that each fit in memory.

    No text may exceed ``LONGEST`` bytes. Positions include one sentinel byte after each text. For
    shards of up to ``resident`` bytes, the reduced text is assumed to fit in memory.
    """

    def __init__(
        self,
        disk: Disk,
        batches: Iterable[pa.RecordBatch],
        depth: int,
        resident: int = 0,
    ):
        self._disk = disk
        self._depth = depth
        self._resident = resident
        self._tape = SpillBuffer(disk, filter(len, batches))
        self._size = 0
        for batch in self._tape:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            if max(lengths.max(), depth) > LONGEST:
                raise ValueError(f"texts and depth must not exceed {LONGEST} bytes")
            self._size += int(lengths.sum()) + len(lengths)

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions in descending suffix order and each suffix's LCP with its predecessor."""
        fits_in_memory = 0 < self._size <= self._resident
        seeds = (
            self._seeds_from_memory() if fits_in_memory else self._seeds_from_queues()
        )
        return induce_byte_suffixes(self._disk, seeds, self._depth)

    def repeats(self) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each batch and, per byte position, the maximum LCP with any other suffix."""
        chunks = self._longest_by_position()
        buffered = np.empty(0, np.uint16)
        for batch in self._tape:
            sentinels = arrays.get_binary_buffers(batch["text"])[1][1:] + np.arange(
                len(batch)
            )
            while len(buffered) <= sentinels[-1]:
                buffered = np.append(buffered, next(chunks))
            max_lcp, buffered = np.split(buffered, [sentinels[-1] + 1])
            yield batch, np.delete(max_lcp, sentinels)

    def _longest_by_position(self) -> Iterator[np.ndarray]:
        """Yield each suffix's maximum LCP with its sorted neighbours, chunked by position range."""
        queue = BucketQueue(self._disk)
        bucket_size = self._disk.batch_bytes

        def push(positions: np.ndarray, max_lcp: np.ndarray) -> None:
            buckets = positions // bucket_size
            order = np.argsort(buckets, kind="stable")
            queue.push(
                buckets[order], position=positions[order], longest=max_lcp[order]
            )

        carry = np.empty(0, np.int64), np.empty(0, np.uint16)
        for chunk in self.suffixes():
            positions, lcp = map(np.concatenate, zip(carry, chunk, strict=True))
            push(positions[:-1], np.maximum(lcp[:-1], lcp[1:]))
            carry = positions[-1:], lcp[-1:]
        push(*carry)
        for bucket, base in enumerate(range(0, self._size, bucket_size)):
            max_lcp = np.zeros(min(bucket_size, self._size - base), np.uint16)
            for rows in queue.pop(bucket):
                max_lcp[rows["position"].to_numpy() - base] = rows["longest"].to_numpy()
            yield max_lcp

    def _spaced_texts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each batch's shard offset, bytes with sentinels inserted, and sentinel indices."""
        base = 0
        for batch in self._tape:
            data, offsets = arrays.get_binary_buffers(batch["text"])
            yield base, np.insert(data, offsets[1:], 0), offsets[1:] + np.arange(
                len(batch)
            )
            base += len(data) + len(batch)

    def _byte_blocks(self) -> Iterator[_Block]:
        for base, data, sentinels in self._spaced_texts():
            symbols = data + np.uint16(1)
            starts = np.arange(len(data))
            symbols[sentinels] = 0
            yield _Block(base, data, symbols, starts, starts + (symbols > 0))

    def _seeds_from_memory(self) -> Batches:
        """Yield seeds for ``induce_byte_suffixes`` by sorting the reduced text in memory."""
        data, seeds, substrings = [], [], []
        for block in self._byte_blocks():
            lms = block.valleys()
            starts, ends = block.stretches(*lms)
            data.append(block.data)
            seeds.append(pa.record_batch(block.seeds(*lms)))
            substrings.append(arrays.substrings(block.data, starts, ends - starts))
        seeds = pa.concat_batches(seeds)
        substrings = pa.concat_arrays(substrings).dictionary_encode()
        names = (
            pc.rank(substrings.dictionary)
            .take(substrings.indices)
            .to_numpy()
            .view(np.int64)
            - 1
        )
        positions = seeds["position"].to_numpy()
        suffix_array = _build_name_suffix_array(names, positions, self._depth)
        lcp = _build_name_lcp_array(
            np.concatenate(data), names, positions, suffix_array, self._depth
        )
        yield seeds.take(suffix_array).append_column("common", pa.array(lcp))

    def _seeds_from_queues(self) -> Batches:
        """Yield seeds for ``induce_byte_suffixes`` using disk queues, for a shard of any size."""
        ranked_lms = self._ranked_valleys(_Level(self._byte_blocks, self._size, 256))
        seeds = DiskQueue(self._disk)
        carry = np.zeros(1, np.uint16)
        for block in self._byte_blocks():
            indices, lookaheads = block.valleys()
            columns = self._known(block.symbols[indices] > 0, ranked_lms)
            ranks = np.where(block.symbols[indices] > 0, columns.pop("rank"), -1)
            seeds.push(key=ranks, **columns, **block.seeds(indices, lookaheads))
        for rows in seeds:
            lcp_after = np.append(carry, rows["after"].to_numpy())
            lcp = np.minimum(rows["before"].to_numpy(), lcp_after[:-1])
            carry = lcp_after[-1:]
            yield rows.append_column("common", pa.array(lcp))

    def _induced(self, level: _Level) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort the suffixes of ``level`` by induction, with the same output as ``suffixes``."""
        asc_scan, desc_scan = (
            InductionScan(self._disk, self._size, g, self._depth) for g in level.gaps
        )
        ranked_lms = self._ranked_valleys(level)
        for block in level.blocks():
            self._seed(asc_scan, block, ranked_lms)
        rank = self._size
        for batch in asc_scan:
            slots = np.flatnonzero(batch.buckets[batch.order] & 1 == 0)
            cells, offsets = batch.with_falling_cells(batch.order[slots])
            # Reverse the alphabet so the descending scan can reuse the ascending scan's logic.
            cells.view(CELL)["symbol"] = level.top - cells.view(CELL)["symbol"]
            ranks = rank - 1 - np.arange(len(slots))
            rank = rank - len(slots)
            positions = batch.positions[batch.order[slots]]
            lcp = batch.common[slots]
            desc_scan.push(
                cells, offsets, ranks, seeds=True, position=positions, after=lcp
            )
        for batch in desc_scan:
            yield batch.positions[batch.order], batch.common

    def _seed(self, scan: InductionScan, block: _Block, ranked_lms: DiskQueue) -> None:
        """Seed ``scan`` with each LMS position and the symbols back to the previous one."""
        indices, _ = block.valleys()
        is_lms = block.symbols[indices] > 0
        columns = self._known(is_lms, ranked_lms)
        lengths = indices + 1 - np.insert((indices + ~is_lms)[:-1], 0, 0)
        cells = block.cells(self._depth)[-arrays.concat_ranges(-indices, lengths)]
        ranks, columns["position"] = (
            columns.pop("rank"),
            block.base + block.starts[indices],
        )
        scan.push(
            cells, arrays.lengths_to_offsets(lengths), ranks, seeds=True, **columns
        )

    @staticmethod
    def _known(is_lms: np.ndarray, ranked_lms: DiskQueue) -> dict[str, np.ndarray]:
        """Read the next ``_ranked_valleys`` rows as columns, filling in zeros for sentinels."""
        columns = {
            name: np.zeros(len(is_lms), np.uint16) for name in ("before", "after")
        }
        columns["rank"] = np.zeros(len(is_lms), np.int64)
        if is_lms.any():
            rows = ranked_lms.take(np.count_nonzero(is_lms))
            for name, values in columns.items():
                values[is_lms] = rows[name].to_numpy()
        return columns

    def _ranked_valleys(self, level: _Level) -> DiskQueue:
        """Return each LMS suffix's ``rank`` and LCPs with its neighbours, keyed by position."""
        ranked_lms, num_ranked = DiskQueue(self._disk), 0
        # At most half of the symbols are LMS positions, and about a third in natural language.
        is_sparse = level.size * self._depth <= 3 * _DIRECT_SORT_FACTOR * self._size
        sorted_lms = (
            self._compared(level) if is_sparse else self._induced(self._reduced(level))
        )
        for positions, lcp in sorted_lms:
            ordinals = num_ranked + np.arange(len(lcp))
            unknown_lcp = np.full_like(lcp, LONGEST)
            num_ranked += len(lcp)
            if is_sparse:
                ranked_lms.push(
                    key=positions, rank=ordinals, before=lcp, after=unknown_lcp
                )
            else:
                ranks = level.size - 1 - ordinals
                ranked_lms.push(
                    key=positions, rank=ranks, before=unknown_lcp, after=lcp
                )
        return ranked_lms

    def _compared(self, level: _Level) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort LMS suffixes by direct comparison; yield positions and LCPs in ascending order."""
        prefixes = DiskQueue(self._disk)
        for block in level.blocks():
            indices, _ = block.valleys()
            indices = indices[block.symbols[indices] > 0]
            starts = block.starts[indices]
            lengths = block.bytes_left()[indices].clip(max=self._depth)
            keys = arrays.substrings(block.data, starts, lengths)
            prefixes.push(key=keys, position=block.base + starts)
        for rows, lcp, _ in self._with_common(prefixes):
            yield rows["position"].to_numpy(), lcp

    def _reduced(self, level: _Level) -> _Level:
        """Build the reduced text by replacing each LMS substring with its lexicographic name.

        An LMS substring can only be a prefix of another if it ends its text, so names preserve
        suffix order.
        """
        substrings = DiskQueue(self._disk)
        names = DiskQueue(self._disk)
        dict_offsets = [0]

        def encode_substrings(block: _Block) -> pa.RecordBatch:
            starts, ends = block.stretches(*block.valleys())
            encoded = arrays.substrings(
                block.data, starts, ends - starts
            ).dictionary_encode()
            dict_offsets.append(dict_offsets[-1] + len(encoded.dictionary))
            substrings.push(key=encoded.dictionary, entry=np.arange(*dict_offsets[-2:]))
            return pa.record_batch(
                {"symbol": encoded.indices, "start": starts, "end": ends}
            )

        def assign_names(rows: pa.RecordBatch, count: int) -> pa.RecordBatch:
            return rows.set_column(
                0, "symbol", names.take(count)["name"].take(rows["symbol"])
            )

        encoded_blocks = SpillBuffer(self._disk, map(encode_substrings, level.blocks()))
        max_name = -1
        asc_lcps = DiskQueue(self._disk)
        desc_lcps = DiskQueue(self._disk)
        for rows, lcp, is_new in self._with_common(substrings):
            ranks = max_name + np.cumsum(is_new)
            names.push(key=rows["entry"], name=ranks)
            asc_lcps.push(key=ranks[is_new], common=lcp[is_new])
            desc_lcps.push(key=-ranks[is_new], common=lcp[is_new])
            max_name = int(ranks[-1])
        desc_lcps.push(key=np.array([-max_name - 1]), common=np.zeros(1, np.uint16))
        text = SpillBuffer(
            self._disk, map(assign_names, encoded_blocks, np.diff(dict_offsets))
        )

        def iter_blocks() -> Iterator[_Block]:
            for (base, data, _), rows in zip(self._spaced_texts(), text, strict=True):
                yield _Block(
                    base, data, *(column.to_numpy() for column in rows.columns)
                )

        size = sum(np.count_nonzero(rows["symbol"].to_numpy()) for rows in text)
        return _Level(iter_blocks, size, max_name, (asc_lcps, desc_lcps))

    def _with_common(self, queue: DiskQueue) -> Iterator[tuple]:
        """Yield sorted batches, each key's LCP with the previous key, and whether they differ."""
        last_key = pa.nulls(1, pa.large_binary())
        for rows in queue:
            keys = pa.concat_arrays([last_key, rows["key"]])
            last_key = rows["key"][-1:]
            data, offsets = arrays.get_binary_buffers(keys)
            lengths = np.diff(offsets).clip(max=self._depth)
            limits = np.minimum(lengths[:-1], lengths[1:])
            is_new = pc.not_equal(keys[:-1], keys[1:]).fill_null(True)
            lcp = common_prefix_lengths(data, offsets[:-2], offsets[1:-1], limits)
            yield rows, lcp, is_new.to_numpy(zero_copy_only=False)
