"""Varint encoding of integer sequences, which reduces shuffle size to a few bytes per value.

Each byte stores seven bits, least significant group first; the high bit is the continuation bit.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays

# Low-order hash bytes stored raw: they are effectively random even between a block's sorted hashes.
_RANDOM_BYTES = 5


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative ``values`` into one byte string per sequence.

    ``offsets`` delimits the sequences; by default all values form a single sequence.
    """
    values = values.astype(np.uint64)
    width = -(-int(values.max(initial=1)).bit_length() // 7)
    digits = np.empty((len(values), width), np.uint8)
    used = np.ones((len(values), width), bool)
    for i in range(width):
        has_more = values > 127
        digits[:, i] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        used[:, i + 1 : i + 2] = has_more[:, None]
        values >>= 7
    data = digits.compress(used.ravel())
    starts = np.insert(np.flatnonzero(data < 128) + 1, 0, 0)
    byte_offsets = starts[[0, -1] if offsets is None else offsets]
    return arrays.binary_array(data, byte_offsets).cast(pa.binary())


def unpack(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint byte strings into flattened values and sequence offsets."""
    data, byte_offsets = _get_binary_parts(strings)
    last_indices = np.flatnonzero(data < 128)
    lengths = np.diff(last_indices, prepend=-1)
    values = data[last_indices].astype(np.int64)
    for i in range(1, lengths.max(initial=0)):
        low_bits = data.take(last_indices - i, mode="clip") & 127
        values = np.where(lengths > i, values << 7 | low_bits, values)
    return values, np.searchsorted(last_indices, byte_offsets)


def _get_binary_parts(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    return arrays.get_binary_buffers(strings)


def pack_small(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode the same bytes as ``pack``; faster if most values are below 128, slower otherwise."""
    values = values.astype(np.uint64)
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    # Only multi-byte values need splitting into continuation bytes ahead of their last byte.
    last_bytes = values.astype(np.uint8)
    multibyte_indices = np.flatnonzero(values > 127)
    multibyte = values[multibyte_indices]
    width = (int(multibyte.max(initial=1)).bit_length() - 1) // 7
    digits = np.empty((len(multibyte), width), np.uint8)
    used = np.empty((len(multibyte), width), bool)
    n_extra = np.zeros(len(multibyte), np.uint8)
    for i in range(width):
        digits[:, i] = multibyte >> 7 * i
        used[:, i] = has_more = multibyte >= 128 << 7 * i
        n_extra += has_more
    last_bytes[multibyte_indices] = multibyte >> 7 * n_extra
    extra_offsets = arrays.lengths_to_offsets(n_extra)
    data, is_last = (
        np.ones(len(values) + extra_offsets[-1], dtype) for dtype in (np.uint8, bool)
    )
    continuations = np.repeat(multibyte_indices, n_extra) + np.arange(extra_offsets[-1])
    data[continuations], is_last[continuations] = (
        digits.compress(used.ravel()) | 128,
        False,
    )
    data[is_last] = last_bytes
    byte_offsets = offsets + extra_offsets[np.searchsorted(multibyte_indices, offsets)]
    return arrays.binary_array(data, byte_offsets).cast(pa.binary())


def unpack_small(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the same values as ``unpack``; faster if most are below 128, slower otherwise."""
    data, byte_offsets = _get_binary_parts(strings)
    continuations = np.flatnonzero(data > 127)
    values = data.compress(data < 128).astype(np.int64)
    runs = arrays.run_offsets(
        value_indices := continuations - np.arange(len(continuations))
    )
    multibyte_indices = value_indices[runs[:-1]]
    ends = runs[1:]
    n_extra = np.diff(runs)
    digits = data[continuations] & 127
    for i in range(1, n_extra.max(initial=0) + 1):
        values[multibyte_indices] = values[multibyte_indices] << 7 | digits[ends - i]
        active = np.flatnonzero(n_extra > i)
        multibyte_indices = multibyte_indices[active]
        ends = ends[active]
        n_extra = n_extra[active]
    return values, byte_offsets - np.searchsorted(continuations, byte_offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Delta-encode ascending sequences, then varint-encode the deltas with ``pack``."""
    return pack(_delta_encode(values, offsets), offsets)


def unpack_ascending(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending``."""
    return _delta_decode(*unpack(strings))


def _delta_encode(values: np.ndarray, offsets: np.ndarray | None) -> np.ndarray:
    deltas = np.diff(values, prepend=0)
    if offsets is not None:
        starts = offsets[offsets < len(values)]
        deltas[starts] = values[starts]
    return deltas


def _delta_decode(
    deltas: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefix_sums = arrays.lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode sequences of sorted 63-bit hashes, faster and more compactly than ``pack_ascending``.

    Each sequence is stored as a four-byte length, the raw low bytes of each hash, and the
    delta-encoded high bytes.
    """
    offsets = np.array([0, len(hashes)]) if offsets is None else offsets
    lengths = np.diff(offsets).astype("<u4").view(np.uint8)
    low_bytes = _low_bytes(np.ascontiguousarray(hashes, "<i8")).copy().view(np.uint8)
    return pc.binary_join_element_wise(
        arrays.binary_array(lengths, 4 * np.arange(len(offsets))).cast(pa.binary()),
        arrays.binary_array(low_bytes, _RANDOM_BYTES * offsets).cast(pa.binary()),
        pack_small(_delta_encode(hashes >> 8 * _RANDOM_BYTES, offsets), offsets),
        b"",
    )


def unpack_hashes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_hashes``."""
    data, byte_offsets = _get_binary_parts(strings)
    lengths = (
        data[byte_offsets[:-1, None] + np.arange(4)]
        .view("<u4")
        .ravel()
        .astype(np.int64)
    )
    starts = byte_offsets[:-1] + 4
    sizes = _RANDOM_BYTES * lengths
    packed_deltas = arrays.substrings(
        data, starts + sizes, byte_offsets[1:] - starts - sizes
    )
    hashes, offsets = _delta_decode(*unpack_small(packed_deltas))
    hashes <<= 8 * _RANDOM_BYTES
    low_bytes = arrays.get_binary_buffers(arrays.substrings(data, starts, sizes))[0]
    _low_bytes(hashes)[:] = low_bytes.view(f"V{_RANDOM_BYTES}")
    return hashes, offsets


def _low_bytes(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(
        [("low", f"V{_RANDOM_BYTES}"), ("high", f"V{8 - _RANDOM_BYTES}")]
    )["low"]
