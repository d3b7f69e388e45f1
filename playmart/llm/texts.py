"""Contiguous UTF-8 buffers for blocks of texts, with vectorised word splitting."""

from collections.abc import Iterable
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash

from playmart.llm import arrays

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, strings: pa.Array, lower: bool = False):
        """If ``lower`` is set, lowercase ASCII letters only."""
        data, self.offsets = arrays.get_binary_buffers(strings)
        self.raw = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def byte_strings(self) -> list[bytes]:
        """Return each text as bytes."""
        return [self.raw[start:end] for start, end in pairwise(self.offsets.tolist())]

    def strings(self) -> list[str]:
        """Decode each text, substituting replacement characters for invalid UTF-8."""
        return [text.decode(errors="replace") for text in self.byte_strings()]

    def among(self, values: Iterable[int]) -> np.ndarray:
        """Return a mask of the bytes that are in ``values``."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[list(values)] = 1
        return np.frombuffer(self.raw.translate(lookup_table.tobytes()), bool)

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80


class Words:
    """Texts split on ``separators``. ``offsets[i:i + 2]`` is the word index range of text ``i``."""

    def __init__(self, texts: Texts, separators: Iterable[int] = WHITESPACE):
        self.inside = ~texts.among(separators)
        in_word = np.append(self.inside, False)
        prev_in_word = np.insert(self.inside, 0, False)
        edges = in_word != prev_in_word
        edges[texts.offsets] = True
        self.starts = np.flatnonzero(edges & in_word)
        self.ends = np.flatnonzero(edges & prev_in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = arrays.offsets_to_parent_indices(self.offsets)
        word_bytes = pa.array(texts.data).filter(pa.array(self.inside)).to_numpy()
        self.strings = arrays.binary_array(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        indices, vocabulary = self.numbered()
        return xxh64(vocabulary)[indices]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - length + 1, 0)
        )


def xxh64(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    digests = map(
        xxhash.xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(strings))
