"""MinHash signatures of word trigrams (Broder, 1997)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from playmart.llm import arrays

SIGNATURE_LENGTH = 96

_SEEDS = np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)
_MULTIPLIERS = arrays.combine_hashes(_SEEDS, _SEEDS).astype(np.uint32) | 1
# Process texts in batches of about this many words so their trigrams stay in the CPU cache.
_BATCH_WORDS = 1 << 16


def compute_signatures(word_hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's MinHash signature as packed uint16 values, all zero if it has no words."""
    batches = pairwise(arrays.run_offsets(offsets[:-1] // _BATCH_WORDS))
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_LENGTH), np.uint16)
    for start, end in batches:
        bounds = offsets[start : end + 1]
        signatures[start:end] = _compute_min_hashes(
            word_hashes[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
    data = signatures.ravel().view(np.uint8)
    return arrays.binary_array(
        data, np.arange(len(signatures) + 1) * 2 * SIGNATURE_LENGTH
    ).cast(pa.binary())


def _compute_min_hashes(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    trigrams = word_hashes
    for _ in range(2):
        shifted = np.insert(trigrams, 0, 0)
        shifted[offsets] = 0
        trigrams = arrays.combine_hashes(shifted[:-1], word_hashes)
    trigrams = trigrams.astype(np.uint32)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(trigrams)
    min_hashes = np.zeros((len(has_words), SIGNATURE_LENGTH), np.uint32)
    for i, multiplier in enumerate(_MULTIPLIERS):
        min_hashes[has_words, i] = np.minimum.reduceat(
            np.multiply(trigrams, multiplier, permuted), starts
        )
    return min_hashes
