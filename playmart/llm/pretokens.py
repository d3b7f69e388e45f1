r"""Split texts into the pre-tokens that byte-level BPE encodes independently.

Boundaries match the standard split pattern, vectorised over a whole block of texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.texts import Texts

# A pre-token's end depends on at most this many characters after it, and on none before the token.
LOOKAHEAD = 2

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_SURROGATES = slice(0xD800, 0xE000)
# Arrow treats these four control characters as whitespace; the split pattern does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other.

    Uses Arrow's Unicode tables, so characters from newer Unicode versions do not count as letters.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes)), _SURROGATES)
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    classes[_INFORMATION_SEPARATORS] = _OTHER
    return classes


def pretoken_offsets(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pre-tokens, using the ``character_classes`` lookup table."""
    if not texts.raw:
        return np.zeros(1, np.int64)
    byte_classes = _classify_bytes(texts, classes)
    is_text_start = np.zeros(len(byte_classes) + 1, bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. Only a space joins the next pre-token.
    is_whitespace = byte_classes == _SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_boundary[last_whitespace + 1] = texts.data[last_whitespace] != ord(" ")
    while (is_continuation := (texts.data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace = last_whitespace - is_continuation
    is_boundary[last_whitespace] = True

    for contraction in _CONTRACTION.finditer(texts.raw):
        start, end = contraction.span()
        if is_boundary[start] and not is_text_start[start + 1 : end].any():
            is_boundary[start + 1], is_boundary[end] = False, True
    return np.flatnonzero(is_boundary)


def _classify_bytes(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    data = texts.data
    ascii_classes = classes[:128].tobytes() + bytes([_OTHER]) * 128
    byte_classes = np.frombuffer(texts.raw.translate(ascii_classes), np.uint8).copy()
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[(widths == width) & (lead_offsets + width <= len(data))]
        if len(starts):
            code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
            for i in range(1, width):
                code_points = code_points << 6 | data[starts + i] & 0x3F
            byte_classes[starts[:, None] + np.arange(width)] = classes.take(
                code_points, mode="clip"
            )[:, None]
    return byte_classes
