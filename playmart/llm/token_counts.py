"""Incremental token counting that avoids re-encoding the whole document after an edit.

Each document has a segment tree over its pre-tokens, whose nodes sum character and token counts. An
edit looks up the affected leaves by character position, re-encodes only those and any context that
can shift their boundaries, and updates the sums in their ancestors.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from playmart.llm import arrays
from playmart.llm.blocks import map_blocks
from playmart.llm.bpe import Codec, Ranks, broadcast_codec
from playmart.llm.pretokens import LOOKAHEAD, pretoken_offsets
from playmart.llm.texts import Texts

# (start, exclusive end, replacement), with positions in code points.
Edit = tuple[int, int, str | None]

_EDIT_RESULT_SCHEMA = "text STRING, token_tree BINARY, n_tokens BIGINT, n_edits BIGINT, n_reencoded BIGINT"


class TokenTree:
    """Segment tree of character and token counts, where each leaf covers whole pre-tokens.

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. A leaf initially holds one
    pre-token and may hold zero or several after edits, so the tree never changes shape.
    """

    def __init__(self, leaves: np.ndarray):
        self._first_leaf = capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        self._sums = np.zeros((2 * capacity, 2), np.int32)
        self._sums[capacity : capacity + len(leaves)] = leaves
        self._add_up(capacity, 2 * capacity)

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return int(self._sums[1, 1])

    def leaves(self) -> np.ndarray:
        """Return the character and token counts of the non-empty leaves."""
        leaves = self._sums[self._first_leaf :]
        return leaves[leaves[:, 0] > 0]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return ``(node, start, end)`` for the leaf at ``position``, clamped to the text."""
        char_counts = self._sums[:, 0]
        position = max(0, min(position, char_counts[1] - 1))
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= start + char_counts[node]:
                start += int(char_counts[node])
                node += 1
        return node, start, start + int(char_counts[node])

    def replace(self, first: int, last: int, pretokens: np.ndarray) -> None:
        """Overwrite leaves ``first`` to ``last`` inclusive, distributing ``pretokens`` evenly."""
        self._sums[first : last + 1] = 0
        nodes = np.linspace(first, last + 1, len(pretokens), endpoint=False).astype(
            np.int64
        )
        np.add.at(self._sums, nodes, pretokens)
        self._add_up(first, last + 1)

    def _add_up(self, start: int, end: int) -> None:
        sums = self._sums
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            sums[start:end] = (
                sums[2 * start : 2 * end : 2] + sums[2 * start + 1 : 2 * end : 2]
            )


def _measure_pretokens(codec: Codec, texts: Texts, offsets: np.ndarray) -> np.ndarray:
    """Return the character and token counts of the pre-tokens at the given byte offsets."""
    _, id_offsets = codec.encode_pretokens(texts, offsets)
    char_counts = arrays.segment_sums(texts.character_starts()[: offsets[-1]], offsets)
    return np.column_stack([char_counts, np.diff(id_offsets)]).astype(np.int32)


def build_leaves(codec: Codec, texts: Texts) -> list[np.ndarray]:
    """Build the segment tree leaves for each text."""
    offsets = pretoken_offsets(texts, codec.classes)
    leaves = _measure_pretokens(codec, texts, offsets)
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(offsets, texts.offsets))
    ]


def recount_tokens(
    codec: Codec, text: str, leaves: np.ndarray, edits: Sequence[Edit]
) -> tuple[str, bytes, int, int, int]:
    """Apply ``edits`` to ``text`` and update its token count incrementally.

    Return the edited text, serialised leaves, token count, edit count and number of characters
    re-encoded.
    """
    if not edits:
        return text, leaves.tobytes(), int(leaves[:, 1].sum()), 0, 0
    tree = TokenTree(leaves)
    pending = _normalise_edits(edits, len(text))[::-1]
    n_reencoded = 0
    copy_starts = [0, *(end for _, end, _ in reversed(pending))]
    parts = [
        text[pos:start] + replacement
        for pos, (start, _, replacement) in zip(copy_starts, reversed(pending))
    ]
    text = "".join(parts) + text[copy_starts[-1] :]

    # The tree matches the edited text up to the next edit; ``shift`` is the net length change so far.
    shift = 0
    while pending:
        first, start, _ = tree.leaf_at(pending[-1][0] + shift - LOOKAHEAD - 1)
        target_end = pending[-1][0] + shift
        length_delta = 0
        while True:
            last, _, end = tree.leaf_at(target_end)
            if pending and pending[-1][0] + shift <= end + LOOKAHEAD:
                edit_start, edit_end, replacement = pending.pop()
                target_end = max(target_end, edit_end + shift)
                length_delta += len(replacement) - (edit_end - edit_start)
            elif (
                pretokens := _reencode(codec, text, start, end + length_delta)
            ) is None:
                target_end = 2 * end - start
            else:
                break
        tree.replace(first, last, pretokens)
        shift = shift + length_delta
        n_reencoded = n_reencoded + end + length_delta - start
    return text, tree.leaves().tobytes(), tree.tokens, len(edits), n_reencoded


def _normalise_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    """Sort edits by position and clamp them so they are in bounds and do not overlap."""
    normalised, prev_end = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[:2]):
        start = min(max(start, prev_end), text_length)
        prev_end = min(max(end, start), text_length)
        normalised.append((start, prev_end, replacement or ""))
    return normalised


def _reencode(codec: Codec, text: str, start: int, end: int) -> np.ndarray | None:
    """Re-encode ``text[start:end]`` and return the character and token counts per pre-token.

    ``start`` must be a pre-token boundary. Return None if ``end`` is not a boundary.
    """
    region = Texts(pa.array([text[start : end + LOOKAHEAD]], pa.large_string()))
    offsets = pretoken_offsets(region, codec.classes)
    size = len(text[start:end].encode())
    return (
        _measure_pretokens(codec, region, offsets[offsets <= size])
        if size in offsets
        else None
    )


def _repair_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` so that character positions are well defined."""
    return docs.withColumn("text", make_valid_utf8("text"))


def count_tokens(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, along with the ``token_tree`` to store for ``apply_edits``.

    A null or empty text has no tokens. Only the tree's leaves are stored.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks)

    def count_block(strings: pa.Array) -> list[list]:
        trees = build_leaves(get_codec(), Texts(strings))
        return [
            [leaves.tobytes() for leaves in trees],
            [leaves[:, 1].sum() for leaves in trees],
        ]

    return map_blocks(
        _repair_utf8(docs), ["text"], count_block, "token_tree BINARY, n_tokens BIGINT"
    )


def apply_edits(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply each row's ``edits`` and update ``text``, ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of (``start``, ``end``, ``replacement``) structs, with positions in the
    original text. Any part of a range that is out of bounds or overlaps an earlier edit is ignored,
    as is an edit missing either position. A null text or replacement is treated as empty.
    ``n_edits`` is the number of edits and ``n_reencoded`` the number of characters re-encoded.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks)

    def edit_row(
        text: str, tree: bytes | None, edits: list[dict | None] | None
    ) -> tuple:
        if tree is None:
            (leaves,) = build_leaves(get_codec(), Texts(pa.array([text])))
        else:
            leaves = np.frombuffer(tree, np.int32).reshape(-1, 2)
        edit_tuples = [
            (edit["start"], edit["end"], edit["replacement"])
            for edit in edits or []
            if edit
        ]
        return recount_tokens(
            get_codec(),
            text,
            leaves,
            [edit for edit in edit_tuples if None not in edit[:2]],
        )

    def edit_block(strings: pa.Array, trees: pa.Array, edits: pa.Array) -> list[tuple]:
        rows = map(
            edit_row, Texts(strings).strings(), trees.to_pylist(), edits.to_pylist()
        )
        return list(zip(*rows))

    return map_blocks(
        _repair_utf8(docs),
        ["text", "token_tree", "edits"],
        edit_block,
        _EDIT_RESULT_SCHEMA,
    )


def count_and_edit(
    docs: DataFrame, ranks: Ranks, get_edits: Callable[[str], Sequence[Edit]]
) -> DataFrame:
    """Combine ``count_tokens`` and ``apply_edits`` in one pass, using edits from ``get_edits``.

    ``n_tokens_before`` is the token count of the original text.

    Duplicate rows are preserved, other columns pass through unless they share a name with a result
    column, and empty input produces no rows.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks)

    def process_block(strings: pa.Array) -> list[tuple]:
        texts = Texts(strings)
        rows = [
            (
                leaves[:, 1].sum(),
                *recount_tokens(get_codec(), text, leaves, get_edits(text)),
            )
            for text, leaves in zip(texts.strings(), build_leaves(get_codec(), texts))
        ]
        return list(zip(*rows))

    return map_blocks(
        _repair_utf8(docs),
        ["text"],
        process_block,
        f"n_tokens_before BIGINT, {_EDIT_RESULT_SCHEMA}",
    )
