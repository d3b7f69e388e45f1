"""Byte-level BPE encoding and decoding of a corpus using a token-to-rank vocabulary."""

import base64
import hashlib
import os
from array import array
from collections.abc import Callable
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from playmart.llm import arrays
from playmart.llm.blocks import map_blocks
from playmart.llm.merges import RankQueue, apply_bpe_merges
from playmart.llm.pretokens import character_classes, pretoken_offsets
from playmart.llm.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Limits for the per-worker cache of encoded pre-tokens. They only affect performance.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 32

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Read a vocabulary file with one base64-encoded token and its rank per line.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the directory set by ``TOKENIZER_DIR``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = [line.split() for line in file.read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Codec:
    """Encodes and decodes blocks of texts inside a task."""

    def __init__(self, ranks: Ranks, classes: np.ndarray):
        self.classes = classes
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._decimals = pa.array([b"%d " % rank for rank in range(len(self._tokens))])
        self._known: dict[bytes, bytes] = {}

    def encode_pretokens(
        self, texts: Texts, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens at the given byte ``offsets``, returning token ids and id offsets."""
        pretokens = arrays.binary_array(texts.data, offsets).dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _MAX_CACHE_ENTRIES:
            # Frequent pre-tokens tend to appear early, so evict the newer half of the cache.
            self._known = dict(islice(self._known.items(), _MAX_CACHE_ENTRIES // 2))
        get_cached = self._known.get
        queue = RankQueue(len(self._tokens))
        packed_ids = [
            get_cached(pretoken) or self._learn(pretoken, queue)
            for pretoken in distinct
        ]
        data, byte_offsets = arrays.get_binary_buffers(
            pa.array(packed_ids, pa.large_binary()).take(pretokens.indices)
        )
        return data.view(np.int32), byte_offsets // 4

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        offsets = pretoken_offsets(texts, self.classes)
        ids, id_offsets = self.encode_pretokens(texts, offsets)
        return arrays.list_array(
            ids, id_offsets[np.searchsorted(offsets, texts.offsets)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return _decode_token_ids(id_lists, self._tokens)

    def id_digests(self, id_lists: pa.Array) -> list[str]:
        """Return the SHA-256 digest of each id list, serialized as space-separated decimals."""
        return _sha256_digests(
            pc.binary_slice(_decode_token_ids(id_lists, self._decimals), 0, -1)
        )

    def _learn(self, pretoken: bytes, queue: RankQueue) -> bytes:
        packed_ids = array(
            "i", apply_bpe_merges(pretoken, self._ranks, queue)
        ).tobytes()
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            self._known[pretoken] = packed_ids
        return packed_ids


def _decode_token_ids(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    data, offsets = arrays.get_binary_buffers(tokens)
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return arrays.binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])


def _sha256_digests(strings: pa.Array) -> list[str]:
    data, offsets = arrays.get_binary_buffers(strings)
    return [
        hashlib.sha256(data[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]


def broadcast_codec(spark: SparkSession, ranks: Ranks) -> Callable[[], Codec]:
    """Broadcast a vocabulary and return a function that tasks call to get their worker's codec."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    broadcast = spark.sparkContext.broadcast(
        {"ranks": ranks, "classes": character_classes()}
    )

    def get_codec() -> Codec:
        # Workers reuse broadcast values across tasks, so the codec and its cache are reused too.
        worker_state = broadcast.value
        if "codec" not in worker_state:
            worker_state["codec"] = Codec(
                worker_state["ranks"], worker_state["classes"]
            )
        return worker_state["codec"]

    return get_codec


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``token_ids`` to ``docs``, without special tokens. Null or empty text has no tokens."""
    get_codec = broadcast_codec(docs.sparkSession, ranks)
    return map_blocks(
        docs,
        ["text"],
        lambda strings: [get_codec().encode(Texts(strings))],
        "token_ids ARRAY<INT>",
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A null or out-of-vocabulary id raises an error.
    """
    get_codec = broadcast_codec(df.sparkSession, ranks)
    return map_blocks(
        df, ["token_ids"], lambda ids: [get_codec().decode(ids)], "decoded BINARY"
    )


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode ``docs`` in one pass, adding checksums for auditing.

    Adds ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``. The last is the digest
    of the decoded bytes, so it matches the digest of the input text.

    Duplicate rows are preserved, and other columns pass through unless a result column has the same
    name. Empty input returns no rows.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks)

    def round_trip_block(strings: pa.Array) -> list:
        ids = get_codec().encode(Texts(strings))
        return [
            ids,
            ids.value_lengths(),
            get_codec().id_digests(ids),
            _sha256_digests(get_codec().decode(ids)),
        ]

    result_ddl = "token_ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return map_blocks(docs, ["text"], round_trip_block, result_ddl)
