"""Tokenise a corpus into words once and store it in numbered blocks for multi-pass jobs.

Each block is one row of a table in the shared directory, holding the block's distinct word hashes
and a short dictionary code per token. A block's ID and ordering are fixed at write time, so a
retried task reads an identical block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, posexplode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from playmart.llm import arrays, bigrams, varints
from playmart.llm.blocks import Batches, split_into_blocks
from playmart.llm.texts import Texts, Words
from playmart.session import finished_step

BLOCK_BYTES = 8 << 20

BLOCK_SCHEMA = (
    "codes BINARY, commonest BINARY, others BINARY, words BINARY, lengths BINARY, "
    "text_hashes BINARY"
)

# Only this many of a block's most frequent words get a dictionary code. Code 0 is an escape: read
# the next entry of the ``others`` column instead.
_MAX_CODED_WORDS = 1 << 14

Block = pa.Table | pa.RecordBatch


class Corpus(NamedTuple):
    """``blocks`` has a ``block`` ID and ``BLOCK_SCHEMA`` columns; ``rows`` has one row per text."""

    blocks: DataFrame
    rows: DataFrame


def store_corpus(
    docs: DataFrame,
    feature_fn: Callable[[Texts, Words, np.ndarray], Sequence],
    feature_ddl: str,
) -> Corpus:
    """Split each ``text`` on ASCII whitespace and store the result, in one pass with no shuffle.

    The returned ``rows`` contain the other columns of ``docs``, ``text_hash`` (the text's
    ``xxhash64``), its ``block`` ID and index in that block (``place``), and the columns declared in
    ``feature_ddl``. ``feature_fn`` computes those from a batch of texts, their words and the word
    hashes. A null text has no words.
    """
    input_df = docs.select(
        "text", xxhash64("text").alias("text_hash"), *docs.drop("text").columns
    )
    feature_schema = StructType.fromDDL(feature_ddl)
    block_bytes = BLOCK_BYTES
    row_type = StructType([*input_df.drop("text").schema, *feature_schema]).toNullable()
    names = row_type.names
    types = to_arrow_schema(feature_schema).types

    def encode_partition(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, block_bytes):
            hashes, lengths, row_chunks = [], [], []
            for chunk in split_into_blocks([block], block_bytes // 8):
                words = Words(texts := Texts(chunk["text"]))
                hashes.append(bigrams.hash_words(words))
                lengths.append(words.counts)
                columns = map(pa.array, feature_fn(texts, words, hashes[-1]), types)
                row_chunks.append(
                    pa.StructArray.from_arrays([*chunk.columns[1:], *columns], names)
                )
            tokens = bigrams.tokens_from_hashes(
                np.concatenate(hashes), np.concatenate(lengths)
            )
            rows = arrays.list_array(
                pa.concat_arrays(row_chunks), np.array([0, len(block)])
            )
            yield encode_block(tokens, block["text_hash"].to_numpy()).append_column(
                "rows", rows
            )

    blocks = input_df.mapInArrow(
        encode_partition,
        StructType.fromDDL(BLOCK_SCHEMA).add("rows", ArrayType(row_type)),
    )
    blocks = finished_step(blocks.withColumn("block", monotonically_increasing_id()))
    rows = blocks.select("block", posexplode("rows").alias("place", "row"))
    return Corpus(blocks.drop("rows"), rows.select("block", "place", "row.*"))


def encode_block(tokens: bigrams.Tokens, hashes: np.ndarray) -> pa.RecordBatch:
    """Encode ``tokens`` and the per-text ``hashes`` as a single ``BLOCK_SCHEMA`` row."""
    most_frequent = np.argsort(-np.bincount(tokens.places))[:_MAX_CODED_WORDS]
    codes = np.zeros(len(tokens.words), "<u2")
    codes[most_frequent] = 1 + np.arange(len(most_frequent))
    codes = codes.take(tokens.places)
    return pa.record_batch(
        {
            "codes": [_to_byte_planes(codes)],
            "commonest": varints.pack(most_frequent),
            "others": [
                _to_byte_planes(tokens.places.compress(codes == 0).astype("<i4"))
            ],
            "words": varints.pack_hashes(tokens.words),
            "lengths": varints.pack(np.diff(tokens.offsets)),
            "text_hashes": [hashes.tobytes()],
        }
    )


def decoded(block: Block) -> bigrams.Tokens:
    """Decode the tokens from a block produced by ``encode_block``."""
    most_frequent, lengths = (
        varints.unpack(block[name])[0] for name in ("commonest", "lengths")
    )
    codes = _from_byte_planes(block["codes"][0].as_buffer(), "<u2")
    word_ids = np.insert(most_frequent, 0, 0).astype(np.int32)[codes]
    word_ids[np.flatnonzero(codes == 0)] = _from_byte_planes(
        block["others"][0].as_buffer(), "<i4"
    )
    return bigrams.Tokens(
        get_block_vocabulary(block), word_ids, arrays.lengths_to_offsets(lengths)
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by position (byte stream split), which compresses well and decodes quickly."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()


def _from_byte_planes(planes: pa.Buffer, dtype: str) -> np.ndarray:
    columns = np.split(np.frombuffer(planes, np.uint8), np.dtype(dtype).itemsize)
    return np.column_stack(columns).ravel().view(dtype)


def get_block_vocabulary(block: Block) -> np.ndarray:
    """Return the block's sorted distinct word hashes."""
    return varints.unpack_hashes(block["words"])[0]


def text_hashes(block: Block) -> np.ndarray:
    """Return the hash of each text in the block."""
    return np.frombuffer(block["text_hashes"][0].as_py(), np.int64)


def iter_blocks(batches: Batches) -> Batches:
    """Yield each block as a single-row batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
