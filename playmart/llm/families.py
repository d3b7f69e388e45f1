"""Cluster exact and near-duplicate texts into families using MinHash over word trigrams.

Texts are linked when they share about half of their trigrams. This is much looser than a SimHash
distance threshold because even a heavily edited copy would let a language model recognise a text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    size,
    substring,
    xxhash64,
)

from playmart.llm import minhash
from playmart.llm.blocks import Batches
from playmart.llm.token_blocks import Corpus, decoded, iter_blocks, text_hashes
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup_join
from playmart.session import passing_steps

_BAND_LENGTH = 4
_MIN_SIMILARITY = 0.5


def _compute_batch_signatures(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        words, word_indices, offsets = decoded(block)
        signatures = minhash.compute_signatures(
            words.view(np.uint64).take(word_indices), offsets
        )
        yield pa.record_batch(
            {"text_hash": text_hashes(block), "signature": signatures}
        )


def with_families(corpus: Corpus) -> DataFrame:
    """Return the rows of a stored corpus with a ``family`` cluster ID column.

    The ID is the smallest ``text_hash`` in the connected component. Each text is compared only with
    the representative of each of its LSH buckets, so a skewed bucket yields no more pairs than texts.
    """
    with passing_steps(corpus.rows.sparkSession) as checkpoint:
        signatures = corpus.blocks.mapInArrow(
            _compute_batch_signatures, "text_hash BIGINT, signature BINARY"
        )
        signatures = checkpoint(signatures.distinct())
        representatives = checkpoint(_get_bucket_representatives(signatures))
        components = find_connected_components(
            checkpoint(_links(signatures, representatives))
        ).toDF("text_hash", "family")
    joined = lookup_join(corpus.rows, components, ["text_hash"])
    return joined.withColumn("family", coalesce("family", "text_hash"))


def _buckets(signatures: DataFrame) -> DataFrame:
    starts = range(1, 2 * minhash.SIGNATURE_LENGTH, 2 * _BAND_LENGTH)
    bands = [
        xxhash64(lit(pos), substring("signature", pos, 2 * _BAND_LENGTH))
        for pos in starts
    ]
    return signatures.select("text_hash", explode(array(*bands)).alias("bucket"))


def _get_bucket_representatives(signatures: DataFrame) -> DataFrame:
    hash_bounds = F.min("text_hash").alias("first"), F.max("text_hash").alias("last")
    buckets = _buckets(signatures).groupBy("bucket").agg(*hash_bounds)
    return buckets.filter(col("first") != col("last")).drop("last")


def _links(signatures: DataFrame, representatives: DataFrame) -> DataFrame:
    pairs = lookup_join(
        _buckets(signatures), representatives, ["bucket"], "inner"
    ).select("text_hash", "first")
    pairs = pairs.filter(col("text_hash") != col("first")).distinct()

    pairs = lookup_join(
        pairs.join(signatures, "text_hash"),
        signatures.toDF("first", "other"),
        ["first"],
    )
    matching_positions = F.filter(
        lit(list(range(1, 2 * minhash.SIGNATURE_LENGTH, 2))),
        lambda pos: substring("signature", pos, 2) == substring("other", pos, 2),
    )
    edges = pairs.filter(
        size(matching_positions) >= _MIN_SIMILARITY * minhash.SIGNATURE_LENGTH
    )
    return edges.select("text_hash", "first")
