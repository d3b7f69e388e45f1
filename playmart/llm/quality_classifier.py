"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between
good and bad texts. A linear model with hinge loss is fitted on those vectors by dual coordinate
descent (Hsieh et al., 2008). There are two feature families: word n-grams and word-shape n-grams.
The latter generalise to words and languages that the labels do not cover.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    signum,
    size,
    when,
    xxhash64,
)

from playmart.llm import arrays
from playmart.llm.blocks import Batches, split_into_blocks, map_blocks
from playmart.llm.texts import Texts, Words
from playmart.session import checkpoint_to_parquet

# Each feature family is hashed to this many bits; the families occupy adjacent index ranges.
FAMILY_BITS = 17
NUM_FEATURES = 2 << FAMILY_BITS

# Ignore n-grams that occur in fewer training texts than this, to avoid overfitting.
_MIN_DOC_FREQUENCY = 3


def _build_byte_shapes() -> np.ndarray:
    """Map ASCII uppercase to "A", digits to "0", lowercase and non-ASCII to "a"; keep the rest."""
    shapes = np.arange(256, dtype=np.uint64)
    for first, last in ("AZ", "09", "az"):
        shapes[ord(first) : ord(last) + 1] = ord(first)
    shapes[128:] = ord("a")
    return shapes


_SHAPES = _build_byte_shapes()


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The last weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray


def extract_binary_features(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array, with per-text offsets.

    Features are word unigrams and bigrams, and shape unigrams to trigrams. A shape encodes the
    classes of a word's first and last characters, and whether the word repeats the previous one.
    """
    texts = Texts(strings)
    words = Words(texts)
    word_hashes = words.hashes()
    bigram_idx = words.windows(2)
    trigram_idx = words.windows(3)
    shapes = (
        _SHAPES[texts.data[words.starts]] << 9
        | _SHAPES[texts.data[words.ends - 1]] << 1
    )
    shapes[bigram_idx + 1] |= word_hashes[bigram_idx] == word_hashes[bigram_idx + 1]
    unigram_idx = np.arange(len(words))
    ngrams = [
        (0, unigram_idx, word_hashes),
        (
            0,
            bigram_idx,
            arrays.combine_hashes(word_hashes[bigram_idx], word_hashes[bigram_idx + 1]),
        ),
        (1, unigram_idx, arrays.combine_hashes(shapes, shapes << 32)),
        (
            1,
            bigram_idx,
            arrays.combine_hashes(shapes[bigram_idx], shapes[bigram_idx + 1]),
        ),
        (
            1,
            trigram_idx,
            arrays.combine_hashes(
                shapes[trigram_idx] << 32 | shapes[trigram_idx + 1],
                shapes[trigram_idx + 2],
            ),
        ),
    ]
    row_starts = words.owners.astype(np.uint32) * NUM_FEATURES
    flat_indices = [
        row_starts[starts]
        + (family << FAMILY_BITS)
        + (hashes >> 64 - FAMILY_BITS).astype(np.uint32)
        for family, starts, hashes in ngrams
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[arrays.run_offsets(flat_indices)[:-1]]
    offsets = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1, dtype=np.uint32) * NUM_FEATURES
    )
    return (flat_indices % NUM_FEATURES).astype(np.int32), offsets


def _scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, scaled to L2 norm at most 1 per text and family."""
    values = ratios[features]
    group_offsets = arrays.run_offsets(
        2 * arrays.offsets_to_parent_indices(offsets) + (features >> FAMILY_BITS)
    )
    norms = np.sqrt(1 + np.add.reduceat(values**2, group_offsets[:-1]))
    return values / np.repeat(norms, np.diff(group_offsets))


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    most_passes: int = 40,
) -> np.ndarray:
    """Fit a linear SVM and return ``num_features`` weights followed by the bias.

    Minimises half their squared L2 norm plus ``cost`` times the hinge loss. Each example is a pair
    of distinct feature indices and their values; ``labels`` are 1 or -1.
    """
    weights = np.zeros(num_features + 1)
    duals = np.zeros(len(examples))
    hessian_diag = [1 + float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(most_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = labels[i] * (weights.take(features) @ values + weights[-1]) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0), cost)
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * labels[i]
                weights[features] += step * values
                weights[-1] += step
                duals[i], max_gradient = new_dual, max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``sign`` and ``features`` for a sample of the labelled documents."""
    vote = when(col("quality") == 1, 1).when(col("quality") == 0, -1)
    majority_labels = (
        labels.groupBy("doc_id")
        .agg(signum(F.sum(vote)).alias("sign"))
        .filter("sign != 0")
    )
    majority_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    train_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    train_df = train_df.groupBy("doc_id", "sign").agg(F.max("text").alias("text"))

    def extract_features(strings: pa.Array) -> list[pa.Array]:
        return [arrays.list_array(*extract_binary_features(strings))]

    return checkpoint_to_parquet(
        map_blocks(train_df, ["text"], extract_features, "features ARRAY<INT>").drop(
            "text"
        )
    )


def _count_features_by_class(train_df: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in the bad (row 0) and good (row 1) classes."""
    occurrences = train_df.select("sign", explode("features").alias("feature"))
    is_good = col("sign") > 0
    count_exprs = count_if(~is_good).alias("bad"), count_if(is_good).alias("good")
    doc_freqs = occurrences.groupBy("feature").agg(*count_exprs).toArrow()
    counts = np.zeros((2, NUM_FEATURES))
    counts[:, doc_freqs["feature"].to_numpy()] = (
        doc_freqs["bad"].to_numpy(),
        doc_freqs["good"].to_numpy(),
    )
    return counts


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    Smoothing is proportional to class size, so a feature with no evidence gets zero.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    p_bad, p_good = (counts + 2 * class_totals / class_totals.sum()) / class_totals
    return np.where(
        counts.sum(axis=0) >= _MIN_DOC_FREQUENCY, np.log(p_good / p_bad), 0
    ).astype(np.float32)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    most_indicators: int = 1 << 25,
    cost: float = 4.0,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled in order of hashed id, up to ``max_rows`` rows and ``most_indicators``
    features in total (distinct n-grams per text, summed). A single task holds these in memory at
    eight bytes each. Null labels and labels with no matching document are ignored. Duplicate labels
    are resolved by majority vote, and ties are dropped. Documents that share an id are deduplicated
    by taking the maximum text. If either class has no examples, the model scores every document
    0.5 and so rejects nothing.
    """
    train_df = _sample_training_rows(docs, labels, max_rows).withColumn(
        "turn", xxhash64("doc_id")
    )
    row_stats = (
        train_df.select("turn", "sign", size("features").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    row_stats = row_stats.filter(
        np.cumsum(row_stats["size"].to_numpy()) <= most_indicators
    )
    if len(row_stats["sign"].unique()) < 2:
        return QualityModel(
            np.zeros(NUM_FEATURES, np.float32), np.zeros(NUM_FEATURES + 1, np.float32)
        )
    train_df = train_df.filter(col("turn") <= row_stats["turn"][-1].as_py())
    ratios = log_count_ratios(_count_features_by_class(train_df))

    def train_partition(batches: Batches) -> Batches:
        examples, targets = [], []
        for block in split_into_blocks(batches, 1 << 20):
            features = block["features"].flatten().to_numpy()
            offsets = arrays.lengths_to_offsets(
                block["features"].value_lengths().to_numpy()
            )
            values = _scale_features(features, offsets, ratios)
            examples += [
                (features[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
            targets += block["sign"].to_pylist()
        weights = dual_coordinate_descent(
            examples, np.array(targets), NUM_FEATURES, cost
        )
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sparse_weights = (
        train_df.repartition(1)
        .sortWithinPartitions("doc_id")
        .select("features", "sign")
        .mapInArrow(train_partition, "feature BIGINT, weight DOUBLE")
        .toArrow()
    )
    weights = np.zeros(NUM_FEATURES + 1, np.float32)
    weights[sparse_weights["feature"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return QualityModel(ratios, weights)


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``, else 0) to ``docs``.

    The score depends only on the document's full text. Null and empty texts are scored by the bias
    alone. Duplicate rows are preserved, as are other columns unless they share a name with an
    output column. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )

    def score_block(strings: pa.Array) -> list[np.ndarray]:
        ratios, weights = broadcast_model.value
        features, offsets = extract_binary_features(strings)
        terms = _scale_features(features, offsets, ratios) * weights[features]
        margins = (
            np.bincount(arrays.offsets_to_parent_indices(offsets), terms, len(strings))
            + weights[-1]
        )
        return [(1 + np.tanh(margins)) / 2]

    scored_df = map_blocks(docs, ["text"], score_block, "score DOUBLE")
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
