"""Genre prediction from audio features with a leave-one-out Gaussian naive Bayes classifier.

The model is fitted in a single aggregation: the count, sum and sum of squares of each audio feature
per genre. Before a labelled track is scored, its contribution is subtracted from these statistics,
which is equivalent to fitting on all other tracks. This prevents label leakage and makes every
labelled track a held-out test example. Missing values are omitted from the likelihood.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    log,
    struct,
    transform,
    when,
)

from playmart.functions.columns import explode_buckets, hash_bucket
from playmart.functions.numbers import null_to_zero, round_score
from playmart.functions.text import name_key
from playmart.operators.joins import lookup_join
from playmart.schemas import AUDIO_COLUMNS
from playmart.session import checkpoint, checkpoint_to_parquet

# Approximate number of genres scored per block. Each track keeps its best candidate per block.
GENRES_PER_BLOCK = 256

# Valid range per audio feature, defaulting to [0, 1]. Out-of-range values are treated as missing.
_VALID_RANGES = {"loudness": (-60.0, 5.0), "tempo": (0.0, 300.0)}

# Pseudo-count of the uniform prior added to each genre to prevent zero variance.
_PRIOR_WEIGHT = 0.1


def predict_genres(tracks: DataFrame) -> DataFrame:
    """Predict each track's genre. ``filled_genre`` is ``known_genre``, else ``predicted_genre``."""
    features = [_min_max_scale(name).alias(name) for name in AUDIO_COLUMNS]
    examples = checkpoint(
        tracks.select("track_id", name_key("genre").alias("known_genre"), *features)
    )
    genre_stats = checkpoint_to_parquet(_aggregate_genre_stats(examples))
    return (
        _score_other_genres(examples, genre_stats)
        .union(_score_own_genre(examples, genre_stats))
        .groupBy("track_id", "known_genre")
        .agg(F.min("candidate")["genre"].alias("predicted_genre"))
        .withColumn("filled_genre", coalesce("known_genre", "predicted_genre"))
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled tracks and the majority-class baseline."""
    genre_counts = (
        predictions.filter(isnotnull("known_genre"))
        .groupBy("known_genre")
        .agg(
            F.count("*").alias("tracks"),
            count_if(col("predicted_genre") == col("known_genre")).alias("correct"),
        )
    )
    return genre_counts.agg(
        null_to_zero(F.sum("tracks")).alias("labelled_tracks"),
        (F.sum("correct") / F.sum("tracks")).alias("accuracy"),
        (F.max("tracks") / F.sum("tracks")).alias("commonest_genre_share"),
    )


def _min_max_scale(name: str) -> Column:
    low, high = _VALID_RANGES.get(name, (0.0, 1.0))
    return when(col(name).between(low, high), (col(name) - low) / (high - low))


def _sufficient_stat_terms() -> dict[str, Column]:
    """Map each sufficient statistic to one track's contribution, or null for a missing value."""
    terms = {"tracks": lit(1)}
    for name in AUDIO_COLUMNS:
        value = col(name)
        terms[f"{name}_count"] = when(value.isNotNull(), 1)
        terms[f"{name}_sum"] = value
        terms[f"{name}_squares"] = value * value
    return terms


def _aggregate_genre_stats(examples: DataFrame) -> DataFrame:
    return (
        examples.filter(isnotnull("known_genre"))
        .groupBy(col("known_genre").alias("genre"))
        .agg(
            *[
                null_to_zero(F.sum(term)).alias(name)
                for name, term in _sufficient_stat_terms().items()
            ]
        )
    )


def _with_moments(genre_stats: DataFrame) -> DataFrame:
    """Replace each feature's sufficient statistics with its mean, precision and log variance."""
    moments = {}
    for name in AUDIO_COLUMNS:
        count = col(f"{name}_count") + _PRIOR_WEIGHT
        mean = (col(f"{name}_sum") + _PRIOR_WEIGHT / 2) / count
        variance = (col(f"{name}_squares") + _PRIOR_WEIGHT / 3) / count - mean * mean
        moments[f"{name}_mean"] = mean
        moments[f"{name}_precision"] = 1 / variance
        moments[f"{name}_spread"] = log(variance)
    return genre_stats.withColumns(moments).drop(
        *_sufficient_stat_terms().keys() - {"tracks"}
    )


def _score_other_genres(examples: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Return the best ``candidate`` per track and genre block, excluding the track's own genre."""
    num_blocks = max(math.ceil(genre_stats.count() / GENRES_PER_BLOCK), 1)
    block = hash_bucket("genre", lit(num_blocks)).alias("block")
    model_blocks = (
        _with_moments(genre_stats)
        .groupBy(block)
        .agg(collect_list(struct("*")).alias("models"))
    )
    replicated_examples = examples.withColumn("block", explode_buckets(lit(num_blocks)))
    other_models = F.filter(
        "models", lambda model: ~model["genre"].eqNullSafe(col("known_genre"))
    )
    best_candidate = array_min(
        transform(other_models, lambda model: _score_candidate(model.getField))
    )
    joined_df = lookup_join(replicated_examples, model_blocks, ["block"])
    return joined_df.select(
        "track_id", "known_genre", best_candidate.alias("candidate")
    )


def _score_own_genre(examples: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Score each labelled track against the leave-one-out model of its own genre."""
    joined_df = lookup_join(
        examples.withColumn("genre", col("known_genre")),
        genre_stats,
        ["genre"],
        "inner",
    )
    leave_one_out_stats = {
        name: col(name) - null_to_zero(term)
        for name, term in _sufficient_stat_terms().items()
    }
    models = _with_moments(joined_df.withColumns(leave_one_out_stats)).filter(
        col("tracks") > 0
    )
    return models.select(
        "track_id", "known_genre", _score_candidate(col).alias("candidate")
    )


def _score_candidate(get_field: Callable[[str], Column]) -> Column:
    """Build a ``(cost, genre)`` struct for the track. The most likely genre sorts first."""
    cost = -2 * log(get_field("tracks"))
    for name in AUDIO_COLUMNS:
        deviation = col(name) - get_field(f"{name}_mean")
        cost += null_to_zero(
            deviation**2 * get_field(f"{name}_precision") + get_field(f"{name}_spread")
        )
    return struct(round_score(cost, 6).alias("cost"), get_field("genre").alias("genre"))
