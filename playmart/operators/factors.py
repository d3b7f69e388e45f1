"""Implicit-feedback matrix factorisation of play counts.

Uses alternating least squares (ALS) over tracks and users, as in Hu, Koren and Volinsky,
"Collaborative Filtering for Implicit Feedback Datasets" (2008).

An id's normal equations are a sum over its ratings. Skewed ids are salted so that separate tasks
compute partial sums. These are merged and solved once, so salting does not affect the model.

Ids are solved in large blocks. Each factor vector from the fixed side is sent once to each block
that needs it, regardless of how many ratings in that block use it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from playmart.functions.columns import hash_bucket
from playmart.functions.numbers import round_score
from playmart.operators import least_squares
from playmart.operators.joins import lookup_join
from playmart.operators.nearest import largest_products
from playmart.operators.recommend import LIST_LENGTH
from playmart.operators.sparse_rows import as_lists, hashed_noise
from playmart.session import checkpoint, finished_step, checkpoint_to_parquet

BLOCK_RATINGS = 3_000_000

# Popularity is an extra factor with this constant value for every user. Keeping it on the same
# scale as the learned factors keeps the norm bounds of the top-k search tight.
_USER_POPULARITY_FACTOR = 0.25


@dataclass(frozen=True)
class FactorSettings:
    """Training settings for the ALS model.

    A user's confidence in a track is ``1 + confidence * ln(1 + plays)``. Each score is boosted by
    ``popularity`` times the fraction of users who played the track, so that users with weak
    factors fall back to popular tracks.

    ``max_partners`` is the approximate limit on one user's or track's ratings in a single task.
    """

    rank: int = 16
    iterations: int = 5
    regularisation: float = 0.2
    confidence: float = 2.0
    popularity: float = 0.5
    seed: int = 42
    max_partners: int = 1_000_000


@dataclass(frozen=True)
class FactorModel:
    """A factor ``vector`` for every ``user_id`` and ``track_id`` seen in training."""

    users: DataFrame
    tracks: DataFrame

    def recommend(self, listens: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top ``k`` tracks by score, excluding those in their ``listens``."""
        top_k = largest_products(
            self.users.select("user_id", "vector"),
            self.tracks.select("track_id", "vector"),
            k,
            excluded=listens.select("user_id", "track_id"),
        )
        top_k = top_k.withColumn("score", round_score("score"))
        return top_k.toDF("user_id", "rec_rank", "track_id", "score")


@dataclass(frozen=True)
class RatingBlocks:
    """One side's ratings as adjacency ``lists``, partitioned into ``count`` blocks.

    ``routes`` maps each ``id`` on the other side to the ``blocks`` that need its factor vector.
    """

    lists: DataFrame
    routes: DataFrame
    count: int

    @classmethod
    def of(
        cls, ratings: DataFrame, side: str, other: str, confidence: float
    ) -> "RatingBlocks":
        """Partition ratings into blocks of up to about ``BLOCK_RATINGS``, at least one per core."""
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        block_count = max(math.ceil(ratings.count() / BLOCK_RATINGS), parallelism)
        blocked_ratings = ratings.select(
            col(side).alias("id"),
            hash_bucket(f"{side}_part", lit(block_count)).alias("block"),
            struct(other, (confidence * col("rating")).alias("confidence")).alias(
                "entry"
            ),
        )
        entries = collect_list("entry")
        rating_lists = blocked_ratings.groupBy("id", "block").agg(
            entries[other].alias("others"), entries["confidence"].alias("confidences")
        )
        rating_lists = finished_step(rating_lists)
        split_ids = checkpoint_to_parquet(
            rating_lists.groupBy("id").count().filter("count > 1")
        )
        dependencies = rating_lists.select("block", explode("others").alias("id"))
        return cls(
            rating_lists.join(split_ids, "id", "left").withColumn(
                "is_whole", isnull("count")
            ),
            finished_step(
                dependencies.groupBy("id").agg(collect_set("block").alias("blocks"))
            ),
            block_count,
        )

    def bound_for(self, other: "RatingBlocks") -> "RatingBlocks":
        """Return a copy with each list joined to the blocks of ``other`` that need its vector."""
        return replace(self, lists=finished_step(self.lists.join(other.routes, "id")))


def train(counts: DataFrame, settings: FactorSettings) -> FactorModel:
    """Fit the model to per-track ``count_user_plays`` output from a stored table or checkpoint."""
    users = _assign_numeric_ids(counts, "user_id", settings.max_partners)
    tracks = _assign_numeric_ids(counts, "track_id", settings.max_partners)
    (user_count, max_user_salts), (_, max_track_salts) = (
        ids.agg(F.count("*"), F.max("parts")).first() for ids in (users, tracks)
    )
    if not user_count:
        null_vector = lit(None).cast("array<double>").alias("vector")
        return FactorModel(
            users.select("user_id", null_vector), tracks.select("track_id", null_vector)
        )

    def index_and_salt(
        df: DataFrame, ids: DataFrame, id_column: str, side: str
    ) -> DataFrame:
        salted_key = xxhash64("id", hash_bucket(struct("user_id", "track_id"), "parts"))
        return lookup_join(df, ids, [id_column], "inner").select(
            *df.columns, col("id").alias(side), salted_key.alias(f"{side}_part")
        )

    ratings = index_and_salt(
        index_and_salt(counts, users, "user_id", "user"), tracks, "track_id", "item"
    )
    ratings = ratings.withColumn("rating", log1p("playcount"))
    ratings = checkpoint_to_parquet(ratings.drop(*counts.columns))
    user_factors = _initialise_factors(users, settings)
    track_blocks = RatingBlocks.of(ratings, "item", "user", settings.confidence)
    user_blocks = RatingBlocks.of(ratings, "user", "item", settings.confidence)
    track_args = max_track_salts > 1, track_blocks.bound_for(user_blocks)
    user_args = max_user_salts > 1, user_blocks.bound_for(track_blocks)
    for _ in range(settings.iterations):
        track_factors = solve_factors(
            ratings, "item", "user", user_factors, settings, *track_args
        )
        user_factors = solve_factors(
            ratings, "user", "item", track_factors, settings, *user_args
        )

    listener_share = col("partners") / user_count
    popularity = listener_share * settings.popularity / _USER_POPULARITY_FACTOR
    return FactorModel(
        _build_factor_vectors(
            user_factors, users, "user_id", lit(_USER_POPULARITY_FACTOR)
        ),
        _build_factor_vectors(track_factors, tracks, "track_id", popularity),
    )


def solve_factors(
    ratings: DataFrame,
    side: str,
    other: str,
    fixed_factors: DataFrame,
    settings: FactorSettings,
    has_salted_ids: bool = True,
    blocks: RatingBlocks | None = None,
) -> DataFrame:
    """Solve for the ``vector`` of each ``id`` on one side, given the other's ``fixed_factors``.

    The result does not depend on how the salted key ``<side>_part`` splits an id's ratings. If
    ``has_salted_ids`` is false, the shuffle that merges partial sums is skipped. Steps that solve
    the same side can reuse ``blocks``. If those were prepared with ``bound_for``, the output
    includes each vector's destination blocks, which saves a routing shuffle in the next step.
    """
    gram_entries = fixed_factors.select("vector").mapInArrow(
        least_squares.gram_matrix, "place LONG, value DOUBLE"
    )
    gram = np.array(sorted(gram_entries.groupBy("place").sum("value").collect()))[:, 1]
    solver_args = gram.reshape(settings.rank, settings.rank), settings.regularisation

    def solve_block(rating_lists: pa.Table, vectors: pa.Table) -> pa.Table:
        return least_squares.block_solutions(rating_lists, vectors, *solver_args)

    def solve_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return least_squares.solve_equations(batches, *solver_args)

    blocks = blocks or RatingBlocks.of(ratings, side, other, settings.confidence)
    routed = (
        fixed_factors
        if "blocks" in fixed_factors.columns
        else fixed_factors.join(blocks.routes, "id")
    )
    replicated = routed.withColumn("block", explode("blocks")).drop("blocks")
    partitioned = (
        df.repartitionById(blocks.count, "block") for df in (blocks.lists, replicated)
    )
    rating_lists, vectors = (df.groupBy("block") for df in partitioned)
    schema = "id LONG, values ARRAY<DOUBLE>, is_whole BOOLEAN"
    if "blocks" in blocks.lists.columns:
        schema += ", blocks ARRAY<INT>"
    block_results = finished_step(
        rating_lists.cogroup(vectors).applyInArrow(solve_block, schema)
    )
    solved = (
        block_results.filter("is_whole")
        .drop("is_whole")
        .withColumnRenamed("values", "vector")
    )
    if not has_salted_ids:
        return solved
    partials = block_results.filter("NOT is_whole").drop("is_whole")
    partial_sums = partials.select("id", col("values").alias("equations"))
    sorted_sums = partial_sums.repartition("id").sortWithinPartitions("id")
    merged = sorted_sums.mapInArrow(solve_partial_sums, "id LONG, vector ARRAY<DOUBLE>")
    return solved.union(
        checkpoint_to_parquet(merged.join(partials.drop("values").distinct(), "id"))
    )


def _assign_numeric_ids(
    counts: DataFrame, id_column: str, max_partners: int
) -> DataFrame:
    """Give each user or track a numeric ``id``, rating count and salt bucket count.

    The two counts are stored in ``partners`` and ``parts`` respectively.
    """
    rating_counts = counts.groupBy(id_column).agg(F.count("*").alias("partners"))
    salt_counts = rating_counts.withColumn(
        "parts", ceil(col("partners") / max_partners)
    )
    return checkpoint_to_parquet(
        salt_counts.withColumn("id", monotonically_increasing_id())
    )


def _initialise_factors(users: DataFrame, settings: FactorSettings) -> DataFrame:
    """Generate a unit vector for each user, determined only by the user id and the seed."""
    rank = settings.rank

    def generate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            noise = hashed_noise(batch["hash"], rank)
            unit_vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
            yield pa.record_batch({"id": batch["id"], "vector": as_lists(unit_vectors)})

    hashed = users.select("id", xxhash64("user_id", lit(settings.seed)).alias("hash"))
    return checkpoint_to_parquet(
        hashed.mapInArrow(generate_vectors, "id LONG, vector ARRAY<DOUBLE>")
    )


def _build_factor_vectors(
    factors: DataFrame, ids: DataFrame, id_column: str, extra_factor: Column
) -> DataFrame:
    """Append ``extra_factor`` to each learned vector and restore the original user or track id."""
    vector = array_append("vector", extra_factor).alias("vector")
    return checkpoint(ids.join(factors, "id").select(id_column, vector))
