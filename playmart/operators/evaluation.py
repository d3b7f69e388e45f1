"""Backtesting: train recommenders on plays before a cut-off and evaluate them on later plays."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    lit,
    struct,
)

from playmart.functions.text import name_key, name_keys
from playmart.functions.times import timestamp_ntz_literal
from playmart.operators.joins import lookup_join, union_all
from playmart.operators.recommend import LIST_LENGTH, popular
from playmart.operators.track_numbers import by_id, by_number, with_numbers
from playmart.session import checkpoint, checkpoint_to_parquet

# Coverage thresholds that a recommender is expected to meet.
MIN_GENRES_COVERED = 6
MIN_ARTISTS_COVERED = 1000


@dataclass(frozen=True)
class Backtest:
    """A temporal train/test split of play counts per user and track.

    ``overall`` counts all plays and ``training`` counts those before the cut-off. ``relevant``
    holds the tracks that training users first played on or after the cut-off. If ``ids`` is set,
    ``relevant``, ``training`` and the evaluated recommendations use its numeric track ids.
    """

    overall: DataFrame
    training: DataFrame
    relevant: DataFrame
    ids: DataFrame | None = None

    @classmethod
    def split(
        cls, plays: DataFrame, cutoff: date, *, numbered: bool = False
    ) -> "Backtest":
        """Split plays at ``cutoff``, counting both periods in one pass.

        Set ``numbered`` to encode track ids as numbers. This greatly reduces shuffle size for
        recommenders trained only on plays.
        """
        keys = ["user_id", "track_id"]
        training_count = col("earlier")
        counts = checkpoint_to_parquet(
            plays.groupBy(*keys).agg(
                count("*").alias("playcount"),
                count_if(col("played_at") < timestamp_ntz_literal(cutoff)).alias(
                    "earlier"
                ),
            )
        )
        overall, ids = counts.drop("earlier"), None
        if numbered:
            ids = with_numbers(counts.select("track_id").distinct())
            counts = checkpoint_to_parquet(by_number(counts, ids))
        training = counts.filter(training_count > 0).select(
            *keys, training_count.alias("playcount")
        )
        training_users = training.select("user_id").distinct()
        unseen_pairs = counts.filter(training_count == 0).select(*keys)
        relevant = lookup_join(unseen_pairs, training_users, ["user_id"], "left_semi")
        return cls(overall, training, checkpoint_to_parquet(relevant), ids)

    def judged_users(self) -> DataFrame:
        """Return the evaluation users: those with at least one relevant track."""
        return self.relevant.select("user_id").distinct()

    def judged_histories(self) -> DataFrame:
        """Return the training play counts of the evaluation users."""
        return lookup_join(self.training, self.judged_users(), ["user_id"], "left_semi")

    def popularity_baseline(self, k: int = LIST_LENGTH) -> DataFrame:
        """Recommend the ``k`` most played unseen tracks to each evaluation user as a baseline."""
        return popular(
            self.judged_users(), self.training, k, [desc("playcount"), "track_id"]
        )

    def accuracy(self, recommendations: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return one row of precision, recall and hit rate, averaged over all evaluation users.

        A user without recommendations counts as having no hits.
        """
        recommended = recommendations.select(
            "user_id", "track_id", lit(True).alias("is_hit")
        )
        user_stats = (
            self.relevant.join(recommended, ["user_id", "track_id"], "left")
            .groupBy("user_id")
            .agg(count("is_hit").alias("hits"), count("*").alias("relevant"))
        )
        hits = col("hits")
        return user_stats.agg(
            count("*").alias("judged_users"),
            (avg(hits) / k).alias(f"precision_at_{k}"),
            avg(hits / col("relevant")).alias(f"recall_at_{k}"),
            avg((hits > 0).cast("int")).alias("hit_rate"),
        )

    def compare(
        self, strategies: Mapping[str, DataFrame], tracks: DataFrame
    ) -> DataFrame:
        """Return the ``accuracy`` and ``compute_coverage`` metrics for each strategy."""

        def evaluate_strategy(name: str, recs: DataFrame) -> DataFrame:
            recs = checkpoint(recs.select("user_id", "track_id"))
            strategy = lit(name)
            recommended = (
                recs if self.ids is None else by_id(recs.select("track_id"), self.ids)
            )
            coverage = (
                compute_coverage(recommended, tracks)
                .select(struct("*"))
                .scalar()
                .alias("variety")
            )
            metrics = self.accuracy(recs).select(
                strategy.alias("strategy"), "*", coverage
            )
            return metrics.select("*", "variety.*").drop("variety")

        return union_all(
            evaluate_strategy(name, recs) for name, recs in strategies.items()
        )


def compute_coverage(recommendations: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row with genre and artist coverage and whether both meet their thresholds."""
    recommended = tracks.join(
        recommendations.select("track_id").distinct(), "track_id", "left_semi"
    )
    genre_artist_pairs = recommended.select(
        name_key("genre").alias("genre"),
        explode_outer(name_keys("artists")).alias("artist"),
    )
    genre_count = count_distinct("genre")
    artist_count = count_distinct("artist")
    return genre_artist_pairs.agg(
        genre_count.alias("genres_covered"),
        artist_count.alias("artists_covered"),
        (
            (genre_count >= MIN_GENRES_COVERED) & (artist_count >= MIN_ARTISTS_COVERED)
        ).alias("coverage_met"),
    )
