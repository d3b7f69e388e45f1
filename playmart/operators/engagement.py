"""Dashboard metrics: plays and distinct listeners by day, genre, artist and period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from playmart.functions.times import to_calendar_date
from playmart.operators.joins import lookup_join
from playmart.operators.plays import PERIOD_DAYS, in_period
from playmart.operators.tracks import UNKNOWN_GENRE, normalise_genre

# Subtotal label. Keys are lower-case, so it cannot collide with a genre or an artist.
ALL = "ALL"


def play_metrics(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute plays, exact distinct listeners and their ratio by day and genre, with subtotals."""
    genres = tracks.select("track_id", normalise_genre().alias("genre"))
    plays_with_genre = lookup_join(plays, genres, ["track_id"]).select(
        "user_id",
        to_calendar_date("played_at").alias("play_day"),
        coalesce("genre", lit(UNKNOWN_GENRE)).alias("genre"),
    )
    totals = plays_with_genre.cube("play_day", "genre").agg(
        count("*").alias("playcount"), count_distinct("user_id").alias("listeners")
    )
    return totals.select(
        coalesce(col("play_day").cast("string"), lit(ALL)).alias("play_day"),
        coalesce("genre", lit(ALL)).alias("genre"),
        "playcount",
        "listeners",
        (col("playcount") / col("listeners")).alias("plays_per_listener"),
    )


def estimate_listener_reach(
    records: DataFrame, as_of: datetime, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct listeners for each chart period, per artist and across all artists.

    Each row from ``select_artist_records`` updates one theta sketch, keyed by its artist and the
    set of periods it falls in; only sketches are shuffled and merged. Duplicates have no effect.
    Counts are exact up to ``2 ** sketch_bits`` listeners. Above that the standard error is
    ``2 ** (-sketch_bits / 2)``, 1.1% by default.
    """
    sorted_periods = sorted(
        PERIOD_DAYS, key=lambda period: -(PERIOD_DAYS[period] or float("inf"))
    )
    period_count = sum(
        in_period(period, as_of).cast("int") for period in sorted_periods
    )
    sketches = (
        records.filter(in_period("overall", as_of))
        .groupBy("artist_key", period_count.alias("period_count"))
        .agg(
            theta_sketch_agg("user_id", sketch_bits).alias("users"),
            F.max("played_at").alias("played_at"),
        )
    )
    periods = F.slice(lit(sorted_periods), 1, col("period_count"))
    return (
        sketches.withColumn("time_period", explode(periods))
        .withColumn("artist_key", explode(array("artist_key", lit(ALL))))
        .groupBy("artist_key", "time_period")
        .agg(
            theta_sketch_estimate(theta_union_agg("users", sketch_bits)).alias(
                "listeners"
            ),
            F.max("played_at").alias("last_played_at"),
        )
    )
