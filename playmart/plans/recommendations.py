"""Recommendation queries, model training and offline evaluation."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.functions.times import timestamp_ntz_literal
from playmart.jobs.similarity_index import SimilarityIndex
from playmart.jobs.training import ModelRelease, retrain
from playmart.jobs.warehouse import hybrid_recommendations
from playmart.operators import colistening, recommend
from playmart.operators.evaluation import Backtest
from playmart.operators.factors import FactorSettings, train
from playmart.operators.features import as_vectors, track_features
from playmart.operators.joins import lookup_join
from playmart.operators.nearest import most_similar
from playmart.operators.plays import listens, get_track_plays, count_user_plays
from playmart.operators.ranking import numbered
from playmart.operators.recommend import LIST_LENGTH
from playmart.operators.tracks import get_latest_tracks
from playmart.plans.defaults import RUN_TIME, SEED, TRAINING_CUTOFF, resolve_output_dir
from playmart.session import checkpoint, checkpoint_to_parquet
from playmart.sources.tables import InputTables
from playmart.sources.versioned import VersionedTable, publish

# Fraction of the exact search radius used for approximate nearest-neighbour audio search.
AUDIO_SEARCH_RADIUS_FACTOR = 0.5


def recommend_by_genre(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top tracks of each requested genre that the user has not played.

    Tracks are ranked by global play count. A request gets fewer than ``k`` results only when the
    genre has too few candidates.
    """
    tables = InputTables(spark, data_dir)
    tracks = get_latest_tracks(tables["raw_tracks"])
    history = tables["user_history"]
    return recommend.by_genre(tables.requests("genre_recs"), tracks, history, k)


def recommend_by_artist(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top tracks of each requested artist that the user has not played.

    Includes the artist's guest appearances.
    """
    tables = InputTables(spark, data_dir)
    tracks = get_latest_tracks(tables["raw_tracks"])
    history = tables["user_history"]
    return recommend.by_artist(tables.requests("artist_recs"), tracks, history, k)


def similar_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    index_dir: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each request's seed track.

    The search is exact and uses cosine similarity of the standardised audio features. If
    ``index_dir`` is set, the tracks and feature scaling come from the index stored there.
    """
    tables = InputTables(spark, data_dir)

    def search_catalog(seed_ids: DataFrame, num_neighbours: int) -> DataFrame:
        vectors = as_vectors(_load_track_features(tables), "track_id")
        query_vectors = vectors.join(
            seed_ids.toDF("track_id").distinct(), "track_id", "left_semi"
        )
        return most_similar(query_vectors, vectors, num_neighbours, skip_self=True)

    search_fn = (
        SimilarityIndex(spark, index_dir).most_similar if index_dir else search_catalog
    )
    return _recommend_similar_tracks(tables, search_fn, k)


def similarity_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    first_percent: int = 80,
) -> DataFrame:
    """Incrementally update the catalogue's stored similarity index and serve requests from it.

    Load 1 builds a new index from the oldest ``first_percent`` percent of the rows. Load 2 upserts
    tracks from all newer rows, as does every later run. Returns the results of the similarity
    requests after each of the two loads.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    index = SimilarityIndex(spark, output_path)
    raw_tracks = tables["raw_tracks"]
    results_table = VersionedTable(spark, f"{output_path}/similar_answers", "load_no")
    batches = {2: raw_tracks}
    if not results_table.exists():
        numbered_rows = numbered(raw_tracks.select("row_id"), [], ["row_id"], "place")
        in_initial_load = 100 * (col("place") - 1) < first_percent * raw_tracks.count()
        cutoff_row_id = (
            numbered_rows.filter(in_initial_load).agg(F.max("row_id")).first()[0]
        )
        batches = {1: raw_tracks.filter(col("row_id") <= lit(cutoff_row_id))} | batches
    for load_no, batch in batches.items():
        index.load(batch)
        results = _recommend_similar_tracks(tables, index.most_similar, k)
        results_table.replace(
            results.select(lit(load_no).alias("load_no"), "*"), [str(load_no)]
        )
    return results_table.read()


def similar_tracks_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    reach: float = AUDIO_SEARCH_RADIUS_FACTOR,
) -> DataFrame:
    """Publish a lookup table of every track's approximate nearest neighbours by audio features.

    The default ``reach`` trades some recall for speed; 1 gives an exact search.
    """
    vectors = as_vectors(_load_track_features(InputTables(spark, data_dir)), "track_id")
    matches = most_similar(vectors, vectors, k, reach=reach, skip_self=True)
    neighbours = matches.toDF("track_id", "sim_rank", "neighbour_id", "similarity")
    return publish(
        neighbours, f"{resolve_output_dir(spark, output_dir)}/similar_tracks"
    )


def recommend_content(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    reach: float = AUDIO_SEARCH_RADIUS_FACTOR,
) -> DataFrame:
    """Recommend unplayed tracks with audio features similar to each listener's history.

    Content-based filtering needs no data from other users, so it also covers cold-start tracks.
    """
    tables = InputTables(spark, data_dir)
    return recommend.by_content(
        _counts(tables["user_history"]), _load_track_features(tables), k, reach
    )


def track_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = colistening.NEIGHBOURS,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Publish each track's nearest neighbours by co-listening similarity.

    The collaborative and live recommendations use this model. Neighbours share at least two
    listeners. A running stream picks up the published model and identifies it by its ``run_date``.
    """
    interactions = checkpoint(listens(InputTables(spark, data_dir)["user_history"]))
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/track_neighbours"
    )
    table.replace(colistening.track_neighbours(interactions, k), run_date=str(run_date))
    return table.read()


def recommend_collaborative(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unplayed tracks to each listener using item-based collaborative filtering.

    A track's score is the sum of its similarities to the tracks in the user's history.
    """
    interactions = checkpoint(listens(InputTables(spark, data_dir)["user_history"]))
    return recommend.by_colistening(interactions, k)


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Publish hybrid recommendations for every user with plays or requests.

    Collaborative and content-based recommendations are weighted equally. Cold-start users fall
    back to the global chart, as recorded in ``strategy``.
    """
    tables = InputTables(spark, data_dir)
    play_counts = _counts(tables["user_history"])
    neighbours = checkpoint_to_parquet(colistening.track_neighbours(play_counts))
    recommendations = hybrid_recommendations(
        tables, play_counts, neighbours, _load_track_features(tables), k
    )
    return publish(
        recommendations, f"{resolve_output_dir(spark, output_dir)}/recommend_hybrid"
    )


def recommend_als(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Train an ALS model on play counts before ``cutoff`` and publish it with its recommendations.

    Later plays are held out for evaluation. Use ``ModelRelease`` to load the saved model.
    """
    history = InputTables(spark, data_dir)["user_history"]
    play_counts = _counts(
        history.filter(col("played_at") < timestamp_ntz_literal(cutoff))
    )
    settings = FactorSettings(seed=seed)
    release = ModelRelease(spark, resolve_output_dir(spark, output_dir))
    return release.publish(
        train(play_counts, settings),
        play_counts,
        cutoff=cutoff.isoformat(),
        settings=asdict(settings),
    )


def daily_model_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_TIME.date(),
    held_out_days: int = (RUN_TIME - TRAINING_CUTOFF).days,
    seed: int = SEED,
) -> DataFrame:
    """Retrain the ALS model and publish it with recommendations for every listener.

    The model is first evaluated on a holdout of the last ``held_out_days`` days. Returns one row
    comparing its hit rate with the popularity baseline.
    """
    plays = get_track_plays(InputTables(spark, data_dir)["user_history"])
    output_path = resolve_output_dir(spark, output_dir)
    cutoff = run_date - timedelta(held_out_days)
    return retrain(plays, output_path, run_date, cutoff, FactorSettings(seed=seed))


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Backtest popularity-based and collaborative recommendations against plays after ``cutoff``.

    Returns one row per strategy, with its accuracy and its genre and artist diversity.
    """
    tables = InputTables(spark, data_dir)
    backtest = Backtest.split(
        get_track_plays(tables["user_history"]), cutoff, numbered=True
    )
    strategies = {
        "popular": backtest.popularity_baseline(),
        "collaborative": recommend.collaborative(
            backtest.judged_histories(), colistening.track_neighbours(backtest.training)
        ),
    }
    return backtest.compare(strategies, get_latest_tracks(tables["raw_tracks"]))


def _recommend_similar_tracks(
    tables: InputTables, search_fn: Callable[[DataFrame, int], DataFrame], k: int
) -> DataFrame:
    requests = tables.requests("similar").select(
        "request_id", col("query_text").alias("start_id")
    )
    matches = search_fn(requests.select("start_id"), k)
    neighbours = matches.toDF("start_id", "sim_rank", "track_id", "similarity")
    return lookup_join(requests, neighbours, ["start_id"], "inner").drop("start_id")


def _counts(history: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(count_user_plays(get_track_plays(history), "track_id"))


def _load_track_features(tables: InputTables) -> DataFrame:
    return track_features(get_latest_tracks(tables["raw_tracks"]))
