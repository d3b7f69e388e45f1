"""Tests for recommenders against brute-force references and, for trained models, holdout plays."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmart.jobs.training import ModelRelease
from playmart.operators import factors
from playmart.plans import recommendations
from playmart.plans.common_sql import PLAYS_CTE
from playmart.plans.defaults import TRAINING_CUTOFF
from playmart.session import checkpoint
from playmart.sources.filesystem import FileSystem
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sql_rows,
    stop,
)

LISTENS_SCHEMA = "user_id long, track_id string"


def _brute_force_neighbours(listens: set[tuple], k: int) -> list[tuple]:
    users_by_track = defaultdict(set)
    for user, track in listens:
        users_by_track[track].add(user)
    rows = []
    for track, users in sorted(users_by_track.items()):
        neighbours = [
            (
                other_track,
                len(users & other_users),
                len(users & other_users) / math.sqrt(len(users) * len(other_users)),
            )
            for other_track, other_users in users_by_track.items()
            if other_track != track and len(users & other_users) >= 2
        ]
        neighbours.sort(key=lambda neighbour: (-round(neighbour[2], 9), neighbour[0]))
        rows += [
            (track, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return rows


def _skewed_listens(seed: int) -> set[tuple]:
    rng = random.Random(seed)
    tracks = [f"t{i}" for i in range(600)]
    weights = [rank**-0.7 for rank in range(1, 601)]
    histories = [
        rng.choices(tracks, weights, k=3 + 300 // rank) for rank in range(1, 400)
    ]
    return {
        (user, track) for user, history in enumerate(histories) for track in history
    }


class _HoldoutSplit:
    """Train/holdout split of a dataset's plays at the training cutoff, with a popularity baseline."""

    def __init__(self, data_dir: str):
        self.before = defaultdict(set)
        self.after = defaultdict(set)
        self.playcounts = Counter()
        for user, track, played_at in sql_rows(
            f"WITH {PLAYS_CTE} FROM plays", data_dir
        ):
            (self.before if played_at < TRAINING_CUTOFF else self.after)[user].add(
                track
            )
            self.playcounts[track] += played_at < TRAINING_CUTOFF
        ranked_tracks = sorted(
            +self.playcounts, key=lambda track: (-self.playcounts[track], track)
        )
        self.judged = [
            user
            for user, seen_tracks in self.before.items()
            if self.after[user] - seen_tracks
        ]
        self.baseline = {
            user: [track for track in ranked_tracks if track not in seen_tracks][:10]
            for user, seen_tracks in self.before.items()
        }

    def hit_rate(self, recs_by_user: dict[int, list[str]]) -> float:
        return sum(
            bool(self.after[user] & set(recs_by_user[user])) for user in self.judged
        ) / len(self.judged)


def test_als_hit_rate_is_near_popularity_baseline_with_higher_coverage(
    spark, medium_dir, out
):
    split = _HoldoutSplit(medium_dir)
    recs_by_user = defaultdict(list)
    rows = collect_sorted_rows(recommendations.recommend_als(spark, medium_dir, out))
    for user, _, track, _ in rows:
        recs_by_user[user].append(track)
    assert recs_by_user.keys() == split.before.keys()
    assert all(
        len(set(tracks) - split.before[user]) == 10
        for user, tracks in recs_by_user.items()
    )
    assert all(
        split.playcounts[track] and math.isfinite(score) for *_, track, score in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    assert split.hit_rate(recs_by_user) >= 0.85 * split.hit_rate(split.baseline)
    assert len(set().union(*recs_by_user.values())) >= 2 * len(
        set().union(*split.baseline.values())
    )

    seen_df = make_df(
        spark,
        LISTENS_SCHEMA,
        [(user, t) for user, tracks in split.before.items() for t in tracks],
    )
    assert_same_rows(
        collect_sorted_rows(ModelRelease(spark, out).model().recommend(seen_df)), rows
    )


def test_als_preserves_preferences_when_users_and_tracks_are_sharded(spark):
    rng = random.Random(6)
    clusters = [[f"{cluster}{i}" for i in range(12)] for cluster in "ab"]
    listens = [
        (user, track)
        for user in range(40)
        for track in rng.sample(clusters[user < 20], 9)
    ]
    playcounts_df = make_df(spark, LISTENS_SCHEMA, listens).withColumn(
        "playcount", lit(3)
    )
    model = factors.train(playcounts_df, factors.FactorSettings(rank=2, max_partners=8))
    recs = collect_sorted_rows(
        model.recommend(playcounts_df, k=2), "user_id", "track_id"
    )
    assert len(recs) == 80 and all(track in clusters[user < 20] for user, track in recs)


def test_als_half_step_solves_normal_equations_regardless_of_sharding(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(1)
    settings = factors.FactorSettings(rank=3)
    user_factors = rng.normal(size=(60, 3))
    ratings = rng.random((4, 60)) * (rng.random((4, 60)) < 0.7)
    expected = [
        np.linalg.solve(
            user_factors.T * (1 + 2 * row) @ user_factors
            + 0.2 * np.count_nonzero(row) * np.eye(3),
            user_factors.T @ ((1 + 2 * row) * (row > 0)),
        )
        for row in ratings
    ]
    user_factors_df = make_df(
        spark, "id long, vector array<double>", enumerate(user_factors.tolist())
    )
    pairs = np.argwhere(ratings).tolist()
    for num_shards in (1, 9):
        rows = [
            (i, u, i * num_shards + u % num_shards, ratings[i, u]) for i, u in pairs
        ]
        ratings_df = make_df(
            spark, "item long, user long, item_part int, rating double", rows
        )
        item_factors = collect_sorted_rows(
            factors.solve_factors(ratings_df, "item", "user", user_factors_df, settings)
        )
        assert np.allclose(
            [vector for _, vector in item_factors], expected, rtol=1e-9, atol=1e-12
        )


def test_factors_are_invariant_to_sharding_of_users_and_hot_track(spark):
    rng = random.Random(7)
    clusters = [[f"{cluster}{i:02}" for i in range(40)] for cluster in "ab"]
    listens = [
        (u, t) for u in range(200) for t in [*rng.sample(clusters[u % 2], 10), "star"]
    ]
    playcounts_df = make_df(spark, LISTENS_SCHEMA, listens).withColumn(
        "playcount", lit(3)
    )

    def train_factors(max_partners: int) -> list[list[float]]:
        model = factors.train(
            playcounts_df, factors.FactorSettings(rank=2, max_partners=max_partners)
        )
        return [
            vector
            for factors_df in (model.users, model.tracks)
            for _, vector in collect_sorted_rows(factors_df)
        ]

    assert np.allclose(train_factors(200), train_factors(4), rtol=0, atol=1e-9)


def test_retraining_evaluates_refits_and_publishes_atomically(
    spark, medium_dir, out, monkeypatch
):
    split = _HoldoutSplit(medium_dir)
    result = recommendations.daily_model_retrain(spark, medium_dir, out).first()
    assert result[:3] == (date(2025, 2, 3), split.playcounts.total(), len(split.judged))
    assert result.baseline_hit_rate == pytest.approx(split.hit_rate(split.baseline))
    assert result.model_hit_rate >= 0.85 * result.baseline_hit_rate
    assert result.published_rows == 10 * len(split.before.keys() | split.after.keys())

    release = ModelRelease(spark, out)
    published = collect_sorted_rows(
        release.recommendations.read(), "user_id", "track_id"
    )
    assert not any(
        t in split.before[user] or t in split.after[user] for user, t in published
    )
    assert release.notes()["metrics"]["model_hit_rate"] == result.model_hit_rate

    model = release.model()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", stop)
        release.publish(
            model, make_df(spark, LISTENS_SCHEMA, published), run_date="2025-02-04"
        )
    assert release.notes()["run_date"] == "2025-02-03"
    assert release.model().users.inputFiles() == model.users.inputFiles()
    assert (
        collect_sorted_rows(release.recommendations.read(), "user_id", "track_id")
        == published
    )


def test_retraining_without_plays_publishes_nothing(spark, empty_dir):
    result = recommendations.daily_model_retrain(spark, empty_dir)
    assert collect_sorted_rows(result) == [(date(2025, 2, 3), 0, 0, None, None, 0)]
