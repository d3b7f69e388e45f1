"""Tests comparing vector search with brute force, using many small cells and tiles."""

import numpy as np
import pytest
from playmart.operators.factors import FactorModel
from tests.support import make_df, collect_sorted_rows
from tests.vectors import brute_force_top_k, make_vector_df


def _make_exclusions(spark, scores: np.ndarray, rng: np.random.Generator):
    """Return excluded (query, item) pairs and set their ``scores`` to -inf in place.

    Excludes about 10% of all pairs, nearly all items for query 0 and all items for query 1.
    """
    exclusion_mask = rng.random(scores.shape) < 0.1
    exclusion_mask[0, 3:] = exclusion_mask[1] = True
    scores[exclusion_mask] = -np.inf
    return make_df(spark, "query long, item long", np.argwhere(exclusion_mask).tolist())


def test_factor_model_returns_exact_top_k_with_multiple_cells_per_band(spark):
    rng = np.random.default_rng(5)
    user_factors = rng.standard_normal((300, 4))
    track_factors = rng.standard_normal((400, 4))
    track_factors *= rng.uniform(0.95, 1, (400, 1)) / np.linalg.norm(
        track_factors, axis=1, keepdims=True
    )
    scores = user_factors @ track_factors.T
    listens_df = _make_exclusions(spark, scores, rng).toDF("user_id", "track_id")
    model = FactorModel(
        make_vector_df(spark, user_factors).toDF("user_id", "vector"),
        make_vector_df(spark, track_factors).toDF("track_id", "vector"),
    )
    actual = collect_sorted_rows(
        model.recommend(listens_df, 10), "user_id", "rec_rank", "track_id"
    )
    assert actual == [row[:3] for row in brute_force_top_k(scores, 10)]
