"""Brute-force reference helpers for vector search tests."""

import numpy as np

from tests.support import make_df


def make_vector_df(spark, matrix: np.ndarray):
    """Create a DataFrame with one vector per matrix row and zero-based IDs."""
    return make_df(spark, "id long, v array<double>", enumerate(matrix.tolist()))


def brute_force_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    """Return (query, rank, item, score) tuples for the top ``k`` finite scores of each query."""
    top_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    return [
        (query, rank, int(item), float(scores[query, item]))
        for query, items in enumerate(top_indices)
        for rank, item in enumerate(items, 1)
        if np.isfinite(scores[query, item])
    ]


def cosine_similarity_matrix(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities, with ``-inf`` where either vector is zero."""
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    )
    return np.where(
        norm_products > 0,
        queries @ items.T / np.maximum(norm_products, 1e-300),
        -np.inf,
    )
