"""NumPy kernels for one exact half-step of implicit ALS, operating on streams of bounded batches.

An id's normal equations are a sum over its ratings, so any task can compute a partial sum. They are
packed into one row: the flattened matrix, then the right-hand side, then the rating count.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from playmart.operators.sparse_rows import Rows, as_lists, summed
from playmart.operators.vector_cells import matrix

# Pickle this module by value with each task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Maximum number of ratings whose outer products are held in memory at once.
_RATINGS = 2048


def gram_matrix(batches: Batches) -> Batches:
    """Sum the outer products of all ``vector`` values, with one row per flat index ``place``."""
    total = sum(
        vectors.T @ vectors
        for vectors in (matrix(batch["vector"]) for batch in batches)
    )
    yield pa.record_batch(
        {"place": np.arange(np.size(total)), "value": np.ravel(total) * 1.0}
    )


def block_solutions(
    rating_lists: pa.Table,
    fixed_factors: pa.Table,
    gram: np.ndarray,
    regularisation: float,
) -> pa.Table:
    """Return ``values`` per ``id`` in a block: its vector if ``is_whole``, else partial equations.

    ``rating_lists`` holds the ``others`` each id rated and their ``confidences``; ``fixed_factors``
    holds the vectors of those ``others``. The ``blocks`` column, if present, is passed through.
    """

    def iter_rating_batches(table: pa.Table) -> Batches:
        ids = table["id"].take(pc.list_parent_indices(table["others"])).to_numpy()
        factor_indices = pc.index_in(
            pc.list_flatten(table["others"]), fixed_factors["id"]
        ).to_numpy()
        confidences = pc.list_flatten(table["confidences"]).to_numpy()
        for start in range(0, len(ids), _RATINGS):
            chunk = slice(start, start + _RATINGS)
            columns = [
                ids[chunk],
                confidences[chunk],
                vectors.take(factor_indices[chunk]),
            ]
            yield pa.record_batch(columns, ["id", "confidence", "vector"])

    vectors = fixed_factors["vector"].combine_chunks()
    result_batches = []
    for is_whole in rating_lists["is_whole"].unique().to_pylist():
        equations = build_partial_equations(
            iter_rating_batches(
                rating_lists.filter(pc.equal(rating_lists["is_whole"], is_whole))
            )
        )
        for batch in (
            solve_equations(equations, gram, regularisation) if is_whole else equations
        ):
            columns = [*batch.columns, pa.repeat(is_whole, len(batch))]
            result_batches.append(
                pa.record_batch(columns, ["id", "values", "is_whole"])
            )
    result = pa.Table.from_batches(result_batches)
    if "blocks" not in rating_lists.column_names:
        return result
    list_indices = pc.index_in(result["id"], rating_lists["id"])
    return result.append_column("blocks", rating_lists["blocks"].take(list_indices))


def build_partial_equations(batches: Batches) -> Batches:
    """Build the ``equations`` for each ``id`` from sorted rows of ``confidence`` and ``vector``."""

    def compute_terms(batch: pa.RecordBatch) -> Rows:
        vectors = matrix(batch["vector"])
        confidence = np.asarray(batch["confidence"])[:, None]
        products = np.einsum("ni,nj->nij", confidence * vectors, vectors).reshape(
            len(batch), -1
        )
        rhs = (1 + confidence) * vectors
        return np.asarray(batch["id"]), np.hstack(
            [products, rhs, np.ones_like(confidence)]
        )

    for ids, sums in summed(map(compute_terms, batches)):
        yield pa.record_batch({"id": ids, "equations": as_lists(sums)})


def solve_equations(
    batches: Batches, gram: np.ndarray, regularisation: float
) -> Batches:
    """Sum the sorted partial equations of each ``id`` and solve for its factor ``vector``."""
    rank = len(gram)
    for ids, sums in summed(
        (np.asarray(b["id"]), matrix(b["equations"])) for b in batches
    ):
        products, rhs, rating_counts = np.hsplit(sums, [rank * rank, -1])
        ridge = regularisation * rating_counts[:, None] * np.eye(rank)
        factors = np.linalg.solve(
            gram + products.reshape(-1, rank, rank) + ridge, rhs[..., None]
        )
        yield pa.record_batch({"id": ids, "vector": as_lists(factors[..., 0])})
