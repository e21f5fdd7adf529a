"""Fixed-point iteration over a DataFrame of interdependent values, such as ratings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.session import SKEW_JOIN_SETTINGS, defaults
from longstop.sources.storage import Checkpoints

# Number of recent iterations combined into the next estimate.
HISTORY_SIZE = 10
MAX_ITERATIONS = 500


def solve(
    initial_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate until the ``value`` column converges to a fixed point of ``update_fn``.

    ``update_fn`` receives a DataFrame with the current estimate in ``value``. It returns the same rows
    and columns with an updated ``proposal``, and an ``error`` whose maximum over all rows bounds the
    estimate's distance from the solution. The first estimate within ``tolerance`` is returned.

    Each estimate is the weighted sum of recent proposals that minimises the residual (Anderson
    acceleration), which converges much faster than plain iteration. The weights are computed on the
    driver from a few dot products. Everything else stays in Spark, with one checkpoint per iteration.
    """
    checkpoints = Checkpoints(initial_df.sparkSession, "fixed-point")
    initial_history = dict.fromkeys(
        ["_proposals", "_residuals"], F.array_repeat(F.lit(0.0), HISTORY_SIZE)
    )
    history_updates = {
        "_proposals": F.slice(
            F.array_prepend("_proposals", F.col("proposal")), 1, HISTORY_SIZE
        ),
        "_residuals": F.slice(
            F.array_prepend("_residuals", F.col("proposal") - F.col("value")),
            1,
            HISTORY_SIZE,
        ),
    }
    dot_products = {
        f"with_{lag}": F.expr(f"sum(_residuals[0] * _residuals[{lag}])")
        for lag in range(HISTORY_SIZE)
    }

    estimate, gram_matrix = checkpoints.save(
        initial_df.withColumns(initial_history)
    ), np.zeros((0, 0))
    for _ in range(MAX_ITERATIONS):
        updated = update_fn(estimate).withColumns(history_updates)
        with defaults(initial_df.sparkSession, SKEW_JOIN_SETTINGS):
            state, metrics = checkpoints.save_and_measure(
                updated, error=F.max("error"), **dot_products
            )
        if metrics["error"] is None or metrics["error"] <= tolerance:
            return state.select(*initial_df.columns)
        if not np.isfinite(metrics["error"]):
            break
        gram_matrix = _update_gram_matrix(
            gram_matrix, [metrics[name] for name in dot_products]
        )
        weighted_sum = " + ".join(
            f"{weight:.17e} * _proposals[{lag}]"
            for lag, weight in enumerate(_solve_mixing_weights(gram_matrix))
        )
        estimate = state.withColumn("value", F.expr(weighted_sum)).select(
            *estimate.columns
        )
    raise ArithmeticError(
        f"Found no solution within {tolerance}; the last error was {metrics['error']}"
    )


def _update_gram_matrix(
    gram_matrix: np.ndarray, dot_products: list[float]
) -> np.ndarray:
    """Return the Gram matrix with the latest residual's dot products prepended, truncated to ``HISTORY_SIZE``."""
    updated = np.pad(gram_matrix, (1, 0))[:HISTORY_SIZE, :HISTORY_SIZE]
    updated[0, :] = updated[:, 0] = dot_products[: len(updated)]
    return updated


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the weighted sum of residuals."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
