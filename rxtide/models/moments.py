"""Sufficient statistics for linear regression: the summed cross-products of the features and the label.

Each task aggregates its own partition, Spark sums the matrix cells, and only one small matrix per group is collected.
The statistics are additive, so a single pass covers every cross-validation fold and every penalty in a grid search.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.models.base import Inputs
from rxtide.schema import LABEL

PART = "part"
# Concatenate Arrow batches to this many rows to amortize the fixed cost of building a matrix per group and batch.
BATCH_ROWS = 50_000
# Relative variance thresholds below which a column is treated as constant and a direction as collinear.
CONSTANT_TOLERANCE = 1e-12
COLLINEARITY_TOLERANCE = 1e-10
LASSO_SWEEPS = 100_000
LASSO_TOLERANCE = 1e-13


class ConvergenceError(RuntimeError):
    """An iterative solver reached its iteration limit without converging."""


@dataclass(frozen=True, eq=False)
class Moments:
    """The Gram matrix of the columns (1, features..., label)."""

    products: np.ndarray

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.products - other.products)

    @property
    def count(self) -> int:
        return round(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        sums = self.products[0, 1:]
        return sums / self.count if self.count else np.zeros_like(sums)

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: summed cross-products of the mean-centered columns."""
        return self.products[1:, 1:] - self.count * np.outer(self.means, self.means)

    @property
    def scales(self) -> np.ndarray:
        """The factors that scale each centered column to unit norm, or 0 for a constant column."""
        sum_squares = np.diag(self.scatter)
        has_variance = sum_squares > CONSTANT_TOLERANCE * np.diag(self.products)[1:]
        return has_variance / np.sqrt(np.where(has_variance, sum_squares, 1.0))

    def intercept(self, weights: np.ndarray) -> float:
        return float(self.means[-1] - self.means[:-1] @ weights)

    def least_squares(
        self, ridge: float = 0.0, scales: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the weights that minimize the squared error plus ``ridge`` times the squared standardized weights.

        If the solution is not unique, as with collinear features, return the minimum-norm solution.
        """
        scales = (self.scales if scales is None else scales)[:-1]
        eigvals, eigvecs = np.linalg.eigh(
            self.scatter[:-1, :-1] * np.outer(scales, scales)
        )
        nonzero = eigvals > COLLINEARITY_TOLERANCE
        projected_rhs = eigvecs[:, nonzero].T @ (self.scatter[:-1, -1] * scales)
        return (
            eigvecs[:, nonzero]
            @ (projected_rhs / (eigvals[nonzero] + ridge / max(self.count, 1)))
            * scales
        )

    def lasso(self, penalty: float) -> np.ndarray:
        """Fit lasso weights by coordinate descent, minimizing half the mean squared error plus ``penalty`` times the
        L1 norm of the standardized weights. Unselected features get a weight of exactly 0.
        """
        scales = self.scales[:-1] * np.sqrt(self.count)
        correlations = self.scatter[:-1, :-1] * np.outer(scales, scales) / self.count
        label_covariances = self.scatter[:-1, -1] * scales / self.count
        weights = np.zeros_like(label_covariances)
        for _ in range(LASSO_SWEEPS):
            previous_weights = weights.copy()
            for index in np.flatnonzero(scales):
                unpenalized = (
                    weights[index]
                    + label_covariances[index]
                    - correlations[index] @ weights
                )
                weights[index] = unpenalized - np.clip(unpenalized, -penalty, penalty)
            if np.allclose(
                weights, previous_weights, rtol=LASSO_TOLERANCE, atol=LASSO_TOLERANCE
            ):
                return weights * scales
        raise ConvergenceError(
            f"The lasso weights were still moving after {LASSO_SWEEPS} sweeps."
        )

    def squared_error(self, intercept: float, weights: np.ndarray) -> float:
        residual_coefs = np.array([intercept, *weights, -1.0])
        return float(residual_coefs @ self.products @ residual_coefs)

    def r2(self, squared_error: float) -> float:
        """Return R-squared for the given sum of squared errors, or 0 if the label is constant."""
        return (
            float(1 - squared_error * self.scales[-1] ** 2) if self.scales[-1] else 0.0
        )


def merge_moments_except(
    moments_by_part: Mapping[int, Moments], excluded_part: int
) -> Moments:
    """Sum the moments of all groups except ``excluded_part``."""
    return Moments(
        sum(
            moments.products
            for part, moments in moments_by_part.items()
            if part != excluded_part
        )
    )


def compute_moments(
    rows: DataFrame,
    width: int,
    products: Callable[[pa.RecordBatch], np.ndarray],
    join_batches: bool = False,
) -> dict[int, Moments]:
    """Compute moments grouped by the integer column ``part``. Groups with no rows default to all-zero moments.

    ``products`` maps a batch of the other columns to a ``width`` x ``width`` matrix; only the upper triangle is used.
    It must be a local function that depends only on NumPy and Arrow, so that it can be serialized with the task.
    """

    def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in chain(batches, [None]):
            if buffer and (batch is None or sum(map(len, buffer)) >= BATCH_ROWS):
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer = []
            buffer.append(batch)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((width, width)))
        for batch in concat_batches(batches) if join_batches else batches:
            parts = batch.column(PART).to_numpy()
            for part in np.unique(parts):
                totals[part] += products(
                    batch.filter(parts == part).drop_columns([PART])
                )
        for part, total in totals.items():
            cells = np.flatnonzero(np.triu(total))
            yield pa.record_batch(
                {
                    PART: np.full(len(cells), part, np.int32),
                    "cell": cells,
                    "sum": total.flat[cells],
                }
            )

    sums_df = (
        rows.mapInArrow(sum_partition, f"{PART} int, cell bigint, sum double")
        .groupBy(PART, "cell")
        .sum("sum")
    )
    parts, cells, sums = (column.to_numpy() for column in sums_df.toArrow().columns)
    moments = defaultdict(lambda: Moments(np.zeros((width, width))))
    for part in np.unique(parts):
        upper = np.zeros((width, width))
        upper.flat[cells[parts == part]] = sums[parts == part]
        moments[int(part)] = Moments(upper + np.triu(upper, 1).T)
    return moments


def moments_by(
    design: DataFrame, inputs: Inputs, part: Column, with_absence: bool = False
) -> dict[int, Moments]:
    """Compute the moments of the numeric features, one-hot categorical features and label, grouped by ``part``.

    One-hot columns are never materialized: their cross-products are counts and sums by code, at any cardinality.
    With ``with_absence``, the second half of the numeric features are missing-value indicators for the first half,
    whose nulls are treated as 0. Only the first half is read in that case.
    """
    n_numeric = len(inputs.numeric)
    sizes = list(inputs.categorical.values())
    *offsets, label_index = indicator_offsets(inputs)
    dense_indices = [*range(n_numeric + 1), label_index]
    n_read = n_numeric // 2 if with_absence else n_numeric

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        dense = np.vstack([np.ones(batch.num_rows), *batch.columns[: n_read + 1]])
        if with_absence:
            is_missing = np.isnan(dense[1:-1])
            dense[1:-1][is_missing] = 0
            dense = np.vstack([dense[:-1], is_missing, dense[-1]])
        # Map null codes to an extra trailing level, which is sliced off below.
        columns_with_sizes = zip(batch.columns[n_read + 1 :], sizes)
        codes = [
            column.fill_null(size).to_numpy().astype(np.intp)
            for column, size in columns_with_sizes
        ]
        gram = np.zeros((label_index + 1, label_index + 1))
        gram[np.ix_(dense_indices, dense_indices)] = dense @ dense.T
        categories = [
            (code, size, slice(start, start + size))
            for code, size, start in zip(codes, sizes, offsets)
        ]
        for code, size, block in categories:
            for index, values in zip(dense_indices, dense):
                gram[index, block] = gram[block, index] = np.bincount(
                    code, values, size + 1
                )[:size]
        for (code, size, block), (
            other_code,
            other_size,
            other_block,
        ) in combinations_with_replacement(categories, 2):
            pair_counts = np.bincount(
                code * (other_size + 1) + other_code,
                minlength=(size + 1) * (other_size + 1),
            )
            gram[block, other_block] = pair_counts.reshape(size + 1, -1)[
                :size, :other_size
            ]
        return gram

    rows = design.select(
        part.alias(PART), *inputs.numeric[:n_read], LABEL, *inputs.categorical
    )
    return compute_moments(
        rows, label_index + 1, compute_gram_matrix, join_batches=bool(sizes)
    )


def moments_of(design: DataFrame, inputs: Inputs) -> Moments:
    return moments_by(design, inputs, F.lit(0))[0]


def indicator_offsets(inputs: Inputs) -> list[int]:
    """Return the Gram matrix index of each categorical feature's first indicator, followed by the label's index."""
    return list(
        accumulate(inputs.categorical.values(), initial=1 + len(inputs.numeric))
    )
