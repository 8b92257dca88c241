"""Radial basis function (RBF) kernel regression that scales linearly with the number of rows.

An exact kernel machine compares all pairs of rows. This model approximates it with a fixed number of landmark rows
(the Nystroem method; Williams and Seeger, 2001) and fits their weights on the full training set.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null
from rxtide.models.base import PREDICTION_COLUMN, Inputs, Stage
from rxtide.models.moments import PART, compute_moments
from rxtide.operators.cleaning import sample_rows
from rxtide.schema import LABEL

LANDMARKS = 256
SVR_COST = 100.0
# Squared distance per feature at which the kernel decays to 1/e.
WIDTH_PER_INPUT = 4.0
NO_LEVEL = -1


@dataclass(frozen=True, eq=False)
class KernelModel(Stage):
    """A model that predicts an intercept plus a weighted sum of a row's kernel values at the landmarks."""

    inputs: Inputs
    landmarks: Sequence[Sequence[float]]
    gamma: float
    intercept: float
    weights: Sequence[float]

    def compute(self, df: DataFrame) -> DataFrame:
        kernel = _make_kernel_function(self.inputs, self.landmarks, self.gamma)
        intercept = self.intercept
        weights = np.array(self.weights)

        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                intercept + (kernel(np.column_stack(columns)) * weights).sum(axis=1)
            )

        return df.withColumn(
            PREDICTION_COLUMN,
            F.arrow_udf(predict, "double")(*_coordinates(self.inputs)),
        )


def fit_kernel(
    design: DataFrame,
    inputs: Inputs,
    landmarks: int = LANDMARKS,
    cost: float = SVR_COST,
) -> KernelModel:
    """Fit a kernel model by minimizing ``cost`` times the squared error plus half the function's squared norm."""
    landmark_rows = [
        list(row)
        for row in sample_rows(design, landmarks)
        .select(*_coordinates(inputs))
        .collect()
    ]
    gamma = 1 / (WIDTH_PER_INPUT * len(inputs.columns))
    kernel = _make_kernel_function(inputs, landmark_rows, gamma)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        *features, label = batch.columns
        block = np.column_stack(
            [np.ones(batch.num_rows), kernel(np.column_stack(features)), label]
        )
        return block.T @ block

    train_df = design.select(F.lit(0).alias(PART), *_coordinates(inputs), LABEL)
    moments = compute_moments(train_df, len(landmark_rows) + 2, compute_gram_matrix)[0]
    penalty = kernel(np.array(landmark_rows)) / (2 * cost)
    weights = np.linalg.lstsq(
        moments.scatter[:-1, :-1] + penalty, moments.scatter[:-1, -1]
    )[0]
    return KernelModel(
        inputs, landmark_rows, gamma, moments.intercept(weights), weights.tolist()
    )


def _coordinates(inputs: Inputs) -> list[Column]:
    return [
        fill_null(name, NO_LEVEL).cast("double").alias(name) for name in inputs.columns
    ]


def _make_kernel_function(
    inputs: Inputs, landmarks: Sequence[Sequence[float]], gamma: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that evaluates the RBF kernel between feature rows and each landmark."""
    n_numeric = len(inputs.numeric)
    centres, centre_codes = np.hsplit(np.array(landmarks), [n_numeric])

    def evaluate_kernel(features: np.ndarray) -> np.ndarray:
        points, codes = np.hsplit(features, [n_numeric])
        squared_distances = (
            (points**2).sum(axis=1, keepdims=True)
            + (centres**2).sum(axis=1)
            - 2 * points @ centres.T
        )
        # The squared distance between one-hot vectors is 0 for equal codes, and otherwise 1 per non-null code.
        for row_code, centre_code in zip(codes.T[:, :, None], centre_codes.T):
            squared_distances += (row_code != centre_code) * (
                (row_code != NO_LEVEL) * 1.0 + (centre_code != NO_LEVEL)
            )
        return np.exp(-gamma * squared_distances)

    return evaluate_kernel
