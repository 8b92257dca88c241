"""Least squares with an intercept, on numeric features and one-hot encoded categoricals of any cardinality.

Most categoricals get one weight per level in the normal equations. The pharmacy, whose cardinality is unbounded, is
absorbed as a fixed effect. Indicators are collinear, so the solution is not unique and depends on which categoricals
are absorbed. They are therefore selected by name, never by cardinality, so that coefficients mean the same on small
and large tables. Cardinality determines only whether the dense or sparse solver is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import constant, fill_null
from rxtide.models.absorption import (
    LevelSums,
    absorb_fixed_effects,
    absorb_last_category,
)
from rxtide.models.base import PREDICTION_COLUMN, Inputs, Stage
from rxtide.models.moments import (
    ConvergenceError,
    Moments,
    indicator_offsets,
    moments_of,
)
from rxtide.models.sparse import fit_sparse
from rxtide.operators.encoding import code_column
from rxtide.operators.joins import Lookup, join_lookups
from rxtide.schema import LABEL
from rxtide.session import (
    MAX_EQUATIONS,
    MAX_INDICATORS,
    get_absorbed_columns,
    run_concurrently,
)

MAX_SWEEPS = 200
SWEEP_TOLERANCE = 1e-6


def effect_column(code: str) -> str:
    return f"{code}_effect"


@dataclass(frozen=True, eq=False)
class LinearModel(Stage):
    """An intercept, numeric weights, and categorical effects held inline (``listed``) or in lookups (``absorbed``)."""

    intercept: float
    weights: Mapping[str, float]
    listed: Mapping[str, Sequence[float]] = field(default_factory=dict)
    absorbed: Mapping[str, Lookup] = field(default_factory=dict)

    @classmethod
    def of(cls, inputs: Inputs, intercept: float, weights: np.ndarray) -> "LinearModel":
        """Build a model from ``weights`` given in the same order as the moments of ``inputs``."""
        numeric_weights, *categorical_weights = np.split(
            weights, [offset - 1 for offset in indicator_offsets(inputs)]
        )
        inline_effects = {
            code: effects.tolist()
            for code, effects in zip(inputs.categorical, categorical_weights)
        }
        return cls(
            intercept,
            dict(zip(inputs.numeric, numeric_weights.tolist())),
            inline_effects,
        )

    def effect(self, code: str) -> Column:
        """Return one categorical's effect, or 0 for a null or unseen level. Apply ``look_up`` to the rows first."""
        if code in self.absorbed:
            return fill_null(effect_column(code), 0.0)
        return fill_null(
            F.get(constant(self.listed[code], "array<double>"), F.col(code)), 0.0
        )

    def score(self) -> Column:
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return sum(
            [*terms, *map(self.effect, [*self.listed, *self.absorbed])],
            F.lit(self.intercept),
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        return join_lookups(rows, self.absorbed.values())

    def compute(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PREDICTION_COLUMN, self.score())


def fit_linear(design: DataFrame, inputs: Inputs) -> LinearModel:
    """Fit ordinary least squares. Backfit multiple absorbed categoricals, raising if the error does not converge."""
    spark = design.sparkSession
    cardinalities = inputs.categorical
    absorbed, remaining_inputs = split_absorbed_inputs(spark, inputs)
    if not absorbed and is_high_cardinality(spark, inputs):
        return LinearModel.of(inputs, *fit_sparse(design, inputs)[:2])
    if not absorbed:
        return fit_ridge(design, inputs, penalty=0.0)
    if (
        len(absorbed) == 1
        and sum(cardinalities.values()) <= MAX_INDICATORS.of(spark)
        and not is_high_cardinality(spark, inputs)
    ):
        return _fit_in_one_pass(
            design, remaining_inputs, absorbed[0], cardinalities[absorbed[0]]
        )
    model, error = LinearModel(0.0, {}), np.inf
    for _ in range(MAX_SWEEPS):
        previous_error = error
        for code in absorbed:
            other_effects = {
                name: effects
                for name, effects in model.absorbed.items()
                if name != code
            }
            model, error = _fit_absorbing(design, remaining_inputs, code, other_effects)
        if len(absorbed) == 1 or previous_error - error <= SWEEP_TOLERANCE * max(
            error, 1.0
        ):
            return model
    raise ConvergenceError(
        f"The effects of {', '.join(absorbed)} were still improving after {MAX_SWEEPS} sweeps."
    )


def fit_ridge(design: DataFrame, inputs: Inputs, penalty: float = 1.0) -> LinearModel:
    """Fit ridge regression with an L2 ``penalty`` on standardized weights. Not for high-cardinality categoricals."""
    return solve(moments_of(design, inputs), inputs, penalty)


def solve(moments: Moments, inputs: Inputs, penalty: float = 0.0) -> LinearModel:
    weights = moments.least_squares(penalty)
    return LinearModel.of(inputs, moments.intercept(weights), weights)


def split_absorbed_inputs(
    spark: SparkSession, inputs: Inputs
) -> tuple[list[str], Inputs]:
    """Split ``inputs`` into the code columns that the session config marks as absorbed and the remaining features."""
    cardinalities = inputs.categorical
    absorbed = [
        code
        for code in map(code_column, get_absorbed_columns(spark))
        if code in cardinalities
    ]
    return absorbed, Inputs(
        inputs.numeric,
        {
            code: n_levels
            for code, n_levels in cardinalities.items()
            if code not in absorbed
        },
    )


def is_high_cardinality(spark: SparkSession, inputs: Inputs) -> bool:
    """Return whether there are too many categorical levels to build dense normal equations."""
    return sum(inputs.categorical.values()) > MAX_EQUATIONS.of(spark)


def _fit_in_one_pass(
    design: DataFrame, inputs: Inputs, code: str, n_levels: int
) -> LinearModel:
    """Fit the same model as ``_fit_absorbing`` in one pass, for levels few enough to include in the moments."""
    moments = moments_of(
        design, Inputs(inputs.numeric, {**inputs.categorical, code: n_levels})
    )
    fit, effects = absorb_last_category(moments, n_levels)
    model = LinearModel.of(inputs, fit.intercept, fit.weights)
    return replace(model, listed={**model.listed, code: effects.tolist()})


def _fit_absorbing(
    design: DataFrame, inputs: Inputs, code: str, other_effects: Mapping[str, Lookup]
) -> tuple[LinearModel, float]:
    """Fit with ``code`` absorbed and ``other_effects`` held constant. Return the model and its squared error."""
    offset_model = LinearModel(0.0, {}, absorbed=other_effects)
    residual_df = offset_model.look_up(design).withColumn(
        LABEL, F.col(LABEL) - offset_model.score()
    )
    if is_high_cardinality(design.sparkSession, inputs):
        level_sums = LevelSums.of(residual_df, inputs, code)
        fit = fit_sparse(residual_df, inputs, level_sums)
    else:
        moments, level_sums = run_concurrently(
            design.sparkSession,
            [
                lambda: moments_of(residual_df, inputs),
                lambda: LevelSums.of(residual_df, inputs, code),
            ],
        )
        fit = absorb_fixed_effects(
            moments, level_sums.between_levels(len(moments.products))
        )
    effects = Lookup.of(level_sums.effects(fit).toDF(code, effect_column(code)), [code])
    model = LinearModel.of(inputs, fit.intercept, fit.weights)
    return replace(model, absorbed={**other_effects, code: effects}), fit.squared_error
