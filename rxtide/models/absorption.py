"""Least squares with a fixed effect per level of a categorical feature of unbounded cardinality, such as the pharmacy.

Demeaning within each level gives exactly the same weights for the other features as one-hot encoding the levels (the
Frisch-Waugh-Lovell theorem). A level's fixed effect is then its mean residual. Both steps need only per-level column
sums. At low cardinality these are rows of the moment matrix, and at high cardinality they stay in a DataFrame;
``absorb_fixed_effects`` handles both cases.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import constant, fill_null, record
from rxtide.models.base import Inputs
from rxtide.models.moments import PART, Moments, indicator_offsets, compute_moments
from rxtide.operators.cleaning import drop_null_rows
from rxtide.schema import LABEL
from rxtide.workspace import materialize


class FixedEffectsFit(NamedTuple):
    """The intercept, the weights of the non-absorbed features in moment matrix order, and the training error."""

    intercept: float
    weights: np.ndarray
    squared_error: float

    @property
    def residual_factors(self) -> np.ndarray:
        """Coefficients that map a level's column sums to its sum of residuals, before applying its fixed effect."""
        return np.array([-self.intercept, *-self.weights, 1.0])


def absorb_fixed_effects(moments: Moments, between_levels: Moments) -> FixedEffectsFit:
    """Fit the within estimator from the total moments and the between-level moments (rows replaced by level means)."""
    within = moments - between_levels
    weights = within.least_squares(scales=moments.scales)
    # Rows without a level determine the intercept. If there are none, the fixed effects are centred on 0 instead.
    intercept = (within if within.count else moments).intercept(weights)
    return FixedEffectsFit(intercept, weights, within.squared_error(intercept, weights))


def absorb_last_category(
    moments: Moments, n_levels: int
) -> tuple[FixedEffectsFit, np.ndarray]:
    """Return the fit and per-level fixed effects. The last ``n_levels`` features must be the category's indicators."""
    label_slot = len(moments.products) - 1
    other_slots = [*range(label_slot - n_levels), label_slot]
    sums = moments.products[label_slot - n_levels : label_slot, other_slots]
    means = sums / np.maximum(sums[:, :1], 1)
    fit = absorb_fixed_effects(
        Moments(moments.products[np.ix_(other_slots, other_slots)]),
        Moments(sums.T @ means),
    )
    return fit, means @ fit.residual_factors


@dataclass(frozen=True, eq=False)
class LevelSums:
    """Aggregates per level of ``code``: the row count (``size``) and sparse sums by moment slot (``entries``)."""

    table: DataFrame
    code: str

    @classmethod
    def of(cls, design: DataFrame, features: Inputs, code: str) -> "LevelSums":
        *offsets, label_slot = indicator_offsets(features)
        rows = drop_null_rows(design, code)
        totals = {
            **dict(enumerate([F.count("*"), *map(F.sum, features.numeric)])),
            label_slot: F.sum(LABEL),
        }
        entries = F.array(
            *[_sparse_entry(F.lit(slot), total) for slot, total in totals.items()]
        )
        table = rows.groupBy(code).agg(
            F.count("*").alias("size"), entries.alias("entries")
        )
        if features.categorical:
            slot = F.explode(
                F.array(
                    *[
                        F.col(name) + offset
                        for name, offset in zip(features.categorical, offsets)
                    ]
                )
            )
            counts = (
                drop_null_rows(rows.select(code, slot.alias("slot")), "slot")
                .groupBy(code, "slot")
                .count()
            )
            counts = counts.groupBy(code).agg(
                F.collect_list(_sparse_entry(F.col("slot"), F.col("count"))).alias(
                    "counts"
                )
            )
            table = table.join(counts, code, "left").select(
                code,
                "size",
                F.concat("entries", fill_null("counts", F.array())).alias("entries"),
            )
        return cls(materialize(table), code)

    def effects(self, fit: FixedEffectsFit) -> DataFrame:
        """Return each level with its fixed effect (its mean residual)."""
        return self.table.select(
            self.code, weighted_sum("entries", fit.residual_factors) / F.col("size")
        )

    def between_levels(self, width: int) -> Moments:
        """Compute the between-level moments, as if each row were replaced by the mean of its level."""

        def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
            (entries,) = batch.columns
            slots, totals = (field.to_numpy() for field in entries.flatten().flatten())
            flat_indices = entries.value_parent_indices().to_numpy() * width + slots
            sums = np.bincount(flat_indices, totals, batch.num_rows * width).reshape(
                -1, width
            )
            return sums.T @ (sums / sums[:, :1])

        return compute_moments(
            self.table.select(F.lit(0).alias(PART), "entries"),
            width,
            compute_cross_products,
        )[0]


def weighted_sum(entries: str, weights: np.ndarray) -> Column:
    """Return the dot product of the sparse ``entries`` column and ``weights``, which is indexed by slot."""
    slot_weights = constant(weights.tolist(), "array<double>")
    return F.aggregate(
        entries,
        F.lit(0.0),
        lambda acc, entry: acc + slot_weights[entry["slot"]] * entry["total"],
    )


def _sparse_entry(slot: Column, total: Column) -> Column:
    return record(slot=slot, total=total.cast("double"))
