"""Exact distributed quantiles for data of any size.

Spark's built-in ``percentile`` buffers a group's values in the memory of a single task. This module instead counts
each distinct value, computes cumulative counts and reads the quantile from the row whose rank range contains it.

Counting does not reduce high-cardinality data. For whole columns, a quantile sketch of a sample therefore first
estimates a narrow interval, or *bracket*, around each target rank (Floyd and Rivest, 1975). Values outside the brackets
are collapsed to one value per gap, so only those near the target ranks are shuffled. If the result shows that a bracket
missed its target rank, the computation falls back to ranking all values.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.stats import SEED
from rxtide.operators.ordering import running_totals
from rxtide.session import MAX_GROUP_ROWS

MEDIAN = Fraction(1, 2)
# Sample size as a multiple of MAX_GROUP_ROWS. Tables up to this size are ranked without sampling.
SAMPLE_GROUPS = 20
SKETCH_ACCURACY = 10_000
# A bracket extends at least this many sample standard errors to each side. Its half-width, as a fraction of all ranks,
# is chosen from BRACKET_HALF_WIDTHS.
STANDARD_ERRORS = 5
BRACKET_HALF_WIDTHS = [0.5**exponent for exponent in range(1, 11)]

# Maps (period, column index) to one (quantile, lower neighbour, upper neighbour) triple per probability.
Group = tuple[int, int]
Selection = Mapping[Group, Sequence[Sequence[float]]]


def quantile_probabilities(n_buckets: int) -> list[Fraction]:
    """Return the probabilities that split a distribution into ``n_buckets`` equal-frequency buckets."""
    return [Fraction(index, n_buckets) for index in range(1, n_buckets)]


def ranked_values(
    rows: DataFrame, keys: Sequence[str], value: str, *measures: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count (``weight``), running totals and ``measures``.

    A null value has weight 0. ``value_at_rank`` and ``quantile`` aggregate over these rows.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(value).alias("weight"), *measures)
    return running_totals(
        counts.withColumnRenamed(value, "value"), keys, "value", "weight"
    )


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression for the value at a 0-based rank within its group."""
    return F.max(F.when(F.col("weight_before") <= rank, F.col("value")))


def quantile(share: Fraction) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile at probability ``share``.

    The position is computed with integer arithmetic, so it is exact.
    """
    return _quantile_with_neighbours(share)[0]


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Compute quantiles for several columns at once. Quantiles are None for a column with no non-null values."""
    return cumulative_quantiles(rows, columns, probabilities, F.lit(0), 1)[0]


def cumulative_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    period: Column,
    n_periods: int,
) -> list[dict[str, list[float | None]]]:
    """Compute ``column_quantiles`` for each 0-based ``period``, over the rows of that period and all earlier ones."""
    quantiles = {}
    if columns and n_periods:
        values = F.array(*[F.col(name).cast("double") for name in columns])
        quantiles = _select_by_sketch(
            rows.select(period, values).toDF("period", "values"),
            len(columns),
            probabilities,
            n_periods,
        )
    null_quantiles = [[None]] * len(probabilities)
    return [
        {
            name: [
                value
                for value, *_ in quantiles.get(
                    (period_index, col_index), null_quantiles
                )
            ]
            for col_index, name in enumerate(columns)
        }
        for period_index in range(n_periods)
    ]


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in column_quantiles(rows, columns, [MEDIAN]).items()
    }


def _quantile_with_neighbours(share: Fraction) -> tuple[Column, Column, Column]:
    rank_numerator = (F.col("group_weight") - 1) * share.numerator
    rank = F.call_function("div", rank_numerator, F.lit(share.denominator))
    lower_value = value_at_rank(rank).cast("double")
    upper_value = value_at_rank(rank + 1).cast("double")
    return (
        lower_value
        + (upper_value - lower_value)
        * (F.max(rank_numerator % share.denominator) / share.denominator),
        lower_value,
        upper_value,
    )


def _select_by_sketch(
    rows: DataFrame, n_columns: int, probabilities: Sequence[Fraction], n_periods: int
) -> Selection:
    sample_fraction = (
        SAMPLE_GROUPS * MAX_GROUP_ROWS.of(rows.sparkSession) / max(rows.count(), 1)
    )
    if sample_fraction < 1:
        lows, highs = _brackets(
            _explode_values(rows.sample(sample_fraction, SEED)),
            n_columns,
            probabilities,
            n_periods,
        )
        quantiles = _select_quantiles(
            _clamp_to_brackets(_explode_values(rows), lows, highs),
            probabilities,
            n_periods,
        )
        checks = (
            check
            for group, group_quantiles in quantiles.items()
            for check in zip(group_quantiles, lows[group], highs[group])
        )
        if all(
            low <= lower_value and upper_value <= high
            for (_, lower_value, upper_value), low, high in checks
        ):
            return quantiles
    return _select_quantiles(_explode_values(rows), probabilities, n_periods)


def _explode_values(rows: DataFrame) -> DataFrame:
    return rows.select("period", F.posexplode("values").alias("place", "value")).filter(
        F.col("value").isNotNull()
    )


def _expand_to_later_periods(rows: DataFrame, n_periods: int) -> DataFrame:
    """Emit each row once for its own period and once for every later period."""
    return rows.withColumn(
        "period", F.explode(F.sequence("period", F.lit(n_periods - 1)))
    )


def _select_quantiles(
    values_df: DataFrame, probabilities: Sequence[Fraction], n_periods: int
) -> Selection:
    counts = values_df.groupBy(*values_df.columns).agg(F.count("*").alias("weight"))
    if n_periods > 1:
        counts = (
            _expand_to_later_periods(counts, n_periods)
            .groupBy(*values_df.columns)
            .agg(F.sum("weight").alias("weight"))
        )
    ranked = running_totals(counts, ["period", "place"], "value", "weight")
    quantiles_df = ranked.groupBy("period", "place").agg(
        F.array(*[F.array(*_quantile_with_neighbours(p)) for p in probabilities])
    )
    return {
        (period, col_index): group_quantiles
        for period, col_index, group_quantiles in quantiles_df.collect()
    }


def _brackets(
    sample: DataFrame, n_columns: int, probabilities: Sequence[Fraction], n_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate bracket bounds by period, column and probability. Bounds are infinite where the sample is too small."""
    endpoints = {
        float(p) + sign * half_width
        for p in probabilities
        for half_width in BRACKET_HALF_WIDTHS
        for sign in (-1, 1)
    }
    sketch_probabilities = sorted(
        endpoint for endpoint in endpoints if 0 < endpoint < 1
    )
    sketch = F.percentile_approx("value", sketch_probabilities, SKETCH_ACCURACY)
    sketches = (
        _expand_to_later_periods(sample, n_periods)
        .groupBy("period", "place")
        .agg(F.count("*"), sketch)
    )
    lows, highs = (
        np.full((n_periods, n_columns, len(probabilities)), bound)
        for bound in (-np.inf, np.inf)
    )
    for period, col_index, sample_size, values in sketches.collect():
        error_margin = (
            STANDARD_ERRORS / (2 * math.sqrt(sample_size))
            + 1 / sample_size
            + 2 / SKETCH_ACCURACY
        )
        half_width, approx_quantiles = min(
            (
                half_width
                for half_width in BRACKET_HALF_WIDTHS
                if half_width >= error_margin
            ),
            default=1,
        ), dict(zip(sketch_probabilities, values))
        lows[period, col_index] = [
            approx_quantiles.get(float(p) - half_width, -np.inf) for p in probabilities
        ]
        highs[period, col_index] = [
            approx_quantiles.get(float(p) + half_width, np.inf) for p in probabilities
        ]
    return lows, highs


def _clamp_to_brackets(
    values_df: DataFrame, lows: np.ndarray, highs: np.ndarray
) -> DataFrame:
    """Collapse values that fall outside the brackets of their own period and all later periods.

    Each such value is moved to just outside a bracket bound, staying on the same side of that bracket.
    """
    lows = np.sort(np.minimum.accumulate(lows[::-1])[::-1])
    highs = np.sort(np.maximum.accumulate(highs[::-1])[::-1])

    def lookup_bound(bounds: np.ndarray) -> Column:
        return F.lit(bounds.ravel().tolist())[
            F.col("period") * bounds.shape[1] + F.col("place")
        ]

    value, clamped = F.col("value"), F
    for low, high in zip(np.moveaxis(lows, 2, 0), np.moveaxis(highs, 2, 0)):
        clamped = clamped.when(
            value < lookup_bound(low), lookup_bound(np.nextafter(low, -np.inf))
        ).when(value <= lookup_bound(high), value)
    return values_df.withColumn(
        "value", clamped.otherwise(lookup_bound(np.nextafter(highs[:, :, -1], np.inf)))
    )
