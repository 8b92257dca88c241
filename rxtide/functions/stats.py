"""Expressions for correlation, bucketing and deterministic random values, plus the F-distribution survival function."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, column, first_match
from rxtide.schema import ROW_ID

SEED = 42
TAIL_WIDTHS = 50
TAIL_POINTS = 100_000


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate: check whether a column has multiple distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def pearson_corr(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate: compute Pearson's r over non-null pairs. Return null if either column is constant over those pairs."""
    x, y = column(x), column(y)
    is_defined = has_multiple_values(F.when(y.isNotNull(), x)) & has_multiple_values(
        F.when(x.isNotNull(), y)
    )
    return F.when(
        is_defined,
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))),
    )


def bucketize(value: ColumnLike, edges: Sequence[float | None]) -> Column:
    """Return the 1-based bucket for ``value`` given ascending inner edges. Edge values go to the first bucket matched."""
    value = column(value)
    rules = {bucket: value <= F.lit(edge) for bucket, edge in enumerate(edges, start=1)}
    return first_match({**rules, len(edges) + 1: value.isNotNull()})


def random_key(salt: str | Column, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit key per sales row that is stable across runs, partitionings and task retries.

    Keys generated with different salts are independent of each other.
    """
    return F.xxhash64(F.lit(salt), F.lit(seed), ROW_ID)


def random_uniform(salt: str, seed: int = SEED) -> Column:
    """Scale ``random_key`` to a uniform distribution between 0 and 1."""
    return random_key(salt, seed) / 2.0**64 + 0.5


def f_upper_tail(statistic: float, dfn: int, dfd: int) -> float:
    """Return P(F > ``statistic``) for ``dfn`` numerator and ``dfd`` denominator degrees of freedom.

    The density of log F is smooth and peaks at 0 for all degrees of freedom. Integrating it on both sides of the
    statistic and normalizing the upper tail avoids gamma functions, which lose precision at billions of rows.
    """
    if statistic <= 0:
        return 1.0
    integration_limit = TAIL_WIDTHS * math.sqrt(2 / dfn + 2 / dfd)
    log_statistic = min(max(math.log(statistic), -integration_limit), integration_limit)

    def integrate_density(start: float, stop: float) -> float:
        z = np.linspace(start, stop, TAIL_POINTS)
        total_dof = dfn + dfd
        return float(
            np.trapezoid(
                np.exp(
                    (dfn * z - total_dof * np.log1p(dfn / total_dof * np.expm1(z))) / 2
                ),
                z,
            )
        )

    upper_tail = integrate_density(log_statistic, integration_limit)
    return upper_tail / (
        upper_tail + integrate_density(-integration_limit, log_statistic)
    )
