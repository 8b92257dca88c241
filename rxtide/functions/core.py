"""General-purpose column expressions: literals, lookups, null handling and CASE WHEN rules."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def record(**fields: Any) -> Column:
    """Build a struct from the given columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single array, map or struct literal of type ``data_type``."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row, regardless of how it is used downstream.

    Catalyst inlines a regular column's expression into every filter and lambda that references it, which repeats
    expensive work such as parsing. Generator output is not inlined.
    """
    return F.explode(F.array(value))


def fill_null(value: ColumnLike, default: Any) -> Column:
    return F.coalesce(value, F.lit(default))


def translate(
    key: ColumnLike, mapping: Mapping[str, Any], value_type: str, default: Any = None
) -> Column:
    """Look up ``key`` in ``mapping`` as ``value_type``, returning ``default`` for null and unknown keys."""
    mapped_value = F.try_element_at(
        constant(mapping, f"map<string, {value_type}>"), key
    )
    return mapped_value if default is None else fill_null(mapped_value, default)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, (F.col(f"`{name}`").isNotNull() for name in columns))


def first_match(rules: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Return the first key in ``rules`` whose condition is true. Null conditions are treated as false."""
    case_expr = F
    for result, condition in rules.items():
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def non_null_array(*items: Column) -> Column:
    """Build an array of the non-null items, preserving order."""
    return F.array_compact(F.array(*items))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given range. Null becomes ``lower_bound``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def clamp_non_negative(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return F.when(value <= 0, 0).otherwise(value)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), column(value))


def percent_change(value: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the percent change from ``baseline`` to ``value``, or null if the baseline is 0."""
    return (F.try_divide(value, baseline) - 1) * 100
