"""Catchment-area encodings and the rule-based demand estimate used as a fallback when no model is loaded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.domain import (
    CAPITAL_PROVINCE,
    DEFAULT_LEVEL,
    DEFAULT_PRICE,
    DEFAULT_RATING,
    DENSITY_CODES,
    INCOME_CODES,
)
from rxtide.functions.core import (
    ColumnLike,
    clamp_non_negative,
    column,
    first_match,
    fill_null,
    translate,
)

BASE_DEMAND = 100
MINIMUM_DEMAND = 10
DEFAULT_STOCK = 500

# Base confidence score, plus increments for positive stock, a loaded model and each non-null detail column.
BASE_CONFIDENCE = 0.5
STOCK_CONFIDENCE = 0.2
MODEL_CONFIDENCE = 0.2
DETAIL_CONFIDENCE = 0.025
CONFIDENCE_DETAIL_COLUMNS = (
    "price_per_unit",
    "effectiveness_rating",
    "population_density",
    "income_level",
)


def encode_density(density: ColumnLike = "population_density") -> Column:
    """Encode population density as an ordinal from 1 to 3. Null and unknown values default to medium."""
    return translate(density, DENSITY_CODES, "int", DENSITY_CODES[DEFAULT_LEVEL])


def encode_income(income: ColumnLike = "income_level") -> Column:
    """Encode income level as an ordinal from 1 to 4. Null and unknown values default to medium."""
    return translate(income, INCOME_CODES, "int", INCOME_CODES[DEFAULT_LEVEL])


def rule_based_demand(day_events: bool = True) -> Column:
    """Estimate daily demand in units from a row's stock, price, promotion, rating and location.

    The outbreak and holiday-week flags apply to a single date, so date-range forecasts disable ``day_events``.
    """
    stock = fill_null("available_stock", DEFAULT_STOCK)
    price = fill_null("price_per_unit", DEFAULT_PRICE)
    rating = fill_null("effectiveness_rating", DEFAULT_RATING)
    density = F.col("population_density")
    # Units added to the base demand. Only the first matching condition in each dict applies.
    adjustments = [
        {50: stock < 100, 20: stock < 300},
        {-30: price > 40, 20: price < 20},
        {40: F.col("promotion") != 0},
        {30: rating >= 8, -20: rating <= 3},
        {20: F.col("province") == CAPITAL_PROVINCE},
        {15: density == "high", -10: density == "low"},
    ]
    if day_events:
        adjustments += [
            {60: F.col("disease_outbreak") != 0},
            {25: F.col("holiday_week") != 0},
        ]
    demand = sum((first_match(rules, 0) for rules in adjustments), BASE_DEMAND)
    return F.greatest(demand, F.lit(MINIMUM_DEMAND)).cast("bigint")


def whole_units(score: ColumnLike) -> Column:
    """Convert a model score to a non-negative integer demand, rounding half to even."""
    return clamp_non_negative(F.rint(score)).try_cast("bigint")


def seasonally_adjusted(demand: ColumnLike, multiplier: ColumnLike) -> Column:
    """Apply the seasonal multiplier to demand in double precision and floor the result to whole units."""
    return F.floor(column(demand) * column(multiplier))


def input_confidence(has_model: bool) -> Column:
    """Return a confidence score from 0.5 to 1 based on request completeness and model availability."""
    detail_count = sum(
        F.col(name).isNotNull().cast("int") for name in CONFIDENCE_DETAIL_COLUMNS
    )
    stock_bonus = F.when(F.col("available_stock") > 0, STOCK_CONFIDENCE).otherwise(0)
    return F.round(
        BASE_CONFIDENCE
        + has_model * MODEL_CONFIDENCE
        + stock_bonus
        + detail_count * DETAIL_CONFIDENCE,
        3,
    )
