"""Business advice for a request or stock item: positioning, pricing, promotion, seasonality, risks and suggestions.

Each rule set is a row-level expression, so no shuffle is needed. Rules return short, stable codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import (
    UPPER_INCOME_LEVELS,
    DEFAULT_LEVEL,
    DEFAULT_PRICE,
    DEFAULT_RATING,
    DEFAULT_SEASON,
    INCOME_CODES,
    LOWER_INCOME_LEVELS,
    SEASON_PERIODS,
    SEASONS,
    SERVING_PROFILE,
    DrugClass,
)
from rxtide.functions.core import (
    ColumnLike,
    non_null_array,
    constant,
    first_match,
    fill_null,
    record,
    translate,
)
from rxtide.functions.dates import calendar_days_between
from rxtide.functions.demand import encode_density, encode_income
from rxtide.functions.exact import round_double
from rxtide.functions.seasons import drug_category, season_from_date
from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.series import get_latest_values
from rxtide.schema import SERIES, to_ddl

# Thresholds for the stock, expiry and price rules.
CRITICAL_STOCK = 50
LOW_STOCK = 100
EXCESS_STOCK = 1000
NEAR_EXPIRY_DAYS = 30
IMMINENT_EXPIRY_DAYS = 7
HIGH_PRICE = 50
RAINY_SEASONS = ("Itumba", "Umuhindo")
PEAKING_CATEGORIES = ("Paracetamol_Group", "Respiratory_Drugs")

# Drug category notes, keyed by the minimum percentage increase from low to peak season.
SEASONALITY_NOTES = {
    50: "Strongly seasonal: build stock well ahead of the peak",
    1: "Mildly seasonal: adjust orders as the seasons turn",
    0: "Steady all year",
}
INSIGHT_TYPES = {
    "drug_category": "string",
    "peak_season": "string",
    "peak_multiplier": "double",
    "low_season": "string",
    "low_multiplier": "double",
    "variation_pct": "int",
    "peak_period": "string",
    "low_period": "string",
    "category_note": "string",
}


def seasonal_insights() -> Column:
    """Return a struct with the drug category's peak and low seasons and the percentage variation between them."""
    struct_type = f"struct<{to_ddl(INSIGHT_TYPES)}>"
    insights_by_code = {
        code: _build_seasonal_insight(drug_class)
        for code, drug_class in SERVING_PROFILE.classes.items()
    }
    return translate(
        "atc_code",
        insights_by_code,
        struct_type,
        constant(_build_seasonal_insight(SERVING_PROFILE.fallback), struct_type),
    )


def pricing_analysis() -> Column:
    """Return a struct with pricing metrics and advice based on the drug's price, rating and local income level."""
    price = _price()
    rating = _rating()
    income = encode_income()
    is_lower_income = income <= INCOME_CODES["medium"]
    value_score = F.when(price > 0, F.try_divide(rating, price / 10)).otherwise(0.0)
    affordability_rules = {
        "Low": (price > HIGH_PRICE) & is_lower_income,
        "Very Low": (price > 30) & (income == INCOME_CODES["low"]),
        "High": (price < 20) & ~is_lower_income,
    }
    advice_rules = {
        "premium": (value_score > 2) & ~is_lower_income,
        "reduce": (value_score < 1) & is_lower_income,
        "tier": (price > 40) & is_lower_income,
    }
    return record(
        value_score=round_double(value_score, 2),
        price_position=first_match({"High": price > 40, "Medium": price > 20}, "Low"),
        affordability=first_match(affordability_rules, "Moderate"),
        advice=first_match(advice_rules, "keep"),
    )


def promotion_advice() -> Column:
    """Return a struct with market size, affordability and advice on launching, keeping or cutting a promotion."""
    density = fill_null("population_density", DEFAULT_LEVEL)
    income = fill_null("income_level", DEFAULT_LEVEL)
    season = fill_null("season", DEFAULT_SEASON)
    promotion = fill_null("promotion", 0.0)
    is_promotion_candidate = (promotion == 0) & (density == "high")
    advice_rules = {
        "launch": is_promotion_candidate & season.isin(*RAINY_SEASONS),
        "cut": (promotion != 0) & (season == "Icyi") & (density == "low"),
        "seasonal": is_promotion_candidate,
    }
    return record(
        target_market=F.concat(income, F.lit(" income, "), density, F.lit(" density")),
        market_size=encode_density(),
        affordability_score=encode_income(),
        attractiveness=first_match(
            {"High": (density == "high") & income.isin(*UPPER_INCOME_LEVELS)}, "Medium"
        ),
        promotion_score=promotion * encode_density(),
        advice=first_match(advice_rules, "keep"),
    )


def risk_factors(as_of: ColumnLike) -> Column:
    """Return an array of the risks on the ``as_of`` date, each with its severity and triggering value (``figure``)."""
    stock = _stock()
    days_to_expiry = calendar_days_between(as_of, "expiration_date")
    return non_null_array(
        F.when(
            stock < LOW_STOCK,
            _advice_item("risk", "low_stock", stock < CRITICAL_STOCK, stock),
        ),
        F.when(
            days_to_expiry < NEAR_EXPIRY_DAYS,
            _advice_item(
                "risk", "expiry", days_to_expiry < IMMINENT_EXPIRY_DAYS, days_to_expiry
            ),
        ),
        F.when(
            _is_unaffordable(), _advice_item("risk", "price", F.lit(False), _price())
        ),
    )


def optimization_suggestions() -> Column:
    """Return an array of applicable suggestions, with the same schema as ``risk_factors``."""
    has_seasonal_peak = drug_category("atc_code", SERVING_PROFILE).isin(
        *PEAKING_CATEGORIES
    )
    return non_null_array(
        F.when(
            _stock() > EXCESS_STOCK,
            _advice_item("suggestion", "reduce_stock", F.lit(False), _stock()),
        ),
        F.when(
            has_seasonal_peak,
            _advice_item("suggestion", "stock_up_early", F.lit(True), _stock()),
        ),
        F.when(
            (_rating() >= 8) & (_price() < 30),
            _advice_item("suggestion", "premium_pricing", F.lit(False), _price()),
        ),
    )


def business_warnings(as_of: ColumnLike) -> Column:
    """Return an array of warnings for a range request. Season mismatches include the ``expected_season``."""
    stock = _stock()
    expected_season = season_from_date("start_date")
    warning_rules = {
        "critical_stock": stock < CRITICAL_STOCK,
        "low_stock": (stock >= CRITICAL_STOCK) & (stock < LOW_STOCK),
        "high_price": _is_unaffordable(),
        "near_expiry": calendar_days_between(as_of, "expiration_date")
        < NEAR_EXPIRY_DAYS,
    }
    null_season = F.lit(None).cast("string")
    return non_null_array(
        *[
            F.when(condition, record(warning=code, expected_season=null_season))
            for code, condition in warning_rules.items()
        ],
        F.when(
            F.col("season") != expected_season,
            record(warning="season_mismatch", expected_season=expected_season),
        ),
    )


def inventory_risks(sales_df: DataFrame) -> DataFrame:
    """Return one row per series and risk, using its last known values as of the latest sale date across all series."""
    as_of = drop_null_rows(sales_df, *SERIES).agg(F.max("sale_date")).scalar()
    latest_df = get_latest_values(sales_df).withColumn("as_of", as_of)
    return latest_df.select(*SERIES, F.inline(risk_factors("as_of"))).select(
        *SERIES,
        F.col("code").alias("risk"),
        "severity",
        F.col("figure").alias("risk_value"),
    )


def _build_seasonal_insight(drug_class: DrugClass) -> dict[str, object]:
    multipliers = dict(zip(SEASONS, drug_class.multipliers))
    peak = max(multipliers, key=multipliers.get)
    low = min(multipliers, key=multipliers.get)
    variation_pct = round((multipliers[peak] / multipliers[low] - 1) * 100)
    note = next(
        text
        for threshold, text in SEASONALITY_NOTES.items()
        if variation_pct >= threshold
    )
    values = (
        peak,
        multipliers[peak],
        low,
        multipliers[low],
        variation_pct,
        SEASON_PERIODS[peak],
        SEASON_PERIODS[low],
    )
    return dict(zip(INSIGHT_TYPES, (drug_class.category, *values, note)))


def _advice_item(kind: str, code: str, is_severe: Column, value: Column) -> Column:
    severity = F.when(is_severe, "High").otherwise("Medium")
    return record(kind=kind, code=code, severity=severity, figure=value.cast("double"))


def _stock() -> Column:
    return fill_null("available_stock", 0)


def _price() -> Column:
    return fill_null("price_per_unit", DEFAULT_PRICE)


def _rating() -> Column:
    return fill_null("effectiveness_rating", DEFAULT_RATING)


def _is_unaffordable() -> Column:
    return (_price() > HIGH_PRICE) & fill_null("income_level", DEFAULT_LEVEL).isin(
        *LOWER_INCOME_LEVELS
    )
