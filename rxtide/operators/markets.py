"""Market recommendations based on province, population density and income level. Input strings are not normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import (
    UPPER_INCOME_LEVELS,
    CAPITAL_PROVINCE,
    DEFAULT_LEVEL,
    LOWER_INCOME_LEVELS,
)
from rxtide.functions.core import (
    non_null_array,
    constant,
    first_match,
    alias_columns,
    fill_null,
    record,
)
from rxtide.functions.demand import encode_density, encode_income

# Minimum score (density code + income code) for each rating, and the (density, income) levels of each segment.
ATTRACTIVENESS_SCORES = {"Very High": 6, "High": 5, "Medium": 4}
SEGMENTS = {
    "premium_urban": ("high", "high"),
    "urban_middle": ("high", "medium"),
    "suburban": ("medium", "medium"),
    "rural": ("low", "low"),
}

# Promotion tactics and business opportunities by market trait, in output order.
TACTICS = {
    "dense": ("digital", "social", "providers"),
    "modest": ("loyalty", "bulk", "generics"),
    "affluent": ("consultations", "vip", "brands"),
}
OPPORTUNITIES = {
    "dense_capital": ("corporate", "insurance", "specialty"),
    "affluent": ("wellness", "cosmetics", "devices"),
    "modest": ("generics", "education", "payment_plans"),
    "any": ("malaria", "respiratory", "mental_health", "community"),
}
LAST_ITEM_OF_HORIZON = {"immediate": 3, "medium_term": 6}

# Seasonality and price sensitivity of the drug categories that have a known pattern.
CATEGORY_PATTERNS = {
    "Paracetamol_Group": ("High", "High in low-income areas"),
    "Respiratory_Drugs": ("Very High", "Medium"),
    "Anti_Inflammatory": ("Moderate", "Medium to high"),
}


def market_strategies(markets: DataFrame) -> DataFrame:
    """Return each market's attractiveness and segment, with pricing, promotion, competition and growth advice."""
    density = _density()
    income = _income()
    trait_conditions = _trait_conditions()
    score = encode_density() + encode_income()
    segment_conditions = {
        name: (density == levels[0]) & (income == levels[1])
        for name, levels in SEGMENTS.items()
    }
    pricing_conditions = {
        "premium": trait_conditions["dense"] & trait_conditions["affluent"],
        "competitive": income == "medium",
    }
    strategy_exprs = {
        "attractiveness": first_match(
            {
                name: score >= min_score
                for name, min_score in ATTRACTIVENESS_SCORES.items()
            },
            "Low",
        ),
        "segment": first_match(segment_conditions, "mixed"),
        "pricing": first_match(pricing_conditions, "value"),
        "tactics": _items_for_traits(TACTICS),
        "saturation": first_match(
            {"high": F.col("province") == CAPITAL_PROVINCE}, "medium_low"
        ),
        "growth": first_match(
            {"differentiate": score >= ATTRACTIVENESS_SCORES["High"]}, "cost"
        ),
    }
    return markets.select("request_id", *alias_columns(strategy_exprs))


def market_opportunities(markets: DataFrame) -> DataFrame:
    """Return one numbered row per market and opportunity. Earlier items are assigned shorter time horizons."""
    item_no = F.col("pos") + 1
    horizon = first_match(
        {name: item_no <= cutoff for name, cutoff in LAST_ITEM_OF_HORIZON.items()},
        "long_term",
    )
    exploded_df = markets.select(
        "request_id",
        F.posexplode(_items_for_traits(OPPORTUNITIES)).alias("pos", "opportunity"),
    )
    return exploded_df.select(
        "request_id", item_no.alias("item_no"), "opportunity", horizon.alias("horizon")
    )


def category_patterns(markets: DataFrame) -> DataFrame:
    """Return one row per market request and requested drug category that has a known pattern."""
    patterns = [
        F.when(
            F.array_contains("drug_categories", name),
            record(
                drug_category=name,
                seasonality=seasonality,
                price_sensitivity=sensitivity,
            ),
        )
        for name, (seasonality, sensitivity) in CATEGORY_PATTERNS.items()
    ]
    return markets.select("request_id", F.inline(non_null_array(*patterns)))


def _density() -> Column:
    return fill_null("population_density", DEFAULT_LEVEL)


def _income() -> Column:
    return fill_null("income_level", DEFAULT_LEVEL)


def _trait_conditions() -> dict[str, Column]:
    is_dense = _density() == "high"
    return {
        "dense": is_dense,
        "dense_capital": is_dense & (F.col("province") == CAPITAL_PROVINCE),
        "modest": _income().isin(*LOWER_INCOME_LEVELS),
        "affluent": _income().isin(*UPPER_INCOME_LEVELS),
        "any": F.lit(True),
    }


def _items_for_traits(items_by_trait: dict[str, tuple[str, ...]]) -> Column:
    trait_conditions = _trait_conditions()
    empty_array = constant([], "array<string>")
    return F.concat(
        *[
            F.when(trait_conditions[trait], constant(items, "array<string>")).otherwise(
                empty_array
            )
            for trait, items in items_by_trait.items()
        ]
    )
