"""Model features for prediction requests, including sales history features that requests do not provide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtide.domain import DEFAULT_PRICE, DEFAULT_RATING, DEFAULT_SEASON, SERVING_PROFILE
from rxtide.functions.core import clamp_non_negative, fill_null, record
from rxtide.functions.dates import extract_date_parts, whole_days
from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.features import (
    CORE_FEATURES,
    DERIVED_FEATURES,
    with_market_features,
    with_shelf_life,
)
from rxtide.operators.joins import Lookup
from rxtide.operators.series import series_sales
from rxtide.schema import LABEL, REQUEST_NUMERIC_FIELDS, ROW_ID, SERIES
from rxtide.workspace import stage

REQUEST_FEATURES = (*CORE_FEATURES, *DERIVED_FEATURES, "drug_category")
SERIES_HISTORY = {
    "prev_day_sales": "bigint",
    "prev_week_sales": "bigint",
    "rolling_7day_mean": "double",
    "stock_turnover_ratio": "double",
}

# Defaults for missing request fields, and the fraction of stock assumed to sell per day.
REQUEST_DEFAULTS = {
    "season": DEFAULT_SEASON,
    "price_per_unit": DEFAULT_PRICE,
    "available_stock": 0.0,
    "effectiveness_rating": DEFAULT_RATING,
    "promotion": 0.0,
}
DEFAULT_SHELF_LIFE = {"days_until_expiry": 60, "days_since_stock_entry": 30}
DEFAULT_TURNOVER = 0.1

# The legacy model's sales history proxies, as fractions of stock, and the defaults for its simple variant.
STOCK_PROXY_RATIOS = {
    "avg_drug_sales": 0.1,
    "prev_day_sales": 0.05,
    "avg_pharmacy_sales": 0.15,
    "prev_week_sales": 0.3,
    "rolling_7day_mean": 0.08,
}
SIMPLE_DEFAULTS = {
    "price_per_unit": DEFAULT_PRICE,
    "effectiveness_rating": DEFAULT_RATING,
    "competitor_count": 3.0,
    "time_on_market": 24.0,
}
SIMPLE_DEFAULT_DAY = "2024-01-01"
PROXY_VARIANTS = ("full", "simple")
PROXY_FEATURES = (
    *REQUEST_NUMERIC_FIELDS,
    "target_year",
    "target_month",
    "target_day",
    "day_of_week",
    "is_weekend",
    "target_quarter",
    "day_of_year",
    "days_until_expiry",
    "days_since_stock_entry",
    "inventory_turnover",
    "avg_drug_sales",
    "prev_day_sales",
    "avg_pharmacy_sales",
    "outbreak_effectiveness",
    "price_position",
    "prev_week_sales",
    "rolling_7day_mean",
    "avg_drug_price",
    "promotion_holiday",
)


def with_request_features(requests: DataFrame, day: str = "target_date") -> DataFrame:
    """Add non-null ``REQUEST_FEATURES`` for the date column ``day``, preserving any existing turnover ratio."""
    stock = F.col("available_stock")
    df = requests.withColumns(
        {name: fill_null(name, value) for name, value in REQUEST_DEFAULTS.items()}
    )
    if "stock_turnover_ratio" not in df.columns:
        df = df.withColumn(
            "stock_turnover_ratio", F.try_divide(stock * DEFAULT_TURNOVER, stock + 1)
        )
    shelf_life = {
        name: fill_null(clamp_non_negative(F.col(name)), days)
        for name, days in DEFAULT_SHELF_LIFE.items()
    }
    return with_shelf_life(with_market_features(df, SERVING_PROFILE), day).withColumns(
        shelf_life
    )


def daily_history(focused_history: DataFrame) -> DataFrame:
    """Return the feature ``state`` after the last sale per series and sale date.

    These are the history features that the next sale receives during training.
    """
    has_turnover = "stock_turnover_ratio" in focused_history.columns
    state = record(
        prev_day_sales=F.col(LABEL),
        prev_week_sales=F.col("seventh_last_sales"),
        rolling_7day_mean=F.col("rolling_7day_mean"),
        stock_turnover_ratio=F.col("stock_turnover_ratio") if has_turnover else 0.0,
    )
    by_day = series_sales(focused_history).groupBy(
        *SERIES, F.col("sale_date").alias("history_day")
    )
    return stage(by_day.agg(F.max_by(state, ROW_ID).alias("state")))


def with_series_history(requests: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """Add ``SERIES_HISTORY`` from the sales before each request's ``day`` (0 if none) and a ``has_history`` flag.

    This is an as-of join to ``daily_history``. Both sides are first reduced to one row per series and day, so window
    size is bounded by the number of calendar days, regardless of how many sales or requests a series has.
    """
    join_keys = [*SERIES, "history_day"]
    keyed_requests = requests.withColumn("history_day", F.col(day).cast("date"))
    timeline = (
        drop_null_rows(keyed_requests.select(*join_keys), *join_keys)
        .distinct()
        .unionByName(history, allowMissingColumns=True)
    )
    is_sale = F.col("state").isNotNull()
    as_of_window = (
        Window.partitionBy(*SERIES)
        .orderBy("history_day", is_sale)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = (
        timeline.withColumn(
            "known", F.last("state", ignorenulls=True).over(as_of_window)
        )
        .filter(~is_sale)
        .drop("state")
    )
    history_columns = {
        name: fill_null(F.col("known")[name], 0) for name in SERIES_HISTORY
    }
    joined = Lookup.of(as_of_states, join_keys).attach(keyed_requests)
    return joined.withColumns(
        {**history_columns, "has_history": F.col("known").isNotNull()}
    ).drop("history_day", "known")


def proxy_features(variant: str, day: str = "target_date") -> dict[str, Column]:
    """Return ``PROXY_FEATURES`` as double columns, with sales history estimated from the stock level.

    The ``full`` variant derives shelf life from the row and fills missing values with 0. The ``simple`` variant
    uses ``DEFAULT_SHELF_LIFE`` and ``SIMPLE_DEFAULTS`` instead.
    """
    if variant not in PROXY_VARIANTS:
        raise ValueError(
            f"The variant must be one of {PROXY_VARIANTS}, not {variant!r}."
        )
    if variant == "simple":
        defaults, target_ts = SIMPLE_DEFAULTS, fill_null(
            day, F.lit(SIMPLE_DEFAULT_DAY).cast("timestamp_ntz")
        )
        shelf_life = {name: F.lit(days) for name, days in DEFAULT_SHELF_LIFE.items()}
    else:
        defaults, target_ts = {}, F.col(day)
        shelf_life = {
            "days_until_expiry": clamp_non_negative(whole_days(day, "expiration_date")),
            "days_since_stock_entry": clamp_non_negative(
                whole_days("stock_entry_timestamp", day)
            ),
        }
    numeric_inputs = {
        name: fill_null(name, defaults.get(name, 0.0))
        for name in REQUEST_NUMERIC_FIELDS
    }
    features = {
        **numeric_inputs,
        **extract_date_parts(target_ts, "target"),
        **shelf_life,
        **{
            name: numeric_inputs["available_stock"] * ratio
            for name, ratio in STOCK_PROXY_RATIOS.items()
        },
        "inventory_turnover": F.lit(0),
        "price_position": F.lit(1),
        "avg_drug_price": fill_null("price_per_unit", DEFAULT_PRICE),
        "outbreak_effectiveness": numeric_inputs["disease_outbreak"]
        * numeric_inputs["effectiveness_rating"],
        "promotion_holiday": numeric_inputs["promotion"]
        * numeric_inputs["holiday_week"],
    }
    return {name: fill_null(features[name], 0.0) for name in PROXY_FEATURES}
