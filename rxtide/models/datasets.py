"""Feature sets and training datasets for the demand models.

Turnover and the rolling means are derived from the label, so training uses their values from the previous row.
Otherwise label leakage would give any model near-perfect scores with no ability to forecast.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from rxtide.domain import TRAINING_PROFILE
from rxtide.models.base import FeatureSet
from rxtide.operators import features
from rxtide.operators.cleaning import (
    check_columns,
    clean,
    drop_null_rows,
    existing_columns,
)
from rxtide.operators.request_features import (
    PROXY_FEATURES,
    PROXY_VARIANTS,
    proxy_features,
)
from rxtide.schema import (
    LABEL,
    NUMERIC_FACTORS,
    REQUEST_LEVEL_FIELDS,
    REQUEST_TEXT_FIELDS,
    ROW_ID,
    TEXT_COLUMNS,
)
from rxtide.workspace import stage

PRIOR_VALUE_COLUMNS = {
    "stock_turnover_ratio": "prior_stock_turnover_ratio",
    "rolling_7day_mean": "prior_7day_mean",
}

FOCUSED = FeatureSet(
    "focused", features.FOCUSED_NUMERIC, features.FOCUSED_TEXT, features.FOCUSED_MEANS
)
LABEL_FREE = FeatureSet(
    "label_free",
    [
        name
        for name in FOCUSED.numeric
        if name not in PRIOR_VALUE_COLUMNS and name not in FOCUSED.means
    ],
)
CORE = FeatureSet("core", features.CORE_FEATURES)
NO_FEATURES = FeatureSet("nothing", ())
FACTORS = FeatureSet("factors", NUMERIC_FACTORS, missing=None)
RAW_FEATURES = FeatureSet("recorded", NUMERIC_FACTORS, TEXT_COLUMNS)
WIDE = FeatureSet(
    "wide",
    numeric=(
        *NUMERIC_FACTORS,
        *features.CALENDAR_FEATURES,
        *features.SHELF_LIFE_FEATURES,
        *features.WIDE_MEANS,
        "outbreak_x_availability",
    ),
    text=(*TEXT_COLUMNS, "promotion_season"),
    means=features.WIDE_MEANS,
    missing=None,
)
BASIC = FeatureSet(
    "basic", (*features.ROLLING_FEATURES, *features.BASIC_IMPUTED_FEATURES)
)
STOCK_PROXY = FeatureSet(
    "stock_proxy", PROXY_FEATURES, (*REQUEST_TEXT_FIELDS, *REQUEST_LEVEL_FIELDS)
)
# The feature set name identifies which proxy variant a saved model was trained on.
STOCK_PROXIES = {
    variant: replace(STOCK_PROXY, name=f"stock_proxy_{variant}")
    for variant in PROXY_VARIANTS
}


def build_focused_history(sales: DataFrame) -> DataFrame:
    """Build the focused features as of just after each sale, materialized because training scans them repeatedly."""
    return stage(features.build_focused_features(check_columns(sales)))


def remove_label_leakage(history_df: DataFrame) -> DataFrame:
    """Replace the label-derived features from ``build_focused_history`` with their values before each sale."""
    return history_df.drop(*PRIOR_VALUE_COLUMNS).withColumnsRenamed(
        {prior_name: name for name, prior_name in PRIOR_VALUE_COLUMNS.items()}
    )


def build_focused_dataset(sales: DataFrame, leaky: bool = False) -> DataFrame:
    """Build the ``FOCUSED`` dataset. ``leaky`` retains the label leakage and is intended for comparison only."""
    history_df = build_focused_history(sales)
    return history_df if leaky else remove_label_leakage(history_df)


def build_label_free_dataset(sales: DataFrame) -> DataFrame:
    """Build the ``LABEL_FREE`` dataset, materializing only the columns it needs."""
    df = features.build_focused_features(check_columns(sales))
    return stage(df.select(ROW_ID, LABEL, *existing_columns(df, LABEL_FREE.numeric)))


def build_core_dataset(sales: DataFrame) -> DataFrame:
    """Build the ``CORE`` dataset."""
    return features.with_market_features(clean(check_columns(sales)), TRAINING_PROFILE)


def build_stock_proxy_dataset(sales: DataFrame, variant: str) -> DataFrame:
    """Build the ``STOCK_PROXY`` dataset from fields available at request time, to avoid training-serving skew."""
    df = drop_null_rows(check_columns(sales), LABEL, "sale_date").withColumns(
        proxy_features(variant, "sale_date")
    )
    return df.select(
        ROW_ID, LABEL, *STOCK_PROXY.numeric, *existing_columns(df, STOCK_PROXY.text)
    )
