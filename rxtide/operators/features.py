"""Build the feature tables used to train the demand models.

``focused`` has 17 numeric and three categorical features, ``wide`` keeps every column and adds calendar and
shelf-life features, and ``basic`` keeps the numeric columns and adds a rolling window over the whole table. Features
with missing input columns are skipped. Some features leak the label; ``rxtide.models`` replaces those for training.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import (
    SEASON_PERIODS,
    SEASON_RISKS,
    SERVING_PROFILE,
    TRAINING_PROFILE,
    SeasonalityProfile,
)
from rxtide.functions.core import ColumnLike, column, fill_null, translate
from rxtide.functions.dates import (
    extract_date_parts,
    sale_sort_keys,
    whole_days_by_type,
)
from rxtide.functions.demand import encode_density, encode_income
from rxtide.functions.seasons import (
    drug_category,
    encode_season,
    season_from_date,
    seasonal_multiplier,
)
from rxtide.operators import cleaning
from rxtide.operators.cleaning import drop_null_rows, has_columns, existing_columns
from rxtide.operators.joins import Lookup, join_lookups, estimate_row_bytes
from rxtide.operators.quantiles import column_medians
from rxtide.operators.series import series_sales, with_history
from rxtide.operators.slices import Slices
from rxtide.schema import LABEL, NUMERIC_FACTORS, ROW_ID, SERIES
from rxtide.workspace import materialize

log = logging.getLogger(__name__)

CORE_FEATURES = (
    "season_numeric",
    "price_per_unit",
    "available_stock",
    "effectiveness_rating",
    "promotion",
    "density_numeric",
    "income_numeric",
)
DERIVED_FEATURES = (
    "seasonal_multiplier",
    "stock_turnover_ratio",
    "days_until_expiry",
    "days_since_stock_entry",
    "price_effectiveness_ratio",
    "promo_demo_impact",
)
HISTORY_FEATURES = (
    "prev_day_sales",
    "prev_week_sales",
    "rolling_7day_mean",
    "province_drug_avg",
)
FOCUSED_NUMERIC = (*CORE_FEATURES, *DERIVED_FEATURES, *HISTORY_FEATURES)
FOCUSED_TEXT = ("drug_category", "pharmacy_name", "province")
FOCUSED_MEANS = {"province_drug_avg": ("province", "drug_id")}

CALENDAR_FEATURES = (
    "sale_year",
    "sale_month",
    "sale_day",
    "day_of_week",
    "is_weekend",
    "sale_quarter",
)
SHELF_LIFE_FEATURES = ("days_until_expiry", "days_since_stock_entry")
WIDE_MEANS = {
    "avg_drug_sales": ("drug_id",),
    "avg_pharmacy_sales": ("pharmacy_name",),
    "avg_season_sales": ("season",),
}

ROLLING_FEATURES = ("lag_1_units_sold", "rolling_mean_3", "rolling_std_3")
BASIC_IMPUTED_FEATURES = ("sale_month", "day_of_year", *NUMERIC_FACTORS)
SEQUENCE = "sequence_no"

RATING_OFFSET = 0.1

Derivations = Mapping[str, tuple[Sequence[str], Column]]


def derive_features(rows: DataFrame, features: Derivations) -> DataFrame:
    """Add each feature whose required input columns are all present."""
    return rows.withColumns(
        {
            name: expr
            for name, (inputs, expr) in features.items()
            if has_columns(rows, *inputs)
        }
    )


def with_season_context(sales: DataFrame) -> DataFrame:
    """Add the calendar season with its labels, and the drug category and seasonal multiplier for both profiles."""
    columns = {
        "calendar_season": season_from_date("sale_date"),
        "season_numeric": encode_season("season"),
    }
    profiles = {"training": TRAINING_PROFILE, "serving": SERVING_PROFILE}
    for name, profile in profiles.items():
        columns[f"{name}_category"] = drug_category("atc_code", profile)
    for name, profile in profiles.items():
        columns[f"{name}_multiplier"] = seasonal_multiplier(
            "atc_code", "season", profile
        )
    return sales.withColumns(columns).withColumns(
        {
            "season_period": translate("calendar_season", SEASON_PERIODS, "string"),
            "risk_profile": translate("calendar_season", SEASON_RISKS, "string"),
        }
    )


def with_market_features(rows: DataFrame, profile: SeasonalityProfile) -> DataFrame:
    """Add row-level season, drug category, demographic and price-effectiveness features."""
    density = "population_density"
    income = "income_level"
    price_ratio = F.try_divide(
        "price_per_unit", F.col("effectiveness_rating") + RATING_OFFSET
    )
    return derive_features(
        rows,
        {
            "season_numeric": (["season"], encode_season("season")),
            "drug_category": (["atc_code"], drug_category("atc_code", profile)),
            "seasonal_multiplier": (
                ["atc_code", "season"],
                seasonal_multiplier("atc_code", "season", profile),
            ),
            "density_numeric": ([density], encode_density()),
            "income_numeric": ([income], encode_income()),
            "price_effectiveness_ratio": (
                ["price_per_unit", "effectiveness_rating"],
                fill_null(price_ratio, 0.0),
            ),
            "promo_demo_impact": (
                ["promotion", density, income],
                F.col("promotion") * encode_density() * encode_income(),
            ),
        },
    )


def with_shelf_life(
    rows: DataFrame, day: str = "sale_date", clip: bool = False
) -> DataFrame:
    """Add whole days until expiry and since stock entry, as of ``day``. ``clip`` sets negatives and nulls to 0."""
    spans = {
        "days_until_expiry": (day, "expiration_date"),
        "days_since_stock_entry": ("stock_entry_timestamp", day),
    }
    dtypes = dict(rows.dtypes)
    day_diffs = {
        name: whole_days_by_type(*span, [dtypes.get(col) for col in span])
        for name, span in spans.items()
    }
    return derive_features(
        rows,
        {
            name: (spans[name], F.greatest(diff, F.lit(0)) if clip else diff)
            for name, diff in day_diffs.items()
        },
    )


def with_calendar(rows: DataFrame, day: ColumnLike = "sale_date") -> DataFrame:
    return rows.withColumns(extract_date_parts(day, "sale"))


def stock_turnover(units: str = LABEL, stock: ColumnLike = "available_stock") -> Column:
    """Return ``units / (stock + 1)``. Adding 1 avoids division by zero for out-of-stock items."""
    return fill_null(F.try_divide(units, column(stock) + 1), 0.0)


def with_turnover(rows: DataFrame) -> DataFrame:
    return derive_features(
        rows, {"stock_turnover_ratio": (["available_stock"], stock_turnover())}
    )


@dataclass(frozen=True, eq=False)
class GroupTotals:
    """Per-group ``mean_units`` for several grouping sets, from one scan. Keys outside a row's grouping set are null."""

    table: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, groupings: Sequence[Sequence[str]]) -> "GroupTotals":
        grouping_sets = [
            list(keys)
            for keys in dict.fromkeys(tuple(sorted(keys)) for keys in groupings)
        ]
        columns = sorted({name for keys in grouping_sets for name in keys})
        return cls(
            materialize(
                rows.groupingSets(grouping_sets, *columns).agg(
                    F.avg(LABEL).alias("mean_units")
                )
            ),
            columns,
        )

    def means(self, groupings: Mapping[str, Sequence[str]]) -> list[Lookup]:
        """Return a lookup table of group means for each named grouping, excluding groups with a null key."""
        non_null_mask = F.array(*[F.col(name).isNotNull() for name in self.columns])
        filters = {
            name: non_null_mask == F.lit([key in keys for key in self.columns])
            for name, keys in groupings.items()
        }
        row_bytes = {
            name: estimate_row_bytes(self.table.select(*keys, "mean_units"))
            for name, keys in groupings.items()
        }
        sizes = self.table.agg(
            *[F.sum(F.when(filters[name], row_bytes[name])) for name in groupings]
        ).first()
        return [
            Lookup(
                self.table.filter(filters[name]).select(
                    *keys, F.col("mean_units").alias(name)
                ),
                keys,
                size or 0,
            )
            for (name, keys), size in zip(groupings.items(), sizes)
        ]


def group_means(
    rows: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> list[Lookup]:
    """Return a lookup table of mean units for each named grouping whose key columns are present."""
    groupings = {
        name: keys for name, keys in groupings.items() if has_columns(rows, *keys)
    }
    return (
        GroupTotals.of(rows, list(groupings.values())).means(groupings)
        if groupings
        else []
    )


def with_group_means(
    rows: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add the mean units of each row's groups, computed from ``fit_on`` if given. Unmatched rows get null."""
    return join_lookups(
        rows, group_means(rows if fit_on is None else fit_on, groupings)
    )


def build_focused_features(sales: DataFrame) -> DataFrame:
    """Clean sales and build all focused features except group means, plus the previous row's stock turnover."""
    df = with_turnover(
        with_shelf_life(
            with_market_features(cleaning.clean(sales), TRAINING_PROFILE), clip=True
        )
    )
    selected_cols = existing_columns(
        df, ["sale_date", "drug_id", "atc_code", *FOCUSED_NUMERIC, *FOCUSED_TEXT]
    )
    df = df.select(ROW_ID, LABEL, *selected_cols)
    if has_columns(df, *SERIES, "sale_date"):
        df = with_history(df, carried=existing_columns(df, ["stock_turnover_ratio"]))
    return df


def build_unimputed_features(sales: DataFrame) -> DataFrame:
    """Build the subset of ``build_focused_features`` that uses no medians and so is unaffected by later sales."""
    df = with_shelf_life(
        with_market_features(
            cleaning.impute_defaults(drop_null_rows(sales, LABEL)), TRAINING_PROFILE
        ),
        clip=True,
    )
    selected_cols = existing_columns(
        df, ["sale_date", "drug_id", *FOCUSED_NUMERIC, *FOCUSED_TEXT]
    )
    df = df.select(ROW_ID, LABEL, *selected_cols).drop(
        "price_effectiveness_ratio", "promo_demo_impact"
    )
    if has_columns(df, *SERIES, "sale_date"):
        df = with_history(df, carried=existing_columns(df, ["available_stock"]))
    return df.drop("rolling_7day_mean", "seventh_last_sales")


def impute_focused_features(unimputed_df: DataFrame) -> DataFrame:
    """Impute ``build_unimputed_features`` rows with their own medians. Features that leak the label are not added."""
    medians = column_medians(
        unimputed_df, existing_columns(unimputed_df, cleaning.MEDIAN_IMPUTED_COLUMNS)
    )
    prior_stock = fill_null(
        F.col("prior_available_stock").cast("double"),
        medians.get("available_stock") or 0.0,
    )
    interaction_cols = ["promotion", "density_numeric", "income_numeric"]
    return derive_features(
        with_market_features(
            cleaning.fill_numeric_nulls(unimputed_df, medians), TRAINING_PROFILE
        ),
        {
            "promo_demo_impact": (
                interaction_cols,
                math.prod(map(F.col, interaction_cols)),
            ),
            "prior_stock_turnover_ratio": (
                ["prior_available_stock"],
                stock_turnover("prev_day_sales", prior_stock),
            ),
        },
    )


def focused_features(sales: DataFrame) -> DataFrame:
    """Build the main model's feature table, with one row per labelled sale and no null numeric features."""
    df = with_group_means(build_focused_features(sales), FOCUSED_MEANS, fit_on=sales)
    df = df.withColumns(
        {name: fill_null(name, 0.0) for name in existing_columns(df, FOCUSED_MEANS)}
    )
    return df.select(
        ROW_ID, LABEL, *existing_columns(df, [*FOCUSED_NUMERIC, *FOCUSED_TEXT])
    )


def with_interactions(rows: DataFrame) -> DataFrame:
    """Add the season-promotion and outbreak-availability interaction features."""
    outbreak = "disease_outbreak"
    availability = "availability_score"
    return derive_features(
        rows,
        {
            "promotion_season": (
                ["season", "promotion"],
                F.concat("season", F.lit("_Promo"), F.col("promotion").cast("string")),
            ),
            "outbreak_x_availability": (
                [outbreak, availability],
                F.col(outbreak) * F.col(availability),
            ),
        },
    )


def build_wide_base_features(sales: DataFrame) -> DataFrame:
    """Return unimputed time series rows with all wide features that do not depend on the label."""
    return with_interactions(with_shelf_life(with_calendar(series_sales(sales))))


def build_wide_features(sales: DataFrame) -> DataFrame:
    """Build the forecasting model's feature table. A feature is null if any of its inputs is null."""
    df = with_group_means(build_wide_base_features(sales), WIDE_MEANS)
    df = derive_features(
        df,
        {
            "inventory_turnover": (
                ["available_stock"],
                F.try_divide(LABEL, "available_stock"),
            )
        },
    )
    feature_cols = [
        *SHELF_LIFE_FEATURES,
        "inventory_turnover",
        *WIDE_MEANS,
        "promotion_season",
        "outbreak_x_availability",
    ]
    return df.select(ROW_ID, *CALENDAR_FEATURES, *existing_columns(df, feature_cols))


def build_global_history(
    sales: DataFrame, carried: Sequence[str] = (), leak_free: bool = False
) -> DataFrame:
    """Add a global sequence number, lagged units, and a three-row rolling mean and standard deviation.

    Keeps the id, date, units and ``carried`` columns. Rows that are null except for the id are excluded from the
    sequence, and rows whose window is incomplete or contains a null label are dropped. With ``leak_free``, the rolling
    statistics are lagged by one remaining row, and the first row gets 0. Both modes shuffle the rows once.
    """
    window_cols = [LABEL, "lag_1_units_sold", "lag_2_units_sold"]
    a, b, c = (F.col(name).cast("double") for name in window_cols)
    # Use pairwise differences so that the standard deviation of three equal values is exactly 0.
    stddev = F.sqrt(((a - b) ** 2 + (b - c) ** 2 + (c - a) ** 2) / 6)
    rolling_stats = {"rolling_mean_3": (a + b + c) / 3, "rolling_std_3": stddev}

    selected_cols = [ROW_ID, "sale_date", LABEL, *carried]
    slices = Slices.of(sales, sale_sort_keys())
    sliced_df = slices.assign(cleaning.drop_empty_rows(sales).select(*selected_cols))
    if leak_free:
        df = slices.with_lags(slices.gather(sliced_df), [LABEL], 2, ends_from=sliced_df)
        df = slices.with_lags(
            drop_null_rows(df, *window_cols).withColumns(rolling_stats),
            list(rolling_stats),
            1,
            SEQUENCE,
        )
        df = df.withColumns(
            {name: fill_null(f"lag_1_{name}", 0.0) for name in rolling_stats}
        )
    else:
        df = drop_null_rows(
            slices.with_lags(slices.gather(sliced_df), [LABEL], 2, SEQUENCE),
            *window_cols,
        ).withColumns(rolling_stats)
    return df.select(*selected_cols, SEQUENCE, *ROLLING_FEATURES)


def build_basic_features(
    sales: DataFrame, leak_free: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the basic model's feature table, including ``sequence_no``, and its column profile before imputation.

    Columns that are mostly null are dropped. Remaining nulls are imputed with the column median.
    """
    df = with_calendar(
        build_global_history(sales, existing_columns(sales, NUMERIC_FACTORS), leak_free)
    )
    impute_cols = existing_columns(df, BASIC_IMPUTED_FEATURES)
    df = df.select(ROW_ID, SEQUENCE, LABEL, *ROLLING_FEATURES, *impute_cols)
    profile_df = materialize(
        cleaning.profile_columns(df.select(*ROLLING_FEATURES, *impute_cols))
    )
    drop_cols = cleaning.find_droppable_columns(profile_df)
    if drop_cols:
        log.warning("Dropped the mostly empty columns %s", ", ".join(drop_cols))
    return cleaning.impute_median(df.drop(*drop_cols), impute_cols), profile_df
