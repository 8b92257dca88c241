"""Validate, impute and filter the sales history."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rxtide.domain import (
    DEFAULT_LEVEL,
    DEFAULT_SEASON,
    CATEGORY_DOMAINS,
    NO_DELAY,
    UNKNOWN,
)
from rxtide.functions.core import (
    all_not_null,
    any_of,
    finite_or_null,
    alias_columns,
    fill_null,
    record,
)
from rxtide.functions.seasons import season_from_date
from rxtide.functions.stats import SEED, random_key, random_uniform
from rxtide.functions.text import parse_moment, parse_number
from rxtide.operators.quantiles import column_medians
from rxtide.schema import LABEL, REQUIRED_COLUMNS, ROW_ID, SALES_TYPES, SERIES

log = logging.getLogger(__name__)

# Missing values are imputed with a default string or the column median.
TEXT_DEFAULTS = {
    "season": DEFAULT_SEASON,
    "population_density": DEFAULT_LEVEL,
    "income_level": DEFAULT_LEVEL,
    "atc_code": UNKNOWN,
    "supply_chain_delay": NO_DELAY,
}
MEDIAN_IMPUTED_COLUMNS = (
    "available_stock",
    "price_per_unit",
    "promotion",
    "effectiveness_rating",
)
UNNAMED_PREFIX = "Unnamed"
MAX_NULL_FRACTION = 0.5
TYPES_BY_KIND = {
    "numeric": NumericType,
    "text": StringType,
    "time": (DateType, TimestampType, TimestampNTZType),
}


class UnusableSalesError(ValueError):
    """Raised when the sales table has no label column or no usable rows."""


def existing_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame."""
    return [name for name in columns if name in df.columns]


def has_columns(df: DataFrame, *columns: str) -> bool:
    return set(columns) <= set(df.columns)


def select_or_null(sales_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given sales columns, adding any missing ones as typed nulls."""
    missing_columns = {
        name: F.lit(None).cast(SALES_TYPES[name])
        for name in columns
        if name not in sales_df.columns
    }
    return sales_df.withColumns(missing_columns).select(*columns)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(all_not_null(*columns))


def check_columns(sales_df: DataFrame) -> DataFrame:
    """Warn about missing required columns and raise if the label column is missing."""
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in sales_df.columns
    ]
    if missing_columns:
        log.warning(
            "The sales table lacks the required columns %s", ", ".join(missing_columns)
        )
    if LABEL in missing_columns:
        raise UnusableSalesError(f"The sales table has no {LABEL} column.")
    return sales_df


def require_rows(count: int) -> int:
    if count == 0:
        raise UnusableSalesError("There are no sales rows to work with.")
    return count


def column_kind(data_type: DataType) -> str:
    return next(
        (kind for kind, types in TYPES_BY_KIND.items() if isinstance(data_type, types)),
        "other",
    )


def select_by_type(
    df: DataFrame, kind: str, exclude: Collection[str] = (ROW_ID, LABEL)
) -> DataFrame:
    """Select the ``numeric``, ``text`` or ``time`` columns, except those in ``exclude``."""
    return df.select(
        *[
            field.name
            for field in df.schema
            if column_kind(field.dataType) == kind and field.name not in exclude
        ]
    )


def profile_columns(
    df: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Return one row per column with its kind, null statistics and whether it is required or sparse."""
    column_stats = [
        record(
            column_name=field.name,
            kind=column_kind(field.dataType),
            filled=F.count(df[f"`{field.name}`"]),
        )
        for field in df.schema
    ]
    null_count = F.col("row_count") - F.col("filled")
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select("row_count", F.inline("columns"))
        .select(
            "column_name",
            "kind",
            "row_count",
            null_count.alias("null_count"),
            F.try_divide(null_count, "row_count").alias("null_share"),
            (null_count > F.col("row_count") * max_null_fraction).alias("is_sparse"),
            F.col("column_name").isin(*REQUIRED_COLUMNS).alias("is_required"),
        )
    )


def find_droppable_columns(profile_df: DataFrame) -> list[str]:
    """Return the names of profiled columns that are sparse or are unnamed spreadsheet artifacts."""
    droppable_df = profile_df.filter(
        F.col("is_sparse") | F.col("column_name").startswith(UNNAMED_PREFIX)
    )
    return [row.column_name for row in droppable_df.collect()]


def drop_sparse_columns(
    df: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> DataFrame:
    return df.drop(*find_droppable_columns(profile_columns(df, max_null_fraction)))


def drop_empty_rows(sales_df: DataFrame) -> DataFrame:
    """Drop rows where every column except the row ID is null."""
    return sales_df.filter(
        any_of(all_not_null(name) for name in sales_df.columns if name != ROW_ID)
    )


def missing_value_policies(sales_df: DataFrame) -> DataFrame:
    """Flag which of the stricter missing-value policies would keep each non-empty row."""
    policies = {
        "has_label": all_not_null(LABEL),
        "has_label_and_season": all_not_null(LABEL, "season"),
        "has_label_and_keys": all_not_null(LABEL, *SERIES, "sale_date"),
        "is_complete": all_not_null(*sales_df.columns),
    }
    return drop_empty_rows(sales_df).select(ROW_ID, *alias_columns(policies))


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse date strings into timestamps. Invalid dates become null."""
    return df.withColumns(
        {name: parse_moment(name) for name in existing_columns(df, columns)}
    )


def coerce_numeric(df: DataFrame, defaults: Mapping[str, float | None]) -> DataFrame:
    """Cast string or numeric columns to finite doubles, using per-column defaults for missing or invalid values."""
    dtypes = dict(df.dtypes)
    parsed_columns = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(F.col(name).cast("double"))
        )
        for name in existing_columns(df, defaults)
    }
    return df.withColumns(
        {
            name: fill_null(value, defaults[name])
            for name, value in parsed_columns.items()
        }
    )


def impute_defaults(
    sales_df: DataFrame, defaults: Mapping[str, str] = TEXT_DEFAULTS
) -> DataFrame:
    return sales_df.withColumns(
        {
            name: fill_null(name, defaults[name])
            for name in existing_columns(sales_df, defaults)
        }
    )


def impute_median(
    df: DataFrame, columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS
) -> DataFrame:
    """Cast the columns to double and fill nulls with the exact median, or 0 if the column is entirely null."""
    return fill_numeric_nulls(df, column_medians(df, existing_columns(df, columns)))


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace nulls with their fill value, or 0 if that value is None."""
    return df.withColumns(
        {
            name: fill_null(F.col(name).cast("double"), value or 0.0)
            for name, value in fill_values.items()
        }
    )


def clean(sales_df: DataFrame) -> DataFrame:
    """Drop unlabelled rows, then impute defaults and medians. Select the columns you need first to save work."""
    return impute_median(impute_defaults(drop_null_rows(sales_df, LABEL)))


def invalid_values(
    sales_df: DataFrame, domains: Mapping[str, Sequence[str]] = CATEGORY_DOMAINS
) -> DataFrame:
    """Return the distinct values outside each column's allowed domain, with their row counts."""
    invalid_value_exprs = [
        F.struct(F.lit(name), F.when(~F.col(name).isin(*domains[name]), F.col(name)))
        for name in existing_columns(sales_df, domains)
    ]
    checks = F.array(*invalid_value_exprs).cast(
        "array<struct<column_name string, invalid_value string>>"
    )
    return (
        drop_null_rows(sales_df.select(F.inline(checks)), "invalid_value")
        .groupBy("column_name", "invalid_value")
        .agg(F.count("*").alias("row_count"))
    )


def season_mismatches(df: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """Return rows whose season does not match their date, with the ``expected_season``. Null dates are skipped."""
    dated_df = drop_null_rows(df, date_column).withColumn(
        "expected_season", season_from_date(date_column)
    )
    return dated_df.filter(~F.col("season").eqNullSafe(F.col("expected_season")))


def filter_sales(
    sales_df: DataFrame,
    pharmacy: str | None = None,
    drugs: Collection[str] | None = None,
) -> DataFrame:
    """Filter sales by pharmacy and drug IDs. Passing None, or an empty drug list, skips the corresponding filter."""
    if pharmacy is not None:
        sales_df = sales_df.filter(F.col("pharmacy_name") == pharmacy)
    return sales_df.filter(F.col("drug_id").isin(*drugs)) if drugs else sales_df


def latest_date(sales_df: DataFrame) -> date | None:
    return sales_df.agg(F.max("sale_date")).first()[0]


def recent_window(sales_df: DataFrame, days: int = 30) -> DataFrame:
    """Return rows within ``days`` of the latest sale date. The cutoff is a literal, so older files are pruned."""
    max_date = latest_date(sales_df)
    return (
        sales_df.limit(0)
        if max_date is None
        else sales_df.filter(F.col("sale_date") >= max_date - timedelta(days=days))
    )


def sample_rows(
    sales_df: DataFrame, size: int, seed: int = SEED, count: int | None = None
) -> DataFrame:
    """Return a uniform, reproducible sample of exactly ``size`` rows, or all rows if there are fewer.

    Takes the rows with the lowest random keys after pre-filtering to about twice the sample size, which makes the
    chance of too few candidates negligible. Pass the total row ``count`` to avoid an extra scan.
    """
    fraction = (2 * size + 200) / max(sales_df.count() if count is None else count, 1)
    candidates_df = sales_df.filter(random_uniform("sample", seed) <= fraction)
    return candidates_df.orderBy(random_key("sample", seed), ROW_ID).limit(size)
