"""Jobs that summarize sales series and build feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns, fill_null
from rxtide.operators import features, series
from rxtide.operators.cleaning import check_columns, drop_null_rows
from rxtide.operators.encoding import UNSEEN_CODES, Scaler, Vocabulary, code_column
from rxtide.schema import LABEL, NUMERIC_FACTORS, ROW_ID, SERIES, TEXT_COLUMNS
from rxtide.sources.tables import read_sales

FIT_BEFORE = date(2025, 1, 1)
LABEL_ENCODED_COLUMNS = {
    "pharmacy": "pharmacy_name",
    "province": "province",
    "drug": "drug_id",
}


def latest_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest non-null value of each column per pharmacy and drug."""
    return series.get_latest_values(read_sales(spark, source))


def latest_row(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest row per pharmacy and drug, with stock on the series' last date and the table's last date."""
    sales = read_sales(spark, source)
    return series.with_table_last_stock(series.get_latest_rows(sales), sales)


def distinct_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct drug, pharmacy and province combinations with sales history for forecasting."""
    return series.get_distinct_series(read_sales(spark, source))


def series_history(spark: SparkSession, source: str) -> DataFrame:
    """Compute lagged units and rolling means for each labelled sale, partitioned by pharmacy and drug."""
    sales = drop_null_rows(read_sales(spark, source), LABEL).select(
        ROW_ID, *SERIES, "sale_date", LABEL
    )
    return series.with_history(sales).select(ROW_ID, LABEL, *series.HISTORY_COLUMNS)


def season_context(spark: SparkSession, source: str) -> DataFrame:
    """Derive each sale's calendar season, plus its drug category and multiplier for both training and serving."""
    sales = read_sales(spark, source)
    return features.with_season_context(sales).drop(*set(sales.columns) - {ROW_ID})


def focused_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the main model's 17 numeric and three categorical features, one row per labelled sale."""
    return features.focused_features(check_columns(read_sales(spark, source)))


def wide_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the forecasting model's calendar, shelf-life, group-mean and interaction features."""
    return features.build_wide_features(read_sales(spark, source))


def basic_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the basic model's numeric features, including a lag and a rolling window over all sales ordered by date.

    Columns dropped for being mostly null are added back as all-null columns to keep the output schema stable.
    """
    features_df, _ = features.build_basic_features(
        check_columns(read_sales(spark, source))
    )
    null_columns = {
        name: F.lit(None).cast("double")
        for name in features.BASIC_IMPUTED_FEATURES
        if name not in features_df.columns
    }
    return features_df.withColumns(null_columns).select(
        ROW_ID, LABEL, *features.ROLLING_FEATURES, *features.BASIC_IMPUTED_FEATURES
    )


def standardize(
    spark: SparkSession, source: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Standardize the numeric demand factors of all sales with a scaler fitted on sales before ``fit_before``."""
    sales = read_sales(spark, source)
    return (
        Scaler.fit(_before(sales, fit_before), NUMERIC_FACTORS)
        .transform(sales)
        .select(ROW_ID, *NUMERIC_FACTORS)
    )


def label_encode(
    spark: SparkSession, source: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Label-encode pharmacies, provinces and drugs. Values unseen before ``fit_before`` get label 0 and ordinal -1."""
    sales = read_sales(spark, source)
    vocabulary = Vocabulary.fit(
        _before(sales, fit_before), list(LABEL_ENCODED_COLUMNS.values())
    )
    encoded_columns = {
        f"{prefix}_{encoding}": fill_null(code_column(name), UNSEEN_CODES[encoding])
        for encoding in ("label", "ordinal")
        for prefix, name in LABEL_ENCODED_COLUMNS.items()
    }
    return vocabulary.with_codes(sales).select(ROW_ID, *alias_columns(encoded_columns))


def one_hot_encode(
    spark: SparkSession, source: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """One-hot encode each sale's text columns as a sparse vector, using the values seen before ``fit_before``."""
    sales = read_sales(spark, source)
    vocabulary = Vocabulary.fit(_before(sales, fit_before), TEXT_COLUMNS)
    return vocabulary.with_indicators(sales).select(
        ROW_ID, "vector_size", "active_indices"
    )


def _before(sales: DataFrame, cutoff_date: date) -> DataFrame:
    return sales.filter(F.col("sale_date") < cutoff_date)
