"""Monthly expanding-window backtest of the main linear model: train on all earlier months, then evaluate on the next.

To prevent leakage, a fold's medians, group means and category codes must not use its test month or any later one. A
sale therefore has different features in each fold, but is aggregated only once because they fall into two categories:

- A median-imputed feature is a sum of *terms*, each a row-level value times a fold-level factor. For example, price is
  the observed price times 1, plus a missing-price indicator times the median price.
- A group mean or category code is constant within a group, so its cross products need only the group's sums.

Sums are computed per month and accumulated over each fold's training months. Factors, means and codes are applied last.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtide.domain import TRAINING_PROFILE
from rxtide.functions.core import constant, alias_columns, fill_null
from rxtide.functions.dates import packed_sale_sort_key
from rxtide.functions.demand import whole_units
from rxtide.functions.seasons import drug_category, season_from_date
from rxtide.models.base import PREDICTION_COLUMN, Inputs
from rxtide.models.evaluation import regression_metrics
from rxtide.models.moments import PART, Moments, moments_by, compute_moments
from rxtide.operators import features
from rxtide.operators.cleaning import (
    MEDIAN_IMPUTED_COLUMNS,
    drop_null_rows,
    impute_defaults,
    select_or_null,
)
from rxtide.operators.encoding import code_column
from rxtide.operators.joins import Lookup, join_lookups
from rxtide.operators.ordering import with_row_number
from rxtide.operators.quantiles import MEDIAN, cumulative_quantiles
from rxtide.operators.series import series_sales, with_history
from rxtide.schema import LABEL, REQUIRED_COLUMNS, ROW_ID, SERIES
from rxtide.session import run_concurrently
from rxtide.workspace import create_literal_df, stage

# Months with sales are indexed from 0. ``MONTH`` is the month of a sale; ``REPLAY`` identifies a fold by its test month.
MONTH, REPLAY = "month", "replay"
GROUP_KEYS = ("drug_id", *features.FOCUSED_TEXT)
GROUP_FEATURES = (*features.FOCUSED_MEANS, *map(code_column, features.FOCUSED_TEXT))
ROW_FEATURES = tuple(
    name for name in features.FOCUSED_NUMERIC if name not in GROUP_FEATURES
)


class Term(NamedTuple):
    """A non-null row-level value and its multiplier, either one per fold or a scalar shared by all folds."""

    value: Column
    factors: np.ndarray | float = 1.0


def run_monthly_backtest(sales: DataFrame) -> DataFrame:
    """Return the daily forecast, actual row count and actual mean units per month and series.

    Covers every month after the first, for series with sales before that month.
    """
    spark, df = sales.sparkSession, stage(_prepare_monthly_rows(sales))
    months = sorted(day for (day,) in df.select(MONTH).distinct().collect())
    month_starts = constant(months, "array<int>")
    last = max(len(months) - 1, 0)
    df = df.withColumn(
        MONTH, F.array_position(month_starts, F.col(MONTH)).cast("int") - 1
    )
    train_df = df.filter(F.col(MONTH) < last)

    term_columns, encodings = _build_basis(
        _build_feature_terms(_compute_fold_medians(train_df, last)), last
    )
    design = features.with_market_features(train_df, TRAINING_PROFILE).select(
        MONTH, *GROUP_KEYS, *alias_columns(term_columns), LABEL
    )
    monthly_moments, (lookups, fold_moments) = run_concurrently(
        spark,
        [
            partial(moments_by, design, Inputs(list(term_columns)), F.col(MONTH)),
            partial(_compute_group_cross_products, design, last),
        ],
    )
    fold_weights = []
    for fold, cumulative_products in enumerate(
        accumulate(monthly_moments[month].products for month in range(last)), start=1
    ):
        encoding = encodings[fold - 1]
        products = (
            np.pad(cumulative_products, (0, len(GROUP_FEATURES)))
            + fold_moments[fold].products
        )
        moments = Moments(encoding @ products @ encoding.T)
        weights = moments.least_squares()
        fold_weights.append(
            (
                fold,
                (
                    np.array([moments.intercept(weights), *weights, 0.0]) @ encoding
                ).tolist(),
            )
        )

    weights_df = create_literal_df(
        spark, fold_weights, {REPLAY: "int", "weights": "array<double>"}
    )
    states_df = _get_latest_series_states(df, last).withColumn(
        "month_start", F.date_from_unix_date(month_starts[F.col(REPLAY)])
    )
    features_df = features.with_market_features(
        states_df.withColumn("season", season_from_date("month_start")),
        TRAINING_PROFILE,
    )
    basis = [
        F.lit(1.0),
        *term_columns.values(),
        F.lit(0.0),
        *map(F.col, GROUP_FEATURES),
    ]
    score = sum(value * F.col("weights")[i] for i, value in enumerate(basis))
    scored_df = (
        _with_group_features(features_df, lookups)
        .join(F.broadcast(weights_df), REPLAY)
        .withColumn("raw_score", score)
    )
    return scored_df.select(
        "month_start",
        *SERIES,
        "raw_score",
        whole_units("raw_score").alias("predicted_units"),
        fill_null("actual.row_count", 0).alias("row_count"),
        "actual.actual_units",
    )


def monthly_errors(backtest_df: DataFrame) -> DataFrame:
    """Return monthly RMSE, MAE and R2 of the forecast against actual mean units, over series with sales that month."""
    scored_df = drop_null_rows(backtest_df, "actual_units").withColumnsRenamed(
        {"actual_units": LABEL, "predicted_units": PREDICTION_COLUMN}
    )
    metrics_df = regression_metrics(scored_df, "month_start")
    return metrics_df.select(
        "month_start", F.col("row_count").alias("series_count"), "rmse", "mae", "r2"
    )


def _prepare_monthly_rows(sales: DataFrame) -> DataFrame:
    """Return series rows with their fold-independent features. Median imputation is deferred, so those nulls remain."""
    selected_df = select_or_null(
        sales, ROW_ID, *REQUIRED_COLUMNS, "expiration_date", "stock_entry_timestamp"
    )
    df = features.with_shelf_life(impute_defaults(series_sales(selected_df)), clip=True)
    static_columns = {
        MONTH: F.unix_date(F.trunc("sale_date", "month")),
        "drug_category": drug_category("atc_code", TRAINING_PROFILE),
    }
    df = df.drop("expiration_date", "stock_entry_timestamp").withColumns(static_columns)
    return with_history(df, ["available_stock"], period=MONTH)


def _compute_fold_medians(train_df: DataFrame, n_folds: int) -> dict[str, np.ndarray]:
    """Return each imputed column's median per fold, or 0 for folds where it has no training values."""
    fold_medians = cumulative_quantiles(
        train_df, MEDIAN_IMPUTED_COLUMNS, [MEDIAN], F.col(MONTH), n_folds
    )
    return {
        name: np.array([medians[name][0] or 0.0 for medians in fold_medians])
        for name in MEDIAN_IMPUTED_COLUMNS
    }


def _build_feature_terms(medians: Mapping[str, np.ndarray]) -> list[list[Term]]:
    """Express each of ``ROW_FEATURES`` as a sum of terms, using lagged values for turnover and the rolling mean."""

    def impute(name: str) -> list[Term]:
        return [
            Term(fill_null(name, 0.0)),
            Term(F.isnull(name).cast("double"), medians[name]),
        ]

    def reciprocal(name: str, median: np.ndarray, offset: float) -> list[Term]:
        inverse_median = np.divide(
            1, median + offset, out=np.zeros_like(median), where=median + offset != 0
        )
        inverse_value = fill_null(F.try_divide(F.lit(1.0), F.col(name) + offset), 0.0)
        return [
            Term(inverse_value),
            Term(F.isnull(name).cast("double"), inverse_median),
        ]

    def multiply(left: list[Term], right: list[Term]) -> list[Term]:
        return [
            Term(a.value * b.value, a.factors * b.factors) for a in left for b in right
        ]

    inverse_stock = reciprocal("prior_available_stock", medians["available_stock"], 1.0)
    inverse_rating = reciprocal(
        "effectiveness_rating", medians["effectiveness_rating"], features.RATING_OFFSET
    )
    terms = {
        **{name: impute(name) for name in MEDIAN_IMPUTED_COLUMNS},
        "stock_turnover_ratio": multiply(
            [Term(F.col("prev_day_sales"))], inverse_stock
        ),
        "price_effectiveness_ratio": multiply(impute("price_per_unit"), inverse_rating),
        "promo_demo_impact": multiply(
            impute("promotion"),
            [Term(F.col("density_numeric") * F.col("income_numeric"))],
        ),
        "rolling_7day_mean": [Term(F.col("prior_7day_mean"))],
    }
    return [terms.get(name, [Term(fill_null(name, 0.0))]) for name in ROW_FEATURES]


def _build_basis(
    terms_by_feature: Sequence[Sequence[Term]], n_folds: int
) -> tuple[dict[str, Column], np.ndarray]:
    """Return the term columns by name and an encoding matrix for each fold.

    Each matrix maps (1, term values, label, ``GROUP_FEATURES``) to (1, all features, label).
    """
    indexed_terms = [
        (row_idx, term)
        for row_idx, terms in enumerate(terms_by_feature, start=1)
        for term in terms
    ]
    label_idx = len(indexed_terms) + 1
    n_group_features = len(GROUP_FEATURES)
    encodings = np.zeros(
        (
            n_folds,
            len(terms_by_feature) + n_group_features + 2,
            label_idx + 1 + n_group_features,
        )
    )
    encodings[:, 0, 0] = encodings[:, -1, label_idx] = 1
    encodings[:, len(terms_by_feature) + 1 : -1, label_idx + 1 :] = np.eye(
        n_group_features
    )
    for term_idx, (row_idx, term) in enumerate(indexed_terms, start=1):
        encodings[:, row_idx, term_idx] = term.factors
    return {
        f"term_{term_idx}": term.value
        for term_idx, (_, term) in enumerate(indexed_terms, start=1)
    }, encodings


def _compute_group_cross_products(
    design: DataFrame, last: int
) -> tuple[list[Lookup], Mapping[int, Moments]]:
    """Return per-fold lookups for ``GROUP_FEATURES`` and their summed cross products with the basis.

    Entries for all other pairs are 0.
    """
    aggregations = {
        "rows": F.count("*"),
        **{
            name: F.sum(F.col(name) * 1.0)
            for name in design.drop(MONTH, *GROUP_KEYS).columns
        },
    }
    monthly = stage(
        design.groupBy(*GROUP_KEYS, MONTH).agg(*alias_columns(aggregations))
    )
    lookup_builders = [
        _province_drug_means,
        *(partial(_codes, name=name) for name in features.FOCUSED_TEXT),
    ]
    lookups = run_concurrently(
        design.sparkSession,
        [partial(builder, monthly, last) for builder in lookup_builders],
    )

    group_window = Window.partitionBy(*GROUP_KEYS).orderBy(MONTH)
    n_sums = len(aggregations)
    cumulative_sums = {
        name: F.sum(name).over(group_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in aggregations
    }
    cumulative_df = monthly.withColumns(
        {**cumulative_sums, "until": F.lead(MONTH, default=last).over(group_window)}
    )
    groups_df = _with_group_features(
        _explode_to_folds(cumulative_df, F.col("until")), lookups
    )

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        sums, group_features = np.hsplit(np.column_stack(batch.columns), [n_sums])
        return np.pad(
            np.hstack([sums, group_features * sums[:, :1]]).T @ group_features,
            ((0, 0), (n_sums, 0)),
        )

    sums_df = groups_df.select(
        F.col(REPLAY).alias(PART), *aggregations, *GROUP_FEATURES
    )
    return lookups, compute_moments(
        sums_df, n_sums + len(GROUP_FEATURES), compute_batch_products
    )


def _explode_to_folds(monthly: DataFrame, last_fold: Column) -> DataFrame:
    """Repeat each monthly row for every fold after its month, up to and including ``last_fold``."""
    return monthly.filter(F.col(MONTH) < last_fold).withColumn(
        REPLAY, F.explode(F.sequence(F.col(MONTH) + 1, last_fold))
    )


def _province_drug_means(monthly: DataFrame, last: int) -> Lookup:
    ((name, keys),) = features.FOCUSED_MEANS.items()
    totals_df = (
        drop_null_rows(monthly, *keys)
        .groupBy(MONTH, *keys)
        .agg(F.sum(LABEL).alias(LABEL), F.sum("rows").alias("rows"))
    )
    means_df = (
        _explode_to_folds(totals_df, F.lit(last))
        .groupBy(REPLAY, *keys)
        .agg((F.sum(LABEL) / F.sum("rows")).alias(name))
    )
    return Lookup.of(means_df, [REPLAY, *keys])


def _codes(monthly: DataFrame, last: int, name: str) -> Lookup:
    categories_df = _explode_to_folds(
        drop_null_rows(monthly, name).groupBy(name).agg(F.min(MONTH).alias(MONTH)),
        F.lit(last),
    )
    ranked_df = with_row_number(
        categories_df.withColumn("scope", F.col(REPLAY).cast("string")),
        [name],
        "rank",
        scope="scope",
    )
    return Lookup.of(
        ranked_df.select(REPLAY, name, (F.col("rank") - 1).alias(code_column(name))),
        [REPLAY, name],
    )


def _with_group_features(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    return join_lookups(df, lookups).withColumns(
        {name: fill_null(name, 0.0) for name in GROUP_FEATURES}
    )


def _get_latest_series_states(df: DataFrame, last: int) -> DataFrame:
    """Return each series' latest row before each fold's test month, with that month's ``actual`` sales.

    Selecting entire rows requires a sort, so it runs only on month-end candidates, and only after they are shuffled.
    """
    keys = [*SERIES, MONTH]
    latest_row = F.max_by(
        F.struct(*df.drop(*SERIES, MONTH).columns), packed_sale_sort_key()
    )
    actuals = F.struct(
        MONTH, F.count("*").alias("row_count"), F.avg(LABEL).alias("actual_units")
    )
    month_end_df = (
        df.filter("may_close")
        .repartition(*keys)
        .groupBy(*keys)
        .agg(latest_row.alias("last"))
    )
    monthly = month_end_df.join(
        df.groupBy(*keys).agg(actuals.alias("sold")).hint("shuffle_hash"), keys
    )
    next_actuals = F.lead("sold").over(Window.partitionBy(*SERIES).orderBy(MONTH))
    next_month = F.col("next")[MONTH]
    states_df = monthly.select(*SERIES, MONTH, "last.*", next_actuals.alias("next"))
    states_df = _explode_to_folds(states_df, fill_null(next_month, last))
    return states_df.withColumn(
        "actual", F.when(F.col(REPLAY) == next_month, F.col("next"))
    )
