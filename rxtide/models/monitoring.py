"""Evaluate each release in a model store against the sales made while it was active.

Each release is compared with two baselines: the demand rule and the previous usable release. Sales are staged by
release, so each sale is scored at most twice regardless of the number of releases.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rxtide.functions.core import first_match
from rxtide.functions.demand import rule_based_demand, whole_units
from rxtide.models import datasets
from rxtide.models.base import PREDICTION_COLUMN, DemandModel
from rxtide.models.evaluation import regression_metrics
from rxtide.models.releases import RELEASE, load_releases, active_release_date
from rxtide.models.store import ModelStore
from rxtide.operators.cleaning import (
    check_columns,
    drop_null_rows,
    existing_columns,
    select_or_null,
)
from rxtide.operators.features import build_focused_features
from rxtide.operators.series import series_sales
from rxtide.schema import LABEL, SALES_TYPES
from rxtide.session import run_concurrently
from rxtide.workspace import create_literal_df, stage

UNSUPPORTED_FEATURES_MESSAGE = "Only models of the main feature set can be measured."
RELEASE_TYPES = {
    RELEASE: "date",
    "replaced_on": "date",
    "name": "string",
    "row_count": "bigint",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
    "rule_rmse": "double",
    "previous_rmse": "double",
    "reason": "string",
}
EMPTY_METRICS = Row(row_count=0, rmse=None, mae=None, r2=None)


def release_errors(store: ModelStore, sales: DataFrame) -> DataFrame:
    """Return one row of metrics per release, with the ``RELEASE_TYPES`` columns and a ``status``.

    Metrics use whole-unit predictions over ``series_sales``. Each sale is scored from earlier sales in its series,
    with missing numeric values imputed from full-history medians. The status is the first match among ``unmeasured``,
    ``damaged``, ``no_sales``, ``behind_rule``, ``behind_previous`` and ``sound``.
    """
    spark = store.spark
    schedule = store.releases()
    sales = check_columns(sales)
    days, (loaded, reasons) = list(schedule), load_releases(store, schedule)
    models = {
        day: scorer.model
        for day, scorer in loaded.items()
        if scorer.model.encoder.features.name == datasets.FOCUSED.name
    }
    reasons |= dict.fromkeys(
        loaded.keys() - models.keys(), UNSUPPORTED_FEATURES_MESSAGE
    )
    previous = _find_previous_releases(days, models)
    rule_metrics, model_metrics = run_concurrently(
        spark,
        [
            partial(_rule_errors, sales, days),
            partial(_model_errors, sales, models, previous),
        ],
    )

    rows = []
    for day, replaced_on in pairwise([*days, None]):
        current, prior = (
            model_metrics.get((model_date, day), EMPTY_METRICS)
            for model_date in (day, previous[day])
        )
        rule = rule_metrics.get(day, EMPTY_METRICS)
        metrics = (current.rmse, current.mae, current.r2, rule.rmse, prior.rmse)
        rows.append(
            (
                day,
                replaced_on,
                schedule[day].name,
                rule.row_count,
                *metrics,
                reasons.get(day),
            )
        )
    status_conditions = {
        "unmeasured": F.col("reason") == UNSUPPORTED_FEATURES_MESSAGE,
        "damaged": F.col("reason").isNotNull(),
        "no_sales": F.col("row_count") == 0,
        "behind_rule": F.col("rmse") > F.col("rule_rmse"),
        "behind_previous": F.col("rmse") > F.col("previous_rmse"),
    }
    return create_literal_df(spark, rows, RELEASE_TYPES).withColumn(
        "status", first_match(status_conditions, "sound")
    )


def _find_previous_releases(
    days: Sequence[date], usable_days: Collection[date]
) -> dict[date, date | None]:
    return {
        day: max((other for other in usable_days if other < day), default=None)
        for day in days
    }


def _rule_errors(sales: DataFrame, days: list[date]) -> dict[date, Row]:
    sales_df = _assign_sales_to_releases(select_or_null(sales, *SALES_TYPES), days)
    return _errors_by_release(
        sales_df.withColumn(PREDICTION_COLUMN, rule_based_demand())
    )


def _model_errors(
    sales: DataFrame,
    models: Mapping[date, DemandModel],
    previous: Mapping[date, date | None],
) -> dict[tuple[date, date], Row]:
    """Return metrics for each release's own and previous model, keyed by (model date, active release date)."""
    if not models:
        return {}
    features_df = _assign_sales_to_releases(
        datasets.remove_label_leakage(build_focused_features(sales)), list(previous)
    )
    columns = existing_columns(
        features_df,
        [LABEL, "drug_id", *datasets.FOCUSED.numeric, *datasets.FOCUSED.text],
    )
    features_df = stage(features_df.select(RELEASE, *columns), RELEASE)
    successors = defaultdict(list)
    for day, model_date in previous.items():
        successors[model_date].append(day)

    def evaluate_model(model_date: date) -> dict[date, Row]:
        scored_df = models[model_date].transform(
            features_df.filter(
                F.col(RELEASE).isin([model_date, *successors[model_date]])
            )
        )
        return _errors_by_release(
            scored_df.withColumn(PREDICTION_COLUMN, whole_units(PREDICTION_COLUMN))
        )

    results = run_concurrently(
        sales.sparkSession,
        [partial(evaluate_model, model_date) for model_date in models],
    )
    return {
        (model_date, day): metrics
        for model_date, by_day in zip(models, results)
        for day, metrics in by_day.items()
    }


def _assign_sales_to_releases(sales: DataFrame, days: list[date]) -> DataFrame:
    return drop_null_rows(
        series_sales(sales).withColumn(RELEASE, active_release_date(days, "sale_date")),
        RELEASE,
    )


def _errors_by_release(scored_df: DataFrame) -> dict[date, Row]:
    return {
        metrics[RELEASE]: metrics
        for metrics in regression_metrics(scored_df, RELEASE).collect()
    }
