"""Jobs that forecast daily demand for every pharmacy and drug."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxtide.models import backtest, datasets, forecast
from rxtide.models.evaluation import with_test_split
from rxtide.models.linear import fit_linear
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.operators.cleaning import check_columns
from rxtide.operators.features import build_wide_base_features
from rxtide.operators.restock import PLANNING_DAYS
from rxtide.sources.reports import Report
from rxtide.sources.tables import read_sales


def forecast_horizon(
    spark: SparkSession,
    source: str,
    days: int = PLANNING_DAYS,
    refresh_season: bool = False,
) -> DataFrame:
    """Forecast demand for ``days`` days after the latest sale, using a wide linear model trained on 70% of sales."""
    sales = check_columns(read_sales(spark, source))
    dataset = with_test_split(
        build_wide_base_features(sales), forecast.FORECAST_TEST_SHARE
    )
    model = Experiment.prepare(dataset, datasets.WIDE, "onehot").fit(fit_linear)
    return forecast.forecast_horizon(sales, model, days, refresh_season)


def forecast_totals(
    spark: SparkSession, source: str, days: int = PLANNING_DAYS
) -> DataFrame:
    """Aggregate ``forecast_horizon`` by series, drug, pharmacy and overall, and rank the totals for purchasing."""
    return forecast.forecast_totals(forecast_horizon(spark, source, days))


def forecast_range(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    start: date = date(2025, 8, 25),
    end: date = date(2025, 9, 7),
    pharmacy: str | None = None,
    drugs: list[str] | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Write a season-aware daily forecast from ``start`` to ``end``, optionally filtered by pharmacy and drugs.

    Loads a model saved by ``train_demand_models`` from ``model_store``, or trains that job's linear model if no store
    is given.
    """
    history = datasets.build_focused_history(read_sales(spark, source))
    if model_store is None:
        model = Experiment.prepare(
            with_test_split(datasets.remove_label_leakage(history)), datasets.FOCUSED
        ).fit(fit_linear)
    else:
        model = ModelStore(spark, model_store).load(model_name).model
    with Report(spark, out_dir) as report:
        return report.write_result(
            "forecast",
            forecast.forecast_range(history, model, start, end, pharmacy, drugs),
        )


def backtest_forecast(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the main linear model, retraining before each month and comparing forecasts with actuals per series.

    Writes the results to ``backtest``, and each month's errors for series with sales that month to ``monthly_errors``.
    """
    sales = check_columns(read_sales(spark, source))
    with Report(spark, out_dir) as report:
        backtest_df = report.write_result(
            "backtest", backtest.run_monthly_backtest(sales)
        )
        report.write(
            {
                "monthly_errors": backtest.monthly_errors(backtest_df).orderBy(
                    "month_start"
                )
            }
        )
        return backtest_df
