"""Tests that the monthly backtest matches retraining from scratch on the sales before each month."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxtide.domain import TRAINING_PROFILE
from rxtide.functions.seasons import encode_season, seasonal_multiplier
from rxtide.models import backtest, datasets, linear, moments
from rxtide.models.training import Experiment
from rxtide.operators.series import series_sales
from rxtide.plans import forecasts
from rxtide.sources.reports import read_report
from rxtide.sources.tables import read_sales
from tests.helpers import make_sales_rows, values, write_tables

SERIES = ["pharmacy_name", "drug_id"]


@pytest.fixture(scope="module")
def replayed(any_spark, small_source):
    return forecasts.backtest_forecast(any_spark, small_source).toPandas()


@pytest.mark.parametrize(
    ("month", "season"), [(date(2024, 6, 1), "Icyi"), (date(2025, 3, 1), "Itumba")]
)
def test_backtest_matches_model_trained_only_on_prior_sales(
    spark, small_source, replayed, month, season
):
    history_df = datasets.build_focused_dataset(
        series_sales(read_sales(spark, small_source)).where(F.col("sale_date") < month)
    )
    model = Experiment.prepare(history_df, datasets.FOCUSED).fit(linear.fit_linear)
    recency_rank = F.row_number().over(
        Window.partitionBy(*SERIES).orderBy(F.desc("sale_date"), F.desc("row_id"))
    )
    season_features = {
        "season_numeric": encode_season(F.lit(season)),
        "seasonal_multiplier": seasonal_multiplier(
            "atc_code", F.lit(season), TRAINING_PROFILE
        ),
    }
    latest_df = (
        history_df.withColumn("from_end", recency_rank)
        .where("from_end = 1")
        .withColumns(season_features)
    )
    expected = model.transform(latest_df).select(*SERIES, "prediction").toPandas()
    merged = replayed[replayed.month_start == month].merge(expected, how="outer")
    np.testing.assert_allclose(
        merged.raw_score, merged.prediction, atol=1e-6, equal_nan=False
    )


def test_skips_months_without_sales_and_reports_error_metrics(spark, tmp_path):
    sales = [
        ("A", 1, 10),
        ("A", 1, 10),
        ("B", 3, 10),
        ("A", 4, 13),
        ("A", 4, 15),
        ("B", 4, 8),
        ("C", 4, 99),
    ]
    rows = [
        {"drug_id": drug, "sale_date": date(2024, month, 9), "units_sold": units}
        for drug, month, units in sales
    ]
    source = write_tables(
        tmp_path, pharmacy_sales=make_sales_rows(*rows, {"sale_date": None})
    )
    result_df = forecasts.backtest_forecast(spark, source, str(tmp_path)).orderBy(
        "month_start", "drug_id"
    )
    assert values(
        result_df,
        "month_start",
        "drug_id",
        "predicted_units",
        "row_count",
        "actual_units",
    ) == [
        (date(2024, 3, 1), "A", 10, 0, None),
        (date(2024, 4, 1), "A", 10, 2, 14),
        (date(2024, 4, 1), "B", 10, 1, 8),
    ]
    (error_metrics,) = read_report(spark, tmp_path, "monthly_errors").collect()
    assert error_metrics == (
        date(2024, 4, 1),
        2,
        pytest.approx(10**0.5),
        3,
        pytest.approx(1 - 10 / 9),
    )


def test_backtest_is_empty_for_single_month_of_sales(spark, tmp_path):
    assert forecasts.backtest_forecast(
        spark, write_tables(tmp_path, pharmacy_sales=make_sales_rows({}))
    ).isEmpty()
