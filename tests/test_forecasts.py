"""Tests for forecasts and the restock plan derived from them."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from rxtide.models.evaluation import with_test_split
from rxtide.plans import forecasts
from tests.helpers import make_sales_rows, run_named_sql, values, write_tables

SERIES = ["pharmacy_name", "drug_id"]


@pytest.fixture(scope="module")
def history(small_source):
    return run_named_sql(small_source, "series_sales").sort_values(
        ["sale_date", "row_id"]
    )


@pytest.fixture(scope="module")
def horizon(spark, small_source):
    return forecasts.forecast_horizon(spark, small_source).toPandas()


def test_horizon_forecast_covers_all_series_and_tracks_historical_sales(
    horizon, history
):
    actual = history.groupby(SERIES).units_sold.mean()
    predicted = horizon.groupby(SERIES).predicted_units.mean()
    assert predicted.index.equals(actual.index)
    assert len(horizon) == 30 * len(actual)
    assert sorted(set(horizon.forecast_date)) == [
        history.sale_date.max() + timedelta(days=n + 1) for n in range(30)
    ]
    assert (horizon.predicted_units >= 0).all()
    assert predicted.corr(actual) > 0.7
    # Forecasts for long-inactive series are less accurate: shelf life is extrapolated far outside the training range.
    is_active = history.groupby(
        SERIES
    ).sale_date.max() >= history.sale_date.max() - timedelta(days=30)
    assert predicted[is_active].mean() == pytest.approx(
        actual[is_active].mean(), rel=0.3
    )
    assert predicted.mean() == pytest.approx(actual.mean(), rel=0.5)


def test_calendar_features_advance_and_season_refresh_is_opt_in(spark, tmp_path):
    def compute_units(day, season):
        return 20 + 30 * (day.weekday() >= 5) + 100 * (season == "Umuhindo")

    days = [date(2024, 8, 31) - timedelta(days=days_ago) for days_ago in range(300)]
    seasons = ["Icyi", "Umuhindo"] * 150
    rows = [
        {"sale_date": day, "season": name, "units_sold": compute_units(day, name)}
        for day, name in zip(days, seasons)
    ]
    source = write_tables(tmp_path, pharmacy_sales=make_sales_rows(*rows))
    for refresh, season in ((False, "Icyi"), (True, "Umuhindo")):
        forecast_df = forecasts.forecast_horizon(
            spark, source, days=7, refresh_season=refresh
        )
        expected = [compute_units(date(2024, 9, day), season) for day in range(1, 8)]
        assert values(forecast_df, "predicted_units", by="forecast_date") == expected


def test_forecast_totals_are_aggregated_and_ranked_per_scope(
    spark, small_source, horizon
):
    totals = (
        forecasts.forecast_totals(spark, small_source).orderBy("demand_rank").toPandas()
    )
    rollup_cols = {
        "series": [],
        "drug": ["pharmacy_name"],
        "pharmacy": ["drug_id"],
        "all": SERIES,
    }
    for scope, columns in rollup_cols.items():
        sums = (
            horizon.assign(**dict.fromkeys(columns, "ALL"))
            .groupby(SERIES)
            .predicted_units.agg(["sum", "size"])
        )
        expected = sorted(
            (-total, *series, days // 30) for series, total, days in sums.itertuples()
        )
        actual = totals[totals.scope == scope]
        assert (
            list(
                zip(
                    -actual.predicted_units,
                    actual.pharmacy_name,
                    actual.drug_id,
                    actual.series_count,
                )
            )
            == expected
        )
        assert list(actual.demand_rank) == list(range(1, len(expected) + 1))


def test_range_forecast_tracks_recent_sales_and_varies_only_by_season(
    spark, small_source, history
):
    forecast = forecasts.forecast_range(spark, small_source).toPandas()
    recent_means = history.groupby(SERIES).tail(7).groupby(SERIES).units_sold.mean()
    assert len(forecast) == 14 * len(recent_means)
    seasons = {
        (day.month, season)
        for day, season in zip(forecast.forecast_date, forecast.season)
    }
    assert seasons == {(8, "Icyi"), (9, "Umuhindo")}
    assert forecast.groupby([*SERIES, "season"]).predicted_units.nunique().max() == 1
    assert forecast.groupby(SERIES).predicted_units.nunique().max() == 2
    assert forecast.groupby(SERIES).predicted_units.mean().corr(recent_means) > 0.7
