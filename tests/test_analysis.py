"""Tests for analyses that cannot be fully expressed in SQL, and for published report tables."""

import logging

import numpy as np
import pytest

from rxtide.operators import statistics
from rxtide.plans import analysis, reports
from rxtide.sources.reports import read_report
from tests.helpers import (
    assert_same_rows,
    make_sales_df,
    make_sales_rows,
    run_named_sql,
    values,
    write_tables,
)


def assert_near_quantile(samples, estimate, quantile, rank_error):
    assert (samples < estimate).sum() <= (quantile + rank_error) * len(samples) + 1
    assert (samples <= estimate).sum() >= (quantile - rank_error) * len(samples) - 1


def test_anova_matches_worked_example(spark):
    rows = [
        {"units_sold": n, "season": "ab"[n > 3], "drug_id": str(n)} for n in range(1, 7)
    ]
    factors = ["season", "drug_id", "province", "center_type"]
    anova_df = statistics.anova(
        statistics.factor_levels(make_sales_df(spark, *rows), factors), factors
    )
    assert [tuple(row) for row in anova_df.orderBy("factor").collect()] == [
        ("center_type", 0, 0, None, None, None),
        ("drug_id", 6, 6, None, None, None),
        ("province", 1, 6, None, None, None),
        ("season", 2, 6, pytest.approx(13.5), 0.0213, True),
    ]


def test_anova_matches_row_level_sums_of_squares(spark, awkward_source):
    actual = analysis.anova(spark, awkward_source).orderBy("factor").toPandas()
    expected = run_named_sql(awkward_source, "f_statistics")
    assert actual[["factor", "level_count", "row_count"]].equals(
        expected[["factor", "level_count", "row_count"]]
    )
    assert list(actual.f_statistic) == pytest.approx(list(expected.f_statistic))
    rng = np.random.default_rng(1)
    for row in actual.itertuples():
        simulated = rng.f(row.level_count - 1, row.row_count - row.level_count, 400_000)
        assert row.p_value == pytest.approx(
            (simulated > row.f_statistic).mean(), abs=0.004
        )


def test_high_cardinality_factors_are_skipped_and_logged(spark, awkward_source, caplog):
    with caplog.at_level(logging.WARNING):
        levels = (
            analysis.categorical_drivers(spark, awkward_source, max_levels=8)
            .orderBy("level_rank")
            .toPandas()
        )
    assert "drug_id, which has 15 levels" in caplog.text
    provinces = run_named_sql(awkward_source, "labelled_sales").groupby("province")
    means = provinces.units_sold.mean().sort_values(ascending=False)
    assert list(levels.factor_level) == list(means.index)
    assert list(levels.mean_units) == pytest.approx(list(means))
    expected = (
        run_named_sql(awkward_source, "f_statistics")
        .set_index("factor")
        .f_statistic["province"]
    )
    assert list(levels.f_statistic) == pytest.approx([expected] * 8)
    assert analysis.categorical_drivers(spark, awkward_source, max_levels=1).isEmpty()


def test_correlations_handle_large_offset_and_empty_input(spark):
    sales = make_sales_df(
        spark, *[{"units_sold": n, "available_stock": 10**12 - n} for n in range(5)]
    )
    feature_cols = ["available_stock", "promotion"]
    result_cols = ("pair_count", "correlation", "signed_rank")
    correlations_df = statistics.target_correlations(sales, feature_cols)
    assert values(correlations_df, *result_cols, by="feature") == [
        (5, pytest.approx(-1), 1),
        (5, None, None),
    ]
    assert (
        values(
            statistics.target_correlations(sales.limit(0), feature_cols), *result_cols
        )
        == [(0, None, None)] * 2
    )


def test_pivot_uses_zero_for_missing_seasons_and_null_for_empty_cells(spark, tmp_path):
    source = write_tables(
        tmp_path, pharmacy_sales=make_sales_rows({}, {"atc_code": None, "season": None})
    )
    matrix = analysis.season_category_matrix(spark, source)
    assert sorted(map(tuple, matrix.collect())) == [
        ("Other", 0, 10, None, 0),
        ("Respiratory_drugs", 0, None, 10, 0),
    ]


@pytest.mark.parametrize("source", ["medium_source", "awkward_source"])
def test_approx_price_bands_are_within_error_bounds(spark, request, source):
    source = request.getfixturevalue(source)
    actual = analysis.approx_price_bands(spark, source).orderBy("band_order").toPandas()
    sales = run_named_sql(source, "labelled_sales").dropna(subset="price_per_unit")
    for band in actual.itertuples():
        assert_near_quantile(
            sales.price_per_unit, band.upper_edge, band.band_order / 5, 0.001
        )
    exact = sales.groupby(
        np.searchsorted(actual.upper_edge, sales.price_per_unit)
    ).units_sold.agg(["size", "mean"])
    assert list(actual.row_count) == list(exact["size"].reindex(range(5), fill_value=0))
    assert list(actual.mean_units.dropna()) == pytest.approx(list(exact["mean"]))


@pytest.mark.parametrize("source", ["medium_source", "awkward_source"])
def test_approx_drug_stats_are_within_error_bounds(spark, request, source):
    source = request.getfixturevalue(source)
    stats_by_drug = {
        row.drug_id: row for row in analysis.approx_drug_stats(spark, source).collect()
    }
    for drug, sales in run_named_sql(source, "labelled_sales").groupby("drug_id"):
        row = stats_by_drug.pop(drug)
        assert (row.row_count, row.mean_units) == (
            len(sales),
            pytest.approx(sales.units_sold.mean()),
        )
        assert row.pharmacy_count == pytest.approx(
            sales.pharmacy_name.nunique(), rel=0.05
        )
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_units, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(sales.units_sold, estimate, quantile, 0.01)
    assert not stats_by_drug


def test_sales_report_publishes_expected_tables(spark, small_source, tmp_path):
    summary_df = reports.sales_driver_report(spark, small_source, str(tmp_path))
    assert_same_rows(read_report(spark, tmp_path, "summary"), summary_df)
    assert_same_rows(
        read_report(spark, tmp_path, "price_sensitivity"),
        analysis.price_sensitivity(spark, small_source),
    )
    for name in (
        "correlations",
        "outbreak_response",
        "promotion_lift",
        "pharmacy_province_matrix",
    ):
        assert not read_report(spark, tmp_path, name).isEmpty()


def test_reports_skip_analyses_with_missing_input_columns(spark, tmp_path):
    rows = make_sales_rows(
        *[{"units_sold": n, "price_per_unit": 50.0 - n} for n in range(1, 21)]
    )
    missing_cols = ["disease_outbreak", "availability_score", "center_type"]
    source = write_tables(tmp_path, without=missing_cols, pharmacy_sales=rows)
    summary = reports.demand_factor_report(
        spark, source, str(tmp_path / "factors")
    ).first()
    assert (summary.outbreak_over_none_pct, summary.availability_lift_pct) == (
        None,
        None,
    )
    assert summary.price_sensitivity_pct == pytest.approx((18.5 / 2.5 - 1) * 100)
    factors = set(
        values(read_report(spark, tmp_path / "factors", "factor_levels"), "factor")
    )
    assert factors == {
        "season",
        "price_per_unit",
        "effectiveness_rating",
        "supply_chain_delay",
    }
    assert values(analysis.supply_availability_impact(spark, source), "scope") == [
        "delay"
    ]

    reports.top_drug_report(spark, source, str(tmp_path / "top"))
    published = {path.name for path in tmp_path.glob("top/runs/*/*")}
    assert published == {
        "top_drugs",
        "promotion_lift",
        "price_elasticity",
        "permutation_importance",
        "daily_units",
        "monthly_trend",
    }
    importances = read_report(spark, tmp_path / "top", "permutation_importance")
    assert values(importances, "feature", by="importance_rank")[0] == "price_per_unit"
