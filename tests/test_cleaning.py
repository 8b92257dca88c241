"""Tests for validation, imputation, filtering and features on small tables, including ones with missing columns."""

import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rxtide.operators import cleaning, series
from rxtide.operators.cleaning import UnusableSalesError
from rxtide.plans import features, quality
from rxtide.sources.tables import read_sales
from tests.helpers import (
    make_request_df,
    make_sales_df,
    make_sales_rows,
    run_named_sql,
    values,
    write_tables,
)


def test_cleaning_logs_data_quality_issues(spark, tmp_path, caplog):
    rows = make_sales_rows(
        {"units_sold": None},
        {"season": "Rainy", "available_stock": 1},
        {"available_stock": None},
        {},
    )
    with caplog.at_level(logging.INFO, "rxtide"):
        cleaned_df = quality.clean_sales(
            spark, write_tables(tmp_path, without=["province"], pharmacy_sales=rows)
        )
    assert values(cleaned_df, "season", "available_stock", by="row_id") == [
        ("Rainy", 1),
        ("Icyi", 35.5),
        ("Icyi", 70),
    ]
    for message in (
        "lacks the required columns province",
        "Dropped 1 rows",
        "invalid season 'Rainy'",
    ):
        assert message in caplog.text


def test_cleaning_is_idempotent(spark, awkward_source):
    cleaned_df = cleaning.clean(read_sales(spark, awkward_source))
    assert cleaning.clean(cleaned_df).exceptAll(cleaned_df).isEmpty()


@pytest.mark.parametrize("job", [quality.clean_sales, quality.profile_columns])
def test_rejects_table_without_label_column(spark, tmp_path, job):
    with pytest.raises(UnusableSalesError, match="units_sold"):
        job(
            spark,
            write_tables(
                tmp_path, without=["units_sold"], pharmacy_sales=make_sales_rows({})
            ),
        )


def test_profiling_rejects_empty_table(spark, tmp_path):
    with pytest.raises(UnusableSalesError, match="no sales rows"):
        quality.profile_columns(spark, write_tables(tmp_path, pharmacy_sales=[]))


def test_drops_only_unnamed_and_majority_null_columns(spark):
    sales = make_sales_df(spark, {"season": None}, {}).select(
        "season", "center_type", F.lit(0).alias("Unnamed: 0")
    )
    assert cleaning.drop_sparse_columns(sales).columns == ["season"]


def test_dropping_sparse_columns_keeps_all_rows(spark, awkward_source):
    profile = run_named_sql(awkward_source, "profile_columns")
    result_df = quality.drop_sparse_columns(spark, awkward_source)
    assert profile.is_sparse.any()
    assert (sorted(result_df.columns), result_df.count()) == (
        list(profile.column_name[~profile.is_sparse]),
        profile.row_count[0],
    )


def test_all_null_column_is_imputed_with_zero(spark):
    assert values(
        cleaning.impute_median(make_sales_df(spark, {"promotion": None})), "promotion"
    ) == [0.0]


def test_strings_are_coerced_to_numbers_and_dates(spark):
    df = make_request_df(
        spark,
        {"price_per_unit": " 4.5 "},
        {"price_per_unit": "nan", "expiration_date": "soon"},
    )
    df = cleaning.parse_dates(
        cleaning.coerce_numeric(df, {"price_per_unit": 30.0}),
        ["expiration_date", "absent"],
    )
    expected = [(4.5, datetime(2024, 12, 31)), (30, None)]
    assert values(df, "price_per_unit", "expiration_date", by="request_id") == expected


def test_empty_filter_returns_all_rows(spark):
    sales = make_sales_df(
        spark, {}, {"drug_id": "DRUG B"}, {"pharmacy_name": "Lakeside"}
    )
    assert cleaning.filter_sales(sales, drugs=[]).count() == 3
    assert values(cleaning.filter_sales(sales, "Hillside", ["DRUG A"]), "row_id") == [1]


def test_recent_window_includes_both_endpoints(spark):
    sales = make_sales_df(
        spark,
        *[
            {"sale_date": date(2024, 8, 31) - timedelta(days=days_ago)}
            for days_ago in range(40)
        ]
    )
    assert (
        cleaning.recent_window(sales, 30).count(),
        cleaning.recent_window(sales, 0).count(),
    ) == (31, 1)


def test_reversed_date_range_expands_to_no_rows(spark):
    sales = make_sales_df(
        spark, {"sale_date": date(2024, 8, 30)}, {"sale_date": date(2024, 9, 5)}
    )
    assert values(
        series.expand_dates(sales, "sale_date", F.lit(date(2024, 9, 1))), "row_id"
    ) == [1, 1, 1]


def test_skips_features_with_missing_input_columns(spark, tmp_path):
    missing_cols = [
        "expiration_date",
        "atc_code",
        "income_level",
        "province",
        "availability_score",
    ]
    rows = make_sales_rows(*[{"units_sold": units} for units in (10, 20, 30)])
    source = write_tables(tmp_path, without=missing_cols, pharmacy_sales=rows)
    focused_df = features.focused_features(spark, source)
    assert values(focused_df, "prev_day_sales", "rolling_7day_mean", by="row_id") == [
        (0, 10),
        (10, 15),
        (20, 20),
    ]
    assert not {
        "days_until_expiry",
        "drug_category",
        "promo_demo_impact",
        "province_drug_avg",
    } & set(focused_df.columns)
    wide_df = features.wide_features(spark, source)
    assert set(values(wide_df, "promotion_season")) == {"Icyi_Promo0"}
    assert "outbreak_x_availability" not in wide_df.columns


def test_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, medium_source, small_source
):
    sample = quality.sample_rows(spark, medium_source).toPandas()
    sales = run_named_sql(medium_source, "labelled_sales")
    assert sample.row_id.nunique() == len(sample) == 5000
    sales["tenth"] = sales.index * 10 // len(sales)
    for column in ("pharmacy_name", "season", "tenth"):
        proportions = sales[column][sales.row_id.isin(sample.row_id)].value_counts(
            normalize=True
        )
        assert (
            proportions - sales[column].value_counts(normalize=True)
        ).abs().max() < 0.02
    repartitioned_df = cleaning.drop_null_rows(
        read_sales(spark, medium_source), "units_sold"
    ).repartition(7)
    assert set(values(cleaning.sample_rows(repartitioned_df, 5000), "row_id")) == set(
        sample.row_id
    )
    assert quality.sample_rows(spark, small_source).count() == len(
        run_named_sql(small_source, "labelled_sales")
    )
