"""Test restock policy boundary conditions and related reports."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from rxtide.operators import restock as policies
from tests.helpers import make_sales_df, values


def read_csv_rows(output_dir, name):
    rows = []
    for path in sorted(output_dir.glob(f"runs/*/{name}/*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_exactly_seven_days_is_urgent_only_for_recent_sales_policy(spark):
    sales_df = make_sales_df(spark, {"units_sold": 10, "available_stock": 70})
    assert values(
        policies.plan_from_recent_sales(sales_df), "restock_needed", "priority"
    ) == [(230, "URGENT")]
    assert values(
        policies.plan_from_history(sales_df), "restock_needed", "priority"
    ) == [(230, "HIGH")]


def test_half_unit_rounds_to_even(spark):
    sales_df = make_sales_df(
        spark, *[{"units_sold": units, "available_stock": 20} for units in (1, 1, 1, 0)]
    )
    assert values(policies.plan_from_recent_sales(sales_df), "restock_needed") == [2]
    assert values(policies.plan_from_history(sales_df), "restock_needed") == [2.5]


def test_max_int64_stock_does_not_overflow(spark):
    sales_df = make_sales_df(spark, *[{"available_stock": 2**63 - 1}] * 3)
    assert values(
        policies.plan_from_recent_sales(sales_df), "restock_needed", "priority"
    ) == [(0, "LOW")]


def test_forecast_policy_prioritizes_by_rounded_days_of_supply(spark):
    cases = {
        (3000, 696): (2304, 7.0, "HIGH"),
        (3000, 685): (2315, 6.8, "URGENT"),
        (0, 0): (0, 100.0, "LOW"),
        (0, 5): (0, None, "LOW"),
        (30, None): (None, None, "LOW"),
        (30, -1): (31, -1.0, "URGENT"),
    }
    rows = [
        {"drug_id": str(index), "units_sold": units, "available_stock": stock}
        for index, (units, stock) in enumerate(cases)
    ]
    sales_df = make_sales_df(spark, *rows)
    plan_df = policies.plan_from_forecast(
        sales_df.withColumn("predicted_units", F.col("units_sold")), sales_df
    )
    assert values(
        plan_df, "restock_amount", "days_of_supply", "priority", by="drug_id"
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("units", "expected"), [(10, (480, 6.2, 476, "CRITICAL")), (0, (0, 999, 0, "LOW"))]
)
def test_alerts_account_for_upcoming_seasons(spark, units, expected):
    sales_df = make_sales_df(spark, {"units_sold": units, "available_stock": 100})
    alerts_df = policies.build_seasonal_alerts(sales_df, as_of=date(2024, 8, 31))
    assert values(
        alerts_df, "predicted_demand", "days_of_stock", "recommended_restock", "urgency"
    ) == [expected]
