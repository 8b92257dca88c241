"""Test release error metrics against hand-computed values, using synthetic sales, models and file corruption."""

import math
from datetime import date
from functools import partial

import pytest

from rxtide.models import datasets
from rxtide.models.base import DemandModel, Encoder, FeatureSet
from rxtide.models.linear import LinearModel
from rxtide.models.store import ModelStore
from rxtide.operators.encoding import Scaler
from rxtide.plans.training import monitor_releases
from rxtide.session import run_concurrently
from rxtide.sources.reports import read_report
from tests.helpers import assert_same_rows, make_sales_rows, values, write_tables

# Demand rule prediction for the default sales row: a base of 100, plus 50 for low stock and 20 for the capital.
RULE_PREDICTED_UNITS = 170


def august_date(day):
    return date(2024, 8, day)


def make_lag_offset_model(offset, feature_set=datasets.FOCUSED.name):
    scaler = Scaler({"prev_day_sales": 0.0}, {"prev_day_sales": 1.0})
    encoder = Encoder(
        FeatureSet(feature_set, ["prev_day_sales"]), "label", [], None, scaler
    )
    return DemandModel(encoder, LinearModel(offset, {"scaled_prev_day_sales": 1.0}))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write 15 days of sales with units equal to the day of month, plus rows with a null date, drug ID or units."""
    valid_rows = [
        {"sale_date": august_date(day), "units_sold": day} for day in range(1, 16)
    ]
    invalid_rows = [
        {"sale_date": august_date(4), column: None}
        for column in ("sale_date", "drug_id", "units_sold")
    ]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        ["holiday_week"],
        pharmacy_sales=make_sales_rows(*valid_rows, *invalid_rows),
    )


@pytest.fixture(scope="module")
def store_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("models")
    models = {
        day: make_lag_offset_model(offset)
        for day, offset in {3: 4.2, 5: 0.0, 7: 2.0, 9: 3.0, 13: 901.0, 20: 1.0}.items()
    }
    models[11] = make_lag_offset_model(1.0, "other")
    save = ModelStore(spark, root).save
    run_concurrently(
        spark,
        [
            partial(save, "main", model, 0.0, released_on=august_date(day))
            for day, model in models.items()
        ],
    )
    (entry_path,) = root.glob("catalog/*2024-08-05*/*.parquet")
    entry_path.write_text("corrupted on purpose")
    return str(root)


def test_each_release_is_compared_to_baselines_over_its_active_period(
    any_spark, source, store_root, tmp_path
):
    report_df = monitor_releases(any_spark, source, str(tmp_path), store_root)
    assert values(
        report_df,
        "released_on",
        "replaced_on",
        "row_count",
        "rmse",
        "previous_rmse",
        "status",
    ) == [
        (august_date(3), august_date(5), 2, 3.0, None, "sound"),
        (august_date(5), august_date(7), 2, None, 3.0, "damaged"),
        (august_date(7), august_date(9), 2, 1.0, 3.0, "sound"),
        (august_date(9), august_date(11), 2, 2.0, 1.0, "behind_previous"),
        (august_date(11), august_date(13), 2, None, 2.0, "unmeasured"),
        (august_date(13), august_date(20), 3, 900.0, 2.0, "behind_rule"),
        (august_date(20), None, 0, None, None, "no_sales"),
    ]
    assert report_df.first().rule_rmse == pytest.approx(
        math.sqrt(
            ((RULE_PREDICTED_UNITS - 3) ** 2 + (RULE_PREDICTED_UNITS - 4) ** 2) / 2
        )
    )
    assert_same_rows(read_report(any_spark, str(tmp_path), "release_errors"), report_df)


def test_report_is_empty_without_releases(spark, source):
    assert monitor_releases(spark, source).isEmpty()
