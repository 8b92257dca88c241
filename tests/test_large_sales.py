"""Test that expensive operations stay bounded as row and file counts grow. All input is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rxtide.models import backtest, datasets, linear, monitoring, releases
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.operators import features, series
from rxtide.sources import files
from rxtide.workspace import stage
from tests.helpers import make_sales_df, values


@pytest.fixture(scope="module")
def sales(spark):
    def make_sale(index):
        return {
            "drug_id": f"DRUG {index % 3}",
            "sale_date": date(2024, 5, 1) + timedelta(days=index // 3),
            "units_sold": index * 7 % 31,
            "available_stock": None if index % 5 == 0 else index,
            "price_per_unit": None if index % 7 == 0 else 10.0 + index % 11,
            "promotion": None if index % 13 == 0 else index % 2,
            "season": ["Icyi", "", "Itumba", None][index % 4],
        }

    return stage(make_sales_df(spark, *map(make_sale, range(240))).coalesce(1))


def has_sort_before_shuffle(df):
    """Return whether the plan sorts between a scan and the first shuffle, buffering a task's entire input."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        "Sort [" in fragment.rpartition("Exchange ")[2]
        for fragment in plan.split("FileScan")[:-1]
    )


def test_list_files_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    sizes = {f"{index}, é\n.csv": index for index in range(500)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(1) or original_send(*args, **kwargs),
    )
    assert {
        file.name: file.size for file in files.list_files(spark, str(tmp_path))
    } == sizes
    assert len(calls) < 2 * len(sizes)


def test_backtest_sorts_only_month_end_candidate_rows(sales):
    monthly_df = stage(backtest._prepare_monthly_rows(sales)).withColumn(
        backtest.MONTH, F.month("sale_date") - 5
    )
    states_df = backtest._get_latest_series_states(monthly_df, 2)
    assert not has_sort_before_shuffle(states_df)
    assert monthly_df.filter("may_close").count() == 9
    expected = [
        (91, 1, 30),
        (92, 1, 30),
        (93, 1, 30),
        (181, 2, 19),
        (182, 2, 19),
        (183, 2, 19),
    ]
    assert (
        values(states_df, "row_id", backtest.REPLAY, "actual.row_count", by="row_id")
        == expected
    )


def test_releases_reuse_lag_features_and_match_training_from_scratch(
    spark, sales, tmp_path, monkeypatch
):
    release_dates = [date(2024, 5, 1), date(2024, 6, 10), date(2024, 7, 15)]
    history_calls = []

    def spy_with_history(*args, **kwargs):
        history_calls.append(1)
        return series.with_history(*args, **kwargs)

    monkeypatch.setattr(features, "with_history", spy_with_history)
    trials = releases.release_models(ModelStore(spark, tmp_path), sales, release_dates)
    assert (list(trials), len(history_calls)) == (release_dates[1:], 1)
    train_df = datasets.build_focused_dataset(
        sales.filter(F.col("sale_date") < release_dates[1])
    )
    actual = trials[release_dates[1]]
    expected = Experiment.prepare(train_df, datasets.FOCUSED).trial(
        linear.fit_linear, in_sample=True
    )
    assert list(actual.metrics) == pytest.approx(
        [expected.metrics[name] for name in ("row_count", "rmse", "r2")]
    )
    assert actual.model.regressor.weights == pytest.approx(
        expected.model.regressor.weights, abs=1e-6
    )
    actual_predictions, expected_predictions = (
        values(trial.model.transform(train_df), "prediction", by="row_id")
        for trial in (actual, expected)
    )
    assert actual_predictions == pytest.approx(expected_predictions, abs=1e-7)


def test_monitoring_prunes_unused_columns_before_staging(spark, sales, monkeypatch):
    staged_columns = []
    release_date = date(2024, 6, 1)
    monkeypatch.setattr(
        monitoring,
        "stage",
        lambda df, *keys: staged_columns.extend(df.columns) or stage(df, *keys),
    )
    model = Experiment.prepare(sales, datasets.NO_FEATURES).fit(linear.fit_linear)
    assert (
        monitoring._model_errors(sales, {release_date: model}, {release_date: None})[
            release_date, release_date
        ].row_count
        == 147
    )
    assert not {"row_id", "sale_date", "atc_code", "seventh_last_sales"} & set(
        staged_columns
    )


def test_get_latest_values_avoids_sort_before_shuffle(sales):
    latest_df = series.get_latest_values(sales)
    assert not has_sort_before_shuffle(latest_df)
    expected = [("", 16.0, None), ("Itumba", 14.0, None), ("Icyi", 18.0, None)]
    assert (
        values(latest_df, "season", "price_per_unit", "center_type", by="drug_id")
        == expected
    )
