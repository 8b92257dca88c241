"""Test model persistence, request scoring with saved models, and the training-to-restocking workflow."""

import json
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxtide.models import datasets, kernel, linear, trees
from rxtide.models.evaluation import regression_metrics, with_test_split
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.operators.features import CORE_FEATURES
from rxtide.plans import scoring, streams
from rxtide.schema import REQUEST_FIELDS, SOURCE_NAMES
from rxtide.sources.tables import read_sales
from tests.helpers import (
    assert_same_rows,
    make_request_rows,
    make_sales_df,
    run_named_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def rows(spark, small_source):
    return with_test_split(
        datasets.build_focused_dataset(read_sales(spark, small_source))
    )


@pytest.mark.parametrize(
    "learner",
    [linear.fit_linear, kernel.fit_kernel, partial(trees.fit_forest, trees=3, depth=3)],
)
def test_save_load_round_trip_preserves_predictions(spark, rows, tmp_path, learner):
    model = Experiment.prepare(rows, datasets.FOCUSED, "onehot").fit(learner)
    store = ModelStore(spark, tmp_path)
    store.save("model", model, r2=0.5)
    before, after = (
        values(predictor.transform(rows), "prediction", by="row_id")
        for predictor in (model, store.load().model)
    )
    assert before == after


def test_store_prefers_explicit_name_then_pharmacy_models_then_latest(spark, tmp_path):
    model = Experiment.prepare(make_sales_df(spark, {}), datasets.NO_FEATURES).fit(
        linear.fit_linear
    )
    store = ModelStore(spark, tmp_path)
    assert store.find() is None
    expected_defaults = {
        "first": "first",
        "second": "second",
        "pharmacy_a": "pharmacy_a",
        "B_PHARMACY": "B_PHARMACY",
        "last": "B_PHARMACY",
    }
    for name, expected_name in expected_defaults.items():
        store.save(name, model, r2=0.0)
        assert store.load().name == expected_name
    assert store.load("first").name == "first"
    with pytest.raises(LookupError, match="absent"):
        store.load("absent")


def test_requests_are_scored_by_saved_linear_model(spark, awkward_source):
    results_pdf = (
        scoring.score_with_saved_model(spark, awkward_source)
        .orderBy("request_id")
        .toPandas()
    )
    sales_pdf = run_named_sql(awkward_source, "focused_features").assign(one=1)
    requests_pdf = run_named_sql(awkward_source, "request_features").assign(one=1)
    columns = ["one", *CORE_FEATURES]
    expected = (
        requests_pdf[columns]
        @ np.linalg.lstsq(sales_pdf[columns], sales_pdf.units_sold)[0]
    )
    accepted_pdf = results_pdf[results_pdf.status == "ok"]
    assert set(results_pdf.model_name) == {"pharmacy_linear"}
    np.testing.assert_allclose(accepted_pdf.raw_score, expected, atol=1e-7)
    assert list(accepted_pdf.predicted_demand) == [
        max(0, round(score)) for score in accepted_pdf.raw_score
    ]
    assert results_pdf.raw_score.isna().equals(results_pdf.status == "rejected")


def test_falls_back_to_demand_rule_without_usable_model(
    spark, rows, small_source, tmp_path
):
    valid_store = ModelStore(spark, tmp_path / "whole")
    valid_store.save(
        "pharmacy_linear",
        Experiment.prepare(rows, datasets.FOCUSED).fit(linear.fit_linear),
        r2=0.5,
    )
    valid_store.catalog().write.parquet(str(tmp_path / "only_listed/catalog"))
    rule_results_df = scoring.score_point_requests(spark, small_source).select(
        "request_id", "predicted_demand"
    )
    for store_name in ("empty", "only_listed"):
        results_df = scoring.score_with_saved_model(
            spark, small_source, model_store=str(tmp_path / store_name)
        )
        assert set(values(results_df, "model_name")) == {"demand_rule"}
        assert_same_rows(results_df.select(*rule_results_df.columns), rule_results_df)


def test_model_scores_ranges_with_higher_confidence_than_rule(
    spark, small_source, tmp_path
):
    results_pdf = (
        scoring.score_ranges_with_model(spark, small_source, str(tmp_path))
        .orderBy("request_id")
        .toPandas()
    )
    rule_results_pdf = run_named_sql(small_source, "answer_range_requests")
    store_path = str(tmp_path / "models")
    assert results_pdf.error_code.equals(rule_results_pdf.error_code)
    np.testing.assert_allclose(
        results_pdf.confidence, rule_results_pdf.confidence + 0.2
    )
    daily_forecasts_df = scoring.forecast_requests(spark, small_source, store_path)
    totals_df = daily_forecasts_df.groupBy("request_id").agg(
        F.count("*").alias("days"), F.sum("final_prediction").alias("units")
    )
    expected = list(
        results_pdf[["total_days", "total_demand"]]
        .dropna()
        .itertuples(index=False, name=None)
    )
    assert values(totals_df, "days", "units", by="request_id") == expected
    documents_df = scoring.publish_result_documents(
        spark, small_source, model_store=store_path
    )
    assert (
        values(documents_df, "day_count", "total_demand", by="request_id") == expected
    )
    unadjusted_df = scoring.forecast_requests(
        spark, small_source, store_path, adjust=False
    )
    assert unadjusted_df.where("final_prediction != base_prediction").isEmpty()


def test_streaming_model_predictions_match_batch_jobs(spark, small_source, tmp_path):
    store_path = str(tmp_path / "models")
    scoring.score_with_saved_model(spark, small_source, str(tmp_path))
    rows = make_request_rows(
        {}, {"end_date": "2024-04-01", "atc_code": "R03"}, {"drug_id": ""}
    )
    range_records = [
        {SOURCE_NAMES[name]: row.get(name) for name in REQUEST_FIELDS} for row in rows
    ]
    body = json.dumps(
        range_records + [record | {"s-Date": None} for record in range_records]
    )
    payloads = [{"payload_id": 1, "received_at": rows[0]["received_at"], "body": body}]
    source = write_tables(
        tmp_path, request_payloads=payloads, range_requests=rows, point_requests=rows
    )
    expected = [
        *values(
            scoring.answer_range_requests(spark, source, model_store=store_path),
            "total_demand",
            by="request_id",
        ),
        *values(
            scoring.score_with_saved_model(spark, source, model_store=store_path),
            "predicted_demand",
            by="request_id",
        ),
    ]
    assert [prediction is None for prediction in expected] == [False, False, True] * 2
    stream_results_df = streams.score_stream(spark, source, model_store=store_path)
    assert values(stream_results_df, "predicted_demand", by="record_index") == expected


def test_predictions_with_history_correlate_with_series_sales(spark, medium_source):
    results_pdf = scoring.score_with_history(spark, medium_source).toPandas()
    results_pdf = results_pdf.merge(run_named_sql(medium_source, "sanitize_requests"))
    sales_by_series = run_named_sql(medium_source, "series_sales").groupby(
        ["pharmacy_name", "drug_id"], as_index=False
    )
    results_pdf = results_pdf.merge(
        sales_by_series.agg({"units_sold": "mean", "sale_date": "min"}), how="left"
    )
    assert results_pdf.request_id.is_unique
    assert results_pdf.has_history.equals(
        pd.to_datetime(results_pdf.sale_date) < pd.to_datetime(results_pdf.target_date)
    )
    assert results_pdf.predicted_demand.isna().equals(results_pdf.status == "rejected")
    assert results_pdf.predicted_demand.corr(results_pdf.units_sold) > 0.7


def test_legacy_model_scores_complete_requests_on_same_scale_as_sales(
    spark, medium_source
):
    results_pdf = scoring.score_legacy_requests(spark, medium_source).toPandas()
    assert len(datasets.STOCK_PROXY.numeric) + len(datasets.STOCK_PROXY.text) == 35
    valid_request_ids = run_named_sql(medium_source, "stock_proxy_features").request_id
    assert set(results_pdf.request_id[results_pdf.status == "ok"]) == set(
        valid_request_ids
    )
    assert results_pdf.predicted_demand.isna().equals(
        results_pdf.missing_fields.map(len) > 0
    )
    median_units_sold = run_named_sql(
        medium_source, "labelled_sales"
    ).units_sold.median()
    assert results_pdf.predicted_demand.median() == pytest.approx(
        median_units_sold, rel=0.5
    )
