"""Test main model serving with synthetic requests: point-in-time history, both fallbacks, and batch calls."""

import json
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxtide.models import datasets, linear
from rxtide.models.store import ModelStore, UnusableModelError
from rxtide.models.training import Experiment
from rxtide.operators.features import FOCUSED_NUMERIC, FOCUSED_TEXT
from rxtide.operators.request_features import (
    SERIES_HISTORY,
    daily_history,
    with_series_history,
)
from rxtide.plans import scoring, streams
from rxtide.sources.reports import read_report
from rxtide.sources.tables import read_sales
from tests.helpers import (
    assert_same_rows,
    make_request_rows,
    make_sales_df,
    make_sales_rows,
    run_named_sql,
    values,
    write_tables,
)

SERIES = ["pharmacy_name", "drug_id"]
POINT_REQUEST = {
    "Pharmacy_Name": " Hillside ",
    "Drug_ID": "DRUG A",
    "Date": "2024-08-03",
}
# The demand multipliers for these two days are 0.7 and 1.6.
RANGE_REQUEST = {
    "Pharmacy_Name": "Hillside",
    "Province": "Kigali",
    "Drug_ID": "DRUG A",
    "ATC_Code": "R03",
    "Season": "Itumba",
    "s-Date": "2024-08-31",
    "E-Date": "2024-09-01",
}
# Sales for August 1 to 10: units sold equal the day of month, and available stock is always 19.
SALES = [
    {"sale_date": date(2024, 8, day), "units_sold": day, "available_stock": 19}
    for day in range(10, 0, -1)
]


def write_request_source(folder, *bodies, **tables):
    serialized_bodies = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    rows = [
        {"payload_id": n, "received_at": datetime(2024, 8, 1), "body": body}
        for n, body in enumerate(serialized_bodies)
    ]
    return write_tables(
        folder,
        request_payloads=rows + rows[:1],
        pharmacy_sales=make_sales_rows(*SALES),
        **tables,
    )


@pytest.fixture(scope="module")
def fitted(spark):
    train_df = datasets.build_focused_dataset(make_sales_df(spark, *SALES))
    return Experiment.prepare(train_df, datasets.FOCUSED, scaled=False).fit(
        linear.fit_linear
    )


@pytest.fixture
def store_of(spark, tmp_path, fitted):
    """Return a function that saves a linear model with the given weights and returns the store path."""

    def save_model(intercept=0.0, name="pharmacy_by_hand", **weights):
        regressor = linear.LinearModel(
            intercept,
            {f"scaled_{feature}": weight for feature, weight in weights.items()},
        )
        ModelStore(spark, tmp_path / "store").save(
            name, replace(fitted, regressor=regressor), r2=0.0
        )
        return str(tmp_path / "store")

    return save_model


def test_serving_features_match_training_features_for_first_sale_of_day(
    any_spark, awkward_source
):
    history_df = datasets.build_focused_history(read_sales(any_spark, awkward_source))
    keys = [*SERIES, "sale_date"]
    requests_df = (
        history_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("row_id").alias("row_id"))
    )
    serving_df = with_series_history(
        requests_df, daily_history(history_df), "sale_date"
    )
    train_df = datasets.remove_label_leakage(history_df).join(
        requests_df, "row_id", "left_semi"
    )
    assert_same_rows(
        *(df.select("row_id", *SERIES_HISTORY) for df in (serving_df, train_df))
    )


def test_scores_match_least_squares_with_point_in_time_features(spark, small_source):
    def run_query(name, *columns):
        return (
            run_named_sql(small_source, name)[list(columns)]
            if columns
            else run_named_sql(small_source, name)
        )

    sales_pdf = run_query("focused_features").merge(
        run_query("labelled_sales", "row_id", "drug_id", "atc_code", "sale_date")
    )
    sales_pdf = sales_pdf.assign(day=pd.to_datetime(sales_pdf.sale_date)).sort_values(
        ["day", "row_id"]
    )
    sales_by_series = sales_pdf.groupby(SERIES)
    leaky_columns = ["rolling_7day_mean", "stock_turnover_ratio"]
    train_pdf = sales_pdf.assign(**sales_by_series[leaky_columns].shift().fillna(0))
    post_sale_pdf = sales_pdf.assign(
        prev_day_sales=sales_pdf.units_sold,
        prev_week_sales=sales_by_series.units_sold.shift(6),
    )

    requests_pdf = run_query(
        "sanitize_requests",
        "request_id",
        *SERIES,
        "province",
        "atc_code",
        "target_date",
    )
    requests_pdf = (
        run_query("request_features")
        .drop(columns="stock_turnover_ratio")
        .merge(requests_pdf)
    )
    requests_pdf = requests_pdf.assign(
        day=pd.to_datetime(requests_pdf.target_date)
    ).sort_values("day")
    history_pdf = post_sale_pdf[[*SERIES, "day", *SERIES_HISTORY]].dropna(
        subset=[*SERIES, "day"]
    )
    requests_pdf = pd.merge_asof(
        requests_pdf, history_pdf, on="day", by=SERIES, allow_exact_matches=False
    ).dropna(subset="prev_day_sales")
    requests_pdf = requests_pdf.merge(
        sales_pdf[["province", "drug_id", "province_drug_avg"]].drop_duplicates(),
        how="left",
    )
    requests_pdf["drug_category"] = requests_pdf.atc_code.map(
        dict(zip(sales_pdf.atc_code, sales_pdf.drug_category))
    ).fillna("Other")

    def build_design_matrix(pdf):
        category_codes = {
            name: pd.Categorical(pdf[name], sorted(set(sales_pdf[name].dropna()))).codes
            for name in FOCUSED_TEXT
        }
        numeric_pdf = pdf[list(FOCUSED_NUMERIC)].fillna(0).assign(one=1)
        return np.column_stack(
            [numeric_pdf.astype(float), *np.maximum(list(category_codes.values()), 0)]
        )

    expected = (
        build_design_matrix(requests_pdf.sort_values("request_id"))
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf.units_sold)[0]
    )
    results_df = scoring.score_with_history(spark, small_source).where("has_history")
    assert len(expected) > 50
    np.testing.assert_allclose(
        values(results_df, "raw_score", by="request_id"), expected, atol=1e-6
    )


def test_serving_uses_only_sales_before_target_date(spark, tmp_path, store_of):
    point_requests = [
        POINT_REQUEST | {"Date": day}
        for day in ("2024-08-01", "2024-08-03", "2024-08-11")
    ]
    early_range_request = RANGE_REQUEST | {
        "s-Date": "2024-08-09",
        "E-Date": "2024-08-10",
    }
    source = write_request_source(
        tmp_path,
        [
            *point_requests,
            POINT_REQUEST | {"Drug_ID": "NEW"},
            RANGE_REQUEST,
            early_range_request,
            {},
            7,
        ],
        "{",
    )
    store_path = store_of(0.5, prev_day_sales=10.0, prev_week_sales=1.0)
    results_df = scoring.serve_main_model(
        spark, source, str(tmp_path / "out"), model_store=store_path
    )
    assert dict(results_df.select(*SERIES_HISTORY).dtypes) == SERIES_HISTORY
    columns = ("record_index", *SERIES_HISTORY, "raw_score", "predicted_demand")
    assert values(results_df.orderBy("record_index", "forecast_date"), *columns) == [
        (0, 0, 0, 0, 0, 0.5, 0),
        (1, 2, 0, 1.5, 0.1, 20.5, 20),
        (2, 10, 4, 7, 0.5, 104.5, 104),
        (3, 0, 0, 0, 0, 0.5, 0),
        (4, 10, 4, 7, 0.5, 104.5, 72),
        (4, 10, 4, 7, 0.5, 104.5, 166),
        (5, 8, 2, 5, 0.4, 82.5, 57),
        (5, 8, 2, 5, 0.4, 82.5, 57),
    ]
    assert set(
        values(read_report(spark, tmp_path / "out", "answers"), "answered_by")
    ) == {"model"}
    error_codes = values(
        read_report(spark, tmp_path / "out", "rejected_records"),
        "error_code",
        by="record_index",
    )
    assert error_codes == ["bad_payload", "missing_field", "bad_record"]
    assert not (tmp_path / "out/models").exists()
    stream_results_df = streams.score_stream(
        spark, source, model_store=store_path
    ).where("error_code IS NULL")
    assert values(stream_results_df, "predicted_demand", by="record_index") == [
        0,
        20,
        104,
        0,
        72 + 166,
        57 + 57,
    ]


def test_numeric_inputs_are_clamped_only_for_point_requests(spark, tmp_path, store_of):
    source = write_request_source(
        tmp_path,
        [
            record | {"available_stock": 80_000}
            for record in (POINT_REQUEST, RANGE_REQUEST)
        ],
    )
    results_df = scoring.serve_main_model(
        spark, source, model_store=store_of(available_stock=1.0)
    )
    assert values(results_df, "raw_score", by="record_index") == [
        50_000,
        80_000,
        80_000,
    ]


def test_model_is_trained_on_all_sales_and_saved_when_no_store_is_given(
    spark, tmp_path
):
    source = write_request_source(tmp_path, POINT_REQUEST | {"Date": "2024-08-11"})
    output_dir = tmp_path / "out"
    assert values(
        scoring.serve_main_model(spark, source, str(output_dir)), "raw_score"
    ) == [pytest.approx(11)]
    assert ModelStore(spark, output_dir / "models").load().name == "pharmacy_linear"


def test_falls_back_to_rule_for_records_model_cannot_score(spark, tmp_path, store_of):
    source = write_request_source(
        tmp_path, [POINT_REQUEST | {"Date": "2024-08-01"}, POINT_REQUEST, RANGE_REQUEST]
    )
    output_dir = str(tmp_path / "out")
    overflow_store_path = store_of(3.0, prev_day_sales=1e308)
    rule_results = [("rule", 170), ("rule", 84), ("rule", 192)]
    for store_path, expected_first in (
        (overflow_store_path, ("model", 3)),
        (str(tmp_path / "empty"), ("rule", 170)),
    ):
        scoring.serve_main_model(spark, source, output_dir, model_store=store_path)
        results_df = read_report(spark, output_dir, "answers").orderBy(
            "record_index", "forecast_date"
        )
        assert values(results_df, "answered_by", "predicted_demand") == [
            expected_first,
            *rule_results,
        ]


def test_corrupt_latest_model_falls_back_to_previous_model(spark, tmp_path, store_of):
    store_path = store_of(7.0, "pharmacy_older")
    existing_paths = set((tmp_path / "store").iterdir())
    store_of(9.0, "pharmacy_newer")
    (latest_model_dir,) = set((tmp_path / "store").iterdir()) - existing_paths
    for path in latest_model_dir.glob("table-*/*.parquet"):
        path.write_text("corrupted on purpose")
    source = write_request_source(tmp_path, point_requests=make_request_rows({}))
    results_df = scoring.score_with_saved_model(spark, source, model_store=store_path)
    assert values(results_df, "model_name", "predicted_demand") == [
        ("pharmacy_older", 7)
    ]


def test_corrupt_catalog_entry_falls_back_to_previous_model_then_rule(
    spark, tmp_path, store_of, caplog
):
    source = write_request_source(
        tmp_path, POINT_REQUEST, point_requests=make_request_rows({})
    )
    store_path = store_of(7.0, "pharmacy_older")
    (older_entry,) = (tmp_path / "store/catalog").rglob("*.parquet")
    store_of(9.0, "pharmacy_newer")
    (newer_entry,) = set((tmp_path / "store/catalog").rglob("*.parquet")) - {
        older_entry
    }

    newer_entry.write_text("corrupted on purpose")
    assert values(
        scoring.serve_main_model(spark, source, model_store=store_path),
        "predicted_demand",
    ) == [7]
    assert f"{newer_entry.name} cannot be read" in caplog.text
    older_entry.write_bytes(b"")
    assert values(
        scoring.serve_main_model(spark, source, model_store=store_path),
        "predicted_demand",
    ) == [170]
    assert values(
        scoring.score_batch_calls(spark, source, model_store=store_path),
        "max_prediction",
    ) == [170]
    assert values(
        scoring.score_with_saved_model(spark, source, model_store=store_path),
        "model_name",
    ) == ["demand_rule"]


def test_corrupt_models_raise_unusable_model_error(spark, tmp_path, store_of):
    store = ModelStore(spark, store_of())
    (entry,) = store.entries()
    assert store.open(entry).model is store.open(entry).model
    invalid_descriptions = [
        "{",
        "[1]",
        '{"part": "Unknown", "items": {}}',
        '{"part": "DemandModel", "items": 3}',
    ]
    for corrupt_entry in [
        entry._replace(folder="gone"),
        *(entry._replace(description=text) for text in invalid_descriptions),
    ]:
        with pytest.raises(UnusableModelError, match="pharmacy_by_hand"):
            store.open(corrupt_entry)

    table_path = str(tmp_path / "store" / entry.folder / "table-0")
    spark.read.parquet(table_path).write.mode("append").parquet(table_path)
    with pytest.raises(UnusableModelError, match="not those that were saved"):
        store.open(entry)


def test_batch_jobs_pass_history_features_to_saved_model(spark, tmp_path, store_of):
    rows = make_request_rows(
        {
            "target_date": "2024-08-05",
            "start_date": "2024-08-04",
            "end_date": "2024-08-05",
        },
        {},
    )
    source = write_request_source(
        tmp_path, point_requests=rows, range_requests=rows[:1]
    )
    store_path = store_of(prev_day_sales=10.0)
    results_df = scoring.score_with_history(spark, source, model_store=store_path)
    assert values(results_df, "has_history", "raw_score", by="request_id") == [
        (True, 40),
        (False, pytest.approx(5.5)),
    ]
    summaries_df = scoring.batch_outcomes(spark, source, store_path)
    assert values(summaries_df, "min_prediction", "max_prediction", by="kind") == [
        (0, 40),
        (54, 54),
    ]


def test_every_batch_call_has_status_and_summary(spark, tmp_path, store_of):
    empty_summary = (None, 0, 0, 0, None, None, None, None, None)
    point_requests = [
        POINT_REQUEST | {"Date": f"2024-08-0{day}"} for day in (2, 3, 4, 5)
    ]
    duplicate_request = RANGE_REQUEST | {
        "Pharmacy_Name": " Hillside",
        "E-Date": "2024-08-31",
    }
    cases = [
        (
            {"records": point_requests},
            ("point", "ok", None, 4, 4, 0, 100, 10, 40, 25, 30),
        ),
        (
            [POINT_REQUEST, {"Drug_ID": "A"}, 5],
            ("point", "invalid_record", 1, 3, 1, 2, 33.3, 20, 20, 20, 20),
        ),
        (
            [POINT_REQUEST] * 101,
            ("point", "too_large", None, 101, 101, 0, 100, 20, 20, 20, 20),
        ),
        (
            {"data": []},
            ("point", "invalid_record", 0, 1, 0, 1, 0, None, None, None, None),
        ),
        (
            [RANGE_REQUEST, POINT_REQUEST],
            ("range", "invalid_record", 1, 2, 1, 1, 50, 230, 230, 230, 230),
        ),
        (
            {"predictions": [RANGE_REQUEST, duplicate_request]},
            ("range", "duplicate", 1, 2, 2, 0, 100, 70, 230, 150, 230),
        ),
        (
            {"predictions": [POINT_REQUEST]},
            ("range", "invalid_record", 0, 1, 0, 1, 0, None, None, None, None),
        ),
        *(
            (body, (None, "empty", *empty_summary))
            for body in ([], {"records": []}, {"predictions": []})
        ),
        *(
            (body, (None, "bad_payload", *empty_summary))
            for body in (None, "", "[1", {}, {"records": 3}, "4")
        ),
    ]
    source = write_request_source(tmp_path, *(body for body, _ in cases))
    output_dir = str(tmp_path / "out")
    summaries_df = scoring.score_batch_calls(
        spark, source, output_dir, model_store=store_of(prev_day_sales=10.0)
    )
    assert values(summaries_df, *summaries_df.columns[1:], by="payload_id") == [
        expected for _, expected in cases
    ]
    records_df = read_report(spark, output_dir, "records").where("payload_id = 1")
    record_results = values(records_df, "prediction", "reason", by="record_index")
    assert record_results == [(20, None), (None, "missing_field"), (None, "bad_record")]


def test_legacy_model_is_saved_and_serves_without_sales_data(
    spark, awkward_source, tmp_path
):
    initial_results_df = scoring.score_legacy_requests(
        spark, awkward_source, str(tmp_path), "simple"
    )
    requests_path = f"{awkward_source}/point_requests.parquet"
    reloaded_results_df = scoring.score_legacy_requests(
        spark, requests_path, variant="simple", model_store=str(tmp_path / "models")
    )
    assert_same_rows(reloaded_results_df, initial_results_df)
    assert np.std(values(initial_results_df.where("status = 'ok'"), "raw_score")) > 0
