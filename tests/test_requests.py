"""Test request validation and scoring against worked examples."""

import json
from operator import itemgetter

from rxtide.operators import scoring as operators
from rxtide.operators.requests import (
    normalize_requests,
    sanitize_point_requests,
    validate_range_requests,
)
from rxtide.plans import advice, requests, scoring
from tests.helpers import (
    make_request_df,
    make_request_rows,
    run_named_sql,
    values,
    write_tables,
)


def test_validation_limits_are_inclusive(spark):
    cases = [
        ({"end_date": "2026-12-31"}, None),
        ({"end_date": "2027-01-01"}, "long_span"),
        ({"start_date": "2019-01-02", "end_date": "2019-01-02"}, None),
        ({"start_date": "2019-01-01", "end_date": "2019-01-01"}, "too_old"),
        ({"available_stock": "100000", "population_density": " HIGH "}, None),
        ({"available_stock": "100000.5", "price_per_unit": "0"}, "bad_stock"),
        ({"pharmacy_name": "  "}, "short_name"),
        ({"pharmacy_name": ""}, "missing_field"),
        ({"expiration_date": ""}, None),
        ({"expiration_date": " "}, "bad_optional_date"),
        ({"start_date": "2024-01-01 18:00:00", "expiration_date": "2024-01-01"}, None),
        ({"expiration_date": "2023-12-31 23:59:59"}, "expired"),
    ]
    validated_df = validate_range_requests(
        normalize_requests(
            make_request_df(spark, *[overrides for overrides, _ in cases])
        )
    )
    assert values(validated_df, "error_code", by="request_id") == [
        code for _, code in cases
    ]


def test_demand_rule_matches_worked_examples(spark):
    high_demand = {"disease_outbreak": "1", "holiday_week": "1"}
    low_price = {
        "province": "Western",
        "available_stock": "250",
        "price_per_unit": "15.5",
        "promotion": "0",
    }
    null_fields = dict.fromkeys(
        [
            "province",
            "available_stock",
            "price_per_unit",
            "promotion",
            "population_density",
        ]
    )
    scored_df = operators.score_points(
        sanitize_point_requests(
            normalize_requests(
                make_request_df(
                    spark, high_demand, low_price, null_fields, {"drug_id": ""}
                )
            )
        )
    )
    expected = [(260, None), (155, None), (170, None), (None, "missing_field")]
    assert values(scored_df, "predicted_demand", "reason", by="request_id") == expected


def test_range_summary_does_not_shuffle(spark, capsys):
    summary_df = operators.with_summaries(
        validate_range_requests(normalize_requests(make_request_df(spark, {})))
    )
    assert values(summary_df, *operators.SUMMARY_COLUMNS) == [
        (30, 5250, 175.0, 470.0, 2.7, "URGENT", "Urugaryi", 0.8)
    ]
    summary_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rerun_does_not_reprocess_requests(spark, tmp_path):
    rows = make_request_rows({}, {"drug_id": None}, {"end_date": "2024-01-02"})
    output_dir = str(tmp_path / "out")
    for batch in (rows[:2], rows[2:]):
        source = write_tables(tmp_path, range_requests=batch, point_requests=batch)
        ranges_df = scoring.answer_range_requests(spark, source, output_dir)
        points_df = scoring.score_point_requests(spark, source, output_dir)
    expected = [(None, 30), ("missing_field", None), (None, 2)]
    assert values(ranges_df, "error_code", "total_days", by="request_id") == expected
    assert spark.read.parquet(f"{output_dir}/daily_forecasts").count() == 32
    assert values(points_df, "status", by="request_id") == ["ok", "rejected", "ok"]
    stored_df = spark.read.parquet(f"{output_dir}/point_answers")
    assert values(stored_df, "reason", by="request_id") == [None, "missing_field", None]


def test_json_documents_match_flat_results(spark, awkward_source, tmp_path):
    results = scoring.publish_result_documents(
        spark, awkward_source, str(tmp_path)
    ).collect()
    files = tmp_path.glob("runs/*/documents/part*")
    written_lines = [
        line for path in files for line in path.read_text("utf-8").split("\n") if line
    ]
    assert sorted(written_lines) == sorted(row.result_json for row in results)

    def get_records_by_request(query_name):
        pdf = run_named_sql(awkward_source, query_name)
        return {
            request_id: group.drop(columns="request_id").to_dict("records")
            for request_id, group in pdf.groupby("request_id")
        }

    daily_forecasts, summaries, advice_items = map(
        get_records_by_request,
        ["forecast_requests", "answer_range_requests", "risks_and_suggestions"],
    )
    sections = {
        name: get_records_by_request(name)
        for name in ("seasonal_insights", "pricing_analysis", "promotion_advice")
    }
    pharmacy_names = dict(
        values(
            spark.read.parquet(f"{awkward_source}/range_requests.parquet"),
            "request_id",
            "pharmacy_name",
        )
    )
    assert sorted(row.request_id for row in results) == sorted(daily_forecasts)
    for row in results:
        request_id, document = row.request_id, json.loads(row.result_json)
        insights = document["business_intelligence"]
        expected_days = [
            day | {"forecast_date": str(day["forecast_date"])}
            for day in daily_forecasts[request_id]
        ]
        assert document["daily_predictions"] == sorted(
            expected_days, key=lambda day: day["forecast_date"]
        )
        assert document["summary"] | {"error_code": None} == summaries[request_id][
            0
        ] | {"request_id": request_id}
        assert (
            document["pharmacy_info"]["pharmacy_name"]
            == pharmacy_names[request_id].strip()
        )
        assert all(
            insights[name] == section[request_id][0]
            for name, section in sections.items()
        )
        actual_items = insights["risk_factors"] + insights["optimization_suggestions"]
        assert sorted(actual_items, key=itemgetter("code")) == sorted(
            advice_items.get(request_id, []), key=itemgetter("code")
        )
        assert (row.day_count, row.risk_count + row.suggestion_count) == (
            len(expected_days),
            len(actual_items),
        )


def test_low_affordability_takes_precedence_over_very_low(spark, tmp_path):
    rows = make_request_rows(
        {},
        *[{"income_level": "low", "price_per_unit": price} for price in ("60", "40")],
    )
    analysis_df = advice.pricing_analysis(
        spark, write_tables(tmp_path, range_requests=rows)
    )
    assert values(
        analysis_df, "value_score", "affordability", "advice", by="request_id"
    ) == [
        (1.51, "Moderate", "keep"),
        (0.83, "Low", "reduce"),
        (1.25, "Very Low", "keep"),
    ]


def test_hash_encoding_is_deterministic_and_well_distributed(spark, medium_source):
    requests_df = spark.read.parquet(f"{medium_source}/point_requests.parquet")
    encoded_pdf = (
        requests.hash_encode(spark, medium_source)
        .join(requests_df, "request_id")
        .toPandas()
    )
    for encoded_col, (source_col, num_buckets) in requests.HASH_ENCODINGS.items():
        codes_by_text = encoded_pdf.groupby(encoded_pdf[source_col].fillna("default"))[
            encoded_col
        ]
        assert encoded_pdf[encoded_col].between(0, num_buckets - 1).all()
        assert codes_by_text.nunique().max() == 1
        assert encoded_pdf[encoded_col].nunique() >= 0.5 * min(
            len(codes_by_text), num_buckets
        )
