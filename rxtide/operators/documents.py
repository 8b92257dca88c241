"""Build one nested JSON result document per date-range request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import SEASONS, SERVING_PROFILE
from rxtide.functions.core import evaluate_once, record
from rxtide.functions.dates import date_sequence
from rxtide.functions.demand import seasonally_adjusted
from rxtide.functions.seasons import drug_category, season_index
from rxtide.operators import advice
from rxtide.operators.scoring import (
    DAILY_COLUMNS,
    RULE_NAME,
    SUMMARY_COLUMNS,
    with_summaries,
)


def build_result_documents(
    requests: DataFrame,
    model_forecasts: DataFrame | None = None,
    model_name: str = RULE_NAME,
) -> DataFrame:
    """Return each valid request's JSON document (daily predictions, summary and advice) and its array sizes.

    Rule-based daily predictions are generated within the request row, with no shuffle. Model forecasts are
    collected into one array per request, which is bounded because validation limits the range to three years.
    """
    df = with_summaries(requests.filter(F.col("error_code").isNull()), model_forecasts)
    if model_forecasts is None:
        df = _with_rule_days(df)
    else:
        daily_predictions = F.sort_array(
            F.collect_list(F.to_json(F.struct(*DAILY_COLUMNS)))
        )
        df = df.join(
            model_forecasts.groupBy("request_id").agg(daily_predictions.alias("days")),
            "request_id",
        )
    df = df.withColumns(
        {
            "drug_category": drug_category("atc_code", SERVING_PROFILE),
            "risks": advice.risk_factors("received_at"),
            "suggestions": advice.optimization_suggestions(),
        }
    )
    document = record(
        pharmacy_info=F.struct(
            "pharmacy_name", "province", "drug_id", "atc_code", "drug_category"
        ),
        prediction_period=F.struct(
            "start_date", "end_date", "total_days", "primary_season"
        ),
        summary=F.struct("request_id", *SUMMARY_COLUMNS),
        business_intelligence=record(
            seasonal_insights=advice.seasonal_insights(),
            pricing_analysis=advice.pricing_analysis(),
            promotion_advice=advice.promotion_advice(),
            risk_factors=F.transform("risks", _without_figure),
            optimization_suggestions=F.transform("suggestions", _without_figure),
        ),
        model_metadata=record(model_name=model_name, confidence=F.col("confidence")),
    )
    days_json = F.array_join("days", ",")
    return df.select(
        "request_id",
        F.array_size("days").alias("day_count"),
        F.array_size("risks").alias("risk_count"),
        F.array_size("suggestions").alias("suggestion_count"),
        "total_demand",
        F.concat(
            F.lit('{"daily_predictions":['),
            days_json,
            F.lit("],"),
            _json_members(document),
        ).alias("result_json"),
    )


def _with_rule_days(df: DataFrame) -> DataFrame:
    """Add ``days`` as JSON strings. Only the date varies within a season, so the other fields are serialized once."""
    season_predictions = [
        record(
            season=season,
            base_prediction=F.col("base_prediction"),
            seasonal_multiplier=F.get("multipliers", index),
            final_prediction=seasonally_adjusted(
                "base_prediction", F.get("multipliers", index)
            ),
            confidence=F.col("confidence"),
        )
        for index, season in enumerate(SEASONS)
    ]

    def serialize_day(day: Column) -> Column:
        season_json = F.get("figures", season_index(day))
        return F.concat(
            F.lit('{"forecast_date":"'), day.cast("string"), F.lit('",'), season_json
        )

    df = df.withColumn(
        "figures", evaluate_once(F.array(*map(_json_members, season_predictions)))
    )
    return df.withColumn(
        "days", F.transform(date_sequence("start_date", "end_date"), serialize_day)
    )


def _without_figure(item: Column) -> Column:
    return item.dropFields("figure")


def _json_members(struct: Column) -> Column:
    """Serialize a struct to JSON without the opening brace, so it can be appended to other object members."""
    return F.substr(F.to_json(struct), F.lit(2))
