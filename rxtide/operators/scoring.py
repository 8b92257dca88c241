"""Score prediction requests with a demand model or the rule-based fallback."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.domain import SEASONS, SERVING_PROFILE
from rxtide.functions.core import first_match, alias_columns, fill_null
from rxtide.functions.demand import (
    input_confidence,
    rule_based_demand,
    seasonally_adjusted,
    whole_units,
)
from rxtide.functions.exact import round_quotient
from rxtide.functions.seasons import (
    days_per_season,
    primary_season,
    season_index,
    season_multipliers,
    season_from_date,
)
from rxtide.operators.quantiles import ranked_values, value_at_rank
from rxtide.operators.requests import MISSING_FIELD, REJECTED, if_accepted
from rxtide.operators.restock import DAYS_WITHOUT_DEMAND
from rxtide.operators.series import expand_dates

RULE_NAME = "demand_rule"
BY_MODEL, BY_RULE = "model", "rule"
DAILY_COLUMNS = (
    "forecast_date",
    "season",
    "base_prediction",
    "seasonal_multiplier",
    "final_prediction",
    "confidence",
)
SUMMARY_COLUMNS = (
    "total_days",
    "total_demand",
    "average_daily_demand",
    "current_stock",
    "stock_days",
    "restock_tier",
    "primary_season",
    "confidence",
)
# Exclusive upper bound of each restock tier, in days of stock.
TIER_DAYS = {"URGENT": 7, "HIGH": 14, "MEDIUM": 30, "LOW": 60}
SAFEST_TIER = "ADEQUATE"
# Scale stock to millionths of a unit so that fractional quantities are as exact as integers.
STOCK_PRECISION = 1_000_000
# Scores this large are invalid, like infinity or NaN: their sum could overflow over the longest date range.
MAX_DAILY_UNITS = 1e15


class Predictor(Protocol):
    """A model that joins its features once per request, then adds a ``prediction`` for any requested day."""

    name: str

    def look_up(self, requests: DataFrame, start_date_col: str) -> DataFrame: ...

    def compute(self, rows: DataFrame, date_col: str) -> DataFrame: ...


def get_model_name(model: Predictor | None) -> str:
    return RULE_NAME if model is None else model.name


def score_points(requests: DataFrame, model: Predictor | None = None) -> DataFrame:
    """Add ``raw_score``, ``predicted_demand`` and ``answered_by`` to sanitized point requests.

    Rejected requests get a ``reason`` instead. Requests the model cannot score fall back to the demand rule.
    """
    rows = requests.withColumn("by_rule", rule_based_demand())
    scored = _with_raw_score(
        rows if model is None else model.look_up(rows, "target_date"),
        model,
        "target_date",
    )
    return scored.withColumns(
        {
            "raw_score": if_accepted(F.col("raw_score")),
            "answered_by": if_accepted(F.col("answered_by")),
            "predicted_demand": if_accepted(whole_units("raw_score")),
            "reason": F.when(F.col("status") == REJECTED, MISSING_FIELD),
        }
    )


def score_request_days(
    requests: DataFrame, model: Predictor | None = None, apply_seasonality: bool = True
) -> DataFrame:
    """Expand valid range requests to one row per day and add ``DAILY_COLUMNS``, deriving the season from the date.

    Models already use the season as a feature. Disable ``apply_seasonality`` to avoid also applying the seasonal
    multiplier. Days the model cannot score fall back to the demand rule.
    """
    valid_requests = requests.filter(F.col("error_code").isNull()).withColumns(
        {
            "confidence": input_confidence(has_model=model is not None),
            "by_rule": rule_based_demand(day_events=False),
            "multipliers": season_multipliers("atc_code", SERVING_PROFILE),
        }
    )
    request_days = expand_dates(
        (
            valid_requests
            if model is None
            else model.look_up(valid_requests, "start_date")
        ),
        "start_date",
        "end_date",
    )
    scored = _with_raw_score(
        request_days.withColumn("season", season_from_date("forecast_date")),
        model,
        "forecast_date",
    )
    multiplier = (
        F.get("multipliers", season_index("forecast_date"))
        if apply_seasonality
        else F.lit(1.0)
    )
    base_columns = {
        "base_prediction": whole_units("raw_score"),
        "seasonal_multiplier": multiplier,
    }
    return scored.withColumns(base_columns).withColumn(
        "final_prediction", seasonally_adjusted(*base_columns)
    )


def daily_forecasts(
    requests: DataFrame, model: Predictor | None = None, apply_seasonality: bool = True
) -> DataFrame:
    """Return only ``request_id`` and ``DAILY_COLUMNS`` from ``score_request_days``."""
    return score_request_days(requests, model, apply_seasonality).select(
        "request_id", *DAILY_COLUMNS
    )


def with_summaries(
    requests: DataFrame, model_forecasts: DataFrame | None = None
) -> DataFrame:
    """Add ``SUMMARY_COLUMNS`` to validated range requests, with nulls for invalid requests.

    Rule-based daily demand is constant within a season, so totals are computed from day counts per season. This
    avoids an explode and a shuffle, and supports streaming. Model totals are the sum of ``daily_forecasts``.
    """
    is_valid = F.col("error_code").isNull()
    rows = requests.withColumns(
        {
            "season_days": F.when(is_valid, days_per_season("start_date", "end_date")),
            "total_days": F.when(is_valid, F.datediff("end_date", "start_date") + 1),
            "current_stock": F.when(is_valid, fill_null("available_stock", 0.0)),
            "confidence": F.when(
                is_valid, input_confidence(has_model=model_forecasts is not None)
            ),
            "base_prediction": rule_based_demand(day_events=False),
            "multipliers": season_multipliers("atc_code", SERVING_PROFILE),
        }
    )
    if model_forecasts is None:
        demand_by_season = (
            F.get("season_days", index)
            * seasonally_adjusted("base_prediction", F.get("multipliers", index))
            for index in range(len(SEASONS))
        )
        rows = rows.withColumn("total_demand", sum(demand_by_season))
    else:
        totals = model_forecasts.groupBy("request_id").agg(
            F.sum("final_prediction").alias("total_demand")
        )
        rows = rows.join(totals, "request_id", "left")
    demand = F.col("total_demand")
    days = F.col("total_days")
    scaled_supply = F.rint(F.col("current_stock") * STOCK_PRECISION) * days
    scaled_demand = demand.cast("double") * STOCK_PRECISION
    tier_conditions = {
        tier: scaled_supply < scaled_demand * limit for tier, limit in TIER_DAYS.items()
    }
    return rows.withColumns(
        {
            "average_daily_demand": round_quotient(demand, days, 2),
            "stock_days": F.when(
                is_valid,
                fill_null(
                    round_quotient(scaled_supply, scaled_demand, 1), DAYS_WITHOUT_DEMAND
                ),
            ),
            "restock_tier": F.when(is_valid, first_match(tier_conditions, SAFEST_TIER)),
            "primary_season": F.when(
                is_valid, primary_season("season_days", "start_date")
            ),
        }
    )


def summarize_batches(predictions: DataFrame) -> DataFrame:
    """Compute the success rate and ``prediction`` and ``confidence`` statistics per ``kind`` and ``batch_id``.

    A null prediction counts as a failure. The upper median is used, so it is always an actual prediction.
    """
    batch_keys = ["kind", "batch_id"]
    partial_aggs = {
        "records": F.count("*"),
        "min_confidence": F.min("confidence"),
        "max_confidence": F.max("confidence"),
        "sum_confidence": F.sum("confidence"),
    }
    total_count = F.sum("records")
    success_count = F.sum("weight")
    final_aggs = {
        "total_records": total_count,
        "succeeded": success_count,
        "failed": total_count - success_count,
        "success_pct": round_quotient(success_count * 100, total_count, 1),
        "min_prediction": F.min("value"),
        "max_prediction": F.max("value"),
        "mean_prediction": F.try_divide(
            F.sum(F.col("value") * F.col("weight")), success_count
        ),
        "median_prediction": value_at_rank(F.shiftright("group_weight", 1)),
        "min_confidence": F.min("min_confidence"),
        "max_confidence": F.max("max_confidence"),
        "mean_confidence": F.try_divide(F.sum("sum_confidence"), success_count),
    }
    return (
        ranked_values(
            predictions, batch_keys, "prediction", *alias_columns(partial_aggs)
        )
        .groupBy(*batch_keys)
        .agg(*alias_columns(final_aggs))
    )


def _with_raw_score(
    rows: DataFrame, model: Predictor | None, date_col: str
) -> DataFrame:
    """Add ``raw_score`` and ``answered_by``, falling back to ``by_rule`` where there is no valid model prediction."""
    rows = (
        rows.withColumn("prediction", F.lit(None).cast("double"))
        if model is None
        else model.compute(rows, date_col)
    )
    is_valid = F.abs("prediction") < MAX_DAILY_UNITS
    raw_score = F.when(is_valid, F.col("prediction")).otherwise(F.col("by_rule"))
    return rows.withColumns(
        {
            "raw_score": raw_score,
            "answered_by": F.when(is_valid, BY_MODEL).otherwise(BY_RULE),
        }
    )
