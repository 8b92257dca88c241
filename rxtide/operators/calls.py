"""Validate and score raw prediction calls, with results per day, per record and per call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import first_match, alias_columns, fill_null
from rxtide.operators import requests, scoring
from rxtide.operators.request_features import SERIES_HISTORY
from rxtide.operators.requests import (
    MAX_BATCH_SIZE,
    MISSING_FIELD,
    REJECTED,
    UNIQUE_RANGE_FIELDS,
)
from rxtide.operators.scoring import Predictor
from rxtide.schema import REQUEST_NUMERIC_FIELDS
from rxtide.sources.payloads import ERROR_KINDS

RECORD_KEY = ("payload_id", "record_index")
CALL_COUNTS = ("total_records", "succeeded", "failed")
CALL_STATISTICS = (
    "success_pct",
    "min_prediction",
    "max_prediction",
    "mean_prediction",
    "median_prediction",
)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Validate range records and sanitize point records from ``parse_request_records``.

    Invalid records get an ``error_code``.
    """
    kind = F.col("kind")
    # Sanitizing leaves a valid range's strings unchanged but would clamp its numeric fields, so save the originals.
    validated_df = requests.validate_range_requests(
        requests.normalize_requests(records_df)
    ).withColumn("given", F.struct(*REQUEST_NUMERIC_FIELDS))
    numeric_exprs = {
        name: F.when(kind == "range", F.col("given")[name]).otherwise(F.col(name))
        for name in REQUEST_NUMERIC_FIELDS
    }
    error_code = F.when(kind.isin(*ERROR_KINDS), kind).when(
        kind == "range", F.col("error_code")
    )
    error_code = error_code.when(F.col("status") == REJECTED, MISSING_FIELD)
    return (
        requests.sanitize_point_requests(validated_df)
        .withColumns({**numeric_exprs, "error_code": error_code})
        .drop("given")
    )


def predict_daily_demand(validated_df: DataFrame, model: Predictor | None) -> DataFrame:
    """Return one row per valid record and ``forecast_date``, with history features, prediction and ``answered_by``.

    History columns are null if the model does not derive them from the sales data.
    """
    valid_df = validated_df.filter(F.col("error_code").isNull())
    kind = F.col("kind")
    points_df = scoring.score_points(valid_df.filter(kind == "point"), model)
    range_days_df = scoring.score_request_days(valid_df.filter(kind == "range"), model)
    history_exprs = {
        name: F.col(name) if name in range_days_df.columns else F.lit(None)
        for name in SERIES_HISTORY
    }
    history_columns = [
        history_exprs[name].cast(data_type).alias(name)
        for name, data_type in SERIES_HISTORY.items()
    ]
    columns = [
        *RECORD_KEY,
        "forecast_date",
        kind,
        *history_columns,
        "raw_score",
        "predicted_demand",
        "answered_by",
    ]
    points_df = points_df.withColumnRenamed("target_date", "forecast_date").select(
        *columns
    )
    return points_df.union(
        range_days_df.withColumnRenamed("final_prediction", "predicted_demand").select(
            *columns
        )
    )


def with_predicted_demand(
    validated_df: DataFrame, model: Predictor | None
) -> DataFrame:
    """Add ``predicted_demand`` to each valid record, summed over all days for range requests.

    Rule-based scoring is row-level. With a model, daily predictions are aggregated and joined back, so
    ``validated_df`` should be materialized first.
    """
    if model is not None:
        agg_exprs = {
            "predicted_demand": F.sum("predicted_demand"),
            "answered_by": F.max("answered_by"),
        }
        totals_df = (
            predict_daily_demand(validated_df, model)
            .groupBy(*RECORD_KEY)
            .agg(*alias_columns(agg_exprs))
        )
        return validated_df.join(totals_df, list(RECORD_KEY), "left")
    is_valid = F.col("error_code").isNull()
    is_range = F.col("kind") == "range"
    demand = F.when(is_range, F.col("total_demand")).otherwise(
        F.col("predicted_demand")
    )
    prediction_exprs = {
        "predicted_demand": F.when(is_valid, demand),
        "answered_by": F.when(is_valid, scoring.BY_RULE),
    }
    return scoring.score_points(scoring.with_summaries(validated_df)).select(
        *validated_df.columns, *alias_columns(prediction_exprs)
    )


def score_batch_records(validated_df: DataFrame, model: Predictor | None) -> DataFrame:
    """Return each record's ``prediction`` or failure ``reason``. A record fails if its kind differs from its call's."""
    kind_error = F.when(F.col("kind") != F.col("call_kind"), "wrong_kind")
    scored_df = with_predicted_demand(
        validated_df.withColumn("error_code", F.coalesce("error_code", kind_error)),
        model,
    )
    result_exprs = {
        "reason": F.col("error_code"),
        "prediction": F.col("predicted_demand"),
    }
    unique_key_columns = map(requests.sent, UNIQUE_RANGE_FIELDS)
    return scored_df.select(
        *RECORD_KEY,
        "call_kind",
        "kind",
        *unique_key_columns,
        *alias_columns(result_exprs),
        "answered_by"
    )


def summarize_calls(records_df: DataFrame) -> DataFrame:
    """Return each call's verdict, first invalid record, success rate and prediction statistics.

    ``records_df`` is the materialized output of ``score_batch_records``.
    """
    df = records_df.drop("kind").withColumnsRenamed(
        {"payload_id": "batch_id", "call_kind": "kind"}
    )
    kind = F.col("kind")
    has_records = F.col("record_index") >= 0
    has_error = F.col("reason").isNotNull()
    range_verdicts_df = requests.batch_verdicts(
        df.filter(kind == "range"),
        has_error,
        MAX_BATCH_SIZE["range"],
        UNIQUE_RANGE_FIELDS,
    )
    point_verdicts_df = requests.batch_verdicts(
        df.filter(kind == "point"), has_error, MAX_BATCH_SIZE["point"]
    )
    stats_df = scoring.summarize_batches(
        df.filter(has_records).withColumn("confidence", F.lit(None).cast("double"))
    )
    invalid_calls_df = df.filter(~has_records).select(
        "batch_id",
        first_match({"empty": kind == "empty"}, "bad_payload").alias("verdict"),
    )
    calls_df = stats_df.join(
        range_verdicts_df.union(point_verdicts_df), "batch_id"
    ).unionByName(invalid_calls_df, allowMissingColumns=True)
    count_exprs = {name: fill_null(name, 0) for name in CALL_COUNTS}
    return calls_df.select(
        F.col("batch_id").alias("payload_id"),
        kind,
        "verdict",
        "first_offender",
        *alias_columns(count_exprs),
        *CALL_STATISTICS
    )
