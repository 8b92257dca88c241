"""Jobs that score prediction requests, falling back to rule-based scoring when no usable saved model exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.models import datasets
from rxtide.models.linear import fit_linear
from rxtide.models.serving import (
    RequestModel,
    load_or_train_main_model,
    load_serving_model,
)
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.operators import calls, documents, requests, scoring
from rxtide.operators.scoring import SUMMARY_COLUMNS
from rxtide.operators.skew import ensure_min_parallelism
from rxtide.session import run_concurrently
from rxtide.sources.payloads import read_payloads, parse_request_records
from rxtide.sources.reports import Report, write_report
from rxtide.sources.requests import (
    read_point_requests,
    read_range_requests,
    read_requests,
)
from rxtide.sources.tables import append_new, read_sales
from rxtide.workspace import join_path, materialize, output_folder, stage

REQUEST_KEY = ["request_id"]


def score_point_requests(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Sanitize point requests and apply rule-based scoring.

    Appends each request to ``point_answers`` only once. Rejected requests are stored with their rejection reason.
    """
    predictions = scoring.score_points(read_point_requests(spark, source))
    predictions = predictions.select(
        "request_id", "batch_id", "record_index", "status", "predicted_demand", "reason"
    )
    return append_new(
        predictions,
        join_path(output_folder(spark, out_dir), "point_answers"),
        REQUEST_KEY,
    ).drop("reason")


def score_with_saved_model(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score point requests with a model loaded from ``model_store``.

    If no store is given, first creates one in ``models`` with two models trained on the sales: a linear model on the
    seven request features, and a baseline that predicts the mean.
    """
    model_store = model_store or _fit_and_save_request_models(spark, source, out_dir)
    model = load_serving_model(spark, source, model_store, model_name)
    predictions = scoring.score_points(read_point_requests(spark, source), model)
    name_col = F.lit(scoring.get_model_name(model))
    return predictions.select(
        "request_id",
        "status",
        name_col.alias("model_name"),
        "raw_score",
        "predicted_demand",
    )


def score_with_history(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score point requests with the main model, using each series' sales history before the target date.

    The model is loaded from ``model_store``, or trained and saved to ``models``. It depends on history, so requests
    without any fall back to a model trained on the seven request features. ``has_history`` indicates which was used.
    """
    main_model, fallback_model = run_concurrently(
        spark,
        [
            lambda: load_or_train_main_model(
                spark, source, output_folder(spark, out_dir), model_store, model_name
            ),
            lambda: Experiment.prepare(
                datasets.build_core_dataset(read_sales(spark, source)), datasets.CORE
            ).fit(fit_linear),
        ],
    )
    columns = ("request_id", "status", "has_history", "raw_score", "predicted_demand")
    scored_df = scoring.score_points(
        read_point_requests(spark, source).withColumn("has_history", F.lit(False)),
        main_model,
    )
    fallback_df = scoring.score_points(
        scored_df.filter(~F.col("has_history")),
        RequestModel("core_linear", fallback_model),
    )
    return (
        scored_df.filter("has_history")
        .select(*columns)
        .union(fallback_df.select(*columns))
    )


def score_legacy_requests(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    variant: str = "full",
    model_store: str | None = None,
) -> DataFrame:
    """Score point requests with the legacy 35-feature linear model, which uses stock as a proxy for sales history.

    Loads ``legacy_<variant>`` from ``model_store``. If no store is given, the model is first trained on the sales with
    the same proxy features and saved to ``models``. Requests missing a pharmacy, province, drug or date are rejected
    with a list of the missing fields.
    """
    model_name = f"legacy_{variant}"
    if model_store is None:
        dataset = datasets.build_stock_proxy_dataset(read_sales(spark, source), variant)
        trial = Experiment.prepare(dataset, datasets.STOCK_PROXIES[variant]).trial(
            fit_linear, in_sample=True
        )
        model_store = join_path(output_folder(spark, out_dir), "models")
        ModelStore(spark, model_store).save_trial(model_name, trial)
    validated_df = requests.check_required(
        read_requests(spark, source, "point"), "point"
    )
    status = F.when(F.col("error_code").isNull(), requests.OK).otherwise(
        requests.REJECTED
    )
    model = load_serving_model(spark, source, model_store, model_name)
    return scoring.score_points(
        validated_df.withColumn("status", status), model
    ).select(
        "request_id",
        "batch_id",
        "record_index",
        "status",
        "missing_fields",
        "raw_score",
        "predicted_demand",
    )


def serve_main_model(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    sales: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Predict daily demand for raw JSON payloads using the saved main model and each series' sales history.

    Reads payloads from ``source`` and history from ``sales``, which defaults to ``source``. Supports any model saved to
    ``model_store`` by ``train_demand_models``. If no store is given, trains the linear model and saves it to
    ``models``. Records the model cannot score fall back to rule-based scoring. Writes ``answers``, which includes the
    source of each prediction, and ``rejected_records``.
    """
    with Report(spark, out_dir) as report:
        validated_df, model = _load_calls_and_model(
            spark, source, sales, report.folder, model_store, model_name
        )
        rejected_df = validated_df.filter(F.col("error_code").isNotNull()).select(
            *calls.RECORD_KEY, "kind", "error_code"
        )
        report.write(
            {
                "answers": lambda: calls.predict_daily_demand(validated_df, model),
                "rejected_records": rejected_df,
            },
            "parquet",
        )
        return report.read("answers").drop("answered_by")


def score_batch_calls(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    sales: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return a batch validation result and prediction summary for every payload, including empty and malformed ones.

    Takes the same options as ``serve_main_model``. Valid records are scored even if their batch is rejected.
    Writes each record's prediction or failure reason to ``records``.
    """
    with Report(spark, out_dir) as report:
        validated_df, model = _load_calls_and_model(
            spark, source, sales, report.folder, model_store, model_name
        )
        report.write(
            {"records": calls.score_batch_records(validated_df, model)}, "parquet"
        )
        return calls.summarize_calls(report.read("records"))


def forecast_requests(
    spark: SparkSession,
    source: str,
    model_store: str | None = None,
    model_name: str | None = None,
    adjust: bool = True,
) -> DataFrame:
    """Expand each valid range request into daily forecasts, seasonally adjusted by default."""
    model = load_serving_model(spark, source, model_store, model_name)
    return scoring.daily_forecasts(read_range_requests(spark, source), model, adjust)


def answer_range_requests(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Return each range request's total demand, days of stock and restock tier, or its error code.

    Writes to ``daily_forecasts`` and ``range_answers`` are idempotent: reruns append only new requests.
    """
    output_dir = output_folder(spark, out_dir)
    validated_df = read_range_requests(spark, source)
    model = load_serving_model(spark, source, model_store, model_name)

    def write_forecasts() -> DataFrame:
        return append_new(
            scoring.daily_forecasts(validated_df, model),
            join_path(output_dir, "daily_forecasts"),
            REQUEST_KEY,
        )

    def write_summaries(model_forecasts: DataFrame | None = None) -> DataFrame:
        summaries = scoring.with_summaries(validated_df, model_forecasts).select(
            "request_id", "error_code", *SUMMARY_COLUMNS
        )
        return append_new(
            summaries, join_path(output_dir, "range_answers"), REQUEST_KEY
        )

    return (
        run_concurrently(spark, [write_summaries, write_forecasts])[0]
        if model is None
        else write_summaries(write_forecasts())
    )


def score_ranges_with_model(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the linear request model, then use it in ``answer_range_requests`` instead of the demand rule."""
    output_dir = output_folder(spark, out_dir)
    return answer_range_requests(
        spark,
        source,
        output_dir,
        model_store=_fit_and_save_request_models(spark, source, output_dir),
    )


def publish_result_documents(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Write one line of nested JSON per valid range request, with daily forecasts, a summary and recommendations."""
    validated_df = ensure_min_parallelism(
        read_range_requests(spark, source), *REQUEST_KEY
    )
    model = load_serving_model(spark, source, model_store, model_name)
    model_forecasts = (
        None
        if model is None
        else materialize(scoring.daily_forecasts(validated_df, model))
    )
    results = stage(
        documents.build_result_documents(
            validated_df, model_forecasts, scoring.get_model_name(model)
        )
    )
    write_report(spark, out_dir, {"documents": results.select("result_json")}, "text")
    return results


def batch_outcomes(
    spark: SparkSession,
    source: str,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score each request independently, then summarize the success rate and predictions per batch."""
    model = load_serving_model(spark, source, model_store, model_name)
    validated_df = read_range_requests(spark, source)
    range_results = scoring.with_summaries(
        validated_df, model and scoring.daily_forecasts(validated_df, model)
    ).select(
        F.lit("range").alias("kind"),
        "batch_id",
        F.col("total_demand").alias("prediction"),
        "confidence",
    )
    point_results = scoring.score_points(
        read_point_requests(spark, source), model
    ).select(
        F.lit("point").alias("kind"),
        "batch_id",
        F.col("predicted_demand").alias("prediction"),
    )
    return scoring.summarize_batches(
        range_results.unionByName(point_results, allowMissingColumns=True)
    )


def _load_calls_and_model(
    spark: SparkSession,
    source: str,
    sales_source: str | None,
    output_dir: str,
    model_store: str | None,
    model_name: str | None,
) -> tuple[DataFrame, RequestModel | None]:
    """Parse and validate the payloads once, while concurrently loading or training the model."""
    validated_df, model = run_concurrently(
        spark,
        [
            lambda: stage(
                calls.validate_records(
                    parse_request_records(read_payloads(spark, source))
                )
            ),
            lambda: load_or_train_main_model(
                spark, sales_source or source, output_dir, model_store, model_name
            ),
        ],
    )
    return validated_df, model


def _fit_and_save_request_models(
    spark: SparkSession, source: str, out_dir: str | None
) -> str:
    """Train the linear request model and the baseline on all sales, save both and return the model store path."""
    store = ModelStore(spark, join_path(output_folder(spark, out_dir), "models"))
    dataset = datasets.build_core_dataset(read_sales(spark, source))
    linear_trial, baseline_trial = run_concurrently(
        spark,
        [
            lambda: Experiment.prepare(dataset, datasets.CORE).trial(
                fit_linear, in_sample=True
            ),
            lambda: Experiment.prepare(dataset, datasets.NO_FEATURES).trial(
                fit_linear, in_sample=True
            ),
        ],
    )
    store.save_trial("pharmacy_linear", linear_trial)
    store.save_trial("baseline", baseline_trial)
    return store.root
