"""Structured Streaming jobs that process a table incrementally.

Each job processes the available files and returns its result table. Rerun it with the same ``out_dir`` to process new
files, or pass a trigger ``interval`` such as "30 seconds" to keep it running.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.models.releases import DAILY_PREDICTION_TYPES, ReleaseServer
from rxtide.models.serving import LiveSales, newest_model
from rxtide.models.store import ModelStore
from rxtide.operators.best_sellers import daily_totals
from rxtide.operators.restock import history_policy_columns, aggregate_stock_positions
from rxtide.schema import ROW_ID, SERIES
from rxtide.sources.exports import LINE_KEY_TYPES
from rxtide.sources.payloads import get_json_session
from rxtide.sources.tables import read_or_empty
from rxtide.streaming.jobs import (
    ANSWER_TYPES,
    start_scoring_stream,
    start_serving_stream,
    start_upsert_stream,
)
from rxtide.streaming.tables import SalesStreamSource, read_table_stream
from rxtide.workspace import join_path, output_folder


def score_stream(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    model_store: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Validate and score a stream of raw JSON requests, appending each record's result to ``answers`` only once.

    Uses the latest usable model in ``model_store``, falling back to rule-based scoring. Each micro-batch resolves the
    model and any history it needs from the current state of the store and the sales table.
    """
    spark = get_json_session(spark)
    model_provider = None
    if model_store is not None:
        model_provider = partial(
            newest_model,
            ModelStore(spark, model_store),
            model_name,
            LiveSales(spark, source),
        )
    payloads = read_table_stream(spark, source, "request_payloads", files_per_batch)
    sink_path = join_path(output_folder(spark, out_dir), "answers")
    start_scoring_stream(
        payloads, sink_path, model_provider, interval
    ).awaitTermination()
    return read_or_empty(spark, sink_path, ANSWER_TYPES)


def serve_with_reload(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    sales: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Predict daily demand for streamed JSON payloads, using the model release active when each was received.

    Reads payloads from ``source`` and history from ``sales``, which defaults to ``source``. ``model_store`` defaults to
    ``models`` in ``out_dir``. New releases and sales take effect in the next micro-batch without a restart. Falls back
    to rule-based scoring before the first release or when a release fails to load. Appends to ``answers`` (tagged with
    the release or rule used), ``rejected_records`` and ``failed_releases``. Predictions are immutable once written.
    """
    spark = get_json_session(spark)
    output_dir = output_folder(spark, out_dir)
    store = ModelStore(spark, model_store or join_path(output_dir, "models"))
    sink_path = join_path(output_dir, "answers")
    server = ReleaseServer(
        store,
        LiveSales(spark, sales or source),
        join_path(output_dir, "failed_releases"),
    )
    payloads = read_table_stream(spark, source, "request_payloads", files_per_batch)
    start_serving_stream(
        payloads, sink_path, join_path(output_dir, "rejected_records"), server, interval
    ).awaitTermination()
    return read_or_empty(spark, sink_path, DAILY_PREDICTION_TYPES)


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert total units per drug and day into ``daily_sales``. Late records always count towards their sale date."""
    stream_source = SalesStreamSource(
        spark, source, join_path(output_folder(spark, out_dir), "daily_sales")
    )
    totals = daily_totals(stream_source.read(files_per_batch), "drug_id")
    query, table = start_upsert_stream(
        totals,
        stream_source.sink,
        ["drug_id", "sale_date"],
        interval,
        stream_source.check,
    )
    query.awaitTermination()
    return table.read()


def stream_restock_plan(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each series' stock, demand rate and priority into ``restock_plan``, matching ``restock_history``.

    Late-arriving sales contribute to the demand rate but never overwrite newer stock. A null ``row_id`` fails the
    stream, because the ID is needed to determine the latest stock within a day. Sales ingested from the outlets' files
    are ordered by file and line, regardless of ingestion order.
    """
    row_id = F.coalesce(ROW_ID, F.raise_error(f"Every streamed sale needs a {ROW_ID}."))
    stream_source = SalesStreamSource(
        spark, source, join_path(output_folder(spark, out_dir), "restock_plan")
    )
    sales = stream_source.read(files_per_batch)
    stock_positions = aggregate_stock_positions(
        sales, position=F.struct("sale_date", *LINE_KEY_TYPES, row_id.alias(ROW_ID))
    )
    columns = (
        "row_count",
        "avg_daily_units",
        "last_sale_date",
        "current_stock",
        "restock_needed",
        "priority",
    )
    plan = stock_positions.withColumns(history_policy_columns()).select(
        *SERIES, *columns
    )
    query, table = start_upsert_stream(
        plan, stream_source.sink, SERIES, interval, stream_source.check
    )
    query.awaitTermination()
    return table.read()
