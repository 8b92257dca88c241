"""Start streaming queries. Each stores its checkpoint and state in its output directory and resumes from there."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxtide.models.releases import DAILY_KEY, ReleaseServer
from rxtide.operators.calls import RECORD_KEY, validate_records, with_predicted_demand
from rxtide.operators.scoring import Predictor
from rxtide.session import run_concurrently
from rxtide.sources.payloads import deduplicate_payloads, parse_request_records
from rxtide.sources.tables import append_new
from rxtide.streaming.index import IdIndex
from rxtide.streaming.tables import KeyedTable
from rxtide.workspace import join_path, materialize

REJECTED_TYPES = {
    "payload_id": "bigint",
    "record_index": "int",
    "kind": "string",
    "error_code": "string",
}
ANSWER_TYPES = {**REJECTED_TYPES, "predicted_demand": "bigint"}


def start_scoring_stream(
    payloads: DataFrame,
    path: str,
    get_model: Callable[[DataFrame], Predictor | None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every record of a payload stream and append it exactly once to the Parquet table at ``path``.

    ``get_model`` is called with each batch's records to select the model. If omitted, the demand rule is used.
    """

    def write_batch(validated_df: DataFrame, batch_dir: str) -> None:
        if get_model is not None:
            validated_df = materialize(validated_df)
        predictions = with_predicted_demand(
            validated_df, get_model and get_model(validated_df)
        )
        append_new(
            predictions.select(*ANSWER_TYPES), join_path(path, batch_dir), RECORD_KEY
        )

    return _start_deduplicated_stream(payloads, path, write_batch, interval)


def start_serving_stream(
    payloads: DataFrame,
    path: str,
    rejected_path: str,
    server: ReleaseServer,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the daily predictions or the rejection reason for every record of a payload stream, exactly once."""

    def write_batch(validated_df: DataFrame, batch_dir: str) -> None:
        validated_df = materialize(validated_df)
        rejected_df = validated_df.filter(F.col("error_code").isNotNull()).select(
            *REJECTED_TYPES
        )
        append_new(rejected_df, join_path(rejected_path, batch_dir), RECORD_KEY)
        append_new(server.answer(validated_df), join_path(path, batch_dir), DAILY_KEY)

    return _start_deduplicated_stream(payloads, path, write_batch, interval)


def start_upsert_stream(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    interval: str | None = None,
    pre_batch_check: Callable[[], None] | None = None,
) -> tuple[StreamingQuery, KeyedTable]:
    """Upsert a streaming aggregate into a keyed table, writing only the rows that each batch changes.

    ``pre_batch_check`` runs before each batch and can stop the stream by raising.
    """
    table = KeyedTable(rows.sparkSession, path, keys, rows.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if pre_batch_check is not None:
            pre_batch_check()
        table.upsert(updates_df, batch_id)

    return (
        _start_query(
            rows.writeStream.outputMode("update").foreachBatch(upsert_batch),
            path,
            interval,
        ),
        table,
    )


def _start_deduplicated_stream(
    payloads: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with the validated records of each batch's new payloads and the batch's directory name.

    A payload may be redelivered at any time, so an index of all earlier ids is stored next to the table. A batch
    replayed after a failure gets the same payloads and directory, so ``write_batch`` must be idempotent.
    """
    spark = payloads.sparkSession
    index = IdIndex(spark, f"{join_path(path)}_index", "payload_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def process_new_payloads() -> None:
            new_payloads = deduplicate_payloads(index.unseen(batch_df, batch_id))
            write_batch(
                validate_records(parse_request_records(new_payloads)),
                f"batch={batch_id}",
            )

        run_concurrently(
            spark, [process_new_payloads, lambda: index.add(batch_df, batch_id)]
        )

    return _start_query(
        payloads.writeStream.foreachBatch(process_batch), path, interval
    )


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Trigger every ``interval``, such as "30 seconds". Without an interval, process the available files and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{join_path(path)}_progress").start()
