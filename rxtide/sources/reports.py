"""Versioned report directories in which a rerun atomically replaces the previous report.

Each run writes its tables to ``<out_dir>/runs/<run>/<table>`` and, once all are complete, adds them to the manifest in
``<out_dir>/published``. Readers use the latest manifest entry, so they never see a partial report. A failed run leaves
the previous report in place, and no file is ever deleted.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.schema import to_ddl
from rxtide.session import run_concurrently
from rxtide.sources.tables import read_if_exists
from rxtide.workspace import join_path, materialize, output_folder, create_literal_df

log = logging.getLogger(__name__)

Table = DataFrame | Callable[[], DataFrame]

LISTING_TYPES = {
    "name": "string",
    "run": "string",
    "format": "string",
    "schema": "string",
}
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIMESTAMP_OPTIONS,
}
WRITE_OPTIONS = {
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS},
}
# A nullValue that never occurs in the data keeps quoted empty strings distinct from unquoted nulls.
READ_OPTIONS = {
    "csv": {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"},
    "json": TIMESTAMP_OPTIONS,
}


class Report:
    """The output tables of one run. As a context manager, it publishes them if the block exits without an error."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_folder(spark, out_dir)
        self.run = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self._written: dict[str, tuple[str, str]] = {}

    def __enter__(self) -> "Report":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            manifest = [
                (name, self.run, *metadata) for name, metadata in self._written.items()
            ]
            create_literal_df(self.spark, manifest, LISTING_TYPES).write.mode(
                "append"
            ).parquet(_listing_path(self.folder))
            log.info(
                "Published %s in %s",
                ", ".join(sorted(self._written)),
                _table_path(self.folder, self.run),
            )

    def write(self, tables: Mapping[str, Table], file_format: str = "csv") -> None:
        """Write tables concurrently. Tables passed as callables are also built concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self._write, name, table, file_format)
                for name, table in tables.items()
            ],
        )

    def write_result(
        self, name: str, result: Table, beside: Mapping[str, Table] | None = None
    ) -> DataFrame:
        """Write a job's main result and the ``beside`` tables as CSV, and return the materialized result."""

        def write_main() -> DataFrame:
            result_df = materialize(_resolve_table(result))
            self.write({name: result_df})
            return result_df

        return run_concurrently(
            self.spark, [write_main, partial(self.write, beside or {})]
        )[0]

    def read(self, name: str) -> DataFrame:
        """Read back a table that this run has written."""
        return _load(
            self.spark, _table_path(self.folder, self.run, name), *self._written[name]
        )

    def _write(self, name: str, table: Table, file_format: str) -> None:
        df = _resolve_table(table)
        if file_format == "csv":
            nested_columns = [
                column
                for column, dtype in df.dtypes
                if dtype.startswith(("array", "map", "struct"))
            ]
            df = df.withColumns(
                {column: F.to_json(column) for column in nested_columns}
            )
        writer = df.write.format(file_format).options(
            **WRITE_OPTIONS.get(file_format, {})
        )
        writer.save(_table_path(self.folder, self.run, name))
        self._written[name] = (file_format, to_ddl(dict(df.dtypes)))


def write_report(
    spark: SparkSession,
    out_dir: str | None,
    tables: Mapping[str, Table],
    file_format: str = "csv",
) -> None:
    """Write and publish tables as CSV with a header, or in any other format that Spark supports."""
    with Report(spark, out_dir) as report:
        report.write(tables, file_format)


def find_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Return the latest version of a report table, or None if none has been published."""
    manifest = read_if_exists(spark, _listing_path(out_dir), to_ddl(LISTING_TYPES))
    latest = (
        None
        if manifest is None
        else manifest.filter(F.col("name") == name).orderBy(F.desc("run")).first()
    )
    if latest is None:
        return None
    return _load(
        spark,
        _table_path(out_dir, latest["run"], name),
        latest["format"],
        latest["schema"],
    )


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest published version of a report table, using the schema it was written with."""
    table = find_report(spark, out_dir, name)
    if table is None:
        raise FileNotFoundError(f"No table {name} has been published in {out_dir}.")
    return table


def _resolve_table(table: Table) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


def _listing_path(out_dir: str) -> str:
    return join_path(out_dir, "published")


def _table_path(out_dir: str, *parts: str) -> str:
    return join_path(out_dir, "runs", *parts)


def _load(spark: SparkSession, path: str, file_format: str, schema: str) -> DataFrame:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS.get(file_format, {}))
        .load(path)
    )
