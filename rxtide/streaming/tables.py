"""Table-backed streaming sources and sinks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rxtide.schema import TABLE_TYPES, to_ddl
from rxtide.sources import files
from rxtide.sources.exports import LINE_KEY_TYPES
from rxtide.sources.reports import find_report, write_report
from rxtide.sources.tables import (
    filter_active_rows,
    read_if_exists,
    table_path,
    read_tombstones,
)
from rxtide.workspace import join_path

VERSION = "version"
SNAPSHOT_INTERVAL = 50


def read_table_stream(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_batch: int | None = None,
    **extra_types: str,
) -> DataFrame:
    """Stream the existing and future Parquet files of an input table with its declared schema.

    Columns missing from a file are null, including those added by ``extra_types``.
    """
    parent_dir, _, name = table_path(source, table).rpartition("/")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table] | extra_types))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, so use a glob pattern to also match single-file tables.
    return reader.parquet(f"{parent_dir or '.'}/{{{name}}}")


class SoftDeletedSalesError(RuntimeError):
    """Raised when sales that a stream may already have aggregated have been soft-deleted."""


@dataclass(frozen=True)
class SalesStreamSource:
    """Streams the sales in ``source`` to the query that writes the table ``sink``.

    Files soft-deleted before the stream first started are excluded. A running total cannot retract a sale, so a later
    soft delete stops the stream before it aggregates the replacement rows.
    """

    spark: SparkSession
    source: str
    sink: str

    def read(self, files_per_batch: int | None = None) -> DataFrame:
        if not files.exists(self.spark, self._note):
            files.write_text_atomic(
                self.spark, self._note, str(self._count_withdrawn())
            )
        self.check()
        sales = read_table_stream(
            self.spark, self.source, "pharmacy_sales", files_per_batch, **LINE_KEY_TYPES
        )
        return filter_active_rows(sales, self._table)

    def check(self) -> None:
        if self._count_withdrawn() != int(files.read_text_file(self.spark, self._note)):
            raise SoftDeletedSalesError(
                f"Files were withdrawn from {self._table}. Start anew with another out_dir."
            )

    @property
    def _table(self) -> str:
        return table_path(self.source, "pharmacy_sales")

    @property
    def _note(self) -> str:
        return f"{join_path(self.sink)}_withdrawn"

    def _count_withdrawn(self) -> int:
        tombstones = read_tombstones(self.spark, self._table)
        return 0 if tombstones is None else tombstones.count()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table for streaming upserts, with one current row per key.

    Each micro-batch appends only the rows it changed, versioned by batch id, and readers take the latest row per key.
    Replaying a batch after a failure is idempotent because it writes the same rows again. Periodic snapshots keep the
    read cost from growing with the stream's history: only the changes since the last snapshot are listed.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        writer = (
            updates_df.withColumn(VERSION, F.lit(version))
            .write.mode("append")
            .partitionBy(VERSION)
        )
        writer.parquet(self._changes_beside(version))
        if (version + 1) % self.snapshot_every == 0:
            snapshot = self.read().withColumn(VERSION, F.lit(version).cast("bigint"))
            write_report(self.spark, self.path, {"snapshot": snapshot}, "parquet")

    def read(self) -> DataFrame:
        versioned_schema = StructType([*self.schema, StructField(VERSION, LongType())])
        snapshot = find_report(self.spark, self.path, "snapshot")
        version_row = None if snapshot is None else snapshot.select(VERSION).first()
        changes_dir = (
            join_path(self.path, "changes")
            if version_row is None
            else self._changes_beside(version_row[VERSION] + 1)
        )
        dfs = [
            df
            for df in (
                snapshot,
                read_if_exists(self.spark, changes_dir, versioned_schema),
            )
            if df is not None
        ]
        if not dfs:
            return self.spark.createDataFrame([], self.schema)
        combined_df = reduce(
            DataFrame.union, (df.select(*versioned_schema.names) for df in dfs)
        )
        latest_row = F.max_by(F.struct(*self.schema.names), VERSION)
        return (
            combined_df.groupBy(*self.keys)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )

    def _changes_beside(self, version: int) -> str:
        """Return the changelog directory for the snapshot interval that contains ``version``."""
        return join_path(self.path, "changes", f"era={version // self.snapshot_every}")
