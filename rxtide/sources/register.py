"""Registry of the files delivered to an inbox and their checksums at load time.

A *delivery* is a version of a file with its own ``file_id``; appending lines does not start a new one. A checksum of
its lines is recorded before any of them is loaded. A file that no longer starts with those lines has been
*rewritten*, even if its totals are unchanged. Both registry tables are append-only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import with_row_number
from rxtide.schema import to_ddl
from rxtide.sources.tables import append_new, read_if_exists, read_or_empty
from rxtide.workspace import join_path

DELIVERY_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "first_run": "int",
    "replaces": "bigint",
}
CONTENT_TYPES = {"file_id": "bigint", "n_lines": "bigint", "checksum": "bigint"}


@dataclass(frozen=True)
class FileRegistry:
    """The file registry stored in ``folder``. New deliveries are tagged with the run number ``run``."""

    spark: SparkSession
    folder: str
    run: int

    def deliveries(self) -> DataFrame:
        """Return all deliveries with schema ``DELIVERY_TYPES``. ``replaces`` is the id of the superseded delivery."""
        return read_or_empty(self.spark, self._path("files"), DELIVERY_TYPES)

    def admit(self, listed_files: DataFrame) -> None:
        """Register a delivery for each ``file_name`` that is not yet in the registry."""
        new_files = listed_files.select("file_name").join(
            self.deliveries(), "file_name", "left_anti"
        )
        if not new_files.isEmpty():
            self._open(new_files.withColumn("replaces", F.lit(None).cast("bigint")))

    def renew(self, rewritten_files: DataFrame, replacing: bool) -> None:
        """Register a new delivery under each ``file_id``'s file name, superseding the old one if ``replacing``."""
        previous = self.deliveries().join(rewritten_files, "file_id", "left_semi")
        self._open(
            previous.select(
                "file_name",
                F.when(F.lit(replacing), F.col("file_id")).alias("replaces"),
            )
        )

    def identified(self, listed_files: DataFrame) -> DataFrame:
        """Join each ``file_name`` to the ``file_id`` and ``first_run`` of its latest delivery."""
        latest = (
            self.deliveries()
            .groupBy("file_name")
            .agg(F.max(F.struct("file_id", "first_run")).alias("latest"))
        )
        return listed_files.drop("file_id", "first_run").join(
            latest.select("file_name", "latest.*"), "file_name"
        )

    def replaced(self) -> DataFrame:
        """Return the ``file_id`` of every superseded delivery."""
        return self.deliveries().select(F.col("replaces").alias("file_id")).dropna()

    def record(self, lines: DataFrame) -> None:
        """Record each delivery's line count and checksum. ``lines`` must contain all its lines, numbered from 1."""
        checksums = lines.groupBy("file_id").agg(
            F.count("*").alias("n_lines"), _checksum()
        )
        append_new(checksums, self._path("contents"), ["file_id", "n_lines"])

    def rewritten(self, scanned_files: DataFrame, lines: DataFrame) -> Lookup | None:
        """Return the ``file_id`` of each scanned file whose leading ``lines`` no longer match the recorded checksum.

        Returns None if there is no such file. ``lines`` is evaluated only if a scanned file has a recorded checksum.
        """
        checksums = read_if_exists(
            self.spark, self._path("contents"), to_ddl(CONTENT_TYPES)
        )
        if checksums is None:
            return None
        longest_prefix = F.max(F.struct("n_lines", "checksum")).alias("longest")
        expected = (
            checksums.join(scanned_files, "file_id", "left_semi")
            .groupBy("file_id")
            .agg(longest_prefix)
        )
        expected = Lookup.of(expected.select("file_id", "longest.*"), ["file_id"])
        if not expected.size_bytes:
            return None
        actual = (
            expected.attach(lines)
            .filter(F.col("line_no") <= F.col("n_lines"))
            .groupBy("file_id")
            .agg(_checksum())
        )
        changed = expected.table.join(actual, ["file_id", "checksum"], "left_anti")
        changed = Lookup.of(changed.select("file_id"), ["file_id"])
        return changed if changed.size_bytes else None

    def _open(self, new_files: DataFrame) -> None:
        max_id = self.deliveries().agg(F.max("file_id")).first()[0] or 0
        delivery_columns = {
            "file_id": F.col("file_id") + max_id,
            "first_run": F.lit(self.run),
        }
        deliveries = with_row_number(new_files, ["file_name"], "file_id").withColumns(
            delivery_columns
        )
        deliveries.select(*DELIVERY_TYPES).write.mode("append").parquet(
            self._path("files")
        )

    def _path(self, table: str) -> str:
        return join_path(self.folder, table)


def _checksum() -> Column:
    """XOR the line hashes. Each includes the line number, so order matters and duplicate lines do not cancel out."""
    return F.bit_xor(F.xxhash64("line_no", "line_text")).alias("checksum")
