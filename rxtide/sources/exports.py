"""Parse and load the outlets' CSV sales exports, represented as a table with one row per line.

Each file has its own header in its lowest-numbered line, so columns are resolved by name per file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import (
    constant,
    first_match,
    alias_columns,
    evaluate_once,
    fill_null,
)
from rxtide.functions.text import parse_as, split_csv, null_if_missing
from rxtide.operators.cleaning import (
    MAX_NULL_FRACTION,
    UNNAMED_PREFIX,
    existing_columns,
)
from rxtide.operators.joins import Lookup
from rxtide.schema import (
    LABEL,
    LINE_KEY,
    REQUIRED_COLUMNS,
    ROW_ID,
    SALES_TYPES,
    SOURCE_NAMES,
    to_ddl,
)
from rxtide.session import run_concurrently
from rxtide.sources.order import (
    can_pack_ids,
    assign_incremental_row_ids,
    assign_row_ids,
    packed_id,
)
from rxtide.sources.tables import (
    append_new,
    filter_active_rows,
    read_if_exists,
    read_or_empty,
    table_path,
    soft_delete_files,
)
from rxtide.workspace import join_path, materialize, stage

OK = "ok"
REQUIRED_NAMES = [SOURCE_NAMES[name] for name in REQUIRED_COLUMNS]
LINE_KEY_TYPES = dict.fromkeys(LINE_KEY, "bigint")


@dataclass(frozen=True, eq=False)
class Exports:
    """A batch of export files: their raw ``lines`` and the results of ``parse_file_headers`` and ``data_lines``."""

    lines: DataFrame
    headers: DataFrame
    data: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Exports":
        headers = parse_file_headers(lines)
        return cls(lines, headers, data_lines(lines, headers))

    def without(self, file_ids: Lookup) -> "Exports":
        """Return a copy that excludes the given file IDs."""
        exclusions = Lookup.of(
            file_ids.table.withColumn("left_out", F.lit(True)), file_ids.keys
        )
        dfs = (self.lines, self.headers, self.data)
        return Exports(
            *(
                exclusions.attach(df).filter(F.isnull("left_out")).drop("left_out")
                for df in dfs
            )
        )

    def typed(self, *columns: str) -> DataFrame:
        """Return each data line with its ``status`` and, for valid lines, the parsed values of the given sales columns.

        Missing columns and unparsable values are null.
        """
        positions = F.col("places")
        fields = F.when(F.col("status") == OK, F.col("fields"))
        raw = {
            name: F.get("usable", positions[index])
            for index, name in enumerate(SALES_TYPES)
            if name in columns
        }
        parsed = {
            name: (
                null_if_missing(F.col(name))
                if SALES_TYPES[name] == "string"
                else parse_as(name, SALES_TYPES[name])
            )
            for name in columns
        }
        raw_df = self.data.withColumn("usable", fields).select(
            *LINE_KEY, "status", *alias_columns(raw)
        )
        return raw_df.select(*LINE_KEY, "status", *alias_columns(parsed))

    def append_to(self, folder: str) -> list[DataFrame]:
        """Append valid lines to the sales table in ``folder`` and the rest to ``rejected_lines``; return both.

        Previously loaded lines are left unchanged. The duplicate check skips file IDs below this batch's minimum.
        """
        file_filter = F.col("file_id") >= self.headers.agg(F.min("file_id")).scalar()
        rejected = self.data.filter(F.col("status") != OK)
        rejected = rejected.select(
            *LINE_KEY, *existing_columns(rejected, ["file_name"]), "status", "line_text"
        )
        sales_path, rejected_path = _table_paths(folder)
        return run_concurrently(
            self.lines.sparkSession,
            [
                lambda: self._append_sales(sales_path, file_filter),
                lambda: append_new(rejected, rejected_path, LINE_KEY, file_filter),
            ],
        )

    def _append_sales(self, path: str, file_filter: Column) -> DataFrame:
        """Append new sales rows, each with a stable ``row_id`` as described in ``rxtide.sources.order``."""
        sales = self.typed(*SALES_TYPES).filter(F.col("status") == OK).drop("status")
        existing = read_if_exists(
            sales.sparkSession, path, to_ddl({ROW_ID: "bigint", **LINE_KEY_TYPES})
        )
        if can_pack_ids(self.lines) and (existing is None or can_pack_ids(existing)):
            sales_with_ids = sales.withColumn(ROW_ID, packed_id())
        elif existing is None:
            sales_with_ids = assign_row_ids(stage(sales))
        else:
            sales_with_ids = assign_incremental_row_ids(
                stage(
                    sales.join(
                        existing.filter(file_filter), list(LINE_KEY), "left_anti"
                    )
                ),
                existing,
            )
        return append_new(
            sales_with_ids.select(ROW_ID, *sales.columns), path, LINE_KEY, file_filter
        )


def soft_delete_export_files(folder: str, file_ids: DataFrame) -> None:
    """Soft-delete the sales and rejected lines in ``folder`` for each given ``file_id``."""
    if not file_ids.isEmpty():
        soft_delete_files(file_ids, _table_paths(folder)[0])


def read_stored_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the sales and rejected lines tables in ``folder``, including soft-deleted rows."""
    schemas = (SALES_TYPES, {"status": "string"})
    return [
        read_or_empty(spark, path, LINE_KEY_TYPES | schema)
        for path, schema in zip(_table_paths(folder), schemas)
    ]


def read_loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all active data lines in ``folder``, with their ``status`` and, for valid lines, their parsed values."""
    sales, rejected = read_stored_tables(spark, folder)
    lines = sales.withColumn("status", F.lit(OK)).unionByName(
        rejected, allowMissingColumns=True
    )
    return filter_active_rows(
        lines.select(*LINE_KEY, "status", *SALES_TYPES), _table_paths(folder)[0]
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number and column ``names``. A malformed header yields an empty array."""
    names = fill_null(split_csv(F.min_by("line_text", "line_no")), F.array())
    return materialize(
        lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_line"), names.alias("names")
        )
    )


def missing_required_columns() -> Column:
    """Return the required columns missing from a header parsed by ``parse_file_headers``."""
    return F.array_except(constant(REQUIRED_NAMES, "array<string>"), "names")


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines with their ``fields``, ``status`` and column positions (``places``)."""
    positions = F.array(
        *[
            F.array_position("names", SOURCE_NAMES[name]).cast("int") - 1
            for name in SALES_TYPES
        ]
    )
    layouts = headers.select(
        "file_id",
        "header_line",
        F.array_size("names").alias("width"),
        _has_label().alias("has_label"),
        positions.alias("places"),
    )
    rejection_rules = {
        "no_label": ~F.col("has_label"),
        "malformed": F.col("fields").isNull()
        | (F.array_size("fields") > F.col("width")),
    }
    return (
        Lookup.of(layouts, ["file_id"])
        .attach(lines.filter(F.col("line_text") != ""))
        .filter(F.col("line_no") != F.col("header_line"))
        .withColumn("fields", evaluate_once(split_csv("line_text")))
        .withColumn("status", first_match(rejection_rules, OK))
    )


def audit_columns(lines: DataFrame) -> DataFrame:
    """Return the null count and drop flag for every present or required column of each file."""
    headers = parse_file_headers(lines)
    well_formed = data_lines(lines, headers).filter(
        F.array_size("fields") <= F.col("width")
    )
    # Prepend a non-null sentinel so position 0 gives the row count. The actual fields start at position 1.
    cells = well_formed.select(
        "file_id",
        F.posexplode(F.array_prepend("fields", "line")).alias("place", "field"),
    )
    non_null_counts = (
        cells.groupBy("file_id", "place")
        .agg(F.count(null_if_missing(F.col("field"))).alias("values"))
        .groupBy("file_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "values"))).alias(
                "filled"
            )
        )
    )
    name = F.col("column_name")
    row_count = fill_null(F.try_element_at("filled", F.lit(0)), 0)
    position = F.array_position("names", name).cast("int")
    null_count = row_count - fill_null(F.try_element_at("filled", position), 0)
    audit_exprs = {
        "is_present": position > 0,
        "is_required": name.isin(REQUIRED_NAMES),
        "data_rows": row_count,
        "null_count": F.when(position > 0, null_count),
        "is_dropped": (position > 0)
        & (
            name.startswith(UNNAMED_PREFIX)
            | (null_count > row_count * MAX_NULL_FRACTION)
        ),
        "file_status": first_match(
            {"no_label": ~_has_label(), "empty": row_count == 0}, OK
        ),
    }
    return (
        headers.join(non_null_counts, "file_id", "left")
        .withColumn(
            "column_name",
            F.explode(
                F.array_union("names", constant(REQUIRED_NAMES, "array<string>"))
            ),
        )
        .select("file_id", name, *alias_columns(audit_exprs))
    )


def _table_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "pharmacy_sales"), join_path(folder, "rejected_lines")


def _has_label() -> Column:
    return F.array_contains("names", SOURCE_NAMES[LABEL])
