"""Row load order, which breaks ties when several rows report stock for the same day.

Rows are ordered by file, then line. That key takes 128 bits, but a ``row_id`` has only 64. Small values are bit-packed
into the id; otherwise, ids are assigned incrementally across runs. In that case, out-of-order rows get ids from
``LATE_ID_START`` upward, which signals readers to reassign the ids of the whole table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import SHIFT, with_sequence_number, running_totals
from rxtide.schema import LINE_KEY, ROW_ID
from rxtide.workspace import stage

LINE_BITS = 32
MAX_PACKED_FILES = 1 << 62 - LINE_BITS
LATE_ID_START = 3 << 61
# Above this total span of line numbers, rows are ranked instead to avoid exhausting the id space.
MAX_SPAN = 1 << 48
SPLIT_KEY = ("_file_path", "_split")


def with_file_row_number(scan_df: DataFrame, place: str, path_col: str) -> DataFrame:
    """Add the 1-based row number within each file (``place``) and the file path (``path_col``) to a file scan."""
    rows, splits = _stage_splits(scan_df)
    rows_before = F.sum("size").over(
        Window.partitionBy("_file_path").orderBy("_split")
    ) - F.col("size")
    decoded_path = F.url_decode(F.replace("_file_path", F.lit("+"), F.lit("%2B")))
    return _apply_split_offsets(
        rows, splits, rows_before, place, **{path_col: decoded_path}
    )


def with_table_row_number(scan_df: DataFrame, place: str) -> DataFrame:
    """Prepend a 1-based row number column ``place`` to a file scan, ordering the files by name."""
    rows, splits = _stage_splits(scan_df)
    split_totals = running_totals(
        splits.withColumn("order", F.struct(*SPLIT_KEY)), [], "order", "size"
    )
    source_columns = [f"`{name}`" for name in scan_df.columns]
    return _apply_split_offsets(
        rows, split_totals, F.col("weight_before"), place
    ).select(place, *source_columns)


def can_pack_ids(rows: DataFrame) -> bool:
    """Return whether every row's file id and line number fit in a ``packed_id``."""
    file_id, line_no = map(F.col, LINE_KEY)
    overflows = (
        (file_id < -MAX_PACKED_FILES)
        | (file_id >= MAX_PACKED_FILES)
        | (line_no < 0)
        | (line_no >= 1 << LINE_BITS)
    )
    return rows.filter(overflows).isEmpty()


def packed_id() -> Column:
    """Bit-pack the file id and line number into an id that does not depend on when the file is loaded."""
    return F.shiftleft("file_id", LINE_BITS) + F.col("line_no")


def assign_row_ids(rows: DataFrame) -> DataFrame:
    """Assign stored rows a positive ``row_id`` that increases with file id and line number, however large they are.

    Each file's line numbers are offset by the cumulative span of earlier files, so only one row per file is sorted.
    """
    line_no = F.col("line_no").cast("decimal(20, 0)")
    range_aggs = {"first": F.min(line_no), "span": F.max(line_no) - F.min(line_no) + 1}
    files = running_totals(
        rows.groupBy("file_id").agg(*alias_columns(range_aggs)), [], "file_id", "span"
    )
    if not files.filter(F.col("group_weight") > MAX_SPAN).isEmpty():
        return with_sequence_number(rows.drop(ROW_ID), LINE_KEY, ROW_ID)
    offsets = Lookup.of(
        files.select(
            "file_id", (F.col("weight_before") - F.col("first") + 1).alias(SHIFT)
        ),
        ["file_id"],
    )
    return (
        offsets.attach(rows)
        .withColumn(ROW_ID, (line_no + F.col(SHIFT)).cast("bigint"))
        .drop(SHIFT)
    )


def assign_incremental_row_ids(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Assign new rows ids above all existing ones, using late ids if any new row sorts before an existing row."""
    max_id, last_line_key = existing_df.agg(
        F.max(ROW_ID), F.max(F.struct(*LINE_KEY))
    ).first()
    (first_line_key,) = new_df.agg(F.min(F.struct(*LINE_KEY))).first()
    is_late = (
        None not in (first_line_key, last_line_key) and first_line_key < last_line_key
    )
    return assign_row_ids(new_df).withColumn(
        ROW_ID, F.col(ROW_ID) + max(max_id or 0, LATE_ID_START * is_late)
    )


def restore_load_order(sales: DataFrame) -> DataFrame:
    """Reassign ``row_id`` in file and line order. Tables without those columns or without late ids are unchanged."""
    dtypes = dict(sales.dtypes)
    has_line_key = all(dtypes.get(name) == "bigint" for name in (ROW_ID, *LINE_KEY))
    if not has_line_key or sales.filter(F.col(ROW_ID) >= LATE_ID_START).isEmpty():
        return sales
    return assign_row_ids(sales).select(*[f"`{name}`" for name in sales.columns])


def _stage_splits(scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows, unsorted, and the ``size`` and ``last`` serial number of each input split."""
    split_columns = dict(
        zip(
            SPLIT_KEY,
            [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")],
        )
    )
    rows = stage(
        scan_df.withColumns(
            {**split_columns, "_serial": F.monotonically_increasing_id()}
        )
    )
    return rows, rows.groupBy(*SPLIT_KEY).agg(
        F.max("_serial").alias("last"), F.count("*").alias("size")
    )


def _apply_split_offsets(
    rows: DataFrame, splits: DataFrame, before: Column, place: str, **extras: Column
) -> DataFrame:
    """Number the rows of each split, offset by ``before``, the row count of the preceding splits."""
    offset = (before + F.col("size") - F.col("last")).alias(SHIFT)
    joined_df = Lookup.of(
        splits.select(*SPLIT_KEY, offset, *alias_columns(extras)), SPLIT_KEY
    ).attach(rows)
    return joined_df.withColumn(place, F.col("_serial") + F.col(SHIFT)).drop(
        *SPLIT_KEY, "_serial", SHIFT
    )
