"""Skew-resistant ranks, running totals and trailing windows that avoid processing a large group in a single task."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike
from rxtide.operators.skew import detect_hot_groups, is_single_partition
from rxtide.session import MAX_GROUP_ROWS, get_shuffle_partitions
from rxtide.workspace import materialize, create_literal_df

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

BLOCK_ROWS = 1024
SLICE = "_slice"
SHIFT = "_shift"
WHOLE = "_whole"
BLOCK = "_block"
POSITION = "_position"


def top_n(
    df: DataFrame, order_by: Sequence[ColumnLike], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark limits each group to ``n`` rows per task before the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    name: str,
    data_type: str = "bigint",
    scope: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based row number to a DataFrame of any size. ``order_by`` must not produce ties.

    Rows are range-partitioned into ``slices`` partitions (by default, based on data size) and sorted. Each partition is
    numbered locally, then offset by the row count of the preceding partitions. Range boundaries are sampled, so a
    checkpoint keeps the partitioning stable. If ``scope`` names a string column with a small, fixed set of values,
    each value is numbered separately. The offset table has one row per partition and scope value.
    """
    scope_cols = [scope] if scope else []
    sort_keys = [*scope_cols, *order_by]
    partitioned = (
        df.repartitionByRange(*sort_keys)
        if slices is None
        else df.repartitionByRange(slices, *sort_keys)
    )
    id_columns = {SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(id_columns)
    )
    if is_single_partition(indexed):
        row_number = F.row_number().over(
            Window.partitionBy(SLICE, *scope_cols).orderBy(name)
        )
        return indexed.coalesce(1).select(
            *df.columns, row_number.cast(data_type).alias(name)
        )

    offsets, rows_by_scope = [], Counter()
    for partition_id, *scope_values, min_id, row_count in sorted(
        indexed.groupBy(SLICE, *scope_cols).agg(F.min(name), F.count("*")).collect()
    ):
        offsets.append(
            (
                partition_id,
                *scope_values,
                rows_by_scope[tuple(scope_values)] + 1 - min_id,
            )
        )
        rows_by_scope[tuple(scope_values)] += row_count
    offsets_df = create_literal_df(
        df.sparkSession,
        offsets,
        {SLICE: "int", **dict.fromkeys(scope_cols, "string"), SHIFT: "bigint"},
    )
    return indexed.join(F.broadcast(offsets_df), [SLICE, *scope_cols]).select(
        *df.columns, (F.col(name) + F.col(SHIFT)).cast(data_type).alias(name)
    )


def with_sequence_number(
    df: DataFrame, order_by: Sequence[ColumnLike], position_col: str
) -> DataFrame:
    """Number fact rows for ``with_blocked_trailing_window``, using all shuffle partitions."""
    return with_row_number(
        df, order_by, position_col, slices=get_shuffle_partitions(df.sparkSession)
    )


def with_rank(
    df: DataFrame,
    measure: Column,
    tie_breaker: str,
    name: str,
    scope: str | None = None,
) -> DataFrame:
    """Add a 1-based rank by descending ``measure``. Rows with a null measure get a null rank."""
    ranked = with_row_number(
        df, [measure.desc_nulls_last(), tie_breaker], name, "int", scope
    )
    return ranked.withColumn(name, F.when(measure.isNotNull(), F.col(name)))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_before`` (the sum over the group's preceding rows) and ``group_weight`` (the group total).

    Keys must not be null. With no keys, the whole table is one group. If any group is oversized, the rows are
    range-partitioned and each partition is summed separately.
    """
    if not keys:
        return running_totals(
            df.withColumn(WHOLE, F.lit(True)), [WHOLE], order_col, weight_col
        ).drop(WHOLE)
    df = materialize(df)
    if is_single_partition(df):
        return df.coalesce(1).withColumns(_running_totals(keys, order_col, weight_col))
    if detect_hot_groups(df, keys) is None:
        return df.withColumns(_running_totals(keys, order_col, weight_col))
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            SLICE, F.spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy(*keys, SLICE)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumns(_running_totals(keys, SLICE, weight_col))
        .select(*keys, SLICE, F.col("weight_before").alias(SHIFT), "group_weight")
    )
    local_weight_before = _running_totals([*keys, SLICE], order_col, weight_col)[
        "weight_before"
    ]
    return (
        partitioned.join(offsets, [*keys, SLICE])
        .withColumn("weight_before", local_weight_before + F.col(SHIFT))
        .drop(SLICE, SHIFT)
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    depth: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that use at most ``depth`` preceding rows within each group.

    Normal-sized groups use a plain window. Hot groups are numbered and split by ``with_blocked_trailing_window``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_hot = detect_hot_groups(df, keys)
    if is_hot is None:
        return df.withColumns(build_columns(window))
    hot_numbered = with_sequence_number(df.filter(is_hot), [*keys, *order_by], POSITION)
    hot_windowed = with_blocked_trailing_window(
        hot_numbered, POSITION, depth, build_columns, keys
    ).drop(POSITION)
    return (
        df.filter(~is_hot).withColumns(build_columns(window)).unionByName(hot_windowed)
    )


def with_blocked_trailing_window(
    df: DataFrame,
    position_col: str,
    depth: int,
    build_columns: WindowColumns,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window columns that use at most ``depth`` preceding rows, ordered by the gapless sequence ``position_col``.

    The sequence is split into equal-sized blocks. The last ``depth`` rows of each block are replicated into the next
    as lookback context only, so every block is a small, independent window partition.
    """
    block_size = max(depth, min(BLOCK_ROWS, MAX_GROUP_ROWS.of(df.sparkSession)))
    source_block = F.floor(F.col(position_col) / block_size)
    last_block = F.floor((F.col(position_col) + depth) / block_size)
    return (
        df.withColumn(BLOCK, F.explode(F.sequence(source_block, last_block)))
        .repartition(get_shuffle_partitions(df.sparkSession), BLOCK)
        .withColumns(
            build_columns(Window.partitionBy(BLOCK, *keys).orderBy(position_col))
        )
        .filter(F.col(BLOCK) == source_block)
        .drop(BLOCK)
    )


def _running_totals(
    keys: Sequence[str], order_col: str, weight_col: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_sum = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return {
        "weight_before": running_sum - F.col(weight_col),
        "group_weight": group_total,
    }
