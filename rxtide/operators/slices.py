"""Range partitioning for processing a globally ordered table in parallel.

Slice boundaries are fixed up front, so a row's slice ID is an ordinary column. It can be used as a window partition
key, and is deterministic across repeated scans and recomputation after executor loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rxtide.functions.core import ColumnLike, column, constant
from rxtide.functions.stats import SEED
from rxtide.operators.ordering import POSITION, SHIFT, SLICE, top_n_per_group
from rxtide.session import run_concurrently, get_shuffle_partitions
from rxtide.workspace import create_literal_df, stage

SAMPLES_PER_SLICE = 64
PRECEDING_COLUMN = "_earlier"


@dataclass(frozen=True, eq=False)
class Slices:
    """A range partitioner with ``count`` slices in ascending ``order``. Slice ``i`` starts at key ``bounds[i - 1]``."""

    order: Sequence[Column]
    bounds: Column
    count: int

    @classmethod
    def of(cls, rows: DataFrame, order: Sequence[ColumnLike]) -> "Slices":
        """Create similarly sized slices, one per shuffle partition. ``order`` takes integer, date or string columns.

        Boundaries are actual row keys, from a sample of ``SAMPLES_PER_SLICE`` rows per slice. They only affect load
        balancing, so they can be reused for any data with a similar key distribution.
        """
        order, target_slices = [
            column(sort_col) for sort_col in order
        ], get_shuffle_partitions(rows.sparkSession)
        keys = rows.select(_sort_key(order).alias("key"))
        sample_fraction = min(
            1.0, SAMPLES_PER_SLICE * target_slices / max(rows.count(), 1)
        )
        sample = keys.sample(sample_fraction, SEED).agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        )
        step = F.ceil(F.size("keys") / target_slices)
        bounds = F.array_distinct(
            F.filter("keys", lambda _, index: (index > 0) & (index % step == 0))
        )
        bounds_json, count = sample.select(
            F.to_json(bounds), F.size(bounds) + 1
        ).first()
        return cls(
            order,
            F.from_json(F.lit(bounds_json), ArrayType(keys.schema[0].dataType)),
            count,
        )

    @classmethod
    def at(cls, sort_col: ColumnLike, split_points: Sequence[int]) -> "Slices":
        """Slice an integer column at ascending ``split_points``: one slice below the first, and one starting at each."""
        bounds = constant(
            [{"part_0": start} for start in split_points],
            "array<struct<part_0: bigint>>",
        )
        return cls([column(sort_col).cast("bigint")], bounds, len(split_points) + 1)

    @property
    def key(self) -> Column:
        return _sort_key(self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID as ``SLICE``, using a binary search over the boundaries."""
        rows = rows.withColumn(SLICE, F.lit(0))
        for bit in reversed(range((self.count - 1).bit_length())):
            candidate_slice = F.col(SLICE) + (1 << bit)
            meets_lower_bound = F.get(self.bounds, candidate_slice - 1) <= self.key
            rows = rows.withColumn(
                SLICE,
                F.when(meets_lower_bound, candidate_slice).otherwise(F.col(SLICE)),
            )
        return rows

    def gather(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition so that each slice has its own partition."""
        return sliced_df.repartitionById(self.count, SLICE)

    def with_lags(
        self,
        partitioned_df: DataFrame,
        columns: Sequence[str],
        depth: int,
        row_number_col: str | None = None,
        ends_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``lag_<offset>_<column>`` for offsets 1 to ``depth``, and optionally a 1-based global ``row_number_col``.

        The sort order must have no ties. Lags use a window per slice, and each slice's first rows are filled in from
        the tails of the preceding slices. Only those tails are collected and broadcast: ``depth`` rows per slice.

        By default the lagged rows are staged and the tails are read from them. To skip staging, pass the same rows
        as they were before ``gather`` as ``ends_from``. The result can then be lagged again without a shuffle.
        """
        lag_specs = {
            f"lag_{offset}_{name}": (name, offset)
            for name in columns
            for offset in range(1, depth + 1)
        }
        slice_window = Window.partitionBy(SLICE).orderBy(*self.order)
        local_row_number = F.col(POSITION)
        local_lags = {
            lag_name: F.lag(name, offset).over(slice_window)
            for lag_name, (name, offset) in lag_specs.items()
        }
        lagged_df = partitioned_df.withColumns(
            {**local_lags, POSITION: F.row_number().over(slice_window)}
        )
        if ends_from is None:
            lagged_df = ends_from = stage(lagged_df)
        output_columns = {
            lag_name: F.when(local_row_number > offset, F.col(lag_name)).otherwise(
                F.get(PRECEDING_COLUMN, offset - local_row_number)[name]
            )
            for lag_name, (name, offset) in lag_specs.items()
        }
        if row_number_col is not None:
            output_columns[row_number_col] = local_row_number + F.col(SHIFT)
        preceding_df = self._handed_on(
            ends_from, columns, depth, counted=row_number_col is not None
        )
        return (
            lagged_df.join(F.broadcast(preceding_df), SLICE, "left")
            .withColumns(output_columns)
            .drop(POSITION, SHIFT, PRECEDING_COLUMN)
        )

    def _handed_on(
        self, rows: DataFrame, columns: Sequence[str], depth: int, counted: bool
    ) -> DataFrame:
        """Return the ``depth`` rows preceding each slice, latest first, and its global row offset if ``counted``."""
        tail_rows = top_n_per_group(
            rows, [SLICE], [sort_col.desc() for sort_col in self.order], depth, POSITION
        )
        tail_rows, slice_sizes = run_concurrently(
            rows.sparkSession,
            [
                tail_rows.select(SLICE, -F.col(POSITION), *columns).collect,
                lambda: dict(rows.groupBy(SLICE).count().collect()) if counted else {},
            ],
        )
        preceding_by_slice = {}
        preceding_rows = []
        row_offset = 0
        for slice_id, _, *values in sorted(tail_rows):
            if slice_id not in preceding_by_slice:
                preceding_by_slice[slice_id] = (slice_id, row_offset, preceding_rows)
                row_offset += slice_sizes.get(slice_id, 0)
            preceding_rows = [dict(zip(columns, values)), *preceding_rows][:depth]
        column_types = {
            SLICE: "int",
            SHIFT: "bigint",
            PRECEDING_COLUMN: f"array<{rows.select(*columns).schema.simpleString()}>",
        }
        return create_literal_df(
            rows.sparkSession, preceding_by_slice.values(), column_types
        )


def _sort_key(order: Sequence[Column]) -> Column:
    return F.struct(
        *[sort_col.alias(f"part_{index}") for index, sort_col in enumerate(order)]
    )
