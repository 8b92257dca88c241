"""Utilities for applying NumPy and Arrow kernels to a column in size-bounded blocks."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_SIZE = 1 << 20
BLOCK_ROWS = 4096

# Takes a block of one column and returns arrays or lists keyed by output column name, with one value per input row.
Kernel = Callable[[pa.Array], Mapping[str, Any]]


def sanitize_text(name: str) -> Column:
    """Prepare a text column for kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema_ddl: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` and add the output columns declared in ``schema_ddl``.

    Existing columns with the same names are replaced; all others pass through without leaving the JVM. No shuffle is
    needed. Each Python worker deserializes the kernel once and reuses it, including any cache it holds, across tasks.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(_PickleWrapper(kernel))

    def run_kernel(block: pa.Array) -> pa.Array:
        outputs = broadcast_kernel.value(block)
        arrays = [
            _to_arrow_array(outputs[field.name], field.type) for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch, block_size):
                yield run_kernel(block)
                release_memory()

    # Unpack the struct with a generator so that Catalyst does not inline the UDF call into downstream filters.
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(
        result_col, F.arrow_udf(process_batches, schema)(input_col)
    ).drop(*schema.names)
    return result_df.select("*", F.inline(F.array(result_col))).drop(result_col)


def blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``BLOCK_ROWS`` rows and ``block_size`` text bytes or list elements.

    Values are never split; an oversized value gets its own block.
    """
    offsets = sizes_to_offsets(_get_value_lengths(values))
    start = 0
    while start < len(values):
        stop_by_size = (
            np.searchsorted(offsets, offsets[start] + block_size, side="right") - 1
        )
        stop = int(np.clip(stop_by_size, start + 1, start + BLOCK_ROWS))
        yield values[start:stop]
        start = stop


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: the start of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Release unused memory to the OS. Workers run many kernels and would otherwise retain each one's peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _get_value_lengths(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


class _PickleWrapper:
    """Unpickles as the wrapped object. Needed because broadcasts use standard pickle, which cannot serialize code."""

    def __init__(self, obj: Any):
        self.payload = cloudpickle.dumps(obj)

    def __reduce__(self):
        return cloudpickle.loads, (self.payload,)
