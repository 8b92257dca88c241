"""Exact deduplication by most-significant-digit radix partitioning, comparing raw bytes rather than hashes.

Texts are recursively partitioned by successive byte ranges (digits) until a partition holds a single text or its texts
are exhausted and therefore equal. Digits grow eightfold per level, so even the longest texts need few levels.

Spark keeps splitting a radix partition while it is *oversized* (too large for one task), counting its rows before
shuffling them. Every other partition is a *bucket*, which is shuffled once and fully split within a task. An oversized
partition whose texts are exhausted is resolved from the aggregates, without shuffling its rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxtide.llm.text import as_strings
from rxtide.operators.joins import Lookup
from rxtide.session import get_shuffle_partitions
from rxtide.workspace import stage

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8
MAX_BUCKET_BYTES = 16 << 20
ROW_BYTES = 64
# A radix partition is also oversized if its row count exceeds both this value and the average per shuffle partition.
MIN_SKEWED_ROWS = 256

DEDUP_RESULT_SCHEMA = "keep_id bigint, group_size bigint, kept boolean"


def mark_exact_duplicates(
    docs_df: DataFrame, text_col: str = "text", max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Mark groups of identical texts with ``keep_id`` (the largest ``doc_id``), ``group_size`` and a ``kept`` flag.

    Exactly one row per group is marked as kept, even when entire rows are duplicated. Null text is treated as empty,
    and long texts are compared in full. Null IDs rank lowest. Existing columns with the output names are replaced,
    and all others pass through. Empty input produces empty output.
    """
    result_schema = StructType.fromDDL(DEDUP_RESULT_SCHEMA)
    docs_df = docs_df.drop(*result_schema.names)
    # Alias input columns by position to avoid name collisions with internal columns.
    passthrough_cols = [f"column_{index}" for index in range(len(docs_df.columns))]
    id_alias, text_alias = (
        passthrough_cols[docs_df.columns.index(name)] for name in ("doc_id", text_col)
    )
    doc_id = F.col(id_alias).cast("bigint")
    binary_text = F.coalesce(F.col(text_alias).cast("binary"), F.lit(b""))
    max_rows = max(
        MIN_SKEWED_ROWS, docs_df.count() // get_shuffle_partitions(docs_df.sparkSession)
    )

    pending_df = docs_df.toDF(*passthrough_cols).withColumns(
        {"part": F.lit(0).cast("bigint"), "serial": F.lit(0)}
    )
    bucket_dfs, resolved_dfs = [], []
    for level in count():
        start, stop = get_digit_byte_range(level)
        pending_df = pending_df.withColumns(
            {
                "digit": F.substring(binary_text, start + 1, stop - start),
                "depth": F.lit(stop),
            }
        )
        oversized_lookup = _find_oversized_partitions(
            pending_df, doc_id, binary_text, max_rows, max_bucket_bytes
        )
        if not oversized_lookup.size_bytes:
            bucket_dfs.append(pending_df)
            break
        joined_df = oversized_lookup.attach(pending_df)
        bucket_dfs.append(joined_df.filter(F.col("subpart").isNull()))
        pending_df = joined_df.filter(F.col("subpart").isNotNull()).withColumn(
            "part", F.col("subpart")
        )
        if level == 0:
            # Later levels read only these rows. Staging stabilizes the generated IDs that distinguish duplicate rows.
            pending_df = stage(
                pending_df.select(
                    *passthrough_cols,
                    "part",
                    F.monotonically_increasing_id().alias("serial"),
                )
            )
        else:
            is_exhausted = F.length("digit") < stop - start
            is_kept = F.col("serial") == F.col("last.serial")
            resolved_dfs.append(
                pending_df.filter(is_exhausted).select(
                    *passthrough_cols, "last.id", "size", is_kept
                )
            )
            pending_df = pending_df.filter(~is_exhausted).select(
                *passthrough_cols, "part", "serial"
            )

    bucketed_df = reduce(
        DataFrame.union, (df.select(*passthrough_cols, "depth") for df in bucket_dfs)
    )
    prefix = F.substring(binary_text, F.lit(1), F.col("depth"))
    sorted_df = bucketed_df.repartition(prefix).sortWithinPartitions(prefix)
    output_schema = StructType(
        [*bucketed_df.select(*passthrough_cols).schema, *result_schema]
    )
    marked_df = sorted_df.select(*passthrough_cols, prefix.alias("prefix")).mapInArrow(
        lambda batches: _mark_bucket_duplicates(batches, id_alias, text_alias),
        output_schema,
    )
    return reduce(DataFrame.union, resolved_dfs, marked_df).toDF(
        *docs_df.columns, *result_schema.names
    )


def get_digit_byte_range(level: int) -> tuple[int, int]:
    """Return the half-open byte range of the radix digit at ``level``."""
    stop = FIRST_DIGIT_BYTES * DIGIT_GROWTH**level
    return stop // DIGIT_GROWTH if level else 0, stop


def group_identical_texts(texts: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each group of identical texts, using radix partitioning."""
    pending = [(list(range(len(texts))), 0)]
    while pending:
        indices, level = pending.pop()
        start, stop = get_digit_byte_range(level)
        partitions = defaultdict(list)
        for index in indices:
            partitions[texts[index][start:stop]].append(index)
        for digit, partition in partitions.items():
            if len(partition) == 1 or len(digit) < stop - start:
                yield partition
            else:
                pending.append((partition, level + 1))


def _find_oversized_partitions(
    df: DataFrame, doc_id: Column, binary_text: Column, max_rows: int, max_bytes: int
) -> Lookup:
    """Return a lookup of oversized subpartitions, keyed by ``part`` and ``digit``.

    Each entry has a new ``subpart`` ID, its row count (``size``) and its row with the highest ID (``last``).
    """
    stats_df = df.groupBy("part", "digit").agg(
        F.count("*").alias("size"),
        F.sum(F.length(binary_text) + ROW_BYTES).alias("bytes"),
        F.max(F.struct(doc_id.alias("id"), "serial")).alias("last"),
    )
    oversized_df = stats_df.filter(
        (F.col("size") > max_rows)
        | ((F.col("size") > 1) & (F.col("bytes") > max_bytes))
    )
    return Lookup.of(
        oversized_df.withColumn("subpart", F.monotonically_increasing_id()),
        ["part", "digit"],
    )


def _mark_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], id_col: str, text_col: str
) -> Iterator[pa.RecordBatch]:
    for table in _iter_complete_buckets(batches):
        ids = table[id_col].cast(pa.int64())
        sort_keys = list(zip(ids.is_valid().to_pylist(), ids.fill_null(0).to_pylist()))
        keep_indices, group_sizes = np.zeros((2, len(table)), np.int64)
        for group in group_identical_texts(
            as_strings(table[text_col].cast(pa.large_binary()).fill_null(b""))
        ):
            keep_indices[group], group_sizes[group] = max(
                group, key=sort_keys.__getitem__
            ), len(group)
        result_cols = {
            "keep_id": ids.take(keep_indices),
            "group_size": group_sizes,
            "kept": keep_indices == np.arange(len(table)),
        }
        passthrough_cols = {
            name: table[name] for name in table.column_names if name != "prefix"
        }
        yield from pa.table(passthrough_cols | result_cols).to_batches()


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``prefix`` into tables that contain only complete buckets."""
    buffered = []
    for batch in batches:
        prefixes = batch["prefix"]
        continues_bucket = buffered and buffered[-1]["prefix"][-1] == prefixes[-1]
        last_bucket_start = prefixes.index(prefixes[-1]).as_py()
        if not continues_bucket and (buffered or last_bucket_start):
            yield pa.Table.from_batches([*buffered, batch[:last_bucket_start]])
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
