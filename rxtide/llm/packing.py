"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxtide.llm.blocks import (
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from rxtide.llm.bpe import BLOCK_BYTES, BytePairCodec
from rxtide.llm.packing_plan import PackingPattern, plan_sequences
from rxtide.llm.text import from_bytes
from rxtide.session import get_shuffle_partitions
from rxtide.workspace import stage

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (token
    ids as little-endian 32-bit integers).

    Each text is tokenized in full and terminated with ``eos_id``, so a null or empty text yields one token. When a
    document is split, the first chunk holds the remainder and the rest are full. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """

    def tokenize_and_chunk(texts: pa.Array) -> dict[str, pa.Array]:
        ids, doc_offsets = codec.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4")
        sizes = np.diff(doc_offsets) + 1
        chunk_offsets = sizes_to_offsets(-(-sizes // capacity))
        lengths = np.full(chunk_offsets[-1], capacity)
        lengths[chunk_offsets[:-1]] = (sizes - 1) % capacity + 1
        return {
            "pieces": to_list_array(
                from_bytes(ids, 4 * sizes_to_offsets(lengths), pa.large_binary()),
                chunk_offsets,
            )
        }

    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    tokenized = with_kernel_columns(
        texts, F.col("text"), tokenize_and_chunk, "pieces array<binary>", BLOCK_BYTES
    )
    first_length = F.expr("length(pieces[0]) div 4").alias("first_length")
    chunks = tokenized.select("doc_id", first_length, "pieces").select(
        "*", F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.when(
        F.col("piece") > 0, F.col("first_length") + (F.col("piece") - 1) * capacity
    ).otherwise(0)
    return chunks.select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.expr("length(ids) div 4").alias("length"),
        "ids",
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (consecutive from 0) and an ``offset`` within that sequence.

    Only the length histogram is collected to the driver. The resulting plan has a numbered slot for every chunk of each
    length, and chunks are joined to slots by rank. Chunks of equal length are ranked within shards in pseudorandom
    order, so neither a very common length nor duplicate rows cause skew.

    Existing output columns are replaced and all others pass through. Empty input returns an empty result. Raises
    ValueError if any ``length`` is null or not between 1 and ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    spark = chunks.sparkSession
    row_id = F.xxhash64(F.monotonically_increasing_id())
    staged = stage(
        chunks.select(
            F.struct("*").alias("row"),
            F.col("length").cast("bigint"),
            row_id.alias("serial"),
        )
    )
    sharded = staged.withColumn(
        "shard", F.pmod("serial", get_shuffle_partitions(spark))
    )
    counts = stage(sharded.groupBy("length", "shard").count())
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(_build_length_histogram(counts, capacity)))
    )

    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("serial")) - 1
    )
    with_offsets = sharded.join(
        counts.withColumn("earlier", shard_offset), ["length", "shard"]
    )
    with_slots = with_offsets.withColumn("rank", F.col("earlier") + rank_in_shard).join(
        F.broadcast(slots), "length"
    )
    return with_slots.filter("first_rank <= rank and rank < stop_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * length as offset",
    )


def build_packing_layout(
    docs: DataFrame, codec: BytePairCodec, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk and pack documents, replacing ``ids`` with the checksum ``ids_crc32`` to avoid shuffling tokens."""
    chunks = chunk_documents(docs, codec, capacity)
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def assemble_packed_chunks(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_length_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    for bin_index, count in counts.groupBy(length).sum("count").collect():
        histogram[bin_index] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _build_slot_table(plan: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and chunk length with its rank range. The row count is bounded by capacity alone."""
    rows, ranks, sequence_id = [], Counter(), 0
    for parts, repeats in plan:
        offset = 0
        for length, copies in parts:
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
