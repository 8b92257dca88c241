"""Size-limited stratified sampling of labeled texts for classifier training."""

import logging
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import translate
from rxtide.llm.blocks import sanitize_text
from rxtide.workspace import stage

log = logging.getLogger(__name__)

FOLDS = 5
DRAW_RANGE = 1 << 52


class SampleLimit(NamedTuple):
    """Maximum number of rows and bytes of text in a training sample, split equally across labels."""

    rows: int = 8000
    text_bytes: int = 24 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set: the CRC-32 of its id as a string is divisible by 5."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def sample_texts(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit
) -> dict[str, pa.Array]:
    """Sample full texts per label from ``docs`` (id, text) and ``labels`` (id, label), ordered by content hash.

    Ids are sampled from the narrow ``labels`` table, so only the selected texts are shuffled. Every id in ``labels``
    should exist in ``docs``. Rare labels are not downsampled. Texts are deduplicated, and rows with a missing id, label
    or text are dropped. Logs a warning for labels with no sampled text, and raises ValueError if there are more labels
    than ``bound.rows``.
    """
    docs = docs.toDF("id", "text")
    labels = labels.toDF("id", "label").dropna()
    labels = labels.withColumn("label", F.col("label").cast("string"))
    counts = dict(labels.groupBy("label").count().take(bound.rows + 1))
    if len(counts) > bound.rows:
        raise ValueError(
            f"A sample of {bound.rows} rows has no room for a text of every label. Raise the bound."
        )
    if not counts:
        return {}
    fraction = translate(
        "label",
        {label: bound.rows / len(counts) / count for label, count in counts.items()},
        "double",
    )
    sample_key = F.pmod(F.xxhash64("id"), DRAW_RANGE) / DRAW_RANGE / fraction
    sampled_ids = (
        labels.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key, "id", "label")
        .limit(bound.rows)
    )
    texts = (
        docs.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
    meta_cols = {
        "key": F.xxhash64("text"),
        "size": F.octet_length("text"),
        "serial": F.monotonically_increasing_id(),
    }
    sample = _collect_within_budget(
        stage(texts.withColumns(meta_cols)), bound.text_bytes // len(counts)
    )
    sampled_labels = sorted(sample["label"].unique().to_pylist())
    if missing := sorted(counts.keys() - sampled_labels):
        log.warning(
            "The sample holds no text of these labels, so they are never predicted: %s",
            ", ".join(missing),
        )
    return {
        label: sample.filter(pc.field("label") == label)
        .sort_by("key")["text"]
        .combine_chunks()
        for label in sampled_labels
    }


def _collect_within_budget(texts: DataFrame, bytes_per_label: int) -> pa.Table:
    """Collect distinct texts in hash order, skipping any that would exceed their label's byte budget."""
    used_bytes, row_ids = Counter(), {}
    for label, text_hash, size, row_id in sorted(
        texts.select("label", "key", "size", "serial").collect()
    ):
        if (
            label,
            text_hash,
        ) not in row_ids and 0 < size <= bytes_per_label - used_bytes[label]:
            row_ids[label, text_hash] = row_id
            used_bytes[label] += size
    selected_ids = texts.sparkSession.createDataFrame(
        pa.table({"serial": pa.array(row_ids.values(), pa.int64())})
    )
    return (
        texts.join(F.broadcast(selected_ids), "serial")
        .select("label", "key", "text")
        .toArrow()
    )
