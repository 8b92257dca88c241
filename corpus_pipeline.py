"""Corpus pipeline that turns raw documents into a packing layout: two filters, two deduplication stages, and packing.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages except the last
return the retained rows with the ``documents`` schema and drop any extra columns. Duplicate rows are filtered
identically and then collapsed by exact deduplication. Empty input produces empty output, and no stage truncates long
texts. To get the token IDs of the packed sequences, pass the retained documents through ``chunk_documents``, ``pack``
and ``assemble_packed_chunks`` in ``rxtide.llm.packing``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.llm import exact_dedup, near_dedup, packing, repetition, toxicity
from rxtide.llm.bpe import BytePairCodec
from rxtide.llm.corpus import (
    read_corpus_table,
    read_training_labels,
    resolve_vocabulary_path,
)
from rxtide.llm.jobs import TOKENIZER_FILE
from rxtide.workspace import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep all if either label class is missing.

    Null text is scored as empty, and a null language uses a threshold of 0.5. Thresholds are calibrated
    up front so that filtering happens during the scan, without persisting or shuffling any text.
    """
    labels = read_training_labels(spark, sf_dir)
    model = toxicity.fit_toxicity(docs, labels)
    scored_df = toxicity.with_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
    flagged_df = toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_model(docs, model, labels)
    )
    return flagged_df.filter(~F.col("rejected")).select(*DOCUMENT_COLUMNS)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or have fewer than 20 words, including null and empty texts."""
    return (
        repetition.apply_repetition_rules(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID. Null text is treated as empty."""
    return (
        exact_dedup.mark_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Documents with no words or a null ID are always kept."""
    return near_dedup.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence. Null text yields only the EOS token."""
    return packing.build_packing_layout(
        docs, BytePairCodec.from_json(resolve_vocabulary_path(TOKENIZER_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_repetitive),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
