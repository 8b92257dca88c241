"""Inputs for corpus jobs: source tables, user-supplied reference tables and vocabulary files."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rxtide.llm.sampling import held_out
from rxtide.operators.joins import Lookup
from rxtide.session import MAX_BROADCAST_BYTES
from rxtide.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(source_dir, table_name))


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read document labels, excluding the holdout set."""
    return read_corpus_table(spark, source_dir, "labels").filter(~held_out())


def read_reference_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read and cast the columns in ``column_types``. Paths not ending in ``.parquet`` are read as CSV with a header."""
    is_parquet = str(path).rstrip("/").lower().endswith(".parquet")
    reference_df = (
        spark.read.parquet(path)
        if is_parquet
        else spark.read.csv(path, header=True, escape='"')
    )
    return reference_df.select(
        *[F.col(name).cast(data_type) for name, data_type in column_types.items()]
    )


def collect_reference_rows(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> list[Row]:
    """Collect the sorted, distinct rows of a reference table that every worker needs.

    Raises ``ValueError`` if the table is too large to broadcast.
    """
    lookup = Lookup.of(
        read_reference_table(spark, path, column_types).distinct(), list(column_types)
    )
    if not lookup.is_small:
        raise ValueError(
            f"{path} holds {lookup.size_bytes} bytes, more than {MAX_BROADCAST_BYTES.setting} allows."
        )
    return lookup.table.orderBy(*column_types).collect()


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs access."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(f"Name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}.")
    return Path(tokenizer_dir) / name
