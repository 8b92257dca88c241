"""Storage for intermediate results. All but the smallest are written to shared storage to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import constant
from rxtide.schema import to_ddl

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def join_path(base: str, *parts: str) -> str:
    """Join path parts with slashes, so that URIs and local paths are treated alike."""
    return "/".join([str(base).rstrip("/"), *parts])


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="rxtide-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        str(out_dir)
        if out_dir
        else join_path(shared_folder(spark), f"rxtide-{uuid.uuid4().hex}")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, so that later actions read the same data."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write a Parquet table, for large results that benefit from pruned reads."""
    spark = df.sparkSession
    path = output_folder(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model scores, using literals so no Python worker is needed."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(records, f"array<struct<{to_ddl(column_types)}>>"))
    )
