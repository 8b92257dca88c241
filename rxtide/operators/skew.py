"""Helpers for detecting data skew and managing partition counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.session import MAX_GROUP_ROWS

MAX_HOT_GROUPS = 10_000


def is_single_partition(materialized_df: DataFrame) -> bool:
    """Return whether a materialized result was small enough for AQE to coalesce it into a single partition."""
    return materialized_df.rdd.getNumPartitions() <= 1


def ensure_min_parallelism(source_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table by its unique ``keys`` if it has fewer input splits than the cluster has cores.

    The shuffle is only worthwhile before expensive per-row work.
    """
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df.repartition(parallelism, *keys)
        if source_df.rdd.getNumPartitions() < parallelism
        else source_df
    )


def detect_hot_groups(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches oversized groups, or None if there are none.

    Rows are counted by key hash to keep the shuffle small. Callers compute the same result whether or not a group
    matches, so it is safe for a hash collision to flag a small group. It is also safe to omit groups beyond the
    largest ``MAX_HOT_GROUPS``, each of which holds a tiny fraction of the rows.
    """
    key_hash = F.xxhash64(*keys)
    hot_groups = (
        rows.groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(F.col("count") > MAX_GROUP_ROWS.of(rows.sparkSession))
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_GROUPS)
        .collect()
    )
    return (
        key_hash.isin([group.fingerprint for group in hot_groups])
        if hot_groups
        else None
    )
