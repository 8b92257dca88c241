"""Join fact tables to lookup tables, choosing the join strategy by lookup size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.operators.skew import detect_hot_groups
from rxtide.session import MAX_BROADCAST_BYTES, get_shuffle_partitions
from rxtide.workspace import materialize

FIELD_BYTES = 16
SALT = "_salt"
# Salted keys are hash-partitioned, so an even distribution needs several salt values per partition.
SALTS_PER_PARTITION = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row with numeric, string, binary and numeric array columns."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        F.array_size(name) * FIELD_BYTES
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return sum(
        (F.coalesce(size, F.lit(0)) for size in string_sizes + array_sizes),
        F.lit(FIELD_BYTES * len(df.columns)),
    )


@dataclass(frozen=True, eq=False)
class Lookup:
    """A materialized lookup table with one row per join key, and its estimated size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        df = materialize(df)
        return cls(df, keys, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= MAX_BROADCAST_BYTES.of(self.table.sparkSession)

    def match(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``df`` on id keys, which need no salting. Uses a broadcast or shuffle hash join to avoid a sort."""
        build_side = (
            F.broadcast(self.table)
            if self.is_small
            else self.table.hint("shuffle_hash")
        )
        return df.join(build_side, list(self.keys), how)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``df``.

        Small tables are broadcast. Large tables use a sort-merge join, salting hot keys to spread their rows across
        partitions and replicating their lookup rows for every salt value.
        """
        spark, keys = df.sparkSession, list(self.keys)
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, "left")
        is_hot_key = detect_hot_groups(df, keys)
        if is_hot_key is None:
            return df.join(self.table.hint("merge"), keys, "left")
        num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        salted_df = df.withColumn(
            SALT, F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
        )
        replicated_df = self.table.withColumn(
            SALT,
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
            ),
        )
        return salted_df.join(replicated_df.hint("merge"), [*keys, SALT], "left").drop(
            SALT
        )


def join_lookups(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left-join several lookups. Large ones with the same join keys are merged first to share one shuffle of ``df``."""
    large_lookups: dict[tuple[str, ...], Lookup] = {}
    for lookup in lookups:
        keys = tuple(lookup.keys)
        if lookup.is_small:
            df = lookup.attach(df)
        elif keys in large_lookups:
            merged_df = large_lookups[keys].table.join(lookup.table, list(keys), "full")
            large_lookups[keys] = Lookup(
                merged_df, keys, large_lookups[keys].size_bytes + lookup.size_bytes
            )
        else:
            large_lookups[keys] = lookup
    for lookup in large_lookups.values():
        df = lookup.attach(df)
    return df
