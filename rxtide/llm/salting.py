"""Key salting for joins and aggregations on skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns, fill_null
from rxtide.operators.joins import SALTS_PER_PARTITION
from rxtide.session import get_shuffle_partitions

ROWS_PER_SALT = 64


def compute_group_sizes(rows: DataFrame, key: str, **extra_aggs: Column) -> DataFrame:
    """Return the row count per key as ``size``, along with any extra named aggregates."""
    return rows.groupBy(key).agg(F.count("*").alias("size"), *alias_columns(extra_aggs))


def with_salt(rows: DataFrame, key: str, spread_by: str, sizes: DataFrame) -> DataFrame:
    """Add a ``salt`` column that distributes the rows of hot keys by the hash of ``spread_by``. Other keys get 0.

    ``sizes`` holds each key's row count, or an upper bound on it, as ``size``.
    """
    return (
        _with_salt_counts(rows, key, sizes)
        .withColumn("salt", F.pmod(F.xxhash64(spread_by), "parts"))
        .drop("parts")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    sizes: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Salt ``rows`` using ``with_salt`` and join to ``lookup``, which has one row per key and is replicated per salt.

    ``sizes`` defaults to ``lookup``, which should then be materialized. ``how`` must be inner or left.
    """
    sizes = lookup if sizes is None else sizes
    replicated = _with_salt_counts(lookup, key, sizes).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        with_salt(rows, key, spread_by, sizes)
        .join(replicated.drop("parts"), [key, "salt"], how)
        .drop("salt")
    )


def _with_salt_counts(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Add each key's number of salts as ``parts``.

    Only the largest keys, four per shuffle partition, are broadcast. Any other key fills under a quarter of a partition.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_keys = (
        sizes.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(max_salts)
    )
    salt_counts = hot_keys.select(
        key,
        F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(max_salts)).alias("parts"),
    )
    return rows.join(F.broadcast(salt_counts), key, "left").withColumn(
        "parts", fill_null("parts", 1)
    )
