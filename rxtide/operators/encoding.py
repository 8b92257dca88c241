"""Categorical encoding and feature scaling, fitted on one DataFrame and applicable to any other."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import (
    ColumnLike,
    non_null_array,
    constant,
    fill_null,
    translate,
)
from rxtide.functions.stats import has_multiple_values
from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.joins import Lookup, join_lookups, estimate_row_bytes
from rxtide.operators.ordering import with_row_number

MISSING_TEXT_DEFAULT = "default"
# The code that each encoding assigns to null or unseen values.
UNSEEN_CODES = {"label": 0, "ordinal": -1, "onehot": None}
# Maximum number of columns per aggregation that still allows whole-stage code generation.
CHUNK_COLUMNS = 12
# Columns with at most this many distinct values are encoded with an expression rather than a join.
MAX_LISTED_LEVELS = 32


def hash_code(text: ColumnLike, num_buckets: int) -> Column:
    """Hash text to a stable code in ``[0, num_buckets)``. It depends only on the text, so no vocabulary is needed."""
    return F.pmod(F.xxhash64(fill_null(text, MISSING_TEXT_DEFAULT)), num_buckets).cast(
        "int"
    )


def code_column(name: str) -> str:
    return f"{name}_code"


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with each column's mean and population standard deviation, both None if it had no values."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns)
        chunks = [
            columns[start : start + CHUNK_COLUMNS]
            for start in range(0, len(columns), CHUNK_COLUMNS)
        ]
        if chunks:
            chunked_df = df.select(
                F.posexplode(
                    F.array(
                        *[F.array(*chunk).cast("array<double>") for chunk in chunks]
                    )
                )
            )
            aggregates = [
                F.array(
                    F.avg(value),
                    F.when(~has_multiple_values(value), 0.0).otherwise(
                        F.stddev_pop(value)
                    ),
                )
                for value in (F.get("col", index) for index in range(len(chunks[0])))
            ]
            for chunk_index, *chunk_stats in (
                chunked_df.groupBy("pos").agg(*aggregates).collect()
            ):
                for name, (mean, stddev) in zip(chunks[chunk_index], chunk_stats):
                    means[name], stddevs[name] = mean, stddev
        return cls(means, stddevs)

    def scaled(self, name: str) -> Column:
        """Return the column's z-score. A constant column scales to 0, and nulls are preserved."""
        value = F.col(name).cast("double")
        mean = self.means[name]
        stddev = self.deviations[name]
        if mean is None:
            return F.lit(None).cast("double")
        return (value - mean) / stddev if stddev else F.when(value.isNotNull(), 0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.means})


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The distinct values of categorical columns, indexed from 0 in code-point order.

    Stored as a DataFrame because the number of pharmacies grows with the network. Only low-cardinality columns
    are also held on the driver, in ``listed``.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    size_bytes: Mapping[str, int]
    listed: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        distinct_df = drop_null_rows(
            df.select(F.posexplode(F.array(*columns)).alias("place", "level")), "level"
        ).distinct()
        levels_df = distinct_df.select(
            constant(columns, "array<string>")[F.col("place")].alias("factor"), "level"
        )
        vocab_df = with_row_number(
            levels_df, ["level"], "code", "int", scope="factor"
        ).withColumn("code", F.col("code") - 1)
        first_levels = F.sort_array(
            F.collect_list(F.when(F.col("code") < MAX_LISTED_LEVELS, F.col("level")))
        )
        stats_rows = (
            vocab_df.groupBy("factor")
            .agg(F.count("*"), F.sum(estimate_row_bytes(vocab_df)), first_levels)
            .collect()
        )
        column_stats = dict.fromkeys(columns, (0, 0, [])) | {
            name: stats for name, *stats in stats_rows
        }
        return cls(
            vocab_df,
            sizes={name: size for name, (size, _, _) in column_stats.items()},
            size_bytes={
                name: size_bytes for name, (_, size_bytes, _) in column_stats.items()
            },
            listed={
                name: levels
                for name, (size, _, levels) in column_stats.items()
                if size <= MAX_LISTED_LEVELS
            },
        )

    def lookups(self) -> list[Lookup]:
        """Return a code lookup table for each column that is not in ``listed``."""
        lookup_cols = [name for name in self.sizes if name not in self.listed]
        return [
            Lookup(self._codes(name), [name], self.size_bytes[name])
            for name in lookup_cols
        ]

    def listed_codes(self) -> dict[str, Column]:
        """Return an encoding expression for each column in ``listed``."""
        return {
            code_column(name): translate(
                name, {level: code for code, level in enumerate(levels)}, "int"
            )
            for name, levels in self.listed.items()
        }

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for every column. Null and unseen values get a null code."""
        return join_lookups(df, self.lookups()).withColumns(self.listed_codes())

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the one-hot vector of all columns in sparse form: ``vector_size`` and ascending ``active_indices``."""
        *offsets, vector_size = accumulate(self.sizes.values(), initial=0)
        indices = non_null_array(
            *[
                F.col(code_column(name)) + offset
                for name, offset in zip(self.sizes, offsets)
            ]
        )
        return self.with_codes(df).withColumns(
            {"vector_size": F.lit(vector_size), "active_indices": indices}
        )

    def _codes(self, name: str) -> DataFrame:
        return (
            self.table.filter(F.col("factor") == name)
            .select("level", "code")
            .toDF(name, code_column(name))
        )
