"""Descriptive statistics of units sold: group summaries, correlations, analysis of variance and distributions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rxtide.functions.core import alias_columns, fill_null, record, translate
from rxtide.functions.exact import to_exact_decimal
from rxtide.functions.stats import f_upper_tail, has_multiple_values
from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import top_n
from rxtide.operators.quantiles import (
    MEDIAN,
    quantile_probabilities,
    quantile,
    ranked_values,
)
from rxtide.schema import LABEL
from rxtide.workspace import materialize, create_literal_df

SIGNIFICANCE_LEVEL = 0.05
WHISKER_IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 20
QUARTILES = ("q1", "median_units", "q3")
FACTOR_LEVEL = ("factor", "factor_level")
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14
ANOVA_TYPES = {
    "factor": "string",
    "level_count": "bigint",
    "row_count": "bigint",
    "f_statistic": "double",
    "p_value": "double",
    "is_significant": "boolean",
}


def count_and_mean() -> list[Column]:
    """Return the ``row_count`` and ``mean_units`` aggregate expressions used by most reports."""
    return [F.count(LABEL).alias("row_count"), F.avg(LABEL).alias("mean_units")]


def level_means(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and mean units per group, excluding rows with a null key."""
    return drop_null_rows(sales, LABEL, *keys).groupBy(*keys).agg(*count_and_mean())


def group_stats(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, sum, mean, exact median and sample standard deviation of units per group in one scan."""
    weight = F.col("weight")
    value = to_exact_decimal("value")
    count = F.sum(weight)
    total = F.sum(value * weight)
    variance_numerator = (F.sum(value * value * weight) * count - total * total).cast(
        "double"
    )
    return (
        ranked_values(drop_null_rows(sales, LABEL, *keys), keys, LABEL)
        .groupBy(*keys)
        .agg(
            count.alias("row_count"),
            total.cast("bigint").alias("total_units"),
            (total.cast("double") / count).alias("mean_units"),
            quantile(MEDIAN).alias("median_units"),
            F.sqrt(F.try_divide(variance_numerator / count, count - 1)).alias(
                "std_units"
            ),
        )
    )


def approximate_group_stats(sales: DataFrame, key: str) -> DataFrame:
    """Compute count, mean units, and approximate quartiles and distinct pharmacy count, in fixed memory per group."""
    probabilities = [float(probability) for probability in quantile_probabilities(4)]
    pharmacy_hash = F.when(
        F.col("pharmacy_name").isNotNull(), F.xxhash64("pharmacy_name")
    )
    quartiles = {
        name: F.col("quartiles")[index].cast("double")
        for index, name in enumerate(QUARTILES)
    }
    return (
        drop_null_rows(sales, LABEL, key)
        .groupBy(key)
        .agg(
            *count_and_mean(),
            F.percentile_approx(LABEL, probabilities, QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(pharmacy_hash, SKETCH_BITS)).alias(
                "pharmacy_count"
            ),
        )
        .select(
            key, "row_count", "mean_units", *alias_columns(quartiles), "pharmacy_count"
        )
    )


def pivot_mean(
    sales: DataFrame,
    group_col: str,
    pivot_col: str,
    values: Sequence[str],
    other_col: str = "other",
) -> DataFrame:
    """Pivot mean units into one column for each of ``values``. Empty cells are null.

    Unlisted values are grouped into ``other_col``, so unexpected input cannot add columns or duplicate a column name.
    """
    pivot_value = F.col(pivot_col)
    conditions = {value: pivot_value == value for value in values} | {
        other_col: ~pivot_value.isin(*values)
    }
    means = {
        name: F.avg(F.when(condition, F.col(LABEL)))
        for name, condition in conditions.items()
    }
    return (
        drop_null_rows(sales, LABEL, group_col)
        .groupBy(group_col)
        .agg(*alias_columns(means))
    )


def unpivot_factors(sales: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot labelled rows to one row per non-null factor, with levels cast to string, so all factors share a scan."""
    levels = drop_null_rows(sales, LABEL).select(
        LABEL, *[F.col(name).cast("string").alias(name) for name in factors]
    )
    return drop_null_rows(
        levels.unpivot([LABEL], list(factors), *FACTOR_LEVEL), "factor_level"
    )


def pairwise_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's r for each column pair in one scan, using the rows where both values are non-null.

    Rows are pre-aggregated by null pattern so that pairs can share per-column sums. Each pair then combines the
    patterns in which both its columns are non-null. Values are shifted by the first row for numerical stability.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    columns = {name: F.col(name) for name in names}
    null_row = [None] * len(names)
    reference_row = rows.select(*names).first() or null_row
    shifted = rows.select(
        *[
            (columns[name] - float(value or 0)).alias(name)
            for name, value in zip(names, reference_row)
        ]
    )
    # An all-null row does not affect the statistics, but guarantees an output row per pair even for empty input.
    shifted = shifted.union(
        create_literal_df(rows.sparkSession, [null_row], dict.fromkeys(names, "double"))
    )
    null_pattern = F.concat(
        *[F.when(value.isNull(), "-").otherwise("+") for value in columns.values()]
    )
    column_stats = {
        name: record(
            name=name,
            total=F.sum(value),
            squares=F.sum(value * value),
            low=F.min(value),
            high=F.max(value),
        )
        for name, value in columns.items()
    }
    pair_stats = [
        record(
            a=column_stats[a],
            b=column_stats[b],
            products=F.sum(columns[a] * columns[b]),
        )
        for a, b in pairs
    ]
    stats_by_pattern = shifted.groupBy(null_pattern).agg(
        F.count("*").alias("rows"), F.array(*pair_stats).alias("cells")
    )

    def if_pair_complete(name: str) -> Column:
        return F.when(F.col("products").isNotNull(), F.col(name))

    def sum_centred_products(products_col: str, left: str, right: str) -> Column:
        return (
            F.sum(if_pair_complete(products_col))
            - F.sum(if_pair_complete(f"{left}.total"))
            * F.sum(if_pair_complete(f"{right}.total"))
            / count
        )

    count = F.sum(if_pair_complete("rows"))
    a_varies, b_varies = (
        F.min(if_pair_complete(f"{side}.low")) < F.max(if_pair_complete(f"{side}.high"))
        for side in "ab"
    )
    denominator = F.sqrt(
        sum_centred_products("a.squares", "a", "a")
        * sum_centred_products("b.squares", "b", "b")
    )
    r = F.try_divide(sum_centred_products("products", "a", "b"), denominator)
    return (
        stats_by_pattern.select("rows", F.inline("cells"))
        .groupBy(F.col("a.name").alias("column_a"), F.col("b.name").alias("column_b"))
        .agg(
            fill_null(count, 0).alias("pair_count"),
            F.when(a_varies & b_varies, r).alias("correlation"),
        )
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format. Each pair is computed once and mirrored."""
    a, b = F.col("column_a"), F.col("column_b")
    symmetric_pairs = F.array_distinct(
        F.array(record(column_a=a, column_b=b), record(column_a=b, column_b=a))
    )
    correlation = F.when(a == b, F.signum("correlation")).otherwise(
        F.col("correlation")
    )
    return pairwise_correlations(
        rows, list(combinations_with_replacement(columns, 2))
    ).select(F.inline(symmetric_pairs), "pair_count", correlation.alias("correlation"))


def target_correlations(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by signed and absolute correlation with units sold. Undefined correlations get null ranks."""
    r = F.col("correlation")
    ranked = pairwise_correlations(sales, [(name, LABEL) for name in columns])
    ranked = ranked.select(F.col("column_a").alias("feature"), "pair_count", r)
    for rank_col, metric in {"signed_rank": r, "absolute_rank": F.abs(r)}.items():
        ranked = top_n(
            ranked, [metric.desc_nulls_last(), "feature"], len(columns), rank_col
        )
        ranked = ranked.withColumn(rank_col, F.when(r.isNotNull(), F.col(rank_col)))
    return ranked


def factor_levels(sales: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Materialize the count, mean and sum of squared deviations (``squares``) of units per factor level for reuse."""
    sum_of_squares = F.when(
        has_multiple_values(LABEL), F.var_pop(LABEL) * F.count(LABEL)
    ).otherwise(0.0)
    levels = unpivot_factors(sales, factors).groupBy(*FACTOR_LEVEL)
    return materialize(levels.agg(*count_and_mean(), sum_of_squares.alias("squares")))


def anova(level_stats: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Run a one-way ANOVA per factor on the output of ``factor_levels``. Undefined tests have null results."""
    count = F.col("row_count")
    mean = F.col("mean_units")
    grand_means = dict(
        level_stats.groupBy("factor").agg(F.sum(count * mean) / F.sum(count)).collect()
    )
    ss_between = F.sum(count * (mean - translate("factor", grand_means, "double")) ** 2)
    factor_stats = (
        level_stats.groupBy("factor")
        .agg(F.count("*"), F.sum(count), ss_between, F.sum("squares"))
        .collect()
    )
    results = dict.fromkeys(factors, _f_test(0, 0, 0.0, 0.0)) | {
        factor: _f_test(*stats) for factor, *stats in factor_stats
    }
    return create_literal_df(
        level_stats.sparkSession,
        [(factor, *results[factor]) for factor in factors],
        ANOVA_TYPES,
    )


def _f_test(
    level_count: int, row_count: int, ss_between: float, ss_within: float
) -> tuple:
    if level_count < 2 or ss_within == 0:
        return level_count, row_count, None, None, None
    f_statistic = (
        ss_between / (level_count - 1) / (ss_within / (row_count - level_count))
    )
    p_value = f_upper_tail(f_statistic, level_count - 1, row_count - level_count)
    return (
        level_count,
        row_count,
        f_statistic,
        round(p_value, 4),
        p_value < SIGNIFICANCE_LEVEL,
    )


def box_stats(sales: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of units per factor level: quartiles, whiskers and outlier count."""
    ranked = ranked_values(unpivot_factors(sales, factors), FACTOR_LEVEL, LABEL)
    quartiles = ranked.groupBy(*FACTOR_LEVEL).agg(
        *alias_columns(dict(zip(QUARTILES, map(quantile, quantile_probabilities(4)))))
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    is_inlier = value.between(
        q1 - (q3 - q1) * WHISKER_IQR_MULTIPLIER, q3 + (q3 - q1) * WHISKER_IQR_MULTIPLIER
    )
    return (
        Lookup.of(quartiles, FACTOR_LEVEL)
        .attach(ranked)
        .groupBy(*FACTOR_LEVEL, *QUARTILES)
        .agg(
            F.sum("weight").alias("row_count"),
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias(
                "outlier_count"
            ),
        )
        .select(
            *FACTOR_LEVEL,
            "row_count",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "outlier_count",
        )
    )


def histogram(
    rows: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count rows in equal-width bins from each group's minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A group with one distinct value spans
    that value plus or minus 0.5. Integers are binned using exact arithmetic.
    """
    rows = drop_null_rows(rows, value_col, *keys).select(*keys, value_col)
    low = F.col("low")
    high = F.col("high")
    edge_indices = F.sequence(F.lit(0), F.lit(bins))
    padding = F.when(low == high, 0.5).otherwise(0.0)
    start, stop = low - padding, high + padding
    edges = F.transform(
        edge_indices,
        lambda i: F.when(i < bins, start + (stop - start) * i / bins).otherwise(stop),
    )
    lower_bounds = edges
    if isinstance(rows.schema[value_col].dataType, IntegralType):
        start, stop = to_exact_decimal(low) - to_exact_decimal(
            padding, places=1
        ), to_exact_decimal(high) + to_exact_decimal(padding, places=1)
        lower_bounds = F.transform(
            edge_indices,
            lambda i: F.ceil(start + (stop - start) * i / bins).try_cast("bigint"),
        )

    group_bounds = rows.groupBy(*keys).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    group_bounds = group_bounds.select(*keys, lower_bounds.alias("floors"))
    rows_with_bounds = (
        Lookup.of(group_bounds, keys).attach(rows)
        if keys
        else rows.withColumn("floors", group_bounds.scalar())
    )
    counts_at_or_above = F.array(
        *[F.count_if(F.col(value_col) >= F.col("floors")[i]) for i in range(bins)],
        F.lit(0),
    )
    bin_index = F.col("bin_index")
    return (
        rows_with_bounds.groupBy(*keys)
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            counts_at_or_above.alias("at_or_above"),
        )
        .withColumn("edges", edges)
        .withColumn("bin_index", F.explode(F.slice(edge_indices, 1, bins)))
        .select(
            *keys,
            bin_index,
            F.col("edges")[bin_index].alias("bin_low"),
            F.col("edges")[bin_index + 1].alias("bin_high"),
            (
                F.col("at_or_above")[bin_index] - F.col("at_or_above")[bin_index + 1]
            ).alias("row_count"),
        )
    )
